"""Minimum-cost repair of the turn structure of chat transcripts, with an audit trail of the edits.

Spark detects the faults, sorts the turns and applies the edits. Only a two-character code per turn is sent to
Python, where :mod:`gridops.llm.edit_search` finds the optimal repair once per distinct shape in a batch.

A typical conversation needs one shuffle and produces one row. A long one is split into parts, which are searched
in parallel for every possible start and end state. A second search over only those costs selects the states at
the part boundaries, so the repair is globally optimal and no task holds more than one part's texts.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridops.functions.common import make_struct
from gridops.llm.batches import with_arrow_columns, text_key
from gridops.llm.dialogue_grammar import (
    ANSWERED,
    EMPTY,
    END,
    EditCosts,
    Grammar,
    apply_edits,
)
from gridops.llm.edit_search import Move, find_min_cost_path, merge_stages
from gridops.operators.skew import split_large_groups
from gridops.session import checkpoint, shuffle_partitions

TURNS_PER_PART = 2048
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "opening", "text_key")
_TEXT_PREFIX_LENGTH = 100
_WHITE_SPACE = " \t\n\v\f\r"
_REPAIR_SCHEMA = "cost long, audit string, edits array<struct<edit: string, place: int, role: string>>"


def repair_conversations(
    turns: DataFrame,
    *,
    costs: EditCosts = EditCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair each conversation in `turns` (`conv_id`, `turn`, `role`, `text`) so that it is well formed.

    A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. Roles
    are identified by their first letter. Each turn is assigned the first fault that applies: `blank`, `duplicate`
    (same role and text as an earlier turn) or `truncated` (does not end in ".", "!" or "?"). Blank and duplicate
    turns are always deleted. `gaps` counts missing turn numbers and `illegal` counts invalid role transitions
    between adjacent turns. `audit` has one letter per edit: Keep, Rerole, Delete, Insert. Among repairs with the
    minimum `cost`, the one with the lexicographically smallest audit is chosen. The output `turns` column holds
    the repaired turns, each with its `turn` (null if inserted), `role`, `text` and `edit`.

    A conversation of up to `part_turns` turns produces one row with `is_whole` set. A longer one produces several:
    concatenate their audits and turns in `part` order, and sum their counts and costs.

    A null role or text is treated as a single space, and rows with a null `conv_id` form one conversation. Null
    turn numbers sort first. Ties are broken by role, then the first 100 characters, then the SHA-256 of the
    text. Texts are never truncated. Other columns are ignored, and empty input produces no rows.
    """
    if part_turns < 1:
        raise ValueError("a part holds a turn or more")
    filled_cols = (
        F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")
    )
    turns = turns.select("conv_id", F.col("turn").cast("long"), *filled_cols)
    grammar = Grammar(costs)
    short_df, long_df = split_large_groups(
        turns, ["conv_id"], part_turns, spread_by="turn"
    )
    repaired_df = _repair_parts(_as_single_part(short_df), grammar, is_whole=True)
    if long_df is None:
        return repaired_df
    return repaired_df.union(
        _repair_parts(
            _split_into_parts(long_df, grammar, part_turns), grammar, is_whole=False
        )
    )


def _with_sort_keys(turns: DataFrame) -> DataFrame:
    """Add a text prefix and digest as tiebreakers. Full texts are avoided as a range sort samples keys to the driver."""
    return turns.select(
        "*", F.left("text", F.lit(_TEXT_PREFIX_LENGTH)).alias("opening"), text_key()
    )


def _collect_turns_by_part(turns: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with its sorted `turns` and its `shape` (the concatenated turn codes)."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    role_initial = F.left("role", F.lit(1))
    fault = (
        F.when(last_char == "", "B")
        .when(F.col("is_repeat"), "D")
        .when(last_char.isin(*".!?"), "-")
        .otherwise("T")
    )
    code = F.concat(
        F.when(role_initial.isin(*"sua"), role_initial).otherwise("?"), fault
    )
    return (
        turns.withColumn("code", code)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_SORT_COLUMNS, "is_repeat", "code", "text"))
            ).alias("turns")
        )
        .withColumn("shape", F.array_join("turns.code", ""))
    )


def _as_single_part(turns: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy("conv_id", "text_key", "role").orderBy("turn")
    flagged_df = _with_sort_keys(turns.repartition("conv_id")).withColumn(
        "is_repeat", F.row_number().over(dedup_window) > 1
    )
    return _collect_turns_by_part(
        flagged_df.withColumn("part", F.lit(0).cast("long"))
    ).withColumns(
        {
            "shape": F.concat("shape", F.lit(END)),
            "source": F.lit(EMPTY),
            "target": F.lit(ANSWERED),
            "previous": F.lit(None).cast("struct<turn: long, code: string>"),
        }
    )


def _split_into_parts(turns: DataFrame, grammar: Grammar, part_turns: int) -> DataFrame:
    """Split long conversations into parts, each with its boundary states and the `previous` turn."""
    sorted_df = (
        _with_sort_keys(turns)
        .withColumn("origin", F.spark_partition_id())
        .orderBy("conv_id", *_SORT_COLUMNS, "origin")
    )
    indexed_df = checkpoint(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    first_seen_df = indexed_df.groupBy("conv_id", "role", "text_key").agg(
        F.min("position").alias("position")
    )
    flagged_df = indexed_df.join(
        first_seen_df.select("position", F.lit(True).alias("is_first")),
        "position",
        "left",
    ).withColumns(
        {
            "is_repeat": F.isnull("is_first"),
            "part": F.expr(f"position DIV {part_turns:d}"),
        }
    )
    # The search is CPU-heavy relative to the data size, so fix the partition count to prevent AQE coalescing.
    parts_df = checkpoint(
        _collect_turns_by_part(
            flagged_df.repartition(
                shuffle_partitions(turns.sparkSession), "conv_id", "part"
            )
        )
    )

    def compute_transitions(shapes: pa.Array) -> dict:
        merged_stages = (
            merge_stages(grammar.stages(shape)) for shape in shapes.to_pylist()
        )
        return {
            "ways": [
                [(move.cost, move.source, move.target) for move in stage]
                for stage in merged_stages
            ]
        }

    def compute_boundary_states(conversations: pa.Array) -> dict:
        return {
            "states": [
                _best_boundary_states(transitions)
                for transitions in conversations.to_pylist()
            ]
        }

    join_key = F.struct("conv_id", "part").alias("key")
    part_window = Window.partitionBy("conv_id").orderBy("part")
    last_turn = make_struct(
        turn=F.element_at("turns.turn", -1), code=F.element_at("turns.code", -1)
    )
    end_marker = F.when(F.lead("part").over(part_window).isNull(), END).otherwise("")
    summary_df = parts_df.select("conv_id", "part", "shape", last_turn.alias("last"))
    context_df = summary_df.select(
        join_key,
        end_marker.alias("ending"),
        F.lag("last").over(part_window).alias("previous"),
    )
    shapes_df = (
        summary_df.select(join_key, "shape")
        .join(context_df, "key")
        .withColumn("shape", F.concat("shape", "ending"))
    )
    repartitioned_df = shapes_df.repartition(
        shuffle_partitions(turns.sparkSession), "key"
    )
    conversations_df = (
        with_arrow_columns(
            repartitioned_df, compute_transitions, "ways array<array<long>>", ["shape"]
        )
        .groupBy("key.conv_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("key", "ending", "previous", "ways"))
            ).alias("parts")
        )
    )
    boundaries_df = (
        with_arrow_columns(
            conversations_df,
            compute_boundary_states,
            "states array<int>",
            ["parts.ways"],
            chunk_bytes=None,
        )
        .selectExpr(
            "posexplode(arrays_zip(parts, slice(states, 1, size(parts)), slice(states, 2, size(parts))))"
        )
        .selectExpr(
            "bigint(pos) AS part",
            "col.parts.*",
            "col.`1` AS source",
            "col.`2` AS target",
        )
    )
    joined_df = parts_df.select(join_key, "conv_id", "turns", "shape").join(
        checkpoint(boundaries_df), "key"
    )
    return joined_df.withColumn("shape", F.concat("shape", "ending"))


def _best_boundary_states(part_transitions: list[list[list[int]]]) -> list[int]:
    """Return the optimal states before, between and after the parts.

    Each part's (cost, source, target) transitions must be sorted by their audit strings.
    """
    stages = [
        tuple(
            Move(cost, chr(rank), *states)
            for rank, (cost, *states) in enumerate(transitions)
        )
        for transitions in part_transitions
    ]
    ranks = find_min_cost_path(stages, EMPTY, ANSWERED).label
    return [EMPTY, *(stage[ord(rank)].target for stage, rank in zip(stages, ranks))]


def _repair_parts(parts_df: DataFrame, grammar: Grammar, is_whole: bool) -> DataFrame:
    def compute_repairs(*columns: pa.Array) -> dict:
        @cache
        def find_repair(shape: str, source: int, target: int) -> tuple:
            best_path = find_min_cost_path(grammar.stages(shape), source, target)
            return (
                best_path.cost,
                best_path.label,
                list(apply_edits(shape, best_path.label, source)),
            )

        repairs = map(find_repair, *(column.to_pylist() for column in columns))
        return dict(zip(("cost", "audit", "edits"), zip(*repairs)))

    def build_repaired_turn(edit: Column) -> Column:
        turn = F.get("turns", edit["place"])
        role = F.coalesce(edit["role"], turn["role"])
        text = F.coalesce(turn["text"], F.lit(""))
        return make_struct(turn=turn["turn"], role=role, text=text, edit=edit["edit"])

    turn_numbers = F.array_distinct(
        F.array_compact(F.array_prepend("turns.turn", F.col("previous.turn")))
    )
    codes = F.concat_ws("", "previous.code", "shape")
    return with_arrow_columns(
        parts_df, compute_repairs, _REPAIR_SCHEMA, ["shape", "source", "target"]
    ).select(
        "conv_id",
        "part",
        F.lit(is_whole).alias("is_whole"),
        F.zeroifnull(
            F.array_max(turn_numbers)
            - F.array_min(turn_numbers)
            + 1
            - F.size(turn_numbers)
        ).alias("gaps"),
        *(
            F.regexp_count("shape", F.lit(fault[0].upper())).cast("long").alias(fault)
            for fault in FAULT_TYPES
        ),
        F.regexp_count(codes, F.lit(r"(?!s.u|u.a|a.u)[sua?].(?=[sua?])"))
        .cast("long")
        .alias("illegal"),
        "cost",
        "audit",
        F.transform("edits", build_repaired_turn).alias("turns"),
    )
