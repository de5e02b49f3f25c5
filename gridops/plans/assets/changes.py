"""Asset change events (add, change, remove) and the SCD Type 2 history built from them.

Each `asset_changes` row has an `asset_table`, an `asset_id`, an `action` and an `effective_time`. `fields` is
a JSON object of the columns to update; other columns keep their previous values. Changes may arrive out of order,
long before or after they take effect. Ties on effective time go to the latest arrival, then the highest change ID.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridops.functions.common import evaluate_once
from gridops.functions.lenient_json import parse_object
from gridops.operators.skew import broadcast_if_small, join_dimension
from gridops.operators.validity import (
    VALIDITY_COLUMNS,
    coalesce_periods,
    build_validity_periods,
    join_parent_periods,
)
from gridops.plans.assets.hierarchy import PARENTS
from gridops.sources.schemas import BOOLEAN, LONG, SCHEMAS, STRING, TIMESTAMP, struct

ADD, CHANGE, REMOVE = ACTIONS = ("add", "change", "remove")
METER_PATHS = struct(
    meter_id=STRING,
    **dict.fromkeys(VALIDITY_COLUMNS, TIMESTAMP),
    **dict.fromkeys(("transformer_id", "feeder_id", "substation_id"), STRING),
)

_ENTRY_FIELDS = dict(
    is_present=BOOLEAN, valid_from=TIMESTAMP, enqueued_time=TIMESTAMP, change_id=LONG
)


def _fields(name: str) -> dict:
    return {field.name: field.dataType for field in SCHEMAS[name]}


def entry_schema(name: str) -> StructType:
    """Return the change log schema for asset table `name`: its columns plus change metadata."""
    return struct(**_fields(name), **_ENTRY_FIELDS)


def history_schema(name: str) -> StructType:
    return struct(**_fields(name), **dict.fromkeys(VALIDITY_COLUMNS, TIMESTAMP))


def initial_entries(assets_df: DataFrame, name: str) -> DataFrame:
    """Convert an asset table's rows to initial change log entries with an unbounded start time."""
    defaults = {"is_present": True}
    return assets_df.select(
        *SCHEMAS[name].names,
        *(
            F.lit(defaults.get(c)).cast(dtype).alias(c)
            for c, dtype in _ENTRY_FIELDS.items()
        ),
    )


def parse_changes(changes_df: DataFrame, name: str) -> DataFrame:
    """Parse and validate the changes to table `name`, adding `entry` and `reject_reason` (null for valid rows)."""
    key, *columns = SCHEMAS[name].names
    parsed_field_count = " + ".join(
        f"int(parsed.{column} IS NOT NULL)" for column in (key, *columns)
    )
    reject_rules = {
        "no_asset": "coalesce(asset_id, '') = ''",
        "unknown_action": f"(action IN {ACTIONS}) IS NOT TRUE",
        "no_time": "effective_time IS NULL",
        "bad_json": f"action != '{REMOVE}' AND parsed IS NULL",
        "bad_field": f"size(json_object_keys(fields)) > {parsed_field_count} OR parsed.{key} != asset_id",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    value_exprs = [f"asset_id AS {key}", *(f"parsed.{column}" for column in columns)]
    is_present_expr = f"if(action = '{CHANGE}', NULL, action = '{ADD}') AS is_present"
    return (
        changes_df.filter(F.col("asset_table") == name)
        .withColumn(
            "parsed", evaluate_once(parse_object("fields", struct(**_fields(name))))
        )
        .selectExpr(
            *changes_df.columns,
            f"CASE {when_clauses} END AS reject_reason",
            f"struct({', '.join(value_exprs)}, {is_present_expr}, effective_time AS valid_from, enqueued_time, change_id) AS entry",
        )
    )


def history_of(entries: DataFrame, name: str) -> DataFrame:
    """Return every version of each asset in table `name` with its validity period."""
    key, *columns = SCHEMAS[name].names
    return build_validity_periods(
        entries, key, columns, ties=["enqueued_time", "change_id"]
    )


def recompute_keys(
    target_df: DataFrame,
    keys_df: DataFrame,
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute the `target_df` rows for the keys in `keys_df` from `source_df`, leaving other rows unchanged."""
    keys_df = broadcast_if_small(keys_df.distinct())
    recomputed_df = transform(source_df.join(keys_df, keys_df.columns, "left_semi"))
    return target_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
        recomputed_df
    )


def find_affected_meters(
    paths_df: DataFrame, changed_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `meter_id` of each meter that changed or has a changed ancestor. `changed_ids` is keyed by table."""
    affected_dfs = [changed_ids.get("meters", paths_df.limit(0))]
    for name in changed_ids.keys() & {"transformers", "feeders"}:
        (join_key,) = changed_ids[name].columns
        affected_dfs.append(
            join_dimension(
                paths_df,
                changed_ids[name].distinct(),
                join_key,
                spread_by="meter_id",
                how="inner",
            )
        )
    return reduce(DataFrame.union, (df.select("meter_id") for df in affected_dfs))


def meter_paths(meters: DataFrame, history: Callable[[str], DataFrame]) -> DataFrame:
    """Coalesce the `meters` history into maximal periods with the same transformer, feeder and substation.

    If an asset is missing during a period, its ancestor IDs are null for that period.
    """
    paths_df = meters.select("meter_id", "transformer_id", *VALIDITY_COLUMNS)
    for (parent, join_key), (_, next_join_key) in pairwise(PARENTS.values()):
        parent_periods_df = coalesce_periods(
            history(parent).select(join_key, next_join_key, *VALIDITY_COLUMNS), join_key
        )
        paths_df = join_parent_periods(
            paths_df, parent_periods_df, join_key, spread_by="meter_id"
        )
    return coalesce_periods(paths_df.select(METER_PATHS.names), "meter_id")
