"""Pack tokenized documents into fixed-capacity training sequences with little padding.

Shortest-pack-first histogram packing (Krell et al., 2021) needs only a histogram of piece lengths. It produces
a plan that gives the number of sequences for each pattern of lengths. The sizes of the histogram and the plan
are bounded by the capacity, regardless of corpus size. Spark then ranks the pieces within each length, and a
piece's rank determines its position in the plan.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import (
    columns_except,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    broadcast_with_code,
    text_chunks,
    unflatten,
)
from gridops.llm.tokenizing import ID_TYPE
from gridops.llm.word_encoding import WordEncoder
from gridops.operators.ordering import with_rank
from gridops.operators.skew import join_dimension
from gridops.session import checkpoint

CAPACITY = 4096


class Pattern(NamedTuple):
    """A layout shared by `sequences` sequences of `tokens` tokens each. `contents` holds (length, repeats) pairs."""

    tokens: int
    contents: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, repeats: int, sequences: int) -> "Pattern":
        contents = dict(self.contents)
        contents[length] = contents.get(length, 0) + repeats
        return Pattern(
            self.tokens + length * repeats, tuple(contents.items()), sequences
        )


class _Slot(NamedTuple):
    """The rank range of the pieces assigned to one length in a pattern, and the position of the first piece."""

    first_rank: int
    last_rank: int
    first_sequence: int
    first_offset: int
    repeats: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    pad_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Pack `docs` into padded sequences via `split_into_pieces`, `assign_sequence_positions` and `build_sequences`."""
    pieces = split_into_pieces(docs, tokenizer_path, end_id, max_tokens=capacity)
    return build_sequences(
        assign_sequence_positions(pieces, capacity=capacity), pad_id, capacity=capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, *, max_tokens: int = CAPACITY
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the ids into pieces of at most `max_tokens`.

    Each piece has `doc_id`, its `start` in the document, `length`, the document's `doc_tokens`, and its `ids` as
    little-endian unsigned 32-bit integers. Other columns are dropped. A null or empty text yields only the end
    id, and rows with duplicate or null ids are treated as separate documents. A very long text is encoded
    in its own chunk and needs about 15 times its size in memory.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds a token or more")
    encoder = broadcast_with_code(
        docs.sparkSession, WordEncoder(tokenizer_path, end_id)
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in (chunk for batch in batches for chunk in text_chunks(batch)):
            token_counts, ids = encoder.value.encode(chunk["text"])
            piece_counts = -(-token_counts // max_tokens)
            row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = max_tokens * concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            lengths = np.minimum(token_counts[row_indices] - starts, max_tokens)
            yield {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_indices],
                "ids": unflatten(ids, ID_TYPE.itemsize * sizes_to_offsets(lengths)),
            }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), tokenize_and_split, schema
    )


def assign_sequence_positions(
    pieces: DataFrame, *, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset`, both contiguous from 0.

    Pieces of equal length are assigned in order of `doc_id` and `start`, nulls first, so the packing does not
    depend on input partitioning or order, except to break ties between duplicate keys. Existing `sequence_id` and
    `offset` columns are replaced and other columns pass through. Empty input returns no rows. Raises ValueError
    if a length is null or not between 1 and `capacity`.
    """
    keys = ["length", "doc_id", "start"]
    row = F.struct(*columns_except(pieces, "sequence_id", "offset")).alias("row")
    numbered = checkpoint(
        pieces.select(row, *keys, F.monotonically_increasing_id().alias("number"))
    )
    histogram = dict(
        numbered.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have from 1 to {capacity} tokens"
        )

    slots, section_sizes = _split_slots_into_sections(
        _slots(shortest_pack_first(histogram, capacity))
    )
    section_size_lookup = F.from_json(
        F.lit(str([section_sizes.get(length, 1) for length in range(capacity + 1)])),
        "array<long>",
    )
    ranked = with_rank(
        numbered.drop("row"), "rank", ["doc_id", "start", "number"], within=["length"]
    )
    ranked = ranked.withColumn(
        "section",
        F.call_function(
            "div", F.col("rank"), section_size_lookup[F.col("length").cast("int")]
        ),
    )
    positions = (
        join_dimension(
            *map(
                _with_section_key, (ranked, pieces.sparkSession.createDataFrame(slots))
            ),
            "key",
            "number",
            "inner",
        )
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "number",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * key.length AS offset",
        )
    )
    return numbered.join(positions.hint("merge"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def build_sequences(
    assigned_pieces: DataFrame, pad_id: int, *, capacity: int = CAPACITY
) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with `n_tokens`, their `doc_ids` and `lengths`, and `ids`.

    `ids` is padded to `capacity`, unless the token count is a power of two and so fits a shorter batch exactly.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length")))
    n_tokens = F.sum("length")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return assigned_pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        F.call_function(
            "rpad",
            ids,
            ID_TYPE.itemsize * padded_length,
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Plan the packing longest piece first, adding each to the shortest sequence if it fits, or else to a new one.

    All sequences of a pattern are extended in one step. Each length splits at most one pattern or creates two, so
    there are at most 2 * `capacity` patterns, each with fewer than sqrt(2 * `capacity`) distinct lengths.
    """
    patterns, empty_pattern = [], Pattern(0, (), 0)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].tokens + length <= capacity:
                shortest, repeats = heapq.heappop(patterns), 1
                n_sequences = min(shortest.sequences, remaining)
                if n_sequences < shortest.sequences:
                    heapq.heappush(
                        patterns,
                        shortest._replace(sequences=shortest.sequences - n_sequences),
                    )
            else:
                shortest = empty_pattern
                repeats = min(capacity // length, remaining)
                n_sequences = remaining // repeats
            heapq.heappush(patterns, shortest.plus(length, repeats, n_sequences))
            remaining -= repeats * n_sequences
    return sorted(patterns, reverse=True)


def _slots(patterns: list[Pattern]) -> dict[int, list[_Slot]]:
    """Return the slots for each piece length, ordered by rank."""
    slots, first_sequence = defaultdict(list), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.contents:
            last_rank = slots[length][-1].last_rank if slots[length] else 0
            slots[length].append(
                _Slot(
                    last_rank + 1,
                    last_rank + repeats * pattern.sequences,
                    first_sequence,
                    offset,
                    repeats,
                )
            )
            offset += length * repeats
        first_sequence += pattern.sequences
    return slots


def _split_slots_into_sections(
    slots: Mapping[int, list[_Slot]],
) -> tuple[pa.Table, dict[int, int]]:
    """Return the slots keyed by `length` and `section` (a bucket of ranks), and the section size for each length.

    A common length can have thousands of slots. With as many sections as slots, each piece joins to about two of them.
    """
    section_sizes = {
        length: -(-length_slots[-1].last_rank // len(length_slots))
        for length, length_slots in slots.items()
    }
    rows = [
        (length, section, *slot)
        for length, size in section_sizes.items()
        for slot in slots[length]
        for section in range(slot.first_rank // size, slot.last_rank // size + 1)
    ]
    columns = ("length", "section", *_Slot._fields)
    return (
        pa.table(
            dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
        ),
        section_sizes,
    )


def _with_section_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", F.expr("(bigint(length) AS length, section)")).drop(
        "length", "section"
    )
