import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gridops.llm import packing, word_encoding
from gridops.llm.packing import (
    build_sequences,
    split_into_pieces,
    pack_documents,
    shortest_pack_first,
    assign_sequence_positions,
)
from gridops.llm.queries import WORD_TOKENIZER_FILE, packed_documents
from gridops.llm.token_shards import DocumentEncoder
from gridops.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from gridops.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    make_documents,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, losing_work, collect_rows, collect_tuples


def reference_token_ids(rows):
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return [
        tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        for row in rows
    ]


def reference_sequence_lengths(piece_lengths, capacity):
    seq_lengths = []
    for length in sorted(piece_lengths, reverse=True):
        heapq.heappush(
            seq_lengths,
            length
            + (
                heapq.heappop(seq_lengths)
                if seq_lengths and seq_lengths[0] + length <= capacity
                else 0
            ),
        )
    return sorted(seq_lengths)


def get_sequence_lengths(packed_pieces):
    """Return the sorted token counts of the sequences, asserting that sequence IDs and offsets are contiguous from 0."""
    seq_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_packing_plan_matches_per_piece_reference(histogram):
    patterns = shortest_pack_first(histogram, 30)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {
                length: repeats * pattern.sequences
                for length, repeats in pattern.contents
            }
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    seq_lengths = sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.sequences)
    )
    assert seq_lengths == reference_sequence_lengths(packed_counts.elements(), 30)


def test_packing_plan_size_does_not_grow_with_corpus_size():
    patterns = shortest_pack_first(
        {length: 10**13 // (length + 200) ** 2 for length in range(1, 4097)}, 4096
    )
    assert len(patterns) <= 2 * 4096
    assert sum(p.tokens * p.sequences for p in patterns) > 0.99 * 4096 * sum(
        p.sequences for p in patterns
    )


def test_slot_join_fan_out_is_bounded_for_skewed_length():
    histogram = {length: 1000 + length for length in range(2100, 4090)} | {1: 10**9}
    slots = packing._slots(shortest_pack_first(histogram, 4096))
    slot_table, section_sizes = packing._split_slots_into_sections(slots)
    assert len(slots[1]) > 500
    assert (
        slot_table["length"].to_pylist().count(1) * section_sizes[1]
        < 2.1 * histogram[1]
    )


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_word_fast_path_matches_document_encoder_regardless_of_cache_state(
    name, monkeypatch
):
    monkeypatch.setattr(word_encoding, "CACHE_ENTRIES", 200)
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    fragments = [
        *"aBe.,!?'s1é\u0301  \n",
        "the",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = pa.array(
        [*EDGE_CASE_TEXTS, *("".join(rng.choices(fragments, k=40)) for _ in range(300))]
    )
    fast_encoder = word_encoding.WordEncoder(path, 2)
    reference_encoder = DocumentEncoder(Tokenizer(path), 2)
    for batch in (texts[:20], texts[:1], texts, texts):
        assert all(
            map(
                np.array_equal,
                fast_encoder.encode(batch),
                reference_encoder.encode(batch),
            )
        )


def test_every_token_is_packed_exactly_once_without_gaps(spark, corpus):
    packed_pieces = collect_rows(packed_documents(spark, corpus))
    docs = read_rows(corpus)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "start": start,
            "length": len(ids[start : start + 4096]),
            "ids_crc32": zlib.crc32(
                np.array(ids[start : start + 4096], "<u4").tobytes()
            ),
            "doc_tokens": len(ids),
        }
        for doc, ids in zip(docs, reference_token_ids(docs))
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        [dict(list(piece.items())[:5]) for piece in packed_pieces], expected
    )
    seq_lengths = get_sequence_lengths(packed_pieces)
    assert seq_lengths == reference_sequence_lengths(
        [piece["length"] for piece in expected], 4096
    )
    assert len(seq_lengths) <= 1.01 * sum(seq_lengths) / 4096 + 1


def test_sequences_contain_document_tokens_and_padding(spark):
    docs = [row for row in make_edge_case_documents() if len(row["text"] or "") < 1000]
    pieces_df = split_into_pieces(
        with_conflicting_columns(frame(spark, docs), "ids"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    unpacked_docs = []
    for row in collect_rows(
        build_sequences(
            assign_sequence_positions(pieces_df, capacity=200), pad_id=7, capacity=200
        )
    ):
        *parts, padding = np.split(
            np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])
        )
        assert padding.tolist() == [7] * (
            0 if row["n_tokens"].bit_count() == 1 else 200 - row["n_tokens"]
        )
        unpacked_docs += [
            {"doc_id": doc_id, "ids": part.tolist()}
            for doc_id, part in zip(row["doc_ids"], parts)
        ]
    assert_same_rows(
        unpacked_docs,
        [
            {"doc_id": doc["doc_id"], "ids": ids}
            for doc, ids in zip(docs, reference_token_ids(docs))
        ],
    )


def test_text_larger_than_batch_splits_into_full_pieces_and_power_of_two_length_is_unpadded(
    spark,
):
    docs = frame(spark, make_documents(["again " * (4096 * 400 + 7)]))
    sequences_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=2, pad_id=0
    )
    sizes_df = sequences_df.selectExpr("n_tokens", "length(ids) DIV 4")
    assert collect_tuples(sizes_df) == [(8, 8)] + [(4096, 4096)] * 400


def test_positions_are_stable_across_repartitioning_and_recomputation_with_skewed_length(
    spark, monkeypatch
):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 = 0, 9, id % 64 + 1) AS length"
    )
    pieces_df = with_conflicting_columns(pieces_df, "rank", "offset")
    packed_pieces = collect_rows(assign_sequence_positions(pieces_df, capacity=64))
    assert get_sequence_lengths(packed_pieces) == reference_sequence_lengths(
        [piece["length"] for piece in packed_pieces], 64
    )
    assert {piece["rank"] for piece in packed_pieces} == {"mine"}
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 100)
    with losing_work(spark):
        assert_same_rows(
            assign_sequence_positions(pieces_df.repartition(5, "length"), capacity=64),
            packed_pieces,
        )


@pytest.mark.parametrize("length", ["0", "65", "NULL"])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        assign_sequence_positions(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS start, bigint({length}) AS length"),
            capacity=64,
        )
