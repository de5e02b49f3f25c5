import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from gridops.llm import byte_bpe
from gridops.llm.byte_bpe import (
    SPLIT_PATTERN,
    TreeEncoder,
    read_ranks,
    with_decoded_bytes,
    with_token_ids,
)
from gridops.llm.queries import BYTE_RANKS_FILE, byte_bpe_round_trip
from gridops.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import frame, make_documents, read_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, ranks):
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := encode(doc["text"] or "")),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256((doc["text"] or "").encode()).hexdigest(),
        }
        for doc in read_rows(corpus)
    ]
    assert_same_rows(byte_bpe_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("leaf_bytes", [1, 3, 8])
def test_token_ids_are_independent_of_leaf_size(ranks, leaf_bytes):
    rng = random.Random(9)
    encoder = TreeEncoder(ranks, leaf_bytes=leaf_bytes)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    fragments = [
        *" \n\x1c\x85\u00a0'.-0aesé中😀",
        "the",
        "ing",
        "'ll",
        "a" * 37,
        "-" * 21,
        " " * 9,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1000)]
    assert encoder.encode_all(pa.array(texts)).to_pylist() == list(map(encode, texts))
    assert encoder.encode_all(pa.array([None, ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("seed", range(10))
def test_join_is_exact_and_associative_with_random_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    encoder = TreeEncoder(ranks, leaf_bytes=2)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    for _ in range(100):
        parts = [
            bytes(rng.choices(b"ab", k=rng.randint(min_length, 25)))
            for min_length in (6, 0, 0)
        ]
        a, b, c = map(encoder.encode_bytes, parts)
        expected = tuple(encode(b"".join(parts).decode()))
        assert (
            encoder.join(encoder.join(a, b), c)
            == encoder.join(a, encoder.join(b, c))
            == expected
        )


def test_preserves_other_columns_and_decodes_null_ids_as_empty(spark, ranks):
    path = resolve_tokenizer_path(BYTE_RANKS_FILE)
    docs = with_conflicting_columns(
        frame(spark, make_documents(["héllo"])), "ids", "decoded"
    )
    decoded_df = with_decoded_bytes(with_token_ids(docs, path), path)
    assert collect_tuples(decoded_df, "decoded", "row") == [("héllo".encode(), "mine")]
    null_ids_df = spark.createDataFrame(
        [(None,), ([None, ranks[b"x"]],)], "ids array<int>"
    ).coalesce(1)
    assert collect_tuples(with_decoded_bytes(null_ids_df, path), "decoded") == [
        (b"",),
        (b"x",),
    ]


def test_token_ids_stay_aligned_with_rows_when_batch_is_chunked(
    spark, ranks, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "_CHUNK_BYTES", 64)
    rows = make_documents(
        [None if i % 7 == 0 else f"text {i} " * (i % 20) for i in range(300)]
    )
    encoded_df = with_token_ids(
        frame(spark, rows).coalesce(1), resolve_tokenizer_path(BYTE_RANKS_FILE)
    )
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = [
        {"doc_id": row["doc_id"], "ids": encode(row["text"] or "")} for row in rows
    ]
    assert_same_rows(encoded_df.select("doc_id", "ids"), expected)
