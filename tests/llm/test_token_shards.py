import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from gridops.llm.plane_files import PlaneReader, PlaneWriter
from gridops.llm.queries import WORD_TOKENIZER_FILE, stored_token_ids
from gridops.llm.token_shards import read_token_shards, write_token_shards
from gridops.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    frame,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def encode_documents(docs):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return [
        (
            doc["doc_id"],
            [
                *reference_tokenizer.encode(
                    doc["text"] or "", add_special_tokens=False
                ).ids,
                2,
            ],
        )
        for doc in docs
    ]


def test_documents_are_stored_contiguously_in_id_order(spark, corpus):
    stored_rows = collect_rows(stored_token_ids(spark, corpus).orderBy("start"))
    assert [row.pop("start") for row in stored_rows] == np.cumsum(
        [0, *(row["n_tokens"] for row in stored_rows)]
    )[:-1].tolist()
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(np.array(ids, "<u4")),
        }
        for doc_id, ids in encode_documents(read_rows(corpus))
    ]
    assert_same_rows(stored_rows, expected)


def test_token_ids_round_trip_with_bit_planes_and_small_blocks(spark, output_dir):
    docs = make_documents([generate_text(seed, seed) for seed in range(40)])
    docs_df = with_conflicting_columns(
        frame(spark, docs[::-1]), "tie", "origin", "start"
    )
    write_token_shards(
        docs_df,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
        planes="bit",
        block_ids=13,
    )
    stored_rows = collect_rows(read_token_shards(spark, output_dir).orderBy("start"))
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == encode_documents(
        docs
    )
    with pytest.raises(FileExistsError):
        write_token_shards(
            docs_df, output_dir, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 2
        )


def test_plain_words_bypass_full_tokenizer(spark, output_dir, monkeypatch):
    docs = make_documents(
        ["Transformers hum, and feeders trip.", "Transformers: 3 x 50 kVA"]
    )
    original_encode = Tokenizer.encode

    def encode_rejecting_plain_words(tokenizer, pieces):
        if any(b"transformers" in piece.lower() for piece in pieces):
            raise ValueError("a plain word took the slow way")
        return original_encode(tokenizer, pieces)

    monkeypatch.setattr(Tokenizer, "encode", encode_rejecting_plain_words)
    write_token_shards(
        frame(spark, docs), output_dir, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 2
    )
    stored_rows = collect_rows(read_token_shards(spark, output_dir).orderBy("start"))
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == encode_documents(
        docs
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_plane_reader_reads_arbitrary_ranges(plane_bits):
    ids = np.concatenate([np.zeros(20), np.arange(35) ** 3, [2**32 - 1]]).astype("<u4")
    writer = PlaneWriter(
        sink := pa.BufferOutputStream(), block_ids=10, plane_bits=plane_bits, level=1
    )
    writer.append(pa.array([7, None]), np.array([3, 4]), ids[:7])
    writer.append(pa.array([9]), np.array([49]), ids[7:])
    writer.finish()
    reader = PlaneReader(pa.BufferReader(content := sink.getvalue()))
    assert reader.doc_ids.to_pylist() == [7, None, 9] and reader.offsets.tolist() == [
        0,
        3,
        7,
        56,
    ]
    for start, stop in [(0, 56), (10, 20), (19, 41), (55, 56), (30, 30)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))
