import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from gridops.llm.frequent_words import frequent_words
from gridops.llm.queries import WORD_TOKENIZER_FILE, document_token_counts
from gridops.llm.token_counts import TwoTierCounter, with_token_counts
from gridops.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from gridops.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def reference_token_counts(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=resolve_tokenizer_path(name)
                ).encode(texts),
            )
        )
    reference_tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    ]


def test_counts_match_reference_tokenizer(spark, corpus):
    docs = read_rows(corpus)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len((doc["text"] or "").encode()),
            "n_tokens": n,
            "over_limit": n > 2048,
        }
        for doc, n in zip(
            docs,
            reference_token_counts(WORD_TOKENIZER_FILE, [doc["text"] for doc in docs]),
        )
    ]
    assert_same_rows(document_token_counts(spark, corpus), expected)


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_are_independent_of_table_and_cache_sizes(name):
    rng = random.Random(8)
    fragments = [
        *" \n\t\x1c\x85\u00a0\u0301\u3000'.7sSΣİ▁😀",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)),
    ]
    tokenizer = Tokenizer(resolve_tokenizer_path(name))
    expected = reference_token_counts(name, texts)
    for table_entries, cache_entries in [(0, 2), (50, 50), (10**5, 10**5)]:
        table_words = tokenizer.pre_tokens(pa.array(texts[:500])).vocabulary[
            :table_entries
        ]
        counter = TwoTierCounter(tokenizer, table_words, cache_entries)
        assert (
            counter.count(pa.array(texts)).tolist()
            == counter.count(pa.array(texts)).tolist()
            == expected
        )


def test_frequent_words_are_found_in_any_partition(spark):
    texts = [
        *(generate_text(seed, 200) + " everywhere" * 10 for seed in range(20)),
        None,
        "last " * 200,
        "overlonglast " * 900,
    ]
    docs_df = frame(spark, make_documents(texts)).repartitionByRange(7, "doc_id")
    top_words = frequent_words(
        docs_df, split_words, entries=30, longest=10, fan_in=2
    ).to_pylist()
    assert (
        {b"everywhere", b"last"} <= set(top_words)
        and b"overlonglast" not in top_words
        and len(top_words) <= 30
    )


def test_counting_avoids_shuffle_and_preserves_other_columns(spark, capsys):
    docs_df = with_conflicting_columns(
        frame(spark, make_documents(["two words"])), "n_tokens"
    )
    counts_df = with_token_counts(docs_df, resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_tuples(counts_df, "n_tokens", "row") == [(2, "mine")]
