import random

import pyarrow as pa
import pytest

from gridops.llm.decontamination import with_benchmark_matches, drop_contaminated
from gridops.llm.queries import benchmark_overlap
from gridops.llm.suffix_array import SuffixArray
from gridops.llm.words import split_words
from tests.llm.corpus import frame, make_documents, specified, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def generate_repetitive_texts(seed, count, max_words):
    """Generate texts from a three-word vocabulary so that shared passages are common."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("abc", k=rng.randint(3, max_words))) for _ in range(count)
    ]


def make_benchmark_df(spark, texts):
    return frame(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
        "benchmark",
    )


def find_shared_passages(words, items, window_words):
    for item_id, item in enumerate(map(str.split, items)):
        for start in range(len(words)):
            for item_start in range(len(item)):
                for length in range(
                    min(window_words, len(item)),
                    min(len(words) - start, len(item) - item_start) + 1,
                ):
                    if (
                        words[start : start + length]
                        == item[item_start : item_start + length]
                    ):
                        yield start, length, str(item_id), item_start


def test_suffixes_are_sorted():
    suffix_array = SuffixArray(
        split_words(
            pa.array(
                [
                    *generate_repetitive_texts(1, 20, 40),
                    "",
                    None,
                    "a " * 300,
                    "a " * 300,
                ]
            )
        )
    )
    symbols = suffix_array.symbols.tolist()
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda position: symbols[position:]
    )


def test_benchmark_overlap_matches_spec(spark, corpus):
    assert_same_rows(
        benchmark_overlap(spark, corpus), specified(corpus, "benchmark_overlap")
    )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_maximal_matches_and_offsets_match_brute_force(spark, block_bytes):
    items = [*generate_repetitive_texts(2, 7, 14), "c c a"]
    docs = with_conflicting_columns(
        frame(spark, make_documents(generate_repetitive_texts(3, 40, 30))),
        "matches",
        "n_hit",
        "new_items",
    )
    actual = collect_rows(
        with_benchmark_matches(
            docs,
            make_benchmark_df(spark, items),
            window_words=5,
            block_bytes=block_bytes,
        )
    )
    assert len(actual) == 40 and any(len(row["matches"]) > 1 for row in actual)
    for row in actual:
        passages = sorted(find_shared_passages(row["text"].split(), items, 5))
        coverage = {
            passage: set(range(passage[0], passage[0] + passage[1]))
            for passage in passages
        }
        maximal_matches = {
            p[:2]: p
            for p in reversed(passages)
            if not any(coverage[p] < other for other in coverage.values())
        }
        assert [tuple(match.values()) for match in row["matches"]] == sorted(
            maximal_matches.values()
        )
        assert row["n_hit"] == len(set().union(*coverage.values()))
        assert (
            row["item_ids"] == sorted({passage[2] for passage in passages})
            and row["new_items"] == "mine"
        )


def test_multi_block_benchmark_scans_documents_once_without_shuffle(
    spark, odd_corpus, capsys
):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    with_benchmark_matches(
        docs,
        make_benchmark_df(spark, generate_repetitive_texts(2, 30, 14)),
        block_bytes=150,
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count(") Scan parquet"),
        plan.count(") ArrowEvalPython"),
        plan.count(") Exchange"),
    ) == (1, 1, 0)


def test_drops_only_documents_matching_a_full_window(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [
        "So: TWO three, four five six\nseven eight nine ten eleven!",
        item[:44],
        item[44:],
        None,
    ]
    docs = with_conflicting_columns(frame(spark, make_documents(texts)), "n_hit")
    assert_same_rows(
        drop_contaminated(docs, make_benchmark_df(spark, [item])),
        collect_rows(docs.filter("doc_id > 0")),
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 4
