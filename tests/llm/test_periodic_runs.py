import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridops.llm.periodic_runs import longest_run, with_periodic_runs
from gridops.llm.suffix_array import SuffixArray
from gridops.llm.tandem_repeats import build_lcp_array, find_maximal_runs
from gridops.llm.words import split_words
from tests.llm.corpus import (
    frame,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def reference_runs(words, min_words=6, min_repeats=4):
    """Find maximal periodic runs by brute force, checking every period at every position."""
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    min_period_by_span.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words, runs):
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fibonacci_words(size):
    """Return a prefix of the Fibonacci word, which has close to the maximum number of runs for its length."""
    previous, current = ["a"], ["a", "b"]
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("aaabbc"), max_size=40), min_size=1, max_size=4)
)
def test_finds_each_run_once_without_crossing_document_boundaries(texts):
    suffix_array = SuffixArray(split_words(pa.array(map(" ".join, texts))))
    symbols = suffix_array.symbols.tolist()
    assert list(
        map(
            tuple,
            find_maximal_runs(suffix_array.symbols, suffix_array.order).T.tolist(),
        )
    ) == reference_runs(symbols, 2, 2)
    for prev_start, start, lcp in zip(
        suffix_array.order,
        suffix_array.order[1:],
        build_lcp_array(suffix_array.symbols, suffix_array.order)[1:],
    ):
        assert symbols[prev_start : prev_start + lcp] == symbols[start : start + lcp]
        assert symbols[prev_start + lcp] != symbols[start + lcp]


@pytest.mark.parametrize("limits", [{}, {"min_words": 2, "min_repeats": 2}])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(
            f"{generate_text(rng.random(), rng.randint(1, 4), 'a b')}\n"
            * rng.randint(1, 7)
            for _ in range(9)
        )
    ]
    texts = [
        *repetitive_texts * 2,
        " ".join(fibonacci_words(400)),
        "no No no no no no no",
        ("x " * 7 + "y ") * 5,
    ]
    rows = [
        row for row in make_edge_case_documents() if len(words_of(row["text"])) < 4000
    ] + make_documents(texts)
    actual = collect_rows(
        with_periodic_runs(
            with_conflicting_columns(frame(spark, rows), "runs", "collapsed"), **limits
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        words = words_of(row["text"])
        expected_runs = reference_runs(words, **limits)
        assert [tuple(run.values()) for run in row["runs"]] == expected_runs
        assert (row["n_words"], row["collapsed"]) == (
            len(words),
            reference_collapse(words, expected_runs),
        )
        assert row["dotted.name"] == "mine"


def test_texts_larger_than_a_shard_do_not_take_quadratic_time(spark):
    passage = " ".join(f"w{i}" for i in range(50_000))
    docs = frame(
        spark,
        make_documents(
            ["go " * 600_000 + "home", f"once {passage} " + f"{passage} " * 3]
        ),
    )
    assert with_periodic_runs(docs).orderBy("doc_id").select(
        "runs", "collapsed"
    ).collect() == [
        ([(0, 600_000, 1)], "go home"),
        ([(1, 200_000, 50_000)], f"once {passage}"),
    ]


def test_longest_run_breaks_ties_by_earliest_start(spark):
    docs = frame(spark, make_documents(["a " * 6 + "b c " * 4 + "d " * 8, "none here"]))
    longest_run_df = (
        with_periodic_runs(docs).orderBy("doc_id").select(longest_run(F.col("runs")))
    )
    assert longest_run_df.collect() == [((6, 8, 2),), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(with_periodic_runs(frame(spark, []))) == []
