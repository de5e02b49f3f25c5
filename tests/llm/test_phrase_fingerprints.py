import pytest
import xxhash
from pyspark.sql import functions as F

from gridops.llm.neighbours import with_next_text
from gridops.llm.phrase_fingerprints import (
    SIGNATURE_SIZE,
    fingerprint_similarity,
    extract_phrases,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def reference_fingerprint(text):
    """Split the text into LZ78 phrases with a trie and return the smallest phrase hashes."""
    root, hashes, start = {}, set(), 0
    node = root
    for end, character in enumerate(text, 1):
        if character in node:
            node = node[character]
        else:
            hashes.add(
                int.from_bytes(
                    xxhash.xxh32_digest(text[start:end].encode()), signed=True
                )
            )
            node[character], node, start = {}, root, end
    return sorted(hashes)[:SIGNATURE_SIZE]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["one"],
        [
            *EDGE_CASE_TEXTS,
            "same",
            "same",
            *(generate_text(n, 9 * n) for n in range(40)),
        ],
    ],
)
def test_similarity_to_next_document_matches_reference(spark, texts):
    docs = [
        {"doc_id": (index - 3) ** 3, "text": text} for index, text in enumerate(texts)
    ]
    pairs_df = with_next_text(
        with_conflicting_columns(frame(spark, docs[::-1]), "next_text", "key")
    )
    fingerprints_df = with_fingerprints(
        pairs_df, {"own": "text", "of_next": "next_text"}
    )
    rows = collect_rows(
        fingerprints_df.withColumn(
            "near", fingerprint_similarity(F.col("own"), F.col("of_next"))
        ).orderBy("doc_id")
    )
    texts = [text or "" for text in texts]
    for row, text, next_text in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        fingerprint, next_fingerprint = reference_fingerprint(
            text
        ), reference_fingerprint(next_text)
        min_hashes = sorted({*fingerprint, *next_fingerprint})[:SIGNATURE_SIZE]
        similarity = (
            sum(
                value in fingerprint and value in next_fingerprint
                for value in min_hashes
            )
            / len(min_hashes)
            if min_hashes
            else 1
        )
        assert (row["next_text"], row["own"], row["near"]) == (
            next_text,
            fingerprint,
            pytest.approx(similarity),
        )


def test_each_phrase_is_shortest_unseen_substring():
    assert extract_phrases("abababaé😀a") == {"a", "b", "ab", "aba", "é", "😀"}


def test_fingerprints_depend_only_on_text(spark):
    rows = collect_rows(
        with_fingerprints(
            with_conflicting_columns(
                frame(spark, make_edge_case_documents()), "fingerprint"
            )
        )
    )
    by_text = {row["text"]: row["fingerprint"] for row in rows}
    assert (
        len(rows) == len(make_edge_case_documents())
        and by_text[None] == by_text[""] == []
    )
    for row in rows:
        assert (
            row["fingerprint"] == sorted(by_text[row["text"]])
            and row["dotted.name"] == "mine"
        )
        assert len(row["fingerprint"]) == min(
            len(extract_phrases(row["text"] or "")), SIGNATURE_SIZE
        )


def test_similarity_estimates_jaccard_index_of_phrase_sets(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    exact_pairs = [
        ("one text", "one test"),
        ("abc", "xyz"),
        (long_text, long_text),
        ("abc", ""),
    ]
    approx_pairs = [
        (long_text, other_text),
        (long_text, long_text[:9000] + other_text[:9000]),
        (long_text, long_text + " tail"),
        (long_text, long_text[:2000]),
    ]
    pairs_df = spark.createDataFrame(
        [*exact_pairs, *approx_pairs, (None, "")], "a string, b string"
    ).coalesce(1)
    fingerprints_df = with_fingerprints(pairs_df, {"of_a": "a", "of_b": "b"})
    similarities = {
        (a, b): similarity
        for a, b, similarity in fingerprints_df.select(
            "a", "b", fingerprint_similarity(F.col("of_a"), F.col("of_b"))
        ).collect()
    }
    assert similarities.pop((None, "")) == 1
    for (a, b), similarity in similarities.items():
        jaccard = len(extract_phrases(a) & extract_phrases(b)) / len(
            extract_phrases(a) | extract_phrases(b)
        )
        assert similarity == pytest.approx(
            jaccard, abs=0.1 if (a, b) in approx_pairs else 1e-12
        )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(with_fingerprints(frame(spark, []))) == []
