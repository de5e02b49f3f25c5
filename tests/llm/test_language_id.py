import re
import zlib
from collections import Counter

import pytest

from gridops.llm.language_id import (
    filter_known_languages,
    train_profiles,
    with_language,
)
from gridops.llm.queries import predicted_languages
from tests.llm.corpus import (
    frame,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_tuples

SYLLABLES = {"aa": "ka ro mi te", "bb": "sch ü ung ei", "cc": "да но ви ст"}
LABELLED_DOCS = [
    {"lang": lang, "text": generate_text(seed, 60, SYLLABLES[lang])}
    for seed in range(5)
    for lang in SYLLABLES
]


def build_ngram_profile(text, size):
    words = [
        f" {word} "
        for word in re.findall(r"[^\W\d_]+", "".join(c.lower()[0] for c in text))
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_distances_match_brute_force(spark):
    size = 40
    lang_profiles = {
        lang: build_ngram_profile(
            " ".join(r["text"] for r in LABELLED_DOCS if r["lang"] == lang), size
        )
        for lang in SYLLABLES
    }
    docs = with_conflicting_columns(
        frame(spark, LABELLED_DOCS + make_edge_case_documents()), "score", "lang_pred"
    )
    rows = collect_rows(with_language(docs, train_profiles(docs, size=size)))
    assert len(rows) == len(LABELLED_DOCS + make_edge_case_documents())
    for row in rows:
        doc_profile = build_ngram_profile(row["text"] or "", size)
        distance, nearest_lang = min(
            (
                sum(
                    abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in lang_profiles.items()
        )
        expected = (
            (nearest_lang, pytest.approx(1 - distance / size / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )
        assert (row["lang_pred"], row["score"]) == expected


def test_predicts_language_of_held_out_documents(spark, sample_data):
    languages = {row["doc_id"]: row["lang"] for row in read_rows(str(sample_data))}
    held_out = collect_tuples(
        predicted_languages(spark, str(sample_data)).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert len(held_out) > 200 and sum(
        languages[doc_id] == lang for doc_id, lang in held_out
    ) >= 0.98 * len(held_out)


def test_holdout_split_uses_doc_id_checksum_on_edge_case_corpus(spark, odd_corpus):
    rows = collect_rows(predicted_languages(spark, odd_corpus))
    assert len(rows) == len(read_rows(odd_corpus)) and {
        row["lang_pred"] for row in rows
    } == {"xx", "und"}
    for row in rows:
        assert row["held_out"] == (
            row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
        )


def test_filter_drops_only_texts_matching_no_known_language(spark):
    texts = [
        "Kate.",
        generate_text(99, 300, SYLLABLES["cc"]),
        "中文没有空格",
        "12345",
        None,
    ]
    docs = with_conflicting_columns(frame(spark, make_documents(texts)), "score")
    filtered_df = filter_known_languages(
        docs, train_profiles(frame(spark, LABELLED_DOCS))
    )
    assert filtered_df.columns == docs.columns and collect_tuples(
        filtered_df, "doc_id", "score"
    ) == [(0, "mine"), (1, "mine")]


def test_unlabelled_corpus_predicts_undetermined_and_keeps_texts_with_letters(
    spark, empty_corpus
):
    docs = frame(spark, make_documents(["words", "123"]))
    profiles = train_profiles(docs)
    assert collect_tuples(with_language(docs, profiles), "lang_pred", "score") == [
        ("und", 0),
        ("und", 0),
    ]
    assert collect_tuples(filter_known_languages(docs, profiles), "text") == [
        ("words",)
    ]
    assert collect_rows(predicted_languages(spark, empty_corpus)) == []
