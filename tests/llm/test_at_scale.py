"""Tests for code paths that only large corpora reach: no size-based broadcasts, hot key salting and lost work."""

import pytest

from gridops.llm.jaccard_join import JaccardJoin
from gridops.llm.personal_data import redact_personal_data
from gridops.llm.queries import (
    archived_pages,
    near_duplicate_components,
    stored_token_ids,
)
from gridops.operators import components, skew
from tests.llm.corpus import (
    frame,
    make_documents,
    generate_text,
    specified,
    write_tables,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 4)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize("job", [near_duplicate_components, archived_pages])
def test_matches_spec_with_many_exact_and_near_duplicates(session, tmp_path, job):
    texts = [
        text
        for n in range(30)
        for text in (
            generate_text(100, 60),
            f"{generate_text(101, 60)} {n}",
            generate_text(n, 60),
        )
    ]
    pages = [{"page_id": page_id, "html": text} for page_id, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, documents=make_documents(texts), pages=pages)
    assert_same_rows(job(session, data_dir), specified(data_dir, job.__name__))


def test_keeps_one_document_per_component_when_only_key_filter_is_broadcast(session):
    texts = [
        text
        for n in range(12)
        for text in (
            generate_text(100, 60),
            f"{generate_text(101, 60)} {n}",
            generate_text(n, 60),
        )
    ]
    deduplicated_df = JaccardJoin(
        frame(session, make_documents(texts))
    ).one_per_component()
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (0, 1, *range(2, 36, 3))
    ]


def test_redacts_learned_spans_in_all_duplicate_texts(session):
    # The phone numbers are fictitious.
    texts = [f"ring +44 20 7946 0{n:03}" for n in range(20)] + ["ring 555-0100"] * 20
    assert (
        collect_tuples(
            redact_personal_data(frame(session, make_documents(texts))), "text"
        )
        == [("ring [PHONE]",)] * 40
    )
