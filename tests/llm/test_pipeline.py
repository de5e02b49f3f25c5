import pyarrow as pa
import pytest

import corpus_pipeline
from gridops.llm.byte_bpe import TreeDecoder, read_ranks
from gridops.llm.queries import BYTE_RANKS_FILE
from gridops.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    SCHEMAS,
    frame,
    make_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_rows, run_concurrently, collect_tuples


def test_each_stage_is_applied_and_preserves_clean_documents(
    spark, tmp_path, output_dir
):
    clean_text = generate_text(1, 200)
    benchmark_text = generate_text(2, 30)
    # The email address is fictitious.
    texts = [
        clean_text,
        "12345",
        "中文没有空格",
        clean_text + " tail",
        generate_text(3, 50) + " " + benchmark_text,
        generate_text(4, 50) + " jo@example.org",
    ]
    documents = [
        row | {"lang": "xx" if row["doc_id"] != 2 else None}
        for row in make_documents(texts)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        documents=documents,
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    result = collect_rows(
        corpus_pipeline.run(spark, data_dir, output_dir=output_dir).orderBy("doc_id")
    )

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.columns == SCHEMAS["documents"].names for stage_df in stage_dfs)
    doc_ids_by_stage = [
        [doc_id for (doc_id,) in collect_tuples(stage_df, "doc_id")]
        for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [[0, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5]]
    assert stage_dfs[-1].filter("n_chars = length(text)").count() == 2
    decoder = TreeDecoder(read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE)))
    assert [decoder.decode(pa.array(row["ids"])).decode() for row in result] == [
        clean_text,
        generate_text(4, 50) + " [EMAIL]",
    ]


def test_handles_edge_case_documents(spark, odd_corpus):
    result = collect_rows(corpus_pipeline.run(spark, odd_corpus))
    assert result and all(row["round_trips"] and row["n_tokens"] > 0 for row in result)
    assert len({tuple(row["ids"]) for row in result}) == len(result)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_stages_preserve_input_columns_with_conflicting_names(spark, odd_corpus):
    conflicting_names = [
        "n_chars",
        "score",
        "lang_pred",
        "set_id",
        "n_hit",
        "matches",
        "spans",
        "ids",
        "decoded",
    ]

    def run_stage(session, stage):
        docs_df = frame(
            session, [{"doc_id": 1, "lang": "xx", "text": generate_text(9, 40)}]
        ).drop("n_chars")
        docs_df = with_conflicting_columns(docs_df, *conflicting_names)
        return collect_rows(stage(session, docs_df, odd_corpus)), collect_rows(docs_df)

    futures = run_concurrently(
        spark, run_stage, [stage for _, stage in corpus_pipeline.STAGES]
    )
    *filter_results, final_result = (future.result() for future in futures.values())
    assert all(output_rows == input_rows for output_rows, input_rows in filter_results)
    assert [row["round_trips"] for row in final_result[0]] == [True]


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus, output_dir, monkeypatch
):
    calls = []

    def make_stage(name, condition):
        return name, lambda session, docs_df, data_dir: calls.append(
            name
        ) or docs_df.filter(condition)

    stages = [
        make_stage("first", "doc_id < 5"),
        make_stage("second", "raise_error('stopped') IS NULL"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, odd_corpus, output_dir=output_dir)
    stages[1] = make_stage("second", "doc_id > 2")
    assert collect_tuples(
        corpus_pipeline.run(spark, odd_corpus, output_dir=output_dir), "doc_id"
    ) == [(3,), (4,)]
    assert calls == ["first", "second", "second"]
