import pytest

from tests.llm.corpus import make_edge_case_documents, generate_text, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    documents = [
        row | {"lang": "xx" if index % 3 else None}
        for index, row in enumerate(make_edge_case_documents())
    ]
    benchmark_texts = [
        generate_text(1, 25),
        generate_text(1, 12),
        "Two words",
        "again " * 12,
        "",
        None,
        "...",
        generate_text(2, 15),
        generate_text(2, 15),
    ]
    benchmark = [
        {"item_id": item_id, "text": text}
        for item_id, text in zip([10, 9, 1, 2, 3, 4, 5, None, 9], benchmark_texts)
    ]
    pages = [
        {"page_id": row["doc_id"], "url": row["text"], "html": row["text"]}
        for row in documents
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=documents,
        benchmark=benchmark,
        pages=pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture(params=["sample_data", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty data directories, which every job must handle."""
    return str(request.getfixturevalue(request.param))
