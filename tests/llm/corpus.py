"""Small test corpora. All content is synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.spec_sql import spec_sql

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "conversations": pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1234 ... !!!",
    "  Two   WORDS\n\n\nand\u00a0a no-break space, it's 2024's.  ",
    "ÉTÉ e\u0301te\u0301 İstanbul ΟΔΟΣ Straße 中文没有空格 😀😀 \U00020000 \ufeffmark",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> </s>",
    "nul\x00byte \x1c\x1f\x85 \u2028 \u0301accent",
    "a" * 5000,
    "again " * 3000,
]


def generate_text(
    seed: int, word_count: int, syllables: str = "ka ro mi te su lan or ve di po"
) -> str:
    """Generate `word_count` random words of one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def make_documents(texts: list[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 30_000),
            generate_text(1, 40),
            generate_text(2, 40),
        ]
    )
    duplicates = [
        rows[-1],
        rows[-2] | {"text": generate_text(3, 40)},
        {"doc_id": None, "text": generate_text(1, 40)},
    ]
    return [*rows, *duplicates, {"doc_id": None, "text": None}]


def frame(spark: SparkSession, rows: list[dict], table: str = "documents") -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table])).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the columns `names`, plus columns named like the operators' temporary ones, all set to "mine"."""
    temp_columns = (
        "row",
        "document",
        "number",
        "text_key",
        "salt",
        "pieces",
        "count",
        "first",
        "dotted.name",
    )
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, *temp_columns))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def specified(data_dir: str, name: str) -> list[dict]:
    """Run the SQL specification `name` in DuckDB on the tables in `data_dir` and return the expected rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(spec_sql(name)).to_arrow_table().to_pylist()
