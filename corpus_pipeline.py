"""Preprocess raw documents into token ids for training.

Each stage in `STAGES` takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns, regardless
of their names. Empty input produces empty output, and long texts are never truncated.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.llm.byte_bpe import with_round_trip
from gridops.llm.decontamination import drop_contaminated
from gridops.llm.jaccard_join import JaccardJoin
from gridops.llm.language_id import filter_known_languages, train_profiles
from gridops.llm.personal_data import redact_personal_data
from gridops.llm.queries import BYTE_RANKS_FILE, read_table
from gridops.llm.tokenizing import resolve_tokenizer_path
from gridops.session import build_session, resolve_output_dir
from gridops.sources.sinks import OverwriteTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or share almost no n-grams with any language labelled in `docs`.

    This filters out other scripts and noise. An unknown language in the same script is usually similar enough to pass.
    Duplicate rows are kept or dropped together.
    """
    return filter_known_languages(docs, train_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each connected component of near-duplicate documents.

    Documents are linked at a Jaccard similarity of at least 0.8 over five-word shingles. Duplicate rows are
    reduced to one. Null ids sort last, and all texts without words are kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).one_per_component()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Texts without words are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders. No rows are dropped, and null texts stay null.

    An `n_chars` column is updated to the new length if it is an int or bigint, and left unchanged otherwise.
    """
    redacted_df = redact_personal_data(docs)
    dtype = dict(docs.dtypes).get("n_chars")
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast(dtype))
        if dtype in ("int", "bigint")
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, token count, and whether the ids decode back to the original text.

    Null or empty texts produce no ids. Duplicate rows are kept, and all other columns are dropped.
    """
    encoded_df = with_round_trip(
        docs.select("doc_id", "text"), resolve_tokenizer_path(BYTE_RANKS_FILE)
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("ids").cast("long")
    return encoded_df.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), round_trips.alias("round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each to a Parquet directory named after the stage.

    A directory appears only once its stage completes. Rerun with the same `output_dir` to resume after the
    last completed stage.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        table = OverwriteTable(spark, f"{base_dir}/{name}")
        if not (resuming := resuming and table.exists()):
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and tokenize a table of documents."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets a Parquet folder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, output_dir=arguments.output_dir)
