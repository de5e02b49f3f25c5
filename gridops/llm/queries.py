"""Predefined jobs over a data directory containing the `documents`, `benchmark` and `pages` tables.

Each job applies one operator to a full table and returns a compact row per input row. Large results are
replaced with digests so that two runs or two corpora are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.llm.byte_bpe import with_round_trip
from gridops.llm.decontamination import with_benchmark_matches
from gridops.llm.identifier_rules import RULES
from gridops.llm.jaccard_join import JaccardJoin
from gridops.llm.language_id import train_profiles, with_language
from gridops.llm.packing import CAPACITY, split_into_pieces, assign_sequence_positions
from gridops.llm.personal_data import with_personal_data
from gridops.llm.token_counts import with_token_counts
from gridops.llm.token_shards import read_token_shards, write_token_shards
from gridops.llm.tokenizing import resolve_tokenizer_path
from gridops.llm.warc import read_archive, write_archive
from gridops.session import resolve_output_dir
from gridops.sources.tables import Tables

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a count and digest of the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length(F.col("item_ids")).alias("n_items"),
        _array_digest(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts and a digest of the rule-based spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_rule_matches(kind: str) -> Column:
        return _array_length(
            F.filter(rule_matches, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    rule_matches = F.filter("spans", lambda span: span["found_by"] == "rule")
    return with_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_rule_matches(rule.kind) for rule in RULES),
        _array_digest(format_spans(rule_matches)).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each page's record metadata."""
    archive_dir = resolve_output_dir(spark, output_dir, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(folds=4, fold=2), "text", "lang"
    )
    profiles = train_profiles(docs.filter(~F.col("held_out")))
    return with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_tokens: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `max_tokens`."""
    docs = with_token_counts(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded bytes."""
    docs = with_round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir),
    )
    return docs.select(
        "doc_id",
        _array_length(F.col("ids")).alias("n_tokens"),
        _array_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    end_id: int = 2,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    shard_dir = resolve_output_dir(spark, output_dir, "token-shards")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_shards(
        read_table(spark, data_dir, "documents"), shard_dir, tokenizer_path, end_id
    )
    stored_docs = read_token_shards(spark, shard_dir, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = CAPACITY,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of `capacity` tokens, and report each piece's source, checksum and position."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    pieces = split_into_pieces(docs, tokenizer_path, end_id, max_tokens=capacity)
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequence_positions(checksummed, capacity=capacity)


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold, based on the CRC32 of their id. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _array_length(values: Column) -> Column:
    return F.size(values).cast("long")


def _array_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)
