"""Read and write WARC archives as seekable Zstandard bundles, so any record can be fetched by reading one frame.

An archive folder contains ``bundles/*.warc.zst`` and ``index/``, a Parquet table that maps each record id to its
bundle, frame, offset in the frame and length. The index is committed last and is the source of truth for readers.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.llm.batches import map_batches
from gridops.llm.files import (
    create_file,
    require_new_folder,
    open_seekable,
    partition_file_name,
    qualified,
)
from gridops.llm.seekable_zstd import SeekableReader, SeekableWriter
from gridops.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    record_id,
)
from gridops.operators.skew import join_dimension
from gridops.session import checkpoint, shuffle_partitions
from gridops.timeframe import as_utc

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

_FRAMES_PER_READ = 8


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 2**18,
    level: int = 3,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new `folder`, one bundle per partition.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the lowest `page_id` is written as a response record and the rest as revisit records. Null ids
    sort last, and rows tied for the lowest id are all responses. Rows with the same id and payload share a record id.
    Characters that are invalid in a URI are percent-encoded, and an empty URL is read back as null. Other
    columns are ignored, and empty input produces an empty index. A page larger than `frame_bytes` is not split
    across frames, and needs a few times its size in memory.
    """
    folder = require_new_folder(pages.sparkSession, folder)
    date = f"{as_utc(captured or datetime.now(UTC)):%Y-%m-%dT%H:%M:%SZ}"

    def write_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        bundle = partition_file_name(".warc.zst")
        with create_file(f"{folder}/bundles/{bundle}") as sink:
            writer = SeekableWriter(sink, frame_bytes, level)

            def write_record(page: dict) -> dict:
                record = format_record(date, **page)
                frame, offset = writer.append(record)
                id_fields = {
                    "record_id": record_id(page["page_id"], page["digest"]),
                    "page_id": page["page_id"],
                }
                return id_fields | {
                    "bundle": bundle,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }

            for batch in chain([first_batch], batches):
                yield _rows_to_columns(list(map(write_record, batch.to_pylist())))
            writer.finish()

    map_batches(
        _with_revisits(pages, min_revisit_bytes), write_bundle, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those for the given index `entries`, in which case other frames are skipped.

    A revisit record has a null `payload`; its size and digest are those of the response it refers to.
    """
    folder = qualified(spark, folder)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle, bundle_rows in groupby(index_rows, itemgetter("bundle")):
            with open_seekable(f"{folder}/bundles/{bundle}") as source:
                reader = SeekableReader(source)
                for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                    content, byte_ranges = reader.frame(frame), map(
                        itemgetter("offset", "length"), frame_rows
                    )
                    yield _rows_to_columns(
                        [
                            parse_record(content[offset : offset + length])
                            for offset, length in byte_ranges
                        ]
                    )

    locations_df = (read_index(spark, folder) if entries is None else entries).select(
        "bundle", "frame", "offset", "length"
    )
    # The index is tiny compared to the data it references, so fix the partition count to stop AQE coalescing by size.
    partitioned_df = locations_df.repartition(
        shuffle_partitions(spark), "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("bundle", "frame"),
        fetch_records,
        RECORD_SCHEMA,
    )


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicates_df = (
        hashed_df.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = join_dimension(
        hashed_df, checkpoint(duplicates_df), "digest", "page_id"
    )
    return joined_df.withColumn("refers_to", F.nullif("refers_to", "page_id"))


def _rows_to_columns(rows: list[dict]) -> dict[str, list]:
    return {name: [row[name] for row in rows] for name in rows[0]}
