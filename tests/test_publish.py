import gzip
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridops import jobs
from gridops.sources.bus import parse_meter_messages
from gridops.sources.schemas import ALERT_PAYLOAD, READING_PAYLOAD
from gridops.sources.sinks import SnapshotTable
from gridops.sources.tables import Tables
from gridops.streaming import publish
from gridops.streaming.counters import write_with_counts
from gridops.streaming.job import StreamOptions
from gridops.streaming.publish import build_meter_envelopes
from tests.support import (
    make_alert,
    assert_same_rows,
    time_at,
    delete_last_commit,
    make_reading,
    collect_rows,
    collect_tuples,
)


def totals(spark, output_dir):
    return collect_tuples(SnapshotTable(spark, f"{output_dir}/delivery_totals").read())


def test_every_distinct_row_is_published_once_in_batches_of_at_most_500(
    spark, awkward_data, output_dir
):
    receipts = jobs.meter_message_publish(
        spark, str(awkward_data), output_dir=output_dir
    )
    assert_same_rows(
        receipts.drop("message_id", "batch_id"),
        awkward_data.specified("published_messages"),
    )
    rows = collect_rows(receipts)
    assert len({row["message_id"] for row in rows}) == len(rows) > 1000
    assert max(Counter(row["batch_id"] for row in rows).values()) == 500
    assert totals(spark, output_dir) == [(len(rows), len(rows), 0, 1.0)]


@pytest.mark.parametrize(
    ("origin", "payload"), [("reading", READING_PAYLOAD), ("alert", ALERT_PAYLOAD)]
)
def test_envelopes_round_trip_through_bus_parser(spark, awkward_data, origin, payload):
    tables = Tables(spark, str(awkward_data))
    envelopes = build_meter_envelopes(
        tables["meter_readings"].distinct(), tables["meter_alerts"].distinct()
    )
    parsed_df = parse_meter_messages(
        envelopes.select(F.lit("meter").alias("topic"), F.col("value").alias("body"))
    )
    columns = ["meter_id", "event_time", *payload]
    expected_sql = f"SELECT DISTINCT '{origin}-' || {origin}_id AS message_id, {', '.join(columns)} FROM meter_{origin}s"
    assert_same_rows(
        parsed_df.filter(F.col("message_id").startswith(origin)).select(
            "message_id", *columns
        ),
        awkward_data.query(expected_sql),
    )


def test_failed_batch_is_counted_and_written_to_undelivered_partition(
    spark, data, output_dir
):
    def fail_second_batch(batch_id, envelopes):
        if batch_id == "reading-4":
            raise ConnectionError("the bus is busy")

    data.add(
        meter_readings=[make_reading("M", time_at(), reading_id=i) for i in range(10)]
    )
    jobs.meter_message_publish(
        spark,
        str(data),
        batch_size=4,
        transport=fail_second_batch,
        output_dir=output_dir,
    )
    assert totals(spark, output_dir) == [(10, 6, 4, 0.6)]
    undelivered_df = spark.read.json(f"{output_dir}/outbox/version=1/delivered=false")
    assert collect_tuples(undelivered_df, "messageId") == [
        (f"reading-{i}",) for i in range(4, 8)
    ]


@pytest.mark.parametrize(
    "transport", [None, lambda batch_id, envelopes: None], ids=["folder", "transport"]
)
def test_published_envelopes_are_written_to_compressed_files_of_bounded_size(
    spark, data, output_dir, monkeypatch, transport
):
    monkeypatch.setattr(publish, "ENVELOPES_PER_FILE", 4)
    data.add(
        meter_readings=[make_reading("M", time_at(), reading_id=i) for i in range(50)]
    )
    receipts = jobs.meter_message_publish(
        spark, str(data), transport=transport, output_dir=output_dir
    )
    files = Path(output_dir).glob("outbox/version=1/delivered=true/part-*")
    line_counts = [
        len(gzip.decompress(file.read_bytes()).splitlines()) for file in files
    ]
    assert (sum(line_counts), max(line_counts)) == (50, 4)
    assert collect_tuples(receipts, "origin_id") == [(i,) for i in range(50)]


def test_success_rate_is_one_without_messages(spark, empty_data, output_dir):
    assert (
        collect_rows(
            jobs.meter_message_publish(spark, str(empty_data), output_dir=output_dir)
        )
        == []
    )
    assert totals(spark, output_dir) == [(0, 0, 0, 1.0)]


def test_write_with_counts_scans_input_once(spark, output_dir):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = spark.range(0, 10, numPartitions=1).mapInArrow(count_scans, "id long")
    counts = write_with_counts(
        df,
        lambda observed_df: observed_df.write.parquet(output_dir),
        {"odd": F.col("id") % 2 == 1},
    )
    assert (counts, scan_count.value) == ({"odd": 5}, 1)


def test_relay_counts_are_idempotent_on_replay_and_reported_per_batch(
    spark, data, output_dir
):
    reports = []

    def fail_oversized_or_last_gasp_batch(batch_id, envelopes):
        if len(envelopes) > 4 or any(
            "outage_last_gasp" in envelope for envelope in envelopes
        ):
            raise ConnectionError("the bus is busy")

    def relay_and_get_totals(**tables):
        options = {
            "batch_size": 4,
            "transport": fail_oversized_or_last_gasp_batch,
            "report": reports.append,
        }
        result = jobs.message_relay_stream(
            spark, str(data.add(**tables)), stream=StreamOptions(output_dir), **options
        )
        return collect_tuples(result.filter("total > 0"))

    relay_and_get_totals(
        meter_readings=[make_reading("M", time_at(minute)) for minute in range(9)],
        meter_alerts=[make_alert("M", time_at())],
    )
    delete_last_commit(output_dir)
    assert relay_and_get_totals(
        meter_alerts=[make_alert("M", time_at(20), None)] * 10
    ) == [
        ("all", 20, 19, 1, 0.95),
        ("interval_reading", 9, 9, 0, 1.0),
        ("other", 10, 10, 0, 1.0),
        ("outage_last_gasp", 1, 0, 1, 0.0),
    ]
    outbox_counts_df = (
        spark.read.text(f"{output_dir}/outbox").groupBy("delivered").count()
    )
    assert collect_tuples(outbox_counts_df) == [("false", 1), ("true", 19)]
    assert [
        (r.batch_id, r.newest_arrival, r.counts["all"], r.totals["all"])
        for r in reports
    ] == [
        (0, time_at(8), 10, 10),
        (0, None, 10, 10),
        (1, time_at(20), 10, 20),
    ]


def test_relayed_envelopes_are_compressed_on_disk(spark, data, output_dir):
    data.add(
        meter_readings=[make_reading("M", time_at(i), reading_id=i) for i in range(300)]
    )
    jobs.message_relay_stream(spark, str(data), stream=StreamOptions(output_dir))
    compressed = b"".join(
        file.read_bytes()
        for file in Path(output_dir).glob("outbox/batch=0/delivered=true/part-*")
    )
    decompressed = gzip.decompress(compressed)
    message_ids = [json.loads(line)["messageId"] for line in decompressed.splitlines()]
    assert sorted(message_ids) == sorted(f"reading-{i}" for i in range(300))
    assert len(compressed) < len(decompressed) / 5
