from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from gridops.llm.queries import archived_pages
from gridops.llm.seekable_zstd import SeekableReader
from gridops.llm.warc import read_archive, read_index, write_archive
from tests.llm.corpus import frame, generate_text, specified, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

# Synthetic pages; the last one mimics a WARC record boundary.
HTML_BODIES = [
    *(generate_text(seed, 100) for seed in range(8)),
    "x" * 99,
    "é" * 50,
    None,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0",
]
PAGES = [
    {"page_id": n, "url": f"https://example.org/{n}", "html": html}
    for n, html in enumerate(HTML_BODIES * 3)
]


@pytest.fixture
def archive(spark, tmp_path):
    pages_df = with_conflicting_columns(
        frame(spark, PAGES, "pages"), "digest", "payload", "refers_to"
    ).coalesce(1)
    write_archive(
        pages_df,
        str(tmp_path / "web archive"),
        captured=datetime(2024, 6, 1, tzinfo=UTC),
        frame_bytes=3000,
    )
    return str(tmp_path / "web archive")


def test_records_match_spec(spark, corpus):
    assert_same_rows(archived_pages(spark, corpus), specified(corpus, "archived_pages"))


def test_pages_round_trip_including_revisit_records(spark, archive):
    records = {
        record["record_id"]: record
        for record in collect_rows(read_archive(spark, archive))
    }
    restored_pages = {
        (
            record["page_id"],
            record["url"],
            records[record["refers_to_record"] or record_id]["payload"],
        )
        for record_id, record in records.items()
    }
    assert restored_pages == {
        (page["page_id"], page["url"], (page["html"] or "").encode()) for page in PAGES
    }
    assert (
        sum(record["record_type"] == "revisit" for record in records.values()) == 2 * 9
    )


def test_bundle_is_standard_zstd_stream_of_warc_records(archive):
    (bundle,) = Path(archive, "bundles").iterdir()
    stream = zstandard.open(bundle).read()
    record_count = 0
    while stream:
        header, _, rest = stream.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-06-01T00:00:00Z" in header
        )
        stream = rest[int(header.rpartition(b"Content-Length: ")[2]) + 4 :]
        record_count = record_count + 1
    assert record_count == len(PAGES)


def test_record_lookup_reads_only_its_own_frame(spark, archive):
    (bundle,) = Path(archive, "bundles").iterdir()
    # Deliberately corrupt the first frame.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    (record,) = collect_rows(
        read_archive(spark, archive, read_index(spark, archive).filter("page_id = 7"))
    )
    assert record["payload"].decode() == HTML_BODIES[7]
    with pytest.raises(zstandard.ZstdError):
        SeekableReader(pa.OSFile(str(bundle))).frame(0)


def test_rejects_truncated_bundle_and_existing_archive(spark, archive):
    (bundle,) = Path(archive, "bundles").iterdir()
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(bundle.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_archive(frame(spark, PAGES, "pages"), archive)
