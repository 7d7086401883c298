"""All pages and records here, including the corrupt ones, are synthetic."""

import gzip
import io

import pytest

from tallyhouse.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tallyhouse.llm.warc_format import decode_records
from tests.llm.samples import index_by_id

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "<p>the same café</p>")
        for page_id in range(40, 10, -1)
    ),
    (
        1,
        "http://example.org/a b\r\nWARC-Type: x",
        "looks like\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (2, None, None),
    (3, "http://example.org/empty", ""),
    (4, "http://example.org/long", "long " * 400_000),
    (None, "http://example.org/no-id", "<p>the same café</p>"),
]


def stored(spark, archive_dir):
    return index_by_id(
        resolve_revisits(read_archives(spark, str(archive_dir))), "page_id"
    )


def test_round_trip_deduplicates_payloads(spark, tmp_path):
    pages = spark.createDataFrame(
        [(*page, "x") for page in PAGES + PAGES[-7:]], f"{SCHEMA}, digest string"
    )
    files = write_archives(pages, str(tmp_path), file_bytes=2000).collect()
    records = stored(spark, tmp_path)
    assert {n: bytes(row.payload) for n, row in records.items()} == {
        n: (html or "").encode() for n, _, html in PAGES
    }
    revisits = {
        page_id: row.refers_to
        for page_id, row in records.items()
        if row.record_type == "revisit"
    }
    assert revisits == {3: 2, None: 11} | dict.fromkeys(range(12, 41), 11)
    assert (
        records[2].url is None
        and records[1].url == "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    )
    assert len(files) > 3 and (
        sum(f.responses for f in files),
        sum(f.revisits for f in files),
    ) == (4, 31)

    raw = b"".join(gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir())
    assert raw.count("the same café".encode()) == 1
    assert raw.count(f"WARC-Refers-To: {records[11].record_id}\r\n".encode()) == 30
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_small_payloads_remain_responses_until_archives_are_deduplicated(
    spark, tmp_path
):
    write_archives(
        spark.createDataFrame(PAGES, SCHEMA),
        str(tmp_path / "raw pages"),
        min_payload_bytes=100,
    )
    deduplicate_archives(spark, str(tmp_path / "raw pages"), str(tmp_path / "lean"))
    before = stored(spark, tmp_path / "raw pages")
    after = stored(spark, tmp_path / "lean")
    assert [
        sum(row.record_type == "revisit" for row in rows.values())
        for rows in (before, after)
    ] == [0, 31]
    assert after.keys() == before.keys()
    assert all(
        (row.url, row.payload) == (before[page_id].url, before[page_id].payload)
        for page_id, row in after.items()
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archives(
            spark.createDataFrame([], SCHEMA), str(tmp_path / "none")
        ).count()
        == 0
    )
    assert stored(spark, tmp_path / "none") == {}


def test_orphaned_revisit_is_unresolved_and_fails_deduplication(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "foreign.warc").write_bytes(warcinfo + revisit)
    (record,) = stored(spark, tmp_path).values()
    assert (record.payload_digest, record.payload, record.refers_to_record) == (
        "ABC",
        None,
        None,
    )
    with pytest.raises(ValueError, match="not in"):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "lean"))


@pytest.mark.parametrize(
    "fault",
    [b"Content-Length: 9", b"Content-Length: 2\r\nWARC-Payload-Digest: sha1:ABC"],
)
def test_rejects_corrupt_records(fault):
    with pytest.raises(ValueError):
        list(
            decode_records(
                io.BytesIO(
                    b"WARC/1.1\r\nWARC-Type: response\r\n" + fault + b"\r\n\r\nhi"
                )
            )
        )
