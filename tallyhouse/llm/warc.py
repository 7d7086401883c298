"""Deduplicated WARC archives: each payload is stored once, and duplicate captures become revisit records.

Only headers are shuffled by payload digest, and they are pre-aggregated, so even a payload that makes up a third of the
crawl causes no skew. Tasks stream records to and from files of bounded size.
"""

import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import to_utf8_bytes
from tallyhouse.llm.frames import id_nulls_last, saved
from tallyhouse.llm.warc_format import decode_records, encode_record
from tallyhouse.sources.files import Folder

HEADER_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORDS_PER_BATCH = 256
BATCH_BYTES = 4 << 20
HEADER_BYTES = 500


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date_col: str | None = None,
    min_payload_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page into ``*.warc.gz`` files; return each file's ``path``, ``responses`` and ``revisits``.

    Payloads of at least ``min_payload_bytes`` are deduplicated by SHA-1: the page with the smallest id is written as
    the response and the others as revisits. Ties are broken by the earliest ``date_col`` (an ISO 8601 string).
    ``folder`` must not already contain archives and must be accessible to all executors through PyArrow. Files only
    become visible once complete, and task retries are idempotent: they write the same bytes under the same name.

    A null payload is treated as empty, a null or empty URL is written as ``about:blank``, and null ids sort last. Rows
    with the same id, URL, date and payload produce a single record. Empty input writes no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names("*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    target.create()
    captures = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.make_valid_utf8(F.col(url_col).cast("string")).alias("url"),
        F.coalesce(
            F.col(date_col) if date_col else F.lit(None), F.lit(UNKNOWN_DATE)
        ).alias("date"),
        to_utf8_bytes(payload_col).alias("payload"),
    )
    captures = captures.withColumns(
        {"digest": F.unhex(F.sha1("payload")), "size": F.length("payload")}
    )
    captures = captures.withColumn(
        "record_id", _record_id("page_id", "url", "date", "digest")
    )

    headers = saved(
        captures.where(F.col("size") >= min_payload_bytes).drop("payload"),
        "warc-headers",
    )
    originals = _first_capture_per_digest(headers, "digest", "url")
    duplicates = headers.join(originals, "digest").where(
        "record_id != original.record_id"
    )
    revisits = duplicates.select("record_id", "original")
    records = (
        captures.repartition("record_id")
        .join(revisits, "record_id", "left")
        .sortWithinPartitions("record_id")
    )
    write_partition = partial(_write_files, target.qualified(), file_bytes)
    return saved(
        records.mapInArrow(
            write_partition, "path string, responses long, revisits long"
        ),
        "warc-files",
    )


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the ``*.warc`` and ``*.warc.gz`` files in a folder.

    The columns are page_id (null for records from other writers), url, date, record_id, record_type and payload_digest
    (base32 SHA-1 without a prefix). Responses also have payload_bytes and, if ``payloads`` is true, payload. A folder
    with no archives returns an empty DataFrame. A corrupt record fails the job.
    """
    schema = (
        HEADER_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else HEADER_SCHEMA
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return files.mapInArrow(partial(_read_files, schema), from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size and payload (if loaded) from the first response with the same digest.

    ``records`` is the output of :func:`read_archives`. Adds ``refers_to`` and ``refers_to_record``, the page_id and
    record_id of that response. Both are null for responses. If a revisit's response is missing from ``records``, both
    are null, as are its size and payload.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    records = saved(
        records.select(*HEADER_SCHEMA.names, *payload_cols[1:]), "warc-records"
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = _first_capture_per_digest(
        records.where(~is_revisit), "payload_digest", "page_id", *payload_cols
    )
    revisits = records.where(is_revisit).join(originals, "payload_digest", "left")
    field_mapping = {"refers_to": "page_id", "refers_to_record": "record_id"} | {
        name: name for name in payload_cols
    }
    resolved = revisits.withColumns(
        {name: F.col("original")[field] for name, field in field_mapping.items()}
    )
    return records.where(~is_revisit).unionByName(
        resolved.drop("original"), allowMissingColumns=True
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, **settings
) -> DataFrame:
    """Rewrite archives with new headers and deduplicated payloads. Raise ``ValueError`` on an orphaned revisit."""
    records = resolve_revisits(read_archives(spark, source))
    if orphan := records.where("payload_bytes IS NULL").select("record_id").first():
        raise ValueError(
            f"Revisit {orphan.record_id} refers to a response that is not in {source}"
        )
    return write_archives(
        records, target, payload_col="payload", date_col="date", **settings
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that a capture keeps the same id across retries."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _first_capture_per_digest(
    headers: DataFrame, digest_col: str, *fields: str
) -> DataFrame:
    """Return the first capture per digest, materialised so that Spark can split skewed keys in the following join."""
    first_capture = F.min(
        F.struct(id_nulls_last("page_id").alias("rank"), "date", "record_id", *fields)
    )
    return saved(
        headers.groupBy(digest_col).agg(first_capture.alias("original")),
        "warc-originals",
    )


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path. Unlike URIs, Spark paths are not percent-encoded."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _write_files(
    folder: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task, (fs, root) = TaskContext.get(), _locate(folder)
    chunks = (
        batch.slice(i, RECORDS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), RECORDS_PER_BATCH)
    )
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    pages = (next(group) for _, group in groupby(rows, itemgetter("record_id")))
    for file_index, first_page in enumerate(pages):
        name = f"pages-{task.partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{root}/_{name}.{task.taskAttemptId()}"
        responses = 0
        revisits = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for page in chain([first_page], pages):
                out.write(encode_record(page))
                responses, revisits = responses + (
                    not page["original"]
                ), revisits + bool(page["original"])
                if out.tell() >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {
                "path": [f"{folder}/{name}"],
                "responses": [responses],
                "revisits": [revisits],
            }
        )


def _read_files(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _locate(uri)
        with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as stream:
            for record in decode_records(stream):
                records.append(record)
                buffered_bytes += HEADER_BYTES + (record["payload_bytes"] or 0)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
