"""Read and write WARC archives with payload deduplication.

A *capture* consists of a `page_id`, a `url`, a WARC-format `captured_at` timestamp, an `http_head` and a `payload`.
Only the capture headers are shuffled, by payload digest, to find the original of each payload. The originals are joined
back, and every other capture is written as a small revisit record that refers to its original. Reading does the
reverse: revisit records are joined to the responses they refer to. Both joins mitigate skew by distributing heavily
duplicated payloads across many tasks.
"""

import base64
import gzip
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderloom.llm.batches import make_batch_udf, limit_arrow_batch_size
from tenderloom.llm.columns import text_or_empty
from tenderloom.llm.warc_records import (
    HEADER_TERMINATOR,
    format_record,
    parse_records,
    sha1_base32,
)
from tenderloom.operators.first_rows import keep_first
from tenderloom.operators.lookup import lookup
from tenderloom.session import run_concurrently
from tenderloom.storage.filesystem import escape_glob, resolve_hadoop_path
from tenderloom.storage.scratch import stage

RESPONSE = "response"
REVISIT = "revisit"
UNREADABLE = "unreadable"
RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id bigint, url string, captured_at string, "
    "refers_to_record string, payload_digest string, payload_bytes bigint, http_head binary, payload binary"
)

# The WARC standard's profile for a revisit whose payload has the same digest as an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
# SHA-1 is vulnerable to collision attacks, so payloads must also match on a second hash.
_PAYLOAD_KEY = ["digest", "second_hash"]
_RECORD_KEY = ["record_id", "url"]
_COMPRESSION_LEVEL = 3
_BATCH_BYTES = 4 << 20


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages to HTTP 200 captures of their UTF-8 `html` (empty if null), dated `captured_at` or now."""
    payload = text_or_empty("html").cast("binary")
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("captured_at"),
        F.concat(F.lit(header_prefix), F.octet_length(payload).cast("string"))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    records_per_archive: int = 20_000,
) -> None:
    """Write one record per capture to `.warc.gz` files in a new `folder`, each record as a separate gzip member.

    Among captures that share a payload of at least `min_payload_bytes`, the one with the smallest `page_id` is written
    as a response and the rest as revisits. Null ids sort last, and timestamp and URL break ties. Captures equal in all
    of these produce equal records. Smaller payloads are always responses. New record ids are generated. Invalid URI
    characters are percent-encoded, a null or empty URL becomes `about:blank`, and extra columns are ignored.
    """
    payload = F.coalesce("payload", F.lit(b""))
    keyed = captures.select(
        F.struct(
            F.isnull("page_id").alias("no_id"), "page_id", "captured_at", "url"
        ).alias("capture"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.xxhash64(payload).alias("second_hash"),
        "http_head",
        payload.alias("payload"),
    )
    by_payload = keyed.where(F.octet_length("payload") >= min_payload_bytes).groupBy(
        *_PAYLOAD_KEY
    )
    originals = by_payload.agg(
        F.min("capture").alias("original"), F.count("*").alias("count")
    ).where("count > 1")
    joined = lookup(keyed, originals.drop("count"), _PAYLOAD_KEY, spread_by=["capture"])

    is_revisit = F.coalesce(F.col("original") != F.col("capture"), F.lit(False))
    run_id = uuid.uuid4()
    gzip_udf = make_batch_udf(
        captures.sparkSession,
        lambda *columns: _build_gzip_members(run_id, *columns),
        "member binary",
    )
    stored_payload = F.when(~is_revisit, F.col("payload"))
    original = F.when(is_revisit, F.col("original"))
    content = joined.select(
        gzip_udf(stored_payload, "http_head", "digest", "capture", original)[
            "member"
        ].cast("string")
    )
    # Spark's text writer passes bytes through and commits each file once, on any file system and despite task retries.
    # It appends a separator to every row, which here restores the trailing zero byte stripped from each gzip member.
    content.write.options(maxRecordsPerFile=records_per_archive).text(
        folder, compression="none", lineSep="\0"
    )
    _rename_to_warc(captures.sparkSession, folder)


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `folder` as `RECORD_SCHEMA` rows. Files are not split across tasks.

    A response's `payload_digest` and `payload_bytes` are computed from its payload, regardless of its headers.
    A corrupt file yields the records before the corruption and one row whose `record_type` is `unreadable`.
    """
    limit_arrow_batch_size(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    files = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    return files.select("path", "content").mapInArrow(
        lambda batches: _read_record_batches(batches, schema, with_payloads),
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits in `records`, adding `resolved` and `refers_to`, the original's `page_id`.

    A revisit gets the `payload` and `payload_bytes` of the response whose record id it references. If that is missing,
    for example because its archive was rewritten with new ids, the first response with the same digest is used. If
    neither exists, `resolved` is false and these columns stay null.
    """
    records = stage(records.where(F.col("record_type").isin(RESPONSE, REVISIT)))
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    keyed_revisits = _with_original_key(revisits, responses)
    join_keys = F.explode(F.array_compact(F.array("record_id", "payload_digest")))
    original = F.struct("page_id", "payload_bytes", "payload")
    keyed_responses = responses.select(
        *_RECORD_KEY, join_keys.alias("key"), original.alias("original")
    )
    referenced = lookup(
        keyed_responses,
        keyed_revisits.select("key").distinct(),
        ["key"],
        "left_semi",
        _RECORD_KEY,
    ).drop(*_RECORD_KEY)
    originals = keep_first(
        referenced, ["key"], [F.isnull("original.page_id"), "original.page_id"]
    )
    joined = lookup(keyed_revisits, originals, ["key"], spread_by=_RECORD_KEY)
    payload_columns = {
        name: F.col(f"original.{name}") for name in ("payload_bytes", "payload")
    }
    resolution_columns = {
        "resolved": F.isnotnull("original"),
        "refers_to": F.col("original.page_id"),
    }
    enriched_revisits = joined.withColumns(payload_columns | resolution_columns).drop(
        "key", "original"
    )
    return responses.withColumn("resolved", F.lit(True)).unionByName(
        enriched_revisits, allowMissingColumns=True
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> DataFrame:
    """Rewrite the captures in the archives under `source` to the new directory `target`, deduplicating payloads.

    Returns the revisits that were skipped because their response is not in `source`. Requests, metadata and other
    non-capture records are dropped. Nothing is written if any archive is corrupt.
    """
    records = read_archives(spark, source)
    corruption_error = F.raise_error(F.concat(F.lit("Damaged archive: "), "archive"))
    validated_type = F.when(
        F.col("record_type") == UNREADABLE, corruption_error
    ).otherwise(F.col("record_type"))
    captures = resolve_revisits(records.withColumn("record_type", validated_type))
    write_archives(captures.where("resolved"), target, min_payload_bytes)
    return captures.where(~F.col("resolved"))


def _with_original_key(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the join column `key`: the referenced record id if it matches a response, otherwise the payload digest."""
    referenced_ids = revisits.select("refers_to_record").dropna().distinct()
    matched_ids = referenced_ids.intersect(
        responses.select("record_id").distinct()
    ).withColumn("key", F.col("refers_to_record"))
    keyed = lookup(revisits, matched_ids, ["refers_to_record"], spread_by=_RECORD_KEY)
    return keyed.withColumn("key", F.coalesce("key", "payload_digest"))


def _build_gzip_members(run_id: uuid.UUID, *columns: pa.Array) -> tuple[list[bytes]]:
    """Gzip each capture's record and strip the trailing zero byte, the high byte of the gzip length field."""
    members = []
    for row in zip(*(column.to_pylist() for column in columns), strict=True):
        member = gzip.compress(
            _serialize_capture(run_id, *row), _COMPRESSION_LEVEL, mtime=0
        )
        # For records of 16 MiB or more the last byte is non-zero, so append an empty member and strip that instead.
        members.append(
            member + gzip.compress(b"", mtime=0)[:-1] if member[-1] else member[:-1]
        )
    return (members,)


def _serialize_capture(
    run_id: uuid.UUID,
    payload: bytes | None,
    http_head: bytes | None,
    digest: bytes,
    capture: dict,
    original: dict | None,
) -> bytes:
    def make_record_id(metadata: dict) -> str:
        return f"<{uuid.uuid5(run_id, repr((digest, *metadata.values()))).urn}>"

    def encode_target_uri(metadata: dict) -> str:
        return quote(metadata["url"] or _PLACEHOLDER_URL, safe=string.punctuation)

    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": make_record_id(capture),
        "WARC-Date": capture["captured_at"],
        "WARC-Target-URI": encode_target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": encode_target_uri(original),
            "WARC-Refers-To-Date": original["captured_at"],
        }
    return format_record(
        headers, (http_head or b"") + HEADER_TERMINATOR + (payload or b"")
    )


def _rename_to_warc(spark: SparkSession, folder: str) -> None:
    """Rename the newly written part files from `.txt` to `.warc.gz`."""
    filesystem, part_glob = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/part-*.txt"
    )

    def rename(status: JavaObject) -> None:
        path = status.getPath()
        if not filesystem.rename(
            path,
            resolve_hadoop_path(
                spark, f"{path.toString().removesuffix('.txt')}.warc.gz"
            )[1],
        ):
            raise OSError(f"Cannot rename {path.toString()}")

    # Object stores implement a rename as a copy, so run the renames concurrently.
    run_concurrently(spark, rename, filesystem.globStatus(part_glob))


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for row in _parse_archive_rows(content.as_py()):
                rows.append(
                    row
                    | {"archive": path}
                    | ({} if with_payloads else {"payload": None})
                )
                buffered_bytes += len(rows[-1].get("payload") or b"") + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_archive_rows(content: bytes) -> Iterator[dict]:
    try:
        for headers, block in parse_records(content):
            record_type = headers.get("warc-type")
            http_head, _, payload = (
                block.partition(HEADER_TERMINATOR)
                if record_type in (RESPONSE, REVISIT)
                else (None, None, block)
            )
            payload_fields = {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": sha1_base32(payload),
            }
            yield {
                "record_id": headers.get("warc-record-id"),
                "record_type": record_type,
                "page_id": int(headers["page-id"]) if "page-id" in headers else None,
                "url": headers.get("warc-target-uri"),
                "captured_at": headers.get("warc-date"),
                "refers_to_record": headers.get("warc-refers-to"),
                "payload_digest": headers.get("warc-payload-digest", "")
                .rpartition(":")[2]
                .upper()
                or None,
                "http_head": http_head,
            } | ({} if record_type == REVISIT else payload_fields)
    except (ValueError, OSError, EOFError, zlib.error):
        yield {"record_type": UNREADABLE}
