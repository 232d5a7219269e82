"""A content-addressed archive of WARC records (ISO 28500).

A record is split into its `head`, the exact bytes of its WARC header and any HTTP header, and its `body`, the rest of
its block. The archive has two tables: `payloads` stores deduplicated bodies keyed by SHA-256, and `heads` stores every
record's head with its payload digest. Joining the two restores each record byte for byte.

Digests are verified on both write and read. Bodies are compared by content during deduplication, so a hash collision
fails the commit, and every stored payload is rehashed when it is read.
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    sha2,
    substring_index,
    when,
)

from gleanery.functions.expressions import is_true
from gleanery.llm.arrays import Batches, coalesce_batches
from gleanery.llm.text import text_or_empty
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import checkpoint
from gleanery.sources.store import TableStore

HEADS, PAYLOADS = "heads", "payloads"

# Constants defined by the WARC 1.1 format.
_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    archive: TableStore,
    batch_id: str,
    capture_time: str,
    min_revisit_bytes: int = 100,
) -> None:
    """Commit a record for each row of `pages` (`page_id`, `url`, `html`), unless `batch_id` is already committed.

    Records are dated `capture_time` (ISO 8601). Among pages with identical payloads of at least `min_revisit_bytes`,
    the smallest id becomes a response record and the others become revisit records of it, without a body. This uses
    only digests and lengths, so payloads are shuffled once regardless of how many are duplicates.

    Null html becomes an empty payload and a null URL becomes 'about:blank'. Whitespace in URLs is percent-encoded.
    A page with a null id is always a response, duplicate rows produce identical records, and other columns are
    ignored. Empty input produces no records.
    """
    if batch_id in archive.batches:
        return
    captures = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    meta_cols = {"digest": sha2("payload", 256), "size": length("payload")}
    metadata = checkpoint(captures.withColumns(meta_cols).drop("payload"))
    _commit(
        _build_page_heads(metadata, capture_time, min_revisit_bytes),
        captures.select("payload"),
        archive,
        batch_id,
    )


def add_to_archive(records: DataFrame, archive: TableStore, batch_id: str) -> None:
    """Commit `records` (`head`, `body`), unless `batch_id` is already committed. A null body is treated as empty.

    Only bodies not yet in the archive are stored. A revisit record without a body references a payload by the
    hexadecimal SHA-256 in its header.
    """
    if batch_id in archive.batches:
        return
    body = coalesce("body", lit(b""))
    header_digest = regexp_substr(
        header_field("WARC-Payload-Digest"), lit("(?<=^sha256:)[0-9a-f]{64}$")
    )
    revisit_digest = when(
        (length(body) == 0) & (header_field("WARC-Type") == "revisit"), header_digest
    )
    digest = coalesce(revisit_digest, sha2(body, 256))
    heads = records.select(
        "head", digest.alias("digest"), revisit_digest.isNull().alias("own")
    )
    _commit(heads, records.select(body.alias("payload")), archive, batch_id)


def restore_records(archive: TableStore) -> DataFrame:
    """Return each archived record's exact bytes as `record`, along with its `head`, `digest` and full `payload`.

    The payload is null for a revisit whose original is not archived. A missing or corrupted body raises an error.
    """
    integrity_error = raise_error(
        concat(lit("the archive has lost or altered the payload "), "digest")
    )
    verified_payload = when(
        sha2("payload", 256) == col("digest"), col("payload")
    ).otherwise(integrity_error)
    joined = lookup_join(
        archive.read(HEADS), archive.read(PAYLOADS), ["digest"], ["head"]
    )
    verified = joined.withColumn(
        "payload", when(col("own") | col("payload").isNotNull(), verified_payload)
    )
    record = when(col("own"), concat("head", "payload")).otherwise(col("head"))
    return verified.select(record.alias("record"), "head", "digest", "payload")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the `record` column to a new directory of gzipped WARC files, one file per partition."""
    records.select(col("record").cast("string")).write.text(
        path, compression="gzip", lineSep=_BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records (`head`, `body`) from plain or gzipped WARC files. Each file, as stored, must fit in task memory."""

    def parse(batches: Batches) -> Batches:
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            records = (
                pa.record_batch({"head": [head], "body": [body]})
                for head, body in _split_records(content)
            )
            yield from coalesce_batches(records, 2**22)

    return (
        spark.read.load(path, "binaryFile")
        .select("content")
        .mapInArrow(parse, "head binary, body binary")
    )


def header_field(name: str, column: str = "head") -> Column:
    """Extract a field from the WARC header at the start of a head or record, or null if it is absent."""
    header = substring_index(col(column).cast("string"), _BLANK_LINE, 1)
    return get(
        regexp_extract_all(header, lit(rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)")),
        0,
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `archive_pages`, or null if it has none."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def _build_page_heads(
    metadata: DataFrame, capture_time: str, min_revisit_bytes: int
) -> DataFrame:
    """Build rows of the `heads` table from page `metadata`: `page_id`, `url` and the payload's `digest` and `size`."""
    originals = (
        metadata.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
        .where("original < latest")
    )
    joined = lookup_join(metadata, originals.drop("latest"), ["digest"], ["page_id"])
    is_revisit = is_true(col("page_id") > col("original"))
    url = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    http = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            coalesce(col("page_id").cast("string"), concat(lit("sha256:"), "digest"))
        ),
        "WARC-Date": capture_time,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    head = concat(_format_header("WARC/1.1", fields), http).cast("binary")
    return joined.select(head.alias("head"), "digest", (~is_revisit).alias("own"))


def _commit(
    heads: DataFrame, incoming_payloads: DataFrame, archive: TableStore, batch_id: str
) -> None:
    """Append `heads` and each distinct `payload` in `incoming_payloads` that is not already stored."""
    unique_payload = when(F.min("payload") == F.max("payload"), F.min("payload"))
    collision_error = raise_error(
        concat(lit("different payloads have the digest "), "digest")
    )
    hashed = incoming_payloads.withColumn("digest", sha2("payload", 256))
    payloads = hashed.groupBy("digest").agg(
        unique_payload.otherwise(collision_error).alias("payload")
    )
    if PAYLOADS in archive.tables:
        payloads = payloads.join(
            archive.read(PAYLOADS).select("digest"), "digest", "anti"
        )
    with archive.commit(batch_id) as commit:
        commit.append(HEADS, heads)
        commit.append(PAYLOADS, payloads)


def _record_id(identifier: Column) -> Column:
    return concat(lit("<urn:page:"), identifier.cast("string"), lit(">"))


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with one line per non-null field."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(_BLANK_LINE))


def _split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Split a WARC file into (head, body) pairs by Content-Length, since a payload may itself look like a record."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    blank_line = _BLANK_LINE.encode()
    while header := stream.readline():
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"a record is cut off or has a wrong length: {header[:200]!r}"
            )
        is_http = (
            re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
            and blank_line in block
        )
        body_start = block.index(blank_line) + len(blank_line) if is_http else 0
        yield header + block[:body_start], block[body_start:]
