"""Write pages to WARC archives, read their records, and assemble the records into captures.

A crawler stores each fetch as request, response and metadata records. They reference each other
through ``WARC-Concurrent-To`` and need not be adjacent, or even in the same file. Joining on those
identifiers reassembles them into one nested row per capture.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.core.storage import join_path
from foldcast.core.tables import materialize, write_new_table
from foldcast.llm.support.files import (
    content_addressed_name,
    open_stream,
    write_atomically,
    create_task_folder,
)
from foldcast.llm.support.tasks import (
    ROW_BYTES,
    SLICE_BYTES,
    Batches,
    Columns,
    column,
    map_batches,
    slices,
    repartition_small_texts,
    sanitize_text_column,
)
from foldcast.llm.warc_records import (
    LINE_END,
    Record,
    WarcError,
    compress_record,
    format_fields,
    parse_fields,
    read_records,
    split_http,
)
from foldcast.operators.lookup import MaterializedLookup

# A capture with more request and metadata records than this is split across multiple rows.
MAX_NESTED_RECORDS = 1_000

_RECORDS_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, target_uri string,"
    " date string, refers_to string, start_line string, headers map<string, string>,"
    " payload_bytes long, payload_digest string, payload binary"
)

# Values defined by the WARC specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_TYPE = "application/http"
_FIELDS_TYPE = "application/warc-fields"

_NOT_IN_URIS = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_TARGET = re.compile(r"(?:[^/?#]*://([^/?#]*))?([^#]*)")
_IDENTIFIER = re.compile(r"[^<>,\s]+")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write each page as a request, a response and a metadata record containing the page id.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id stores the payload, and the others get a revisit record that references it.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Pages with a null id
    are never deduplicated. Record ids are derived from the id, URL and content, so duplicate rows
    read back as one capture. Other columns are ignored, and empty input produces no archives.
    Fails if the folder already contains a manifest.

    Returns:
        The manifest, which Spark commits last to ``<folder>/manifest``: the ``path`` and
        ``n_pages`` of each file in ``<folder>/archives`` that belongs to the output.
    """
    payloads_df = pages.select(
        column(id_col).cast("long").alias("id"),
        F.when(column(url_col).isNull(), "about:blank")
        .otherwise(sanitize_text_column(url_col))
        .alias("url"),
        F.coalesce(column(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    canonical_df = (
        payloads_df.where(f"id IS NOT NULL AND length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(F.min(F.struct("id", "url")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .selectExpr("digest", "first.id AS first_id", "first.url AS first_url")
    )
    joined_df = MaterializedLookup.of(canonical_df, ["digest"]).join(
        repartition_small_texts(payloads_df)
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_dir = create_task_folder(pages.sparkSession, join_path(folder, "archives"))
    write = partial(
        _write_archives, folder_uri=output_dir, date=date, archive_bytes=archive_bytes
    )
    manifest_df = map_batches(joined_df, write, "path string, n_pages long")
    return write_new_table(manifest_df, join_path(folder, "manifest"))


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder or a glob pattern."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(pattern).select(F.col("_metadata.file_path").alias("path"))


def read_warc(archives: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Stream the files listed in the ``path`` column into a materialized table of records.

    ``start_line`` and ``headers`` come from the HTTP message; for a metadata block, ``headers``
    holds its fields. ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the
    bytes read, and are null for revisit records. Records are not deduplicated. A corrupt file
    fails the job with an error that includes its path.
    """

    def read_archives(batches: Batches) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                yield from _read_archive(path, keep_payloads)
            except (WarcError, OSError) as error:
                raise WarcError(f"cannot read {path}: {error}") from error

    paths_df = archives.select("path").dropna().distinct()
    partitioned_df = paths_df.repartitionByRange(max(paths_df.count(), 1), "path")
    return materialize(
        map_batches(partitioned_df, read_archives, _RECORDS_SCHEMA), "warc-records"
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    A capture consists of a primary record (response, revisit or resource), which provides its id,
    and the secondary records (request and metadata) linked to it in either direction, directly or
    transitively. A secondary record linked to several primary records is assigned to the nearest,
    with ties broken by the lowest id. One linked to none forms a capture with a null response.
    Records are deduplicated by id, and other record types are ignored.

    ``part`` is 0, except in the additional rows of a capture that is too large for one row.
    """
    record_struct = F.struct(*records.columns)
    primary_df = records.where("record_type IN ('response', 'revisit', 'resource')")
    secondary_df = records.where("record_type IN ('request', 'metadata')")

    assigned_df = (
        secondary_df.dropDuplicates(["record_id"])
        .join(_resolve_capture_ids(primary_df, secondary_df), "record_id", "left")
        .select(
            F.coalesce("capture_id", "record_id").alias("capture_id"),
            record_struct.alias("record"),
        )
    )
    assigned_df = materialize(assigned_df, "warc-companions")
    oversized_df = (
        assigned_df.groupBy("capture_id")
        .agg(F.ceil(F.count("*") / MAX_NESTED_RECORDS).alias("parts"))
        .where("parts > 1")
    )
    part = F.expr("int(coalesce(pmod(xxhash64(record.record_id), parts), 0)) AS part")
    nested_df = (
        MaterializedLookup.of(oversized_df, ["capture_id"])
        .join(assigned_df)
        .select("capture_id", part, "record")
        .union(
            primary_df.dropDuplicates(["record_id"]).select(
                "record_id", F.lit(0), record_struct
            )
        )
        .groupBy("capture_id", "part")
        .agg(F.collect_list("record").alias("all"))
        .withColumn("all", F.array_sort("all", _compare_record_ids))
    )
    return nested_df.selectExpr(
        "capture_id",
        "part",
        "get(filter(all, r -> r.record_type NOT IN ('request', 'metadata')), 0) AS response",
        "filter(all, r -> r.record_type = 'request') AS requests",
        "filter(all, r -> r.record_type = 'metadata') AS metadata",
    )


def _compare_record_ids(first: Column, second: Column) -> Column:
    return F.when(first["record_id"] < second["record_id"], -1).otherwise(1)


def _resolve_capture_ids(primary_df: DataFrame, secondary_df: DataFrame) -> DataFrame:
    """Map each reachable secondary ``record_id`` to its ``capture_id`` by breadth-first search."""
    records = primary_df.union(secondary_df)
    edges_df = records.selectExpr("record_id AS one", "explode(concurrent_to) AS two")
    edges_df = edges_df.selectExpr(
        "stack(2, one, two, two, one) AS (record_id, reached)"
    )

    pending_df = secondary_df.select("record_id")
    frontier_df = primary_df.selectExpr(
        "record_id", "record_id AS capture_id"
    ).distinct()
    resolved_df = frontier_df.limit(0)
    while True:
        frontier_df = materialize(
            edges_df.join(
                frontier_df.withColumnRenamed("record_id", "reached"), "reached"
            )
            .groupBy("record_id")
            .agg(F.min("capture_id").alias("capture_id"))
            .join(pending_df, "record_id", "left_semi"),
            "warc-owners",
        )
        resolved_df = resolved_df.union(frontier_df)
        pending_df = materialize(
            pending_df.join(frontier_df, "record_id", "left_anti"), "warc-waiting"
        )
        if pending_df.isEmpty() or frontier_df.isEmpty():
            return resolved_df


def _make_record_id(
    record_type: str, page_id: int | None, url: str, digest: str
) -> str:
    id_hash = hashlib.sha256(
        f"{record_type} {page_id} {digest} {url}".encode()
    ).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=id_hash[:16], version=5)}>"


def _serialize_page_records(page: dict, date: str) -> bytes:
    page_id = page["id"]
    url = page["url"]
    digest = page["digest"]
    payload = page["payload"]
    uri = _NOT_IN_URIS.sub(lambda match: quote(match[0]), url)
    response_id = _make_record_id("response", page_id, url, digest)

    def build_record(
        record_type: str,
        content_type: str,
        block: bytes,
        *extra_fields: tuple[str, str],
    ) -> bytes:
        is_secondary = record_type in ("request", "metadata")
        record_id = (
            _make_record_id(record_type, page_id, url, digest)
            if is_secondary
            else response_id
        )
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Concurrent-To", response_id if is_secondary else None),
            ("Content-Type", content_type),
        ]
        return compress_record([*fields, *extra_fields], block)

    host, target = _HOST_AND_TARGET.match(uri).groups("")
    request = (
        f"GET /{target.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    response_head = b"".join(
        [b"HTTP/1.1 200 OK", LINE_END, format_fields(headers), LINE_END]
    )

    record_type, payload_fields = "response", [
        ("WARC-Payload-Digest", f"sha256:{digest}")
    ]
    if page_id is not None and page["first_id"] not in (None, page_id):
        canonical_id = _make_record_id(
            "response", page["first_id"], page["first_url"], digest
        )
        payload_fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", canonical_id),
        ]
        record_type, payload = "revisit", b""
    return (
        build_record("request", f"{_HTTP_TYPE}; msgtype=request", request)
        + build_record(
            record_type,
            f"{_HTTP_TYPE}; msgtype=response",
            response_head + payload,
            *payload_fields,
        )
        + build_record("metadata", _FIELDS_TYPE, format_fields([("page-id", page_id)]))
    )


def _write_archives(
    batches: Batches, folder_uri: str, date: str, archive_bytes: int
) -> Iterator[Columns]:
    pages = (page for batch in slices(batches) for page in batch.to_pylist())
    while True:
        buffer, n_pages = bytearray(), 0
        while len(buffer) < archive_bytes and (page := next(pages, None)) is not None:
            buffer += _serialize_page_records(page, date)
            n_pages += 1
        if not n_pages:
            return
        path = join_path(folder_uri, f"{content_addressed_name(buffer)}.warc.gz")
        write_atomically(path, buffer)
        yield [path], [n_pages]


def _read_archive(path: str, keep_payloads: bool) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    with open_stream(path) as stream:
        for index, record in enumerate(
            read_records(io.BufferedReader(stream, SLICE_BYTES))
        ):
            rows.append(_record_to_row(record, f"{path}#{index}", keep_payloads))
            batch_bytes += ROW_BYTES + len(record.block) * keep_payloads
            if batch_bytes >= 4 * SLICE_BYTES:
                yield list(zip(*rows))
                rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _record_to_row(record: Record, fallback_id: str, keep_payload: bool) -> tuple:
    fields, payload = record
    start_line = headers = None
    if fields.get("content-type", "").startswith(_HTTP_TYPE):
        start_line, headers, payload = split_http(record.block)
    elif fields.get("content-type", "").startswith(_FIELDS_TYPE):
        headers = parse_fields(record.block)

    record_type = fields.get("warc-type")
    payload_values = (
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        payload if keep_payload else None,
    )
    return (
        fields.get("warc-record-id", fallback_id).strip("<>"),
        record_type,
        _IDENTIFIER.findall(fields.get("warc-concurrent-to", "")),
        fields.get("warc-target-uri", "").strip("<>") or None,
        fields.get("warc-date"),
        fields.get("warc-refers-to", "").strip("<>") or None,
        start_line,
        headers,
        *((None, None, None) if record_type == "revisit" else payload_values),
    )
