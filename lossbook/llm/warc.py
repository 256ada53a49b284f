"""Web archives (WARC 1.1): write pages as captures, read records, and assemble them into transactions.

A capture is a response or revisit record together with the request and metadata records of the same fetch. They
reference each other via ``WARC-Concurrent-To`` and may appear in any order and across files, so they are joined by id.
"""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.files import resolve_folder_uri, resolve_filesystem
from lossbook.llm.frames import (
    arrow_schema,
    broadcast_if_small,
    deduplicate_by_id,
    stored,
)
from lossbook.operators.skew import salted_left_join
from lossbook.sources.files import list_names

WARC_RECORD_SCHEMA = """
    file string, offset long, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, start_line string, fields map<string, string>,
    payload_bytes long, payload_digest string, payload binary, error string
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PARTS = re.compile(r"(?:[^/:]*://(?P<host>[^/?#]*))?(?P<path>[^#]*)")
_MAX_LINE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new shared folder, one ``.warc.gz`` file per task.

    Each page produces a request, a response and a metadata record with its id, each as a separate gzip member.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets the
    response record, and the others get a revisit record that refers to it. Files are committed atomically under
    deterministic names, so task retries are idempotent.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows with a null id are
    dropped, ids are deduplicated, empty input writes no files, and extra columns are ignored.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id"
    )
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    revisits = stored(
        _find_revisits(pages.filter(F.octet_length("payload") >= min_revisit_bytes)),
        "revisits",
    )
    captures = pages.join(broadcast_if_small(revisits, F.lit(32)), "page_id", "left")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_files = captures.mapInArrow(
        partial(_write_file, folder=resolve_folder_uri(spark, folder), date=timestamp),
        "file string",
    )
    output_files.write.format("noop").mode("append").save()


def read_records(
    spark: SparkSession, folder: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder into one ``WARC_RECORD_SCHEMA`` row per record.

    Files are streamed, so they can be any size. ``offset`` is in uncompressed bytes. HTTP messages are split into
    ``start_line``, header ``fields`` and the raw ``payload``; ``application/warc-fields`` blocks also populate
    ``fields``. The length and base32 SHA-1 digest are computed from the payload as read. A corrupt record stops
    parsing of its file and yields one row with only ``file``, ``offset`` and ``error``. A folder without archives
    returns no rows.
    """
    if not list_names(spark, folder):
        return spark.createDataFrame([], WARC_RECORD_SCHEMA)
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    read_partition = partial(
        _read_files,
        fields=arrow_schema(WARC_RECORD_SCHEMA),
        keep_payloads=keep_payloads,
    )
    return paths.mapInArrow(read_partition, WARC_RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per response, revisit or resource record, joined with its concurrent records.

    Columns are ``capture_id``, ``target_uri``, ``date``, ``response``, arrays of ``requests`` and ``metadata`` sorted
    by id, and for a revisit the ``original``: its ``capture_id``, payload length, digest and ``metadata``.
    ``WARC-Concurrent-To`` references are followed in both directions. A capture without concurrent records has empty
    arrays, and a revisit of a missing record has a null ``original``. Orphaned records and records with a null id
    are dropped, ids are deduplicated, empty input returns no rows, and extra columns are ignored.
    """
    records = records.select(*arrow_schema(WARC_RECORD_SCHEMA).names)
    records = deduplicate_by_id(stored(records, "archive-records"), "record_id")
    is_capture = F.col("record_type").isin("response", "revisit", "resource")
    captures = records.filter(is_capture).withColumnRenamed("record_id", "capture_id")
    concurrent_records = records.filter(
        F.col("record_type").isin("request", "metadata")
    )

    capture_refs = captures.select(
        "capture_id", F.explode("concurrent_to").alias("record_id")
    )
    record_structs = concurrent_records.select(
        "record_id",
        "record_type",
        _concurrent_record_struct().alias("record"),
        "concurrent_to",
    )
    inbound_links = record_structs.withColumn("capture_id", F.explode("concurrent_to"))
    outbound_links = salted_left_join(
        capture_refs, record_structs, "record_id", "capture_id"
    )
    records_by_capture = (
        inbound_links.unionByName(outbound_links)
        .groupBy("capture_id")
        .agg(
            _collect_records_of_type("request", "requests"),
            _collect_records_of_type("metadata"),
        )
    )
    records_by_capture = stored(records_by_capture, "capture-companions")

    revisits = captures.filter("record_type = 'revisit'").select(
        "capture_id", "refers_to"
    )
    capture_details = captures.select(
        "capture_id", "payload_bytes", "payload_digest"
    ).join(records_by_capture, "capture_id", "left")
    original = F.struct(
        "capture_id", "payload_bytes", "payload_digest", _restore_field_maps("metadata")
    ).alias("original")
    originals = capture_details.select(F.col("capture_id").alias("refers_to"), original)
    resolved_revisits = salted_left_join(
        revisits, originals, "refers_to", "capture_id"
    ).drop("refers_to")

    response_cols = [
        "record_type",
        "refers_to",
        "start_line",
        "fields",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    return (
        captures.join(records_by_capture, "capture_id", "left")
        .join(resolved_revisits, "capture_id", "left")
        .select(
            *[
                "capture_id",
                "target_uri",
                "date",
                F.struct(*response_cols, "file", "offset").alias("response"),
            ],
            *[
                _restore_field_maps("requests"),
                _restore_field_maps("metadata"),
                "original",
            ],
        )
    )


def extract_page_id(metadata_col: str) -> Column:
    """Extract the page id written by ``write_archives`` from a column of metadata records."""
    return F.get(metadata_col, 0)["fields"]["page-id"].try_cast("long")


def _concurrent_record_struct() -> Column:
    """Build a record struct with ``fields`` as map entries, because Spark cannot deduplicate or sort maps."""
    return F.struct(
        "record_id", "start_line", F.map_entries("fields").alias("fields"), "payload"
    )


def _collect_records_of_type(record_type: str, output_col: str | None = None) -> Column:
    records = F.collect_set(
        F.when(F.col("record_type") == record_type, F.col("record"))
    )
    return F.sort_array(F.array_distinct(records)).alias(output_col or record_type)


def _restore_field_maps(col_name: str) -> Column:
    records = F.transform(
        col_name,
        lambda record: record.withField("fields", F.map_from_entries(record["fields"])),
    )
    return F.coalesce(records, F.array()).alias(col_name)


def _find_revisits(pages: DataFrame) -> DataFrame:
    digests = stored(
        pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        "payload-digests",
    )
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    with_originals = salted_left_join(
        digests, digest_groups.filter("copies > 1"), "digest", "page_id"
    )
    return with_originals.filter("original != page_id").select("page_id", "original")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 64)
        for page in batch.slice(i, 64).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, path = resolve_filesystem(folder)
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{uuid4().hex}.open"
    headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        sink.write(
            _serialize_record(
                "warcinfo",
                f"{folder}/{filename}",
                date,
                headers,
                b"format: WARC File Format 1.1\r\n",
            )
        )
        for page in chain([first_page], pages):
            sink.write(_serialize_capture(folder, date, **page))
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"file": [filename]})


def _serialize_capture(
    folder: str,
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    id_seed, target_uri = f"{folder}#{page_id}", quote(
        url or "about:blank", safe="%/:?#[]@!$&'()*+,;="
    )
    host, path = _URL_PARTS.match(target_uri).group("host", "path")
    http_request = (
        f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host or ''}\r\n\r\n".encode()
    )
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    response_headers = {
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        response_record = _serialize_record(
            "response", id_seed, date, response_headers, http_header.encode() + payload
        )
    else:
        response_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("response", f"{folder}#{original}"),
        }
        response_record = _serialize_record(
            "revisit",
            id_seed,
            date,
            response_headers | {"WARC-Truncated": "length"},
            http_header.encode(),
        )

    capture_id = _record_id("response" if original is None else "revisit", id_seed)
    concurrent_headers = {
        "WARC-Target-URI": target_uri,
        "WARC-Concurrent-To": capture_id,
    }
    request_record = _serialize_record(
        "request",
        id_seed,
        date,
        concurrent_headers | {"Content-Type": "application/http; msgtype=request"},
        http_request,
    )
    metadata = f"page-id: {page_id}\r\n".encode()
    return (
        request_record
        + response_record
        + _serialize_record(
            "metadata",
            id_seed,
            date,
            concurrent_headers | {"Content-Type": "application/warc-fields"},
            metadata,
        )
    )


def _serialize_record(
    record_type: str, id_seed: str, date: str, headers: Mapping[str, str], block: bytes
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_type, id_seed),
        "WARC-Date": date,
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**required_headers, **headers}.items()
    )
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        b"".join([header_bytes, block, b"\r\n\r\n"]), level=3, wbits=16 + zlib.MAX_WBITS
    )


def _record_id(record_type: str, id_seed: str) -> str:
    """Derive a deterministic id from the folder and page, so a task can reference records written by other tasks."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{id_seed}/{record_type}')}>"


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _read_files(
    batches: Iterator[pa.RecordBatch], fields: pa.Schema, keep_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = resolve_filesystem(quote(path, safe="/:@"))
        with fs.open_input_stream(fs_path, compression=None) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if path.endswith(".gz")
                else BufferedReader(raw)
            )
            for row in _parse_records(stream):
                buffered_bytes += 512 + row.get("payload_bytes", 0)
                rows.append(
                    row
                    | {
                        "file": path,
                        "payload": row.get("payload") if keep_payloads else None,
                    }
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, fields)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, fields)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    offset = 0
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            header_lines = [line]
            if line.strip():
                if not line.startswith(b"WARC/"):
                    raise ValueError("no record starts here")
                while header_lines[-1].rstrip(b"\r\n"):
                    header_lines.append(stream.readline(_MAX_LINE_BYTES))
                headers = _parse_named_fields(b"".join(header_lines[1:]))
                length = int(headers.get("content-length", ""))
                if length < 0 or len(block := _read_up_to(stream, length)) < length:
                    raise ValueError("the record is cut off")
                yield {"offset": offset, **_record_to_row(headers, block)}
                offset += length
            offset += sum(map(len, header_lines))
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
        yield {"offset": offset, "error": str(exc)}


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the file's size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_named_fields(text: bytes) -> dict[str, str]:
    """Parse ``Name: value`` lines, lowercasing names, unfolding continuation lines and comma-joining repeats."""
    fields: dict[str, str] = {}
    name = None
    for line in text.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")) and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _record_to_row(headers: Mapping[str, str], block: bytes) -> dict:
    content_type = headers.get("content-type", "").lower()
    start_line = None
    fields = b""
    payload = block
    if content_type.startswith("application/http"):
        http_header, payload = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
        first_line, _, fields = http_header.partition(b"\n")
        start_line = first_line.decode(errors="replace").strip()
    elif content_type.startswith("application/warc-fields"):
        fields = block
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": re.findall(r"<[^>]*>", headers.get("warc-concurrent-to", "")),
        "refers_to": headers.get("warc-refers-to"),
        "start_line": start_line,
        "fields": _parse_named_fields(fields),
        "payload_bytes": len(payload),
        "payload_digest": _digest(payload),
        "payload": payload,
    }
