"""Read and write WARC files (ISO 28500) in which each record is a separate gzip member.

Tasks stream files through Arrow filesystems, so memory usage depends on the largest record rather
than the file size. Paths may be local, ``hdfs:``, ``s3a:`` or ``gs:``, and must be accessible from
all executors.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.batches import Batches
from skyledger.llm.tables import stored
from skyledger.sources.files import Folder
from skyledger.sources.shipping import ship_library

MAX_FILE_BYTES = 1 << 30

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_STEP_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 22
_BATCH_BYTES = 1 << 24
_RECORD_SCHEMA = (
    "offset long, length long, intact boolean, record_id string, url string"
)


@dataclass(frozen=True)
class WarcSegment:
    """A byte range of a file: either one record or the corrupt data between readable records.

    ``digest`` is the SHA-256 of the raw stored bytes. Header names are lowercased.
    """

    offset: int
    length: int
    digest: bytes
    intact: bool = False
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes | None = None


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write each row's ``html`` as a resource record in a new ``folder`` and return a manifest.

    The manifest has ``file``, ``records`` and ``bytes`` columns. The writer rolls over to a new
    file on reaching ``max_file_bytes``. ``captured_at`` is a UTC timestamp such as
    ``2025-07-01T00:00:00Z``. Record ids are derived from ``page_id``, ``url`` and ``html``, so
    duplicate rows produce identical records. Null ``html`` is written as an empty block and a null
    ``url`` as ``about:blank``. Each file is committed atomically, and a retried task overwrites its
    own output.
    """
    ship_library(pages_df.sparkSession)
    target = Folder(pages_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    uri = quote(target.qualified(), safe="/:@")

    def write_partition(partition: Batches) -> Batches:
        fs, path = resolve_filesystem(uri)
        fs.create_dir(path)
        rows = (row for batch in partition for row in zip(*batch.columns, strict=True))
        members = (
            build_resource_record(*(value.as_py() for value in row), captured_at)
            for row in rows
        )
        for file_idx, first_member in zip(count(), members):
            file_name = (
                f"part-{TaskContext.get().partitionId():05}-{file_idx:05}.warc.gz"
            )
            temp_path, n_records = f"{path}/.{uuid4().hex}", 0
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    n_records, file_size = n_records + 1, stream.tell()
                    if file_size >= max_file_bytes:
                        break
            fs.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch(
                {"file": [file_name], "records": [n_records], "bytes": [file_size]}
            )

    input_df = pages_df.select(
        "page_id", make_valid_utf8("url"), col("html").cast("binary")
    )
    return stored(
        input_df.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def build_resource_record(
    page_id: object, url: str | None, html: bytes | None, captured_at: str
) -> bytes:
    """Serialize a page as a gzip-compressed WARC resource record."""
    block = html or b""
    url = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    digest = hashlib.sha256(block).hexdigest()
    id_hash = hashlib.sha256(f"{page_id} {digest} {url}".encode()).digest()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{UUID(bytes=id_hash[:16], version=5).urn}>\r\n"
        f"WARC-Date: {captured_at}\r\n"
        f"WARC-Target-URI: {url}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(block)}"
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP_FORMAT
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``scan_warc`` rows with each record's ``headers`` and content ``block``."""

    def extract_content(segment: WarcSegment) -> dict:
        return {"headers": segment.headers, "block": segment.block}

    return scan_warc(
        spark, folder, extract_content, "headers map<string, string>, block binary"
    )


def scan_warc(
    spark: SparkSession,
    folder: str,
    extract_columns: Callable[[WarcSegment], dict],
    schema: str,
) -> DataFrame:
    """Return one row per segment of every ``*.warc.gz`` file under ``folder``, recursively.

    Rows have ``file``, ``offset``, ``length``, ``intact``, ``record_id`` and ``url``, plus the
    columns in ``schema``, which ``extract_columns`` supplies. The result is empty if the folder
    does not exist.
    """
    ship_library(spark)
    schema = StructType.fromDDL(f"file string, {_RECORD_SCHEMA}, {schema}")
    source = Folder(spark, folder)
    arrow_schema = to_arrow_schema(schema)
    if not source.exists():
        return spark.createDataFrame(arrow_schema.empty_table(), schema)
    root_uri = quote(source.qualified(), safe="/:@")

    def scan_partition(partition: Batches) -> Batches:
        for uri in (uri for batch in partition for uri in batch["path"].to_pylist()):
            (fs, path), rows, batch_bytes = resolve_filesystem(uri), [], 0
            relative_path = path.removeprefix(f"{resolve_filesystem(root_uri)[1]}/")
            with fs.open_input_file(path) as file:
                for segment in iter_segments(file):
                    rows.append(
                        {"file": relative_path}
                        | _summarize_segment(segment)
                        | extract_columns(segment)
                    )
                    if (
                        batch_bytes := batch_bytes
                        + segment.length
                        + len(segment.block or b"")
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files_df = spark.read.format("binaryFile").options(**options).load(folder)
    return files_df.select(col("_metadata.file_path").alias("path")).mapInArrow(
        scan_partition, schema
    )


def iter_segments(file: pa.NativeFile) -> Iterator[WarcSegment]:
    """Yield records and corrupt byte ranges that together cover the entire file.

    After corrupt data, reading resumes at the next readable record.
    """
    reader = _BufferedReader(file)
    offset = 0
    last_end = 0
    while last_end < reader.size:
        record = _read_record_at(reader, offset)
        if not record and offset < reader.size:
            offset = reader.find(_GZIP_MAGIC, offset + 1)
            continue
        if last_end < offset:
            yield WarcSegment(
                last_end, offset - last_end, reader.digest(last_end, offset)
            )
        if record:
            yield record
            offset += record.length
        last_end = offset


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _summarize_segment(segment: WarcSegment) -> dict:
    return {
        "offset": segment.offset,
        "length": segment.length,
        "intact": segment.intact,
        "record_id": segment.headers.get("warc-record-id"),
        "url": segment.headers.get("warc-target-uri"),
    }


class _BufferedReader:
    """A random-access reader that serves small reads from a large read-ahead buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._start = 0
        self._data = b""
        self.size = file.size()

    def step(self, offset: int) -> bytes:
        end = min(offset + _STEP_BYTES, self.size)
        if offset < self._start or end > self._start + len(self._data):
            self._start, self._data = offset, self._file.read_at(_BUFFER_BYTES, offset)
        return self._data[offset - self._start : end - self._start]

    def find(self, pattern: bytes, start: int) -> int:
        for offset in range(start, self.size, _STEP_BYTES - len(pattern)):
            if (match_idx := self.step(offset).find(pattern)) >= 0:
                return offset + match_idx
        return self.size

    def digest(self, start: int, end: int) -> bytes:
        hasher = hashlib.sha256()
        for offset in range(start, end, _STEP_BYTES):
            hasher.update(self.step(offset)[: end - offset])
        return hasher.digest()


def _read_record_at(reader: _BufferedReader, offset: int) -> WarcSegment | None:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    end = offset
    while not decompressor.eof:
        if not (chunk := reader.step(end)):
            return None
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        end += len(chunk) - len(decompressor.unused_data)

    header_bytes, _, body = b"".join(parts).partition(_BLANK_LINE)
    version, *header_lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in header_lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    block = body.removesuffix(_BLANK_LINE)
    is_intact = (
        version.startswith("WARC/")
        and headers.get("content-length") == str(len(block))
        and _matches_digest(block, headers.get("warc-block-digest", ""))
    )
    return WarcSegment(
        offset, end - offset, reader.digest(offset, end), is_intact, headers, block
    )


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )
