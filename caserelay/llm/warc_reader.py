"""Read Zstandard-compressed web archives (WARC).

An archive may start with a skippable frame containing its dictionary, optionally compressed. Each
remaining frame contains one record. Frames are located from their block headers without
decompression, records can be fetched by offset, and corruption is isolated to the affected records.
Archives are distributed across tasks; each task holds one archive and one record batch in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, min_by, when
from pyspark.sql.pandas.types import from_arrow_schema

from caserelay.llm.corpus import store
from caserelay.operators.skew import salted_lookup_join
from caserelay.shipping import ship_library

# A skippable frame starts with one of 16 magic numbers and its size. One value marks a dictionary.
SKIPPABLE_HEADER = struct.Struct("<II")
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 30

# Supported WARC versions and required header fields, both common and per record type.
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
}
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_RLE_BLOCK = 1
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class MalformedRecordError(ValueError):
    """Raised for an invalid frame or record. The message is the ``problem`` error code."""


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``*.warc.zst`` files at ``path`` as one row per record, with its frame location.

    ``headers`` contains the WARC fields, keyed by lowercase name. The payload is the content block
    without its HTTP headers. Its size and SHA-256 are always computed, but ``payload`` is null
    unless ``payloads`` is true. Invalid records have only a location and a ``problem`` code:

    - ``bad_dictionary``, ``bad_frame``: undecodable or truncated data, or a checksum mismatch;
    - ``too_large``: the decompressed frame exceeds ``max_record_bytes``;
    - ``bad_header``: an unsupported version, or a malformed, duplicate or missing field;
    - ``bad_length``: the block does not match its declared length, or the frame has extra data;
    - ``bad_digest``: the block or payload does not match its declared digest.

    After an error, reading resumes at the next frame. An empty file or directory yields no rows.
    Spark reads each file as a single value, so it must be under 2 GiB and fit in task memory.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _records(content.as_py(), max_record_bytes):
                    buffered_bytes += row["length"] + row.get("payload_bytes", 0)
                    rows.append(
                        row
                        | {"path": file_path}
                        | ({} if payloads else {"payload": None})
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    ship_library(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with the payload, size and digest of the record it references.

    The original may be in any archive; its fields are added as ``original_headers``. A revisit is
    flagged ``no_original`` if the original is missing or invalid, and ``bad_digest`` if their
    declared digests differ. Other records pass through without a shuffle. Hot join keys are
    salted, and if several originals share an ID, the first by path and offset is used.
    """
    records = store(records, "warc-records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)

    payload_cols = ("payload_bytes", "payload_digest", "payload")
    referenced_ids = revisits.select(col("refers_to").alias("record_id")).distinct()
    originals = (
        non_revisits.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(
            min_by(
                F.struct("headers", *payload_cols), F.struct("path", "offset")
            ).alias("original")
        )
    )
    declared_digest = "headers['warc-payload-digest']"
    resolved = salted_lookup_join(
        revisits, originals, ["refers_to"], ["path", "offset"], "left"
    )
    resolved = resolved.withColumns(
        {
            "problem": when(isnull("original"), "no_original").when(
                expr(f"{declared_digest} != original.{declared_digest}"), "bad_digest"
            ),
            "original_headers": col("original.headers"),
            **{name: col("original")[name] for name in payload_cols},
        }
    )
    return non_revisits.unionByName(resolved.drop("original"), allowMissingColumns=True)


def _records(archive: bytes, max_bytes: int) -> Iterator[dict]:
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        record, end = None, len(archive)
        try:
            magic, size = SKIPPABLE_HEADER.unpack_from(archive, start)
            if magic not in SKIPPABLE_MAGIC:
                end = _find_frame_end(archive, start)
                record = _parse_record(
                    _decompress_frame(decompressor, archive[start:end], max_bytes)
                )
            elif (end := start + SKIPPABLE_HEADER.size + size) > len(archive):
                raise zstandard.ZstdError("the skippable frame is cut off")
            elif magic == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(archive[end - size : end], max_bytes)
        except MalformedRecordError as error:
            record = {"problem": str(error)}
        except (zstandard.ZstdError, struct.error):
            # Sizes in a corrupt frame are unreliable, so scan for the next frame's magic number.
            next_start = archive.find(zstandard.FRAME_HEADER, start + 1)
            record, end = {"problem": "bad_frame"}, (
                len(archive) if next_start < 0 else next_start
            )
        if record:
            yield record | {"offset": start, "length": end - start}
        start = end


def _find_frame_end(archive: bytes, start: int) -> int:
    """Find the frame's end offset from its block headers (last-block bit, two type bits, size)."""
    frame_header = archive[start : start + 18]
    has_checksum = zstandard.get_frame_parameters(frame_header).has_checksum
    offset = start + zstandard.frame_header_size(frame_header)
    is_last = False
    while not is_last and offset < len(archive):
        block_header = int.from_bytes(archive[offset : offset + 3], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        offset += 3 + (1 if block_type == _RLE_BLOCK else size)
    end = offset + 4 * has_checksum
    if not is_last or end > len(archive):
        raise zstandard.ZstdError("the frame is cut off")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame in chunks, since its declared size may be missing or incorrect."""
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise MalformedRecordError("too_large")
    return bytes(content)


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    try:
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = _decompress_frame(
                zstandard.ZstdDecompressor(), dictionary, max_bytes
            )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_FULLDICT
        )
        return zstandard.ZstdDecompressor(zstd_dict)
    except zstandard.ZstdError:
        raise MalformedRecordError("bad_dictionary") from None


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(BLANK_LINE)
    fields = _fields(header)
    block = body.removesuffix(BLANK_LINE)
    if not len(block) == len(body) - len(BLANK_LINE) == int(fields["content-length"]):
        raise MalformedRecordError("bad_length")

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(fields.get("warc-block-digest"), block)
    is_complete = fields.keys().isdisjoint(("warc-truncated", "warc-segment-number"))
    if is_complete and fields["warc-type"] != "revisit":
        _check_digest(fields.get("warc-payload-digest"), payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to"),
        "headers": fields,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    for match in map(_FIELD_PATTERN.fullmatch, lines):
        name = match and match[1].lower()
        if not name or (name in fields and name != "warc-concurrent-to"):
            raise MalformedRecordError("bad_header")
        fields[name] = f"{fields.get(name, '')} {match[2].strip()}".strip()
    required = (
        *_REQUIRED_FIELDS,
        *_REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    )
    if not (
        version in _SUPPORTED_VERSIONS
        and all(map(fields.get, required))
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
        and _DATE_PATTERN.fullmatch(fields["warc-date"])
    ):
        raise MalformedRecordError("bad_header")
    return fields


def _check_digest(declared_digest: str | None, content: bytes) -> None:
    """Verify a hex or Base32 digest (crawlers use both). Unknown algorithms are skipped."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != _base32(digest):
            raise MalformedRecordError("bad_digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
