"""Write pages to WARC archives and read them back, deduplicating payloads.

Duplicate detection shuffles only digests. Each task then splits its pages into size-bounded
archives, trains a Zstandard dictionary per archive and compresses each record as a separate frame.
Files go through Spark's writer, so task retries do not produce duplicate output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    min_by,
    nullif,
    sha2,
    struct,
    when,
)

from caserelay.functions.times import parse_cursor, utc_now
from caserelay.llm.corpus import read_corpus, iter_batch_slices, store
from caserelay.llm.warc_reader import (
    BLANK_LINE,
    DICTIONARY_MAGIC,
    SKIPPABLE_HEADER,
    SKIPPABLE_MAGIC,
    read_archives,
    resolve_revisits,
)
from caserelay.operators.skew import broadcast_if_small, join_with_summary
from caserelay.shipping import ship_library
from caserelay.storage.files import Folder
from caserelay.storage.scratch import create_scratch_folder

PAGE_ID_FIELD = "Page-ID"
PLACEHOLDER_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f<>]")
_SLICE_BYTES = 1 << 20
_SAMPLE_RECORDS, _SAMPLE_BYTES = 200, 4 << 10

# Spark's text writer appends a newline to each row. This header wraps it in a skippable frame.
_NEWLINE_FRAME_HEADER = SKIPPABLE_HEADER.pack(SKIPPABLE_MAGIC[0], 1)


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages as ``*.warc.zst`` files of about ``archive_bytes`` before compression.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the lowest ``page_id`` gets
    a response record and the rest get revisit records. The compression dictionary is omitted if an
    archive is too small to train one.
    """

    revisit_bytes: int = 100
    archive_bytes: int = 64 << 20
    dictionary_bytes: int = 32 << 10
    level: int = 3

    def write(self, pages: DataFrame, output_dir: str, crawled_at: datetime) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

        Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL
        becomes ``PLACEHOLDER_URL``; whitespace and angle brackets in URLs are percent-encoded. A
        page with a null ID is never a revisit target. Rows tied for the lowest ID are all written
        as responses, and duplicate rows produce duplicate records. Other columns are ignored, and
        empty input produces no records.
        """
        warc_date = f"{parse_cursor(crawled_at).isoformat(timespec='seconds')}Z"

        def build_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch[0], _SLICE_BYTES)
            )
            records = (
                _serialize_record(page, warc_date)
                for chunk in chunks
                for page in chunk.to_pylist()
            )
            for archive_records in self._lots(records):
                yield pa.record_batch({"archive": [self._compress(archive_records)]})

        ship_library(pages.sparkSession)
        archives = self._with_originals(pages).mapInArrow(
            build_archives, "archive binary"
        )
        writer = archives.select(col("archive").cast("string")).write
        writer.options(maxRecordsPerFile=1, compression="none").text(output_dir)
        Folder(pages.sparkSession, output_dir).replace_suffix(".txt", ".warc.zst")

    def _with_originals(self, pages: DataFrame) -> DataFrame:
        """Add digest and size, replacing duplicate payloads with an ``original`` reference."""
        payload = coalesce("html", lit("")).cast("binary")
        pages = pages.select(
            col("page_id").cast("long"),
            make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            length(payload).alias("size"),
            sha2(payload, 256).alias("digest"),
        )
        duplicates = pages.groupBy("digest").agg(
            min_by(struct("page_id", "url"), "page_id").alias("first"),
            count("*").alias("holders"),
        )
        duplicates = broadcast_if_small(
            store(duplicates.filter("holders > 1"), "payloads")
        )
        is_revisit = expr(
            f"size >= {self.revisit_bytes} AND NOT page_id <=> first.page_id"
        )
        joined = join_with_summary(
            pages, duplicates, "digest", ["page_id", "url"], "left"
        )
        return joined.withColumn("original", when(is_revisit, col("first"))).selectExpr(
            "if(original IS NULL, payload, X'') AS payload",
            *("page_id", "url", "size", "digest", "original"),
        )

    def _lots(self, records: Iterable[bytes]) -> Iterator[list[bytes]]:
        batch, batch_bytes = [], 0
        for record in records:
            batch.append(record)
            batch_bytes += len(record)
            if batch_bytes >= self.archive_bytes:
                yield batch
                batch, batch_bytes = [], 0
        if batch:
            yield batch

    def _compress(self, records: list[bytes]) -> bytes:
        stride = len(records) // _SAMPLE_RECORDS + 1
        samples = [record[:_SAMPLE_BYTES] for record in records[::stride]]
        try:
            dictionary = zstandard.train_dictionary(
                self.dictionary_bytes, samples, k=256, d=8
            )
            compressed_dict = zstandard.compress(dictionary.as_bytes())
            dict_frame = (
                SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict))
                + compressed_dict
            )
        except zstandard.ZstdError:
            dictionary, dict_frame = None, b""
        compressor = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True
        )
        return b"".join(
            [dict_frame, *map(compressor.compress, records), _NEWLINE_FRAME_HEADER]
        )


def _serialize_record(page: dict, warc_date: str) -> bytes:
    digest = page["digest"]
    original = page["original"]
    block = (
        _HTTP_HEADER_TEMPLATE.format(page["size"]).encode()
        + BLANK_LINE
        + page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _make_record_id(page: dict, digest: str, warc_date: str) -> str:
    """Build a deterministic ID, so revisits can reference records written by other tasks."""
    name = f"{page['url']} {page['page_id']} {digest} {warc_date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _to_target_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or PLACEHOLDER_URL)


def read_pages(spark: SparkSession, path: str, with_html: bool = True) -> DataFrame:
    """Read response and revisit records as pages, raising ``OSError`` on any invalid record.

    A revisit gets the original's HTML, size and digest, with the original page ID in ``refers_to``.
    Page IDs are null for archives from other crawlers. Use ``read_archives`` to tolerate corrupt
    records.
    """
    records = resolve_revisits(read_archives(spark, path, payloads=with_html))
    if (
        invalid := records.select("problem", "path", "offset")
        .dropna(subset="problem")
        .first()
    ):
        raise OSError(f"{invalid.problem} at byte {invalid.offset} of {invalid.path}")

    def extract_page_id(headers_col: str) -> Column:
        return col(headers_col)[PAGE_ID_FIELD.lower()].try_cast("long")

    return records.filter(col("record_type").isin("response", "revisit")).select(
        extract_page_id("headers").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("original_headers").alias("refers_to"),
        nullif("url", lit(PLACEHOLDER_URL)).alias("url"),
        *(
            [make_valid_utf8(col("payload").cast("string")).alias("html")]
            if with_html
            else []
        ),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new archives and return the page metadata read back from them."""
    output_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    WarcWriter().write(read_corpus(spark, data_dir, "pages"), output_dir, utc_now())
    return read_pages(spark, output_dir, with_html=False)
