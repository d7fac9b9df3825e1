"""Archive the receiver's raw requests with secrets and erased reports removed.

A join on ids alone identifies the items to remove. They are removed directly from the body text,
so everything else is preserved as sent. No body is written anywhere before it has been scrubbed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    transform,
    when,
)

from caserelay.functions.strict_json import ROOT_OBJECT_PATH, field, get_field
from caserelay.operators.skew import broadcast_if_small, salted_lookup_join
from caserelay.plans.receiver.envelopes import (
    envelope_items,
    is_valid_envelope,
    parse_envelopes,
    with_documents,
)
from caserelay.plans.receiver.records import has_report_key
from caserelay.schema import BIGINT, STRING
from caserelay.session import ensure_min_partitions
from caserelay.sources.tables import read_tables
from caserelay.storage.scratch import (
    create_scratch_folder,
    materialize,
    scratch_scope,
    write_table,
)

SECRET_FIELD = "apiKey"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_KEY_PATTERN = re.compile(rf"({_JSON_STRING_PATTERN})\s*:\s*")
_UP_TO_BRACKET = re.compile(rf'(?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN})*+')
_UP_TO_BRACKET_OR_COMMA = re.compile(rf'(?:[^"\[\]{{}},]++|{_JSON_STRING_PATTERN})*+')


class UnscrubbedArchiveError(RuntimeError):
    """Raised when an archive still contains a secret or a suppressed report."""


def write_archive(envelopes: DataFrame, notices: DataFrame, path: str) -> DataFrame:
    """Write, validate and return a scrubbed archive table compatible with ``posted_envelopes``.

    Invalid envelopes cannot be inspected, so their bodies are set to null. Valid ones are stripped
    of their secret and of every record, usable or not, of a report named in an erasure notice.
    Extra columns hold the original ``verdict`` and ``source``, and the ``removed`` and ``kept``
    item counts.
    """
    with scratch_scope(envelopes.sparkSession):
        summaries = _inspect_envelopes(envelopes)
        removals = _find_suppressed_items(summaries, notices).groupBy("envelope_id")
        removals = removals.agg(collect_list("place").alias("cuts"))
        scrub_plan = materialize(
            summaries.drop("ids").join(removals, "envelope_id", "left"), "cuts"
        )

        removed_count = when(
            is_valid_envelope(), coalesce(array_size("cuts"), lit(0))
        ).cast("bigint")
        scrub_udf = arrow_udf(_scrub_batch, "string")
        partitioned = ensure_min_partitions(
            envelopes.select("envelope_id", "received_at", "feed", "body")
        )
        scrubbed = partitioned.join(
            broadcast_if_small(scrub_plan), "envelope_id"
        ).select(
            *("envelope_id", "received_at", "feed", "verdict", "source"),
            removed_count.alias("removed"),
            (col("items") - removed_count).alias("kept"),
            scrub_udf(when(is_valid_envelope(), col("body")), "cuts").alias("body"),
        )
        archive = write_table(scrubbed, path)
        validate_archive(archive, notices)
    return archive


def validate_archive(archive: DataFrame, notices: DataFrame) -> None:
    """Raise ``UnscrubbedArchiveError`` on a secret, a suppressed report or an unparseable body."""
    bodies = archive.select("envelope_id", "feed", "body").dropna(subset="body")
    document = col("document")
    may_have_secret = (
        document.isNull()
        | get_field(document, f"{ROOT_OBJECT_PATH}.{SECRET_FIELD}").isNotNull()
    )
    for violations in (
        with_documents(bodies).filter(may_have_secret),
        _find_suppressed_items(_inspect_envelopes(bodies), notices),
    ):
        if violation := violations.select("envelope_id").first():
            raise UnscrubbedArchiveError(
                f"envelope {violation.envelope_id} is not scrubbed"
            )


def _inspect_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return each envelope's verdict, site, ``items`` count and the report ``ids`` it contains."""

    def extract_report_id(item: Column) -> Column:
        id_text = field(item, "id", STRING)
        parsed_id = when(
            id_text.try_cast("bigint").cast("string") == id_text,
            id_text.try_cast("bigint"),
        )
        return coalesce(field(item, "id", BIGINT), parsed_id)

    parsed = parse_envelopes(envelopes.select("envelope_id", "feed", "body"))
    summaries = parsed.select(
        *("envelope_id", "verdict", "source"),
        array_size(envelope_items()).alias("items"),
        transform(when(is_valid_envelope(), parsed.records), extract_report_id).alias(
            "ids"
        ),
    )
    return materialize(summaries, "findings")


def _find_suppressed_items(summaries: DataFrame, notices: DataFrame) -> DataFrame:
    items = summaries.select(
        "envelope_id", "source", posexplode("ids").alias("place", "case_id")
    )
    suppressed_keys = (
        notices.filter(has_report_key()).select("source", "case_id").distinct()
    )
    return salted_lookup_join(
        items.dropna(), suppressed_keys, ["source", "case_id"], ["envelope_id", "place"]
    )


def _scrub_batch(bodies: pa.Array, cuts: pa.Array) -> pa.Array:
    pairs = (
        (body.as_py(), set(indices.as_py() or ()))
        for body, indices in zip(bodies, cuts)
    )
    return pa.array(
        [body and scrub_body(body, indices) for body, indices in pairs], bodies.type
    )


def scrub_body(body: str, drop_indices: Collection[int]) -> str:
    """Remove the secret and the ``data`` items at ``drop_indices`` from a valid envelope body.

    For duplicate keys only the last value is kept, since earlier values were never inspected.
    """
    key_matches = map(_JSON_KEY_PATTERN.match, _parts(body.strip()))
    fields = {
        json.loads(match[1]): (match[0], match.string[match.end() :])
        for match in key_matches
    }
    fields.pop(SECRET_FIELD, None)
    if drop_indices:
        key, data = fields["data"]
        retained_items = (
            item for index, item in enumerate(_parts(data)) if index not in drop_indices
        )
        fields["data"] = key, f"[{','.join(retained_items)}]"
    return f"{{{','.join(key + value for key, value in fields.values())}}}"


def _parts(json_text: str) -> list[str]:
    """Split a valid JSON array or object of any depth into its raw top-level elements or fields."""
    parts, depth, start, pos = [], 1, 1, 1
    while depth:
        pos = (
            (_UP_TO_BRACKET if depth > 1 else _UP_TO_BRACKET_OR_COMMA)
            .match(json_text, pos)
            .end()
        )
        delimiter, pos = json_text[pos], pos + 1
        depth += (delimiter in "[{") - (delimiter in "]}")
        if delimiter == "," or not depth:
            parts.append(json_text[start : pos - 1].strip())
            start = pos
    return list(filter(None, parts))


def scrub_envelope_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all posted envelopes to a new scrubbed archive and read it back."""
    envelopes, notices = read_tables(
        spark, data_dir, "posted_envelopes", "erasure_notices"
    )
    folder = create_scratch_folder(spark, "archive")
    return write_archive(envelopes, notices, f"{folder}/posted_envelopes.parquet")
