"""Build the denormalized records sent by the data feed.

The receiver expects the result of joining each report to its natures, statuses and survivor
details, then grouping by every column except the status: one record per report, distinct nature
and distinct detail row, with one array element per joined combination. To avoid materializing that
Cartesian product, each child table is deduplicated with row counts, and the arrays are expanded
from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collate,
    count,
    expr,
    regexp_extract,
    size,
    when,
)

from caserelay.functions.cleaning import is_code, convert_flags_to_boolean
from caserelay.functions.quoting import name_sql
from caserelay.functions.times import timestamp_literal
from caserelay.functions.wire import text_writer, to_wire_json, to_wire_values
from caserelay.operators.changes import get_oldest_changes, union_by_name
from caserelay.operators.membership import JoinKeyPrefilter
from caserelay.operators.nesting import repeat_codes
from caserelay.operators.skew import HOT_KEY_ROWS, HotKeySalter
from caserelay.plans.feeds.cursors import collect_cursors_by_table
from caserelay.schema import (
    DATA_START,
    FLAGS,
    RECORD_CAP,
    RECORD_COLUMNS,
    SURVIVOR_COLUMNS,
    STRING,
)
from caserelay.sources.bucketed import BucketedCases
from caserelay.sources.tables import Cases, FolderSource
from caserelay.storage.scratch import create_scratch_folder, materialize


def _deduplicate_with_counts(
    child_df: DataFrame,
    columns: Sequence[str],
    count_col: str,
    collation: str | None = None,
) -> DataFrame:
    """Deduplicate a child table per report ``id``, storing each row's count in ``count_col``.

    Strings that are equal under ``collation`` are grouped, keeping the lowest by code point.
    """
    df = child_df.selectExpr("case_id AS id", *columns)
    if collation is None:
        return df.groupBy(*df.columns).agg(count("*").alias(count_col))
    string_columns = [column.name for column in df.schema if column.dataType == STRING]
    group_keys = (
        collate(name, collation) if name in string_columns else name
        for name in df.columns
    )
    min_exprs = (F.min(name).alias(name) for name in string_columns)
    grouped_df = df.groupBy(*group_keys).agg(count("*").alias(count_col), *min_exprs)
    return grouped_df.select(*df.columns, count_col)


def aggregate_code_counts(
    bridge_df: DataFrame, code_col: str, output_col: str
) -> DataFrame:
    """Count codes per report ``id`` as an ascending array of ``(code, copies)`` structs."""
    code_counts = expr(
        f"sort_array(collect_list(struct({code_col} AS code, copies))) AS {output_col}"
    )
    return (
        _deduplicate_with_counts(bridge_df, [code_col], "copies")
        .groupBy("id")
        .agg(code_counts)
    )


def fill_empty_code_counts(code_counts_col: str) -> Column:
    """Default missing code counts to a single null code, matching outer join semantics."""
    return expr(
        f"coalesce({code_counts_col}, array(struct(bigint(NULL) AS code, 1L AS copies)))"
    )


def group_records(
    cases: Cases, versions: str | None = None, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per record, with the codes and counts needed to build its arrays.

    ``combinations`` is the length of the raw arrays, and ``repeats`` is the multiplier for each
    code count in ``statuses``. If report ids are not unique, ``versions`` names the column that
    distinguishes their rows.
    """
    grouped_df = _join_children(cases, versions, hot_rows).withColumns(
        {
            "statuses": fill_empty_code_counts("statuses"),
            "repeats": expr("coalesce(nature_copies, 1) * coalesce(detail_copies, 1)"),
        }
    )
    return grouped_df.selectExpr(
        *map(name_sql, cases.reports.columns),
        *SURVIVOR_COLUMNS,
        "nature_of_violence_id",
        "statuses",
        "repeats",
        "repeats * aggregate(statuses, 0L, (total, entry) -> total + entry.copies) AS combinations",
    )


def _join_children(cases: Cases, versions: str | None, hot_rows: int) -> DataFrame:
    """Left-join child tables on one partitioning, salting ids skewed by details or versions."""
    # Details that differ only in their timestamps produce separate but identical records.
    timestamp_columns = ("created_at", "updated_at")
    columns = (*SURVIVOR_COLUMNS, *timestamp_columns)
    details = _deduplicate_with_counts(
        cases.details, columns, "detail_copies", cases.collation
    )
    join_inputs = {
        "reports": cases.reports,
        "statuses": aggregate_code_counts(
            cases.statuses, "survivor_status_id", "statuses"
        ),
        "natures": _deduplicate_with_counts(
            cases.natures, ["nature_of_violence_id"], "nature_copies"
        ),
        "details": details,
    }
    join_keys = ["id"]
    if cases.co_located:
        join_inputs["details"] = details.drop(*timestamp_columns)
        # Force a bucketed sort-merge join; Spark's size estimates would lead to a broadcast join.
        hinted_dfs = (df.hint("merge") for df in join_inputs.values())
        return reduce(
            lambda left, right: left.join(right, join_keys, "left"), hinted_dfs
        )

    def salt_inputs(
        salter: HotKeySalter, skewed_input: str, hash_columns: Sequence[str]
    ) -> None:
        salt_col = f"_{skewed_input}_lane"
        join_keys.append(salt_col)
        for name, df in join_inputs.items():
            join_inputs[name] = (
                salter.scatter(df, salt_col, hash_columns)
                if name == skewed_input
                else salter.replicate(df, salt_col)
            )

    detail_keys = cases.details.selectExpr("case_id AS id").dropna()
    if detail_salter := HotKeySalter.find(detail_keys, ["id"], hot_rows):
        salt_inputs(detail_salter, "details", details.columns)
    if versions and (
        report_salter := HotKeySalter.find(cases.reports, ["id"], hot_rows)
    ):
        salt_inputs(report_salter, "reports", [versions])
    join_inputs["details"] = join_inputs["details"].drop(*timestamp_columns)
    # Large joins need this shuffle anyway. For small joins, it spreads the work across all cores.
    join_inputs["reports"] = join_inputs["reports"].repartition(*join_keys)
    joined_df = reduce(
        lambda left, right: left.join(right, join_keys, "left"), join_inputs.values()
    )
    if detail_salter:
        # Hot keys always have details, so an unmatched salt value must not count as "no details".
        joined_df = joined_df.filter(
            col("detail_copies").isNotNull() | ~detail_salter.is_hot()
        )
    return joined_df


def build_records(
    cases: Cases, versions: str | None = None, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build cleaned records for the given reports, preserving any extra report columns.

    Arrays are sorted ascending, keep duplicates and exclude null and 0. Flags are true only for
    exactly ``yes``. Consent is exported like any other flag and does not filter rows: see
    ``plans.privacy.export``.
    """
    nature = col("nature_of_violence_id")
    nature_count = when(is_code(nature), col("combinations").cast("int")).otherwise(0)
    valid_statuses = F.filter("statuses", lambda entry: is_code(entry["code"]))
    normalized_cases = cases.with_reports(
        convert_flags_to_boolean(cases.reports, FLAGS)
    )
    array_columns = {
        "nature_of_violences": array_repeat(nature, nature_count),
        "survivor_statuses": repeat_codes(valid_statuses, col("repeats")),
    }
    grouped_df = group_records(normalized_cases, versions, hot_rows)
    return grouped_df.withColumns(array_columns).drop(
        "statuses", "repeats", "combinations"
    )


def count_children(cases: Cases) -> DataFrame:
    """Count each report's rows per child table and the ``records`` it produces."""
    counts_df = cases.reports.select("id", "updated_at")
    children = {
        "nature": cases.natures,
        "status": cases.statuses,
        "detail": cases.details,
    }
    for name, child_df in children.items():
        columns = child_df.drop("case_id").columns
        grouped_by_report = _deduplicate_with_counts(
            child_df, columns, "copies", cases.collation
        ).groupBy("id")
        count_exprs = F.sum("copies").alias(f"{name}_rows"), count("*").alias(
            f"{name}_kinds"
        )
        counts_df = counts_df.join(grouped_by_report.agg(*count_exprs), "id", "left")
    return counts_df.selectExpr(
        "id",
        "updated_at",
        *(f"coalesce({name}_rows, 0) AS {name}_rows" for name in children),
        "coalesce(nature_kinds, 1) * coalesce(detail_kinds, 1) AS records",
    )


def get_oldest_records(cases: Cases, cap: int = RECORD_CAP) -> DataFrame:
    """Return the oldest ``cap`` records. This hard limit can truncate a report's records.

    Every report produces at least one record, so only the oldest ``cap`` reports are processed.
    """
    oldest_reports = materialize(
        get_oldest_changes(cases.reports, cap), "oldest-reports"
    )
    records = build_records(cases.with_reports(oldest_reports).narrowed())
    array_sizes = size("nature_of_violences"), size("survivor_statuses")
    return get_oldest_changes(
        records, cap, ["id", "nature_of_violence_id", *SURVIVOR_COLUMNS, *array_sizes]
    )


def build_bucketed_records(
    bucketed_cases: BucketedCases, predicate: Column, collation: str | None = None
) -> DataFrame:
    """Build records for the bucketed reports matching ``predicate``, without a shuffle."""
    return union_by_name(
        build_records(part.collated(collation))
        for part in bucketed_cases.parts(predicate)
    )


def write_json_lines(
    records: DataFrame, output_dir: str, time_zone: str = "UTC", gzip: bool = False
) -> None:
    """Write records to a new directory as wire-format UTF-8 JSON Lines, optionally gzipped."""
    text_writer(
        to_wire_values(records, time_zone).select(to_wire_json(RECORD_COLUMNS)), gzip
    ).text(output_dir)


def denormalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build records for all reports updated after the data feed's initial cursor."""
    return build_records(FolderSource(spark, data_dir).changed_cases(DATA_START))


def denormalize_bucketed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``denormalize_records`` output from a new copy of the tables bucketed by report."""
    bucketed_cases = BucketedCases(spark, create_scratch_folder(spark, "bucketed"))
    bucketed_cases.load(FolderSource(spark, data_dir).cases())
    return build_bucketed_records(
        bucketed_cases, col("updated_at") > timestamp_literal(DATA_START)
    )


def denormalize_large_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build undelivered records, prefiltering the child tables with a Bloom filter.

    Every feed uses this strategy when there are too many changed reports to broadcast.
    """
    source = FolderSource(spark, data_dir)
    cursor = collect_cursors_by_table(source.table("delivery_log"))["incident_reports"]
    return build_records(
        source.changed_cases(cursor).narrowed(sieve=JoinKeyPrefilter(broadcast_keys=0))
    )


def topk_oldest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 oldest records, as sent by one capped run of the data feed."""
    return get_oldest_records(FolderSource(spark, data_dir).changed_cases(DATA_START))


def encode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export changed records for bulk loading and return each written line with its report id."""
    output_dir = f"{create_scratch_folder(spark, 'json-lines')}/records"
    write_json_lines(denormalize_records(spark, data_dir), output_dir, gzip=True)
    report_id = regexp_extract("value", r'\A\{"id":(-?\d+)', 1).cast("bigint")
    return spark.read.text(output_dir).select(
        report_id.alias("id"), col("value").alias("record")
    )
