"""Tests for large-scale joins of reports to child tables using bucketing and Bloom filters."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from caserelay.operators.membership import BloomFilter, JoinKeyPrefilter
from caserelay.operators.skew import MAX_BROADCAST_KEYS
from caserelay.plans.feeds.records import build_bucketed_records, build_records
from caserelay.session import session_settings
from caserelay.sources.bucketed import BucketedCases
from caserelay.sources.tables import Cases, FolderSource
from tests.building import day, get_physical_plan, write_tables, capture_write_plans
from tests.comparing import collect_sorted_rows
from tests.worked_example import CASES

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_exchanges(df: DataFrame) -> list:
    """Return the shuffle Exchange nodes in a DataFrame's physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [node for node in nodes if node.nodeName() == "Exchange"]


def get_shuffle_bytes(df: DataFrame) -> int:
    """Return the total shuffle bytes written when the DataFrame was collected."""
    return sum(
        node.metrics().apply("shuffleBytesWritten").value()
        for node in get_exchanges(df)
    )


def test_bucketed_join_returns_same_records_without_shuffle(spark, tmp_path):
    cases = FolderSource(spark, write_tables(tmp_path / "source", **CASES)).cases()
    BucketedCases(spark, str(tmp_path / "the copy")).load(cases, buckets=5)
    for catalog_table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {catalog_table.name}")

    reopened = BucketedCases(spark, str(tmp_path / "the copy"))
    records = build_bucketed_records(reopened, lit(True))
    assert collect_sorted_rows(records) == collect_sorted_rows(build_records(cases))
    assert "Exchange" not in get_physical_plan(
        records
    ) and "SortMergeJoin" in get_physical_plan(records)
    assert "Exchange" not in get_physical_plan(
        build_bucketed_records(reopened, lit(True), "UNICODE_CI")
    )
    single_report_plan = get_physical_plan(
        build_bucketed_records(reopened, col("id") == 5)
    )
    assert single_report_plan.count("SelectedBucketsCount: 1 out of 5") == 4

    failing_statuses = cases.statuses.filter("raise_error('disk full') IS NULL")
    with pytest.raises(Exception, match="disk full"):
        reopened.load(
            replace(cases, reports=cases.reports.limit(1), statuses=failing_statuses)
        )
    assert build_bucketed_records(reopened, lit(True)).count() == 11


def test_skewed_reports_are_stored_outside_buckets(spark, tmp_path):
    skewed_details = [
        {"case_id": report_id, "ward_id": n}
        for report_id in (2, 0, None)
        for n in range(50)
    ]
    tables = CASES | {"survivor_details": CASES["survivor_details"] + skewed_details}
    cases = FolderSource(spark, write_tables(tmp_path / "source", **tables)).cases()
    store = BucketedCases(spark, str(tmp_path / "copy"))
    store.load(cases, buckets=3, hot_rows=20)
    assert [part.details.count() for part in store.parts(lit(True))] == [5, 100]
    assert collect_sorted_rows(
        build_bucketed_records(store, lit(True))
    ) == collect_sorted_rows(build_records(cases))


def test_refresh_replaces_changed_reports_and_all_child_rows(spark, tmp_path):
    def make_skewed_details(report_id: int) -> list[dict]:
        return CASES["survivor_details"] + [
            {"case_id": report_id, "ward_id": n} for n in range(50)
        ]

    initial_tables = CASES | {"survivor_details": make_skewed_details(2)}
    store = BucketedCases(spark, str(tmp_path / "copy"))
    store.load(
        FolderSource(
            spark, write_tables(tmp_path / "earlier", **initial_tables)
        ).cases(),
        3,
        20,
    )

    # Report 1 loses its natures, the hot key moves from 2 to 3, report 4 is deleted,
    # and new report 99 matches a previously orphaned child row.
    changed_reports = [
        {"id": report_id, "updated_at": day(9)} for report_id in (1, 2, 3, 99)
    ]
    updated_tables = CASES | {
        "incident_reports": changed_reports + CASES["incident_reports"][4:],
        "survivor_details": make_skewed_details(3),
        "case_natures": CASES["case_natures"][2:],
    }
    source = FolderSource(spark, write_tables(tmp_path / "later", **updated_tables))
    expected = collect_sorted_rows(build_records(source.cases()))
    for cursor in (day(8), day(8), day(9)):
        store.refresh(
            source.changed_cases(cursor), deleted=spark.range(4, 5), hot_rows=20
        )
        records = build_bucketed_records(store, lit(True))
        assert collect_sorted_rows(records) == expected
    bucketed, skewed = store.parts(lit(True))
    assert collect_sorted_rows(skewed.reports, "id") == [(3,)]
    assert "Exchange" not in get_physical_plan(build_records(bucketed))

    with pytest.raises(FileNotFoundError):
        BucketedCases(spark, str(tmp_path / "no copy")).refresh(source.cases())


def test_refresh_avoids_shuffling_stored_rows_and_keeps_one_file_per_bucket(
    spark, small_dir, tmp_path, monkeypatch
):
    source = FolderSource(spark, small_dir)
    store = BucketedCases(spark, str(tmp_path))
    store.load(source.cases(), buckets=3)
    shuffle_plans = []
    original_save = DataFrameWriter.saveAsTable

    def spy_save(writer: DataFrameWriter, *args) -> None:
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            shuffle_plans.extend(node.toString() for node in get_exchanges(writer._df))
        original_save(writer, *args)

    def run_sequentially(_, *actions) -> list:
        return [action() for action in actions]

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save)
    monkeypatch.setattr("caserelay.sources.bucketed.side_by_side", run_sequentially)
    store.refresh(source.changed_cases(day(800)))
    assert shuffle_plans and not any("spark_catalog" in plan for plan in shuffle_plans)
    [stored] = store.parts(lit(True))
    assert [
        len(table.inputFiles()) for table in (stored.reports, *stored.children)
    ] == [3] * 4


def test_refresh_does_not_broadcast_ids(spark, tmp_path, monkeypatch):
    skewed_details = [{"case_id": 0, "ward_id": n} for n in range(50)]
    tables = CASES | {"survivor_details": CASES["survivor_details"] + skewed_details}
    source = FolderSource(spark, write_tables(tmp_path / "source", **tables))
    store = BucketedCases(spark, str(tmp_path / "copy"))
    store.load(source.cases(), buckets=2, hot_rows=20)
    plans = capture_write_plans(monkeypatch)
    store.refresh(source.changed_cases(day(2)), hot_rows=20)
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


@pytest.mark.parametrize(
    ("most_bytes", "most_foreign"), [(1 << 20, 0.01), (10_000, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, most_bytes, most_foreign
):
    ids = spark.range(-100_000, 100_000)
    bloom = BloomFilter.of(ids.filter("id % 10 = 0"), 20_000, most_bytes)
    candidates = ids.selectExpr("int(id) AS narrow").filter(bloom.might_hold("narrow"))
    counts = dict(candidates.groupBy(expr("narrow % 10 = 0")).count().collect())
    assert bloom.word_count * 8 <= most_bytes
    assert counts[True] == 20_000 and counts[False] < most_foreign * 180_000


def test_prefilter_skips_undersized_bloom_filter(spark):
    df = spark.range(1_000)
    assert JoinKeyPrefilter(broadcast_keys=10, bloom_bytes=64).of(df, 1_000)(df) is df


def test_unmatched_child_rows_are_filtered_before_shuffle_above_broadcast_limit(spark):
    reports = spark.range(0, 8 * (MAX_BROADCAST_KEYS + 1), 8)
    children = spark.range(8 * MAX_BROADCAST_KEYS).selectExpr(
        "id AS case_id", "hash(id) AS code"
    )
    prefiltered_cases = Cases(reports, children, children, children).narrowed()

    def join_and_sum(natures: DataFrame) -> DataFrame:
        return reports.join(natures, expr("id = case_id"), "left").agg(F.sum("code"))

    with session_settings(spark, SHUFFLE_JOIN_CONF):
        baseline = join_and_sum(children)
        prefiltered = join_and_sum(prefiltered_cases.natures)
        assert prefiltered.collect() == baseline.collect()
    assert "Broadcast" not in get_physical_plan(prefiltered)
    assert get_shuffle_bytes(prefiltered) < get_shuffle_bytes(baseline) / 4
