"""A copy of the case tables, bucketed by report id so that they can be joined without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from caserelay.functions.quoting import to_sql_literals
from caserelay.operators.changes import union_by_name
from caserelay.operators.membership import JoinKeyPrefilter
from caserelay.operators.skew import HOT_KEY_ROWS, HotKeySalter, salted_lookup_join
from caserelay.schema import CASE_TABLES, TABLE_SCHEMAS
from caserelay.session import get_shuffle_partitions, side_by_side
from caserelay.sources.tables import Cases
from caserelay.storage.files import Folder
from caserelay.storage.ledger import Commit, StagedWrite, Ledger
from caserelay.storage.scratch import materialize, scratch_scope


class BucketedCases:
    """The four case tables, identically bucketed and sorted by report id.

    A load shuffles each table once. Later exports (monthly, backlog or full) then aggregate and
    join within buckets, and exports of a few ids benefit from bucket pruning.
    A hot key (a report with very many child rows) would skew its bucket, so it is stored
    separately, unbucketed, and uses the regular salted join. Child rows with a null report id can
    never match and are dropped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._ledger = Ledger(spark, path)

    def load(
        self, cases: Cases, buckets: int | None = None, hot_rows: int = HOT_KEY_ROWS
    ) -> None:
        """Atomically overwrite the tables. Each bucket becomes one task in later reads."""
        buckets = buckets or get_shuffle_partitions(self._spark)
        self._publish(self._ledger.begin(), cases, {}, buckets, hot_rows)

    def refresh(
        self,
        changed: Cases,
        deleted: DataFrame | None = None,
        hot_rows: int = HOT_KEY_ROWS,
    ) -> None:
        """Upsert the changed reports, replacing all their child rows, and drop the ``deleted`` ids.

        Only changed and hot-key reports are shuffled. Other rows are copied bucket by bucket
        without rereading the source. If a report is both changed and deleted, the change takes
        precedence. The refresh is atomic and idempotent.
        The driver holds only a bounded-size Bloom filter of the changed ids.
        """
        staged_write = self._ledger.begin()
        bucketed, *hot_parts = self._parts(staged_write.previous)
        with scratch_scope(self._spark):
            changed = changed.with_reports(materialize(changed.reports, "changed"))
            changed = changed.narrowed(sieve=JoinKeyPrefilter(broadcast_keys=0))
            changed_ids = changed.reports.select("id")
            stale_ids = (
                changed_ids
                if deleted is None
                else changed_ids.union(deleted.select("id")).distinct()
            )
            # Force a sort-merge join: ids are so small on disk that Spark would broadcast millions
            # of them for every join. A broadcast join would also disable the bucketed scan.
            stale_ids = materialize(stale_ids, "stale").hint("merge")

            def filter_to_changed_reports(child: DataFrame) -> DataFrame:
                report_ids = changed_ids.toDF("case_id").hint("merge")
                return salted_lookup_join(
                    child, report_ids, ["case_id"], child.columns, "semi", hot_rows
                )

            parts_to_shuffle = [
                _get_tables_by_name(changed.with_children(filter_to_changed_reports))
            ]
            parts_to_shuffle += (
                _exclude_reports(part, stale_ids) for part in hot_parts
            )
            unioned_tables = {
                name: union_by_name(tables[name] for tables in parts_to_shuffle)
                for name in CASE_TABLES
            }
            cases_to_shuffle = Cases(
                *(materialize(df, name) for name, df in unioned_tables.items())
            )
            unchanged_tables = _exclude_reports(bucketed, stale_ids)
            self._publish(
                staged_write,
                cases_to_shuffle,
                unchanged_tables,
                staged_write.previous.notes["buckets"],
                hot_rows,
            )

    def _publish(
        self,
        staged_write: StagedWrite,
        cases: Cases,
        unchanged_tables: Mapping[str, DataFrame],
        buckets: int,
        hot_rows: int,
    ) -> None:
        """Bucket ``cases``, union them with the pre-bucketed ``unchanged_tables`` and commit."""
        child_keys = union_by_name(
            child.selectExpr("case_id AS report") for child in cases.children
        )
        hot_keys = HotKeySalter.find(child_keys.dropna(), ["report"], hot_rows)

        def write_case_table(name: str, df: DataFrame) -> None:
            key, *value_columns = TABLE_SCHEMAS[name].names
            df = df.select(key, *value_columns, col(key).alias("report")).dropna(
                subset=key
            )
            if hot_keys:
                hot_df = df.filter(hot_keys.is_hot()).drop("report")
                hot_df.write.parquet(f"{staged_write.folder}/crowded/{name}")
                df = df.filter(~hot_keys.is_hot())
            # Use one task per bucket so that each bucket is written as a single sorted file.
            df = df.drop("report").repartition(buckets, key)
            writer = (
                unchanged_tables[name].unionByName(df) if unchanged_tables else df
            ).write.bucketBy(buckets, key)
            writer = writer.sortBy(key).option(
                "path", self._place(staged_write.write_id, name)
            )
            writer.saveAsTable(
                _catalog_table_name(staged_write.write_id, name), "parquet"
            )

        tables = _get_tables_by_name(cases).items()
        side_by_side(
            self._spark, *(partial(write_case_table, name, df) for name, df in tables)
        )
        staged_write.commit(replaces=True, buckets=buckets, crowded=bool(hot_keys))

    def parts(self, predicate: Column) -> list[Cases]:
        """Return matching reports with the child tables: the bucketed part and any hot-key part."""
        parts = self._parts(self._ledger.latest())
        return [part.with_reports(part.reports.filter(predicate)) for part in parts]

    def _parts(self, commit: Commit | None) -> list[Cases]:
        if commit is None:
            raise FileNotFoundError(
                f"nothing has been published to {self._ledger.path}"
            )

        def read_bucketed_table(name: str) -> DataFrame:
            # Spark reads bucketing metadata only from the catalog, which may be empty in a new session.
            table = _catalog_table_name(commit.write_id, name)
            schema = TABLE_SCHEMAS[name]
            key = schema.names[0]
            location = to_sql_literals(self._place(commit.write_id, name))
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {commit.notes['buckets']} BUCKETS"
                f" LOCATION {location}"
            )
            return self._spark.table(table)

        def read_hot_key_table(name: str) -> DataFrame:
            reader = self._spark.read.schema(TABLE_SCHEMAS[name])
            return reader.parquet(self._place(commit.write_id, f"crowded/{name}"))

        parts = [Cases(*map(read_bucketed_table, CASE_TABLES), co_located=True)]
        if commit.notes["crowded"]:
            parts.append(Cases(*map(read_hot_key_table, CASE_TABLES)))
        return parts

    def _place(self, write_id: str, name: str) -> str:
        """Return the table's absolute path; the catalog resolves relative paths in its warehouse."""
        return Folder(
            self._spark, f"{self._ledger.folder(write_id)}/{name}"
        ).full_path()


def _get_tables_by_name(cases: Cases) -> dict[str, DataFrame]:
    return dict(zip(CASE_TABLES, (cases.reports, *cases.children)))


def _exclude_reports(cases: Cases, report_ids: DataFrame) -> dict[str, DataFrame]:
    """Anti-join each case table against ``report_ids`` and return the results by table name."""
    join_keys = {name: TABLE_SCHEMAS[name].names[0] for name in CASE_TABLES}
    return {
        name: df.join(report_ids.toDF(join_keys[name]), join_keys[name], "left_anti")
        for name, df in _get_tables_by_name(cases).items()
    }


def _catalog_table_name(write_id: str, name: str) -> str:
    return f"{name}_{write_id.replace('-', '_')}"
