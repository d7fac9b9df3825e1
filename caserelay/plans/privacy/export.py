"""An export that is safer to share than the data feed, which does not filter by consent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caserelay.functions.cleaning import is_yes
from caserelay.functions.secrets import pseudonymize
from caserelay.plans.feeds.records import build_records
from caserelay.plans.feeds.sync import DEMO_SECRET
from caserelay.schema import DATA_START, RECORD_COLUMNS
from caserelay.sources.tables import Cases, FolderSource
from caserelay.storage.ledger import Ledger
from caserelay.storage.scratch import create_scratch_folder

CONSENT_COLUMN = "client_consent_share_data"
IDENTIFYING_COLUMNS = ("id", "type_of_non_gbv_related", "non_intervention")


def build_shareable_records(cases: Cases, secret: str) -> DataFrame:
    """Build pseudonymized records without free text for clients whose consent is exactly ``yes``."""
    records = build_records(
        cases.with_reports(cases.reports.filter(is_yes(CONSENT_COLUMN)))
    )
    return records.select(
        pseudonymize(records.sparkSession, secret, col("id")).alias("case_key"),
        *(column for column in RECORD_COLUMNS if column not in IDENTIFYING_COLUMNS),
    )


def export_with_consent(cases: Cases, destination: str, secret: str) -> DataFrame:
    """Publish the shareable records, replacing any previous export.

    The commit metadata records the number of withheld reports and nothing else about them.
    """
    ledger = Ledger(cases.reports.sparkSession, destination)
    withheld_count = cases.reports.filter(~is_yes(CONSENT_COLUMN)).count()
    ledger.publish(
        build_shareable_records(cases, secret),
        replaces=True,
        withheld_reports=withheld_count,
    )
    return ledger.read()


def consented_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the changed records of consenting clients to a new folder and return them."""
    cases = FolderSource(spark, data_dir).changed_cases(DATA_START)
    return export_with_consent(
        cases, create_scratch_folder(spark, "consented"), DEMO_SECRET
    )
