"""Estimate the probability that a client was referred when the answer is missing or ambiguous."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from caserelay.functions.cleaning import parse_yes_no, normalize_text
from caserelay.operators.changes import union_by_name
from caserelay.plans.models.training import split_for_training
from caserelay.schema import BIGINT, INT, build_schema
from caserelay.session import create_small_df
from caserelay.sources.tables import read_table
from caserelay.storage.scratch import create_scratch_folder, materialize

FEATURES = (
    "category_id",
    "health_state_id",
    "place_of_incident_id",
    "has_vulnerability",
)


def _normalize_features(reports: DataFrame) -> DataFrame:
    return reports.withColumns(
        {name: coalesce(normalize_text(name), lit("")) for name in FEATURES}
    )


def _hash_features(df: DataFrame) -> DataFrame:
    """Hash the categorical features. No vocabulary is needed, and unseen values carry no weight."""
    hasher = FeatureHasher(
        numFeatures=1 << 14, inputCols=list(FEATURES), outputCol="features"
    )
    return hasher.transform(df)


def train_referral_model(training_data: DataFrame, path: str) -> None:
    """Fit a logistic regression to reports with a 0/1 ``label`` and save it in a new folder."""
    counts = (
        _normalize_features(training_data)
        .groupBy(*FEATURES, "label")
        .agg(count("*").alias("weight"))
    )
    # Add one featureless example per class so the fit is defined even if the data has only one class.
    prior = create_small_df(
        counts.sparkSession, [(0, 1), (1, 1)], build_schema(label=INT, weight=BIGINT)
    )
    examples = materialize(
        union_by_name([counts, prior]).hint("rebalance"), "referral-examples"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.005, maxIter=50, tol=1e-4
    )
    estimator.fit(_hash_features(examples)).save(path)


def score_referrals(reports: DataFrame, path: str) -> DataFrame:
    """Return each report's ``id``, ``label`` and referral ``probability`` from the saved model."""
    scored = LogisticRegressionModel.load(path).transform(
        _hash_features(_normalize_features(reports))
    )
    return scored.select(
        "id", "label", vector_to_array("probability")[1].alias("probability")
    )


def estimate_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reports created before 2024 with an unambiguous answer and score all other reports."""
    reports = read_table(spark, data_dir, "incident_reports")
    training_data, scoring_data = split_for_training(
        reports.withColumn("label", parse_yes_no("client_referred")), "label"
    )
    path = f"{create_scratch_folder(spark, 'referrals')}/model"
    train_referral_model(training_data, path)
    return score_referrals(scoring_data, path)
