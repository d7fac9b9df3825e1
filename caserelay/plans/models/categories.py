"""Impute missing case categories from the types of violence reported."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, count

from caserelay.plans.models.training import split_for_training
from caserelay.plans.statistics.codes import with_nature_sets
from caserelay.sources.tables import read_tables
from caserelay.storage.scratch import create_scratch_folder, materialize


def with_known_category(reports: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``known_category``: the report's category if it is in the lookup table, otherwise null."""
    categories = lookups.filter(lookups.table_name == "case_categories")
    known_categories = categories.selectExpr(
        "id AS category_id", "id AS known_category"
    )
    return reports.join(known_categories, "category_id", "left")


def train_category_model(training_data: DataFrame, path: str) -> None:
    """Fit a naive Bayes model to reports with ``natures`` and ``known_category``, and save it."""
    grouped = training_data.groupBy(
        "natures", col("known_category").cast("string").alias("category")
    )
    examples = materialize(grouped.agg(count("*").alias("weight")), "category-examples")
    if examples.isEmpty():
        raise ValueError("there is no report with a known category to learn from")
    stages = [
        StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="natures", outputCol="features", numFeatures=1 << 13, binary=True
        ),
        NaiveBayes(weightCol="weight", smoothing=0.01),
    ]
    Pipeline(stages=stages).fit(examples).save(path)


def predict_categories(reports: DataFrame, path: str) -> DataFrame:
    """Score reports with the saved model, adding ``predicted_category`` and ``confidence``."""
    model = PipelineModel.load(path)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="named", labels=model.stages[0].labels
    )
    return label_decoder.transform(model.transform(reports)).select(
        *reports.columns,
        col("named").cast("bigint").alias("predicted_category"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def impute_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on categorized reports created before 2024 and predict a category for all other reports."""
    tables = ("incident_reports", "case_natures", "lookup_entries")
    reports, natures, lookups = read_tables(spark, data_dir, *tables)
    training_data, scoring_data = split_for_training(
        with_nature_sets(with_known_category(reports, lookups), natures),
        "known_category",
    )
    path = f"{create_scratch_folder(spark, 'categories')}/model"
    train_category_model(training_data, path)
    predictions = predict_categories(
        scoring_data.select("id", "known_category", "natures"), path
    )
    return predictions.drop("natures")
