"""Tip prediction for card-paid yellow trips with Spark ML.

Features come from the staged trip (amounts other than tip and total,
distance, passengers, codes, time of day, duration) and the pickup and dropoff
zones' attributes.  The model is fitted on January-May pickups, evaluated on
June pickups against a predict-the-mean baseline, and saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import seconds_between, weekday_monday1
from farebox.operators.relational import join_dimension
from farebox.plans.trip_models import TripModels
from farebox.session import new_work_dir
from farebox.sinks.tables import settled

# Training and evaluation periods (pickup dates, inclusive).
TRAIN_DAYS = (dt.date(2024, 1, 1), dt.date(2024, 5, 31))
TEST_DAYS = (dt.date(2024, 6, 1), dt.date(2024, 6, 30))

# Training rows that one task holds; each round of boosting reads them again.
TRAINING_ROWS_PER_TASK = 200_000

NUMERIC_FEATURES = [
    "fare_amount", "extra", "mta_tax", "tolls_amount", "improvement_surcharge", "trip_distance",
    "passenger_count", "ratecodeid", "hour", "weekday", "duration_minutes",
]
CATEGORICAL_FEATURES = ["pickup_borough", "dropoff_borough", "pickup_service_zone", "dropoff_service_zone"]


def tip_features(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Card-paid staged trips with numeric features, zone attributes and the ``tip_amount`` label."""
    card = staged.where(F.col("payment_type") == 1)
    with_zones = join_dimension(
        card, zones, key="locationid",
        roles={"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
        attributes=["borough", "service_zone"], how="left",
    )
    return with_zones.select(
        *[F.col(c).cast("double").alias(c) for c in ("fare_amount", "extra", "mta_tax", "tolls_amount", "improvement_surcharge", "trip_distance", "passenger_count", "ratecodeid")],
        F.hour("pickup_datetime").cast("double").alias("hour"),
        weekday_monday1("pickup_datetime").cast("double").alias("weekday"),
        (seconds_between("pickup_datetime", "dropoff_datetime") / 60.0).alias("duration_minutes"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL_FEATURES],
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.col("tip_amount").cast("double").alias("label"),
    )


def tip_pipeline(seed: int = 7) -> Pipeline:
    """Imputation, zone-attribute encoding and a gradient-boosted tree regressor."""
    imputed = [f"{c}_f" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=seed),
    ])


def training_parts(train: DataFrame, rows: int) -> DataFrame:
    """``rows`` training rows in parts of at most about ``TRAINING_ROWS_PER_TASK``.

    Features are small on disk, so a scan packs millions of them into one task, where the
    learner's copy is many times larger.
    """
    parts = -(-rows // TRAINING_ROWS_PER_TASK)
    if parts < 2:
        return train
    parts = max(parts, train.sparkSession.sparkContext.defaultParallelism)
    return train.withColumn("_row", F.monotonically_increasing_id()).repartition(parts, "_row").drop("_row")


def fit_tip_model(train: DataFrame, rows: int) -> PipelineModel:
    """The fitted pipeline: encoders learn from one scan each, the trees from evenly dealt parts."""
    *encoders, trees = tip_pipeline().getStages()
    encoded = Pipeline(stages=encoders).fit(train)
    return PipelineModel([*encoded.stages, trees.fit(encoded.transform(training_parts(train, rows)))])


def train_and_evaluate(features: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training period, save the model, and report RMSE against the mean-tip baseline."""
    features = settled(features, "tip-features")
    train = features.where(F.col("pickup_date").between(*TRAIN_DAYS) & F.col("label").isNotNull())
    test = features.where(F.col("pickup_date").between(*TEST_DAYS) & F.col("label").isNotNull())
    mean_tip, n_train = train.agg(F.avg("label"), F.count(F.lit(1))).first()
    model = fit_tip_model(train, n_train)
    model.write().save(model_path)
    scored = model.transform(test).withColumn("baseline", F.lit(mean_tip))
    errors = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("baseline") - F.col("label"), 2))).alias("baseline_rmse"),
    )
    return errors.select(F.lit(n_train).cast("bigint").alias("train_rows"), F.col("test_rows").cast("bigint"), "rmse", "baseline_rmse")


def run_tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip model trained on January-May, evaluated on June, saved to the work folder."""
    m = TripModels(spark, data_dir)
    features = tip_features(m.stg_yellow(), m.lookup())
    return train_and_evaluate(features, new_work_dir(spark, "tip-model"))
