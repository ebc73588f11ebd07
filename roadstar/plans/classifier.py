"""Predict accident severity from weather, time of day, daylight and road features.

Training rows are the start-grain star rows (one per accident part and matched
observation) with a known severity. The split into training and held-out rows
is by a hash of the accident id, so it is repeatable and an accident never
lands on both sides. The model is a Spark ML pipeline: categorical columns
are hashed to a fixed number of features, however many values they have,
missing readings are imputed with an indicator, and a multinomial logistic
regression is fitted, all distributed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.plans.star import star_inputs
from roadstar.session import ensure_checkpoint_dir

CATEGORICAL = ["weather_condition", "sunrise_sunset", "civil_twilight", "hour_text"]
HASHED_FEATURES = 1024
HELD_OUT_PERCENT = 20


def feature_rows(star: DataFrame) -> DataFrame:
    """Model inputs per star row, with the held-out flag; rows of unknown severity are dropped."""
    return star.where(F.col("severity") > 0).select(
        "id", "time",
        F.col("severity").cast("double").alias("label"),
        F.coalesce(F.col("temperature"), F.lit(0.0)).alias("temperature"),
        F.coalesce(F.col("humidity"), F.lit(0.0)).alias("humidity"),
        F.col("temperature").isNull().cast("double").alias("temperature_missing"),
        F.col("humidity").isNull().cast("double").alias("humidity_missing"),
        F.col("is_intersection").cast("double").alias("is_intersection"),
        F.col("is_traffic_signal").cast("double").alias("is_traffic_signal"),
        F.col("distance").alias("distance"),
        F.coalesce(F.col("weather_condition"), F.lit("")).alias("weather_condition"),
        "sunrise_sunset", "civil_twilight",
        F.hour("time").cast("string").alias("hour_text"),
        (F.pmod(F.xxhash64("id"), F.lit(100)) < HELD_OUT_PERCENT).alias("held_out"),
    )


def severity_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="categories", numFeatures=HASHED_FEATURES)
    numeric = ["temperature", "humidity", "temperature_missing", "humidity_missing",
               "is_intersection", "is_traffic_signal", "distance"]
    assembler = VectorAssembler(inputCols=[*numeric, "categories"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               family="multinomial")
    return Pipeline(stages=[hasher, assembler, model])


def train(rows: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training rows, cached only while fitting (several passes read them)."""
    training = rows.where(~F.col("held_out")).persist()
    try:
        return severity_pipeline().fit(training)
    finally:
        training.unpersist()


def held_out_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.where(F.col("held_out")))
    return scored.select("id", "time", F.col("label").cast("int").alias("severity"),
                         F.col("prediction").cast("int").alias("predicted_severity"))


def severity_classifier(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Fit the severity model on the training rows; return its predictions for the held-out rows."""
    ensure_checkpoint_dir(spark)
    rows = feature_rows(star_inputs(spark, source_dir, regions).star("start")).checkpoint()  # read for both
    return held_out_predictions(train(rows), rows)
