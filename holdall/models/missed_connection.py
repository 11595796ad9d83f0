"""Predict the probability that a bag misses its connection, based on past transfers.

The model is a logistic regression on the time between the two flights. Scans are used only for
labels, so a connection can be scored as soon as it is booked.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.times import seconds_between, shift_time
from holdall.models.common import TEST, TRAIN, ScoringResult, part, split_name
from holdall.operators.connections import (
    CONNECTION_KEYS,
    get_attempted_connections,
    get_departed_connections,
)
from holdall.operators.journeys import TRANSFER_TIME
from holdall.operators.routing import current_schedules, first_versions
from holdall.sources.folders import Folder, materialize
from holdall.sources.tables import save

# Risk falls steeply over the first minutes of slack, then slowly. Each decay scale is one feature.
SLACK_SCALES_MIN = (15, 45, 135)
FEATURES = (*(f"tight_{scale}" for scale in SLACK_SCALES_MIN), "slack_unknown")
REGULARISATION = 0.002


def with_features(connections: DataFrame) -> DataFrame:
    """Add feature columns to connections that have `inbound` and `outbound` schedules.

    Slack is the minutes left after a standard transfer. It is unknown if the arrival time is
    missing or the inbound destination differs from the outbound origin (e.g. reversed legs).
    """
    airports_differ = F.col("inbound.airport_dest") != F.col("outbound.airport_origin")
    raw_slack = (
        seconds_between(
            shift_time("inbound.arr_time", TRANSFER_TIME), "outbound.dep_time"
        )
        / 60
    )
    slack = F.when(airports_differ, None).otherwise(raw_slack)
    tightness = [
        F.when(slack.isNull(), 0.0).otherwise(
            F.exp(-F.greatest(slack, F.lit(0)) / scale)
        )
        for scale in SLACK_SCALES_MIN
    ]
    return connections.withColumns(
        dict(zip(FEATURES, [*tightness, slack.isNull().cast("double")]))
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a model that adds `miss_probability`, using a constant if either class is absent."""
    row_count, missed_count = _class_counts(train_df)
    if missed_count in (0, row_count):
        miss_rate = (missed_count + 1) / (row_count + 2)
        constant_sql = f"SELECT *, {miss_rate}D AS miss_probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, predictionCol="miss_probability"
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(train_df)


def predict_missed_connection(
    scans: DataFrame,
    assignment_log: DataFrame,
    schedule_log: DataFrame,
    output: str,
    test_from: datetime,
    as_of: datetime,
) -> ScoringResult:
    """Fit on connections that departed before `test_from`, save the model, and score all with it.

    The report includes the saved model's path and its ROC AUC on the test split. The AUC is null
    unless the test split contains both classes.
    """
    spark = scans.sparkSession
    attempts = get_attempted_connections(
        scans, first_versions(assignment_log, "bag_id")
    )
    flights = current_schedules(schedule_log).select(
        "flight_id", "airport_origin", "airport_dest", "dep_time", "arr_time"
    )
    examples = with_features(get_departed_connections(attempts, flights, as_of)).select(
        "bag_id",
        *CONNECTION_KEYS,
        split_name("outbound.dep_time", test_from),
        "missed",
        F.col("missed").cast("double").alias("label"),
        *FEATURES,
    )
    examples = materialize(examples, "connections")

    folder = Folder(spark, output)
    model_path = f"{folder.path}/{folder.new_child('model')}/pipeline"
    fit(part(examples, TRAIN)).write().session(spark).save(model_path)
    scored = PipelineModel.read().session(spark).load(model_path).transform(examples)
    # Floating-point sums depend on summation order, so round to keep reruns reproducible.
    scored = scored.withColumn("miss_probability", F.round("miss_probability", 8))

    test_df = part(scored, TEST)
    report = test_df.agg(
        F.lit(model_path).alias("model_path"),
        F.count("*").alias("test_rows"),
        F.avg("label").alias("test_miss_rate"),
        F.avg("miss_probability").alias("test_mean_probability"),
        F.lit(_area_under_roc(test_df)).cast("double").alias("test_auc"),
    )
    output_cols = [
        "bag_id",
        *CONNECTION_KEYS,
        "split_name",
        "missed",
        "miss_probability",
    ]
    return ScoringResult(scored.select(*output_cols), save(report, f"{output}/report"))


def _class_counts(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(F.count("*"), F.count_if("missed")).first())


def _area_under_roc(scored: DataFrame) -> float | None:
    row_count, missed_count = _class_counts(scored)
    if missed_count in (0, row_count):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="miss_probability").evaluate(
        scored
    )
