"""Predict meter failures from battery voltage, signal strength, temperature and error flags."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.timestamps import has_plausible_event_time, seconds_between
from gridops.operators.ordering import with_rank
from gridops.session import checkpoint, run_concurrently, resolve_output_dir
from gridops.sources.schemas import BATTERY_WARNING, LAST_GASP
from gridops.sources.sinks import SnapshotTable
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, HOUR, as_utc

log = logging.getLogger(__name__)

NUM_FOLDS = 5

# Gauges whose mean and slope are used as features, mapped to the baseline used to impute a missing mean.
_GAUGE_BASELINES = {
    "battery_voltage": 3.6,
    "signal_strength_dbm": -65.0,
    "internal_temperature_c": 30.0,
}
_ERROR_FLAGS = ("communication_error", "meter_error", "tamper_detected")


def meter_features(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return meters still working at `cutoff`, with `features` from earlier data and whether they `failed` later."""
    is_before_cutoff = F.col("event_time") < as_utc(cutoff)
    offset_hours = F.when(
        has_plausible_event_time(), seconds_between(cutoff, "event_time") / 3600
    )
    feature_aggs: list[Column] = [
        *(
            F.coalesce(F.avg(gauge), F.lit(baseline))
            for gauge, baseline in _GAUGE_BASELINES.items()
        ),
        *(
            F.coalesce(F.regr_slope(gauge, offset_hours), F.lit(0.0))
            for gauge in _GAUGE_BASELINES
        ),
        *(F.sqrt(F.count_if(flag) / F.count("*")) for flag in _ERROR_FLAGS),
    ]
    reading_features = (
        tables["meter_readings"]
        .filter(is_before_cutoff)
        .groupBy("meter_id")
        .agg(F.array(*feature_aggs).alias("history"))
    )
    alert_stats = (
        tables["meter_alerts"]
        .groupBy("meter_id")
        .agg(
            F.min(
                F.when(F.col("message_type") == LAST_GASP, F.col("event_time"))
            ).alias("failure_time"),
            F.count_if(
                (F.col("message_type") == BATTERY_WARNING) & is_before_cutoff
            ).alias("warnings"),
        )
    )
    failure_time = F.col("failure_time")
    return (
        tables["meters"]
        .join(reading_features, "meter_id")
        .join(alert_stats, "meter_id", "left")
        .filter(failure_time.isNull() | (failure_time >= as_utc(cutoff)))
        .select(
            "meter_id",
            failure_time.isNotNull().alias("failed"),
            array_to_vector(
                F.array_append("history", F.log1p(F.zeroifnull("warnings")))
            ).alias("features"),
        )
    )


def _fit_model(train_df: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(family="binomial", regParam=0.02, tol=1e-3).fit(train_df)


def _with_risk(features_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    return model.transform(features_df).select(
        *features_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def meter_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_NOW - 2 * HOUR,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and cross-validate a model that predicts meter failure after `cutoff` from earlier data.

    Each meter's risk is an out-of-fold logistic regression prediction. A model trained on all meters
    is saved as `failure_model`, and the held-out ROC AUC as `failure_model_quality`.
    """
    output_path = resolve_output_dir(spark, output_dir, "failure-risk")
    # Assign folds round-robin in hash order so they stay balanced even with few meters.
    ranked_df = with_rank(
        meter_features(Tables(spark, data_dir), cutoff),
        "turn",
        [F.xxhash64("meter_id"), "meter_id"],
    )
    labeled_df = checkpoint(
        ranked_df.selectExpr(
            "*", f"int(turn % {NUM_FOLDS}) AS fold", "double(failed) AS label"
        )
    )
    fold_labels = labeled_df.select("fold", "label").distinct().collect()

    def fit_excluding_fold(fold: int | None) -> LogisticRegressionModel | None:
        if all(row.fold == fold for row in fold_labels):
            return None
        return _fit_model(labeled_df.filter(~F.col("fold").eqNullSafe(fold)))

    def score_fold(fold: int, model: LogisticRegressionModel | None) -> DataFrame:
        holdout_df = labeled_df.filter(F.col("fold") == fold)
        return (
            _with_risk(holdout_df, model)
            if model
            else holdout_df.withColumn("risk", F.lit(0.0))
        )

    *fold_models, final_model = run_concurrently(
        spark, fit_excluding_fold, [*range(NUM_FOLDS), None]
    )
    scored_df = reduce(
        DataFrame.union,
        (score_fold(fold, model) for fold, model in enumerate(fold_models)),
    )
    if final_model:
        SnapshotTable(spark, f"{output_path}/failure_model").replace_with(
            final_model.save
        )

    has_both_classes = len({row.label for row in fold_labels}) == 2
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored_df)
        if has_both_classes
        else None
    )
    log.info("held-out area under the ROC curve: %s", auc)
    metrics_df = spark.range(1, numPartitions=1).select(
        F.lit(auc).cast("double").alias("held_out_auc")
    )
    SnapshotTable(spark, f"{output_path}/failure_model_quality").replace(metrics_df)
    return scored_df.select("meter_id", "failed", "fold", "risk")


def score_failure_risk(
    spark: SparkSession, data_dir: str, *, model_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Score the meters still working at `now` with the model that `meter_failure_risk` saved in `model_dir`."""
    model = LogisticRegressionModel.load(
        SnapshotTable(spark, f"{model_dir}/failure_model").current_folder()
    )
    return _with_risk(meter_features(Tables(spark, data_dir), now), model).select(
        "meter_id", "risk"
    )
