"""Forecast which sheets will be edited soon."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    struct,
    unix_seconds,
    when,
)

from weekboard.functions.instants import SECONDS_PER_HOUR, timestamp_literal
from weekboard.operators.snapshots import VERSION_COLUMNS
from weekboard.scratch import staged
from weekboard.settings import DEFAULT_CUTOFF
from weekboard.sources.tables import read_table

# Exponential decay time constants: a save's weight falls to 1/e after this many hours.
_DECAY_HOURS = (24, 96)


def _aggregate_activity_features(
    origin: datetime, horizon: timedelta, label_filter: Column
) -> Column:
    """Aggregate a sheet's features as of ``origin`` and a label for whether it was saved within ``horizon``."""
    saved_at = col("snapshot_ts")
    hours_before = (
        unix_seconds(timestamp_literal(origin)) - unix_seconds(saved_at)
    ) / SECONDS_PER_HOUR
    age_hours = when(
        col("received_at") < timestamp_literal(origin), greatest(hours_before, lit(0.0))
    )
    features = [
        count(age_hours),
        F.min(age_hours),
        F.max(age_hours) - F.min(age_hours),
        *(F.sum(exp(-age_hours / decay_hours)) for decay_hours in _DECAY_HOURS),
    ]
    in_horizon = (saved_at >= timestamp_literal(origin)) & (
        saved_at < timestamp_literal(origin + horizon)
    )
    return struct(
        count(age_hours).alias("past_saves"),
        array(*map(log1p, features)).alias("features"),
        bool_or(in_horizon & label_filter).alias("saved"),
    )


def forecast_saves(
    snapshots_df: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict the ``probability`` that each sheet known at ``cutoff`` is saved within the next ``horizon``.

    The model is trained on features from one horizon earlier, with labels received before the cutoff.
    ``saved`` is the actual outcome, included for evaluation only; it is never used for the forecast.
    """
    saves_df = snapshots_df.select(*VERSION_COLUMNS, "received_at").distinct()
    received_before_cutoff = col("received_at") < timestamp_literal(cutoff)
    features_df = staged(
        saves_df.groupBy("sheet_id").agg(
            _aggregate_activity_features(
                cutoff - horizon, horizon, received_before_cutoff
            ).alias("rehearsal"),
            _aggregate_activity_features(cutoff, horizon, lit(True)).alias("present"),
        )
    )
    train_df, inference_df = (
        features_df.select("sheet_id", f"{split}.*")
        .filter(col("past_saves") > 0)
        .withColumn("features", array_to_vector(col("features")))
        for split in ("rehearsal", "present")
    )
    total_count, positive_count = train_df.select(count("*"), count_if("saved")).first()
    if 0 < positive_count < total_count:
        estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        inference_df = estimator.fit(
            train_df.withColumn("label", col("saved").cast("int"))
        ).transform(inference_df)
        probability = F.round(vector_to_array(col("probability"))[1], 6)
    else:
        probability = lit((positive_count + 1) / (total_count + 2))
    return inference_df.select(
        "sheet_id", "past_saves", probability.alias("probability"), "saved"
    )


def forecast_sheet_activity(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    horizon_hours: int = 72,
) -> DataFrame:
    """Predict which sheets will be edited soon, so that inactive ones can be polled less often."""
    snapshots_df = read_table(spark, input_dir, "sheet_snapshots")
    return forecast_saves(snapshots_df, cutoff, timedelta(hours=horizon_hours))
