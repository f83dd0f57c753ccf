"""Forecast each meter's mean power one hour ahead from its historical readings."""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.clock import (
    MINUTES_PER_HOUR,
    to_epoch_minutes,
    from_epoch_minutes,
)
from tallymill.operators.cleaning import drop_unparsed
from tallymill.workspace import materialize

HOLDOUT_START_DATE = datetime.date(2024, 7, 1)
CLOSING_MINUTES = 10


def _build_hourly_features(readings_df: DataFrame) -> DataFrame:
    """Build features for each hour whose preceding hour has readings, using only data from before it began.

    Each window partition holds one row per hour for a single meter, so its size is bounded by the date
    range regardless of reporting frequency.
    """
    epoch_minute = to_epoch_minutes(F.col("read_at"))
    closing_power = F.when(
        F.minute("read_at") >= MINUTES_PER_HOUR - CLOSING_MINUTES, F.col("power")
    )
    hourly_df = drop_unparsed(readings_df).groupBy(
        "meter_id", F.floor(epoch_minute / MINUTES_PER_HOUR).alias("hour")
    )
    hourly_df = hourly_df.agg(
        F.avg("power").alias("mean_power"),
        F.coalesce(F.avg(closing_power), F.avg("power")).alias("closing"),
    )

    def historical_mean(*partition_cols: Column) -> Column:
        history_window = (
            Window.partitionBy("meter_id", *partition_cols)
            .orderBy("hour")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.avg("mean_power").over(history_window)

    meter_window = Window.partitionBy("meter_id").orderBy("hour")
    features_df = hourly_df.withColumn("level", historical_mean())
    features_df = features_df.withColumn(
        "habit", F.coalesce(historical_mean(F.pmod("hour", F.lit(24))), "level")
    )
    features_df = features_df.withColumns(
        {
            "follows": F.lag("hour").over(meter_window) == F.col("hour") - 1,
            "previous_power": F.lag("mean_power").over(meter_window),
            "previous_closing": F.lag("closing").over(meter_window),
            "previous_habit": F.coalesce(F.lag("habit").over(meter_window), "level"),
            "hour_start": from_epoch_minutes(F.col("hour") * MINUTES_PER_HOUR),
        }
    )
    return features_df.filter("follows")


def forecast_load(
    readings_df: DataFrame, holdout_start_date: datetime.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return hourly forecasts as ``(meter_id, hour_start, mean_power, previous_power, held_out, predicted_power)``.

    The model is a linear regression on the previous hour's mean power, the mean over its closing minutes,
    the meter's historical means for the current and previous hour of day, and its overall historical mean,
    which has a separate coefficient for each weekday and weekend hour. Data from ``holdout_start_date``
    onward is excluded from training. With no training data, the forecast is the previous hour's power.
    """
    df = materialize(_build_hourly_features(readings_df), "hours")
    df = df.withColumn(
        "held_out", F.col("hour_start").cast("date") >= holdout_start_date
    )
    hour_slot = F.hour("hour_start") + F.when(
        F.weekday("hour_start") >= 5, 24
    ).otherwise(0)
    level_features = {
        f"level_{slot}": F.when(hour_slot == slot, F.col("level")).otherwise(0)
        for slot in range(48)
    }
    df = df.withColumns(level_features)
    prediction = F.col("previous_power")
    train_df = df.filter(~F.col("held_out"))
    if not train_df.isEmpty():
        feature_columns = [
            "previous_power",
            "previous_closing",
            "habit",
            "previous_habit",
            "level",
            *level_features,
        ]
        stages = [
            VectorAssembler(inputCols=feature_columns, outputCol="features"),
            LinearRegression(labelCol="mean_power", solver="normal", regParam=1e-3),
        ]
        df = Pipeline(stages=stages).fit(train_df).transform(df)
        prediction = F.nanvl("prediction", prediction)
    output_columns = [
        "meter_id",
        "hour_start",
        "mean_power",
        "previous_power",
        "held_out",
    ]
    return df.select(*output_columns, prediction.alias("predicted_power"))
