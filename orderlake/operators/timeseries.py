"""Daily series: anomaly flags and a per-product demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.analytics import order_day
from orderlake.session import ensure_checkpoint_dir


def daily_net_anomalies(daily: DataFrame, lookback_days: int = 28, min_days: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Days whose net lies more than ``z_limit`` population standard
    deviations from the mean of the preceding ``lookback_days`` days.

    Rather than one window over the whole series, each day is sent forward
    to the ``lookback_days`` days it precedes (a bounded fan-out) and the
    statistics are an equi-join and aggregate on the target day, which
    parallelises over days.
    """
    series = daily.where(F.col("net").isNotNull()).select("order_day", "net")
    history = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(lookback_days))).alias("ahead"), F.col("net").alias("past")
        , "order_day"
    ).select(F.date_add("order_day", F.col("ahead")).alias("order_day"), "past")
    stats = history.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("days"), F.avg("past").alias("mean"), F.stddev_pop("past").alias("std")
    ).where(F.col("days") >= min_days)
    joined = series.join(stats, "order_day")
    z = F.when(F.col("std") != 0, (F.col("net") - F.col("mean")) / F.col("std"))
    return joined.select("order_day", "net", "mean", "std", z.alias("z")).where(F.abs("z") > z_limit)


def product_demand_forecast(cleansed: DataFrame, horizon_days: int = 28, half_life_days: int = 180) -> DataFrame:
    """Daily units per product for the ``horizon_days`` after the last order day.

    A product's level is the mean of its daily units over the whole history, a day
    counting half as much as one ``half_life_days`` later, so it follows trends; days
    without orders count as zero. The level is multiplied by how the weekday and the
    calendar month of the forecast day stand to the average day, over all products and
    years. Units per product and day are summed once and written to the checkpoint folder.
    """
    ensure_checkpoint_dir(cleansed.sparkSession)
    rows = cleansed.select("ProductName", order_day(cleansed).alias("day"), F.col("OrderQuantity").cast("long").alias("q"))
    rows = rows.where(F.col("day").isNotNull() & F.col("ProductName").isNotNull())
    daily = rows.groupBy("ProductName", "day").agg(F.coalesce(F.sum("q"), F.lit(0)).alias("units")).checkpoint()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return daily.select("ProductName", F.col("day").alias("forecast_day"), F.col("units").cast("double").alias("units_forecast"))
    days = (last - first).days + 1
    fade = 0.5 ** (1 / half_life_days)
    weight = F.pow(F.lit(fade), F.date_diff(F.lit(last), "day"))
    levels = daily.groupBy("ProductName").agg((F.sum(F.col("units") * weight) * (1 - fade) / (1 - fade**days)).alias("level"))

    calendar = cleansed.sparkSession.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    total = calendar.join(daily.groupBy("day").agg(F.sum("units").alias("units")), "day", "left").fillna(0, ["units"])
    mean = total.agg(F.avg("units")).first()[0] or 1.0
    weekday = total.groupBy(F.dayofweek("day").alias("weekday")).agg((F.avg("units") / mean).alias("by_weekday"))
    month = total.groupBy(F.month("day").alias("month")).agg((F.avg("units") / mean).alias("by_month"))
    horizon = cleansed.sparkSession.range(1, horizon_days + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_day"))
    season = (
        horizon.withColumns({"weekday": F.dayofweek("forecast_day"), "month": F.month("forecast_day")})
        .join(weekday, "weekday", "left").join(month, "month", "left")
        .select("forecast_day", (F.coalesce("by_weekday", F.lit(1.0)) * F.coalesce("by_month", F.lit(1.0))).alias("factor"))
    )
    # One row for each day of the horizon, so each product takes them as one array.
    factors = season.agg(F.collect_list(F.struct("forecast_day", "factor"))).first()[0]
    ahead = F.array(*[F.struct(F.lit(f["forecast_day"]).alias("forecast_day"), F.lit(f["factor"]).alias("factor")) for f in factors])
    return levels.select("ProductName", "level", F.explode(ahead).alias("ahead")).select(
        "ProductName", "ahead.forecast_day", F.greatest(F.lit(0.0), F.col("level") * F.col("ahead.factor")).alias("units_forecast")
    )
