"""Expected daily sales per store and SKU."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def demand_forecast(daily_units: DataFrame, as_of: dt.date | str, days: int = 7, history_days: int = 84,
                    recent_days: int = 28) -> DataFrame:
    """Forecast units per store, SKU and day for ``days`` days from ``as_of`` on.

    ``daily_units`` is the sales series (order_date, store_id, sku_id, units).  Every
    pair that sold before ``as_of`` has a forecast; rows from ``as_of`` on are ignored.

    Most pairs sell too little to be judged alone.  The starting point for a pair is
    its store's share times its SKU's share of all units.  The pair's own sales correct
    it, the more so the more pairs differ from their starting points beyond the chance
    of daily sales (an empirical Bayes estimate from the data).  The result is scaled
    by weekday and by how the last ``recent_days`` compare with the whole history.

    Only one row per weekday and one of totals reach the driver.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    since = as_of - dt.timedelta(days=history_days)
    past = (daily_units.filter(F.col("order_date") < F.lit(as_of))
            .select("order_date", "store_id", "sku_id", "units").checkpoint())
    units = F.when(F.col("order_date") >= F.lit(since), F.col("units"))
    pairs = (past.groupBy("store_id", "sku_id")
             .agg(F.coalesce(F.sum(units), F.lit(0)).cast("double").alias("units"),
                  F.coalesce(F.sum(units * units), F.lit(0)).cast("double").alias("squares")))
    by_day = (past.filter(F.col("order_date") >= F.lit(since)).groupBy("order_date")
              .agg(F.sum("units").alias("units")).collect())
    sold = {row["order_date"]: float(row["units"] or 0) for row in by_day}
    length = (as_of - min(sold)).days if sold else 1
    total = sum(sold.values())

    expected = F.greatest(F.col("of_store") * F.col("of_sku") / F.lit(total or 1.0), F.lit(0.0))
    pairs = (pairs.withColumn("of_store", F.sum("units").over(Window.partitionBy("store_id")))
             .withColumn("of_sku", F.sum("units").over(Window.partitionBy("sku_id")))
             .withColumn("expected", expected))
    chance, spread = _spread(pairs, total, length)
    correction = ((F.lit(chance) + F.lit(spread) * F.greatest("units", F.lit(0.0)))
                  / (F.lit(chance) + F.lit(spread) * F.col("expected")))

    dates = [as_of + dt.timedelta(days=k) for k in range(days)]
    factors = F.array(*[F.struct(F.lit(day).alias("forecast_date"), F.lit(_day_factor(sold, day, as_of, length, recent_days)).alias("factor"))
                        for day in dates])
    return (pairs.withColumn("rate", F.col("expected") * correction / F.lit(float(length)))
            .select("store_id", "sku_id", "rate", F.inline(factors))
            .select("store_id", "sku_id", "forecast_date", (F.col("rate") * F.col("factor")).alias("forecast_units")))


def _spread(pairs: DataFrame, total: float, length: int) -> tuple[float, float]:
    """How much a pair's units vary by chance, per unit, and how much pairs differ from what is expected.

    Pairs that never sold have no row; their part follows from the totals of stores and SKUs.
    """
    sums = pairs.agg(
        F.sum(F.col("squares") - F.col("units") ** 2 / length).alias("within"),
        F.sum((F.col("units") - F.col("expected")) ** 2).alias("apart"), F.sum(F.col("expected") ** 2).alias("seen"),
        F.sum(F.col("units") * F.col("of_store")).alias("stores"), F.sum(F.col("units") * F.col("of_sku")).alias("skus")).first()
    if total <= 0 or not sums["seen"]:
        return 1.0, 0.0
    chance = max(sums["within"] / total * length / max(length - 1, 1), 1e-9)
    every = max(sums["stores"] * sums["skus"] / total ** 2, sums["seen"])
    return chance, max((sums["apart"] + every - sums["seen"] - chance * total) / every, 0.0)


def _day_factor(sold: dict[dt.date, float], day: dt.date, as_of: dt.date, length: int, recent_days: int) -> float:
    """Sales on such a weekday, and lately, against an average day of the history."""
    average = sum(sold.values()) / length
    if average <= 0:
        return 1.0
    history = [as_of - dt.timedelta(days=k + 1) for k in range(length)]
    alike = [sold.get(x, 0.0) for x in history if x.weekday() == day.weekday()]
    recent = [sold.get(x, 0.0) for x in history[:recent_days]]
    weekday = sum(alike) / len(alike) / average if alike else 1.0
    return max(weekday, 0.0) * max(sum(recent) / len(recent) / average, 0.0)
