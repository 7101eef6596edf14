"""Forecasts of monthly units per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir

#: Months that a forecast is made for, and that it looks back on.
AHEAD, BACK = 3, 12


def _forecast(units: DataFrame, from_month) -> DataFrame:
    """Forecasts for the ``AHEAD`` months from ``from_month`` on, made from the ``BACK`` months before it.

    All categories together follow a straight line, and each keeps its share of
    them: single categories sell too few units a month to show a trend of their own.
    """
    known = units.where((F.col("month") < from_month) & (F.col("month") >= from_month - BACK))
    months = units.agg(F.min("month").alias("first")).select(F.explode(F.sequence(F.greatest(F.col("first"), F.lit(from_month - BACK)), F.lit(from_month - 1))).alias("month"))
    totals = months.join(known.groupBy("month").agg(F.sum("units").alias("units")), "month", "left").select(
        (F.col("month") - from_month).cast("double").alias("x"), F.coalesce("units", F.lit(0)).cast("double").alias("y")
    )
    slope, x, y, total = totals.agg(F.regr_slope("y", "x"), F.avg("x"), F.avg("y"), F.sum("y")).first()
    shares = known.groupBy("product_category").agg(F.sum("units").alias("sold"))
    ahead = units.select("product_category").distinct().select("product_category", F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))).alias("step"))
    level = F.greatest(F.lit(y or 0.0) + F.lit(slope or 0.0) * (F.col("step") - F.lit(x or 0.0)), F.lit(0.0))
    share = F.coalesce(F.col("sold"), F.lit(0)) / F.lit(total) if total else F.lit(0.0)
    return ahead.join(shares, "product_category", "left").select(
        "product_category",
        (F.col("step") + from_month).alias("month"),
        F.round(level * share, 6).alias("forecast_units"),
    )


def category_units_forecast(monthly: DataFrame) -> DataFrame:
    """Units of each category in the last three known months, with a trial forecast, and in the next three.

    ``monthly`` has ``order_month``, ``product_category`` and ``total_units_sold``.
    The trial knows only the months before the three it is made for.  A month
    without a row counts as no units.
    """
    ensure_checkpoint_dir(monthly.sparkSession)
    month = (F.year("order_month") * 12 + F.month("order_month") - 1).cast("int")
    units = monthly.groupBy("product_category", month.alias("month")).agg(F.sum("total_units_sold").alias("units")).checkpoint()
    last = units.agg(F.max("month")).first()[0] or 0
    forecasts = _forecast(units, last - AHEAD + 1).union(_forecast(units, last + 1))
    actual = F.when(F.col("month") <= last, F.coalesce("units", F.lit(0))).cast("long")
    return forecasts.join(units, ["product_category", "month"], "left").select(
        "product_category",
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("order_month"),
        actual.alias("actual_units"),
        "forecast_units",
    )
