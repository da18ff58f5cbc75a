"""Weekly demand forecast per product category by exponential smoothing.

Each category has a short series of weekly units.  Its level is smoothed at the pace
that would have forecast its own past best, one to four weeks ahead; categories are
fitted side by side, each on its few hundred weekly totals.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans.marketplace import kept_lines
from emporia.session import use_utc
from emporia.sources.tables import read_source

FIRST_WEEK = dt.date(2024, 12, 2)
WEEKS = 4
PACES = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6)


def smoothed_level(units: np.ndarray, weeks: int = WEEKS) -> float:
    """The level of a weekly series after its last week, at the pace with the least squared error over its second half."""
    starts = max(1, min(len(units), 8))
    levels = np.full(len(PACES), units[:starts].mean())
    errors = np.zeros(len(PACES))
    for week, value in enumerate(units):
        if week >= len(units) // 2:
            errors += ((units[week: week + weeks, None] - levels) ** 2).mean(axis=0)
        levels = levels + np.array(PACES) * (value - levels)
    return max(0.0, float(levels[errors.argmin()]))


def category_demand_forecast(order_lines: DataFrame, shop_orders: DataFrame, catalog_products: DataFrame, category_names: DataFrame,
                             first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Expected and real units per category for ``weeks`` weeks from the Monday ``first_week`` on.

    Only orders purchased before it shape the forecast.  Weeks without sales count as
    zero from the first week of all data on.
    """
    lines = kept_lines(order_lines, shop_orders, catalog_products, category_names)
    week = F.floor(F.datediff(F.to_date("purchased_at"), F.lit(first_week)) / 7).cast("int")
    sold = lines.groupBy("category", week.alias("week")).agg(F.count(F.lit(1)).alias("units"))
    past = sold.filter("week < 0")
    begin = past.agg(F.min("week")).first()[0] or 0

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        units = np.zeros(-begin)
        units[series["week"].to_numpy() - begin] = series["units"]
        return pd.DataFrame({"category": series["category"].iloc[:1], "forecast": [smoothed_level(units, weeks)]})

    levels = past.groupBy("category").applyInPandas(fit, "category string, forecast double")
    ahead = levels.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    actual = sold.withColumnRenamed("category", "_category").withColumnRenamed("week", "_week")
    return (ahead.join(actual, F.col("category").eqNullSafe(F.col("_category")) & (F.col("week") == F.col("_week")), "left")
            .select("category", F.date_add(F.lit(first_week), 7 * F.col("week")).alias("week_start"), "forecast",
                    F.coalesce("units", F.lit(0)).cast("long").alias("actual")))


def run_category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast the four weeks from 2 December 2024 on."""
    use_utc(spark)
    return category_demand_forecast(*[read_source(spark, source_dir, n) for n in ("order_lines", "shop_orders", "catalog_products", "category_names")])
