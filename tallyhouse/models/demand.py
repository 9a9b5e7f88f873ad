"""Daily demand forecast per category: the recent level multiplied by the category's weekly seasonality.

Both components are medians of the category's daily units. This makes them robust to outlier orders, while a
category that consistently sells in bulk still gets a high forecast.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from tallyhouse.functions.numbers import or_zero, widen_to_decimal
from tallyhouse.operators.frames import summarise
from tallyhouse.plans.report.sales import filter_dated_orders, price_orders
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, PRODUCTS, read_tables
from tallyhouse.storage.scratch import materialize

FORECAST_START_DATE = datetime.date(2025, 6, 3)
HORIZON_DAYS = 28

# Lookback windows for estimating the weekly seasonality and the level.
SEASONALITY_WEEKS = 26
LEVEL_WEEKS = 4


def forecast_demand(
    orders: DataFrame,
    products: DataFrame,
    start: datetime.date = FORECAST_START_DATE,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return daily forecast and actual units per category from ``start``, fitting on earlier orders only."""
    sales = price_orders(
        filter_dated_orders(orders).filter(col("quantity") > 0), products
    ).filter(col("category").isNotNull())
    actuals = materialize(
        summarise(
            sales,
            ["category", "order_day"],
            actual_units=F.sum(widen_to_decimal("quantity")),
        )
    )
    horizon = explode(sequence(lit(start), date_add(lit(start), days - 1))).alias(
        "order_day"
    )
    calendar = _build_weekly_profiles(
        actuals.filter(col("order_day") < start), start
    ).select("*", horizon)
    expected_units = coalesce(
        try_element_at("weekday_units", weekday("order_day")), "any_day_units"
    )
    forecast = calendar.withColumn("forecast_units", expected_units)
    return forecast.join(actuals, ["category", "order_day"], "left").withColumn(
        "actual_units", or_zero("actual_units")
    )


def _build_weekly_profiles(history: DataFrame, start: datetime.date) -> DataFrame:
    """Return each category's expected units per weekday observed since its first sale, plus a fallback for the rest."""
    history_end = date_sub(lit(start), 1)
    history_start = greatest(
        F.min("order_day"), date_sub(lit(start), 7 * SEASONALITY_WEEKS)
    )
    calendar = summarise(
        history, ["category"], days=sequence(history_start, history_end)
    )
    daily = calendar.select("category", explode("days").alias("order_day")).join(
        history, history.columns[:2], "left"
    )
    units = or_zero("actual_units").cast("double")
    baseline = col("usual")
    # Window partitions stay small: each category has one row per lookback day, regardless of sales volume.
    weekday_window = Window.partitionBy("category", "weekday")
    daily = daily.withColumn("weekday", weekday("order_day")).withColumn(
        "usual", median(units).over(weekday_window)
    )
    is_recent = datediff(history_end, "order_day") < 7 * LEVEL_WEEKS
    level = median(when(is_recent, try_divide(units, baseline))).over(
        Window.partitionBy("category")
    )
    # A zero baseline cannot be scaled, so fall back to the recent median in case sales have only just started.
    expected_units = when(baseline > 0, baseline * level).otherwise(
        median(when(is_recent, units)).over(weekday_window)
    )
    last_week = daily.withColumn("expected", expected_units).filter(
        datediff(history_end, "order_day") < 7
    )
    units_by_weekday = map_from_entries(collect_list(struct("weekday", "expected")))
    return summarise(
        last_week,
        ["category"],
        weekday_units=units_by_weekday,
        any_day_units=median("expected"),
    )


@job("category string, order_day date, actual_units bigint, forecast_units double")
def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = FORECAST_START_DATE,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily units per category, by default for the next four weeks.

    The forecast uses only orders before ``start``. ``actual_units`` holds the observed demand, for comparison.
    """
    return forecast_demand(*read_tables(spark, data_dir, ORDERS, PRODUCTS), start, days)
