"""Forecast daily service requests per city for courier staffing.

Most cities have too few requests to model individually, so the forecast is top-down::

    recent company-wide weekly demand
    x the seasonal factor for the same weeks last year
    x the city's recency-weighted share of company demand
    x the weekday's share of the city's demand, smoothed towards the company distribution

The seasonal factor requires 420 days of history (a year and eight weeks) and otherwise defaults to 1.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    isnotnull,
    lit,
    sequence,
    to_date,
    when,
)

from waybill.models.results import Quality, publish_predictions
from waybill.operators.joins import HotKeys, join_lookup
from waybill.operators.profiling import sum_or_zero
from waybill.plans.lifecycle import get_services_with_milestones
from waybill.runtime import materialize, new_work_dir
from waybill.sources.operational import Source, Tables, open_source

DEFAULT_ORIGIN = date(2024, 12, 4)
RECENT_WEEKS = 8
YEAR_DAYS = 364
SHARE_HALF_LIFE_DAYS = 90
# Pseudocounts, in requests, for smoothing towards no seasonality and the company weekday distribution.
SEASON_PRIOR_WEIGHT = 200
WEEKDAY_PRIOR_WEIGHT = 2_000


def aggregate_city_demand(tables: Tables) -> DataFrame:
    """Count ``services`` by their site's ``city_id`` and their start ``day``."""
    sites = tables["sites"].select("site_id", "city_id").filter(isnotnull("city_id"))
    started_services = get_services_with_milestones(tables, "started_at")
    return (
        join_lookup(
            started_services,
            sites,
            "site_id",
            "inner",
            HotKeys(tables["services"], "site_id"),
        )
        .groupBy("city_id", to_date("started_at").alias("day"))
        .agg(F.count("*").alias("services"))
    )


def forecast(history: DataFrame, origin: date, days: int) -> DataFrame:
    """Return ``baseline_services`` and ``predicted_services`` per city for ``days`` from ``origin``.

    ``history`` is the output of :func:`aggregate_city_demand` before ``origin``. The baseline is
    the city's mean demand on the same weekday over the last eight weeks.
    """
    age_days = datediff(lit(origin), "day")
    recent_days = 7 * RECENT_WEEKS

    def sum_demand(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("services")))

    def sum_by_weekday(max_age_days: int) -> Column:
        return array(
            *(
                sum_demand((age_days <= max_age_days) & (F.weekday("day") == day))
                for day in range(7)
            )
        )

    profile_aggs = [
        F.sum(col("services") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)).alias(
            "weight"
        ),
        sum_by_weekday(recent_days).alias("recent"),
        sum_by_weekday(YEAR_DAYS).alias("yearly"),
    ]
    company_stats = history.agg(
        *profile_aggs,
        F.max(age_days).alias("history_days"),
        sum_demand(age_days.between(YEAR_DAYS - days + 1, YEAR_DAYS)).alias("season"),
        sum_demand(age_days.between(YEAR_DAYS + 1, YEAR_DAYS + recent_days)).alias(
            "before_season"
        ),
    ).first()

    weekday = F.weekday("day")
    weekly_demand = (
        sum(company_stats.recent)
        / RECENT_WEEKS
        * _compute_seasonal_factor(company_stats, days)
    )
    city_share = col("weight") / (company_stats.weight or 1.0)
    weekday_prior = lit(
        [
            (count + 1) / (sum(company_stats.yearly) + 7)
            for count in company_stats.yearly
        ]
    )
    weekday_share = (
        col("yearly")[weekday] + weekday_prior[weekday] * WEEKDAY_PRIOR_WEIGHT
    ) / (sum(col("yearly")[day] for day in range(7)) + WEEKDAY_PRIOR_WEIGHT)
    horizon = sequence(lit(origin), lit(origin + timedelta(days - 1)))
    return (
        history.groupBy("city_id")
        .agg(*profile_aggs)
        .withColumn("day", explode(horizon))
        .select(
            "city_id",
            "day",
            (col("recent")[weekday] / RECENT_WEEKS).alias("baseline_services"),
            (weekly_demand * city_share * weekday_share).alias("predicted_services"),
        )
    )


def _compute_seasonal_factor(company_stats: Row, days: int) -> float:
    """Return the smoothed ratio of last year's demand in the forecast period to the preceding weeks."""
    lookback_days = 7 * RECENT_WEEKS
    if (company_stats.history_days or 0) < YEAR_DAYS + lookback_days:
        return 1.0
    baseline_demand = company_stats.before_season * days / lookback_days
    return (company_stats.season + SEASON_PRIOR_WEIGHT) / (
        baseline_demand + SEASON_PRIOR_WEIGHT
    )


def forecast_demand(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    origin: date = DEFAULT_ORIGIN,
    days: int = 28,
) -> DataFrame:
    """Write and return the :func:`forecast` for every city with demand before ``origin``.

    Observed demand is included as ``actual_services`` for evaluation and does not affect the forecast.
    """
    demand = materialize(aggregate_city_demand(open_source(spark, source)))
    predictions = (
        forecast(demand.filter(col("day") < origin), origin, days)
        .join(demand, ["city_id", "day"], "left")
        .select(
            "city_id",
            col("day").alias("forecast_date"),
            coalesce("services", lit(0)).alias("actual_services"),
            "baseline_services",
            "predicted_services",
        )
    )
    return publish_predictions(
        predictions, target or new_work_dir(spark, "forecast"), _evaluate_forecast
    )


def _evaluate_forecast(predictions: DataFrame) -> Quality:
    def sum_squared_errors(prediction_col: str) -> Column:
        return F.sum((col(prediction_col) - col("actual_services")) ** 2)

    metrics = predictions.agg(
        sum_or_zero("actual_services").alias("services"),
        sum_squared_errors("predicted_services").alias("model_squared_error"),
        sum_squared_errors("baseline_services").alias("baseline_squared_error"),
    )
    return metrics.first().asDict()
