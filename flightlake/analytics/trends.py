"""Delay trends. Window functions run on daily or monthly aggregates, never on raw flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials
from flightlake.functions.numbers import floor_div, rounded_percent, rounded_ratio
from flightlake.operators.filters import drop_incomplete
from flightlake.operators.sequences import previous_month_window, assign_run_ids
from flightlake.plans import measures
from flightlake.plans.measures import kpis, filter_operated, totals_by
from flightlake.schemas import ROUTE

SERVICE_KEY = ["airline", "flight_number", *ROUTE]

DAYS_PER_BITMAP = 63


def daily_delay_trend(flights: DataFrame) -> DataFrame:
    """Compute each airline's daily arrival delay and rolling metrics over seven calendar days."""
    daily_totals = totals_by(
        drop_incomplete(flights, ["flight_date"]), "airline", "flight_date"
    )
    window_7d = (
        Window.partitionBy("airline")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )

    def rolling_sum(col_name: str) -> Column:
        return F.sum(col_name).over(window_7d)

    avg_delay = rounded_ratio(
        rolling_sum("arrival_delay_sum"), rolling_sum("arrival_delay_count")
    )
    cancellation_rate = rounded_percent(
        rolling_sum("cancelled_flights"), rolling_sum("total_flights")
    )
    return daily_totals.select(
        "airline",
        "flight_date",
        *kpis(["total_flights", "avg_arrival_delay_min"]),
        rolling_sum("total_flights").alias("flights_7d"),
        avg_delay.alias("avg_arrival_delay_7d_min"),
        cancellation_rate.alias("cancellation_rate_7d_pct"),
    )


def monthly_airline_ranking(flights: DataFrame) -> DataFrame:
    """Rank airlines by monthly on-time rate and include the previous month's rank."""
    keys = ["year", "month", "airline"]
    monthly_kpis = totals_by(filter_operated(flights, "flight_date"), *keys).select(
        *keys, *kpis(["operated_flights", "on_time_rate_pct"])
    )
    rank_window = Window.partitionBy("year", "month").orderBy(
        F.desc("on_time_rate_pct")
    )
    ranked = monthly_kpis.withColumn("month_rank", F.rank().over(rank_window))
    return ranked.withColumn(
        "previous_rank", F.max("month_rank").over(previous_month_window(["airline"]))
    )


def chronically_late_flights(flights: DataFrame, min_days: int = 10) -> DataFrame:
    """Find services that are late or cancelled on most scheduled days, with their longest streak.

    Service days are shuffled as bitmaps, which are only unpacked for the few qualifying services.
    """
    service_window = Window.partitionBy(*SERVICE_KEY)
    day_counts = {
        "service_days": F.sum(F.bit_count("scheduled")).over(service_window),
        "bad_days": F.sum(F.bit_count("bad")).over(service_window),
    }
    service_days = F.col("service_days")
    scheduled_days = (
        _build_day_bitmaps(flights)
        .withColumns(day_counts)
        .filter((service_days >= min_days) & (F.col("bad_days") * 2 > service_days))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_BITMAP - 1))))
        .filter(F.bit_get("scheduled", "day") == 1)
    )
    # Each on-time day starts a new run, so the late or cancelled days in a run are consecutive.
    is_late_or_cancelled = F.bit_get("bad", "day") == 1
    return (
        assign_run_ids(
            scheduled_days, SERVICE_KEY, ["span", "day"], continues=is_late_or_cancelled
        )
        .groupBy(*SERVICE_KEY, *day_counts, "run")
        .agg(F.count_if(is_late_or_cancelled).alias("length"))
        .groupBy(*SERVICE_KEY, *day_counts)
        .agg(F.max("length").alias("longest_bad_run"))
    )


def _build_day_bitmaps(flights: DataFrame) -> DataFrame:
    """Build ``scheduled`` and ``bad`` (late or cancelled) day bitmaps per service and date span."""
    epoch_day = F.unix_date("flight_date")
    day_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, F.lit(DAYS_PER_BITMAP))
    )
    is_late_or_cancelled = measures.is_cancelled() | measures.is_late("arrival_delay")
    return (
        drop_incomplete(flights, ["flight_date", "flight_number"])
        .groupBy(*SERVICE_KEY, floor_div(epoch_day, DAYS_PER_BITMAP).alias("span"))
        .agg(
            F.bit_or(day_mask).alias("scheduled"),
            F.bit_or(F.when(is_late_or_cancelled, day_mask).otherwise(0)).alias("bad"),
        )
    )


def airport_disruption_spells(flights: DataFrame, min_flights: int = 3) -> DataFrame:
    """Find streaks of days on which at least half of an airport's departures were disrupted."""
    count_cols = ["flights", "disrupted_flights", "cancelled_flights"]
    departures = F.col("flights")
    disrupted_days = (
        drop_incomplete(flights, ["flight_date"])
        .groupBy("origin_airport", "flight_date")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(measures.is_disrupted()).alias("disrupted_flights"),
            F.count_if(measures.is_cancelled()).alias("cancelled_flights"),
        )
        .filter(
            (departures >= min_flights) & (F.col("disrupted_flights") * 2 >= departures)
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("origin_airport").orderBy("flight_date")
    )
    return (
        disrupted_days.withColumn("spell", F.unix_date("flight_date") - row_number)
        .groupBy("origin_airport", "spell")
        .agg(
            F.min("flight_date").alias("start_date"),
            F.max("flight_date").alias("end_date"),
            F.count("*").cast("int").alias("spell_days"),
            *sum_partials(*count_cols),
        )
        .drop("spell")
    )
