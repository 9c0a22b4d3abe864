"""Data contract checks: quality metric thresholds and expected gold table schemas."""

from collections.abc import Mapping
from dataclasses import dataclass
from operator import eq, gt, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from flightlake.functions.aggregates import rate_pct, total
from flightlake.functions.numbers import rounded_percent
from flightlake.functions.text import is_airport_code
from flightlake.operators.columns import explode_rows
from flightlake.operators.counts import union_all
from flightlake.operators.filters import all_of
from flightlake.plans import gold
from flightlake.plans.cleaning import type_flights
from flightlake.plans.measures import is_operated
from flightlake.quality.rejects import reject_reason

COMPARATORS = {">": gt, "<": lt, "=": eq}


@dataclass(frozen=True)
class Threshold:
    comparator: str
    value: float

    def is_met(self, metric: Column) -> Column:
        """Return whether the metric meets the threshold. A null metric fails."""
        return F.coalesce(
            COMPARATORS[self.comparator](metric, self.value), F.lit(False)
        )


# Default threshold for each contract metric.
THRESHOLDS = {
    "row_count": Threshold(">", 5_000_000),
    "flight_date_completeness_pct": Threshold(">", 99.9),
    "iata_uniqueness_pct": Threshold("=", 100),
    "rejection_rate_pct": Threshold("<", 1),
    "departure_delay_completeness_pct": Threshold(">", 99),
}


@dataclass(frozen=True)
class TableContract:
    """The primary key of a gold table and its expected columns, grouped by data type."""

    key: tuple[str, ...]
    text: tuple[str, ...]
    integers: tuple[str, ...]
    fractions: tuple[str, ...]

    @property
    def kinds(self) -> dict[str, type[DataType]]:
        return (
            dict.fromkeys(self.text, StringType)
            | dict.fromkeys(self.integers, IntegralType)
            | dict.fromkeys(self.fractions, FractionalType)
        )


# Gold table contracts. Averages and rates must fit in DECIMAL(5, 2).
MAX_KPI_VALUE = 999.99
COMMON_KPIS = (
    "avg_arrival_delay_min",
    "avg_departure_delay_min",
    "cancellation_rate_pct",
)
GOLD_CONTRACTS = {
    gold.AIRLINE_PERFORMANCE: TableContract(
        key=("iata_code",),
        text=("iata_code", "airline_name"),
        integers=("total_flights", "cancelled_flights", "operated_flights"),
        fractions=(*COMMON_KPIS, "on_time_rate_pct"),
    ),
    gold.AIRPORT_DELAY_SUMMARY: TableContract(
        key=("iata_code",),
        text=("iata_code", "airport_name", "city", "state"),
        integers=("total_departures", "cancelled_flights"),
        fractions=COMMON_KPIS,
    ),
    gold.DELAY_BY_MONTH_WEEKDAY: TableContract(
        key=("month", "day_of_week"),
        text=("day_name",),
        integers=("month", "day_of_week", "total_flights"),
        fractions=COMMON_KPIS,
    ),
}


def has_invalid_code() -> Column:
    """Return whether either raw airport code is not three uppercase letters.

    This differs from the cleaning filter: ' atl' counts as invalid but is kept, while null is
    dropped but not counted.
    """
    return ~is_airport_code("origin_airport") | ~is_airport_code("destination_airport")


def date_completeness(row_filter: Column | None = None) -> Column:
    return rate_pct(F.col("flight_date").isNotNull(), row_filter)


def delay_completeness(row_filter: Column | None = None) -> Column:
    """Return the percentage of operated flights with a non-null departure delay."""
    operated = is_operated() if row_filter is None else row_filter & is_operated()
    return rate_pct(F.col("departure_delay").isNotNull(), operated)


def _raw_counts() -> list[Column]:
    return [
        F.count("*").alias("raw_rows"),
        F.count_if(has_invalid_code()).alias("invalid_codes"),
    ]


def _flight_counts(row_filter: Column) -> list[Column]:
    conditions = {
        "flights": F.lit(True),
        "dated": F.col("flight_date").isNotNull(),
        "odd_origins": F.length("origin_airport") != 3,
        "flown": is_operated(),
        "flown_with_delay": is_operated() & F.col("departure_delay").isNotNull(),
    }
    return [
        F.count_if(row_filter & cond).alias(name) for name, cond in conditions.items()
    ]


def count_raw(raw_flights: DataFrame) -> DataFrame:
    """Compute the raw flight counts used by the quality reports."""
    return raw_flights.agg(*_raw_counts())


def count_flights(flights: DataFrame) -> DataFrame:
    """Compute the cleaned flight counts used by the quality reports."""
    return flights.agg(*_flight_counts(F.lit(True)))


def count_by_airline(raw_flights: DataFrame) -> DataFrame:
    """Compute raw and cleaned counts per airline in a single scan of the raw flights."""
    flights = type_flights(raw_flights.withColumn("kept", reject_reason().isNull()))
    counts = flights.groupBy("airline").agg(
        *_raw_counts(), *_flight_counts(F.col("kept"))
    )
    return counts.drop("odd_origins")


def contract_report(
    raw_counts: DataFrame,
    flight_counts: DataFrame,
    airline_performance: DataFrame,
    thresholds: Mapping[str, Threshold] = THRESHOLDS,
) -> DataFrame:
    """Return one row per contract metric, with its value and whether it passed.

    Counts are summed across input rows. ``thresholds`` may override some or all of the defaults.
    """

    def percentage(numerator: str, denominator: str) -> Column:
        return rounded_percent(total(numerator), total(denominator))

    merged_thresholds = THRESHOLDS | dict(thresholds)
    uniqueness = rounded_percent(F.count_distinct("iata_code"), F.count("*"))
    metric_dfs = [
        raw_counts.agg(
            percentage("invalid_codes", "raw_rows").alias("rejection_rate_pct")
        ),
        flight_counts.agg(
            total("flights").cast("double").alias("row_count"),
            percentage("dated", "flights").alias("flight_date_completeness_pct"),
            percentage("flown_with_delay", "flown").alias(
                "departure_delay_completeness_pct"
            ),
        ),
        airline_performance.agg(uniqueness.alias("iata_uniqueness_pct")),
    ]

    def evaluate_metric(metric: str) -> dict[str, Column]:
        threshold = merged_thresholds[metric]
        return {
            "metric": F.lit(metric),
            "metric_value": F.col(metric),
            "comparator": F.lit(threshold.comparator),
            "threshold": F.lit(float(threshold.value)),
            "passed": threshold.is_met(F.col(metric)),
        }

    return union_all(
        explode_rows(df, [], map(evaluate_metric, df.columns)) for df in metric_dfs
    )


def sanity_checks(flight_counts: DataFrame) -> DataFrame:
    """Report how many cleaned flights have a null date or an origin code of the wrong length."""
    counts = flight_counts.select(
        (F.col("flights") - F.col("dated")).alias("flights with NULL flight_date"),
        F.col("odd_origins").alias("flights with non-IATA origin_airport"),
    )
    return counts.unpivot([], counts.columns, "check_name", "count")


def contract_conformance(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the schema, grain and numeric range of each named gold table against its contract."""
    return union_all(_check_conformance(name, table) for name, table in tables.items())


def _check_conformance(name: str, table: DataFrame) -> DataFrame:
    contract = GOLD_CONTRACTS[name]
    dtypes = {field.name: field.dataType for field in table.schema}
    mismatched_columns = [
        c for c, t in contract.kinds.items() if not isinstance(dtypes.get(c), t)
    ]
    extra_columns = dtypes.keys() - contract.kinds.keys()

    in_range = all_of(
        F.coalesce(
            F.abs(F.col(column).try_cast("double")) <= MAX_KPI_VALUE, F.lit(True)
        )
        for column in gold.kpi_columns(table)
    )
    key = [(F.col(c) if c in dtypes else F.lit(None)).alias(c) for c in contract.key]
    stats = table.groupBy(*key).agg(
        F.count("*").alias("rows"), F.count_if(~in_range).alias("wild")
    )
    row_count = F.col("rows")
    has_valid_key = all_of(F.col(c).isNotNull() for c in contract.key) & (
        row_count == 1
    )
    checks = {
        "schema": F.lit(len(mismatched_columns) + len(extra_columns)).cast("long"),
        "grain": total(F.when(~has_valid_key, row_count)),
        "range": total("wild"),
    }
    if name == gold.DELAY_BY_MONTH_WEEKDAY:
        month, weekday = (F.col(c).try_cast("int") for c in contract.key)
        in_calendar = month.between(1, 12) & weekday.between(1, 7)
        invalid_row_count = total(F.when(in_calendar, 0).otherwise(row_count))
        checks["calendar"] = 12 * 7 - F.count_if(in_calendar) + invalid_row_count

    counts = stats.agg(*(count.alias(check) for check, count in checks.items()))
    return counts.unpivot([], list(checks), "check_name", "violations").select(
        F.lit(name).alias("table_name"), "*", (F.col("violations") == 0).alias("passed")
    )
