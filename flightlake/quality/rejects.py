"""Reports on issues found during cleaning: rejected rows, cast errors and duplicate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.errors import DataQualityError
from flightlake.functions.dates import calendar_date
from flightlake.functions.numbers import parse_double, parse_int
from flightlake.functions.text import normalize_code, is_airport_code, is_blank
from flightlake.operators.counts import group_count, key_violations
from flightlake.plans import cleaning
from flightlake.schemas import AIRPORTS

MAX_ERROR_EXAMPLES = 5


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    examples = [row.asDict() for row in violations.take(MAX_ERROR_EXAMPLES)]
    if examples:
        raise DataQualityError(f"{message}, for example {examples}")


def reject_reason() -> Column:
    """Return the first reason cleaning rejects a raw flight, or null if the flight is valid."""
    return (
        F.when(is_blank("airline"), "missing_airline")
        .when(is_blank("origin_airport"), "missing_origin")
        .when(is_blank("destination_airport"), "missing_destination")
        .when(is_blank("year") | is_blank("month") | is_blank("day"), "missing_date")
        .when(~is_airport_code(normalize_code("origin_airport")), "bad_origin")
        .when(
            ~is_airport_code(normalize_code("destination_airport")), "bad_destination"
        )
    )


def rejected_flights(raw_flights: DataFrame) -> DataFrame:
    """Return the raw flights that cleaning rejects, unchanged, with their ``reject_reason``."""
    flagged_flights = raw_flights.withColumn("reject_reason", reject_reason())
    return flagged_flights.filter(F.col("reject_reason").isNotNull())


def flight_cast_errors(raw_flights: DataFrame) -> DataFrame:
    """Count unparseable integers and invalid dates in flights that pass the cleaning filter.

    ``day_of_week`` is the only optional integer that may be null but not blank.
    """
    date_parts = [parse_int(F.col(name)) for name in ("year", "month", "day")]
    dash = F.lit("-")
    date_string = F.concat(date_parts[0], dash, date_parts[1], dash, date_parts[2])
    flights = cleaning.filter_valid_flights(raw_flights).withColumn(
        "flight_date", F.when(calendar_date(*date_parts).isNull(), date_string)
    )
    values = flights.unpivot(
        [], [*cleaning.INTEGER_COLUMNS, "flight_date"], "column_name", "value"
    )
    value = F.col("value")
    must_parse = (F.trim(value) != "") | (F.col("column_name") == "day_of_week")
    bad_values = values.filter(
        value.isNotNull() & must_parse & parse_int(value).isNull()
    )
    return _count_bad_values(bad_values, "flights")


def airport_cast_errors(raw_airports: DataFrame) -> DataFrame:
    """Count coordinates that do not parse as finite numbers, among airports with coordinates."""
    airports = cleaning.airports_with_coordinates(raw_airports)
    values = airports.unpivot([], list(AIRPORTS.doubles), "column_name", "value")
    return _count_bad_values(
        values.filter(parse_double(F.col("value")).isNull()), "airports"
    )


def _count_bad_values(values: DataFrame, table: str) -> DataFrame:
    keys = [
        F.lit(table).alias("table_name"),
        "column_name",
        F.trim("value").alias("bad_value"),
    ]
    return group_count(values, keys)


def cast_error_report(raw_flights: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Return every value that would fail strict cleaning, with its occurrence count."""
    return flight_cast_errors(raw_flights).unionByName(
        airport_cast_errors(raw_airports)
    )


def airline_key_violations(raw_airlines: DataFrame) -> DataFrame:
    """Find carrier codes that map to more than one name."""
    return _find_duplicate_codes(cleaning.airline_candidates(raw_airlines), "airlines")


def airport_key_violations(raw_airports: DataFrame) -> DataFrame:
    """Find airport codes with more than one row, including exact duplicates."""
    return _find_duplicate_codes(cleaning.airport_candidates(raw_airports), "airports")


def _find_duplicate_codes(candidates: DataFrame, table: str) -> DataFrame:
    return key_violations(candidates, ["iata_code"]).select(
        F.lit(table).alias("table_name"), "*"
    )


def primary_key_violations(
    raw_airlines: DataFrame, raw_airports: DataFrame
) -> DataFrame:
    """Find primary key violations in both lookup tables. An empty result means both are valid."""
    return airline_key_violations(raw_airlines).unionByName(
        airport_key_violations(raw_airports)
    )
