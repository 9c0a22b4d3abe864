"""Transform raw string tables into the typed, filtered cleaned layer.

Cleaning is lenient: unparseable values become null and lookup codes are deduplicated
deterministically. ``flightlake.quality.rejects`` reports the discarded data, and strict jobs fail
on it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.dates import epoch_minute
from flightlake.functions.text import AIRPORT_CODE_PATTERN
from flightlake.operators.columns import (
    blank_to_null,
    cast_columns,
    derive_date,
    evaluate_once,
    flags_to_boolean,
    normalize_text,
)
from flightlake.operators.filters import (
    require_length,
    require_non_blank,
    require_pattern,
)
from flightlake.operators.ranking import first_per_group
from flightlake.schemas import AIRPORTS, FLIGHTS, MANDATORY_COLUMNS, ROUTE

TEXT_COLUMNS = ("airline", "tail_number", "cancellation_reason")
FLAG_COLUMNS = ("diverted", "cancelled")
INTEGER_COLUMNS = tuple(
    name for name in FLIGHTS.columns if name not in TEXT_COLUMNS + ROUTE
)
CLEANED_COLUMNS = (*FLIGHTS.columns, "flight_date")


def filter_valid_flights(raw_df: DataFrame) -> DataFrame:
    """Keep raw flights that have a carrier, a date and two alphabetic airport codes.

    Airport codes are trimmed and uppercased; all other columns remain raw strings.
    """
    return (
        raw_df.transform(
            require_non_blank, [col for col in MANDATORY_COLUMNS if col not in ROUTE]
        )
        .transform(normalize_text, codes=ROUTE)
        .transform(require_pattern, ROUTE, AIRPORT_CODE_PATTERN)
    )


def type_flights(raw_df: DataFrame) -> DataFrame:
    """Cast the flight columns present in ``raw_df`` and add ``flight_date``, keeping all rows."""
    existing_cols = set(raw_df.columns).intersection
    return (
        raw_df.transform(blank_to_null, existing_cols(TEXT_COLUMNS))
        .transform(cast_columns, dict.fromkeys(existing_cols(INTEGER_COLUMNS), "int"))
        .transform(flags_to_boolean, existing_cols(FLAG_COLUMNS))
        .transform(derive_date, "flight_date", "year", "month", "day")
    )


def clean_flights(raw_df: DataFrame) -> DataFrame:
    """Filter and cast raw flights, preserving duplicates, carrier code case and extra columns."""
    return type_flights(filter_valid_flights(raw_df))


def with_scheduled_minute(flights: DataFrame) -> DataFrame:
    """Add the scheduled departure in epoch minutes as ``due``; drop flights where it is invalid."""
    scheduled_minute = epoch_minute(F.col("flight_date"), F.col("scheduled_departure"))
    return evaluate_once(flights, "due", scheduled_minute).filter(
        F.col("due").isNotNull()
    )


def airline_candidates(raw_df: DataFrame) -> DataFrame:
    """Return distinct (code, name) pairs with a two-character code; codes may not be unique."""
    return (
        raw_df.transform(require_length, "iata_code", 2)
        .transform(normalize_text, trim=["airline"], codes=["iata_code"])
        .distinct()
    )


def airports_with_coordinates(raw_df: DataFrame) -> DataFrame:
    """Keep raw airports that have a code and both coordinates."""
    return require_non_blank(raw_df, ["iata_code", *AIRPORTS.doubles])


def airport_candidates(raw_df: DataFrame) -> DataFrame:
    """Normalize and cast the airports that have coordinates; codes may not be unique."""
    code_cols = ["iata_code", "state", "country"]
    return (
        airports_with_coordinates(raw_df)
        .transform(normalize_text, trim=["airport", "city"], codes=code_cols)
        .transform(cast_columns, AIRPORTS.bronze_types)
    )


def clean_airlines(raw_df: DataFrame) -> DataFrame:
    """Return one row per carrier code, keeping the name that sorts first."""
    return _deduplicate_by_code(airline_candidates(raw_df))


def clean_airports(raw_df: DataFrame) -> DataFrame:
    """Return one row per airport code, keeping the row that sorts first on the other columns."""
    return _deduplicate_by_code(airport_candidates(raw_df))


def _deduplicate_by_code(candidates_df: DataFrame) -> DataFrame:
    """Keep exactly one row per code, since duplicate keys would fan out flights in every join."""
    order = [
        F.asc_nulls_last(name) for name in candidates_df.columns if name != "iata_code"
    ]
    return first_per_group(candidates_df, ["iata_code"], order)
