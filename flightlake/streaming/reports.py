"""Decode flight messages into cleaned flight records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from flightlake.plans.cleaning import clean_flights, with_scheduled_minute
from flightlake.schemas import FLIGHTS, MANDATORY_COLUMNS
from flightlake.sources.messages import decode_text


def flight_reports(messages: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Decode and clean valid flight messages, keeping their topic position and timestamp.

    Only ``columns`` and the mandatory columns are decoded. Spark cannot prune the others itself,
    because the optimizer cannot see what a job does with each micro-batch.
    """
    required_columns = {*columns, *MANDATORY_COLUMNS}
    decoded_df = decode_text(
        messages,
        FLIGHTS,
        [name for name in FLIGHTS.columns if name in required_columns],
    )
    return clean_flights(decoded_df).drop("msg_key", "msg_value", "is_object")


def scheduled_flight_reports(messages: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``flight_reports`` with a valid scheduled departure, adding its minute as ``due``."""
    return with_scheduled_minute(
        flight_reports(messages, [*columns, "scheduled_departure"])
    )
