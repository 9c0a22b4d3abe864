"""Schemas for the three source datasets and their input formats."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Dataset:
    """A source dataset. Its name is also used for its topic and tables.

    ``columns`` are in file order. ``integers`` and ``doubles`` are the columns that bronze
    stores as numeric types. Messages with the same ``message_key`` share a topic partition.
    """

    name: str
    columns: tuple[str, ...]
    integers: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    message_key: str | None = None
    topic_partitions: int = 1

    @property
    def field_names(self) -> list[str]:
        """The column names as they appear in CSV headers and JSON messages."""
        return [column.upper() for column in self.columns]

    @property
    def raw_schema(self) -> StructType:
        return text_schema(self.columns)

    @property
    def bronze_types(self) -> dict[str, str]:
        return dict.fromkeys(self.integers, "int") | dict.fromkeys(
            self.doubles, "double"
        )

    @property
    def bronze_schema(self) -> str:
        return ", ".join(
            f"{name} {self.bronze_types.get(name, 'string')}" for name in self.columns
        )


def text_schema(names) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


# The columns that break down an arrival delay by cause, in minutes.
DELAY_CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

# The columns of the three source files, in file order.
FLIGHTS = Dataset(
    name="flights",
    columns=(
        "year",
        "month",
        "day",
        "day_of_week",
        "airline",
        "flight_number",
        "tail_number",
        "origin_airport",
        "destination_airport",
        "scheduled_departure",
        "departure_time",
        "departure_delay",
        "taxi_out",
        "wheels_off",
        "scheduled_time",
        "elapsed_time",
        "air_time",
        "distance",
        "wheels_on",
        "taxi_in",
        "scheduled_arrival",
        "arrival_time",
        "arrival_delay",
        "diverted",
        "cancelled",
        "cancellation_reason",
        *DELAY_CAUSES,
    ),
    integers=("year", "month", "day", "day_of_week", "diverted", "cancelled"),
    doubles=(
        "departure_delay",
        "taxi_out",
        "scheduled_time",
        "elapsed_time",
        "air_time",
        "distance",
        "taxi_in",
        "arrival_delay",
        *DELAY_CAUSES,
    ),
    message_key="flight_number",
    topic_partitions=3,
)
AIRLINES = Dataset(name="airlines", columns=("iata_code", "airline"))
AIRPORTS = Dataset(
    name="airports",
    columns=(
        "iata_code",
        "airport",
        "city",
        "state",
        "country",
        "latitude",
        "longitude",
    ),
    doubles=("latitude", "longitude"),
)
DATASETS = (FLIGHTS, AIRLINES, AIRPORTS)

# Required to attribute a flight to a carrier, a route and a date.
MANDATORY_COLUMNS = (
    "airline",
    "origin_airport",
    "destination_airport",
    "year",
    "month",
    "day",
)

# The natural key of a cleaned flight, shared by all reports of that flight.
FLIGHT_KEY = ("flight_date", "airline", "flight_number", "origin_airport")

ROUTE = ("origin_airport", "destination_airport")

# Flight outcome columns. The KPIs depend on them, and a revised report may update them.
OUTCOME_COLUMNS = ("departure_delay", "arrival_delay", "cancelled")

# CSV files as one row per line; line 1 of a file is its header.
LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

# A topic as one row per message.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("msg_partition", LongType()),
        StructField("published_at", TimestampNTZType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
    ]
)

# Sort key that orders reports from oldest to newest.
MESSAGE_ORDER = ("published_at", "msg_partition", "msg_offset")
