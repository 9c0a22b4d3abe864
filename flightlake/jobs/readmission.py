"""Reprocess flights that were rejected during cleaning only for a five-digit airport code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.jobs.batch import BatchJob
from flightlake.operators.counts import group_count
from flightlake.operators.joins import broadcast_if_small
from flightlake.plans import gold
from flightlake.plans.cleaning import clean_flights
from flightlake.quality.recovery import recover_numeric_airport_codes
from flightlake.quality.rejects import reject_reason, rejected_flights
from flightlake.schemas import FLIGHTS, ROUTE
from flightlake.sources.tables import Lake
from flightlake.sources.workspace import materialize


def reprocess_quarantined_flights(lake: Lake, raw_flights: DataFrame) -> DataFrame:
    """Move repairable rows from ``quarantine.awaiting_repair`` to the cleaned flights table.

    ``raw_flights`` must be the input the cleaned table was built from. It populates the quarantine
    table once after each refresh. Both tables are committed atomically, so a failure cannot lose or
    duplicate a flight. Returns the rebuilt gold airport table with ``readmitted_departures``.
    """
    cleaned = lake.table("cleaned", FLIGHTS.name)
    quarantine = lake.table("quarantine", "awaiting_repair")
    readmitted = lake.table("reports", "readmitted_flights")
    refresh_id = cleaned.manifest()["writes"][0]["id"]
    if not quarantine.is_complete() or quarantine.manifest()["refresh"] != refresh_id:
        readmitted.replace(cleaned.read().limit(0))
        quarantine.publish(
            quarantine.draft(rejected_flights(raw_flights)) | {"refresh": refresh_id}
        )

    rows = materialize(
        _repair_airport_codes(
            quarantine.read(), recover_numeric_airport_codes(raw_flights)
        )
    )
    repaired = clean_flights(rows.select(*FLIGHTS.columns))
    if not repaired.isEmpty():
        still_rejected = rows.filter(reject_reason().isNotNull()).select("original.*")
        drafts = {
            table: table.draft_addition(repaired) for table in (cleaned, readmitted)
        }
        drafts[quarantine] = quarantine.draft(still_rejected) | {"refresh": refresh_id}
        lake.publish_together(drafts)

    job = BatchJob(lake)
    airports = job.build_gold(*job.stored("cleaned"))[gold.AIRPORT_DELAY_SUMMARY]
    origin = F.col("origin_airport").alias("iata_code")
    counts = group_count(readmitted.read(), [origin], "readmitted_departures")
    return airports.join(counts, "iata_code", "left").fillna(
        0, ["readmitted_departures"]
    )


def _repair_airport_codes(rejected: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Replace numeric airport codes with IATA codes, keeping each input row in ``original``."""
    code_lookup = broadcast_if_small(
        materialize(code_mapping.select("numeric_code", "iata_code"))
    )
    rows = rejected.withColumn("original", F.struct("*"))
    for airport_col in ROUTE:
        rows = (
            rows.withColumn("numeric_code", F.trim(airport_col))
            .join(code_lookup, "numeric_code", "left")
            .withColumn(airport_col, F.coalesce("iata_code", airport_col))
            .drop("numeric_code", "iata_code")
        )
    return rows
