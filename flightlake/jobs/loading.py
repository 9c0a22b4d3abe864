"""Shared CSV loading for all jobs. Malformed lines are quarantined and can fail the job."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.quality import rejects
from flightlake.schemas import FLIGHTS, Dataset
from flightlake.sources import csv, splits
from flightlake.sources.tables import Lake, Manifest, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loader:
    """Keeps the malformed lines in ``quarantine.<name>``, with file, line number and reason.

    A ``strict`` loader then stops, before any table is replaced. A ``cumulative`` one adds to what
    earlier loads have quarantined.
    """

    lake: Lake
    name: str
    strict: bool = False
    cumulative: bool = False

    def by_position(
        self,
        lines: DataFrame,
        dataset: Dataset,
        table: Table,
        predicate: Column | None = None,
    ) -> Manifest:
        """Stage the valid rows for ``table`` in one scan, optionally filtered by ``predicate``."""

        def quarantine_malformed(malformed: DataFrame) -> None:
            if not malformed.filter("split > 0").isEmpty():
                malformed = splits.renumber_lines_by_file(
                    malformed, splits.count_lines(lines)
                )
            self.quarantine(malformed.drop("split"), dataset)

        rows = csv.parse_by_position(lines, dataset)
        if predicate is not None:
            rows = rows.filter(predicate | F.col("fault").isNotNull())
        return table.draft_sound_rows(rows, quarantine_malformed)

    def by_header(self, lines: DataFrame, dataset: Dataset) -> csv.HeaderReader:
        reader = csv.HeaderReader(lines, dataset)
        self.quarantine(reader.unread_lines(), dataset)
        return reader

    def quarantine(self, malformed: DataFrame, dataset: Dataset) -> None:
        table = self.lake.table("quarantine", self.name)
        if self.cumulative and table.is_complete():
            table.append(malformed.subtract(table.read()))
        else:
            malformed = table.replace(malformed)
        message = f"The {dataset.name} source has malformed lines"
        if self.strict:
            rejects.raise_on_violations(malformed, message)
        elif count := malformed.count():
            log.warning("%s; see the %d in quarantine.%s", message, count, self.name)


def load_delivery(
    lake: Lake, lines: DataFrame, strict: bool = False, predicate: Column | None = None
) -> DataFrame:
    """Load incremental raw flights, appending malformed lines to ``quarantine.delivery_lines``."""
    loader = Loader(lake, "delivery_lines", strict, cumulative=True)
    staging = Lake.scratch(lake.spark).table("raw", FLIGHTS.name)
    return staging.read(loader.by_position(lines, FLIGHTS, staging, predicate))
