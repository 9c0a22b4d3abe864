"""Versioned gold refreshes. Each run publishes its tables atomically and is kept for rollback."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from flightlake.errors import IncompleteTableError
from flightlake.plans import gold
from flightlake.session import run_concurrently
from flightlake.sources import files
from flightlake.sources.tables import Lake, Manifest
from flightlake.sources.workspace import create_local_df

RUN_RECORDS_DIR = "gold/_runs"


@dataclass(frozen=True)
class GoldRuns:
    """Track each run in a directory. One commit marker both completes and publishes the run."""

    lake: Lake

    def refresh(self, tables: Mapping[str, DataFrame], label: str | None = None) -> int:
        """Write and publish ``tables`` as a new run, and return the run number."""
        run = self.start()
        tasks = [partial(self.write, run, *item) for item in tables.items()]
        manifests = dict(
            zip(tables, run_concurrently(self.lake.spark, tasks), strict=True)
        )
        files.write_text(
            self.lake.spark, self._file(run, "tables.json"), json.dumps(manifests)
        )
        self._publish(manifests, label, mark=f"{RUN_RECORDS_DIR}/{run}/_FINISHED")
        return run

    def start(self) -> int:
        run = max(self._numbers(), default=0) + 1
        files.write_text(self.lake.spark, self._file(run, "_STARTED"), "")
        return run

    def write(self, run: int, name: str, df: DataFrame) -> Manifest:
        """Stage one table for a run without making it visible to readers."""
        return self.lake.table("gold", name).draft(gold.cast_kpis_to_decimal(df)) | {
            "run": run
        }

    def restore(self, run: int) -> None:
        """Republish the tables of a completed run without rebuilding them."""
        self._publish(self._drafts(run))

    def read(self, run: int, name: str) -> DataFrame:
        return self.lake.table("gold", name).read(self._drafts(run)[name])

    def visible_run(self, name: str = gold.AIRLINE_PERFORMANCE) -> int | None:
        """Return the published run number, or None if the table is missing or has since changed."""
        table = self.lake.table("gold", name)
        return table.manifest().get("run") if table.is_complete() else None

    def history(self) -> DataFrame:
        published_run = self.visible_run()
        rows = [
            (run, self._has_finished(run), run == published_run)
            for run in sorted(self._numbers())
        ]
        return create_local_df(
            self.lake.spark, rows, "run int, finished boolean, visible boolean"
        )

    def _publish(
        self, manifests: dict, label: str | None = None, mark: str | None = None
    ) -> None:
        staged_tables = {
            self.lake.table("gold", name): manifest
            for name, manifest in manifests.items()
        }
        self.lake.publish_together(staged_tables, label, mark)

    def _drafts(self, run: int) -> dict[str, Manifest]:
        if not self._has_finished(run):
            raise IncompleteTableError(f"Gold has no finished run {run}")
        return files.read_json(self.lake.spark, self._file(run, "tables.json"))

    def _has_finished(self, run: int) -> bool:
        return files.exists(self.lake.spark, self._file(run, "_FINISHED"))

    def _numbers(self) -> list[int]:
        return list(
            map(
                int,
                files.list_folders(
                    self.lake.spark, f"{self.lake.root}/{RUN_RECORDS_DIR}"
                ),
            )
        )

    def _file(self, run: int, file_name: str) -> str:
        return f"{self.lake.root}/{RUN_RECORDS_DIR}/{run}/{file_name}"
