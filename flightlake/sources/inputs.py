"""Access to the input folder, which stores each format of the three datasets as Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightlake.schemas import DATASETS, Dataset
from flightlake.sources import csv
from flightlake.sources.topics import FolderTopics


@dataclass(frozen=True)
class DataFolder:
    """A folder containing ``flights``, ``flight_csv_lines`` and ``flight_messages``, each as
    ``<name>.parquet``, and the equivalent tables for airlines and airports.
    """

    spark: SparkSession
    root: str

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read the raw dataset with all columns as strings."""
        return self.spark.read.schema(dataset.raw_schema).parquet(
            self._path(dataset.name)
        )

    def lines(self, dataset: Dataset) -> DataFrame:
        return csv.read_lines(self.spark, self.csv_paths[dataset.name])

    @property
    def csv_paths(self) -> dict[str, str]:
        return self._paths("csv_lines")

    @property
    def topics(self) -> FolderTopics:
        return FolderTopics(self.spark, self._paths("messages"))

    def _paths(self, suffix: str) -> dict[str, str]:
        return {
            d.name: self._path(f"{d.name.removesuffix('s')}_{suffix}") for d in DATASETS
        }

    def _path(self, table: str) -> str:
        return f"{str(self.root).rstrip('/')}/{table}.parquet"
