"""Tables stored as immutable Parquet directories, with a manifest listing the active ones.

Data is never overwritten or deleted. Each write goes to a new directory and is committed once the
table's manifest references it, so a table stays readable during a write and after a failed one.
Unreferenced directories are previous versions or failed writes.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlake.errors import (
    UnmanagedDirectoryError,
    IncompleteTableError,
    CheckpointMismatchError,
)
from flightlake.sources import files
from flightlake.sources.workspace import scratch_path

NAME = re.compile(r"[a-z][a-z0-9_]*")

# Sentinel batch ID for a table's initial contents, before batch 0.
START = -1

# One version of a table: its schema, partition_by, key, label and ordered list of writes.
type Manifest = dict


@dataclass(frozen=True)
class Table:
    """A table in a ``Lake``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def beside(self, suffix: str) -> "Table":
        """Return an auxiliary table for this one. It is excluded from ``Lake.tables``."""
        return Table(self.spark, f"{self.path}.{suffix}")

    def is_complete(self) -> bool:
        return bool(self._newest())

    def manifest(self) -> Manifest:
        if manifest := self._newest():
            return manifest
        raise IncompleteTableError(f"No finished table lies at {self.path}")

    def label(self) -> str | None:
        """Return the label of the latest commit, or None if the table does not exist."""
        return self._newest().get("label")

    def version(self) -> str:
        """Return a version ID that changes whenever the table does."""
        return self.manifest()["writes"][-1]["id"]

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Read the current version of the table, or the version described by ``manifest``."""
        manifest = manifest or self.manifest()
        schema = StructType.fromJson(manifest["schema"]).add("write_id", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self.folder, manifest["writes"]))
        if len(manifest["writes"]) == 1:
            return df.select(*schema.names[:-1])
        return self.spark.sql(_current_rows_sql(manifest, "{rows}"), rows=df)

    def folder(self, write: dict) -> str:
        return f"{self.path}/{write['folder']}"

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by previous versions and failed writes."""
        referenced = {f"write_id={write['id']}" for write in self.manifest()["writes"]}
        names = files.list_folders(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), label: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        return self.read(self.publish(self.draft(df, partition_by), label))

    def replace_partition(
        self, df: DataFrame, partition: Mapping[str, int]
    ) -> DataFrame:
        """Overwrite one partition with ``df``. An empty DataFrame clears the partition."""
        if self.manifest()["partition_by"] != list(partition):
            raise ValueError(f"{self.path} is not split by {list(partition)}")
        manifest = self.draft_addition(df)
        manifest["writes"][-1]["replaces"] = dict(partition)
        return self.read(self.publish(manifest))

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Append ``df`` atomically. The first call sets ``partition_by`` and ``key``.

        With a ``key``, this is an upsert: new rows replace existing rows with the same key.
        """
        self.publish(self.draft_addition(df, partition_by, key), label)

    def merge_writes(
        self, writes: Sequence[dict], num_files: int | None = None
    ) -> None:
        """Compact ``writes`` into one. If any write replaces rows, ``writes`` must be the latest."""
        manifest = self.manifest()
        if any("replaces" in write for write in writes):
            raise ValueError("A write that replaces a partition cannot be merged")
        df = self.read(manifest | {"writes": writes})
        if num_files:
            df = df.repartition(num_files)
        else:
            df = df.hint("rebalance", *manifest["partition_by"])
        other_writes = [write for write in manifest["writes"] if write not in writes]
        merged_writes = self.draft(df, manifest["partition_by"])["writes"]
        self.publish(
            manifest | {"writes": other_writes + merged_writes}, manifest["label"]
        )

    def needs_batch(self, batch_id: int) -> bool:
        """Return True for the next batch and False for the last committed one.

        The table must be labelled with batch IDs. Any other ID means that the table or its stream's
        checkpoint was lost, and raises ``CheckpointMismatchError``.
        """
        label = self.label()
        last_batch_id = int(label or START)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise CheckpointMismatchError(
                f"{self.path} needs batch {last_batch_id + 1}, not batch {batch_id}"
            )
        return label != str(batch_id)

    def draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Manifest:
        """Stage ``df`` as a full new version, which is invisible to readers until published."""
        if files.exists(self.spark, self.path) and not files.exists(
            self.spark, self._slot("?")
        ):
            raise UnmanagedDirectoryError(
                f"{self.path} exists but is no table of this lake"
            )
        version_number = self._newest().get("number", 0) + 1
        if version_number == 1:
            files.write_text(self.spark, self._slot(0), "")
        write_id = f"{version_number:010d}_{uuid4().hex[:8]}"
        df.write.parquet(
            f"{self.path}/write_id={write_id}", partitionBy=list(partition_by) or None
        )
        return {
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
            "key": [],
            "writes": [{"id": write_id, "folder": f"write_id={write_id}"}],
        }

    def draft_addition(
        self, df: DataFrame, partition_by: Sequence[str] = (), key: Sequence[str] = ()
    ) -> Manifest:
        """Stage ``df`` and return a manifest that appends it to the current version."""
        manifest = self._newest()
        if not manifest:
            return self.draft(df, partition_by) | {"key": list(key)}
        new_writes = self.draft(df, manifest["partition_by"])["writes"]
        return manifest | {"writes": manifest["writes"] + new_writes}

    def draft_sound_rows(
        self, df: DataFrame, quarantine: Callable[[DataFrame], None]
    ) -> Manifest:
        """Stage the rows with a null ``fault`` struct, and pass the faults to ``quarantine``.

        Valid and invalid rows are written to separate directories in a single scan.
        """
        manifest = self.draft(
            df.withColumn("is_sound", F.col("fault").isNull()), ["is_sound"]
        )
        quarantine(self.read(manifest).filter("NOT is_sound").select("fault.*"))
        [write] = manifest["writes"]
        write["folder"] += "/is_sound=true"
        files.write_text(self.spark, f"{self.folder(write)}/_SUCCESS", "")
        return manifest | {
            "schema": df.drop("fault").schema.jsonValue(),
            "partition_by": [],
        }

    def publish(
        self, manifest: Manifest, label: str | None = None, awaits: str | None = None
    ) -> Manifest:
        """Commit ``manifest``, effective immediately or once the marker file ``awaits`` exists.

        ``awaits`` is relative to the lake root. Commits alternate between two manifest files, so
        the active one is never overwritten.
        """
        version_number = self._newest().get("number", 0) + 1
        manifest = manifest | {
            "number": version_number,
            "label": label,
            "awaits": awaits,
        }
        files.write_text(
            self.spark, self._slot(version_number % 2), json.dumps(manifest)
        )
        self.refresh_view()
        return manifest

    def create_view(self) -> None:
        """Register the table as the SQL view ``layer.name``, refreshed on this session's commits."""
        manifest = self.manifest()
        dtypes = self.read(manifest).dtypes

        def build_select(write_id: str, column_expr: Callable[[str], str]) -> str:
            casts = (
                f"CAST({column_expr(name)} AS {dtype}) {_quote_identifier(name)}"
                for name, dtype in dtypes
            )
            return f"SELECT {', '.join(casts)}, '{write_id}' write_id"

        sources = [build_select("", lambda _: "NULL") + " WHERE false"] + [
            f"{build_select(write['id'], _quote_identifier)} FROM parquet.{_quote_identifier(self.folder(write))}"
            for write in manifest["writes"]
            if files.exists(self.spark, f"{self.folder(write)}/[!_.]*")
        ]
        query = _current_rows_sql(manifest, f"({' UNION ALL '.join(sources)})")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._view.split('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")
        self.spark.conf.set(f"spark.flightlake.view.{self._view}", self.path)

    def refresh_view(self) -> None:
        if (
            self.spark.conf.get(f"spark.flightlake.view.{self._view}", None)
            == self.path
        ):
            self.create_view()

    @property
    def _view(self) -> str:
        return ".".join(self.path.split("/")[-2:])

    def _slot(self, slot: int | str) -> str:
        return f"{self.path}/_manifest_{slot}.json"

    def _newest(self) -> Manifest:
        """Return the active manifest, or an empty dict. Partially written manifests are ignored."""
        root = self.path.rsplit("/", 2)[0]
        manifests = filter(
            None, (files.read_json(self.spark, self._slot(slot)) for slot in (0, 1))
        )
        for manifest in sorted(manifests, key=lambda manifest: -manifest["number"]):
            if not manifest["awaits"] or files.exists(
                self.spark, f"{root}/{manifest['awaits']}"
            ):
                return manifest
        return {}


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _current_rows_sql(manifest: Manifest, source: str) -> str:
    """Build SQL selecting the rows of ``source`` not superseded by key or partition overwrite."""
    first_write, *later_writes = manifest["writes"]
    query = f"SELECT {', '.join(_quote_identifier(f['name']) for f in manifest['schema']['fields'])}"
    query += f" FROM {source} stored"
    if manifest["key"] and later_writes:
        join_keys = manifest["key"] + manifest["partition_by"]
        query += (
            f" ANTI JOIN {source} newer ON {' AND '.join(f'stored.{key} = newer.{key}' for key in join_keys)}"
            f" AND newer.write_id > stored.write_id AND newer.write_id > '{first_write['id']}'"
        )
    conditions = ["true"]
    for write in (write for write in later_writes if "replaces" in write):
        partition_filter = " AND ".join(
            f"{name} <=> {value:d}" for name, value in write["replaces"].items()
        )
        conditions.append(f"NOT ({partition_filter} AND write_id < '{write['id']}')")
    return f"{query} WHERE {' AND '.join(conditions)}"


@dataclass(frozen=True)
class Lake:
    """The data lake of one deployment, laid out as ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared directory."""
        return cls(spark, scratch_path(spark))

    def path(self, layer: str, name: str) -> str:
        """Return the table's path, validating the names to prevent path traversal."""
        if not (NAME.fullmatch(layer) and NAME.fullmatch(name)):
            raise ValueError(f"Not a table name: {layer!r}.{name!r}")
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table(self, layer: str, name: str) -> Table:
        """Return the table ``layer.name``. Writing to it creates the layer if needed."""
        return Table(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def publish_together(
        self,
        drafts: Mapping[Table, Manifest],
        label: str | None = None,
        commit_marker: str | None = None,
    ) -> None:
        """Publish ``drafts`` atomically: they take effect once the ``commit_marker`` file exists."""
        commit_marker = commit_marker or f"_published/{uuid4().hex}"
        for table, manifest in drafts.items():
            table.publish(manifest, label, awaits=commit_marker)
        files.write_text(self.spark, f"{self.root.rstrip('/')}/{commit_marker}", "")
        for table in drafts:
            table.refresh_view()

    def tables(self, layers: Iterable[str] | None = None) -> dict[str, Table]:
        """Return the committed tables in ``layers`` (default: all), keyed by ``layer.name``."""
        candidates = {
            f"{layer}.{name}": self.table(layer, name)
            for layer in layers or self._folders(self.root)
            for name in self._folders(f"{self.root}/{layer}")
        }
        return {
            name: table for name, table in candidates.items() if table.is_complete()
        }

    def _folders(self, path: str) -> list[str]:
        return [
            name
            for name in files.list_folders(self.spark, path)
            if NAME.fullmatch(name)
        ]
