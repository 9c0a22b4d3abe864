"""Row counts, unions, deduplication and primary key validation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.columns import evaluate_once
from flightlake.operators.filters import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all tables, tagging each row with its table name. Missing columns become null."""
    labelled = (
        table.select(F.lit(name).alias(label_col), "*")
        for name, table in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def group_count(
    df: DataFrame, keys: Sequence[Column | str], name: str = "row_count"
) -> DataFrame:
    """Count rows per group, including groups with null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def select_from_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct().select(*cols)`` without shuffling full rows.

    Supports string and numeric columns. Rows are deduplicated on the SHA-256 digest of their JSON
    representation; SHA-256 has no known collisions.
    """
    # Casting to binary keeps invalid UTF-8 strings distinct. Adding zero normalises -0.0 to 0.0.
    fields = [
        (F.col(name).cast("binary") if dtype == "string" else F.col(name) + 0).alias(
            str(position)
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
    # Hash in a separate step so the generated row-parsing code stays small enough to compile.
    return (
        evaluate_once(df, "_digest", digest)
        .select(*cols, "_digest")
        .distinct()
        .drop("_digest")
    )


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return each table's name and row count, using a single Spark query."""
    return union_all(
        table.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return primary key violations (duplicate or null ``keys``) with their row counts."""
    all_non_null = all_of(F.col(key).isNotNull() for key in keys)
    return group_count(df, keys).filter((F.col("row_count") > 1) | ~all_non_null)
