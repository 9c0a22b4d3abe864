"""Joins between a large table and one that is expected, but not guaranteed, to be small."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import total
from flightlake.operators.columns import project_rename
from flightlake.operators.filters import all_of

# Large enough for one row per file of a million-file source.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the JSON size of ``df`` is within the broadcast limit. Recomputes ``df``."""
    return (
        df.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes ``is_broadcastable``.

    Spark often estimates a filtered or aggregated table at its full input size, so it would
    shuffle the large side before learning the actual size. Above the limit, the join remains a
    shuffle join and adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def join_labels(
    df: DataFrame, lookup: DataFrame, code: str, labels: Mapping[str, str]
) -> DataFrame:
    """Left join ``lookup`` on ``code`` = iata_code to add its ``labels`` (old name to new name).

    Unmatched rows are kept with null labels. The column order of ``df`` is preserved.
    """
    joined = df.join(
        project_rename(lookup, {"iata_code": code, **labels}), code, "left"
    )
    return joined.select(*df.columns, *labels.values())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so nulls match as they do in ``groupBy``."""
    condition = all_of(
        F.col(f"left.{key}").eqNullSafe(F.col(f"right.{key}")) for key in keys
    )
    joined = left.alias("left").join(right.alias("right"), condition, how)
    return joined.drop(*(F.col(f"right.{key}") for key in keys))
