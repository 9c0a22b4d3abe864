"""Row filters on text and on missing values."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def require_non_blank(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep rows in which no listed column is null, empty or only spaces."""
    return df.filter(all_of(F.trim(name) != "" for name in names))


def require_length(df: DataFrame, name: str, length: int) -> DataFrame:
    """Keep rows whose trimmed value has exactly ``length`` characters of any kind."""
    return df.filter(F.length(F.trim(name)) == length)


def require_pattern(df: DataFrame, names: Iterable[str], pattern: str) -> DataFrame:
    """Keep rows in which every listed column matches the regular expression."""
    return df.filter(all_of(F.col(name).rlike(pattern) for name in names))


def drop_incomplete(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any listed column. Empty strings are kept.

    Unlike ``dropna``, ``isNotNull`` predicates are pushed down to Parquet and through joins.
    """
    return df.filter(all_of(F.col(name).isNotNull() for name in names))
