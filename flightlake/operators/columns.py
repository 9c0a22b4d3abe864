"""Projections that normalise, cast, rename or derive columns."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from flightlake.functions.dates import calendar_date
from flightlake.functions.numbers import parse_double, parse_int
from flightlake.functions.text import normalize_code, trim_to_null

PARSERS = {"int": parse_int, "double": parse_double}


def project_rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``names``, a mapping of old name to new name."""
    return df.select(*(F.col(old).alias(new) for old, new in names.items()))


def normalize_text(
    df: DataFrame, trim: Iterable[str] = (), codes: Iterable[str] = ()
) -> DataFrame:
    """Trim the ``trim`` columns; trim and upper-case the ``codes`` columns."""
    return df.withColumns(
        {name: F.trim(name) for name in trim}
        | {name: normalize_code(name) for name in codes}
    )


def blank_to_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.withColumns({name: trim_to_null(name) for name in names})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as 'int' or 'double'. Blank and malformed values become null."""
    return df.withColumns(
        {name: _parse_column(name, dtype) for name, dtype in types.items()}
    )


@cache
def _parse_column(name: str, dtype: str) -> Column:
    """Build a parse expression. Cached because building dozens takes longer than a small query."""
    return PARSERS[dtype](F.col(name))


def flags_to_boolean(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert integer flags to booleans: 1 is true, any other number is false."""
    return df.withColumns({name: F.col(name) == 1 for name in names})


def derive_date(df: DataFrame, name: str, year: str, month: str, day: str) -> DataFrame:
    """Add a date column from integer year, month and day columns. Invalid dates become null."""
    return df.withColumn(name, calendar_date(F.col(year), F.col(month), F.col(day)))


def decimals_to_double(df: DataFrame) -> DataFrame:
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    During predicate pushdown, Catalyst inlines a regular column's expression at every reference in
    a filter. It cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def explode_rows(
    df: DataFrame, id_cols: Iterable[str], rows: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Explode each input row into one row per entry of ``rows``, retaining ``id_cols``.

    This lets a single scan compute many measures as columns and then unpivot them into rows.
    """
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))
