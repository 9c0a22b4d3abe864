"""String expressions. Trimming strips only spaces (U+0020); blank means null, empty or all spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor with \z because $ also matches before a trailing newline.
AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
POSSIBLE_AIRPORT_CODES = 26**3


def is_blank(text: Column | str) -> Column:
    return F.coalesce(F.trim(text) == "", F.lit(True))


def trim_to_null(text: Column | str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def normalize_code(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def is_airport_code(text: Column | str) -> Column:
    """Check for exactly three uppercase letters (A-Z) without normalizing. Nulls stay null."""
    return F.rlike(text, F.lit(AIRPORT_CODE_PATTERN))
