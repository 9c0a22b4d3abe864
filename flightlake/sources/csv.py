"""Read CSV sources line by line so that malformed lines can be identified and quarantined.

Spark's CSV reader silently repairs invalid quoting, skips empty lines and applies one header
to all files. Here a field must either contain no double quotes or be fully quoted with inner
quotes doubled; otherwise the line is malformed.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.columns import evaluate_once
from flightlake.operators.joins import broadcast_if_small
from flightlake.schemas import DATASETS, LINE_SCHEMA, Dataset
from flightlake.session import run_concurrently
from flightlake.sources import files, splits
from flightlake.sources.records import FIELD, WELL_QUOTED, merge_multiline_records

LINE_ERRORS = ("empty", "bad_quote", "short", "long")

# The three source paths keyed by dataset name, or the DataFrames returned by ``read_sources``.
type Sources = Mapping[str, str] | Mapping[Dataset, DataFrame]


def read_sources(
    spark: SparkSession,
    sources: Sources,
    multiline: bool = False,
    by_header: bool = False,
) -> dict[Dataset, DataFrame]:
    """Read all three sources with ``read_lines``, failing before any read if one is missing.

    Sources that were already read are returned unchanged, so several loads can reuse them.
    """
    if all(dataset in sources for dataset in DATASETS):
        return dict(sources)
    for dataset in DATASETS:
        files.require_path(spark, sources[dataset.name])
    steps = [
        partial(read_lines, spark, sources[d.name], multiline, by_header)
        for d in DATASETS
    ]
    return dict(zip(DATASETS, run_concurrently(spark, steps), strict=True))


def read_lines(
    spark: SparkSession, path: str, multiline: bool = False, by_header: bool = False
) -> DataFrame:
    """Read the records of a CSV source, with the same columns as ``splits.read_splits``.

    ``path`` is a text file, a folder or glob of them, or a ``.parquet`` table of numbered lines.
    By default each line is a record, so a stray quote cannot corrupt other records. With
    ``multiline``, quoted fields in text files may contain line breaks. This takes two scans; with
    ``by_header``, the second also flags the lines a ``HeaderReader`` would otherwise scan for.
    """
    files.require_path(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return (
            spark.read.schema(LINE_SCHEMA).parquet(path).withColumn("split", F.lit(0))
        )
    if multiline:
        lines = splits.read_splits(spark, path, line_end="\n")
        return merge_multiline_records(
            lines, (is_header() | _is_misquoted()) if by_header else None
        )
    return splits.read_splits(spark, path)


def is_header() -> Column:
    return (F.col("split") == 0) & (F.col("line_no") == 1)


def _has_quotes() -> Column:
    return F.col("line_text").contains('"')


def _has_quoted_text() -> Column:
    """Check whether the line contains quotes, ignoring empty quoted fields."""
    remaining_text = F.concat(F.lit(","), "line_text", F.lit(","))
    # Adjacent fields share a delimiter, so one pass removes only every other empty field.
    for _ in range(2):
        remaining_text = F.replace(remaining_text, F.lit(',"",'), F.lit(",,"))
    return _has_quotes() & remaining_text.contains('"')


def _is_misquoted() -> Column:
    return _has_quoted_text() & ~F.col("line_text").rlike(WELL_QUOTED)


def _is_parseable() -> Column:
    """Check whether the line is non-empty and correctly quoted."""
    return (F.col("line_text") != "") & ~_is_misquoted()


def _has_field_count(count: int) -> Column:
    return F.col("line_text").rlike(rf"\A{FIELD}(?:,{FIELD}){{{count - 1}}}+\z")


def _parse_fields(bare_empty: str | None = "") -> Column:
    """Extract a parseable line's values. Most lines quote only empty fields and use a plain split.

    In a line that contains quotes, unquoted empty fields become ``bare_empty``.
    """

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        return (
            F.when(field == "", F.lit(bare_empty))
            .when(field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"')))
            .otherwise(field)
        )

    def normalize_empty(field: Column) -> Column:
        return F.when(
            F.octet_length(field) > 0, F.replace(field, quote_pair)
        ).otherwise(bare_empty)

    text, quote_pair = F.col("line_text"), F.lit('""')
    if bare_empty == "":
        split_fields = F.split(F.replace(text, quote_pair), ",")
    else:
        split_fields = F.transform(F.split(text, ","), normalize_empty)
    raw_fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({FIELD}),"))
    return (
        F.when(~_has_quotes(), F.split(text, ","))
        .when(_has_quoted_text(), F.transform(raw_fields, unquote))
        .otherwise(split_fields)
    )


def line_error(dataset: Dataset) -> Column:
    """Return the ``LINE_ERRORS`` reason a line cannot be parsed by position, or null if valid."""
    return F.when(~_has_field_count(len(dataset.columns)), _error_reason(dataset))


def _error_reason(dataset: Dataset) -> Column:
    return (
        F.when(F.col("line_text") == "", "empty")
        .when(~_is_parseable(), "bad_quote")
        .when(
            F.col("line_text").rlike(rf"\A(?:{FIELD},){{{len(dataset.columns)}}}"),
            "long",
        )
        .otherwise("short")
    )


def parse_by_position(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Map fields to the dataset's string columns by position, ignoring headers.

    Empty fields become '' if quoted and null otherwise. A line with a ``line_error`` has all-null
    data columns, and the ``fault`` struct holds the original line and its ``reason``.
    """
    is_valid = F.col("fits")
    columns = enumerate(dataset.columns)
    error = F.when(
        ~is_valid,
        F.struct(*LINE_SCHEMA.names, "split", _error_reason(dataset).alias("reason")),
    )
    return (
        evaluate_once(
            lines.filter(~is_header()), "fits", _has_field_count(len(dataset.columns))
        )
        .withColumns({"absent": F.when(~_has_quotes(), ""), "fault": error})
        .transform(
            evaluate_once, "fields", F.when(is_valid, _parse_fields(bare_empty=None))
        )
        .selectExpr(
            *(f"nullif(get(fields, {i}), absent) AS {c}" for i, c in columns), "fault"
        )
    )


class HeaderReader:
    """Parses each file using the upper-case column names in its own header.

    Empty fields become ''; columns missing from the header or from a short line become null. For
    duplicate header names, the last occurrence is used. Empty and misquoted lines are skipped, as
    are files without a parseable header.

    The first scan finds headers and unparseable lines, skipping lines flagged ``is_ordinary``,
    and the second reads the rows. Many files share a few headers, so each file is tagged only
    with a hash of its header, ``layout``.
    """

    def __init__(self, lines: DataFrame, dataset: Dataset):
        # Flagged records already have file-level line numbers, so they do not need counting.
        candidates = (
            lines.filter(~F.col("is_ordinary"))
            if "is_ordinary" in lines.columns
            else lines
        )
        self._splits, self._notable = splits.count_and_filter_lines(
            candidates, is_header() | ~_is_parseable()
        )
        headers = self._notable.filter(is_header() & _is_parseable())
        headers = headers.withColumn("layout", F.sha1("line_text"))
        distinct_names = F.array_distinct("header")
        layouts = (
            headers.select("layout", "line_text")
            .distinct()
            .withColumn("header", _parse_fields())
            .select(
                "layout",
                F.transform(F.lit(dataset.field_names), _last_position).alias(
                    "column_positions"
                ),
                distinct_names.alias("names"),
                F.transform(distinct_names, _last_position).alias("name_positions"),
                (F.size(distinct_names) == F.size("header")).alias("names_differ"),
            )
        )
        file_layouts = broadcast_if_small(headers.select("file_name", "layout"))
        self.dataset = dataset
        self._headless = self._splits.join(file_layouts, "file_name", "left_anti")
        self._lines = lines.drop("is_ordinary").join(file_layouts, "file_name", "left")
        self._layouts = broadcast_if_small(layouts)

    def rows(self) -> DataFrame:
        """Return the parsed rows with the dataset's columns as strings."""
        columns = enumerate(self.dataset.columns)
        return self._split_lines().selectExpr(
            *(f"get(fields, column_positions[{i}]) AS {name}" for i, name in columns)
        )

    def records(self) -> DataFrame:
        """Return each row as a ``record`` map keyed by header name, including unknown columns."""
        is_aligned = F.col("names_differ") & (F.size("fields") == F.size("names"))
        resolved_values = F.transform(
            "name_positions", lambda position: F.get("fields", position)
        )
        values = F.when(is_aligned, F.col("fields")).otherwise(resolved_values)
        return self._split_lines().select(
            F.map_from_arrays("names", values).alias("record")
        )

    def unread_lines(self) -> DataFrame:
        """Return the rejected non-empty lines, each with a ``reason``."""
        rejected = self._notable.filter(~_is_parseable() & (F.col("line_text") != ""))
        if not self._headless.isEmpty():
            headerless_lines = self._lines.filter(
                F.col("layout").isNull() & _is_parseable()
            )
            rejected = rejected.unionByName(headerless_lines.drop("layout"))
        if not rejected.filter("split > 0").isEmpty():
            rejected = splits.renumber_lines_by_file(rejected, self._splits)
        reason = F.when(_is_parseable(), "no_header").otherwise("bad_quote")
        return rejected.select(*LINE_SCHEMA.names, reason.alias("reason"))

    def _split_lines(self) -> DataFrame:
        data_lines = self._lines.filter(~is_header() & _is_parseable()).join(
            self._layouts, "layout"
        )
        return evaluate_once(data_lines, "fields", _parse_fields())


def _last_position(name: Column) -> Column:
    """Return the last zero-based index of ``name`` in ``header``, or null if it is missing."""
    reverse_position = F.array_position(F.reverse("header"), name)
    return F.when(reverse_position > 0, F.size("header") - reverse_position).cast("int")
