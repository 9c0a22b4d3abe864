"""CSV quoting rules and reassembly of records whose quoted fields contain line breaks.

Whether a line starts inside a quoted field depends on all preceding lines, which is why CSV readers
parse multiline files in a single task. However, only lines with an unescaped quote can change that
state, and each one sets it, toggles it or leaves it unchanged. The state can therefore be derived
from running aggregates, which are computed in blocks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.numbers import floor_div
from flightlake.operators.joins import broadcast_if_small
from flightlake.operators.sequences import with_preceding_aggregate
from flightlake.sources import splits
from flightlake.sources.workspace import materialize

# Patterns for a CSV field. Possessive quantifiers keep matching linear in the length of the text.
INSIDE_QUOTES = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{INSIDE_QUOTES}"|[^",]*+)'
WELL_QUOTED = rf"\A{FIELD}(?:,{FIELD})*+\z"

# opens: starts a record and ends inside a quoted field. continues: starts and ends inside a quoted
# field. closes: starts inside a quoted field and ends the record.
LINE_KINDS = {
    "opens": rf'\A(?:{FIELD},)*+"{INSIDE_QUOTES}\z',
    "continues": rf'\A{INSIDE_QUOTES}(?:",(?:{FIELD},)*+"{INSIDE_QUOTES})?\z',
    "closes": rf'\A{INSIDE_QUOTES}"(?:,{FIELD})*+\r?\z',
}
LINES_PER_BLOCK = 1_000_000

# Range join bin size: a line is compared only with the records that overlap its bin.
LINES_PER_STRETCH = 64


def merge_multiline_records(
    lines: DataFrame, is_flagged: Column | None = None
) -> DataFrame:
    """Return one row per CSV record. ``lines`` must be split on LF only.

    Each record takes the number of its first line and ends with LF or CRLF. A quote that is never
    properly closed makes its own line malformed without affecting the following lines.

    Lines matching the optional ``is_flagged`` condition are materialized in the same scan as the
    multiline records. All other rows are then marked ``is_ordinary``, so a query that filters them
    out does not rescan the source files.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    kind_flags = [
        text.rlike(pattern).alias(name) for name, pattern in LINE_KINDS.items()
    ]
    has_unescaped_quote = F.replace(text, F.lit('""')).contains('"')
    counts, quoted_lines = splits.count_and_filter_lines(
        lines, has_unescaped_quote, *kind_flags, store_counts=True
    )
    lines, quoted_lines = (
        splits.renumber_lines_by_file(df, counts) for df in (lines, quoted_lines)
    )
    bins = F.explode(F.sequence(_line_block("first"), _line_block("last"))).alias(
        "stretch"
    )
    ranges = (
        _multiline_record_ranges(quoted_lines)
        .select("*", bins)
        .withColumnRenamed("file_name", "file")
    )
    ranges = broadcast_if_small(materialize(ranges))
    in_same_bin = (F.col("file_name") == F.col("file")) & (
        _line_block("line_no") == F.col("stretch")
    )
    in_range = in_same_bin & line_no.between(F.col("first"), F.col("last"))

    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    lines = lines.withColumns({"as_written": text, "line_text": text_without_cr})
    is_selected = F.lit(False) if is_flagged is None else is_flagged
    selected_lines = lines.join(ranges, in_range, "left").filter(
        F.col("first").isNotNull() | is_selected
    )
    remaining_lines = (
        lines.join(ranges, in_range, "left_anti")
        .filter(~is_selected)
        .drop("as_written")
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "as_written")))[
        "as_written"
    ]
    merged = selected_lines.groupBy(
        "file_name", F.coalesce("first", line_no).alias("line_no")
    )
    merged = materialize(
        merged.agg(F.array_join(sorted_lines, "\n").alias("line_text"))
    )
    merged = merged.withColumns(
        {"line_text": text_without_cr, "split": F.lit(0), "is_ordinary": F.lit(False)}
    )
    return remaining_lines.withColumn(
        "is_ordinary", F.lit(is_flagged is not None)
    ).unionByName(merged)


def _line_block(line_no_col: str) -> Column:
    return floor_div(F.col(line_no_col), LINES_PER_STRETCH)


def _multiline_record_ranges(quoted_lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record."""
    opens, continues, closes = map(F.col, LINE_KINDS)
    # Whether a line that starts inside a quoted field also ends inside one. A line that cannot
    # continue the current record starts a new one.
    stays_in_quotes = continues | ~closes & opens

    toggles = quoted_lines.withColumn("flip", (opens & ~stays_in_quotes).cast("long"))
    toggle_counts = _with_preceding_aggregate(toggles, F.sum, "flip", "flips")
    is_toggled = F.coalesce("flips", F.lit(0)) % 2 == 1
    state_reset = F.when(
        opens == stays_in_quotes, F.struct("line_no", (opens != is_toggled).alias("to"))
    )
    with_state = _with_preceding_aggregate(
        toggle_counts.withColumn("setting", state_reset), F.max, "setting", "last_set"
    )
    starts_in_quotes = F.coalesce("last_set.to", F.lit(False)) != is_toggled

    record_start = F.when(~(starts_in_quotes & (continues | closes)), F.col("line_no"))
    with_start = _with_preceding_aggregate(
        with_state.withColumn("start", record_start), F.max, "start", "first"
    )
    return with_start.filter(starts_in_quotes & closes).select(
        "file_name", "first", with_start.line_no.alias("last")
    )


def _with_preceding_aggregate(
    lines: DataFrame, agg_func: Callable[[str], Column], value_col: str, output_col: str
) -> DataFrame:
    block = floor_div(F.col("line_no"), LINES_PER_BLOCK)
    return with_preceding_aggregate(
        materialize(lines),
        ["file_name"],
        "line_no",
        block,
        agg_func,
        value_col,
        output_col,
    )
