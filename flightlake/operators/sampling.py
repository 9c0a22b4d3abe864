"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.numbers import floor_div
from flightlake.operators.counts import group_count
from flightlake.operators.joins import broadcast_if_small, null_safe_join
from flightlake.operators.sequences import cumulative_window
from flightlake.sources.workspace import materialize

COPIES_PER_BLOCK = 100_000


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index within each set of identical rows, regardless of input order.

    Rows are counted and then exploded back out. Heavily duplicated rows are exploded in blocks to
    spread the work across tasks.
    """
    counts_df = materialize(group_count(df, df.columns, "_copies"))
    last_index = F.col("_copies") - 1
    is_hot = F.col("_copies") > COPIES_PER_BLOCK
    block_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_BLOCK)))
    blocks_df = counts_df.withColumn("_start", block_starts)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    blocks_df = blocks_df.filter(~is_hot).union(
        blocks_df.filter(is_hot).repartition(num_partitions)
    )
    indices = F.sequence(
        "_start", F.least(F.col("_start") + (COPIES_PER_BLOCK - 1), last_index)
    )
    return blocks_df.select(*df.columns, F.explode(indices).alias("copy"))


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each stratum of n rows.

    Adds ``stratum_rows`` (n) and ``weight`` (n / sample size). Each row's ``id_col`` is hashed with
    the seed to a score between 0 and 1, and the lowest scores are selected, so the sample is
    unaffected by partitioning or executor loss. Scores are counted in bands that narrow towards
    the expected cutoff; only the band containing the cutoff, about sqrt(n) rows, is shuffled and
    sorted.
    """
    score = F.xxhash64(F.lit(seed), id_col) / 2.0**64 + 0.5
    scored_df = df.withColumns({"_ticket": score, "_band": _band(score - 1 / one_in)})
    quotas_df = broadcast_if_small(materialize(_band_quotas(scored_df, strata, one_in)))
    candidates_df = materialize(
        null_safe_join(scored_df, quotas_df, [*strata, "_band"])
    )
    is_fully_sampled = F.col("_quota") >= F.col("_rows")
    row_number = F.row_number().over(
        Window.partitionBy(*strata).orderBy("_ticket", id_col)
    )
    cutoff_df = candidates_df.filter(~is_fully_sampled).withColumn(
        "_position", row_number
    )
    output_cols = [*df.columns, "stratum_rows", "weight"]
    return (
        candidates_df.filter(is_fully_sampled)
        .select(*output_cols)
        .unionByName(
            cutoff_df.filter(F.col("_position") <= F.col("_quota")).select(*output_cols)
        )
    )


def _band(distance: Column) -> Column:
    """Return a band index that increases with ``distance``; band widths double away from zero."""
    magnitude = F.floor(F.log2(F.abs(distance) + 2.0**-60)) + 61
    return F.when(distance < 0, -magnitude).otherwise(magnitude)


def _band_quotas(scored_df: DataFrame, strata: Sequence[str], one_in: int) -> DataFrame:
    """Compute the sample quota remaining at the start of each band, dropping bands with none."""
    band_rows = F.col("_rows")
    stratum_rows = F.sum(band_rows).over(Window.partitionBy(*strata))
    sample_size = floor_div(stratum_rows + (one_in - 1), one_in)
    preceding_rows = (
        F.sum(band_rows).over(cumulative_window(strata, ["_band"])) - band_rows
    )
    return (
        group_count(scored_df, [*strata, "_band"], "_rows")
        .withColumns(
            {
                "_quota": sample_size - preceding_rows,
                "stratum_rows": stratum_rows,
                "weight": stratum_rows / sample_size,
            }
        )
        .filter(F.col("_quota") > 0)
    )
