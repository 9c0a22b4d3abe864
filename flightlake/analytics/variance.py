"""Arrival delay variance explained by each factor individually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.plans.measures import filter_operated
from flightlake.sources.workspace import materialize, create_local_df

FACTORS = ("airline", "origin_airport", "month", "day_of_week")


def delay_variance_by_factor(flights: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of arrival delay for each of the ``FACTORS`` in a single scan.

    A large ``f_statistic`` indicates a significant difference between a factor's group means;
    ``explained_pct`` is the effect size (eta squared). Null is treated as a separate group.
    """
    delay = F.col("arrival_delay")
    row_count = F.col("rows")
    factor = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in FACTORS))
    groups = filter_operated(flights, "arrival_delay").groupingSets(
        [[f] for f in FACTORS], *FACTORS
    )
    groups = groups.agg(
        factor.alias("factor"),
        F.count("*").alias("rows"),
        F.avg(delay).alias("mean"),
        F.var_pop(delay).alias("variance"),
        F.min(delay).alias("least"),
        F.max(delay).alias("most"),
    )
    groups = materialize(groups)
    grand_mean = F.sum(row_count * F.col("mean")) / F.sum(row_count)
    grand_means = groups.groupBy("factor").agg(grand_mean.alias("all"))
    ss_between = F.sum(row_count * (F.col("mean") - F.col("all")) ** 2)
    ss_within = F.sum(row_count * F.col("variance"))
    n = F.sum(row_count)
    k = F.count("*")
    explained_pct = 100 * ss_between / (ss_between + ss_within)
    f_statistic = F.try_divide(ss_between, k - 1) / (ss_within / (n - k))
    anova = groups.join(grand_means, "factor").groupBy("factor")
    anova = anova.agg(
        n.alias("flights"),
        k.alias("group_count"),
        F.when(F.min("least") < F.max("most"), explained_pct).alias("explained_pct"),
        F.when(F.max(F.col("least") < F.col("most")), f_statistic).alias("f_statistic"),
    )
    factors = create_local_df(
        flights.sparkSession, [(name,) for name in FACTORS], "factor string"
    )
    return factors.join(anova, "factor", "left").fillna(0, ["flights", "group_count"])
