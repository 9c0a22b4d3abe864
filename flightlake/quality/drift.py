"""Detection of distribution drift, which row-level checks cannot catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.sequences import previous_month_window
from flightlake.plans.measures import delay_bands, filter_operated


def monthly_delay_drift(flights: DataFrame) -> DataFrame:
    """Measure month-over-month drift in each airline's arrival delay distribution.

    ``stability_index`` is the population stability index (PSI) over the delay bands: 0 means no
    change, and values above 0.25 conventionally warrant investigation. Each band count is smoothed
    by 0.5 to avoid log(0). The index is null if the airline did not fly in the previous calendar
    month.
    """
    bands = delay_bands("arrival_delay")
    keys = ["airline", "year", "month"]
    monthly = (
        filter_operated(flights, "flight_date", "arrival_delay")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("flights"),
            *(F.count_if(c).alias(n) for n, c in bands.items())
        )
    )

    def psi_term(band: str) -> Column:
        share = (F.col(band) + 0.5) / (F.col("flights") + 0.5 * len(bands))
        previous_share = F.max(share).over(previous_month_window(["airline"]))
        return (share - previous_share) * F.log(share / previous_share)

    return monthly.select(
        *keys, "flights", sum(map(psi_term, bands)).alias("stability_index")
    )
