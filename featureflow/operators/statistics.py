"""Describing features: counts, range, mean and exact median of every feature per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Approximate percentiles are off by at most rows / ACCURACY ranks.
ACCURACY = 10_000


def feature_statistics(df: DataFrame, names: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Per feature of ``names`` and group: row and NULL counts, minimum, maximum, mean and median.

    The median is exact without sorting a group: approximate percentiles just below and
    above the middle enclose it, whatever lies under them is only counted, and only the
    distinct values between them are put in order.
    """
    keys = ["feature", *groups]
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("_v")) for n in names])
    values = df.select(*groups, F.inline(pairs))
    around = [0.5 - 4 / ACCURACY, 0.5 + 4 / ACCURACY]
    summary = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_v").isNull()).alias("null_count"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
        F.avg("_v").alias("mean_value"),
        F.percentile_approx("_v", around, ACCURACY).alias("_around"),
    )
    bounds = summary.select(*keys, (F.col("row_count") - F.col("null_count")).alias("_n"), "_around")
    under = F.col("_v") < F.col("_around")[0]
    middle = (
        values.join(bounds, keys)
        .where(F.col("_v") <= F.col("_around")[1])
        .groupBy(*keys, "_n", F.when(~under, F.col("_v")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    upto = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first())
    ranked = middle.withColumn("_upto", F.sum("_c").over(upto))

    def at(rank: F.Column) -> F.Column:
        return F.min(F.when(F.col("_upto") >= rank, F.col("_v")))

    low, high = F.floor((F.col("_n") + 1) / 2), F.floor((F.col("_n") + 2) / 2)
    medians = ranked.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias("median_value"))
    return summary.drop("_around").join(medians, keys, "left")
