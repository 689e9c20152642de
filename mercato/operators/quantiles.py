"""Exact percentiles without gathering a group into one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, and a global window would sort a whole column in one task.  Here the
values are first reduced to (group, value, count) rows, range-partitioned by
(group, value) so each task holds one contiguous slice of the sorted values,
and ranked with per-slice running counts plus the offsets of the slices before
it.  Only the per-slice totals (slices x groups rows) and the wanted positions
(groups x probabilities rows) are broadcast; both have a known bound.

The reduced rows are kept (memory and disk) while the range boundaries are
sampled and the slices are written, so they are computed once; the slices are
then pinned by a reliable checkpoint to the session's checkpoint directory, so
a lost executor recomputes the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.workspace import shared_dir


def exact_percentiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    slices: int | None = None,
) -> DataFrame:
    """Percentiles with linear interpolation at position ``p * (n - 1)`` per group.

    ``values`` holds the group columns and a numeric ``value_col``; NULLs are
    skipped.  Returns one row per group and probability: the group columns,
    ``p``, ``n`` (values in the group) and ``value`` (NULL for an empty group,
    which then has no row at all).
    """
    groups = list(group_cols)
    v = F.col(value_col).cast("double")
    counts = (
        values.where(v.isNotNull())
        .groupBy(*groups, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spark = values.sparkSession
    shared_dir(spark)
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        counts.repartitionByRange(n_slices, *groups, "_v")
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts.unpersist()
    slice_totals = ranged.groupBy("_slice", *groups).agg(F.sum("_n").alias("_sn"))
    by_group = Window.partitionBy(*groups)
    offsets = slice_totals.select(
        "_slice",
        *groups,
        (F.sum("_sn").over(by_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_sn")).alias("_offset"),
        F.sum("_sn").over(by_group).alias("_total"),
    )
    within = Window.partitionBy("_slice", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        ranged.withColumn("_cum", F.sum("_n").over(within))
        .join(F.broadcast(offsets), ["_slice", *groups])
        .select(
            *groups,
            "_v",
            (F.col("_offset") + F.col("_cum") - F.col("_n")).alias("_first"),
            (F.col("_offset") + F.col("_cum") - 1).alias("_last"),
        )
    )
    pos = (F.col("p") * (F.col("n") - 1)).cast("double")
    targets = (
        offsets.select(*groups, F.col("_total").alias("n"))
        .distinct()
        .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_lo", F.floor(pos).cast("long"))
        .withColumn("_hi", F.ceil(pos).cast("long"))
        .withColumn("_frac", pos - F.floor(pos))
    )
    lo_hit = (F.col("_first") <= F.col("_lo")) & (F.col("_lo") <= F.col("_last"))
    hi_hit = (F.col("_first") <= F.col("_hi")) & (F.col("_hi") <= F.col("_last"))
    picked = (
        ranked.join(F.broadcast(targets), groups)
        .where(lo_hit | hi_hit)
        .groupBy(*groups, "p", "n", "_frac")
        .agg(F.max(F.when(lo_hit, F.col("_v"))).alias("_lo_v"), F.max(F.when(hi_hit, F.col("_v"))).alias("_hi_v"))
    )
    return picked.select(
        *groups,
        "p",
        "n",
        (F.col("_lo_v") + F.col("_frac") * (F.col("_hi_v") - F.col("_lo_v"))).alias("value"),
    )
