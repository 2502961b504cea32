"""Order statistics computed without gathering a column in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, col: str, partitions: int | None = None) -> float | None:
    """The exact median of a column's non-NULL values (mean of the two
    middle values for an even count), or None when there are none.

    The values are range-partitioned and sorted across tasks, with a hash
    tie-breaker so that one very common value is still split over several
    tasks. The driver receives one count per partition and the one or two
    middle values, nothing else.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    values = values.withColumn("tie", F.xxhash64("v", F.monotonically_increasing_id()))
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed, so the counts and the pick read the same ranked rows even
    # if an executor is lost in between.
    ranked = (
        values.repartitionByRange(parts, "v", "tie")
        .sortWithinPartitions("v", "tie")
        .select("v", F.spark_partition_id().alias("p"), F.monotonically_increasing_id().alias("id"))
        .checkpoint(eager=True)
    )
    counts = sorted((r.p, r["count"]) for r in ranked.groupBy("p").count().collect())
    n = sum(c for _, c in counts)
    if n == 0:
        return None
    offsets, total = {}, 0
    for p, c in counts:
        offsets[p] = total
        total += c
    wanted = sorted({(n - 1) // 2, n // 2})
    offset_of = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    # Ids of a partition start at partition_index << 33 and rise by one per row.
    within = F.col("id") - F.shiftleft(F.col("p").cast("long"), 33)
    rank = F.element_at(offset_of, F.col("p")) + within
    picked = ranked.where(rank.isin(wanted)).select("v").collect()
    vals = [r.v for r in picked]
    return sum(vals) / len(vals)
