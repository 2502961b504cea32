"""Shuffle a table into shards for training, with an external shuffle in two passes.

The first pass gives every row a bucket by a seeded hash of its number in the
table and writes it down. There are as many buckets as it takes for one to fit
in a task's memory, and as the hash knows nothing of the row's content, copies
of one text spread evenly. The second pass reads a bucket per task, shuffles
its rows (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes them. The
buckets end to end are then one random order of the whole table, which is cut
into shards whose row counts differ by one at most.

Everything runs as DataFrame expressions, without Python workers.

Defined cases: NULL ids and texts, repeated rows and very long texts are rows
like any others; with fewer rows than shards the last shards stay empty; an
empty table gives an empty result; columns named ``shard`` and ``slot`` are
replaced.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import staged, written

#: Bytes of text that a bucket holds.
BUCKET_BYTES = 32 << 20


def shuffled_shards(
    rows: DataFrame, shards: int, seed: int = 0, text_col: str = "text", bucket_bytes: int = BUCKET_BYTES, path: str | None = None,
) -> DataFrame:
    """The rows with ``shard`` (0 to ``shards`` - 1) and ``slot``, their place in it from 0.

    They are written to ``path``, else to the checkpoint folder, as files that
    hold the rows in order: a reader takes a shard by its number and gets long
    runs of neighbouring slots.
    """
    rows = rows.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 64
    numbered = staged(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), size.alias("size"), F.monotonically_increasing_id().alias("number")))
    buckets = int((numbered.agg(F.sum("size")).first()[0] or 0) // bucket_bytes) + 1
    scattered = numbered.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(buckets)).cast("int"))

    # One number per bucket; from them the driver tells each bucket's first place.
    held = dict(scattered.groupBy("bucket").count().collect())
    *first, total = accumulate((held.get(b, 0) for b in range(buckets)), initial=0)
    starts = rows.sparkSession.createDataFrame(list(enumerate(first)), "bucket int, first long")

    # Bucket b is partition b, so the shuffle's seed, which is per partition, is per bucket.
    dealt = scattered.drop("size").repartitionById(buckets, F.col("bucket")).sortWithinPartitions("number")
    mixed = dealt.groupBy("bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
    placed = mixed.join(F.broadcast(starts), "bucket").select("first", F.posexplode("rows").alias("at", "row")).withColumn("place", F.col("first") + F.col("at"))
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    slot = F.col("place") - F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    out = placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
    return written(out.sortWithinPartitions("shard", "slot"), path, "shard")
