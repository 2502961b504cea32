"""Counting the points near each point without comparing every pair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Coordinates are compared as whole numbers of this many parts of a unit.
PARTS = 1_000_000


def count_nearby(points: DataFrame, radius: float, comparisons: int = 1 << 16) -> DataFrame:
    """For each distinct place ``(x, y)`` the number of points, those at the
    place included, at most ``radius`` away in a straight line.

    ``points`` has a row per point with whole-numbered ``x`` and ``y``, in
    ``1 / PARTS`` of the unit of ``radius``. The plane is cut into square
    cells small enough for all points of one to be near each other. Two cells
    that are near as a whole count by their totals, and two that are far apart
    don't count. Of the others, two with few places are compared place by
    place, and two with many are cut into quarters, which are then treated
    alike. So a crowd costs its outline, not its square.
    """
    reach = int(radius * PARTS)
    bits = (reach * reach // 2).bit_length() // 2
    while 2 * (1 << 2 * bits) > reach * reach:
        bits -= 1
    places = points.groupBy("x", "y").agg(F.count("*").alias("points")).checkpoint()

    def cells(bits: int, side: str) -> DataFrame:
        of = lambda axis: F.shiftright(axis, bits).alias(f"{side}{axis}")
        return places.groupBy(of("x"), of("y")).agg(F.sum("points").alias(f"{side}_points"), F.count("*").alias(f"{side}_places"))

    squares = lambda a, b: a * a + b * b
    around = F.sequence(F.lit(-(reach >> bits) - 1), F.lit((reach >> bits) + 1))
    pairs = cells(bits, "a").withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
    pairs = pairs.select("ax", "ay", "a_places", (F.col("ax") + F.col("dx")).alias("bx"), (F.col("ay") + F.col("dy")).alias("by"))
    pairs = pairs.join(cells(bits, "b"), ["bx", "by"])
    near = []
    while True:
        side = 1 << bits
        gap = [F.abs(F.col(f"a{axis}") - F.col(f"b{axis}")) for axis in "xy"]
        longest = squares(*[(g + 1) * side - 1 for g in gap])
        shortest = squares(*[F.greatest((g - 1) * side + 1, F.lit(0)) for g in gap])
        judged = pairs.where(shortest <= reach * reach).withColumn("whole", longest <= reach * reach)
        judged = judged.withColumn("few", F.col("a_places") * F.col("b_places") <= comparisons).checkpoint()

        at = places.select("x", "y", F.shiftright("x", bits).alias("ax"), F.shiftright("y", bits).alias("ay"))
        totals = judged.where("whole").groupBy("ax", "ay").agg(F.sum("b_points").alias("near"))
        near.append(at.join(totals, ["ax", "ay"]).select("x", "y", "near"))
        other = places.select(
            F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("points").alias("near"),
            F.shiftright("x", bits).alias("bx"), F.shiftright("y", bits).alias("by"),
        )
        compared = at.join(judged.where("few and not whole"), ["ax", "ay"]).select("x", "y", "bx", "by").join(other, ["bx", "by"])
        apart = squares(F.col("x") - F.col("ox"), F.col("y") - F.col("oy"))
        near.append(compared.where(apart <= reach * reach).select("x", "y", "near"))

        crowded = judged.where("not few and not whole")
        if bits == 0 or crowded.isEmpty():
            break
        bits -= 1
        halves = lambda cell: F.explode(F.array(F.col(cell) * 2, F.col(cell) * 2 + 1)).alias(cell)
        quarters = crowded.select("ax", "ay", "bx", "by")
        for cell in ("ax", "ay", "bx", "by"):
            quarters = quarters.select(*[c for c in quarters.columns if c != cell], halves(cell))
        pairs = quarters.join(cells(bits, "a").drop("a_points"), ["ax", "ay"]).join(cells(bits, "b"), ["bx", "by"])
    return reduce(DataFrame.unionByName, near).groupBy("x", "y").agg(F.sum("near").alias("near"))
