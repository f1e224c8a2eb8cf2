"""Renamed addresses: a retired entry and a new one for the same place, made on the day the former was retired."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexgrowth.operators.tagging import project_points
from hexgrowth.sources.sinks import kept

#: Order in which possible matches are taken.
ORDER = ("square", "edits", "former_gid", "gid")


def _placed(rows: DataFrame) -> DataFrame:
    """Rows with their point in whole Albers metres, without those that have no valid point."""
    points = project_points(rows).withColumns({"px": F.rint("px").cast("long"), "py": F.rint("py").cast("long")})
    return points.where("px IS NOT NULL AND py IS NOT NULL").drop("latitude", "longitude")


def possible_renames(detail: DataFrame, principals: DataFrame, retired: DataFrame, metres: int = 50) -> DataFrame:
    """Former and new entries that are at most ``metres`` apart, the new one created on the day the former was retired.

    Only records created on such a day are joined to their geocodes.  Points meet in squares of twice ``metres``:
    a new one lies in one square, a former one looks into the few that it can reach.
    """
    days = retired.select(F.col("date_retired").alias("date_created")).distinct()
    recent = detail.join(days, "date_created", "left_semi").select(F.col("address_detail_pid").alias("gnaf_pid"), "date_created").distinct()
    new = _placed(principals.select("gid", "gnaf_pid", "address", "latitude", "longitude").join(recent, "gnaf_pid"))
    side = 2 * metres
    new = new.withColumns({"square_x": F.floor(F.col("px") / side), "square_y": F.floor(F.col("py") / side)})
    former = _placed(
        retired.select(
            F.col("gid").alias("former_gid"),
            F.col("gnaf_pid").alias("former_pid"),
            F.col("date_created").alias("first_created"),
            "date_retired",
            F.col("address").alias("former_address"),
            "latitude",
            "longitude",
        )
    ).withColumnsRenamed({"px": "former_x", "py": "former_y"})
    for c in "xy":
        reach = F.sequence(F.floor((F.col(f"former_{c}") - metres) / side), F.floor((F.col(f"former_{c}") + metres) / side))
        former = former.select("*", F.explode(reach).alias(f"square_{c}"))
    square = F.pow(F.col("px") - F.col("former_x"), 2) + F.pow(F.col("py") - F.col("former_y"), 2)
    pairs = new.withColumnRenamed("date_created", "date_retired").join(former, ["date_retired", "square_x", "square_y"])
    pairs = pairs.withColumn("square", square.cast("long")).where((F.col("square") <= metres**2) & (F.col("gnaf_pid") != F.col("former_pid")))
    edits = F.levenshtein(F.trim("former_address"), F.trim("address"))
    return pairs.select("former_gid", "former_pid", "first_created", "date_retired", "gid", "gnaf_pid", "square", edits.alias("edits"))


def renamed_addresses(detail: DataFrame, principals: DataFrame, retired: DataFrame, metres: int = 50) -> DataFrame:
    """One-to-one matches among :func:`possible_renames`, nearest first, then by fewest edits between the address texts.

    Taking pairs one after another in a fixed order gives the same matches as taking, again and again, all pairs
    that come first for both of their addresses and dropping the other pairs of those.  Each round takes all such
    pairs at once; chains of pairs that wait for each other are short, as they lie within one place.
    """
    pairs = kept(possible_renames(detail, principals, retired, metres), "renames")
    order, matches = F.struct(*ORDER), []
    while True:
        first = [F.min(order).over(Window.partitionBy(c)) for c in ("former_pid", "gnaf_pid")]
        taken = pairs.select("*", *[f.alias(n) for f, n in zip(first, "ab")]).where((F.col("a") == order) & (F.col("b") == order))
        matches.append(kept(taken.drop("a", "b"), "renames"))
        if matches[-1].isEmpty():
            return reduce(DataFrame.unionByName, matches).select("former_gid", "former_pid", "first_created", "date_retired", "gid", "gnaf_pid")
        for c in ("former_pid", "gnaf_pid"):
            pairs = pairs.join(matches[-1].select(c), c, "left_anti")
        pairs = kept(pairs, "renames")
