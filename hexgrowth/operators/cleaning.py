"""One trusted row per address of a raw release, and the reason why the other addresses have none."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _last(column: Column) -> tuple[Column, Column]:
    """Sort keys that put NULL after all values."""
    return column.isNull(), column


def clean_addresses(detail: DataFrame, principals: DataFrame, release_end: datetime.date) -> DataFrame:
    """One row ``(gnaf_pid, gid, date_created, latitude, longitude, problem)`` per address in either table.

    Ids are compared without the blanks around them.  Of an address's detail rows the one modified last counts, then
    the one created first, then the one retired first.  A creation date after ``release_end`` becomes NULL.  Of its
    geocodes the one with the greatest ``gid`` counts that has a point south of the equator and east of Greenwich.
    ``problem`` is NULL for a trusted address, or else the first that applies of ``no_detail``, ``retired``,
    ``no_geocode`` and ``bad_point``.  Both tables are reduced to one row per address before they are joined.
    """
    newest = [F.isnull("date_last_modified"), -F.unix_date("date_last_modified")]
    order = [*newest, *_last(F.col("date_created")), *_last(F.col("date_retired"))]
    order = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    record = detail.groupBy(F.trim("address_detail_pid").alias("gnaf_pid")).agg(F.min(order).alias("record"))
    record = record.select("gnaf_pid", F.col("record.k3").alias("date_created"), F.col("record.k5").alias("date_retired"), F.lit(True).alias("has_detail"))

    latitude, longitude = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    usable = (latitude >= -90) & (latitude < 0) & (longitude > 0) & (longitude <= 180)
    point = F.struct("gid", latitude.alias("latitude"), longitude.alias("longitude"))
    places = principals.groupBy(F.trim("gnaf_pid").alias("gnaf_pid")).agg(F.max(F.when(usable, point)).alias("point"))
    places = places.withColumn("has_geocode", F.lit(True))

    found = record.where("gnaf_pid IS NOT NULL").join(places.where("gnaf_pid IS NOT NULL"), "gnaf_pid", "full")
    problem = (
        F.when(F.col("has_detail").isNull(), "no_detail")
        .when(F.col("date_retired").isNotNull(), "retired")
        .when(F.col("has_geocode").isNull(), "no_geocode")
        .when(F.col("point").isNull(), "bad_point")
    )
    created = F.when(F.col("date_created") <= F.lit(release_end), F.col("date_created"))
    return found.select("gnaf_pid", "point.gid", created.alias("date_created"), "point.latitude", "point.longitude", problem.alias("problem"))
