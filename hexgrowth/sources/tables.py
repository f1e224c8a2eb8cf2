"""Input tables: declared schemas and readers that scan only the needed columns.

The readers take a folder holding one Parquet file (or folder) per table,
named after the table.  Declared schemas keep the scan free of inference and
make a changed input fail loudly instead of silently changing types.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDRESS_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("address_detail_pid", T.StringType()),
        T.StructField("date_created", T.DateType()),
        T.StructField("date_last_modified", T.DateType()),
        T.StructField("date_retired", T.DateType()),
        T.StructField("locality_pid", T.StringType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("street_type", T.StringType()),
        T.StructField("number_first", T.IntegerType()),
        T.StructField("flat_number", T.IntegerType()),
        T.StructField("lot_number", T.StringType()),
        T.StructField("building_name", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("alias_principal", T.StringType()),
        T.StructField("confidence", T.IntegerType()),
    ]
)

ADDRESS_PRINCIPALS_SCHEMA = T.StructType(
    [
        T.StructField("gid", T.LongType()),
        T.StructField("gnaf_pid", T.StringType()),
        T.StructField("alias_principal", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("locality_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("latitude", T.DecimalType(10, 8)),
        T.StructField("longitude", T.DecimalType(11, 8)),
    ]
)

RETIRED_ADDRESSES_SCHEMA = T.StructType(
    [
        T.StructField("gid", T.LongType()),
        T.StructField("gnaf_pid", T.StringType()),
        T.StructField("date_created", T.DateType()),
        T.StructField("date_retired", T.DateType()),
        T.StructField("address", T.StringType()),
        T.StructField("locality_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DecimalType(10, 8)),
        T.StructField("longitude", T.DecimalType(11, 8)),
    ]
)

VIEWPORTS_SCHEMA = T.StructType(
    [
        T.StructField("viewport_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("zoom", T.IntegerType()),
        T.StructField("metric", T.StringType()),
    ]
)

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("latlng", T.ArrayType(T.DoubleType())),
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
    ]
)

SCHEMAS = {
    "address_detail": ADDRESS_DETAIL_SCHEMA,
    "address_principals": ADDRESS_PRINCIPALS_SCHEMA,
    "retired_addresses": RETIRED_ADDRESSES_SCHEMA,
    "viewports": VIEWPORTS_SCHEMA,
    "places": PLACES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan a table with its declared schema, keeping only ``columns`` (pruned at the Parquet reader)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def schema_problems(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """Differences between a table's stored schema and its declared one (empty when they agree)."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(tables_dir, name)).schema}
    problems = []
    for f in SCHEMAS[name]:
        if f.name not in stored:
            problems.append(f"{name}.{f.name}: missing")
        elif stored[f.name] != f.dataType:
            problems.append(f"{name}.{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    return problems


def check_schema(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Raise ``ValueError`` when a table does not match its declared schema."""
    problems = schema_problems(spark, tables_dir, name)
    if problems:
        raise ValueError("input schema mismatch: " + "; ".join(problems))


def read_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded addresses with the columns tagging needs, coordinates converted to doubles."""
    return read_table(spark, tables_dir, "address_principals").select(
        "gid",
        "gnaf_pid",
        "alias_principal",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def read_places(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Named map bookmarks as ``id, place_index, name, lon, lat``.

    The stored pair is latitude first; anything after the second value (an
    altitude) is ignored.  ``fmt='json'`` reads a JSON array of
    ``{"latlng": [...], "name": ..., "id": ...}`` objects.
    """
    if fmt == "json":
        raw = spark.read.schema(PLACES_SCHEMA).option("multiLine", True).json(path)
    else:
        raw = spark.read.schema(PLACES_SCHEMA).parquet(path)
    return raw.select(
        "id",
        (F.col("id").cast("int") - 1).alias("place_index"),
        "name",
        F.element_at("latlng", 2).alias("lon"),
        F.element_at("latlng", 1).alias("lat"),
    )


def key_range_plan(lo: int, hi: int, n: int = 6, min_width: int = 10) -> tuple[int, int]:
    """Width and number of disjoint ``(lower, upper]`` key ranges covering ``lo..hi``.

    ``n`` ranges of ``floor(diff / n) + 1`` keys, or ranges of ``min_width``
    keys when there are fewer than ``min_width`` keys per range.
    """
    if n < 1:
        raise ValueError("need at least one key range")
    diff = hi - lo
    if diff / n < min_width:
        return min_width, math.floor(diff / min_width) + 1
    return math.floor(diff / n) + 1, n


def key_ranges(lo: int, hi: int, n: int = 6) -> list[tuple[int, int, int]]:
    """``(range_id, lower_bound, upper_bound)`` of each range; a key ``k`` belongs where ``lower < k <= upper``."""
    width, count = key_range_plan(lo, hi, n)
    start = lo - 1
    return [(i, start + i * width, start + (i + 1) * width) for i in range(count)]


def read_jdbc_key_ranges(
    spark: SparkSession, url: str, table: str, key: str, n: int, properties: dict | None = None
) -> DataFrame:
    """Scan a JDBC table as one partition per disjoint key range (bounds from one min/max query).

    Rows without a key come with the first range.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, predicates=key_range_predicates(key, int(bounds["lo"]), int(bounds["hi"]), n), properties=props)


def key_range_predicates(key: str, lo: int, hi: int, n: int) -> list[str]:
    """One SQL condition per key range; each row of the table fulfils exactly one."""
    ranges = [f"{key} > {lower} AND {key} <= {upper}" for _, lower, upper in key_ranges(lo, hi, n)]
    return [f"{ranges[0]} OR {key} IS NULL", *ranges[1:]]
