"""Stored tables that are replaced as a whole, without deleting anything and without a moment in which none is there.

Each run writes a new version beside the earlier ones and then adds one small file to the table's list of versions.
The version listed last is the current table.  A run that stops before that leaves the earlier version current, and
whoever is reading an earlier version can go on.  Old versions may be removed by whoever owns the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgrowth.sources.sinks import work_root, write_table

VERSIONS_SCHEMA = "number long, version string"


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder of a table's versions under the shared work root."""
    return f"{work_root(spark)}/hexgrowth/{name}"


def _last_version(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    try:
        versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{table_dir}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0, None
        raise
    last = versions.orderBy(F.desc("number"), F.desc("version")).first()
    return (last["number"], last["version"]) if last else (0, None)


def current_version(spark: SparkSession, table_dir: str) -> str:
    """The path of the current version of the table in ``table_dir``."""
    version = _last_version(spark, table_dir)[1]
    if version is None:
        raise FileNotFoundError(f"no stored table in {table_dir}")
    return f"{table_dir}/{version}"


def publish(spark: SparkSession, table_dir: str, write: Callable[[str], object]) -> str:
    """Let ``write(path)`` store a new version of a table, make it the current one, and return its path."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    write(f"{table_dir}/{version}")
    number = _last_version(spark, table_dir)[0] + 1
    row = spark.createDataFrame([(number, version)], VERSIONS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{table_dir}/versions")
    return f"{table_dir}/{version}"


def replace_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Store ``df`` as the current version of the table in ``table_dir``, and return the stored rows."""
    spark = df.sparkSession
    path = publish(spark, table_dir, lambda path: write_table(df, path))
    return spark.read.schema(df.schema).parquet(path)
