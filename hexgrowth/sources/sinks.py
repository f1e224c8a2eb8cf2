"""Outputs: the tag table, the multi-resolution growth table, the share table and GeoJSON text.

Each writer replaces its target as a whole (``mode("overwrite")``), so a rerun
after a failed or stopped run leaves only the new content.  Stored tables go
to the shared folder named by ``spark.checkpoint.dir`` unless a path is given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Columns of the stored growth table; ``level`` comes from its folders.
PYRAMID_SCHEMA = (
    "level int, x long, y long, count_baseline long, count_current long, difference long, percent long, "
    "ring array<struct<lon: double, lat: double>>, west double, south double, east double, north double"
)


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints: ``spark.checkpoint.dir``.

    When the setting is missing on a local master (tests, notebooks) a new
    local folder is made and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="hexgrowth-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run's output."""
    return f"{work_root(spark)}/hexgrowth/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_tags(df: DataFrame, path: str) -> None:
    """Replace the wide tag table."""
    write_table(df, path)


def write_pyramid(df: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Store growth cells partitioned by ``level``, sorted for bounding-box lookups.

    Cells come range-partitioned by ``(level, y, x)``
    (:func:`hexgrowth.operators.growth.lay_out_cells`) and are sorted here on
    ``(level, south, west)``, so each file and row group covers a narrow
    latitude band of one level: the min/max statistics on
    ``south``/``north``/``west``/``east`` let a viewport filter skip most row
    groups, and the ``level`` folder is pruned.
    """
    laid_out = df.sortWithinPartitions("level", "south", "west")
    (
        laid_out.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("level")
        .parquet(path)
    )


def read_pyramid(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored growth table back with ``level`` first; a table without kept cells has no rows."""
    df = spark.read.schema(PYRAMID_SCHEMA).parquet(path)
    return df.select("level", *[c for c in df.columns if c != "level"])


def write_geojson(df: DataFrame, path: str, column: str, compression: str = "gzip") -> None:
    """Write one GeoJSON document per line as compressed text."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").option("compression", compression).text(path)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared work root and read back, which cuts its lineage."""
    path = new_output_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
