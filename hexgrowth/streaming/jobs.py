"""Structured Streaming versions of the tagging, growth and viewport jobs.

Each job reads its growing input as a file stream, keeps its progress (and,
where needed, running state) in a checkpoint under the shared work folder,
and runs with ``availableNow`` so a call processes everything that has
arrived and stops.  Restarting with the same checkpoint resumes where the
last run committed: file-sink outputs are exactly-once through their commit
log, and ``foreachBatch`` writers replace the folder of their batch id, so a
replayed batch overwrites instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel
from hexgrowth.operators import export, growth, tagging, viewport, visits
from hexgrowth.plans.inputs import build_pyramid
from hexgrowth.sources.sinks import new_output_path, read_pyramid, write_pyramid, write_table
from hexgrowth.sources.tables import SCHEMAS, read_table, table_path

TAG_COLUMNS = ("gnaf_pid", "alias_principal", "year_added", "latitude", "longitude")


#: Size of the input files that one batch takes: each batch meets all geocodes or cells, so few large ones are best.
BATCH_BYTES = 64 * 2**30


def read_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table of the folder as a file stream with its declared schema, in batches of whole files.

    A batch takes files up to ``batch_bytes``, and one at least.
    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder of files is streamed directly.
    """
    path = table_path(tables_dir, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1])
    if single:
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(tables_dir)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _tag_stream(spark: SparkSession, tables_dir: str, batch_bytes: int) -> DataFrame:
    detail = read_stream(spark, tables_dir, "address_detail", batch_bytes).select("address_detail_pid", "date_created")
    principals = read_table(
        spark, tables_dir, "address_principals", ["gid", "gnaf_pid", "alias_principal", "latitude", "longitude"]
    )
    # Stream-static inner join: each arriving record meets the current geocodes.
    return growth.add_year(growth.join_addresses(detail, principals))


def stream_tag_addresses(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append wide tag rows for address records as they arrive; returns the output table."""
    out = out_dir or new_output_path(spark, "stream_tags")
    pts = tagging.project_points(_tag_stream(spark, tables_dir, batch_bytes))
    wide = tagging.tag_wide(pts, levels).select(*TAG_COLUMNS, *[lv.column for lv in levels])
    _run(wide.writeStream.format("parquet").option("path", f"{out}/tags").outputMode("append"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/tags")


def stream_growth_pyramid(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
    baseline_year: int = growth.BASELINE_YEAR,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep the stored growth table current while address records stream in; returns the table.

    Running per-cell counts live in the streaming state of the checkpoint;
    after every batch the whole set of counts (bounded by the number of
    occupied cells, not by the input) is turned into the kept cells and
    rewrites the stored table.
    """
    out = out_dir or new_output_path(spark, "stream_pyramid")
    table = f"{out}/growth"
    counts = growth.cell_counts(growth.tagged_points(_tag_stream(spark, tables_dir, batch_bytes), levels), baseline_year)

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = growth.suppress_noise(growth.growth_metrics(batch))
        write_pyramid(growth.cell_geometry(growth.lay_out_cells(kept), levels).select(*growth.PYRAMID_COLUMNS), table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/checkpoint")
    return read_pyramid(spark, table).select(*growth.PYRAMID_COLUMNS)


ANSWER_SCHEMA = "viewport_id bigint, level int, decimal_places int, feature_count bigint, geojson string"
REJECT_SCHEMA = "viewport_id bigint, session_id string, requested_at timestamp_ntz, reason string"


def stream_feature_collections(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Answer viewport requests as they are logged; returns the answers table.

    The growth table is built and stored before the stream starts.  Repeated
    requests are dropped with streaming de-duplication on ``viewport_id``
    (state in the checkpoint, no watermark, so late requests are never
    dropped).  Each batch appends its answers and its rejected requests to
    ``answers/batch_id=N`` and ``rejected/batch_id=N``.
    """
    out = out_dir or new_output_path(spark, "stream_viewports")
    cells = build_pyramid(spark, tables_dir, f"{out}/growth", levels)
    requests = viewport.distinct_requests(read_stream(spark, tables_dir, "viewports", batch_bytes))

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejected = viewport.rejected_viewports(batch)
        write_table(rejected, f"{out}/rejected/batch_id={batch_id}")
        req = viewport.viewport_precision(viewport.viewport_levels(viewport.answerable(batch), levels))
        write_table(export.feature_collections(cells, req), f"{out}/answers/batch_id={batch_id}")
        batch.unpersist()

    _run(requests.writeStream.foreachBatch(answer), f"{out}/checkpoint")
    return _read_batches(spark, f"{out}/answers", ANSWER_SCHEMA)


def stream_viewport_sessions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Follow map visits while requests stream in; returns every visit so far.

    The visits of a session live in the checkpoint's state, and so do the ids of all requests, as a request counts
    however late it comes.  A batch that changes a session writes all its visits to ``visits/batch_id=N``, and the
    last ones written count.  So a visit that a late request joins to another is gone, and a batch that is run again
    after a stop replaces what it wrote.
    """
    out = out_dir or new_output_path(spark, "stream_sessions")
    requests = viewport.distinct_requests(read_stream(spark, tables_dir, "viewports", batch_bytes))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{out}/visits/batch_id={batch_id}")

    _run(visits.session_visits(requests).writeStream.foreachBatch(publish), f"{out}/checkpoint")
    found = _read_batches(spark, f"{out}/visits", visits.VISITS).withColumn("batch", F.regexp_extract(F.input_file_name(), "batch_id=([0-9]+)", 1).cast("long"))
    last = found.groupBy("session_id").agg(F.max("batch").alias("batch"))
    return found.join(last, ["session_id", "batch"]).drop("batch")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path + "/batch_id=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def stream_tag_addresses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed wide tag table over the whole input."""
    return stream_tag_addresses(spark, tables_dir)


def stream_growth_pyramid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed growth table over the whole input."""
    return stream_growth_pyramid(spark, tables_dir)


def stream_feature_collections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed viewport answers over the whole request log."""
    return stream_feature_collections(spark, tables_dir)


def stream_viewport_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map visits over the whole request log, read as a stream."""
    return stream_viewport_sessions(spark, tables_dir)
