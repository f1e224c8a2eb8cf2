"""Map visits from a request stream that comes in several batches, out of order and with repeated rows."""

from __future__ import annotations

from datetime import timedelta

from hexgrowth.sources.tables import table_path
from hexgrowth.streaming.jobs import stream_viewport_sessions


def plain_visits(rows) -> list[tuple]:
    sessions, found = {}, []
    for r in {r.viewport_id: r for r in rows}.values():
        sessions.setdefault(r.session_id, []).append(r)
    for session, requests in sessions.items():
        requests.sort(key=lambda r: r.requested_at)
        visits = [[requests[0]]]
        for r in requests[1:]:
            if r.requested_at - visits[-1][-1].requested_at > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(r)
        for v in visits:
            zooms = [r.zoom for r in v if r.zoom is not None]
            found.append((session, v[0].requested_at, v[-1].requested_at, len(v), max(zooms) if zooms else None))
    return sorted(found, key=str)


def test_visits_over_batches_and_a_restart(spark, odd_tables, tmp_path):
    log = spark.read.parquet(table_path(odd_tables, "viewports"))
    rows = log.collect()
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    half = log.where("viewport_id % 2 = 0")
    half.repartition(2).write.parquet(f"{tables}/viewports.parquet")
    found = stream_viewport_sessions(spark, tables, out, batch_bytes=1)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_visits([r for r in rows if r.viewport_id % 2 == 0])
    log.where("viewport_id % 2 = 1").unionAll(half.limit(50)).repartition(2).write.mode("append").parquet(f"{tables}/viewports.parquet")
    for _ in range(2):  # the second run finds nothing new
        found = stream_viewport_sessions(spark, tables, out, batch_bytes=1)
        assert sorted((tuple(r) for r in found.collect()), key=str) == plain_visits(rows)
