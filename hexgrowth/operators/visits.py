"""Map visits: the requests of a session without a long pause, kept up to date while requests stream in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Longest pause within a visit.
PAUSE_MINUTES = 30

VISITS = "session_id string, started_at timestamp_ntz, ended_at timestamp_ntz, requests long, deepest_zoom int"

#: What is remembered of a session: for each visit its first and last microsecond, requests and deepest zoom.
STATE = "starts array<long>, ends array<long>, requests array<long>, zooms array<long>"

NO_ZOOM = -1


def joined_visits(visits: np.ndarray, pause: int) -> np.ndarray:
    """Columns ``starts, ends, requests, zooms`` with all visits joined that are at most ``pause`` apart."""
    visits = visits[:, np.argsort(visits[0], kind="stable")]
    last = np.maximum.accumulate(visits[1])
    first = np.flatnonzero(np.concatenate([[True], visits[0][1:] > last[:-1] + pause]))
    merge = (np.minimum, np.maximum, np.add, np.maximum)
    return np.stack([how.reduceat(column, first) for how, column in zip(merge, visits)])


def session_visits(requests: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """All visits of each session that the arriving requests change.

    ``requests`` is a stream with ``session_id, requested_at, zoom``.  A request is a visit of its own that is joined
    to those near it, in any order of arrival, so a session's state holds its visits, not its requests, and a busy
    session is read piece by piece.
    """
    pause = pause_minutes * 60_000_000

    def follow(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        visits = np.array(state.get, np.int64).reshape(4, -1) if state.exists else np.zeros((4, 0), np.int64)
        for piece in pieces:
            at = piece["requested_at"].astype("datetime64[us]").astype("int64").to_numpy()
            zoom = piece["zoom"].fillna(NO_ZOOM).to_numpy().astype(np.int64)
            visits = joined_visits(np.concatenate([visits, [at, at, np.ones_like(at), zoom]], axis=1), pause)
        state.update(tuple(column.tolist() for column in visits))
        starts, ends, n, zooms = visits
        times = {c: v.astype("datetime64[us]") for c, v in (("started_at", starts), ("ended_at", ends))}
        deepest = pd.array(np.where(zooms == NO_ZOOM, 0, zooms), "Int32")
        deepest[zooms == NO_ZOOM] = pd.NA
        yield pd.DataFrame({"session_id": key[0], **times, "requests": n, "deepest_zoom": deepest})

    slim = requests.select("session_id", "requested_at", "zoom")
    return slim.groupBy("session_id").applyInPandasWithState(follow, VISITS, STATE, "append", GroupStateTimeout.NoTimeout)
