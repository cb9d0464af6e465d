"""Sessionization of user events. A session ends when the gap between consecutive events exceeds a threshold.

Session state is stored as *visits*: one NumPy record per movie, with ``user_id``, ``movie_id``, ``n_events``
and the whole session's ``first_us`` and ``last_us`` in microseconds. A single event is also a visit, so merging
is commutative and associative, and a user's state is bounded by sessions times movies regardless of event count.
"""

import numpy as np
from pyspark.sql import DataFrame

_SESSION_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in ("user_id", "first_us", "last_us", "n_events", "n_movies")
    ]
)


def as_visits(events: DataFrame) -> DataFrame:
    """Convert each timestamped event to a single-event visit."""
    time_exprs = [
        f"unix_micros(event_time) as {name}" for name in ("first_us", "last_us")
    ]
    return events.selectExpr("user_id", "movie_id", "1L as n_events", *time_exprs)


def merge_visits(visits: np.ndarray, gap_s: int) -> np.ndarray:
    """Merge sessions that are at most ``gap_s`` seconds apart. The result is sorted by user and time."""
    visits = visits[np.lexsort((visits["first_us"], visits["user_id"]))]
    # With end times sorted independently, a session closes where the next start is over ``gap_s`` after an end.
    ends = visits["last_us"][np.lexsort((visits["last_us"], visits["user_id"]))]
    is_start = _changes(visits["user_id"])
    is_start[1:] |= visits["first_us"][1:] - ends[:-1] > gap_s * 1_000_000
    labels = np.cumsum(is_start) - 1
    visits["first_us"], visits["last_us"] = (
        visits["first_us"][is_start][labels],
        ends[np.roll(is_start, -1)][labels],
    )

    visits = visits[np.lexsort((visits["movie_id"], labels))]
    group_starts = np.flatnonzero(is_start | _changes(visits["movie_id"]))
    merged = visits[group_starts]
    merged["n_events"] = np.add.reduceat(visits["n_events"], group_starts)
    return merged


def changed_sessions(
    before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the removed and added sessions, given the merged visits before and after a batch."""
    old, new = _sessions(before), _sessions(after)
    return np.array(list(old - new), _SESSION_DTYPE), np.array(
        list(new - old), _SESSION_DTYPE
    )


def _sessions(visits: np.ndarray) -> set[tuple]:
    if not len(visits):
        return set()
    starts = np.flatnonzero(_changes(visits["user_id"]) | _changes(visits["first_us"]))
    counts = np.add.reduceat(visits["n_events"], starts), np.diff(
        starts, append=len(visits)
    )
    return set(
        zip(
            *(visits[name][starts] for name in ("user_id", "first_us", "last_us")),
            *counts,
            strict=True,
        )
    )


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first value and wherever a value differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
