"""Streaming dashboard tables. Each micro-batch upserts only changed rows, and late events are still counted."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.messages import (
    event_time_prefilter,
    rating_events,
    timed_events,
)
from reelwise.functions.times import DAY, MINUTE, utc_day
from reelwise.model.factors import FactorModel
from reelwise.operators.keyed import deduplicate_by_key, top_per_group
from reelwise.operators.sessions import as_visits, changed_sessions, merge_visits
from reelwise.plans.rating_reports import count_and_mean_aggs, explode_by_genre
from reelwise.sources.tables import RATINGS, Namespace, TableSpec
from reelwise.sources.topics import Topic
from reelwise.streaming.ingest import keep_current_ratings, stored_and_live_ratings
from reelwise.streaming.memory import (
    Rows,
    assign_state_cell,
    for_each_state_update,
    merge_into_state,
)
from reelwise.streaming.runner import (
    StreamJob,
    StreamRunConfig,
    for_each_batch,
    for_each_update,
)
from reelwise.streaming.sinks import (
    add_to_totals,
    message_quarantine_spec,
    reset_at_first_start,
    select_with_reject_reason,
)

GENRE_WINDOWS = TableSpec(
    "genre_windows",
    "genre string, window_start timestamp, n_ratings bigint, avg_rating double",
    key=("genre", "window_start"),
)
TRENDING = TableSpec(
    "trending_movies",
    "window_start timestamp, rank int, movie_id bigint, n_ratings bigint, avg_rating double",
    key=("window_start", "rank"),
)
LATE_RATINGS = message_quarantine_spec("late_ratings")
DAILY_ERROR = TableSpec(
    "daily_model_error",
    "event_day date, n_events bigint, n_scored bigint, rmse double, mae double, "
    "squared_error double, absolute_error double",
    key=("event_day",),
)
MOVIE_RATINGS = TableSpec(
    "movie_ratings",
    "movie_id bigint, n_ratings bigint, avg_rating double, stars double",
    key=("movie_id",),
)
SESSIONS = TableSpec(
    "sessions",
    "user_id bigint, session_start timestamp, session_end timestamp, n_events bigint, n_movies bigint",
    key=("user_id", "session_start"),
)


def _with_optional_watermark(events: DataFrame, forget_after: str | None) -> DataFrame:
    return events.withWatermark("event_time", forget_after) if forget_after else events


def track_genre_windows(
    activity: Topic,
    movies: DataFrame,
    tables: Namespace,
    run: StreamRunConfig,
    window: str = "1 hour",
    slide: str | None = None,
    forget_after: str | None = None,
) -> StreamJob:
    """Maintain the count and mean of streaming ratings per genre and event-time window.

    The state is one row per genre and window. ``forget_after`` sets a watermark that evicts old windows,
    at the cost of dropping events that arrive behind it.
    """
    ratings = _with_optional_watermark(
        rating_events(activity.subscribe(run.batch_limit)), forget_after
    )
    window_stats = (
        explode_by_genre(ratings, movies)
        .groupBy("genre", F.window("event_time", window, slide))
        .agg(*count_and_mean_aggs())
    )

    def upsert_windows(updates: DataFrame, _token: str) -> None:
        tables.table(GENRE_WINDOWS).upsert(
            updates.withColumn("window_start", F.col("window.start")), is_unique=True
        )

    return for_each_update(window_stats, upsert_windows, run, pinned=[movies])


def track_trending(
    activity: Topic,
    tables: Namespace,
    run: StreamRunConfig,
    window: str = "24 hours",
    slide: str = "6 hours",
    max_delay_s: int = DAY,
    k: int = 10,
    forget_after: str | None = None,
) -> StreamJob:
    """Maintain the top ``k`` movies by rating count per sliding window, and quarantine late ratings.

    Lateness is measured per message rather than by a watermark, so it is independent of batching. The state is
    one row per window and movie; ``forget_after`` sets the watermark delay for evicting old windows.
    A second, stateless query writes the late ratings and decodes only messages that pass a lateness prefilter.
    """
    trending_table = tables.table(TRENDING)

    def update_rankings(updates: DataFrame, _token: str) -> None:
        # Counts only increase, so a movie can enter the top k only in a batch that changes its count.
        current_top_k = trending_table.lookup(updates.select("window_start")).select(
            updates.columns
        )
        candidates = deduplicate_by_key(
            current_top_k.unionByName(updates),
            ["window_start", "movie_id"],
            ["n_ratings"],
        )
        trending_table.upsert(
            top_per_group(
                candidates, ["window_start"], [F.desc("n_ratings"), "movie_id"], k
            ),
            is_unique=True,
        )

    def quarantine_late_ratings(batch: DataFrame, _token: str) -> None:
        tables.table(LATE_RATINGS).upsert(batch)

    def is_late(event_time: Column | str) -> Column:
        return (
            F.unix_micros("arrived_at") - F.unix_micros(event_time)
            > max_delay_s * 1_000_000
        )

    messages = activity.subscribe(run.batch_limit)
    on_time_ratings = _with_optional_watermark(
        rating_events(messages).filter(~is_late("event_time")), forget_after
    )
    counts = on_time_ratings.groupBy(
        F.window("event_time", window, slide), "movie_id"
    ).agg(*count_and_mean_aggs())
    counts = counts.selectExpr(
        "window.start as window_start", "movie_id", "n_ratings", "avg_rating"
    )
    late_candidates = rating_events(messages.filter(event_time_prefilter(is_late)))
    late_ratings = select_with_reject_reason(
        late_candidates.filter(is_late("event_time")), F.lit("late")
    )
    job = for_each_update(counts, update_rankings, run.part("charts"))
    return job.alongside(
        lambda: for_each_batch(late_ratings, quarantine_late_ratings, run.part("late"))
    )


def track_model_error(
    activity: Topic, model: FactorModel, tables: Namespace, run: StreamRunConfig
) -> StreamJob:
    """Maintain the model's scoring coverage, RMSE and MAE on streaming ratings per event-time day."""
    daily_error_table, model = tables.table(DAILY_ERROR), model.arranged()
    derived_metrics = {
        "rmse": F.sqrt(F.try_divide("squared_error", "n_scored")),
        "mae": F.try_divide("absolute_error", "n_scored"),
    }

    def update_metrics(batch: DataFrame, token: str) -> None:
        errors = (
            model.for_batch(batch)
            .score(batch)
            .selectExpr(
                "event_day",
                "1 as n_scored",
                "pow(score - rating, 2) as squared_error",
                "abs(score - rating) as absolute_error",
            )
        )
        events = batch.selectExpr("event_day", "1 as n_events", "0 as n_scored")
        add_to_totals(
            daily_error_table,
            events.unionByName(errors, allowMissingColumns=True),
            derived_metrics,
            token,
        )

    reset_at_first_start(daily_error_table, run)
    ratings = rating_events(activity.subscribe(run.batch_limit))
    ratings_with_day = ratings.select(
        "user_id", "movie_id", "rating", utc_day(F.col("event_time")).alias("event_day")
    )
    return for_each_batch(
        ratings_with_day, update_metrics, run, pinned=[model.users, model.movies]
    )


def track_movie_ratings(
    activity: Topic, ratings: DataFrame, tables: Namespace, run: StreamRunConfig
) -> StreamJob:
    """Maintain the count and mean of current ratings per movie, bootstrapped from ``ratings`` on the first run.

    Each micro-batch retracts the old rating of every affected user-movie pair from the totals and adds the new one,
    so a popular movie's aggregates are never fully recomputed.
    """
    totals_table = tables.table(MOVIE_RATINGS)

    def get_affected_ratings(
        old_state: Rows, new_state: Rows, incoming: Rows
    ) -> tuple[Rows, Rows]:
        """Return the state cell's old and new ratings for the movies in ``incoming``. Unchanged ratings cancel out."""
        return tuple(
            rows[np.isin(rows["movie_id"], incoming["movie_id"])]
            for rows in (old_state, new_state)
        )

    def update_totals(changes: DataFrame, token: str) -> None:
        deltas = changes.selectExpr(
            "movie_id", "sign as n_ratings", "sign * double(rating) as stars"
        )
        add_to_totals(
            totals_table,
            deltas,
            {"avg_rating": F.col("stars") / F.col("n_ratings")},
            token,
        )

    reset_at_first_start(totals_table, run)
    stream, state_key = stored_and_live_ratings(
        activity, ratings, run, cell_by=RATINGS.key
    )
    changes = merge_into_state(
        stream, state_key, keep_current_ratings, get_affected_ratings
    )
    return for_each_state_update(
        changes.select("movie_id", "rating", "sign"), update_totals, run
    )


def track_sessions(
    activity: Topic, tables: Namespace, run: StreamRunConfig, gap_s: int = 30 * MINUTE
) -> StreamJob:
    """Maintain each user's sessions, including open ones. Inactivity of more than ``gap_s`` seconds ends a session.

    A late event can merge two sessions of any age. Each micro-batch reads state only for its own users and writes
    only the sessions that changed.
    """

    def upsert_sessions(changes: DataFrame, _token: str) -> None:
        timestamp_cols = {
            "session_start": F.timestamp_micros("first_us"),
            "session_end": F.timestamp_micros("last_us"),
        }
        deletes, upserts = (
            changes.withColumns(timestamp_cols).filter(F.col("sign") == sign)
            for sign in (-1, 1)
        )
        tables.table(SESSIONS).upsert(upserts, remove=deletes)

    visits = as_visits(timed_events(activity.subscribe(run.batch_limit)))
    merge_fn = partial(merge_visits, gap_s=gap_s)
    state_key = assign_state_cell(tables.spark, run, ["user_id"])
    changes = merge_into_state(
        visits,
        state_key,
        merge_fn,
        lambda old_state, new_state, _: changed_sessions(old_state, new_state),
    )
    return for_each_state_update(changes, upsert_sessions, run)
