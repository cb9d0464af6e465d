"""Streaming jobs that score live activity with a model."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.messages import (
    activity_events,
    decode_activity,
    decode_error_reason,
)
from reelwise.model.factors import FactorModel
from reelwise.operators.ranking import Ranker
from reelwise.plans.recommending import LIST_LENGTH, movie_lists
from reelwise.plans.scoring import publish_predictions, score_events
from reelwise.session import cached
from reelwise.sources.models import ModelStore
from reelwise.sources.tables import MOVIES, Namespace, TableSpec
from reelwise.sources.topics import Topic
from reelwise.streaming.memory import with_seed_rows
from reelwise.streaming.runner import (
    StreamJob,
    StreamRunConfig,
    for_each_batch,
    for_each_update,
)
from reelwise.streaming.sinks import (
    message_quarantine_spec,
    select_with_reject_reason,
    quarantine_rejects,
)

UNREADABLE_ACTIVITY = message_quarantine_spec("unreadable_activity")
SCORED_EVENTS = TableSpec(
    "scored_events",
    "msg_offset bigint, user_id bigint, movie_id bigint, prediction float, title string, genres array<string>, "
    "status string, model_version int, catalogue_version int",
    key=("msg_offset",),
)
LIVE_RECOMMENDATIONS = TableSpec(
    "live_lists",
    "user_id bigint, rank int, movie_id bigint, score float",
    ("user_id", "rank"),
)


def _requests(activity: Topic, run: StreamRunConfig) -> DataFrame:
    decoded = decode_activity(activity.subscribe(run.batch_limit))
    return select_with_reject_reason(
        decoded, decode_error_reason(), "parsed", "user_id", "movie_id"
    )


def predict(
    activity: Topic,
    model: FactorModel,
    movies: DataFrame,
    predictions: Topic,
    tables: Namespace,
    run: StreamRunConfig,
) -> StreamJob:
    """Publish a prediction with the movie title for every scorable event, and quarantine malformed messages.

    Scoring uses only the user and movie IDs, so tags are scored like ratings and duplicates are scored again.
    The model and the catalogue stay fixed for the whole run.
    """
    model = model.arranged()

    def score_batch(batch: DataFrame, token: str) -> None:
        valid_events = quarantine_rejects(batch, tables.table(UNREADABLE_ACTIVITY))
        publish_predictions(
            valid_events, model.for_batch(valid_events), movies, predictions, token
        )

    return for_each_batch(
        _requests(activity, run),
        score_batch,
        run,
        pinned=[model.users, model.movies, movies],
    )


class _ModelCache(ExitStack):
    """Caches one model: the version current at construction on the first ``get``, and the latest version after that."""

    def __init__(self, store: ModelStore):
        super().__init__()
        self._store = store
        self._first_version = store.version()
        self.version: int | None = None

    def get(self) -> FactorModel:
        version = self._first_version if self.version is None else self._store.version()
        if version != self.version:
            self.close()
            self._model, self.version = self._store.load(version).arranged(), version
            self.enter_context(cached(self._model.users))
            self.enter_context(cached(self._model.movies))
        return self._model


def score_with_latest_model(
    activity: Topic, store: ModelStore, tables: Namespace, run: StreamRunConfig
) -> StreamJob:
    """Upsert one row per activity message, with its prediction or a ``status`` explaining why it has none.

    Newly saved models are picked up between batches, while the catalogue stays at its startup version.
    Each row records both versions.
    """
    catalogue = tables.open(MOVIES.name)
    catalogue_version = catalogue.log.version()
    movies = catalogue.read()
    model_cache = _ModelCache(store)
    output_table = tables.table(SCORED_EVENTS)

    def score_batch(batch: DataFrame, token: str) -> None:
        if output_table.has_applied(token):
            return
        model = model_cache.get()
        quarantine_rejects(batch, tables.table(UNREADABLE_ACTIVITY))
        scored = score_events(batch, model.for_batch(batch), movies)
        version_cols = {
            "model_version": F.lit(model_cache.version),
            "catalogue_version": F.lit(catalogue_version),
        }
        output_table.upsert(
            scored.withColumns(version_cols), token=token, is_unique=True
        )

    job = for_each_batch(_requests(activity, run), score_batch, run, pinned=[movies])
    job.resources.push(model_cache)
    return job


def refresh_lists(
    activity: Topic,
    model: FactorModel,
    ratings: DataFrame,
    tables: Namespace,
    run: StreamRunConfig,
    k: int = LIST_LENGTH,
) -> StreamJob:
    """Refresh each active user's top-k recommendations, excluding movies in their ratings or any of their events.

    The state is each user's set of seen movies known to the model, seeded from ``ratings`` on the job's first start.
    """
    model, key_cols = model.arranged(), ["user_id", "movie_id"]
    ranker = Ranker(model.movies, model.rank)
    output_table = tables.table(LIVE_RECOMMENDATIONS)

    def refresh_recommendations(batch: DataFrame, _token: str) -> None:
        active_users = batch.select("user.*")
        seen_movies = active_users.select(
            "user_id", F.explode("seen").alias("movie_id")
        )
        recommendations = movie_lists(
            ranker, model.users_among(active_users), k, seen_movies
        )
        # A list shrinks once its user has seen nearly every movie, so delete all k ranks to avoid leaving stale rows.
        delete_keys = active_users.select(
            "user_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank")
        )
        output_table.upsert(
            recommendations,
            remove=delete_keys if output_table.exists() else None,
            is_unique=True,
        )

    events = activity_events(activity.subscribe(run.batch_limit)).select(
        *key_cols, F.lit(True).alias("is_live")
    )
    stream = with_seed_rows(
        events, ratings.select(*key_cols, F.lit(False).alias("is_live")), run
    )
    joined = stream.join(
        model.movies.selectExpr("id as movie_id", "id"), "movie_id", "left"
    )
    users = joined.groupBy("user_id").agg(
        F.collect_set("id").alias("seen"), F.bool_or("is_live").alias("is_active")
    )
    # Wrap the columns in a struct: a batch known to be partitioned by one of them misses its cache in a self-join.
    user_structs = users.filter("is_active").select(
        F.struct("user_id", "seen").alias("user")
    )
    return for_each_update(
        user_structs, refresh_recommendations, run, pinned=[model.users, model.movies]
    )
