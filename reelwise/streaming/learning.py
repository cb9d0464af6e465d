"""Streaming model updates from live ratings, by immediate fold-in or periodic retraining."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from reelwise.functions.messages import activity_events
from reelwise.model.factors import FactorModel
from reelwise.model.settings import UPDATE_SETTINGS, AlsSettings
from reelwise.operators.least_squares import fit_vectors
from reelwise.plans.promotion import train_and_evaluate_challenger
from reelwise.plans.training import fold_in
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import MAX_BROADCAST_KEYS, RATINGS, Namespace, TableSpec
from reelwise.sources.topics import Topic
from reelwise.streaming.ingest import (
    as_ratings,
    keep_current_ratings,
    stored_and_live_ratings,
)
from reelwise.streaming.memory import (
    Rows,
    for_each_state_update,
    greatest_per_key,
    merge_into_state,
)
from reelwise.streaming.predicting import score_with_latest_model
from reelwise.streaming.runner import StreamJob, StreamRunConfig, for_each_batch

LIVE_VECTORS = TableSpec(
    "live_vectors",
    "user_id bigint, n_ratings bigint, features array<double>",
    ("user_id",),
)


def track_user_vectors(
    activity: Topic,
    model: FactorModel,
    ratings: DataFrame,
    tables: Namespace,
    run: StreamRunConfig,
    regularisation: float = 0.1,
) -> StreamJob:
    """Refit a user's vector from their stored and live ratings whenever they rate, keeping the movie vectors fixed.

    A new user gets a vector one batch after their first rating, without waiting for retraining. The state holds
    the current rating per user-movie pair and is seeded from ``ratings`` on the job's first start.
    """
    penalty = AlsSettings(model.rank, regularisation=regularisation).penalty()

    def emit_active_user_rows(
        old_state: Rows, new_state: Rows, incoming: Rows
    ) -> tuple[Rows, Rows]:
        return (
            old_state[:0],
            new_state[
                np.isin(new_state["user_id"], incoming["user_id"][incoming["is_live"]])
            ],
        )

    def refit_vectors(user_ratings: DataFrame, _token: str) -> None:
        user_vectors = fit_vectors(user_ratings, "user_id", model.movies, penalty)
        tables.table(LIVE_VECTORS).upsert(
            user_vectors.withColumnRenamed("id", "user_id"), is_unique=True
        )

    stream, cell = stored_and_live_ratings(activity, ratings, run, cell_by=["user_id"])
    # A live rating marks its user as active even if a stored rating in the same batch supersedes it.
    combiner = greatest_per_key([*RATINGS.key, "is_live"], ["rated_us", "rating"])
    updates = merge_into_state(
        stream, cell, keep_current_ratings, emit_active_user_rows, combiner
    ).select(*RATINGS.key, "rating")
    return for_each_state_update(updates, refit_vectors, run, pinned=[model.movies])


def retrain_on_new_ratings(
    activity: Topic,
    store: ModelStore,
    tables: Namespace,
    run: StreamRunConfig,
    settings: AlsSettings = UPDATE_SETTINGS,
    retrain_share: float = 0.01,
) -> StreamJob:
    """Upsert each batch of ratings and save a new model version that performs no worse than the previous one.

    A challenger is trained once new ratings reach ``retrain_share`` of the table, and is promoted only if it beats
    the current model on holdout ratings that neither has seen. Between retrainings, new users are only folded in.
    """
    ratings_table = tables.table(RATINGS)

    def update_model(batch: DataFrame, token: str) -> None:
        champion = store.load()
        if champion.training.get("batch") == token:
            return
        ratings_table.upsert(batch, is_live=True, token=token)
        n_new = champion.training.get("n_new", 0) + batch.count()
        n_known = champion.training.get("n_known", 0)
        with ScratchFolder(tables.spark, "retraining") as scratch:
            if n_new < retrain_share * n_known:
                model, _ = fold_in(
                    champion,
                    ratings_table.last_write(),
                    "user",
                    settings.regularisation,
                    scratch,
                )
            else:
                ratings_table.compact(min_changes=MAX_BROADCAST_KEYS)
                stored_ratings = ratings_table.read()
                changed_ratings = stored_ratings.join(
                    batch, [*RATINGS.key, "rated_at"], "left_semi"
                )
                evaluation = train_and_evaluate_challenger(
                    champion, stored_ratings, changed_ratings, settings, scratch
                )
                model, n_new, n_known = evaluation.model, 0, evaluation.ratings.count()
            store.save(
                model.noting(batch=token, n_new=n_new, n_known=n_known), overwrite=True
            )

    return for_each_batch(
        as_ratings(activity_events(activity.subscribe(run.batch_limit))),
        update_model,
        run,
    )


def serve_and_retrain(
    activity: Topic,
    store: ModelStore,
    tables: Namespace,
    run: StreamRunConfig,
    retrain_interval: str = "1 hour",
    settings: AlsSettings = UPDATE_SETTINGS,
    retrain_share: float = 0.01,
) -> StreamJob:
    """Run scoring and retraining as two queries linked only by the model store, so training never blocks scoring."""
    training_run = replace(
        run.part("training"), trigger_interval=retrain_interval, batch_limit=None
    )
    serving_job = score_with_latest_model(activity, store, tables, run.part("serving"))
    return serving_job.alongside(
        lambda: retrain_on_new_ratings(
            activity, store, tables, training_run, settings, retrain_share
        )
    )
