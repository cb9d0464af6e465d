"""Retrained models are promoted only if they improve, and existing vectors and recommendations are never dropped."""

import numpy as np
import pytest

from reelwise.model.factors import VECTOR_SCHEMA, FactorModel
from reelwise.model.settings import AlsSettings
from reelwise.plans import nightly
from reelwise.sources.models import ModelStore
from reelwise.sources.snapshot import Snapshot
from reelwise.sources.tables import MOVIES, RATINGS
from reelwise.sources.topics import FileTopic
from reelwise.streaming.learning import retrain_on_new_ratings
from reelwise.streaming.runner import StreamRunConfig
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.laws import as_vectors


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "model"))


def test_refresh_preserves_all_ids_and_is_idempotent(spark, snapshots, tables, store):
    snapshot = Snapshot(spark, snapshots["odd"])
    tables.table(RATINGS).create(snapshot.ratings)
    tables.table(MOVIES).create(snapshot.movies)
    store.save(snapshot.model)
    settings = AlsSettings(iterations=1, regularisation=0.1)
    assert nightly.refresh(snapshot.rating_records, tables, store, settings).promoted
    recommendations_df = tables.open("recommendations").read()
    assert nightly.refresh(snapshot.rating_records, tables, store, settings) == (
        None,
        None,
        False,
        2,
    )
    assert_tables_equal(tables.open("recommendations").read(), recommendations_df)

    user_factors, movie_factors = (
        as_vectors(df.toPandas()) for df in (store.load().users, store.load().movies)
    )
    assert {row.id for row in snapshot.model.users.collect()} <= set(user_factors.index)
    assert {row.id for row in snapshot.model.movies.collect()} <= set(
        movie_factors.index
    )
    rated_pairs = set(collect_sorted_rows(tables.open("ratings").read(), *RATINGS.key))
    catalogue = collect_sorted_rows(snapshot.movies, "movie_id")
    personalised_pdf = (
        recommendations_df.where("source = 'model'").orderBy("rank").toPandas()
    )
    for user_id, vector in user_factors.iterrows():
        candidate_ids = [
            movie_id
            for (movie_id,) in catalogue
            if movie_id in movie_factors.index
            and (user_id, movie_id) not in rated_pairs
        ]
        top_scores = (
            (movie_factors.loc[candidate_ids] @ vector)
            .astype(np.float32)
            .sort_values(ascending=False, kind="stable")[:10]
        )
        actual_pdf = personalised_pdf[personalised_pdf.user_id == user_id]
        assert (actual_pdf.movie_id.tolist(), actual_pdf.score.tolist()) == (
            top_scores.index.tolist(),
            pytest.approx(top_scores.tolist()),
        )


def test_streaming_retrain_rejects_worse_model_but_folds_in_new_users(
    spark, table, tables, store, tmp_path
):
    exact_movie_factors = [(movie_id, [float(movie_id)]) for movie_id in (1, 2, 3)]
    user_factors_df = table(VECTOR_SCHEMA, [(user_id, [1.0]) for user_id in range(30)])
    store.save(
        FactorModel(user_factors_df, table(VECTOR_SCHEMA, exact_movie_factors), rank=1)
    )
    activity_topic = FileTopic(spark, f"{tmp_path}/activity")
    run_config = StreamRunConfig(f"{tmp_path}/state", until_caught_up=True)
    event_expr = "named_struct('user_id', id div 3, 'movie_id', id % 3 + 1, 'value', id % 3 + 1, 'event_type', 'rate', "
    event_expr += "'timestamp', '2024-07-01 00:00:00')"
    for start, stop, n_new in [(0, 90, 0), (90, 93, 3)]:
        activity_topic.publish(
            spark.range(start, stop).selectExpr(
                "'' as msg_key", f"to_json({event_expr}) as msg_value"
            )
        )
        retrain_on_new_ratings(
            activity_topic,
            store,
            tables,
            run_config,
            AlsSettings(1, 1, 5.0),
            retrain_share=0.5,
        ).wait()
        assert collect_sorted_rows(store.load().movies) == exact_movie_factors
        assert (store.load().users.count(), store.load().training["n_new"]) == (
            stop // 3,
            n_new,
        )
