"""Training tests: both strategies minimise the ALS objective, and held-out ratings do not leak into training."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_in_train_split
from reelwise.model.als import AlsTrainer, train
from reelwise.model.biases import fit_biases
from reelwise.model.factors import VECTOR_SCHEMA, FactorModel
from reelwise.model.segments import taste_segments
from reelwise.model.settings import AlsSettings, FitSpec
from reelwise.model.steps import JoinSteps, ScanSteps
from reelwise.plans import evaluation, experiments, training, upkeep
from reelwise.session import inline_table
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import ScratchFolder
from tests.comparing import assert_tables_equal, collect_sorted_rows

SMALL_ALS_SETTINGS = AlsSettings(rank=3, iterations=2, regularisation=0.1)


@pytest.fixture(scope="module")
def ratings(spark):
    """Sample ratings: users 0-39 rate movie 0, user 0 rates movies 0-14, and user 99 and movie 99 occur only in fold 1."""
    rng = np.random.default_rng(0)
    pairs = [
        (user, movie)
        for user in range(40)
        for movie in range(15)
        if 0 in (user, movie) or rng.random() < 0.2
    ]
    rows = [
        (user, movie, rng.integers(1, 11) / 2, (user + movie) % 3)
        for user, movie in pairs
    ]
    return inline_table(
        spark,
        [*rows, (99, 99, 4.0, 1)],
        "user_id bigint, movie_id bigint, rating float, fold int",
    )


def collect_vectors(factors_df):
    ids, features = zip(*collect_sorted_rows(factors_df, "id", "features"))
    return list(ids), np.array(features)


def assert_same_model(actual, expected):
    for side in ("users", "movies"):
        (ids, features), (expected_ids, expected_features) = (
            collect_vectors(getattr(m, side)) for m in (actual, expected)
        )
        assert ids == expected_ids
        np.testing.assert_allclose(features, expected_features, atol=1e-5)


def test_join_and_broadcast_strategies_produce_same_models(spark, ratings, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    fit_specs = [
        FitSpec(SMALL_ALS_SETTINGS),
        FitSpec(
            replace(SMALL_ALS_SETTINGS, rank=2, unobserved_weight=0.2), without_fold=1
        ),
    ]
    with ScratchFolder(spark, "test") as scratch_dir, AlsTrainer(
        ratings, fit_specs
    ) as scan_trainer, AlsTrainer(ratings, fit_specs, 0) as join_trainer:
        assert (type(scan_trainer.steps), type(join_trainer.steps)) == (
            ScanSteps,
            JoinSteps,
        )
        for scan_model, join_model in zip(
            scan_trainer.run(scratch_dir), join_trainer.run(scratch_dir), strict=True
        ):
            assert_same_model(join_model, scan_model)


def test_batched_fit_matches_standalone_fit_on_same_folds(spark, ratings):
    fit_specs = [
        FitSpec(replace(SMALL_ALS_SETTINGS, iterations=1)),
        FitSpec(SMALL_ALS_SETTINGS, without_fold=0),
        FitSpec(SMALL_ALS_SETTINGS, without_fold=1),
    ]
    with ScratchFolder(spark, "test") as scratch_dir, AlsTrainer(
        ratings.repartition(5), fit_specs
    ) as trainer:
        assert_same_model(
            trainer.run(scratch_dir)[2],
            train(ratings.where("fold != 1"), SMALL_ALS_SETTINGS, scratch_dir),
        )


def test_implicit_als_step_minimises_loss_over_all_pairs(ratings):
    settings = replace(SMALL_ALS_SETTINGS, unobserved_weight=0.3)
    interactions_df = ratings.withColumn("rating", F.lit(1.0))
    model = train(interactions_df, settings)
    with AlsTrainer(interactions_df, [FitSpec(settings)]) as trainer:
        next_movie_factors_df = trainer.steps.step(
            model.movies.withColumn("fit", F.lit(0)), trainer.fits
        ).next_movies()
        _, next_movie_factors = collect_vectors(next_movie_factors_df)
    (user_ids, user_factors), (movie_ids, movie_factors) = collect_vectors(
        model.users
    ), collect_vectors(model.movies)
    pairs = set(collect_sorted_rows(ratings, "user_id", "movie_id"))
    observed_mask = np.array(
        [[(user, movie) in pairs for movie in movie_ids] for user in user_ids]
    )
    for mask, solved_factors, fixed_factors in [
        (observed_mask, user_factors, movie_factors),
        (observed_mask.T, next_movie_factors, user_factors),
    ]:
        scores = solved_factors @ fixed_factors.T
        gradient = (
            mask * (scores - 1) + 0.3 * scores
        ) @ fixed_factors + 0.1 * mask.sum(axis=1, keepdims=True) * solved_factors
        np.testing.assert_allclose(gradient, 0, atol=1e-5)


def test_held_out_ratings_do_not_leak_into_predictions(ratings):
    modified_df = ratings.withColumn(
        "rating", F.when(is_in_train_split(), F.col("rating")).otherwise(0.5)
    )
    assert_tables_equal(
        *(
            experiments.predict_held_out(df, SMALL_ALS_SETTINGS).drop("rating")
            for df in (modified_df, ratings)
        )
    )


def test_training_job_writes_model_recommendations_and_previews(
    spark, ratings, tables, tmp_path
):
    store = ModelStore(spark, str(tmp_path / "model"))
    run = training.train_and_report(ratings, store, tables, SMALL_ALS_SETTINGS)
    assert_same_model(store.load(), run.model)
    assert store.load().training["holdout_rmse"] == run.rmse > 0
    for table_name, key_col in [("top_movies", "user_id"), ("top_users", "movie_id")]:
        preview_df = tables.open(f"{table_name}_preview").read()
        assert_tables_equal(
            preview_df, tables.open(table_name).read().where(F.col(key_col) < 3)
        )
        assert preview_df.count() == 30
    with pytest.raises(FileExistsError):
        training.train_and_report(ratings, store, tables, SMALL_ALS_SETTINGS)


def test_tuning_saves_best_model(spark, ratings, tmp_path):
    store = ModelStore(spark, str(tmp_path / "model"))
    best_result = (
        experiments.tune(ratings, store, [1, 3], [0.001, 0.5], iterations=2)
        .where("is_best")
        .first()
    )
    saved_model = store.load()
    assert (saved_model.rank, saved_model.training["regularisation"]) == (
        best_result.model_rank,
        best_result.regularisation,
    )
    assert evaluation.model_error(
        saved_model, training.split(ratings).held_out
    ).first().rmse == pytest.approx(best_result.rmse)


def test_warm_start_resumes_training_and_preserves_factors_of_absent_users(ratings):
    model = train(ratings, SMALL_ALS_SETTINGS)
    assert_same_model(
        training.retrain_with_warm_start(model, ratings, SMALL_ALS_SETTINGS),
        train(ratings, replace(SMALL_ALS_SETTINGS, iterations=4)),
    )
    retrained_model = training.retrain_with_warm_start(
        model, ratings.where("user_id != 99"), SMALL_ALS_SETTINGS
    )
    assert collect_sorted_rows(
        retrained_model.users.where("id = 99"), "features"
    ) == collect_sorted_rows(model.users.where("id = 99"), "features")


def test_fitted_pipeline_save_load_round_trip(ratings, tmp_path):
    pipeline_model = training.fit_pipeline(ratings, SMALL_ALS_SETTINGS)
    pairs_df = ratings.select("user_id", "movie_id")
    pipeline_model.save(str(tmp_path / "workflow"))
    assert_tables_equal(
        PipelineModel.load(str(tmp_path / "workflow")).transform(pairs_df),
        pipeline_model.transform(pairs_df),
    )


def test_imported_mllib_model_matches_original_predictions(spark, ratings, tmp_path):
    mllib_model = (
        ALS(rank=3, maxIter=2, userCol="user_id", itemCol="movie_id")
        .setNumBlocks(1)
        .fit(ratings)
    )
    mllib_model.save(str(tmp_path / "mllib"))
    store = ModelStore(spark, str(tmp_path / "model"))
    upkeep.import_mllib_model(str(tmp_path / "mllib"), store)
    columns = ["user_id", "movie_id", "prediction"]
    expected = collect_sorted_rows(mllib_model.transform(ratings), *columns)
    np.testing.assert_allclose(
        collect_sorted_rows(store.load().predict(ratings), *columns),
        expected,
        atol=1e-5,
    )


def test_biases_match_with_and_without_movie_broadcast(ratings):
    assert_tables_equal(
        fit_biases(ratings, iterations=3, max_broadcast_movies=0),
        fit_biases(ratings, iterations=3),
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 8])
def test_segment_count_matches_distinct_vector_count(table, n_distinct):
    user_factors_df = table(
        VECTOR_SCHEMA,
        [(user, [float(min(user, n_distinct - 1)), 1.0]) for user in range(300)],
    )
    segments_pdf = taste_segments(
        FactorModel(user_factors_df, user_factors_df, 2)
    ).toPandas()
    assert (
        len(segments_pdf),
        segments_pdf.segment.nunique(),
        segments_pdf.distance.max(),
    ) == (300, n_distinct, 0)


def test_list_churn_counts_top_k_overlap(table):
    movie_factors_df = table(
        VECTOR_SCHEMA,
        [(1, [3.0, 0.0]), (2, [2.0, 1.0]), (3, [1.0, 2.0]), (4, [0.0, 3.0])],
    )
    old_user_factors_df = table(
        VECTOR_SCHEMA, [(user, [1.0, 0.0]) for user in (1, 2, 3)]
    )
    new_user_factors_df = table(
        VECTOR_SCHEMA, [(1, [2.0, 0.0]), (2, [0.0, 1.0]), (4, [1.0, 0.0])]
    )
    churn_df = evaluation.list_churn(
        FactorModel(old_user_factors_df, movie_factors_df, 2),
        FactorModel(new_user_factors_df, movie_factors_df, 2),
        k=3,
    )
    assert collect_sorted_rows(churn_df) == [(0, 1, 0), (2, 1, 0), (3, 1, 1)]


@pytest.mark.parametrize(
    "change",
    [{"rank": 0}, {"iterations": 0}, {"regularisation": 0}, {"unobserved_weight": -1}],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError, match="must be positive"):
        AlsSettings(**change)
