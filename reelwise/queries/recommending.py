"""Top-N recommendation and similarity queries for movies and users."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans import loading, recommending
from reelwise.queries.workspace import Workspace
from reelwise.sources.snapshot import Snapshot
from reelwise.sources.tables import MOVIES, RATINGS


def recommend_one_user(
    spark: SparkSession, data_dir: str, user_id: int = 3
) -> DataFrame:
    """Return the saved model's top 10 movies for one user, or no rows if the user has no ratings."""
    snapshot = Snapshot(spark, data_dir)
    return recommending.top_movies_for_user(snapshot.model, snapshot.ratings, user_id)


def top_movies_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies for every user in the saved model, including movies already rated."""
    return recommending.top_movies(Snapshot(spark, data_dir).model)


def top_users_all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by predicted score for every movie in the saved model."""
    return recommending.top_users(Snapshot(spark, data_dir).model)


def top_movies_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies for each requested user present in the model."""
    snapshot = Snapshot(spark, data_dir)
    return recommending.top_movies(snapshot.model, users=snapshot.requests)


def top_users_for_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users for each requested movie present in the model."""
    snapshot = Snapshot(spark, data_dir)
    return recommending.top_users(snapshot.model, movies=snapshot.requests)


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's top 10 unrated catalogue movies, with titles."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    recommending.publish_lists(
        snapshot.model, snapshot.ratings, snapshot.movies, workspace.tables
    )
    return workspace.read(recommending.RECOMMENDATIONS)


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies for every requested user, falling back to the most liked movies for cold-start users."""
    snapshot = Snapshot(spark, data_dir)
    return recommending.top_movies_or_popular(
        snapshot.model, snapshot.requests, snapshot.ratings, snapshot.movies
    )


def best_movie_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top movie in the full catalogue, with the title and external IDs needed to link to it."""
    snapshot = Snapshot(spark, data_dir)
    links = loading.get_accepted_rows(loading.parse_links(snapshot.link_lines))
    return recommending.best_linked_movie(snapshot.model, snapshot.movies, links)


def explain_best_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top unrated movie, with the most similar movie they liked as the explanation."""
    snapshot = Snapshot(spark, data_dir)
    return recommending.best_with_reason(
        snapshot.model, snapshot.ratings, snapshot.movies
    )


def best_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top movie for each user and genre."""
    snapshot = Snapshot(spark, data_dir)
    return recommending.best_per_genre(snapshot.model, snapshot.movies)


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies, pruning candidates that cannot rank high enough before scoring."""
    return recommending.near_top_movies(Snapshot(spark, data_dir).model)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations and ratings per movie to measure catalogue coverage."""
    snapshot = Snapshot(spark, data_dir)
    return recommending.exposure(snapshot.model, snapshot.ratings)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbours in the saved model."""
    return recommending.nearest_movies(Snapshot(spark, data_dir).model)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours per user, avoiding an all-pairs comparison."""
    return recommending.near_users(Snapshot(spark, data_dir).model)


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 most similar movies by overlap in the users who liked them."""
    return recommending.liked_together(Snapshot(spark, data_dir).ratings)


def recommend_from_co_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated movies by co-occurrence with their liked movies, without a model."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    recommending.publish_co_like_lists(
        snapshot.outside(RATINGS), snapshot.outside(MOVIES), workspace.tables
    )
    return workspace.read(recommending.CO_LIKE_RECOMMENDATIONS)
