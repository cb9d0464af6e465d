"""Ranked lists. Every list counts its ``rank`` from 1, best first, and gives ties to the lower id."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_liked
from reelwise.functions.vectors import dot
from reelwise.model.factors import FactorModel
from reelwise.operators.cooccurrence import count_cooccurrences
from reelwise.operators.keyed import top_per_group
from reelwise.operators.neighbours import (
    DEFAULT_N_CURVES,
    approximate_neighbours,
    unit_vectors,
)
from reelwise.operators.ranking import Ranker
from reelwise.operators.salting import hot_keys, salted_join
from reelwise.operators.sizing import repartition_if_small
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import Namespace, TableSpec

LIST_LENGTH = 10
SIMILARITY_DECIMALS = 9

# The rows that one task sums into scores, and the most pairs of a movie and its neighbour that are broadcast.
REACHED_PER_TASK = 500_000
MAX_BROADCAST_NEIGHBOURS = 500_000

RECOMMENDATIONS = TableSpec(
    "recommendations",
    "user_id bigint, rank int, movie_id bigint, title string, score float",
    ("user_id", "rank"),
)
CO_LIKE_RECOMMENDATIONS = TableSpec(
    "co_like_recommendations",
    "user_id bigint, rank int, movie_id bigint, title string, score double, n_liked bigint",
    key=("user_id", "rank"),
)

_RECOMMENDATION_COLUMNS = (
    "id as user_id",
    "rank",
    "match_id as movie_id",
    "float(score) as score",
)


def _as_bans(seen: DataFrame | None) -> DataFrame | None:
    return (
        None
        if seen is None
        else seen.selectExpr("user_id as id", "movie_id as match_id")
    )


def movie_lists(
    ranker: Ranker, user_vectors: DataFrame, k: int, seen: DataFrame | None = None
) -> DataFrame:
    """A ranker's best movies outside the ``seen`` pairs, as ``user_id``, ``rank``, ``movie_id`` and ``score``."""
    matches = ranker.best_items(user_vectors, k, _as_bans(seen))
    return matches.selectExpr(*_RECOMMENDATION_COLUMNS)


def nest_recommendations(lists: DataFrame, owner: str) -> DataFrame:
    """One row per ``owner``, with its list of at most k entries as the array ``recommendations``, best first."""
    fields = [name for name in lists.columns if name not in (owner, "rank")]
    entries = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*fields).alias("entry")))
    )
    return lists.groupBy(owner).agg(entries["entry"].alias("recommendations"))


def top_movies(
    model: FactorModel,
    k: int = LIST_LENGTH,
    users: DataFrame | None = None,
    movies: DataFrame | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """The highest-scoring movies for every user of the model.

    ``users`` narrows who gets a list, ``movies`` what may be on it, and ``seen`` names pairs to leave out.
    """
    ranker = Ranker(
        model.movies if movies is None else model.movies_among(movies), model.rank
    )
    return movie_lists(
        ranker, model.users if users is None else model.users_among(users), k, seen
    )


def top_movies_by_method(
    models: Mapping[str, FactorModel],
    users: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Each model's lists under its name as ``method``, for those ``users`` whom all the models know.

    A user's vectors are joined end to end, and each model's movies are padded with zeros and put on a shelf of their
    own. One pass thus makes all the lists, and ``seen`` is grouped once.
    """
    rank, start, shelves = sum(model.rank for model in models.values()), 0, []
    vectors = repartition_if_small(
        users.select(F.col("user_id").alias("id")), "id"
    ).distinct()
    for method, model in models.items():
        before, after = (
            F.array_repeat(F.lit(0.0), n_zeros)
            for n_zeros in (start, rank - start - model.rank)
        )
        padded = F.concat(before, "features", after).alias("features")
        shelves.append(model.movies.select("id", padded, F.lit(method).alias("shelf")))
        vectors = vectors.join(
            model.users.select("id", F.col("features").alias(f"from_{start}")), "id"
        )
        start += model.rank
    joined = vectors.select("id", F.concat(*vectors.columns[1:]).alias("features"))
    matches = Ranker(reduce(DataFrame.unionByName, shelves), rank).best_items(
        joined, k, _as_bans(seen)
    )
    return matches.selectExpr("shelf as method", *_RECOMMENDATION_COLUMNS)


def top_users(
    model: FactorModel, k: int = LIST_LENGTH, movies: DataFrame | None = None
) -> DataFrame:
    """The highest-scoring users for every movie of the model, or only for those in ``movies``."""
    ranker = Ranker(
        model.movies if movies is None else model.movies_among(movies), model.rank
    )
    matches = ranker.best_users(model.users, k)
    return matches.selectExpr(
        "id as movie_id", "rank", "match_id as user_id", "float(score) as score"
    )


def top_movies_for_user(
    model: FactorModel, ratings: DataFrame, user_id: int, k: int = LIST_LENGTH
) -> DataFrame:
    """One user's list; empty unless they have a rating and a vector. The id reaches both scans as a filter."""
    rater = (
        ratings.filter(F.col("user_id") == user_id)
        .selectExpr("user_id as id")
        .distinct()
    )
    vector = model.users.filter(F.col("id") == user_id).join(F.broadcast(rater), "id")
    return movie_lists(Ranker(model.movies, model.rank), vector, k)


def publish_lists(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    tables: Namespace,
    k: int = LIST_LENGTH,
) -> None:
    """Replace the recommendations table by each user's best catalogued movies that they have not rated."""
    lists = top_movies(model, k, movies=movies, seen=ratings)
    tables.table(RECOMMENDATIONS).replace(lists.join(movies, "movie_id"))


def top_movies_or_popular(
    model: FactorModel,
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """A list of catalogued movies for each of ``users``: the model's if it knows them, else the most liked."""
    personal = top_movies(model, k, users, movies)
    personal = personal.selectExpr(
        "user_id", "rank", "movie_id", "'model' as source", "score"
    )

    likes = (
        ratings.filter(is_liked())
        .groupBy("movie_id")
        .count()
        .join(movies, "movie_id", "left_semi")
    )
    most_liked = F.lit(
        [row.movie_id for row in likes.orderBy(F.desc("count"), "movie_id").take(k)]
    )
    known = model.users.selectExpr("id as user_id")
    strangers = (
        users.select("user_id").dropna().distinct().join(known, "user_id", "left_anti")
    )
    popular = strangers.select(
        "user_id",
        F.posexplode(most_liked.cast("array<bigint>")).alias("place", "movie_id"),
    )
    popular = popular.selectExpr(
        "user_id", "place + 1 as rank", "movie_id", "'popular' as source"
    )

    return personal.unionByName(popular, allowMissingColumns=True)


def best_linked_movie(
    model: FactorModel, movies: DataFrame, links: DataFrame
) -> DataFrame:
    """Each user's single best catalogued movie, with its title and, if it has any, its outside ids."""
    linked = (
        top_movies(model, 1, movies=movies)
        .join(movies, "movie_id")
        .join(links, "movie_id", "left")
    )
    return linked.select("user_id", "movie_id", "title", "score", "imdb_id", "tmdb_id")


def best_with_reason(
    model: FactorModel, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Each user's best unrated catalogued movie, and for "because you liked" the liked movie most similar to it.

    Similarity is the cosine of the two vectors. Users who like no catalogued movie of the model get no reason.
    """
    units = unit_vectors(model.movies_among(movies), model.rank)
    liked_units = units.toDF("liked_movie_id", "liked")
    likes = ratings.filter(is_liked()).selectExpr(
        "user_id", "movie_id as liked_movie_id"
    )
    reasons = (
        top_movies(model, 1, movies=movies, seen=ratings)
        .join(likes.join(liked_units, "liked_movie_id", "left_semi"), "user_id", "left")
        .join(liked_units, "liked_movie_id", "left")
        .join(units.toDF("movie_id", "best"), "movie_id", "left")
        .select(
            "user_id",
            "movie_id",
            "score",
            "liked_movie_id",
            dot("best", "liked", model.rank).alias("similarity"),
        )
    )
    order = [F.round("similarity", SIMILARITY_DECIMALS).desc(), "liked_movie_id"]
    titles = movies.select("movie_id", "title")
    return (
        top_per_group(reasons, ["user_id"], order, 1)
        .join(titles, "movie_id")
        .join(titles.toDF("liked_movie_id", "liked_title"), "liked_movie_id", "left")
        .select(
            "user_id",
            "movie_id",
            "title",
            "score",
            "liked_movie_id",
            "liked_title",
            "similarity",
        )
    )


def best_per_genre(model: FactorModel, movies: DataFrame) -> DataFrame:
    """Each user's best movie in every genre. One movie can win several."""
    shelves = movies.select(
        F.col("movie_id").alias("id"), F.explode("genres").alias("shelf")
    )
    matches = Ranker(model.movies.join(shelves, "id"), model.rank).best_items(
        model.users, 1
    )
    return matches.selectExpr(
        "id as user_id",
        "shelf as genre",
        "match_id as movie_id",
        "float(score) as score",
    )


def near_top_movies(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """The best lists for all users, from scoring for each only the movies that a bound cannot rule out."""
    return movie_lists(Ranker(model.movies, model.rank, prune=True), model.users, k)


def exposure(model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Per movie of the model: how many lists hold it and lead with it, next to how often it is rated."""
    entries = top_movies(model, k).groupBy("movie_id")
    listed = entries.agg(
        F.count("*").alias("n_lists"),
        F.count_if(F.col("rank") == 1).alias("n_first"),
        F.avg("rank").alias("avg_rank"),
    )
    rated = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    report = (
        model.movies.selectExpr("id as movie_id")
        .join(listed, "movie_id", "left")
        .join(rated, "movie_id", "left")
    )
    return report.fillna(0, ["n_lists", "n_first", "n_ratings"])


def nearest_movies(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Each movie's most similar other movies by the cosine of their vectors, compared to nine decimals."""
    units = unit_vectors(model.movies, model.rank)
    itself = model.movies.selectExpr("id", "id as match_id")
    matches = Ranker(units, model.rank, SIMILARITY_DECIMALS).best_items(
        units, k, exclude=itself
    )
    return matches.selectExpr(
        "id as movie_id", "rank", "match_id as similar_movie_id", "score as similarity"
    )


def near_users(
    model: FactorModel, k: int = 5, curves: int = DEFAULT_N_CURVES
) -> DataFrame:
    """Taste neighbours for every user. Similarities are exact; that no closer user exists is only likely."""
    matches = approximate_neighbours(model.users, model.rank, k, curves)
    return matches.selectExpr(
        "id as user_id", "rank", "match_id as similar_user_id", "score as similarity"
    )


def liked_together(
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    min_shared: int = 2,
    movies: DataFrame | None = None,
) -> DataFrame:
    """For each movie, those whose fans overlap most with its own by the Jaccard index. Needs no model.

    ``movies`` narrows what may be a neighbour.
    """
    shared = count_cooccurrences(
        ratings.filter(is_liked()).select("user_id", "movie_id"), min_shared
    )
    if movies is not None:
        shared = shared.join(
            movies.selectExpr("movie_id as other_movie_id"),
            "other_movie_id",
            "left_semi",
        )
    measured = shared.withColumn(
        "jaccard", F.expr("n_both / (n_users + n_other_users - n_both)")
    )
    best = top_per_group(
        measured, ["movie_id"], [F.desc("jaccard"), "other_movie_id"], k
    )
    return best.select("movie_id", "rank", "other_movie_id", "n_both", "jaccard")


def _reached_movies(
    ratings: DataFrame, neighbours: DataFrame, n_neighbours: int
) -> DataFrame:
    """The movies that ratings lead to, in partitions of bounded size that keep a user's rows for one movie together.

    A like leads to each neighbour of its movie, with their ``jaccard``. Any rating of a movie that is itself a
    neighbour leads to that movie, marked ``is_rated``.
    """
    rated = ratings.select("user_id", "movie_id", is_liked().alias("is_liked"))
    itself = neighbours.selectExpr(
        "other_movie_id as movie_id", "other_movie_id"
    ).distinct()
    links = neighbours.unionByName(itself, allowMissingColumns=True)
    hot = hot_keys(rated, "movie_id")
    n_ratings, n_likes = rated.agg(F.count("*"), F.count_if("is_liked")).first()
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        cores, math.ceil((n_ratings + n_likes * n_neighbours) / REACHED_PER_TASK)
    )

    def follow(rows: DataFrame, table: DataFrame) -> DataFrame:
        joined = salted_join(rows, table, "movie_id", "inner", hot, "user_id")
        marked = joined.withColumn(
            "is_rated", F.col("movie_id") == F.col("other_movie_id")
        )
        reached = marked.filter("if(is_rated, user_id is not null, is_liked)")
        return reached.selectExpr(
            "user_id", "other_movie_id as movie_id", "jaccard", "is_rated"
        )

    if neighbours.count() <= MAX_BROADCAST_NEIGHBOURS:
        # The ratings move before they multiply. A user follows each link once at most, so theirs fit one task.
        linked = rated.join(F.broadcast(links), "movie_id", "left_semi")
        return follow(linked.repartition(n_tasks, "user_id"), F.broadcast(links))
    # Ranges share out a user who likes much of a large catalogue, and keep the others whole.
    return follow(rated, links).repartitionByRange(n_tasks, "user_id", "movie_id")


def publish_co_like_lists(
    ratings: DataFrame,
    movies: DataFrame,
    tables: Namespace,
    k: int = LIST_LENGTH,
    n_neighbours: int = 10,
) -> None:
    """Replace a table of personal lists that need no model: the unrated neighbours of the movies that a user likes.

    A movie's score is the sum of its similarities to the liked movies that have it among their ``n_neighbours``.
    """
    with ScratchFolder(ratings.sparkSession, "neighbours") as scratch:
        neighbours = scratch.keep(liked_together(ratings, n_neighbours, movies=movies))
        candidates = _reached_movies(ratings, neighbours, n_neighbours).groupBy(
            "user_id", "movie_id"
        )
        scored = candidates.agg(
            F.sum("jaccard").alias("score"),
            F.count("*").alias("n_liked"),
            F.bool_or("is_rated").alias("is_rated"),
        )
        order = [F.round("score", SIMILARITY_DECIMALS).desc(), "movie_id"]
        best = top_per_group(scored.filter("not is_rated"), ["user_id"], order, k)
        tables.table(CO_LIKE_RECOMMENDATIONS).replace(best.join(movies, "movie_id"))
