"""Dashboard data from the stored ratings and tags. Ratings outside the valid range are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_valid_rating
from reelwise.functions.text import normal_tag
from reelwise.functions.times import DAY, calendar_period_start, period_start, utc_day
from reelwise.operators.keyed import top_per_group

ALL = "(all)"

_SKETCH_MERGE_GROUPS = 1024


def explode_by_genre(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row by its movie's genres into ``genre``. Drops movies that are uncatalogued or have no genre."""
    return df.join(
        movies.select("movie_id", F.explode("genres").alias("genre")), "movie_id"
    )


def count_and_mean_aggs() -> list[Column]:
    """Return the ``n_ratings`` and ``avg_rating`` aggregate expressions."""
    return [F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")]


def _filter_valid_dated_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid_rating() & F.col("rated_at").isNotNull())


def genre_rating_by_period(
    ratings: DataFrame, movies: DataFrame, unit: str = "month"
) -> DataFrame:
    """Compute the rating count and mean per genre and calendar week, month, quarter or year."""
    start_col = calendar_period_start(F.col("rated_at"), unit).alias(f"{unit}_start")
    period_ratings = _filter_valid_dated_ratings(ratings).select(
        "movie_id", "rating", start_col
    )
    return (
        explode_by_genre(period_ratings, movies)
        .groupBy("genre", f"{unit}_start")
        .agg(*count_and_mean_aggs())
    )


def genre_moving_average(
    ratings: DataFrame, movies: DataFrame, slide_days: int = 7, slides: int = 4
) -> DataFrame:
    """Compute the rating count and mean per genre over sliding windows.

    Windows start every ``slide_days`` and span ``slides`` such intervals. Ratings are pre-aggregated per interval,
    so only the partial sums are replicated across overlapping windows.
    """
    interval_start = period_start(F.col("rated_at"), slide_days * DAY).alias("step")
    interval_totals = (
        explode_by_genre(
            _filter_valid_dated_ratings(ratings).select(
                "movie_id", "rating", interval_start
            ),
            movies,
        )
        .groupBy("genre", "step")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    windows = interval_totals.groupBy(
        "genre", F.window("step", f"{slide_days * slides} days", f"{slide_days} days")
    )
    totals = windows.agg(
        F.sum("n").alias("n_ratings"), (F.sum("stars") / F.sum("n")).alias("avg_rating")
    )
    bounds = ["window.start as window_start", "window.end as window_end"]
    return totals.selectExpr("genre", *bounds, "n_ratings", "avg_rating")


def release_decades(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute catalogued and rated movie counts and rating statistics per genre and release decade.

    The year is parsed from the parentheses at the end of the title. Movies without one have a null ``decade``.
    """
    year = F.regexp_extract("title", r"\(([0-9]{4})\) *\z", 1).try_cast("int")
    sums = (
        ratings.filter(is_valid_rating())
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    movie_genres = movies.select(
        "movie_id",
        F.explode("genres").alias("genre"),
        (year - year % 10).alias("decade"),
    )
    groups = movie_genres.join(sums, "movie_id", "left").groupBy("genre", "decade")
    return groups.agg(
        F.count("*").alias("n_movies"),
        F.count("n").alias("n_rated_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        (F.sum("stars") / F.sum("n")).alias("avg_rating"),
    )


def movie_trend(ratings: DataFrame, unit: str = "month") -> DataFrame:
    """Compute each movie's mean per calendar period, change since the previous rated period, and running mean."""
    start_col = f"{unit}_start"
    period_stats = (
        _filter_valid_dated_ratings(ratings)
        .groupBy(
            "movie_id", calendar_period_start(F.col("rated_at"), unit).alias(start_col)
        )
        .agg(*count_and_mean_aggs(), F.sum("rating").alias("stars"))
    )
    movie_window = Window.partitionBy("movie_id").orderBy(start_col)
    return period_stats.select(
        "movie_id",
        start_col,
        "n_ratings",
        "avg_rating",
        F.lag(start_col).over(movie_window).alias(f"previous_{unit}"),
        (F.col("avg_rating") - F.lag("avg_rating").over(movie_window)).alias(
            "avg_change"
        ),
        (
            F.sum("stars").over(movie_window) / F.sum("n_ratings").over(movie_window)
        ).alias("running_avg"),
    )


def movie_summary(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Summarise ratings and tags for every catalogued movie. The exact median is computed from a rating histogram."""
    histogram = (
        ratings.filter(is_valid_rating())
        .groupBy("movie_id", F.col("rating").cast("double").alias("stars"))
        .agg(F.count("*").alias("n"), F.max("rated_at").alias("latest"))
    )
    rating_stats = histogram.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum(F.col("stars") * F.col("n")) / F.sum("n")).alias("avg_rating"),
        F.percentile("stars", 0.5, F.col("n")).alias("median_rating"),
        F.max("latest").alias("last_rated_at"),
    )
    tag_stats = tags.groupBy("movie_id").agg(
        F.count("*").alias("n_tags"), F.count_distinct("user_id").alias("n_taggers")
    )
    summary = (
        movies.select("movie_id", "title")
        .join(rating_stats, "movie_id", "left")
        .join(tag_stats, "movie_id", "left")
    )
    return summary.fillna(0, ["n_ratings", "n_tags", "n_taggers"])


def genre_charts(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Return each genre's k highest-rated movies with at least ``min_ratings``; ties go to the higher rating count."""
    rating_stats = (
        ratings.filter(is_valid_rating())
        .groupBy("movie_id")
        .agg(*count_and_mean_aggs())
    )
    eligible = rating_stats.filter(F.col("n_ratings") >= min_ratings).join(
        movies, "movie_id"
    )
    order = [F.desc("avg_rating"), F.desc("n_ratings"), "movie_id"]
    ranked = top_per_group(
        eligible.withColumn("genre", F.explode("genres")), ["genre"], order, k
    )
    return ranked.select(
        "genre", "rank", "movie_id", "title", "n_ratings", "avg_rating"
    )


def user_profiles(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's rating and tag counts, mean rating, first and last activity, and most-rated genre."""
    ratings = ratings.filter(is_valid_rating())
    events = ratings.selectExpr(
        "user_id", "rating", "rated_at as acted_at"
    ).unionByName(
        tags.selectExpr("user_id", "tagged_at as acted_at"), allowMissingColumns=True
    )
    totals = events.groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"),
        F.count_if(F.col("rating").isNull()).alias("n_tags"),
        F.avg("rating").alias("avg_rating"),
        F.min("acted_at").alias("first_active_at"),
        F.max("acted_at").alias("last_active_at"),
    )
    genre_counts = explode_by_genre(ratings, movies).groupBy("user_id", "genre").count()
    top_genres = top_per_group(genre_counts, ["user_id"], [F.desc("count"), "genre"], 1)
    return totals.join(
        top_genres.selectExpr("user_id", "genre as top_genre"), "user_id", "left"
    )


def _tag_uses(tags: DataFrame) -> DataFrame:
    return tags.filter(F.trim("tag_text") != "").withColumn(
        "tag", normal_tag(F.col("tag_text"))
    )


def tag_clouds(tags: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's top k tags by distinct user count, ignoring case and surrounding spaces."""
    user_counts = (
        _tag_uses(tags)
        .groupBy("movie_id", "tag")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    top_tags = top_per_group(user_counts, ["movie_id"], [F.desc("n_users"), "tag"], k)
    return top_tags.select("movie_id", "rank", "tag", "n_users")


def frequent_tags(
    tags: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return every tag with at least ``min_share`` of all uses, and none below ``min_share - max_error``.

    Counts are accurate to ``max_error`` times the total uses. They come from fixed-size frequent-items sketches,
    merged in two stages, so the long tail of rare tags is never shuffled.
    """
    threshold = min_share - max_error / 2
    max_items_tracked = F.lit(round(8 / max_error))
    tag_uses = _tag_uses(tags).withColumn(
        "merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col("tag"), max_items_tracked)
    partial_sketches = tag_uses.groupBy("merger").agg(
        sketch.alias("sketch"), F.count("*").alias("n")
    )
    combined = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Group by a constant: with no tags, a global aggregate would combine zero sketches, which Spark cannot do.
    merged = partial_sketches.groupBy(F.lit(ALL)).agg(
        combined.alias("sketch"), F.sum("n").alias("n")
    )
    top_items = F.call_function(
        "approx_top_k_estimate",
        F.col("sketch"),
        F.lit(int(1 / (min_share - max_error)) + 1),
    )
    tag_counts = merged.select("n", F.inline(top_items))
    return tag_counts.filter(F.col("count") >= threshold * F.col("n")).selectExpr(
        "item as tag", "count as n_uses"
    )


def genre_audience(
    ratings: DataFrame, movies: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct raters per genre and year, with ``(all)`` subtotals; about 1% standard error by default.

    Builds one HyperLogLog sketch per genre and year, then unions those sketches for the subtotals.
    """
    year = F.year(utc_day(F.col("rated_at"))).alias("year")
    sketches = (
        explode_by_genre(
            _filter_valid_dated_ratings(ratings).select("user_id", "movie_id", year),
            movies,
        )
        .groupBy("genre", "year")
        .agg(F.hll_sketch_agg("user_id", precision_bits).alias("sketch"))
    )
    totals = sketches.cube("genre", "year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_users")
    )
    period = F.coalesce(F.col("year").cast("string"), F.lit(ALL))
    return totals.select(
        F.coalesce("genre", F.lit(ALL)).alias("genre"),
        period.alias("period"),
        "n_users",
    )
