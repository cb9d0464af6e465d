"""Export the stored tables as a self-consistent dataset of four CSV files, which ``data load`` can read back."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_valid_rating
from reelwise.functions.text import csv_records, to_csv_line
from reelwise.operators.numbering import numbered
from reelwise.operators.salting import hot_keys, salted_join
from reelwise.plans.loading import get_accepted_rows, parse_links_with_string_ids
from reelwise.session import inline_table, map_concurrently
from reelwise.sources.scratch import ScratchFolder

# The header of each dataset file, and the placeholder for a movie without genres.
HEADERS = {
    "ratings.csv": "userId,movieId,rating,timestamp",
    "tags.csv": "userId,movieId,tag,timestamp",
    "movies.csv": "movieId,title,genres",
    "links.csv": "movieId,imdbId,tmdbId",
}
NO_GENRES = "(no genres listed)"

_RECORDS_PER_PART = 500_000


def release_dataset(
    ratings: DataFrame,
    tags: DataFrame,
    movies: DataFrame,
    link_lines: DataFrame,
    release_dir: str,
    min_ratings: int = 20,
) -> None:
    """Export the ratings and tags of users with at least ``min_ratings``, and the movies that they reference.

    Only catalogued movies and valid ratings in half-star increments count. Users are renumbered from 1, so no real
    user id is exported. Each file is a directory of part files ordered by name; the first begins with the header.
    """
    spark = ratings.sparkSession
    valid_ratings = ratings.filter(
        is_valid_rating() & (F.col("rating") % 0.5 == 0)
    ).join(movies, "movie_id", "left_semi")
    active_users = (
        valid_ratings.groupBy("user_id")
        .count()
        .filter(F.col("count") >= min_ratings)
        .select("user_id")
    )

    with ScratchFolder(spark, "release") as scratch:
        with numbered(active_users.orderBy("user_id"), "user_no") as (
            numbered_users,
            _,
        ):
            id_mapping = scratch.keep(numbered_users)

        def join_id_mapping(df: DataFrame) -> DataFrame:
            return scratch.keep(
                salted_join(
                    df,
                    id_mapping,
                    "user_id",
                    "inner",
                    hot_keys(df, "user_id"),
                    "movie_id",
                )
            )

        valid_ratings, valid_tags = map_concurrently(
            spark,
            join_id_mapping,
            [valid_ratings, tags.join(movies, "movie_id", "left_semi")],
        )
        referenced_movies = (
            valid_ratings.select("movie_id")
            .union(valid_tags.select("movie_id"))
            .distinct()
        )
        links = get_accepted_rows(parse_links_with_string_ids(link_lines))
        catalogue = scratch.keep(
            movies.join(referenced_movies, "movie_id").join(links, "movie_id", "left")
        )

        rating = F.col("rating").cast("decimal(2, 1)")
        genres = F.when(F.size("genres") > 0, F.array_join("genres", "|")).otherwise(
            NO_GENRES
        )
        records = {
            "ratings.csv": _records(
                valid_ratings,
                ["user_no", "movie_id"],
                rating,
                F.unix_seconds("rated_at"),
            ),
            "tags.csv": _records(
                valid_tags,
                ["user_no", "movie_id", "tag_text"],
                F.unix_seconds("tagged_at"),
            ),
            "movies.csv": _records(catalogue, ["movie_id"], F.col("title"), genres),
            "links.csv": _records(
                catalogue, ["movie_id"], F.col("imdb_id"), F.col("tmdb_id")
            ),
        }
        map_concurrently(
            spark,
            lambda name: _write(records[name], HEADERS[name], f"{release_dir}/{name}"),
            records,
        )


def read_release(spark: SparkSession, release_dir: str) -> DataFrame:
    """Read every record of a released dataset as ``file_name``, ``line_no`` (1 is the header) and ``line_text``."""

    def read_part_files(file_name: str) -> DataFrame:
        part_numbers = F.regexp_extract_all(
            "_metadata.file_name", F.lit(r"(?:^part-|-c(?=[0-9]+\.txt))([0-9]+)")
        )
        return spark.read.text(f"{release_dir}/{file_name}", wholetext=True).select(
            F.lit(file_name).alias("file_name"),
            part_numbers.cast("array<int>").alias("part"),
            csv_records(F.col("value"), HEADERS[file_name].count(",") + 1).alias(
                "records"
            ),
        )

    parts = reduce(DataFrame.unionByName, map(read_part_files, HEADERS))
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_sizes = parts.select("file_name", "part", F.size("records").alias("n_records"))
    offsets = part_sizes.withColumn(
        "first_no", 1 + F.zeroifnull(F.sum("n_records").over(preceding_window))
    )
    lines = parts.select(
        "file_name", "part", F.posexplode("records").alias("nth", "line_text")
    )
    return lines.join(offsets, ["file_name", "part"]).selectExpr(
        "file_name", "first_no + nth as line_no", "line_text"
    )


def _records(df: DataFrame, key_cols: list[str], *value_cols: Column) -> DataFrame:
    return df.select(
        *key_cols, to_csv_line(*map(F.col, key_cols), *value_cols).alias("line")
    )


def _write(records: DataFrame, header: str, path: str) -> None:
    """Write the header and records sorted by key. The header's key columns are null, so it sorts first."""
    lines = records.unionByName(
        inline_table(records.sparkSession, [(header,)], "line string"), True
    )
    sorted_lines = lines.orderBy(*records.drop("line").columns).select("line")
    sorted_lines.write.option("maxRecordsPerFile", _RECORDS_PER_PART).text(path)
