"""Queries that load catalogue files and validate deliveries against the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans import loading, release
from reelwise.queries.workspace import Workspace
from reelwise.sources.snapshot import Snapshot
from reelwise.sources.tables import LINKS, MOVIES, RATINGS, TAGS


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last valid input line for each movie and return the updated catalogue."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    workspace.start_with({MOVIES: snapshot.movies})
    loading.load_table(
        loading.parse_movies(snapshot.movie_lines), workspace.tables, MOVIES
    )
    return workspace.read(MOVIES)


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new table mapping each movie to its numeric IDs in two external catalogues."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    loading.load_table(
        loading.parse_links(snapshot.link_lines), workspace.tables, LINKS
    )
    return workspace.read(LINKS)


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's input rows by load outcome: complete, stored with missing values, or rejected by reason."""
    snapshot = Snapshot(spark, data_dir)
    return loading.row_outcomes(
        {
            MOVIES: loading.parse_movies(snapshot.movie_lines),
            LINKS: loading.parse_links(snapshot.link_lines),
            RATINGS: loading.parse_ratings(snapshot.rating_records),
            TAGS: loading.parse_tags(snapshot.tag_records),
        }
    )


def rating_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ratings load, reporting how each incoming user-movie pair would change the stored table."""
    snapshot = Snapshot(spark, data_dir)
    return loading.preview_rating_load(snapshot.rating_records, snapshot.ratings)


def movie_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie IDs that are inconsistent across the ratings, tags, catalogue, links and model."""
    snapshot = Snapshot(spark, data_dir)
    links = loading.get_accepted_rows(loading.parse_links(snapshot.link_lines))
    return loading.audit_movie_ids(
        snapshot.ratings, snapshot.tags, snapshot.movies, links, snapshot.model
    )


def export_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export active users' ratings and tags as a dataset of four CSV files and return their records."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = Workspace(spark).path("release")
    release.release_dataset(
        snapshot.ratings,
        snapshot.tags,
        snapshot.movies,
        snapshot.link_lines,
        output_dir,
    )
    return release.read_release(spark, output_dir)
