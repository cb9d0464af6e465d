"""Load delivered CSV data into keyed tables.

The ``parse_*`` functions keep every input row. They add the table's typed columns and, for rejected rows,
a ``reason`` and the raw ``record`` as text. An invalid key rejects the row; any other invalid value
is stored as null.
"""

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.text import (
    csv_fields,
    genre_set,
    is_csv_record,
    non_empty,
    to_decimal,
    to_id,
)
from reelwise.functions.times import parse_epoch_seconds
from reelwise.model.factors import FactorModel
from reelwise.operators.keyed import deduplicate_by_key
from reelwise.session import cached, inline_table, map_concurrently, run_concurrently
from reelwise.sources.deliveries import Delivery
from reelwise.sources.tables import (
    DATASET_TABLES,
    LINKS,
    MOVIES,
    RATINGS,
    TAGS,
    Namespace,
    TableSpec,
)

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, n_read bigint, n_rejected bigint, n_superseded bigint, n_stored bigint"


class LoadCounts(NamedTuple):
    """Number of rows read and quarantined by a load."""

    n_read: int
    n_rejected: int


def verdict(reason: Column, record: Column) -> list[Column]:
    """Return the rejection columns ``reason`` and ``record``, both null for accepted rows."""
    return [reason.alias("reason"), F.when(reason.isNotNull(), record).alias("record")]


def _parse_lines(lines: DataFrame, **field_parsers) -> DataFrame:
    """Parse CSV lines containing a movie id followed by one field per entry in ``field_parsers``."""
    line = F.col("line_text")
    names = ["movie_id", *field_parsers]
    parsed = lines.withColumn(
        "fields", F.when(is_csv_record(line, len(names)), csv_fields(line, names))
    )
    fields = F.col("fields")
    movie_id = to_id(fields["movie_id"])
    reason = F.when(fields.isNull(), "misshapen").when(
        movie_id.isNull(), "bad_movie_id"
    )
    value_cols = [
        parse(fields[name]).alias(name) for name, parse in field_parsers.items()
    ]
    return parsed.select(
        "position", movie_id.alias("movie_id"), *value_cols, *verdict(reason, line)
    )


def _parse_records(
    records: DataFrame, value_cols: list[Column], other_reason: Column | None = None
) -> DataFrame:
    """Parse and validate the user and movie ids of raw records, and select them along with ``value_cols``."""
    user_id = to_id(records["user_id"])
    movie_id = to_id(records["movie_id"])
    corrupt_record = (
        F.col("misshapen")
        if "misshapen" in records.columns
        else F.lit(None).cast("string")
    )
    reason = (
        F.when(corrupt_record.isNotNull(), "misshapen")
        .when(user_id.isNull(), "bad_user_id")
        .when(movie_id.isNull(), "bad_movie_id")
        .otherwise(other_reason)
    )
    record = F.coalesce(
        corrupt_record,
        F.to_json(F.struct(*records.drop("misshapen", "position").columns)),
    )
    return records.select(
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        *value_cols,
        *verdict(reason, record),
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Decode lines of ``movieId,title,genres``."""
    return _parse_lines(lines, title=non_empty, genres=genre_set)


def parse_links(lines: DataFrame) -> DataFrame:
    """Decode lines of ``movieId,imdbId,tmdbId``."""
    return _parse_lines(lines, imdb_id=to_id, tmdb_id=to_id)


def parse_links_with_string_ids(lines: DataFrame) -> DataFrame:
    """Decode lines of ``movieId,imdbId,tmdbId``, keeping the outside ids as text with their leading zeros."""

    def parse_string_id(text: Column) -> Column:
        return F.when(to_id(text).isNotNull(), text)

    return _parse_lines(lines, imdb_id=parse_string_id, tmdb_id=parse_string_id)


def parse_ratings(records: DataFrame) -> DataFrame:
    """Parse rating records into typed columns. Validation against the star scale is left to downstream jobs."""
    rating = to_decimal(F.col("rating"), "float")
    rated_at = parse_epoch_seconds(F.col("epoch_s"))
    return _parse_records(records, [rating.alias("rating"), rated_at.alias("rated_at")])


def parse_tags(records: DataFrame) -> DataFrame:
    """Parse tag records. The tag text is part of the key, so it is kept verbatim and must not be empty."""
    tag = F.col("tag_text")
    tagged_at = parse_epoch_seconds(F.col("epoch_s"))
    return _parse_records(
        records,
        [tag, tagged_at.alias("tagged_at")],
        F.when(non_empty(tag).isNull(), "empty_tag"),
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that passed validation. Line-based input is deduplicated by movie id, keeping the last line."""
    accepted = parsed.filter(F.col("reason").isNull()).drop("reason", "record")
    return (
        deduplicate_by_key(accepted, ["movie_id"], ["position"]).drop("position")
        if "position" in accepted.columns
        else accepted
    )


def get_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for ``spec``. The table holds one row per distinct rejected record."""
    return TableSpec(
        f"rejected_{spec.name}",
        "record string, reason string, n_copies bigint",
        ("record", "reason"),
    )


def load_table(parsed: DataFrame, tables: Namespace, spec: TableSpec) -> LoadCounts:
    """Upsert the accepted rows and quarantine the rejected ones. Both writes are idempotent."""

    def quarantine_rejected() -> None:
        if counts.n_rejected:
            rejected = parsed.filter(F.col("reason").isNotNull()).groupBy(
                "record", "reason"
            )
            tables.table(get_quarantine_spec(spec)).upsert(
                rejected.agg(F.count("*").alias("n_copies")), is_unique=True
            )

    with cached(parsed):
        counts = LoadCounts(*parsed.agg(F.count("*"), F.count("reason")).first())
        run_concurrently(
            tables.spark,
            quarantine_rejected,
            lambda: tables.table(spec).upsert(get_accepted_rows(parsed)),
        )
    log.info("%s: read %d rows and rejected %d", spec.name, *counts)
    return counts


def parse_files(delivery: Delivery, spec: TableSpec) -> DataFrame:
    """Read and parse the delivered files for one of the four dataset tables."""
    read, parse = {
        MOVIES: (delivery.lines, parse_movies),
        LINKS: (delivery.lines, parse_links),
        RATINGS: (delivery.records, parse_ratings),
        TAGS: (delivery.records, parse_tags),
    }[spec]
    return parse(read(spec.name))


def load_files(delivery: Delivery, tables: Namespace, spec: TableSpec) -> LoadCounts:
    """Load the delivered files for one of the four dataset tables."""
    return load_table(parse_files(delivery, spec), tables, spec)


def load_delivery(delivery: Delivery, tables: Namespace) -> DataFrame:
    """Load a folder of CSV files into the four tables, creating missing ones, and return a reconciliation report.

    Per table, ``n_read`` counts all lines or records, ``n_rejected`` the quarantined rows (including headers),
    ``n_superseded`` the rows dropped as duplicate keys within the delivery, and ``n_stored`` the table's rows.
    """
    delivery.require_any(*(spec.name for spec in DATASET_TABLES))

    def load_and_count(spec: TableSpec) -> tuple[str, int, int, int, int]:
        table = tables.table(spec)
        if not delivery.has(spec.name):
            table.create()
            return spec.name, 0, 0, 0, table.read().count()
        n_read, n_rejected = load_files(delivery, tables, spec)
        return (
            spec.name,
            n_read,
            n_rejected,
            n_read - n_rejected - table.last_write().count(),
            table.read().count(),
        )

    return inline_table(
        tables.spark,
        map_concurrently(tables.spark, load_and_count, DATASET_TABLES),
        REPORT_SCHEMA,
    )


def row_outcomes(parsed: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the count and share of parsed rows per table and ``outcome``.

    The outcome is the rejection reason if there is one, ``incomplete`` if any value is null, and otherwise ``complete``.
    """

    def count_outcomes(spec: TableSpec, df: DataFrame) -> DataFrame:
        data_cols = df.drop("position", "reason", "record").columns
        has_null = F.greatest(*(F.col(name).isNull() for name in data_cols))
        outcome = F.coalesce(
            "reason", F.when(has_null, "incomplete").otherwise("complete")
        )
        grouped = df.groupBy(
            F.lit(spec.name).alias("table_name"), outcome.alias("outcome")
        )
        return grouped.agg(F.count("*").alias("n_rows"))

    counts = reduce(
        DataFrame.unionByName, (count_outcomes(spec, df) for spec, df in parsed.items())
    )
    return counts.withColumn(
        "share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("table_name")),
    )


def check_delivery(delivery: Delivery) -> DataFrame:
    """Dry-run a load, counting the rows that would be rejected or stored with nulls."""
    delivery.require_any(*(spec.name for spec in DATASET_TABLES))
    return row_outcomes(
        {
            spec: parse_files(delivery, spec)
            for spec in DATASET_TABLES
            if delivery.has(spec.name)
        }
    )


def preview_rating_load(rating_records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Preview the upsert action per delivered user-movie pair: ``insert``, ``update``, ``unchanged`` or ``stale``."""
    key_cols = list(RATINGS.key)
    delivered = deduplicate_by_key(
        get_accepted_rows(parse_ratings(rating_records)),
        key_cols,
        ["rated_at", "rating"],
    )
    incoming = delivered.withColumnsRenamed(
        {"rating": "new_rating", "rated_at": "new_rated_at"}
    )
    existing = ratings.withColumnsRenamed(
        {"rating": "old_rating", "rated_at": "old_rated_at"}
    )
    old_time = F.col("old_rated_at")
    new_time = F.col("new_rated_at")
    action = (
        F.when(F.col("is_stored").isNull(), "insert")
        .when(F.coalesce(old_time > new_time, old_time.isNotNull()), "stale")
        .when(
            old_time.eqNullSafe(new_time)
            & F.col("old_rating").eqNullSafe(F.col("new_rating")),
            "unchanged",
        )
        .otherwise("update")
    )
    joined = incoming.join(
        existing.withColumn("is_stored", F.lit(True)), key_cols, "left"
    )
    return joined.select(
        *key_cols,
        action.alias("action"),
        "old_rating",
        "new_rating",
        old_time,
        new_time,
    )


def audit_movie_ids(
    ratings: DataFrame,
    tags: DataFrame,
    movies: DataFrame,
    links: DataFrame,
    model: FactorModel,
) -> DataFrame:
    """Return movie ids that are missing from the catalogue, links or model, or that have no ratings or tags."""
    sources = {
        "n_ratings": ratings,
        "n_tags": tags,
        "in_catalog": movies,
        "in_links": links,
        "in_model": model.movies.withColumnRenamed("id", "movie_id"),
    }
    references = [
        df.select("movie_id", F.lit(name).alias("source"))
        for name, df in sources.items()
    ]
    count_aggs = [F.count_if(F.col("source") == name).alias(name) for name in sources]
    counts = (
        reduce(DataFrame.unionByName, references).groupBy("movie_id").agg(*count_aggs)
    )
    flagged = counts.withColumns(
        {name: F.col(name) > 0 for name in ("in_catalog", "in_links", "in_model")}
    )
    return flagged.filter(
        "not (in_catalog and in_links and in_model) or n_ratings + n_tags = 0"
    )
