"""Score user-movie pairs with a model, and report why a pair could not be scored."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.messages import (
    PREDICTION_FIELDS,
    decode_activity,
    decode_predictions,
    encode_predictions,
    has_ids,
    decode_error_reason,
)
from reelwise.model.factors import FactorModel
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.topics import Topic

SCORED = "scored"


def titled_predictions(
    pairs: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``prediction``, ``title`` and ``genres``. Drops cold-start ids and uncatalogued movies; keeps duplicates.

    ``repartition`` can redistribute the scored rows before the join widens them with text columns.
    """
    return repartition(model.predict(pairs, "drop")).join(
        movies.select("movie_id", "title", "genres"), "movie_id"
    )


def publish_predictions(
    pairs: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    predictions: Topic,
    token: str | None = None,
) -> None:
    """Publish one prediction message for each pair that can be scored and whose movie is catalogued."""
    enriched = titled_predictions(pairs.select("user_id", "movie_id"), model, movies)
    predictions.publish(encode_predictions(enriched), token)


def read_predictions(topic: Topic) -> DataFrame:
    """Read a topic's prediction messages, returning the decoded fields with the raw key and value."""
    decoded = decode_predictions(topic.read_spread()).withColumn(
        "prediction", F.col("prediction").cast("float")
    )
    return decoded.select(*PREDICTION_FIELDS, "msg_key", "msg_value")


def score_with_status(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Return every pair with a nullable ``prediction`` and a ``status`` that identifies any cold-start id."""
    status = (
        F.when(F.col("cold_user") & F.col("cold_movie"), "cold_both")
        .when(F.col("cold_user"), "cold_user")
        .when(F.col("cold_movie"), "cold_movie")
        .otherwise(SCORED)
    )
    scored = model.score(pairs, "keep")
    return scored.select(
        *pairs.columns,
        F.col("score").cast("float").alias("prediction"),
        status.alias("status")
    )


def score_events(events: DataFrame, model: FactorModel, movies: DataFrame) -> DataFrame:
    """Return every decoded activity message with ``prediction``, ``title``, ``genres`` and ``status`` added.

    The status is ``scored``, or else the first reason why there is no prediction: ``malformed``, ``bad_id``,
    ``cold_user``, ``cold_movie`` or ``uncatalogued``. Messages without ids bypass the joins, so ``events`` is
    read more than once and should be cached or materialized.
    """
    catalogue = movies.select(
        "movie_id", "title", "genres", F.lit(True).alias("is_catalogued")
    )
    status = (
        F.when(F.col("cold_user"), "cold_user")
        .when(F.col("cold_movie"), "cold_movie")
        .when(F.col("is_catalogued").isNull(), "uncatalogued")
        .otherwise(SCORED)
    )
    prediction = F.when(status == SCORED, F.col("score").cast("float"))
    joined = model.score(events.filter(has_ids()), "keep").join(
        catalogue, "movie_id", "left"
    )
    scored = joined.select(
        *events.columns,
        prediction.alias("prediction"),
        "title",
        "genres",
        status.alias("status")
    )
    invalid_events = events.filter(~has_ids()).withColumn(
        "status", decode_error_reason()
    )
    return scored.unionByName(invalid_events, allowMissingColumns=True)


def explain_unscored(
    activity_log: DataFrame, model: FactorModel, movies: DataFrame
) -> DataFrame:
    """Return the activity messages that get no prediction, each with the first reason that applies.

    Only ids go through the scoring joins, where hot keys are salted. Payloads are joined back afterwards by offset.
    """
    decoded = decode_activity(activity_log).select(
        "msg_offset", "parsed", "user_id", "movie_id"
    )
    events = ScratchFolder(activity_log.sparkSession, "events").keep(decoded)
    unscored = score_events(events, model, movies).filter(F.col("status") != SCORED)
    return unscored.join(activity_log, "msg_offset").selectExpr(
        "msg_offset", "status as reason", "msg_value"
    )
