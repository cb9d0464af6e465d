"""Serialize and deserialize activity and prediction messages in batch and streaming DataFrames.

A message has a JSON object in ``msg_value`` and a pipe-delimited ``msg_key`` built from its fields.
Pipes inside a field are not escaped, so keys are used for partitioning but are never parsed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_valid_rating
from reelwise.functions.text import to_decimal, to_id
from reelwise.functions.times import from_wire_time, extract_wire_timestamps

# Message fields in serialization order, and the two activity event types.
ACTIVITY_FIELDS = ("user_id", "movie_id", "value", "timestamp", "event_type")
PREDICTION_FIELDS = ("user_id", "movie_id", "prediction", "title", "genres")
PREDICTION_KEY_FIELDS = ("user_id", "movie_id", "prediction")
RATE = "rate"
TAG_EVENT = "tag"

ACTIVITY_SCHEMA = ", ".join(f"{name}: string" for name in ACTIVITY_FIELDS)
# Spark would coerce any JSON value to a string, so the string fields are read as variants and type-checked.
PREDICTION_SCHEMA = "user_id: bigint, movie_id: bigint, prediction: double, title: variant, genres: variant"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches an activity field with an unquoted numeric value. Cannot match inside a string, where quotes are escaped.
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UNQUOTED_NUMBER_PATTERN = rf'([{{,]\s*+"(?:{"|".join(ACTIVITY_FIELDS)})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})(?=\s*+[,}}])'


def _parse_json_body(messages: DataFrame, json_text: Column, schema: str) -> DataFrame:
    """Parse ``json_text`` into a ``body`` struct, which is null unless the text is exactly one valid JSON object.

    ``from_json`` ignores trailing content, so the text is wrapped in an array and followed by a sentinel element.
    The sentinel is reached only if there is no trailing content, and holds a hash that the message cannot spoof.
    """
    sentinel = F.xxhash64("msg_value")
    wrapped_json = F.concat(
        F.lit('{"items":['), json_text, F.lit(',{"_end":'), sentinel, F.lit("}]}")
    )

    def parse(item_schema: str) -> Column:
        return F.from_json(
            wrapped_json,
            f"items array<struct<{item_schema}>>, error string",
            _STRICT_JSON_OPTIONS,
        )

    def extract_body(parsed: Column) -> Column:
        is_complete = (F.size(parsed["items"]) == 2) & (
            F.get(parsed["items"], 1)["_end"] == sentinel
        )
        # An error means malformed JSON or a type mismatch. Reparse without the typed fields to tell them apart.
        is_valid_json = (
            parsed["error"].isNull() | parse("_end: string")["error"].isNull()
        )
        return F.when(is_complete & is_valid_json, F.get(parsed["items"], 0))

    # explode stops the optimizer from inlining the parse into every downstream filter.
    return messages.withColumn(
        "body",
        F.explode(F.transform(F.array(parse(f"{schema}, _end: bigint")), extract_body)),
    )


def get_partition_id(n_partitions: int) -> Column:
    """Return a message's partition id. Messages with the same user and movie share a partition, regardless of key."""
    parsed_ids = F.from_json("msg_value", "user_id string, movie_id string")

    def hash_ids(ids: Column) -> Column:
        user_id, movie_id = (
            ids[name].try_cast("bigint") for name in ("user_id", "movie_id")
        )
        return F.when(
            user_id.isNotNull() & movie_id.isNotNull(), F.xxhash64(user_id, movie_id)
        )

    partition_hash = F.coalesce(
        F.transform(F.array(parsed_ids), hash_ids)[0],
        F.xxhash64("msg_key", "msg_value"),
    )
    return F.pmod(partition_hash, F.lit(n_partitions)).cast("int")


def _encode_messages(
    df: DataFrame, key_fields: Sequence[str], value_fields: Sequence[str]
) -> DataFrame:
    value = F.to_json(F.struct(*value_fields), {"ignoreNullFields": "true"})
    return df.withColumns(
        {"msg_key": F.concat_ws("|", *key_fields), "msg_value": value}
    )


def encode_activity(events: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` built from the string-typed activity fields. Null fields are omitted."""
    return _encode_messages(events, ACTIVITY_FIELDS, ACTIVITY_FIELDS)


def encode_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` built from the prediction fields. Null fields are omitted."""
    return _encode_messages(predictions, PREDICTION_KEY_FIELDS, PREDICTION_FIELDS)


def decode_activity(messages: DataFrame) -> DataFrame:
    """Add ``parsed``, ``user_id``, ``movie_id``, ``event_type``, ``event_value`` and ``event_time``.

    No rows are dropped. A missing or invalid field becomes null without affecting the others. Numeric values
    are quoted before parsing, as Spark would otherwise reformat them.
    """
    body = F.col("body")
    quoted_json = F.regexp_replace("msg_value", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    return _parse_json_body(messages, quoted_json, ACTIVITY_SCHEMA).select(
        *messages.columns,
        body.isNotNull().alias("parsed"),
        to_id(body["user_id"]).alias("user_id"),
        to_id(body["movie_id"]).alias("movie_id"),
        body["event_type"].alias("event_type"),
        body["value"].alias("event_value"),
        from_wire_time(body["timestamp"]).alias("event_time"),
    )


def decode_predictions(messages: DataFrame) -> DataFrame:
    """Add ``parsed``, ``user_id``, ``movie_id``, ``prediction`` (a double), ``title`` and ``genres``.

    No rows are dropped. A field that is missing or has the wrong JSON type becomes null, as does a prediction
    that overflows the 32-bit float type used for storage.
    """
    body = F.col("body")
    is_finite = F.abs(body["prediction"].cast("float")) < float("inf")
    title = body["title"].try_cast("string")
    is_string = F.schema_of_variant(body["title"]) == "STRING"
    genres = body["genres"].try_cast("array<string>")
    has_no_nulls = F.size(F.array_compact(genres)) == F.size(genres)
    is_string_array = has_no_nulls & F.schema_of_variant(body["genres"]).isin(
        "ARRAY<STRING>", "ARRAY<VOID>"
    )
    return _parse_json_body(messages, F.col("msg_value"), PREDICTION_SCHEMA).select(
        *messages.columns,
        body.isNotNull().alias("parsed"),
        body["user_id"].alias("user_id"),
        body["movie_id"].alias("movie_id"),
        F.when(is_finite, body["prediction"]).alias("prediction"),
        F.when(is_string, title).alias("title"),
        F.when(is_string_array, genres).alias("genres"),
    )


def event_time_prefilter(condition: Callable[[Column], Column]) -> Column:
    """Match raw messages whose event time may meet ``condition``, without decoding. False positives are possible.

    The timestamp appears verbatim in the JSON unless it is Unicode-escaped, so messages with such escapes always pass.
    """
    json_text = F.col("msg_value")
    return json_text.contains("\\u00") | F.exists(
        extract_wire_timestamps(json_text), condition
    )


def has_ids() -> Column:
    """Check that both ``user_id`` and ``movie_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def decode_error_reason() -> Column:
    """Return a decoded message's rejection reason: ``malformed``, ``bad_id`` or null. Chain ``when`` to add more."""
    return F.when(~F.col("parsed"), "malformed").when(~has_ids(), "bad_id")


def activity_events(messages: DataFrame) -> DataFrame:
    """Decode activity messages and keep those with valid user and movie ids."""
    return decode_activity(messages).filter(has_ids())


def timed_events(messages: DataFrame) -> DataFrame:
    """Return the activity events that also have a valid event time."""
    return activity_events(messages).filter(F.col("event_time").isNotNull())


def rating_events(messages: DataFrame) -> DataFrame:
    """Return timestamped rating events with an in-range value, added as ``rating`` (a double)."""
    rating_events_df = timed_events(messages).filter(F.col("event_type") == RATE)
    return rating_events_df.withColumn(
        "rating", to_decimal(F.col("event_value"))
    ).filter(is_valid_rating())


def published_predictions(messages: DataFrame) -> DataFrame:
    """Decode prediction messages and keep those with valid user and movie ids and a finite score."""
    return decode_predictions(messages).filter(
        has_ids() & F.col("prediction").isNotNull()
    )
