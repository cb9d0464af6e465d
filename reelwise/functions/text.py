"""Strict parsers for untrusted text. Invalid input returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4180 escapes a quote inside a field by doubling it, and treats backslashes as literal characters.
RFC_4180 = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire text matches. Unlike ``^...$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def to_id(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits, which always fits in a bigint. Leading zeros are dropped."""
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def to_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal such as ``-4.5``, rejecting whitespace, plus signs, exponents and ``NaN``."""
    return F.when(matches(text, r"-?[0-9]+(?:\.[0-9]+)?"), text.try_cast(data_type))


def genre_set(text: Column) -> Column:
    """Split pipe-delimited genres into a sorted array of distinct non-empty values, or null if there are none."""
    genres = F.sort_array(F.array_distinct(F.array_remove(F.split(text, r"\|"), "")))
    return F.when(F.size(genres) > 0, genres)


def normal_tag(text: Column) -> Column:
    """Trim and lowercase a tag, returning null if the result is empty."""
    return F.lower(non_empty(F.trim(text)))


def is_csv_record(line: Column, n_fields: int) -> Column:
    """Check that a line is a well-formed CSV record with ``n_fields`` fields.

    Spark's CSV parser tolerates stray and unclosed quotes, so it cannot be used for validation.
    """
    return matches(line, ",".join([_CSV_FIELD_PATTERN] * n_fields))


def csv_records(content: Column, n_fields: int) -> Column:
    """Split file content into CSV records, which may span lines. Malformed content is returned line by line."""
    record_pattern = ",".join([_CSV_FIELD_PATTERN] * n_fields)
    return F.regexp_extract_all(
        content,
        F.lit(rf"\G(?:\A\uFEFF)?+(?!\z)({record_pattern}|[^\r\n]*+)(?:\r\n|[\r\n]|\z)"),
    )


def to_csv_line(*fields: Column) -> Column:
    """Format fields as a CSV record, quoting only where needed. Nulls become empty fields."""

    def format_field(field: Column) -> Column:
        text = F.coalesce(field.cast("string"), F.lit(""))
        quoted = F.format_string('"%s"', F.replace(text, F.lit('"'), F.lit('""')))
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, fields))


def csv_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a well-formed CSV record into a struct of string fields. Empty fields become null."""
    return F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), RFC_4180
    )
