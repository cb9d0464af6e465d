"""Text and array column expressions shared by several operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 256


def sanitize_text(column: str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 bytes to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points that match a regex character class such as ``[0-9]``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a non-empty numeric array literal. It is sent to Spark as one string to avoid a call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def indexes(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Scan an integer array with an associative ``combine``, returning 0 followed by one running total per element.

    Appending to an array copies it, so long arrays are scanned in blocks, followed by a scan of the block totals.
    """

    def scan(items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(0), F.size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts,
            lambda start: scan(F.slice(items, start + 1, _SCAN_BLOCK_SIZE)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_offset(block: Column, offset: Column) -> Column:
            return F.transform(
                F.slice(block, 1, _SCAN_BLOCK_SIZE),
                lambda total: combine(offset, total),
            )

        offsets = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), apply_offset)
        )

    return bind(bind(values, scan_blocks), merge_blocks)
