"""Pack documents into training sequences using best-fit decreasing (Ding et al., "Fewer Truncations", ICML 2024).

Chunks are placed from longest to shortest, each into the open sequence with the least free space that fits it. A segment
tree over the remaining capacities finds that sequence in logarithmic time. Chunks of equal length are interchangeable,
as are sequences with equal free space, so one search covers a whole run of them. The packing plan for the entire
corpus is thus computed from at most ``capacity`` counts, and Spark then assigns each chunk its slot in the plan.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.columns import bind, sanitize_text
from reelwise.llm.frames import keep, unused_column_name, with_fields, with_prefix_sums
from reelwise.llm.tokenizing import BroadcastTokenizer, serialize_token_ids
from reelwise.session import inline_table

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


class Run(NamedTuple):
    """A run of equal-length chunks, starting at ``first_rank``, assigned to consecutive sequences.

    Each sequence holds ``per_sequence`` of these chunks, placed contiguously from ``offset``.
    """

    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def cut_pieces(
    docs: DataFrame, tokenizer: BroadcastTokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents that exceed ``capacity``.

    Returns doc_id, piece (zero-based chunk index), start (offset in the document), length and token_ids (see
    ``serialize_token_ids``). A null or empty text yields a single one-token chunk. Each row is treated as a separate
    document, even if its id is null or duplicated.
    """

    @F.arrow_udf("array<binary>")
    def tokenize_and_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids, counts in tokenizer.encode(texts, end_id):
                offsets = np.append(0, np.cumsum((counts + capacity - 1) // capacity))
                lengths = np.full(offsets[-1], capacity)
                lengths[offsets[1:] - 1] = (counts - 1) % capacity + 1
                yield pa.ListArray.from_arrays(
                    offsets.astype(np.int32), serialize_token_ids(ids, lengths)
                )

    chunks = docs.select(
        "doc_id",
        F.posexplode_outer(tokenize_and_chunk(sanitize_text())).alias(
            "piece", "token_ids"
        ),
    )
    start = F.col("piece").cast("bigint") * capacity
    length = (F.length("token_ids") / 4).cast("bigint")
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "token_ids"
    )


def place(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are ranked by ``doc_id`` and
    ``piece``, so the result does not depend on the partitioning. Duplicate rows each get their own slot. Adjacent ranks
    get slots far apart, so a model does not learn to copy an upsampled document from a duplicate in the same sequence.
    """
    id_col = unused_column_name(chunks, "row")
    checkpoint = keep(chunks.withColumn(id_col, F.monotonically_increasing_id()))
    counts = dict(
        checkpoint.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = _build_packing_plan(chunks.sparkSession, counts, capacity)

    order_by = ["doc_id", "piece", id_col]
    ranked = with_prefix_sums(
        checkpoint.select("length", *order_by), ["length"], order_by, rank=F.lit(1)
    )
    slot_col = unused_column_name(checkpoint, "slot")
    permuted = (
        F.col("rank").cast("decimal(17, 0)") * F.col("stride") % F.col("n_pieces")
    ).cast("bigint")
    slots = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("rank", permuted)
        .select(id_col, _assign_slot().alias(slot_col))
    )
    # Build the hash table from the narrow slots table, so the token ids are streamed without a sort.
    return with_fields(
        checkpoint.join(slots.hint("shuffle_hash"), id_col), F.col(slot_col)
    ).drop(id_col, slot_col)


def assemble_sequences(placed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ``doc_ids`` and ``lengths`` of its chunks in order."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    sequences = placed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
    )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> dict[int, list[Run]]:
    """Compute the runs for each chunk length, given the number of chunks per length.

    Each length adds at most three ranges of equally full sequences, so the size of the result is bounded by
    ``capacity`` rather than by the number of chunks.
    """
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    plan = defaultdict(list)
    for length, count in sorted(counts.items(), reverse=True):
        rank = 0
        while rank < count:
            if (free_space := open_sequences.tightest(length)) is None:
                free_space = capacity
                n_new = (count - rank - 1) // (capacity // length) + 1
                open_sequences.put(free_space, range(n_sequences, n_sequences + n_new))
                n_sequences += n_new
            # Adding a chunk only makes a sequence a tighter fit, so fill it with as many as it can hold.
            candidates = open_sequences.take(free_space)
            per_sequence = min(free_space // length, count - rank)
            filled = candidates[: (count - rank) // per_sequence]
            plan[length].append(
                Run(rank, filled.start, per_sequence, capacity - free_space)
            )
            open_sequences.put(free_space, candidates[len(filled) :])
            open_sequences.put(free_space - per_sequence * length, filled)
            rank += len(filled) * per_sequence
    return dict(plan)


class OpenSequences:
    """Ranges of open sequence ids, grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._stretches: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space among open sequences that can fit ``length``, or None if none can."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._n_leaves

    def put(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._stretches[free_space].append(sequences)
            self._refresh(free_space)

    def take(self, free_space: int) -> range:
        sequences = self._stretches[free_space].pop()
        self._refresh(free_space)
        return sequences

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._most_room[node] = free_space if self._stretches[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def _build_packing_plan(
    spark: SparkSession, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build a table with the chunk count (``n_pieces``), permutation ``stride`` and ``runs`` for each ``length``."""
    run_schema = ", ".join(f"{field}: bigint" for field in Run._fields)
    plan = best_fit_decreasing(counts, capacity)
    rows = [
        (length, counts[length], _find_coprime_stride(counts[length]), runs)
        for length, runs in plan.items()
    ]
    return inline_table(
        spark,
        rows,
        f"length bigint, n_pieces bigint, stride bigint, runs array<struct<{run_schema}>>",
    )


def _find_coprime_stride(n_slots: int) -> int:
    """Find a stride coprime to ``n_slots``, so each slot is visited once. The golden ratio spreads nearby ranks apart."""
    stride = round(n_slots * _GOLDEN_SECTION)
    while math.gcd(stride, n_slots) > 1:
        stride += 1
    return stride


def _assign_slot() -> Column:
    """Compute a chunk's sequence id and offset from its ``rank`` and the ``runs`` for its ``length``."""

    def locate_in_run(run: Column) -> Column:
        index = F.col("rank") - run["first_rank"]
        return F.struct(
            (
                run["first_sequence"]
                + F.call_function("div", index, run["per_sequence"])
            ).alias("sequence_id"),
            (run["offset"] + index % run["per_sequence"] * F.col("length")).alias(
                "offset"
            ),
        )

    return bind(
        F.element_at(
            F.filter("runs", lambda run: run["first_rank"] <= F.col("rank")), -1
        ),
        locate_in_run,
    )
