"""Near-duplicate detection by SimHash (Charikar, STOC 2002), with an inverted index over positional bytes.

Two 64-bit fingerprints that differ in at most d bits match in at least 8 - d of their 8 bytes. The search counts each
pair's matching bytes, keeps pairs that reach this minimum as candidates, and verifies their Hamming distance.

A posting list keyed on one byte would hold 1/256 of the corpus, so the index stores intersections of such lists. A
candidate pair has its first two matching bytes among the first d + 2, so Spark indexes every distinct fingerprint under
each combination of two of those bytes. Tasks split lists that are still long on subsequent bytes in the same way. No
match is missed, and each task emits only a spanning forest of the edges it finds.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelwise.llm.columns import sanitize_text
from reelwise.llm.components import find_connected_components
from reelwise.llm.frames import keep, salted_lookup, unused_column_name

_SEED = 42

# Posting lists up to this length are compared pairwise. The batch sizes set how much a task processes at once.
_SHORT_LIST_THRESHOLD = 32
_POSTINGS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 20


def simhash_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text's word shingles as a signed long, after ASCII lowercasing.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes, including duplicates. A text shorter than
    ``shingle_words`` words is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are matched like any others. Matching uses only the text, so duplicate ids do not connect rows.
    Null ids are ignored when choosing ``component_id``, which is null only if every id in the group is null.
    """
    members = _members(docs.select("doc_id", "text"), shingle_words, max_distance)
    min_ids = members.groupBy(F.col("root").alias("key")).agg(
        F.min("doc_id").alias("value")
    )
    labelled = salted_lookup(
        members, F.col("root"), min_ids, "component_id", deal_by=F.col("doc_id")
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group (nulls last, ties broken arbitrarily)."""
    # Cast the struct to the type it has once materialized. Otherwise the join would add a cast and another shuffle.
    row_key = F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, digest: bigint>"
    )
    members = _members(
        docs.select("doc_id", "text", row_key.alias("identity")),
        shingle_words,
        max_distance,
    )
    key_col = unused_column_name(docs, "identity")
    canonical_col = unused_column_name(docs, "chosen")
    min_key = F.min_by("identity", F.struct(F.isnull("doc_id"), "identity"))
    canonical_keys = (
        members.groupBy("root").agg(min_key.alias(canonical_col)).select(canonical_col)
    )
    # The join reuses the partitioning from dropDuplicates, so the texts are shuffled only once.
    deduplicated = docs.withColumn(key_col, row_key).dropDuplicates([key_col])
    return deduplicated.join(
        canonical_keys, F.col(key_col) == F.col(canonical_col)
    ).drop(key_col, canonical_col)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_list_size: int = 1 << 20
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all fingerprint pairs within ``max_distance``.

    Expects distinct fingerprints. A posting list longer than ``max_list_size`` is split into buckets, and each pair of
    buckets is searched separately. This bounds task memory without missing any pair.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, so that linked fingerprints share a byte"
        )
    n_key_bytes = min(2, 8 - max_distance)
    positions = combinations(range(max_distance + n_key_bytes), n_key_bytes)
    postings = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*map(_posting_list_key, positions))).alias("list"),
    )

    # The broadcast is bounded: there are at most 28 * 65,536 posting lists, regardless of corpus size.
    bucket_counts = postings.groupBy("list").agg(
        F.ceil(F.count("*") / max_list_size).alias("n_parts")
    )
    joined = postings.join(
        F.broadcast(bucket_counts.filter(F.col("n_parts") > 1)), "list", "left"
    ).fillna(1, ["n_parts"])
    bucket = F.pmod(F.xxhash64("fingerprint"), "n_parts")
    other_bucket = F.col("other")
    bucket_pair_id = F.least(bucket, other_bucket) * F.col("n_parts") + F.greatest(
        bucket, other_bucket
    )
    replicated = joined.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    salted = replicated.select(
        (F.shiftleft(bucket_pair_id, 24) + F.col("list")).alias("list"), "fingerprint"
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for list_keys, batch_fingerprints in _whole_lists(batches):
            linker = _UnionFindLinker(batch_fingerprints, max_distance)
            linker.search(
                list_keys,
                linker.members,
                last_bytes=list_keys >> 16 & 7,
                n_key_bytes=n_key_bytes,
            )
            yield linker.forest()

    return (
        salted.repartition("list")
        .sortWithinPartitions("list")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _members(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and add ``root``, the smallest fingerprint in the row's component."""
    hashed = keep(
        docs.withColumn(
            "fingerprint", simhash_fingerprint(sanitize_text(), shingle_words)
        ).drop("text")
    )
    roots = find_connected_components(
        link_fingerprints(hashed.select("fingerprint").distinct(), max_distance)
    )
    labelled = salted_lookup(
        hashed,
        F.col("fingerprint"),
        roots.toDF("key", "value"),
        "root",
        deal_by=F.col("doc_id"),
    )
    return keep(labelled.withColumn("root", F.coalesce("root", "fingerprint")))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    if not (words := text.lower().split()):
        return bytes(8)
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    # Unpack each bit into a byte, so up to 255 rows can be summed as uint64 without a carry between bytes.
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    counts = (
        np.add.reduceat(bits, np.arange(0, len(bits), 255))
        .view(np.uint8)
        .sum(axis=0, dtype=np.int64)
    )
    return np.packbits(2 * counts > len(hashes)).tobytes()


def _posting_list_key(positions: tuple[int, ...]) -> Column:
    """Pack a posting list key. From low to high bits: first byte, last byte, last position, first position."""
    first, last = (
        F.shiftright("fingerprint", 8 * pos).bitwiseAND(0xFF)
        for pos in (positions[0], positions[-1])
    )
    return (
        first + F.shiftleft(last, 8) + (positions[-1] << 16 | positions[0] << 19)
    ).cast("int")


def _whole_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch postings sorted by list key so that no posting list spans two batches."""
    list_keys = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        list_keys = np.append(list_keys, batch["list"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        if len(list_keys) >= _POSTINGS_PER_BATCH and (
            n_complete := np.searchsorted(list_keys, list_keys[-1])
        ):
            yield list_keys[:n_complete], fingerprints[:n_complete]
            list_keys = list_keys[n_complete:]
            fingerprints = fingerprints[n_complete:]
    if len(list_keys):
        yield list_keys, fingerprints


class _UnionFindLinker:
    """Finds near-duplicate pairs within a batch of posting lists and tracks them in a union-find forest."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self._prints, self.members = np.unique(fingerprints, return_inverse=True)
        self._parents = np.arange(len(self._prints))
        self._max_distance = max_distance
        self._min_shared = 8 - max_distance

    def search(
        self,
        list_keys: np.ndarray,
        members: np.ndarray,
        last_bytes: np.ndarray,
        n_key_bytes: int,
    ) -> None:
        """Search sorted posting lists keyed on ``n_key_bytes`` bytes, the last at position ``last_bytes``."""
        _, list_keys, sizes = np.unique(
            list_keys, return_inverse=True, return_counts=True
        )
        is_long = (sizes > _SHORT_LIST_THRESHOLD)[list_keys]
        self._search_short(list_keys[~is_long], members[~is_long])
        if n_key_bytes == self._min_shared:
            for long_list in np.split(
                members[is_long], np.cumsum(sizes[sizes > _SHORT_LIST_THRESHOLD])
            )[:-1]:
                self._search_crowd(long_list)
            return
        for position in range(self._max_distance + n_key_bytes + 1):
            if len(indices := np.flatnonzero(is_long & (last_bytes < position))):
                subkeys = (
                    list_keys[indices] << 8
                    | self._prints[members[indices]] >> 8 * position & 0xFF
                )
                order = np.argsort(subkeys)
                self.search(
                    subkeys[order],
                    members[indices][order],
                    np.full(len(indices), position),
                    n_key_bytes + 1,
                )

    def forest(self) -> pa.RecordBatch:
        """Return an edge from each non-root fingerprint to the root of its tree."""
        roots = self._roots(np.arange(len(self._prints)))
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.record_batch(
            {"a": self._prints[non_roots], "b": self._prints[roots[non_roots]]}
        )

    def _search_short(self, list_keys: np.ndarray, members: np.ndarray) -> None:
        """Compare each posting with the one ``offset`` positions later in its list, for increasing offsets."""
        ends = np.searchsorted(list_keys, list_keys, "right")
        active = np.arange(len(list_keys))
        for offset in range(1, _SHORT_LIST_THRESHOLD):
            if not len(active := active[active + offset < ends[active]]):
                return
            self._tally(members[active], members[active + offset])

    def _search_crowd(self, members: np.ndarray) -> None:
        """Search a long posting list that cannot be split further, typically a large cluster of near duplicates.

        Most members quickly merge into one component, where further comparisons are redundant. Only postings outside
        the largest component are compared with the rest.
        """
        members = np.sort(members)
        self._search_short(np.zeros(len(members), int), members)
        while len(members) > 1:
            _, components, sizes = np.unique(
                self._roots(members), return_inverse=True, return_counts=True
            )
            if not len(outside_largest := np.flatnonzero(components != sizes.argmax())):
                return
            probes = outside_largest[
                :: math.ceil(len(outside_largest) * len(members) / _PAIRS_PER_BATCH)
            ]
            self._tally(*np.broadcast_arrays(members[probes, None], members))
            members = np.delete(members, probes)

    def _tally(self, left: np.ndarray, right: np.ndarray) -> None:
        """Filter pairs by their number of matching bytes, then union those within the maximum Hamming distance."""
        differences = (self._prints[left] ^ self._prints[right]).ravel().view(np.uint64)
        n_shared = np.bitwise_count((differences.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(n_shared >= self._min_shared)
        verified = candidates[
            np.bitwise_count(differences[candidates]) <= self._max_distance
        ]
        self._unite(left.flat[verified], right.flat[verified])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while not np.array_equal(ancestors := self._parents[roots], roots):
            self._parents[roots] = self._parents[ancestors]
            roots = self._parents[ancestors]
        self._parents[nodes] = roots
        return roots
