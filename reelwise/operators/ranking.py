"""Exact top-k by dot product, without materializing the cross join.

Scores are computed as small matrix products within each task, and only the top k are emitted. If the item
set is small enough, it is broadcast and the users are scanned once in place. Otherwise both sides
are split into blocks of bounded size, and the top-k results of all block pairs are merged.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.arrays import sorted_vectors, to_matrix, flatten_list_column
from reelwise.operators.keyed import top_per_group
from reelwise.operators.sizing import collect_if_small, repartition_if_small

# Maximum number of feature values to broadcast (32 MB), and the number of values per block above that limit.
MAX_BROADCAST_VALUES = 4_000_000
BLOCK_VALUES = 500_000

_SCORES_IN_CACHE = 1 << 17
_N_HIGH_NORM_ITEMS = 128
_MATCH_SCHEMA = "id bigint, shelf string, rank int, match_id bigint, score double"

ItemGroup = tuple[str, np.ndarray, np.ndarray]


class Matches(NamedTuple):
    """Parallel arrays of query row indices, candidate ids and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _ranks(sorted_rows: np.ndarray) -> np.ndarray:
    return np.arange(1, len(sorted_rows) + 1) - np.searchsorted(
        sorted_rows, sorted_rows
    )


def _concat_matches(parts: list[Matches]) -> Matches:
    return Matches(*(np.concatenate(arrays) for arrays in zip(*parts)))


def _round_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores.astype(np.float32) if decimals is None else scores.round(decimals)


def _top_k_matches(matches: Matches, k: int, decimals: int | None) -> Matches:
    """Return each query's top k matches in rank order, breaking ties by lowest id."""
    order = np.lexsort(
        (matches.ids, -_round_scores(matches.scores, decimals), matches.rows)
    )
    order = order[_ranks(matches.rows[order]) <= k]
    return Matches(*(array[order] for array in matches))


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top k scores, and overwrite those scores with -inf.

    Ties go to the leftmost column. For small k, k scans of scores in the CPU cache are as fast as a partial
    sort, and tie-breaking costs nothing extra.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(rows), k), dtype=np.intp)
    is_valid = np.empty((len(rows), k), dtype=bool)
    for position in range(k):
        columns[:, position] = best_columns = scores.argmax(axis=1)
        is_valid[:, position] = scores[rows, best_columns] > -np.inf
        scores[rows, best_columns] = -np.inf
    return is_valid.nonzero()[0], columns[is_valid]


def best_matches(
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    decimals: int | None = None,
    banned: tuple[np.ndarray, np.ndarray] | None = None,
) -> Matches:
    """Return the top k candidates for each query row.

    ``ids`` must be sorted ascending. ``banned`` holds the (candidate ids, query rows) to exclude, sorted by row.
    """
    banned_ids, banned_rows = banned or (ids[:0], ids[:0])
    banned_columns = np.searchsorted(ids, banned_ids).clip(max=len(ids) - 1)
    is_candidate = ids[banned_columns] == banned_ids
    banned_rows = banned_rows[is_candidate]
    banned_columns = banned_columns[is_candidate]

    transposed = np.ascontiguousarray(candidates.T)
    batch_size = max(8, _SCORES_IN_CACHE // len(ids))
    parts = []
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ transposed
        rounded = _round_scores(scores, decimals)
        banned_slice = slice(*np.searchsorted(banned_rows, [start, start + batch_size]))
        rounded[banned_rows[banned_slice] - start, banned_columns[banned_slice]] = (
            -np.inf
        )
        rows, columns = _pop_top_k(rounded, min(k, len(ids)))
        parts.append(Matches(rows + start, ids[columns], scores[rows, columns]))
    return _concat_matches(parts)


def pruned_matches(
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    decimals: int | None = None,
    banned: tuple[np.ndarray, np.ndarray] | None = None,
) -> Matches:
    """Return the same result as ``best_matches``, using an upper bound on the score to prune candidates per query.

    A candidate's score exceeds the centroid's by at most its distance from the centroid times the query norm
    (after Teflioudi et al., "LEMP", SIGMOD 2015). Scoring the farthest candidates first gives each query a lower
    bound on its k-th score, and thus a distance below which candidates can be skipped.
    """
    if banned or decimals is not None or len(ids) <= max(k, _N_HIGH_NORM_ITEMS):
        return best_matches(queries, ids, candidates, k, decimals, banned)
    centroid = candidates.mean(axis=0)
    distances = np.linalg.norm(candidates - centroid, axis=1)
    farthest_first = np.argsort(-distances)
    cutoffs = np.partition(
        queries @ candidates[farthest_first[: max(k, _N_HIGH_NORM_ITEMS)]].T, -k, axis=1
    )[:, -k]
    norms = np.linalg.norm(queries, axis=1).clip(min=1e-300)
    # The tolerance keeps every candidate that could tie once scores are rounded to float32.
    tolerance = 1e-6 * (distances.max() + np.linalg.norm(centroid))
    n_needed = np.searchsorted(
        -distances[farthest_first],
        tolerance - (cutoffs - queries @ centroid) / norms,
        "right",
    )
    # Batch together queries that need a similar number of candidates.
    depths = np.ceil(1.25 ** np.ceil(np.log(n_needed + 1) / np.log(1.25))).astype(int)
    parts = []
    for depth in np.unique(depths):
        rows = np.flatnonzero(depths == depth)
        candidate_indices = np.sort(farthest_first[:depth])
        batch_matches = best_matches(
            queries[rows], ids[candidate_indices], candidates[candidate_indices], k
        )
        parts.append(batch_matches._replace(rows=rows[batch_matches.rows]))
    matches = _concat_matches(parts)
    order = np.argsort(matches.rows, kind="stable")
    return Matches(*(array[order] for array in matches))


def _to_record_batch(
    query_ids: np.ndarray, shelf: str, matches: Matches
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": query_ids[matches.rows],
            "shelf": pa.repeat(shelf, len(matches.rows)),
            "rank": _ranks(matches.rows).astype(np.int32),
            "match_id": matches.ids,
            "score": matches.scores,
        }
    )


def _shelves(items: pa.Table) -> list[ItemGroup]:
    labels = items["shelf"].unique().to_pylist()
    return [
        (label, *sorted_vectors(items.filter(pc.equal(items["shelf"], label))))
        for label in labels
    ]


def _rank_shelves(
    queries: pa.RecordBatch, groups: list[ItemGroup], search: Callable[..., Matches]
) -> Iterator[pa.RecordBatch]:
    if not len(queries):
        return
    query_ids = queries["id"].to_numpy()
    matrix = to_matrix(queries["features"])
    banned = (
        flatten_list_column(queries["banned"])
        if "banned" in queries.column_names
        else None
    )
    for label, ids, candidates in groups:
        yield _to_record_batch(
            query_ids, label, search(matrix, ids, candidates, banned=banned)
        )


def _hash_to_block(id_column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _with_default_group(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        "id",
        "features",
        "shelf" if "shelf" in vectors.columns else F.lit("").alias("shelf"),
    )


class Ranker:
    """Ranks a set of items against any number of users. Build it once and reuse it across queries.

    Item and user rows have a unique ``id`` and a ``features`` vector of length ``rank``. Items may also have a
    ``shelf`` group label. Each group is then ranked separately, and ids only need to be unique within a group.

    Results have ``id``, ``shelf``, ``rank``, ``match_id`` and a double ``score``. Scores are compared as
    32-bit floats, or to ``decimals`` places if given, and ties go to the lower ``match_id``. ``prune`` does not
    affect results, but skips most of the scoring when a few items lie far from the rest.
    """

    def __init__(
        self,
        items: DataFrame,
        rank: int,
        decimals: int | None = None,
        max_broadcast_values: int = MAX_BROADCAST_VALUES,
        block_values: int = BLOCK_VALUES,
        prune: bool = False,
    ):
        self._search = partial(
            pruned_matches if prune else best_matches, decimals=decimals
        )
        self._items = _with_default_group(items)
        self._decimals = decimals
        self._block_rows = max(1, block_values // rank)
        collected = collect_if_small(self._items, max_broadcast_values // rank)
        self._shared = (
            None
            if collected is None
            else items.sparkSession.sparkContext.broadcast(_shelves(collected))
        )

    def best_items(
        self, users: DataFrame, k: int, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``k`` items, skipping the (``id``, ``match_id``) pairs in ``exclude``."""
        broadcast = self._shared
        search = partial(self._search, k=k)
        users = users.select("id", "features")
        if exclude is not None:
            # Keep only known items, so a user's exclusion list never exceeds the size of the broadcast or block.
            item_ids = self._items.select(F.col("id").alias("match_id"))
            exclude = exclude.join(
                item_ids if broadcast is None else F.broadcast(item_ids),
                "match_id",
                "left_semi",
            )
        if broadcast is None:
            return self._by_blocks(users, self._items, k, exclude)

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rank_shelves(batch, broadcast.value, search)

        users = repartition_if_small(users, "id")
        if exclude is not None:
            users = users.join(
                exclude.groupBy("id").agg(F.collect_set("match_id").alias("banned")),
                "id",
                "left",
            )
        return users.mapInArrow(rank_partition, _MATCH_SCHEMA)

    def best_users(self, users: DataFrame, k: int) -> DataFrame:
        """Return each item's top ``k`` users. Each task keeps a running top k and shuffles only those rows."""
        broadcast, decimals = self._shared, self._decimals
        users = users.select("id", "features")
        if broadcast is None:
            return self._by_blocks(
                self._items.select("id", "features"), _with_default_group(users), k
            )

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_matches: dict[str, list[Matches]] = {}
            for ids, candidates in (
                sorted_vectors(batch) for batch in batches if len(batch)
            ):
                for label, _, items in broadcast.value:
                    parts = [
                        *top_matches.get(label, []),
                        best_matches(items, ids, candidates, k, decimals),
                    ]
                    top_matches[label] = [
                        _top_k_matches(_concat_matches(parts), k, decimals)
                    ]
            for label, item_ids, _ in broadcast.value:
                yield from (
                    _to_record_batch(item_ids, label, matches)
                    for matches in top_matches.get(label, [])
                )

        return self._merged(
            repartition_if_small(users, "id").mapInArrow(rank_partition, _MATCH_SCHEMA),
            k,
        )

    def _by_blocks(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        search = partial(self._search, k=k)
        n_query_blocks, n_candidate_blocks = (
            max(1, math.ceil(side.count() / self._block_rows))
            for side in (queries, candidates)
        )

        def rank_block_pair(
            query_block: pa.Table, candidate_block: pa.Table
        ) -> pa.Table:
            groups = _shelves(candidate_block)
            parts = [
                part
                for batch in query_block.to_batches()
                for part in _rank_shelves(batch, groups, search)
            ]
            return pa.Table.from_batches(parts) if parts else pa.table({})

        queries = queries.withColumn(
            "query_block", _hash_to_block("id", n_query_blocks)
        )
        queries = queries.withColumn(
            "candidate_block", _explode_block_ids(n_candidate_blocks)
        )
        candidates = candidates.withColumn(
            "candidate_block", _hash_to_block("id", n_candidate_blocks)
        )
        candidates = candidates.withColumn(
            "query_block", _explode_block_ids(n_query_blocks)
        )
        if exclude is not None:
            per_block = exclude.groupBy(
                "id",
                _hash_to_block("match_id", n_candidate_blocks).alias("candidate_block"),
            )
            banned = per_block.agg(F.collect_set("match_id").alias("banned"))
            queries = queries.join(banned, ["id", "candidate_block"], "left")
        block_key = ["query_block", "candidate_block"]
        block_pairs = queries.groupBy(*block_key).cogroup(
            candidates.groupBy(*block_key)
        )
        return self._merged(block_pairs.applyInArrow(rank_block_pair, _MATCH_SCHEMA), k)

    def _merged(self, partial_top_k: DataFrame, k: int) -> DataFrame:
        rounded = (
            F.col("score").cast("float")
            if self._decimals is None
            else F.round("score", self._decimals)
        )
        top_k = top_per_group(
            partial_top_k, ["id", "shelf"], [rounded.desc(), "match_id"], k
        )
        return top_k.select(partial_top_k.columns)
