"""Compare the distributed operators with brute-force results on every size-dependent code path."""

import random
from collections import Counter
from datetime import UTC, datetime
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.model.factors import VECTOR_SCHEMA
from reelwise.operators.arrays import in_chunks
from reelwise.operators.cooccurrence import count_cooccurrences
from reelwise.operators.lookback import max_in_lookback
from reelwise.operators.neighbours import approximate_neighbours
from reelwise.operators.ranking import Ranker
from reelwise.operators.sessions import changed_sessions, merge_visits
from reelwise.operators.sizing import collect_if_small
from reelwise.operators.versions import to_versions
from tests.comparing import assert_tables_equal, collect_sorted_rows

RANKER_PATHS = pytest.mark.parametrize(
    "limits",
    [{}, {"max_broadcast_values": 0, "block_values": 30}],
    ids=["broadcast", "blocks"],
)


def tied_vectors(seed, count):
    """Generate 3-dimensional vectors keyed by random ids, using small integer values so that most scores tie."""
    rng = random.Random(seed)
    return {
        key: [float(rng.randint(-1, 2)) for _ in range(3)]
        for key in rng.sample(range(-50, 2**40), count)
    }


def expected_top_k(queries, candidates, k, excluded=()):
    rows = []
    for query, vector in queries.items():
        eligible = [
            (-np.dot(vector, other), key)
            for key, other in candidates.items()
            if (query, key) not in excluded
        ]
        rows += [
            (query, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(eligible)[:k], start=1)
        ]
    return sorted(rows)


def at(epoch_s):
    return datetime.fromtimestamp(epoch_s, UTC)


@RANKER_PATHS
@pytest.mark.parametrize("k", [4, 100])
def test_item_and_user_rankings_match_brute_force(table, configure, limits, k):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    users = tied_vectors(1, 45)
    items = tied_vectors(2, 33)
    ranker = Ranker(table(VECTOR_SCHEMA, items.items()), 3, **limits)
    users_df = table(VECTOR_SCHEMA, users.items())
    assert collect_sorted_rows(
        ranker.best_items(users_df, k).drop("shelf")
    ) == expected_top_k(users, items, k)
    assert collect_sorted_rows(
        ranker.best_users(users_df, k).drop("shelf")
    ) == expected_top_k(items, users, k)


@RANKER_PATHS
def test_exclusions_are_applied_before_top_k(table, limits):
    users = tied_vectors(3, 34)
    items = tied_vectors(4, 33)
    excluded = [
        (user, item) for n, user in enumerate(users) for item in [*list(items)[:n], 999]
    ]
    ranker = Ranker(table(VECTOR_SCHEMA, items.items()), 3, **limits)
    top_k = ranker.best_items(
        table(VECTOR_SCHEMA, users.items()),
        5,
        table("id bigint, match_id bigint", excluded * 2),
    )
    assert collect_sorted_rows(top_k.drop("shelf")) == expected_top_k(
        users, items, 5, set(excluded)
    )


@RANKER_PATHS
def test_each_item_group_is_ranked_independently(table, limits):
    users = tied_vectors(5, 12)
    items = tied_vectors(6, 25)
    groups = {
        "all": items,
        "even": {key: vector for key, vector in items.items() if key % 2 == 0},
    }
    labelled_items = [
        (*item, label) for label, members in groups.items() for item in members.items()
    ]
    ranker = Ranker(
        table(f"{VECTOR_SCHEMA}, shelf string", labelled_items), 3, **limits
    )
    matches = ranker.best_items(table(VECTOR_SCHEMA, users.items()), 2)
    actual = collect_sorted_rows(matches, "shelf", "id", "rank", "match_id", "score")
    assert actual == [
        (label, *row)
        for label, members in groups.items()
        for row in expected_top_k(users, members, 2)
    ]


@pytest.mark.parametrize("max_block", [4096, 7], ids=["one block", "many blocks"])
def test_cooccurrence_counts_are_exact_when_one_user_likes_every_movie(
    table, max_block
):
    rng = random.Random(8)
    likes = {
        user: {0, *rng.sample(range(30), rng.randrange(6))} for user in range(80)
    } | {2**40: set(range(40))}
    like_counts = Counter(movie for movies in likes.values() for movie in movies)
    pair_counts = Counter(
        pair for movies in likes.values() for pair in permutations(movies, 2)
    )
    likes_df = table(
        "user_id bigint, movie_id bigint",
        [(user, movie) for user in likes for movie in likes[user]],
    )
    expected = sorted(
        (a, b, n, like_counts[a], like_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )
    assert collect_sorted_rows(count_cooccurrences(likes_df, 2, max_block)) == expected


def test_neighbour_recall_stays_high_with_many_duplicate_vectors(table):
    vectors = np.random.default_rng(9).normal(size=(6000, 10)).astype(np.float32)
    vectors[:2000] = vectors[0]
    df = table(VECTOR_SCHEMA, [*enumerate(vectors.tolist()), (-1, [0.0] * 10)])
    neighbours = approximate_neighbours(df, 10, 5, stretch=256).toPandas()
    assert Counter(neighbours.id) == dict.fromkeys(range(6000), 5)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    fifth_best = np.array(
        [np.partition(unit_vectors @ vector, -6)[-6] for vector in unit_vectors]
    )
    in_exact_top_k = neighbours.score >= fifth_best[neighbours.id] - 1e-6
    assert in_exact_top_k[neighbours.id < 2000].all()
    assert in_exact_top_k[neighbours.id >= 2000].mean() >= 0.8


def test_neighbours_do_not_depend_on_parallelism(table, configure):
    df = table(
        VECTOR_SCHEMA,
        enumerate(np.random.default_rng(3).normal(size=(1500, 10)).tolist()),
    )
    baseline = approximate_neighbours(df, 10, 3, curves=2, stretch=100).toArrow()
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 13)
    assert_tables_equal(
        approximate_neighbours(df.repartition(5), 10, 3, curves=2, stretch=100),
        baseline,
    )


def test_pruning_preserves_rankings_including_niche_movies(table):
    rng = np.random.default_rng(4)
    movies = np.round(rng.normal(size=(1000, 4)) * rng.lognormal(size=(1000, 1))) * [
        1,
        1,
        1,
        0,
    ]
    users = np.round(rng.normal(size=(3000, 4))) * [1, 1, 1, 0]
    movies[-5:], users[-3:] = [0, 0, 0, 0.25], [0, 0, 0, 1]
    items, queries = (
        table(VECTOR_SCHEMA, enumerate(matrix.tolist())) for matrix in (movies, users)
    )
    pruned = Ranker(items, 4, prune=True).best_items(queries, 5)
    assert_tables_equal(pruned, Ranker(items, 4).best_items(queries, 5))
    assert collect_sorted_rows(pruned.where("id = 2999"), "match_id") == [
        (movie,) for movie in range(995, 1000)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(1, 2), st.integers(1, 3), st.integers(-20, 20)),
            min_size=1,
        )
    )
)
def test_sessions_do_not_depend_on_event_batching(batches):
    visit_dtype = [
        (name, "<i8")
        for name in ("user_id", "movie_id", "n_events", "first_us", "last_us")
    ]
    state, sessions = np.zeros(0, visit_dtype), set()
    for batch in batches:
        events = np.array(
            [(user, movie, 1, ts * 10**6, ts * 10**6) for user, movie, ts in batch],
            visit_dtype,
        )
        merged = merge_visits(
            np.concatenate([state, merge_visits(events, gap_s=3)]), gap_s=3
        )
        removed, added = changed_sessions(state, merged)
        state = merged
        sessions = sessions - set(removed.tolist()) | set(added.tolist())

    runs = []
    for user, ts, movie in sorted(
        (user, ts, movie) for batch in batches for user, movie, ts in batch
    ):
        if not runs or runs[-1][-1][0] != user or ts - runs[-1][-1][1] > 3:
            runs.append([])
        runs[-1].append((user, ts, movie))
    assert sessions == {
        (
            run[0][0],
            run[0][1] * 10**6,
            run[-1][1] * 10**6,
            len(run),
            len({movie for *_, movie in run}),
        )
        for run in runs
    }


def test_lookback_join_returns_max_within_inclusive_bounds(table):
    rng, lookback_s = random.Random(10), 300
    probes = [
        (probe_id, rng.randrange(3), rng.randrange(-600, 2500))
        for probe_id in range(400)
    ]
    candidates = [
        (rng.randrange(1000), rng.randrange(2), rng.randrange(-600, 2500))
        for _ in range(40)
    ]
    boundaries = [
        (key, ts + lag)
        for _, key, ts in candidates
        for lag in (-1, 0, 0, lookback_s, lookback_s + 1)
    ]
    probes += [
        (probe_id, *boundary) for probe_id, boundary in enumerate(boundaries, start=400)
    ]
    expected = []
    for probe_id, key, ts in probes:
        in_window = [
            value
            for value, row_key, row_ts in candidates
            if row_key == key and 0 <= ts - row_ts <= lookback_s
        ]
        expected += [(probe_id, max(in_window))] if in_window else []

    def make_df(value_col, rows):
        return table(
            f"{value_col} int, key int, at timestamp",
            [(value, key, at(ts)) for value, key, ts in rows],
        )

    joined = max_in_lookback(
        make_df("probe", probes),
        make_df("offer", candidates * 2),
        ["key"],
        "at",
        "offer",
        lookback_s,
    )
    assert collect_sorted_rows(joined, "probe", "offer") == expected


def test_versions_span_day_boundaries(table):
    rng = random.Random(11)
    timestamps = [
        day * 86400 + second for day in range(-3, 25) for second in (0, 1, 86399)
    ]
    records = [
        (key, rng.choice(timestamps), rng.choice([1] * key + [2]))
        for key in range(8)
        for _ in range(60)
    ]
    expected = []
    for key in range(8):
        max_by_ts = dict(
            sorted((ts, value) for row_key, ts, value in records if row_key == key)
        )
        starts = [next(run) for _, run in groupby(max_by_ts, key=max_by_ts.get)]
        intervals = zip(starts, [*starts[1:], None])
        expected += [
            (key, version, max_by_ts[start], start, end)
            for version, (start, end) in enumerate(intervals, 1)
        ]
    df = table(
        "key int, at timestamp, value int",
        [(key, at(ts), value) for key, ts, value in records],
    )
    assert collect_sorted_rows(to_versions(df, ["key"], "at", "value")) == expected


def test_collect_if_small_returns_all_rows_or_none(spark):
    assert len(collect_if_small(spark.range(5), 5)) == 5
    assert collect_if_small(spark.range(6), 5) is None


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5), st.integers(1, 8))
def test_rebatch_preserves_rows_and_never_splits_a_key(keys, batch_size, chunk_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    chunks = [
        chunk["key"].to_pylist()
        for chunk in in_chunks(iter(batches), chunk_size, unbroken="key")
    ]
    assert [key for chunk in chunks for key in chunk] == keys
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))
