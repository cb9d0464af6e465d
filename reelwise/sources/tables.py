"""Typed Parquet tables with one row per key."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.operators.keyed import deduplicate_by_key, semi_join
from reelwise.session import inline_table
from reelwise.sources.commits import Commit, CommitLog
from reelwise.sources.files import Location, write_searchable

# Internal columns: the generation that wrote a row, and a flag that is false for tombstones.
GENERATION = "_generation"
_PRESENT = "_present"

# Commits between small-file compactions, and the maximum number of changed keys to broadcast as 8-byte hashes.
MERGE_EVERY = 16
MAX_BROADCAST_KEYS = 2_000_000

# Every commit stores the table spec in this file, so a table can be opened by name alone.
_SPEC_FILE = "_spec.json"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key. Deduplication keeps the row with the highest ``precedence``; nulls sort lowest."""

    name: str
    schema: str
    key: tuple[str, ...]
    precedence: tuple[str, ...] = (GENERATION,)


MOVIES = TableSpec(
    "movies", "movie_id bigint, title string, genres array<string>", ("movie_id",)
)
LINKS = TableSpec(
    "links", "movie_id bigint, imdb_id bigint, tmdb_id bigint", ("movie_id",)
)
RATINGS = TableSpec(
    "ratings",
    "user_id bigint, movie_id bigint, rating float, rated_at timestamp",
    key=("user_id", "movie_id"),
    precedence=("rated_at", GENERATION, "rating"),
)
TAGS = TableSpec(
    "tags",
    "user_id bigint, movie_id bigint, tag_text string, tagged_at timestamp",
    key=("user_id", "movie_id", "tag_text"),
    precedence=("tagged_at",),
)
DATASET_TABLES = (MOVIES, LINKS, RATINGS, TAGS)


class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    An upsert writes only the incoming rows, so its cost is independent of table size. Reads
    deduplicate by key, and ``compact`` removes that overhead. Every write is atomic.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.log = CommitLog(spark, path)
        self._schema = StructType.fromDDL(spec.schema)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.log.version() > 0

    def has_applied(self, token: str) -> bool:
        """Return whether ``token`` is among the most recently committed idempotency tokens."""
        return token in self.log.manifest().tokens

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or from rows that are unique by key."""
        if not self.exists():
            self.replace(rows)

    def replace(self, rows: DataFrame | None) -> None:
        """Overwrite the table with rows that are unique by key, or truncate it if ``rows`` is None."""
        version = self.log.version() + 1
        self._write(
            self._scan([]) if rows is None else self._stamp(rows, version),
            version,
            1,
            last_load=version,
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        remove: DataFrame | None = None,
        is_live: bool = False,
        token: str | None = None,
        is_unique: bool = False,
    ) -> None:
        """Insert or update rows by key.

        Keys in ``remove`` are deleted unless they also appear in ``rows``. Each upsert gets a new generation,
        except that consecutive ``is_live`` upserts share one, which makes them order-independent.
        A ``token`` makes the write idempotent. Set ``is_unique`` only if ``rows`` has no duplicate keys;
        it skips deduplication and avoids a shuffle.
        """
        if token and self.has_applied(token):
            return
        self._merge_small_writes()
        version = self.log.version() + 1
        last_load = (
            self.log.manifest().notes.get("last_load", version - 1)
            if is_live
            else version
        )
        generation = last_load + 1 if is_live else version
        changes = self._stamp(rows, generation)
        if remove is not None:
            if self.spec.precedence != (GENERATION,):
                raise ValueError(
                    "rows can be removed only from a table in which the last write wins"
                )
            tombstones = remove.select(
                *self.spec.key, F.lit(generation).alias(GENERATION)
            )
            changes = changes.unionByName(
                tombstones.withColumn(_PRESENT, F.lit(False)), allowMissingColumns=True
            )
        self._write(
            changes if is_unique else self._winners(changes),
            version,
            version,
            token,
            last_load=last_load,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned DataFrame."""
        return self._visible(self._resolve(self.log.live()))

    def last_write(self) -> DataFrame:
        """Return the latest commit's rows, one per key, whether or not they take precedence over existing rows."""
        return self._visible(self._scan(self.log.live()[-1:]))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return rows matching ``keys``, which has some or all key columns. Only matching rows are deduplicated."""
        live_commits = self.log.live()
        matched_df = semi_join(self._scan(live_commits), keys)
        return self._visible(
            matched_df if len(live_commits) == 1 else self._winners(matched_df)
        )

    def compact(self, min_changes: int = 0) -> None:
        """Rewrite the table as one base commit if at least ``min_changes`` rows were written since the last rewrite."""
        live_commits = self.log.live()
        if len(live_commits) > 1 and (
            not min_changes or self._scan(live_commits[1:]).count() >= min_changes
        ):
            self._write(
                self._resolve(live_commits).filter(F.col(_PRESENT)),
                live_commits[-1].version + 1,
                since=1,
            )

    def _merge_small_writes(self) -> None:
        """Compact the last 16 versions at every 16th, the last 256 at every 256th, etc., excluding the base commit."""
        version = self.log.version() + 1
        span = 1
        while version % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        recent_commits = (
            [commit for commit in self.log.live()[1:] if commit.since > version - span]
            if span > 1
            else []
        )
        if len(recent_commits) > 1:
            self._write(
                self._winners(self._scan(recent_commits)),
                version,
                since=recent_commits[0].since,
            )

    def _resolve(self, live_commits: Sequence[Commit]) -> DataFrame:
        if len(live_commits) <= 1:
            return self._scan(live_commits)
        base = self._scan(live_commits[:1])
        changes = self._scan(live_commits[1:])
        if changes.count() > MAX_BROADCAST_KEYS:
            # Keys are unique within a commit, so map-side aggregation would only widen the rows. Range partitioning
            # keeps adjacent keys together, which compresses far better than hash partitioning.
            return self._winners(
                base.unionByName(changes).repartitionByRange(*self.spec.key)
            )
        # With few changes, broadcast their key hashes so unchanged rows avoid a shuffle. A hash collision
        # only sends an extra row through deduplication and does not affect the result.
        key_hash = F.xxhash64(*self.spec.key)
        changed_hashes = F.broadcast(changes.select(key_hash.alias("_changed")))
        is_changed = key_hash == F.col("_changed")
        merge_candidates = base.join(
            changed_hashes, is_changed, "left_semi"
        ).unionByName(changes)
        return base.join(changed_hashes, is_changed, "left_anti").unionByName(
            self._winners(merge_candidates)
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self.spec.schema}, {GENERATION} bigint, {_PRESENT} boolean"
        if not commits:
            return inline_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )

    def _stamp(self, rows: DataFrame, generation: int) -> DataFrame:
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self._schema]
        return rows.select(
            *typed_cols,
            F.lit(generation).cast("bigint").alias(GENERATION),
            F.lit(True).alias(_PRESENT),
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            rows, self.spec.key, [*self.spec.precedence, _PRESENT]
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col(_PRESENT)).select(self._schema.names)

    def _write(
        self,
        rows: DataFrame,
        version: int,
        since: int,
        token: str | None = None,
        **metadata: int,
    ) -> None:
        with self.log.commit(version, since, token, **metadata) as path:
            write_searchable(rows, self.spec.key, path)
            Location(self.spark, f"{path}/{_SPEC_FILE}").write_text(
                json.dumps(asdict(self.spec))
            )


@dataclass(frozen=True)
class Namespace:
    """A directory of keyed tables, each in a subdirectory named after the table."""

    spark: SparkSession
    path: str

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the table for ``spec``. It reads as empty until the first write."""
        return KeyedTable(self.spark, f"{self.path}/{spec.name}", spec)

    def open(self, name: str) -> KeyedTable:
        """Open an existing table using the spec stored in its latest commit."""
        commits = CommitLog(self.spark, f"{self.path}/{name}").live()
        if not commits:
            raise FileNotFoundError(f"{self.path} holds no table named {name}")
        raw_spec = json.loads(
            Location(self.spark, f"{commits[-1].path}/{_SPEC_FILE}").read_text()
        )
        return self.table(
            TableSpec(
                name,
                raw_spec["schema"],
                tuple(raw_spec["key"]),
                tuple(raw_spec["precedence"]),
            )
        )
