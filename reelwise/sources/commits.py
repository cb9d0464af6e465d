"""Atomic writes to a directory on a file system or object store.

Each write goes to its own directory and is committed by creating an empty marker file. Nothing is renamed,
overwritten or deleted, so an interrupted write cannot corrupt data and concurrent readers are unaffected.

Each commit also stores a small manifest of the live commits. Readers and writers need only the latest
manifest, so their cost does not grow with the commit history.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from reelwise.sources.files import Location, NumberedFolder

_MANIFEST_FILE = "_manifest.json"

# A stream replays only its last batch, so a few idempotency tokens are enough to detect a replay.
_MAX_RETAINED_TOKENS = 64


class Commit(NamedTuple):
    """A committed write covering versions ``since`` through ``version``."""

    version: int
    since: int
    token: str
    name: str
    path: str


@dataclass(frozen=True)
class Manifest:
    """The state after a commit: live commit names, recent idempotency tokens and numeric metadata from writers."""

    live: Sequence[str] = ()
    tokens: Sequence[str] = ()
    notes: Mapping[str, int] = field(default_factory=dict)


class CommitLog:
    """A log of versioned commits to one directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)
        self._markers = NumberedFolder(self.folder / "commits")

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self._parse(name) for name in self._markers.newest_first()][::-1]

    def find(self, version: int) -> Commit | None:
        """Return the commit with this version, if any, without listing older commits."""
        candidates = (
            commit
            for commit in map(self._parse, self._markers.newest_first())
            if commit.version <= version
        )
        candidate = next(candidates, None)
        return candidate if candidate and candidate.version == version else None

    def manifest(self) -> Manifest:
        """Return the latest manifest, rebuilding it from commit markers for directories that predate manifests."""
        if (name := next(self._markers.newest_first(), None)) is None:
            return Manifest()
        if (manifest_file := self.folder / f"data/{name}/{_MANIFEST_FILE}").exists():
            return Manifest(**json.loads(manifest_file.read_text()))
        return reduce(self._after, self.history(), Manifest())

    def live(self) -> list[Commit]:
        """Return the commits that have not been superseded, oldest first."""
        return [self._parse(name) for name in self.manifest().live]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return next(
            (self._parse(name).version for name in self._markers.newest_first()), 0
        )

    def obsolete_paths(self) -> list[str]:
        """List data directories and markers that new readers no longer need, for a retention job to delete later."""
        live = self.live()
        obsolete = [
            commit
            for commit in self.history()
            if commit not in live and commit.version < live[-1].version
        ]
        return sorted(
            path
            for commit in obsolete
            for path in (self._markers.place(commit.name).path, commit.path)
        )

    @contextmanager
    def commit(
        self, version: int, since: int, token: str | None = None, **metadata: int
    ) -> Iterator[str]:
        """Yield a new output path and commit it if the ``with`` block exits without an error."""
        pending_commit = self._parse(
            f"{version:010d}-{since:010d}-{uuid4().hex[:12]}-{token or ''}"
        )
        yield pending_commit.path
        previous = self.manifest()
        if previous.live and self._parse(previous.live[-1]).version >= version:
            raise RuntimeError(
                f"another job has written to {self.folder.path} in the meantime"
            )
        manifest = self._after(previous, pending_commit, **metadata)
        (self.folder / f"data/{pending_commit.name}/{_MANIFEST_FILE}").write_text(
            json.dumps(asdict(manifest))
        )
        self._markers.place(pending_commit.name).write_text("")

    def _after(self, previous: Manifest, commit: Commit, **metadata: int) -> Manifest:
        live = [
            *(
                name
                for name in previous.live
                if self._parse(name).version < commit.since
            ),
            commit.name,
        ]
        tokens = (
            [*previous.tokens, commit.token][-_MAX_RETAINED_TOKENS:]
            if commit.token
            else previous.tokens
        )
        return Manifest(live, tokens, {**previous.notes, **metadata})

    def _parse(self, name: str) -> Commit:
        version, since, _attempt, token = name.split("-", 3)
        return Commit(
            int(version), int(since), token, name, f"{self.folder.path}/data/{name}"
        )
