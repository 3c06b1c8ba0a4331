"""A Parquet table with versioned commits, so that retried or failed writes are safe.

Each commit is a new directory that becomes visible only once Spark writes its ``_SUCCESS`` marker.
Nothing is renamed, overwritten or deleted, which makes the table safe on object stores. Only one
writer is supported at a time.

The cost of a commit depends on its row count, not on the table size. Consecutive commits of the
same compaction level are merged, so the number of active directories grows logarithmically.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.distributed.joins import KeyBloomFilter
from tillwatch.distributed.ordering import top_n_per_group
from tillwatch.sources import files

VERSION = "commit_version"
_ATTEMPT = "commit_attempt"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf".*/{VERSION}=(-?\d+)/{_ATTEMPT}=(?:change|(snapshot)|from(-?\d+))-\w+"
)
_COMMITS_PER_COMPACTION = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, order=True)
class _Commit:
    """A commit directory that covers its own version and the preceding ``reach`` versions."""

    version: int
    reach: float
    folder: str

    @classmethod
    def at(cls, folder: str) -> _Commit:
        version, snapshot, first_version = _COMMIT_FOLDER_PATTERN.fullmatch(
            folder
        ).groups()
        version_span = (
            math.inf if snapshot else int(version) - int(first_version or version)
        )
        return cls(int(version), version_span, folder)


class StoredTable:
    """An append-only table, or an upsert table if ``keys`` are given.

    By default, the latest commit wins for each key. ``merge`` overrides this: it receives all
    stored rows for a set of keys and returns their current rows. Keys must not be null, and the
    rows within a commit must already be merged. If ``ordered_by`` is set, rows are sorted by that
    column on write so that filters on it can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        merge: Transform | None = None,
        ordered_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.ordered_by = ordered_by
        self._merge = merge
        self._schema: StructType | None = None
        self._in_use: list[_Commit] | None = None

    def forget(self) -> None:
        """Invalidate the cached commit list, which a writer otherwise loads once and maintains."""
        self._in_use = None

    def latest_version(self) -> int | None:
        """Return the version of the latest complete commit, or None if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def has_version(self, version: int) -> bool:
        """Return whether the table already includes the given version."""
        latest = self.latest_version()
        return latest is not None and version <= latest

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as ``version`` (by default the next one), unless already committed."""
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        version = next_version if version is None else version
        if version >= next_version:
            self._fold_recent()
            self._write(df, version, "change")

    def read(self, updates: Column | None = None) -> DataFrame:
        """Return the current rows, shuffling and merging only keys found in multiple commits.

        Finding those keys requires a scan of the oldest commit. Writers that flag their updates can
        skip it by passing ``updates``, a predicate that is true for every later row whose key is in
        the first commit. It has no effect once that commit has been compacted.
        """
        self.forget()
        commits = self._commits()
        df = self._scan(commits)
        if len(commits) == 1 or not self.keys:
            return df.drop(VERSION)
        base = self._scan(commits[:1])
        deltas = self._scan(commits[1:])
        needs_merge = F.min(VERSION) < F.max(VERSION)
        if updates is not None and commits[0].reach == 0:
            candidates = deltas
            needs_merge = needs_merge | F.bool_or(updates)
        else:
            candidates = deltas.unionByName(
                KeyBloomFilter(deltas.select(*self.keys)).passing(base)
            )
        merge_flags = candidates.groupBy(*self.keys).agg(
            needs_merge.alias("_is_spread")
        )
        merge_filter = KeyBloomFilter(
            merge_flags.filter("_is_spread").select(*self.keys)
        )
        return (
            merge_filter.failing(df)
            .drop(VERSION)
            .unionByName(self._current(merge_filter.passing(df)))
        )

    def read_part(self, key_filter: Transform) -> DataFrame:
        """Return the current rows for the keys selected by ``key_filter``, merging only those."""
        commits = self._commits()
        df = key_filter(self._scan(commits))
        return self._current(df) if self.keys and len(commits) > 1 else df.drop(VERSION)

    def read_commit(self, version: int) -> DataFrame:
        """Return the rows written by a single commit."""
        commits = self._commits()
        if not any(
            (commit.version, commit.reach) == (version, 0) for commit in commits
        ):
            commits = self._complete()
        matches = [
            commit
            for commit in commits
            if (commit.version, commit.reach) == (version, 0)
        ]
        return self._scan(matches[-1:]).drop(VERSION)

    def compact(self) -> list[str]:
        """Fold all commits into one snapshot; returns the folders that are no longer read."""
        self.forget()
        commits = self._commits()
        if len(commits) > 1:
            self._write(self.read(), commits[-1].version, "snapshot")
        complete_commits = self._complete()
        active_commits = _select_covering_commits(complete_commits)
        return [
            commit.folder for commit in complete_commits if commit not in active_commits
        ]

    def _fold_recent(self) -> None:
        while (
            len(recent := self._commits()[-_COMMITS_PER_COMPACTION:])
            == _COMMITS_PER_COMPACTION
        ):
            oldest, newest = recent[0], recent[-1]
            if oldest.reach > newest.reach:
                return
            df = self._scan(recent)
            df = self._current(df) if self.keys else df.drop(VERSION)
            self._write(df, newest.version, f"from{oldest.version - oldest.reach}")

    def _current(self, df: DataFrame) -> DataFrame:
        if self._merge:
            return self._merge(df.drop(VERSION))
        return top_n_per_group(df, self.keys, [F.desc(VERSION)]).drop(VERSION)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = (
            f"{self.folder}/{VERSION}={version}/{_ATTEMPT}={kind}-{uuid.uuid4().hex}"
        )
        commits = [*self._commits(), _Commit.at(folder)]
        if self.ordered_by:
            df = (df.sortWithinPartitions if kind == "change" else df.sort)(
                self.ordered_by
            )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)
        self._schema, self._in_use = df.schema, _select_covering_commits(commits)

    def _complete(self) -> list[_Commit]:
        markers = files.matching(
            self.spark, f"{self.folder}/{VERSION}=*/{_ATTEMPT}=*/_SUCCESS"
        )
        folders = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return sorted(
            map(_Commit.at, filter(_COMMIT_FOLDER_PATTERN.fullmatch, folders))
        )

    def _commits(self) -> list[_Commit]:
        if self._in_use is None:
            self._in_use = _select_covering_commits(self._complete())
        return self._in_use

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        if self._schema is None:
            self._schema = self.spark.read.parquet(commits[-1].folder).schema
        schema = (
            StructType(list(self._schema)).add(VERSION, "long").add(_ATTEMPT, "string")
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*(commit.folder for commit in commits)).drop(_ATTEMPT)


def _select_covering_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return commits that cover each version once, oldest first, preferring compacted ones."""
    selected: list[_Commit] = []
    for commit in sorted(commits, reverse=True):
        if not selected or commit.version < selected[-1].version - selected[-1].reach:
            selected.append(commit)
    return selected[::-1]
