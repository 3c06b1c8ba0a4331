"""Publish sets of outputs atomically as versioned releases.

Each run writes its outputs to a new directory that is not yet visible to readers, then publishes a
small numbered manifest that points to it. The release with the highest number is the current one.
Until the manifest exists, readers see the complete previous release. Published files are immutable
and never move, so a reader can keep using the release it started with.

    <location>/manifests/000002.json
    <location>/releases/<time>-<id>/<output>/part-*

Only one publisher is supported at a time. A run whose release number is taken publishes nothing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources import files, sinks
from tillwatch.sources.errors import InputError, OccupiedOutputError
from tillwatch.sources.meter import QualityObserver, MetricsByTable

MANIFESTS, CONTENTS = "manifests", "releases"

_MANIFEST_NAME = re.compile(r"([0-9]+)\.json")


@dataclass(frozen=True)
class Release:
    """A published set of outputs."""

    spark: SparkSession
    location: str
    number: int
    manifest: Mapping[str, Any]

    @property
    def outputs(self) -> list[str]:
        """The sorted output names."""
        return sorted(self.manifest["outputs"])

    @property
    def facts(self) -> Mapping[str, Any]:
        """The run metadata recorded by the job."""
        return self.manifest["facts"]

    @property
    def rows_out(self) -> MetricsByTable:
        """The metrics collected while writing each output."""
        return self.manifest["rows_out"]

    def folder(self, name: str) -> str:
        """Return the directory that contains an output's files."""
        if name not in self.outputs:
            raise InputError(f"release {self.number} at {self.location} has no {name}")
        return f"{self.location}/{self.manifest['folder']}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read an output using the schema recorded in the manifest."""
        folder = self.folder(name)
        output = self.manifest["outputs"][name]
        schema = StructType.fromJson(output["schema"])
        return sinks.load(self.spark, folder, output["format"], schema)


class Releases:
    """Manages the releases stored at a location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def numbers(self) -> list[int]:
        """Return the published release numbers in ascending order, starting at 1."""
        names = files.list_names(self.spark, f"{self.location}/{MANIFESTS}")
        return sorted(
            int(match[1]) for match in map(_MANIFEST_NAME.fullmatch, names) if match
        )

    def numbered(self, number: int) -> Release:
        """Load the release with the given number."""
        if not files.exists(self.spark, self._manifest_path(number)):
            raise InputError(f"there is no release {number} at {self.location}")
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(number)))
        return Release(self.spark, self.location, number, manifest)

    def current(self) -> Release | None:
        """Return the latest release, or None if nothing has been published."""
        numbers = self.numbers()
        return self.numbered(numbers[-1]) if numbers else None

    def all(self) -> list[Release]:
        """Return all releases, oldest first."""
        return [self.numbered(number) for number in self.numbers()]

    def restore(self, number: int) -> Release:
        """Republish an earlier release under the next number without copying its data files."""
        return self.add(self.next_number(), self.numbered(number).manifest)

    @contextmanager
    def drafting(self) -> Iterator[DraftRelease]:
        """Yield a draft of the next release, deleting its files on exit unless it was published."""
        draft = DraftRelease(self)
        try:
            yield draft
        finally:
            draft.discard_unless_published()

    def next_number(self) -> int:
        """Return the next release number."""
        return max(self.numbers(), default=0) + 1

    def add(self, number: int, manifest: Mapping[str, Any]) -> Release:
        """Publish a manifest under ``number``. Raise ``OccupiedOutputError`` if it is taken."""
        try:
            files.create_text_file(
                self.spark, self._manifest_path(number), json.dumps(manifest)
            )
        except FileExistsError as error:
            message = f"another run has published release {number} at {self.location}"
            raise OccupiedOutputError(message) from error
        return Release(self.spark, self.location, number, manifest)

    def _manifest_path(self, number: int) -> str:
        return f"{self.location}/{MANIFESTS}/{number:06}.json"


class DraftRelease:
    """Staged outputs that are not yet visible to readers. Outputs may be written concurrently."""

    def __init__(self, releases: Releases) -> None:
        self._releases = releases
        self._number = releases.next_number()
        self._folder = f"{CONTENTS}/{files.unique_name()}"
        self._outputs: dict[str, dict] = {}
        self._meter = QualityObserver()

    def write(self, name: str, df: DataFrame, file_format: str = "csv") -> DataFrame:
        """Write an output as CSV, JSON or Parquet, and return a DataFrame that reads it back."""
        folder = f"{self._releases.location}/{self._folder}/{name}"
        sinks.save(self._meter.watch(name, df), folder, file_format)
        self._outputs[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        return sinks.load(df.sparkSession, folder, file_format, df.schema)

    def publish(self, **facts: Any) -> Release:
        """Publish all outputs atomically, with ``facts`` as JSON-serializable run metadata."""
        manifest = {
            "folder": self._folder,
            "facts": facts,
            "rows_out": self._meter.readings(),
            "outputs": self._outputs,
        }
        return self._releases.add(self._number, manifest)

    def discard_unless_published(self) -> None:
        """Delete this draft's directory unless the published manifest references it."""
        releases = self._releases
        manifest_exists = self._number in releases.numbers()
        if (
            not manifest_exists
            or releases.numbered(self._number).manifest["folder"] != self._folder
        ):
            files.discard(releases.spark, f"{releases.location}/{self._folder}")
