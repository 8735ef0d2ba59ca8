"""Versioned outputs with atomic commits, so an interrupted job never exposes partial results to readers.

Each version is a directory such as ``v000001-<label>``. It is committed once its ``_COMMITTED`` marker exists,
which is written last. Nothing is overwritten, renamed or deleted, so the protocol is also safe on object stores.
Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from tastemap.sources import files
from tastemap.workspace import working_files

# Random ids have no repeated sequences for Snappy to compress, but zstd's entropy coding exploits their small alphabet.
COMPRESSION = "zstd"

_COMMIT_MARKER = "_COMMITTED"
_LABEL_PATTERN = r"[\w.-]+"
_VERSION_FOLDER_PATTERN = re.compile(rf"v(\d+)-({_LABEL_PATTERN})")


@dataclass(frozen=True)
class Version:
    """A single version of an output: a directory of Parquet tables and small JSON documents."""

    spark: SparkSession = field(repr=False, compare=False)
    root: str
    number: int
    label: str

    @property
    def name(self) -> str:
        """The name of the version directory."""
        return f"v{self.number:06d}-{self.label}"

    @property
    def path(self) -> str:
        """The full path of the version directory."""
        return f"{self.root}/{self.name}"

    def write_table(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(f"{self.path}/{name}", compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def write_counted(
        self, df: DataFrame, name: str = "table"
    ) -> tuple[DataFrame, int]:
        """Like :meth:`write_table`, but also return the row count, computed in the same pass."""
        observation = Observation()
        return (
            self.write_table(df.observe(observation, count("*").alias("n")), name),
            observation.get["n"],
        )

    def read_table(self, name: str = "table") -> DataFrame:
        """Read a table written by :meth:`write_table`."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def write_json(self, content: dict, name: str = "report") -> None:
        """Write a small JSON document, such as run metrics."""
        files.write_text(
            self.spark, f"{self.path}/{name}.json", json.dumps(content, indent=2) + "\n"
        )

    def read_json(self, name: str = "report") -> dict:
        """Read a document written by :meth:`write_json`."""
        return json.loads(files.read_text(self.spark, f"{self.path}/{name}.json"))


Writer = Callable[[Version], object]


class VersionedFolder:
    """A versioned output directory. The latest committed version is the current one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first. Commit markers are checked lazily."""
        return filter(self._is_committed, self._listed())

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def begun(self) -> list[Version]:
        """Return all versions, including uncommitted ones from interrupted runs, newest first."""
        return list(self._listed())

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None``."""
        return next(self.newest_first(), None)

    def find(self, label: str) -> Version | None:
        """Return the latest committed version with the given label, or ``None``."""
        return next(
            filter(
                self._is_committed,
                (version for version in self._listed() if version.label == label),
            ),
            None,
        )

    def add(self, label: str, write: Writer) -> Version:
        """Create a version, populate it by calling ``write``, and commit it. Its temporary files are cleaned up."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        last_version = next(iter(self._listed()), None)
        version = self._begin(last_version.number + 1 if last_version else 1, label)
        with working_files(self.spark):
            write(version)
        files.write_text(self.spark, f"{version.path}/{_COMMIT_MARKER}", "")
        return version

    def add_once(self, label: str, write: Writer) -> Version:
        """Like :meth:`add`, but idempotent: skip the write if any committed version has this label."""
        return self.find(label) or self.add(label, write)

    def make_current(self, label: str, write: Writer) -> Version:
        """Like :meth:`add`, but skip the write if the current version already has this label."""
        current = self.latest()
        return current if current and current.label == label else self.add(label, write)

    def table_if_current(self, version: Version) -> DataFrame:
        """Return the ``table`` that reports a version's changes, or an empty DataFrame if it has been superseded."""
        return version.read_table().filter(lit(version == self.latest()))

    def read_all(self, schema: str) -> DataFrame:
        """Read the union of all committed versions' tables, for append-only outputs."""
        paths = [f"{version.path}/table" for version in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _begin(self, number: int, label: str) -> Version:
        return Version(self.spark, self.root, number, label)

    def _listed(self) -> Iterable[Version]:
        """List all versions, committed or not, newest first."""
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, self.root),
            ),
        )
        versions = [
            Version(self.spark, self.root, int(match[1]), match[2]) for match in matches
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _is_committed(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")


def publish(
    spark: SparkSession,
    output: str,
    inputs: Sequence[str],
    settings: object,
    write: Writer,
) -> Version:
    """Publish a job's result as the current version of ``output``.

    The version label is a hash of the input file fingerprint and the ``repr`` of the settings. Reruns are
    therefore idempotent: an interrupted run is retried and a completed run is skipped.
    """
    label = files.digest(files.fingerprint(spark, inputs), settings)
    return VersionedFolder(spark, output).make_current(label, write)
