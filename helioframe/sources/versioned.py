"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes before it writes, so a failure in between loses data. Here each write goes to a new
directory under ``data/``, and a commit file in ``commits/`` then lists the directories that make up the table.
Until that file exists, readers see the previous version. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helioframe.functions.clock import month_start
from helioframe.sources import folders
from helioframe.sources.tables import create_small_dataframe

# Number of same-generation directories in a partition that triggers compaction into the next generation.
FAN_IN = 8

_DEFAULT_PARTITION = "all"

Manifest = Mapping[str, list[str]]


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: the data directories per partition and the last committed batch ID."""

    version: int = 0
    batch_id: int = -1
    periods: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path``, optionally partitioned by the month of its ``month_of`` column.

    The partition value (``period``) is the first day of the month. Updates are append-only, so their cost depends
    only on their size. ``combine`` merges rows from different updates, e.g. by keeping the latest or by summing. It is
    applied on read and must accept its own output. It may merge across partitions only if ``across_periods`` is set.
    """

    spark: SparkSession
    path: str
    schema: str
    month_of: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    across_periods: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in the table schema."""
        return StructType.fromDDL(self.schema).names

    def latest(self) -> Commit:
        """Find the latest commit by exponential search (versions are contiguous). Version 0 is the empty table."""

        def is_missing(version: int) -> bool:
            return not folders.exists(
                self.spark, f"{self.path}/commits/{_commit_file_name(version)}"
            )

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not version:
            return Commit()
        return Commit(
            **json.loads(
                folders.read_text(
                    self.spark, f"{self.path}/commits/{_commit_file_name(version)}"
                )
            )
        )

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a restart."""
        return batch_id <= self.latest().batch_id

    def period(self) -> Column:
        """Return the expression for a row's partition value."""
        return (
            month_start(F.col(self.month_of))
            if self.month_of
            else F.lit(_DEFAULT_PARTITION)
        )

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        manifest = {
            name: dirs
            for name, dirs in self.latest().periods.items()
            if periods is None or name in periods
        }
        unmerged = self._unsettled(manifest)
        df = self.scan(
            {name: dirs for name, dirs in manifest.items() if name not in unmerged}
        )
        return df.union(self._combined(self.scan(unmerged))) if unmerged else df

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows and compact small writes as needed. Each row is rewritten once per generation."""
        self._write(self._combined(rows), {}, batch_id)
        for generation in count():
            partitions = self.latest().periods.items()
            candidates = {
                name: [d for d in dirs if d.startswith(f"{generation}-")]
                for name, dirs in partitions
            }
            to_compact = {
                name: dirs for name, dirs in candidates.items() if len(dirs) >= FAN_IN
            }
            if not to_compact:
                return
            self._write(
                self._combined(self.scan(to_compact)),
                to_compact,
                generation=generation + 1,
            )

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table contents with ``rows``."""
        self._write(self._combined(rows), self.latest().periods, batch_id)

    def consolidate(self) -> None:
        """Compact partitions with unmerged updates so that reading them needs only a plain scan."""
        if unmerged := self._unsettled(self.latest().periods):
            self._write(self._combined(self.scan(unmerged)), unmerged, generation=None)

    def scan(self, manifest: Manifest) -> DataFrame:
        """Read the directories listed in ``manifest`` without merging rows."""
        paths = [
            f"{self.path}/data/{d}/period={name}"
            for name, dirs in manifest.items()
            for d in dirs
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def new_folder(self, generation: int | None = None) -> str:
        """Return a new path for data partitioned by ``period``. Without a generation it is never auto-compacted."""
        return f"{self.path}/data/{'base' if generation is None else generation}-{uuid4().hex}"

    def commit(
        self, output_dir: str, dropped: Manifest, batch_id: int | None = None
    ) -> None:
        """Atomically add the data at a ``new_folder`` path and remove the ``dropped`` entries from the manifest."""
        previous = self.latest()
        manifest = {
            name: retained_dirs
            for name, dirs in previous.periods.items()
            if (retained_dirs := [d for d in dirs if d not in dropped.get(name, ())])
        }
        for name in self._periods_in(output_dir):
            manifest.setdefault(name, []).append(output_dir.rpartition("/")[2])
        commit = Commit(
            previous.version + 1,
            previous.batch_id if batch_id is None else batch_id,
            manifest,
        )
        commit_json = json.dumps(asdict(commit))
        folders.publish_text(
            self.spark,
            f"{self.path}/commits",
            _commit_file_name(commit.version),
            commit_json,
        )

    def superseded_paths(self) -> list[str]:
        """List data paths the current version does not reference. They can be deleted while no job is running."""
        manifest = self.latest().periods
        return [
            f"{self.path}/data/{dir_name}/period={period}"
            for dir_name in folders.list_names(self.spark, f"{self.path}/data")
            for period in self._periods_in(f"{self.path}/data/{dir_name}")
            if dir_name not in manifest.get(period, ())
        ]

    def _unsettled(self, manifest: Manifest) -> Manifest:
        """Return the partitions with rows from separate updates that ``combine`` may need to merge."""
        if self.across_periods:
            return (
                manifest
                if len({d for dirs in manifest.values() for d in dirs}) > 1
                else {}
            )
        return {
            name: dirs
            for name, dirs in manifest.items()
            if self.combine and len(dirs) > 1
        }

    def _combined(self, rows: DataFrame) -> DataFrame:
        return (self.combine(rows) if self.combine else rows).select(*self.columns)

    def _write(
        self,
        rows: DataFrame,
        dropped: Manifest,
        batch_id: int | None = None,
        generation: int | None = 0,
    ) -> None:
        output_df = rows.withColumn("period", self.period())
        output_dir = self.new_folder(generation)
        if self.month_of:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", "period").sortWithinPartitions(
                "period", self.month_of
            )
        output_df.write.partitionBy("period").parquet(output_dir)
        self.commit(output_dir, dropped, batch_id)

    def _periods_in(self, directory: str) -> list[str]:
        return [
            name.removeprefix("period=")
            for name in folders.list_names(self.spark, directory)
        ]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
