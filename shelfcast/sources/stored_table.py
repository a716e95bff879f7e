"""A versioned Parquet table with atomic partition updates, for incremental and streaming jobs.

Overwriting partitions in place would leave a partially updated table after a failure. Instead,
each update writes its rows to a new directory and then commits a small version file that lists
the table's directories and the ID of its latest load.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_of
from shelfcast.sources.files import Folder
from shelfcast.sources.key_rule import MergeRule
from shelfcast.sources.series_table import repartition_if_large

UNDATED_PARTITION = "undated"
# A partition's directories are compacted once this many are in the same compaction tier.
FOLDERS_PER_MERGE = 8
# Number of recent versions that stay readable while a run keeps updating the table.
VERSIONS_KEPT = 10
_MIN_DAYS_PER_MONTH = 28
_KEYS_TO_FILTER_BY = 2000


def month_label(date: Column | str) -> Column:
    """Return the month partition value (yyyy-MM) for ``date``, or ``UNDATED_PARTITION`` if null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED_PARTITION))


def collect_months(rows: DataFrame, date: Column | str) -> set[str]:
    """Collect the distinct month partitions of ``rows``. The date range bounds the result size."""
    month_starts_df = rows.select(F.trunc(date, "month").alias("first")).distinct()
    return {
        month for (month,) in month_starts_df.select(month_label("first")).collect()
    }


def expand_months(months: Collection[str], days: int) -> set[str]:
    """Extend ``months`` forward to cover ``days`` more days, or backward if it is negative."""
    max_offset = int(math.copysign(math.ceil(abs(days) / _MIN_DAYS_PER_MONTH), days))
    offsets = range(min(max_offset, 0), max(max_offset, 0) + 1)
    return {
        str(np.datetime64(month) + offset) for month in months for offset in offsets
    }


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    ddl: str = ""
    last_load: str | None = None
    rule: dict | None = None
    folders_by_part: dict[str, list[str]] = field(default_factory=dict)

    @property
    def file(self) -> str:
        return f"version-{self.number:010d}.json"

    @property
    def entries(self) -> set[str]:
        return {self.file}.union(*self.folders_by_part.values())


class StoredTable:
    """A versioned table at ``path`` that supports a single writer at a time.

    It is partitioned by the month of ``date``, or by the key buckets of ``rule``. With a rule,
    changes to a key are append-only and are merged on read or during compaction. The rule is
    persisted in the table metadata, so readers don't need to supply it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date: Column | str | None = None,
        rule: MergeRule | None = None,
    ):
        self.spark = spark
        self.date = F.lit(None).cast("date") if date is None else date
        self._folder = Folder(spark, path)
        version_files = self._folder.names("version-*.json")
        self._version = _TableVersion(
            **(self._folder.read_json(version_files[-1]) if version_files else {})
        )
        self._recent = deque([self._version], VERSIONS_KEPT)
        self.rule = MergeRule(**self._version.rule) if self._version.rule else rule

    @property
    def part(self) -> Column:
        """The expression for a row's partition value."""
        return self.rule.bucket if self.rule else month_label(self.date)

    @property
    def version(self) -> int:
        """The current version number, which increases with every commit."""
        return self._version.number

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self.version > 0

    @property
    def parts(self) -> list[str]:
        """The sorted values of the non-empty partitions."""
        return sorted(
            part for part, names in self._version.folders_by_part.items() if names
        )

    @property
    def last_load(self) -> str | None:
        """The most recently committed load ID, if any."""
        return self._version.last_load

    def has_load(self, load_id: str | None) -> bool:
        """Check whether ``load_id`` is the latest load, the only one a restart can replay."""
        return load_id is not None and load_id == self.last_load

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current Parquet directories of ``partitions`` (all by default)."""
        return self._paths(self._holding(partitions))

    def superseded(self) -> list[str]:
        """List paths the current version doesn't reference. A run only deletes its own files."""
        entries = self._folder.names("{rows,version}-*")
        return [
            self._folder.child(name)
            for name in entries
            if name not in self._version.entries
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of ``partitions`` (all by default), valid for the next few updates."""
        return self._combined(self._scan(self._holding(partitions)))

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows matching ``lookup_df`` on the bucket columns, scanning only their buckets.

        Files are sorted by those columns, so a lookup of a few keys also skips most of each bucket.
        """
        join_keys = self.rule.bucket_columns
        keys_df = lookup_df.select(*join_keys).distinct()
        key_rows = keys_df.select(*join_keys, self.part).take(_KEYS_TO_FILTER_BY + 1)
        if len(key_rows) > _KEYS_TO_FILTER_BY:
            buckets = [
                bucket for (bucket,) in keys_df.select(self.part).distinct().collect()
            ]
            stored_df = self._scan(self._holding(buckets))
        else:
            key_filter = all_of(
                F.col(name).isin({row[name] for row in key_rows}) for name in join_keys
            )
            stored_df = self._scan(self._holding({row[-1] for row in key_rows})).where(
                key_filter
            )
        return self._combined(
            repartition_if_large(
                stored_df.join(keys_df, join_keys, "left_semi"), join_keys
            )
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append ``rows``, unless ``load_id`` is the most recently committed load."""
        if not self.has_load(load_id):
            self.replace([], rows, load_id)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        load_id: str | None = None,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Atomically drop the rows in ``partitions``, add ``rows`` and record ``load_id``.

        ``retained_df`` holds existing rows of those partitions to copy over without a shuffle.
        Tiered compaction runs afterwards, so each row is rewritten a logarithmic number of times.
        """
        self._write(rows, self._holding(partitions), 0, load_id, retained_df)
        tier = 0
        while folders_to_compact := self._crowded(tier):
            tier += 1
            self._write(
                self._combined(self._scan(folders_to_compact)), folders_to_compact, tier
            )

    def _holding(self, partitions: Collection[str] | None) -> dict[str, list[str]]:
        folders = self._version.folders_by_part
        return {
            part: names
            for part, names in folders.items()
            if partitions is None or part in partitions
        }

    def _crowded(self, tier: int) -> dict[str, list[str]]:
        tier_folders = {
            part: [name for name in names if name.startswith(f"rows-{tier}-")]
            for part, names in self._version.folders_by_part.items()
        }
        return {
            part: names
            for part, names in tier_folders.items()
            if len(names) >= FOLDERS_PER_MERGE
        }

    def _paths(self, folders: Mapping[str, list[str]]) -> list[str]:
        return [
            self._folder.child(f"{name}/_part={part}")
            for part in folders
            for name in folders[part]
        ]

    def _scan(self, folders: Mapping[str, list[str]]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored at {self._folder.uri}")
        reader = self.spark.read.schema(self._version.ddl).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*self._paths(folders))

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self.rule.combine(rows) if self.rule else rows

    def _write(
        self,
        rows: DataFrame,
        dropped_folders: Mapping[str, list[str]],
        tier: int,
        load_id: str | None = None,
        retained_df: DataFrame | None = None,
    ) -> None:
        new_folder = self._folder.new_name(f"rows-{tier}")
        old_version = self._version
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        output_df = rows.withColumn("_part", self.part).hint("rebalance", "_part")
        if retained_df is not None:
            output_df = output_df.unionByName(
                retained_df.withColumn("_part", self.part)
            )
        if self.rule:
            output_df = output_df.sortWithinPartitions(
                "_part", *self.rule.bucket_columns
            )
        output_df.write.partitionBy("_part").parquet(self._folder.child(new_folder))

        folders = {
            part: [name for name in names if name not in dropped_folders.get(part, ())]
            for part, names in old_version.folders_by_part.items()
        }
        for name in self._folder.names(f"{new_folder}/_part=*"):
            folders.setdefault(name.removeprefix("_part="), []).append(new_folder)
        ddl = rows.schema.toNullable().toDDL()
        rule = self.rule and asdict(self.rule)
        new_version = _TableVersion(
            old_version.number + 1, ddl, load_id or old_version.last_load, rule, folders
        )
        self._folder.publish_json(new_version.file, asdict(new_version))
        self._version = new_version
        self._recent.append(new_version)
        self._folder.discard_own(
            but=set().union(*(version.entries for version in self._recent))
        )
