"""Incremental loading: detect the rows of a growing source that a stored table doesn't have yet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.lookups import Lookup, join_as_planned, plan_lookup_join
from shelfcast.sources.scratch import stage
from shelfcast.sources.series_table import repartition_if_large
from shelfcast.sources.stored_table import StoredTable

# Number of partitions that store a load's row hashes, bucketed by delivery.
_NUM_BUCKETS = 16
# A file counts as unchanged while these fields of Spark's file metadata stay the same.
_FILE_METADATA_FIELDS = ["file_path", "file_size", "file_modification_time"]


class LoadBatch(NamedTuple):
    """A load's name and its distinct rows, with the number of new occurrences in ``times``."""

    name: str
    rows: DataFrame

    def weighted(self, *measures: str) -> DataFrame:
        """Return the rows with each of the ``measures`` multiplied by ``times``."""
        dtypes = dict(self.rows.dtypes)
        return self.rows.withColumns(
            {
                name: (F.col(name) * F.col("times")).cast(dtypes[name])
                for name in measures
            }
        )


class DeliveryLog(StoredTable):
    """Log of the data loaded into a table: a summary of each delivery and its row hashes.

    Loads are numbered, and each writes its own partitions. The target table records the number of
    its last committed load. Partitions with a higher number come from an interrupted run and are
    overwritten, so no row is lost or counted twice.
    """

    @property
    def part(self) -> Column:
        return F.col("part")

    def next_load(
        self,
        df: DataFrame,
        delivery_cols: Sequence[str],
        table: StoredTable,
        cluster_by: Sequence[str] = (),
    ) -> LoadBatch | None:
        """Return the rows not yet loaded into ``table``, or None if it is up to date.

        A delivery is the set of rows with equal ``delivery_cols`` (null-safe), and may grow after
        it was loaded. New and unchanged deliveries are detected from the summary alone; row hashes
        are read only for those that have grown. Rows are never deleted, so ``df`` may omit any
        delivery that is known to be loaded, and the cost then depends only on the rows passed in.

        A large load is repartitioned on ``cluster_by``, such as the series keys, so that similar
        rows are colocated and compress well.
        """
        last_load = table.last_load or "0"
        if table.exists and not (self.exists and last_load.isdigit()):
            raise ValueError("the table wasn't filled through this log; build it anew")
        hash_cols = {
            "delivery": _hash_columns(delivery_cols),
            "digest": _hash_columns(df.columns),
        }
        incoming_df = df.withColumns(hash_cols | {"times": F.lit(1)})
        load_id = str(int(last_load) + 1)
        summary_df = self.read([f"{last_load}-summary"]) if table.exists else None
        # Hashes don't compress, so they are recomputed instead of being shuffled or staged.
        new_df = (
            _count_occurrences(df, cluster_by)
            if summary_df is None
            else self._beyond(incoming_df, summary_df, cluster_by)
        )
        new_df = stage(new_df.where(F.col("times") > 0).drop(*hash_cols)).withColumns(
            hash_cols
        )
        if table.exists and new_df.isEmpty():
            return None

        hash_partition = F.format_string(
            f"{load_id}-%s", F.pmod("delivery", F.lit(_NUM_BUCKETS))
        )
        new_summary_df = _summarize_deliveries(new_df).withColumn(
            "holder", hash_partition
        )
        new_summary_df = (
            new_summary_df
            if summary_df is None
            else new_summary_df.unionByName(summary_df.select(*new_summary_df.columns))
        )
        entries_df = new_df.select(
            "delivery", "digest", "times", hash_partition.alias("part")
        ).unionByName(
            new_summary_df.withColumn("part", F.lit(f"{load_id}-summary")),
            allowMissingColumns=True,
        )
        orphaned_partitions = [
            part for part in self.parts if part.startswith(f"{load_id}-")
        ]
        self.replace(
            [f"{int(last_load) - 1}-summary", *orphaned_partitions], entries_df
        )
        return LoadBatch(load_id, new_df.drop(*hash_cols))

    def _beyond(
        self, incoming_df: DataFrame, summary_df: DataFrame, cluster_by: Sequence[str]
    ) -> DataFrame:
        """Return the rows of new and changed deliveries, with their count delta in ``times``."""
        sums = [F.sum(name).alias(f"loaded_{name}") for name in ("times", "checksum")]
        loaded_df = summary_df.groupBy("delivery").agg(
            *sums, F.collect_set("holder").alias("holders")
        )
        is_unchanged = F.expr("times <=> loaded_times AND checksum <=> loaded_checksum")
        changed_df = stage(
            _summarize_deliveries(incoming_df)
            .join(loaded_df, "delivery", "left")
            .where(~is_unchanged)
        )
        changed_lookup = Lookup(changed_df.select("delivery"), ["delivery"], "inner")
        hot_keys = plan_lookup_join(incoming_df, changed_lookup)
        counts_df = _count_occurrences(
            join_as_planned(incoming_df, changed_lookup, hot_keys), cluster_by
        )
        hash_partitions = [
            part
            for (part,) in changed_df.select(F.explode("holders")).distinct().collect()
        ]
        if not hash_partitions:
            return counts_df
        logged_df = join_as_planned(
            self.read(hash_partitions).select("delivery", "digest", "times"),
            changed_lookup,
            hot_keys,
        )
        prior_counts_df = (
            logged_df.groupBy("digest")
            .agg(F.sum("times").alias("before"))
            .hint("merge")
        )
        delta = F.col("times") - null_to_zero("before")
        return (
            counts_df.join(prior_counts_df, "digest", "left")
            .withColumn("times", delta)
            .select(*counts_df.columns)
        )


class FileLog(StoredTable):
    """Log of the source files fully ingested into a table, and the deliveries in each file."""

    def take_in(
        self,
        df: DataFrame,
        source_path: str,
        delivery_cols: Sequence[str],
        update: Callable[[DataFrame], object],
    ) -> None:
        """Call ``update`` with the possibly new rows of ``df``, read from ``source_path``, if any.

        These are the rows of new and changed files, and of the files that share a delivery with
        them: the whole delivery is needed to tell a genuine duplicate from a redelivered row. No
        other file is opened. Files are logged after the update, so an interrupted run reprocesses
        them, and ``update`` must skip rows that are already loaded, as a ``DeliveryLog`` does.
        """
        if self.exists:
            logged_df = self.read()
            listing_df = self.spark.read.load(
                source_path, "binaryFile", recursiveFileLookup=True
            )
            changed_paths = _paths(
                listing_df.select(*_file_metadata_columns()).join(
                    logged_df, _FILE_METADATA_FIELDS, "left_anti"
                )
            )
            if not changed_paths:
                return
            entries_df = stage(
                _deliveries_per_file(
                    _filter_by_file_paths(df, changed_paths), delivery_cols
                )
            )
            df = _filter_by_file_paths(
                df,
                changed_paths
                | _paths(logged_df.join(entries_df, "delivery", "left_semi")),
            )
        else:
            entries_df = _deliveries_per_file(df, delivery_cols)
        update(df)
        self.append(entries_df)


def _file_metadata_columns() -> list[Column]:
    return [F.col(f"_metadata.{name}") for name in _FILE_METADATA_FIELDS]


def _deliveries_per_file(df: DataFrame, delivery_cols: Sequence[str]) -> DataFrame:
    return df.select(
        *_file_metadata_columns(), _hash_columns(delivery_cols).alias("delivery")
    ).distinct()


def _paths(files_df: DataFrame) -> set[str]:
    """Collect the distinct file paths. The driver already lists at least as many to plan a scan."""
    return {path for (path,) in files_df.select("file_path").distinct().collect()}


def _filter_by_file_paths(df: DataFrame, paths: set[str]) -> DataFrame:
    """Keep the rows from ``paths``. Spark prunes its file listing before it opens any file."""
    return df.where(F.col("_metadata.file_path").isin(paths))


def _hash_columns(columns: Sequence[str]) -> Column:
    return F.xxhash64(
        *(expr for name in columns for expr in (F.col(name), F.isnull(name)))
    )


def _count_occurrences(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    df = repartition_if_large(df, cluster_by)
    return df.groupBy(*df.drop("times").columns).agg(F.count("*").alias("times"))


def _summarize_deliveries(df: DataFrame) -> DataFrame:
    checksum = F.sum(F.col("digest").cast("decimal(19,0)") * F.col("times")).alias(
        "checksum"
    )
    return df.groupBy("delivery").agg(F.sum("times").alias("times"), checksum)
