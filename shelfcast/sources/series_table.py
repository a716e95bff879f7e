"""Panel tables bucketed by series, so that downstream per-series operations avoid a shuffle.

Rows are bucketed by their series keys and sorted by series and date, with one file per bucket.
Spark reads bucketing metadata only from its catalog, so these tables are registered there.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import Folder
from shelfcast.sources.scratch import new_scratch_path, stage
from shelfcast.spec import PanelSpec

_LAYOUT_FILE = "_layout.json"
# A sales row takes under ten bytes in Parquet, but hundreds in a sort or a hash table.
_SOURCE_BYTES_PER_BUCKET = 3 << 20


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate a bucket count: a multiple of the core count that bounds source bytes per bucket.

    Falls back to the number of shuffle partitions if the source size is unknown.
    """
    spark = rows.sparkSession
    source_bytes = _max_source_bytes(rows)
    if source_bytes is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    buckets_per_core = max(
        math.ceil(source_bytes / (cores * _SOURCE_BYTES_PER_BUCKET)), 1
    )
    return min(
        buckets_per_core * cores,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def repartition_if_large(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a large table by ``keys`` so that task size stays bounded as it grows.

    Spark sizes tasks by compressed bytes, which can mean millions of rows per task. Use this before
    windows or aggregations that retain most rows; on the same keys they need no further shuffle.
    A table that fits in one bucket per core, or whose size is unknown, is returned unchanged.
    """
    buckets = estimate_bucket_count(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_large = buckets > cores and _max_source_bytes(rows) is not None
    return rows.repartition(buckets, *keys) if keys and is_large else rows


def _max_source_bytes(rows: DataFrame) -> int | None:
    """Return the size in bytes of the largest source of ``rows``, or None if any is unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return max(sizes) if max(sizes) < 2**63 - 1 else None


def write_series_table(
    panel: DataFrame, spec: PanelSpec, name: str, path: str, buckets: int
) -> None:
    """Write a panel to ``path`` as the bucketed table ``name``, overwriting any previous one.

    A panel that is already partitioned by its keys into ``buckets`` isn't shuffled again.
    """
    spark = panel.sparkSession
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is a view or a managed table, which is not replaced by a panel"
        )
    partitioned_df = panel.repartition(buckets, *spec.keys)
    writer = partitioned_df.write.bucketBy(buckets, *spec.keys).sortBy(*spec.row_key)
    folder = Folder(spark, path)
    writer.saveAsTable(name, format="parquet", mode="overwrite", path=folder.qualified)
    layout = {"columns": panel.schema.toNullable().toDDL(), "order": spec.row_key}
    folder.publish_json(_LAYOUT_FILE, layout | {"buckets": buckets})


def read_series_table(
    spark: SparkSession, name: str, path: str | None = None
) -> DataFrame:
    """Read the table ``name``, re-registering it from ``path`` if it isn't in the catalog.

    Re-registration is needed when the catalog doesn't persist across sessions.
    """
    if path is not None and not spark.catalog.tableExists(name):
        folder = Folder(spark, path)
        if not folder.names(_LAYOUT_FILE):
            raise FileNotFoundError(f"no panel has been stored by series at {path}")
        layout = folder.read_json(_LAYOUT_FILE)
        *keys, date = (f"`{column.replace('`', '``')}`" for column in layout["order"])
        location = folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IDENTIFIER(:name) ({layout["columns"]}) USING parquet
            CLUSTERED BY ({", ".join(keys)}) SORTED BY ({", ".join([*keys, date])})
            INTO {layout["buckets"]} BUCKETS LOCATION '{location}'""",
            {"name": name},
        )
    return spark.table(name)


def stage_by_series(panel: DataFrame, spec: PanelSpec, buckets: int) -> DataFrame:
    """Materialize a panel like ``stage``, but as a table bucketed by series."""
    if not spec.keys:
        return stage(panel)
    spark = panel.sparkSession
    name = f"shelfcast_scratch_{uuid.uuid4().hex}"
    write_series_table(panel, spec, name, new_scratch_path(spark), buckets)
    staged_df = spark.table(name)
    # The plan retains the bucketing metadata, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {name}")
    return staged_df
