"""Rules for merging rows that share a key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergeRule:
    """Sums rows with equal ``keys``, or keeps the latest one if ``latest_by`` is set.

    A table stored with this rule is hash-partitioned into ``buckets`` by its keys, or by the
    subset of them in ``bucket_by``. A bucket may span any number of files and tasks.
    """

    keys: Sequence[str]
    latest_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 32

    @property
    def bucket_columns(self) -> list[str]:
        """The columns hashed to determine a row's bucket."""
        return list(self.bucket_by or self.keys)

    @property
    def bucket(self) -> Column:
        """A row's bucket ID, as a string."""
        return F.pmod(F.xxhash64(*self.bucket_columns), F.lit(self.buckets)).cast(
            "string"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Return one row per key, breaking ``latest_by`` ties by the greatest remaining values.

        Uses an aggregate rather than a window, so hot keys are pre-aggregated before the shuffle.
        """
        rule_columns = (*self.keys, *self.latest_by)
        grouped = df.groupBy(*self.keys)
        value_dtypes = {
            name: dtype for name, dtype in df.dtypes if name not in rule_columns
        }
        if self.latest_by:
            latest_df = grouped.agg(
                F.max(F.struct(*self.latest_by, *value_dtypes)).alias("_latest")
            )
            return latest_df.select(*self.keys, "_latest.*").select(*df.columns)
        sums = (
            F.sum(name).cast(dtype).alias(name) for name, dtype in value_dtypes.items()
        )
        return grouped.agg(*sums).select(*df.columns)
