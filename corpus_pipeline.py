"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input directory. Its result is
written to Parquet and read back, so losing an executor never recomputes an earlier stage. All
stages but the last return the ``documents`` schema; extra columns are ignored. Every stage
processes full texts of any length, returns no rows for empty input, and leaves the session
configuration unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import mixing
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import drop_low_quality
from shelfcast.llm.queries import SOURCE_WEIGHTS
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.staging import run_with_small_batches, stage_result_and_cleanup
from shelfcast.llm.tables import DOCUMENTS, cast_to_schema, read
from shelfcast.llm.text import word_count
from shelfcast.sources.scratch import stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _make_stage(work: Stage) -> Stage:
    """Wrap a stage to cast its input to ``DOCUMENTS`` and use small batches for long texts."""

    @wraps(work)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return run_with_small_batches(
            spark, lambda: work(spark, cast_to_schema(docs, DOCUMENTS), sf_dir)
        )

    return wrapper


@_make_stage
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules.

    Null and empty texts are dropped. Thresholds are inclusive, duplicate rows pass or fail
    together, and a null language or source forms its own group.
    """
    return drop_low_quality(docs)


@_make_stage
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Identical rows are kept once. Distinct rows that tie for a group's lowest id are all kept, as
    are rows with a null id or no words.
    """
    return drop_near_duplicates(docs)


@_make_stage
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a lower id.

    A document is dropped if all of its text is removed. Rows with the same id are not deduplicated
    against each other, rows with a null id are left intact, and null text becomes empty.
    """
    trimmed_df = remove_repeats(docs)
    first_span = F.get("removed", 0)
    is_fully_removed = (first_span["start"] == 0) & (
        first_span["end"] == F.octet_length("text")
    )
    updates = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return cast_to_schema(
        trimmed_df.where(first_span.isNull() | ~is_fully_removed).withColumns(updates),
        DOCUMENTS,
    )


@_make_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their id.

    Null and empty texts contribute no words and are dropped. Duplicate rows all count towards
    their source's size, and a null source is assigned its weight last.
    """
    sized_df = docs.withColumn("size", word_count("text"))
    doc_sizes_df = stage(sized_df.select("doc_id", "source", "size"))
    mix_plan = mixing.plan_mix(
        doc_sizes_df, mixing.cyclic_weights(doc_sizes_df, SOURCE_WEIGHTS)
    )
    return cast_to_schema(
        mixing.repeat_copies(mixing.with_copies(sized_df, mix_plan)), DOCUMENTS
    )


@_make_stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its ``ids``.

    A null or empty text yields only the end token. Duplicate rows are all packed and distinguished
    by ``copy``, and rows that tie on the ordering curve are placed consecutively.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read(spark, sf_dir, DOCUMENTS)
    for _, stage_fn in STAGES:
        docs = stage_result_and_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
