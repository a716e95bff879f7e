"""Jobs that each apply one corpus operator to a full input table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import mixing, quality
from shelfcast.llm.alignment import EditCosts
from shelfcast.llm.conversations import repair_conversations, summarize_repairs
from shelfcast.llm.decontamination import ContaminationSettings, find_contamination
from shelfcast.llm.language import fit_language_model, identify_language
from shelfcast.llm.main_text import extract_main_text
from shelfcast.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.periodic_runs import RunThresholds, detect_runs, summarize_runs
from shelfcast.llm.repeat_index import RepeatIndex, add_in_batches
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    read,
)
from shelfcast.llm.text import word_count
from shelfcast.llm.top_k import exact_top_k, is_finite_vector
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfcast.operators.lookups import Lookup, join_lookups
from shelfcast.sources.scratch import new_scratch_path, stage

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether a document is in ``fold``, using the CRC32 of its id. False for a null id."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(fold))


def _total_span_length(spans: str) -> Column:
    """Sum the lengths of non-overlapping spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each query vector.

    Queries are the rows whose id is divisible by ``query_every``. Components are first quantized
    (multiplied by ``scale`` and floored) so that scores are exact.
    """
    quantized = F.transform("embedding", lambda component: F.floor(scale * component))
    finite_vectors = read(spark, data_dir, EMBEDDINGS).where(
        is_finite_vector(F.col("embedding"))
    )
    vectors = finite_vectors.withColumn("embedding", quantized)
    return exact_top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    length: int = 1024,
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and token checksum."""
    return pack_documents(
        read(spark, data_dir, DOCUMENTS), tokenizer_file, length
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = extract_main_text(read(spark, data_dir, PAGES))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(shingle_words=3, percent=85),
) -> DataFrame:
    """Assign every document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(read(spark, data_dir, DOCUMENTS), similarity)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    mix: mixing.MixSettings = mixing.MixSettings(),
) -> DataFrame:
    """Count the words each document contributes to a data mix. ``weights`` cycle over sources."""
    docs = read(spark, data_dir, DOCUMENTS)
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    plan = mixing.plan_mix(doc_sizes, mixing.cyclic_weights(doc_sizes, weights), mix)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.with_copies(doc_sizes, plan, mix).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read(spark, data_dir, DOCUMENTS).withColumn("held_out", _in_fold(2, 4))
    predictions = identify_language(
        docs, fit_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Remove passages that appear in an earlier document and summarize each remaining text."""
    return _summarize_removals(remove_repeats(read(spark, data_dir, DOCUMENTS), length))


def repeated_passages_in_batches(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    batches: int = 3,
    length: int = 50,
) -> DataFrame:
    """Remove repeated passages incrementally, using a persisted index of earlier batches.

    With a new index, the result matches ``repeated_passages``. An existing index in ``index_dir``
    also removes passages seen in previous runs, without rereading those documents.
    """
    index = RepeatIndex(spark, index_dir or new_scratch_path(spark), length)
    return add_in_batches(
        index, read(spark, data_dir, DOCUMENTS), batches, _summarize_removals
    )


def _summarize_removals(trimmed: DataFrame) -> DataFrame:
    return trimmed.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read(spark, data_dir, DOCUMENTS)
    held_out = _in_fold(0, 5)
    train_labels = read(spark, data_dir, LABELS).where(~held_out)
    doc_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity_model(
        join_lookups(docs, Lookup(doc_labels, ["doc_id"], how="inner"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy: quality.QualityPolicy = quality.QualityPolicy(),
) -> DataFrame:
    """Check each document's text statistics against the thresholds for its language and source."""
    text_stats = stage(
        quality.compute_text_stats(read(spark, data_dir, DOCUMENTS)).drop("text")
    )
    return quality.apply_quality_rules(
        text_stats, quality.compute_thresholds(text_stats, policy), policy
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, rule: RunThresholds = RunThresholds()
) -> DataFrame:
    """Detect periodic runs of repeated words and summarize them per document."""
    return summarize_runs(detect_runs(read(spark, data_dir, DOCUMENTS), rule))


def conversation_repairs(
    spark: SparkSession, data_dir: str, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair the role order in every conversation and report its violations and edits."""
    return summarize_repairs(
        repair_conversations(read(spark, data_dir, CONVERSATIONS), costs)
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    search: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs, benchmark = (read(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK))
    return find_contamination(docs, benchmark, search).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
