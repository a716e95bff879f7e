"""Quality filters with adaptive thresholds for each language and source.

Metric distributions differ between prose and code, or between English and German. Each metric's
thresholds are therefore derived from its group's median and tails, estimated with quantile
sketches of the whole corpus. There is no fixed cutoff or drop rate: a group without outliers keeps
all its documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import duplicate_key_mask, map_chunks, mix64, struct_array
from shelfcast.llm.sketches import (
    RELATIVE_ERROR,
    rollup_sketches,
    estimate_quantiles,
    sketch,
)
from shelfcast.llm.text import (
    classify_code_points,
    code_points,
    decode_texts,
    is_space,
    shingle_hashes,
    word_hashes,
)
from shelfcast.operators.lookups import Lookup, join_lookups, join_on
from shelfcast.sources.scratch import stage

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

_SYMBOLS = [ord(symbol) for symbol in "#*$%&|<>"]
_REPEAT_WINDOW = 3
_QUANTILE_LEVELS = {
    "low": 0.1,
    "lower": 0.25,
    "median": 0.5,
    "upper": 0.75,
    "high": 0.9,
}
# An outer decile is typically about twice as far from the median as the quartile. Beyond this
# ratio, the decile itself falls among outliers.
_MAX_TAIL_RATIO = 4
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two ``COUNT_COLUMNS`` that must not be far ``above`` or ``below`` the group median.

    Each counted occurrence adds ``unit`` to the numerator, ``part``.
    """

    name: str
    part: str
    whole: str
    unit: int = 1
    above: bool = True
    below: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null for a text without words."""
        return F.try_divide(self.part, self.whole)

    @property
    def step(self) -> Column:
        """The increase in the ratio from a single occurrence."""
        return F.try_divide(F.lit(self.unit), self.whole)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", below=True),
    QualityRule("symbols_per_word", "n_symbols", "n_words"),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines"),
    QualityRule("repeated_words", "n_repeat_words", "n_words", unit=2 * _REPEAT_WINDOW),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("letters", "n_letters", "word_chars", above=False, below=True),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for computing quality thresholds.

    A threshold is ``reach`` times the spread away from the median. The spread is the distance to
    the outer decile on that side, capped using the nearer quartile, which is robust to outliers
    until they make up half of a group. A group with zero spread falls back to its parent's: first
    the language, then the whole corpus. The spread is at least the effect of a single occurrence
    in the shortest 10% of the group's texts.

    A group with fewer than ``least_documents`` documents uses its parent's merged sketch for all
    statistics. The base rule rejects texts too short or too repetitive to have meaningful ratios.
    """

    by: Sequence[str] = ("lang", "source")
    rules: Sequence[QualityRule] = RULES
    reach: float = 8.0
    least_documents: int = 30
    least_words: int = 50
    most_repeat_percent: int = 50

    @property
    def base_failed(self) -> Column:
        """Whether a document's text statistics fail the base rule."""
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.most_repeat_percent * F.col("n_words")
        return (F.col("n_words") < self.least_words) | is_repetitive


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each ``text``; all are 0 for an empty text.

    In order, they count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, words covered by a repeated trigram, non-blank lines, letters and uppercase
    letters.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def text_stats_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, _CHUNK_BYTES, _compute_chunk_stats)

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into each filter on its result.
    with_counts = docs.withColumn(
        "_counts", text_stats_udf.asNondeterministic()("text")
    )
    return with_counts.withColumns(
        {name: F.col("_counts")[name] for name in COUNT_COLUMNS}
    ).drop("_counts")


def compute_thresholds(
    text_stats: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute ``<rule>_low`` and ``<rule>_high`` per group from documents passing the base rule."""
    group_cols = list(policy.by)
    metrics = {rule.name: rule.value for rule in policy.rules}
    metrics |= {f"{rule.name}_step": rule.step for rule in policy.rules}
    sketches = sketch(text_stats.where(~policy.base_failed), group_cols, metrics)
    quantiles = estimate_quantiles(
        rollup_sketches(sketches, group_cols), [*group_cols, "level"], _QUANTILE_LEVELS
    )
    # The sketch may underestimate the distance between two quantiles by this fraction of them.
    tolerance = 2 * RELATIVE_ERROR
    max_spread = f"{_MAX_TAIL_RATIO} * (least(median - lower, upper - median) + {tolerance} * median)"
    low_spread, high_spread = (
        f"nullif(least(abs({side} - median), {max_spread}), 0)"
        for side in ("low", "high")
    )
    stats_entry = F.expr(
        f"(metric, struct(median, high AS decile, {low_spread} AS low, {high_spread} AS high))"
    )
    is_reliable = (F.max("count") >= policy.least_documents) | (F.col("level") == 0)
    stats_map = F.when(
        is_reliable, F.map_from_entries(F.collect_list(stats_entry))
    ).alias("shapes")
    rollup_stats = stage(quantiles.groupBy(*group_cols, "level").agg(stats_map))

    def get_level_stats(level: int) -> DataFrame:
        level_stats = rollup_stats.where(F.col("level") == level)
        return level_stats.select(
            *group_cols[:level], F.col("shapes").alias(f"shapes_{level}")
        )

    def coalesce_levels(metric: str, field: str) -> Column:
        return F.coalesce(
            *(
                F.col(f"shapes_{n}")[metric][field]
                for n in range(len(group_cols), -1, -1)
            )
        )

    groups = get_level_stats(len(group_cols)).withColumn(
        "shapes_0", get_level_stats(0).scalar()
    )
    threshold_cols = []
    for level in range(1, len(group_cols)):
        groups = join_on(
            groups, get_level_stats(level), group_cols[:level], "left", nulls_match=True
        )
    for rule in policy.rules:
        median = coalesce_levels(rule.name, "median")
        step = coalesce_levels(f"{rule.name}_step", "decile")
        for side, sign, enabled in (("low", -1, rule.below), ("high", 1, rule.above)):
            spread = (
                F.greatest(coalesce_levels(rule.name, side), step) + tolerance * median
            )
            threshold = F.when(F.lit(enabled), median + sign * policy.reach * spread)
            threshold_cols.append(threshold.alias(f"{rule.name}_{side}"))
    return groups.select(*group_cols, *threshold_cols)


def apply_quality_rules(
    text_stats: DataFrame,
    thresholds: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Join each group's thresholds and add ``base_failed``, ``failed_rules`` and ``kept``.

    A null language or source forms its own group. Duplicate rows are each counted and get the same
    result. A value exactly at a threshold passes. A group without thresholds is checked against
    the base rule only.
    """
    threshold_cols = [name for name in thresholds.columns if name not in policy.by]
    joined = join_lookups(
        text_stats.drop(*threshold_cols),
        Lookup(thresholds, policy.by, nulls_match=True),
    )
    violations = (
        F.when(
            (r.value < F.col(f"{r.name}_low")) | (r.value > F.col(f"{r.name}_high")),
            r.name,
        )
        for r in policy.rules
    )
    failed_rules = F.array_compact(F.array(*violations))
    result_cols = {"base_failed": policy.base_failed, "failed_rules": failed_rules}
    passes_all = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return (
        joined.withColumns(result_cols)
        .withColumn("kept", passes_all)
        .drop(*threshold_cols)
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return passing documents unchanged. Statistics are computed twice to avoid shuffling text."""
    text_stats = compute_text_stats(
        docs.select(*policy.by, "text", F.struct("*").alias("document"))
    )
    return (
        apply_quality_rules(text_stats, compute_thresholds(text_stats, policy), policy)
        .where("kept")
        .select("document.*")
    )


def _compute_chunk_stats(texts: pa.Array) -> pa.Array:
    words = word_hashes(texts)
    strings = decode_texts(texts)
    characters = code_points(strings)
    codes = characters.values
    lines_per_doc = [
        [line for line in s.split("\n") if line.strip(" \t\v\f\r")] for s in strings
    ]

    shingles = shingle_hashes(words, _REPEAT_WINDOW)
    doc_idx = shingles.owners
    keys = shingles.values + mix64(doc_idx.view(np.uint64))
    order = np.argsort(keys)
    repeated_idx = order[duplicate_key_mask(keys[order])]
    first_word_idx = (
        repeated_idx + (words.bounds - shingles.bounds)[doc_idx[repeated_idx]]
    )
    repeat_mask = np.zeros(len(words.values), bool)
    repeat_mask[first_word_idx[:, None] + np.arange(_REPEAT_WINDOW)] = True

    return struct_array(
        n_words=words.sizes,
        word_chars=characters.sums(~is_space(codes)),
        n_symbols=characters.sums(np.isin(codes, _SYMBOLS, kind="sort")),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc], np.int64
        ),
        n_repeat_words=words.sums(repeat_mask),
        n_lines=np.array([len(lines) for lines in lines_per_doc], np.int64),
        n_letters=characters.sums(classify_code_points(codes, np.strings.isalpha)),
        n_capitals=characters.sums(classify_code_points(codes, np.strings.isupper)),
    )
