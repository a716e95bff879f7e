"""Detect and collapse periodic runs (tandem repeats) of words in text.

Such runs come from broken scrapers, spam and generated text. Each document is processed
independently, so there is no shuffle and no skew from large sources or duplicate groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import map_chunks, struct_array
from shelfcast.llm.tandem_repeats import find_runs
from shelfcast.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts

_CHUNK_BYTES = 1 << 19
_RUN_FIELDS = ("start", "length", "period")
_RESULT_TYPES = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "string",
}


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: ``least_words`` words and ``least_repeats`` full periods."""

    least_words: int = 24
    least_repeats: int = 3

    def __post_init__(self) -> None:
        if self.least_repeats < 2:
            raise ValueError(
                f"a run repeats its period at least twice, got {self.least_repeats}"
            )


def detect_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add each text's word count (``n_words``), periodic ``runs`` and ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span in which words
    one ``period`` apart are equal, using the smallest such period. Its ``start`` is a zero-based
    word index. Runs may overlap and are sorted by start, then period. Collapsing drops every word
    that falls in a run after that run's first period, and joins the remaining words with single
    spaces.

    A null or empty text has no runs and collapses to the empty string. Results depend only on the
    text, so duplicate rows get identical results and other columns may be null. Each text is
    searched in full regardless of length, using about 200 bytes of memory per word.
    """

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items())
    )
    def detect_runs_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(
            texts, _CHUNK_BYTES, lambda chunk: _detect_runs_in_chunk(chunk, thresholds)
        )

    result = detect_runs_udf("text")
    return docs.withColumns({name: result[name] for name in _RESULT_TYPES})


def get_most_repeated_run(runs: Column) -> Column:
    """Return the run with the most periods, or null if none. Exact ties go to the first run."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_periods = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_periods, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def summarize_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and run and collapsed-text checksums.

    ``exponent_milli`` is the number of periods in the most repeated run, in thousandths.
    """
    best = F.col("best")
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", *(run[name] for name in _RUN_FIELDS)),
    )
    return docs_with_runs.withColumn(
        "best", get_most_repeated_run(F.col("runs"))
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(best[name].alias(name) for name in _RUN_FIELDS),
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def _detect_runs_in_chunk(texts: pa.Array, thresholds: RunThresholds) -> pa.Array:
    words = TokenizedTexts.split(texts, WHITESPACE_TRANSLATION)
    word_ids = words.spelled.to_binary().dictionary_encode().indices.to_numpy()
    # Symbols are disjoint across texts, so they can share one suffix array and no run spans two.
    symbols = np.repeat(np.arange(len(texts)) * len(words), words.counts) + word_ids
    start, length, period = find_runs(
        symbols, thresholds.least_words, thresholds.least_repeats
    )
    drop_starts, drop_ends = (
        np.bincount(start + offset, minlength=len(words) + 1)
        for offset in (period, length)
    )
    return struct_array(
        n_words=words.counts,
        runs=words.by_text(start, length=length, period=period),
        collapsed=words.joined(np.cumsum(drop_starts - drop_ends)[:-1] == 0),
    )
