from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import sketches
from shelfcast.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    apply_quality_rules,
    compute_text_stats,
    compute_thresholds,
)
from shelfcast.llm.queries import quality_verdicts
from tests.llm.corpus import documents, random_text, read_sample_rows, words
from tests.support import create_df, collect_sorted


def reference_quality_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 50 or 100 * n_repeated > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_job_matches_reference_counts_and_filters_low_quality_documents(
    spark, corpus_dir
):
    rows = collect_sorted(quality_verdicts(spark, corpus_dir))
    docs = read_sample_rows(corpus_dir, "documents")
    assert [row[:7] for row in rows] == sorted(
        (d["doc_id"], *reference_quality_metrics(d["text"])) for d in docs
    )
    assert not any(row[6] and row[7] for row in rows)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(corpus_dir, "labels")
    }
    junk_kept, clean_kept = (
        [r[7] for r in rows if not r[6] and labels.get(r[0]) == q] for q in (0, 1)
    )
    assert np.mean(clean_kept) > 0.99 and np.mean(junk_kept) < 0.1


def test_counts_for_edge_case_texts(spark, tmp_path):
    cases = [
        None,
        "",
        " \n \n",
        "a b",
        "a a a a",
        "x\n\nx\nx\r\n \n \nx",
        "é\xa0語 🙂\v<#>",
        "a\0b",
    ]
    cases += [f"{random_text(0, 150_000)} {random_text(0, 10)}", "z" * 100_000]
    rows = [(i, text, None, None) for i, text in enumerate(cases)]
    rows = [(None, "no id", "en", "s"), rows[0], *rows]
    docs = documents(spark, rows).withColumn("n_words", F.lit("x"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(quality_verdicts(spark, str(tmp_path)))
    assert [row[:7] for row in actual] == [
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    ]
    assert [row[0] for row in actual if row[7]] == [8]


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    def make_markup_text(seed):
        return random_text(seed, 80).replace(" ", "* ", 30)

    rows = [(i, random_text(i, 80), "en", "news") for i in range(100)]
    rows += [(100 + i, make_markup_text(i), "en", None) for i in range(40)]
    rows += [(200 + i, make_markup_text(i), "md", "docs") for i in range(40)]
    test_groups = [
        ("en", "news"),
        ("en", None),
        ("en", "tiny"),
        ("md", "tiny"),
        (None, None),
    ]
    rows += [
        (900 + i, make_markup_text(99), *group) for i, group in enumerate(test_groups)
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("kept", "capitals_high", "n_words", "document")
    }
    docs = documents(spark, rows).withColumns(conflicting_columns)
    stats_df = compute_text_stats(docs)
    rejected_df = apply_quality_rules(stats_df, compute_thresholds(stats_df)).where(
        "NOT kept"
    )
    expected_failures = [(doc_id, ["symbols_per_word"]) for doc_id in (900, 902, 904)]
    assert (
        collect_sorted(rejected_df.select("doc_id", "failed_rules"))
        == expected_failures
    )
    assert collect_sorted(drop_low_quality(docs)) == collect_sorted(
        docs.where("doc_id NOT IN (900, 902, 904)")
    )


def test_thresholds_scale_with_group_spread_when_medians_are_equal(spark):
    symbol_counts = {
        "narrow": [100 + n % 11 - 5 for n in range(110)],
        "wide": [100 + 10 * (n % 11 - 5) for n in range(110)],
        "uniform": [100] * 40,
    }
    rows = [
        ("en", source, count)
        for source, counts in symbol_counts.items()
        for count in counts
    ]
    rows += [("de", "plain", 0)] * 600
    stats_df = create_df(
        spark, "lang string, source string, n_symbols long", rows
    ).withColumns(
        {
            name: F.lit(0 if "repeat" in name else 1000)
            for name in COUNT_COLUMNS
            if name != "n_symbols"
        }
    )
    thresholds = dict(
        compute_thresholds(stats_df).select("source", "symbols_per_word_high").collect()
    )
    # Each spread is widened by the sketch's error, which is one symbol at a median of 100.
    expected_counts = {
        "narrow": 100 + 8 * 5,
        "wide": 100 + 8 * 41,
        "uniform": 100 + 8 * 21,
        "plain": 8,
    }
    assert thresholds == pytest.approx(
        {name: n / 1000 for name, n in expected_counts.items()}, rel=0.05
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 1800), np.zeros(200))
    df = create_df(
        spark, "part int, x double", [(i % 7, x) for i, x in enumerate(values.tolist())]
    )
    merged = sketches.rollup_sketches(
        sketches.sketch(df, ["part"], {"x": F.col("x")}), ["part"]
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    (estimates,) = sketches.estimate_quantiles(
        merged.where("level = 0"), [], probabilities
    ).collect()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimates[1] == 2000 and estimates[2:] == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []
