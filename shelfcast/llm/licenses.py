"""Detect each file's license from its own notices or the nearest ancestor license file.

Passages containing license keywords are matched to templates by cosine similarity of sparse TF-IDF
vectors of unigrams and bigrams. Licenses that differ by one word or number have nearly identical
vectors, so a match must also agree on the markers that distinguish them. Uses only Spark SQL.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.license_templates import TEMPLATES, LicenseTemplate
from shelfcast.operators.lookups import Lookup, join_lookups
from shelfcast.sources.scratch import stage

UNKNOWN = "unknown"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([._-][^/]*)?$"
_KEYWORD_PATTERN = r"(?i)licen[cs]|rights reserved|public domain|permission|redistribut|cc[ -]?(by|0)|commons"
# Matches the first line with a license keyword, plus the next line if it gives the version.
_TITLE_PATTERN = rf"(?im)^.*?(?:{_KEYWORD_PATTERN}).*(?:\s+version\b.*)?"
_DECLARATION_PATTERN = r"(?i)\blicen[cs]ed\s+under\b|license-identifier"
# Matches license families, variants, restrictions, versions (minus a trailing ".0") and negations.
_LICENSE_MARKER_PATTERN = r"""(?ix)
    \b(?: (?-i:MIT|ISC|BSD) | [al]?gpl | mpl | cc0 | apache | mozilla | unlicense
        | general(?=\s+public) | affero | lesser | library(?=\s+general) | documentation(?=\s+licen)
        | (?<=by[-\s]|nc[-\s])(?:nc|nd|sa) | non-?commercial | noderiv\w* | sharealike
        | \d(?=-clause) | advertising(?=\s+materials)
        | (?:not|never|no\s+longer)(?=\s+(?:\w+\s+)?(?:licensed|released|covered|under|subject)\b)
    )\b
    | (?=\d) (?<=version\s|\bv|\bv\.\s|(?:licen[cs]e|pl|apache|cc0|\bby|\bnc|\bnd|\bsa)[-\s]
        |(?:attribution|commercial|alike|derivatives)\s) \d\b(?:\.[1-9]\d*)?
"""
_LEADING_COMMENT_PATTERN = (
    r"(?s)\A\s*+(/\*.*?\*/|<!--.*?-->|(?:(?:#|//|--|;)[^\n]*+\s*+)++)"
)
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?])\s"
_WORD_PATTERN = r"\p{L}+|\p{N}+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_cosine: float = 0.55,
) -> DataFrame:
    """Detect the license of each file, keyed by ``repo`` and ``path``, and drop its ``text``.

    Adds ``license``, ``cosine`` (the match similarity), ``license_path`` (the declaring file) and
    ``inherited``; all are null if no license is found. A notice anywhere in the file itself takes
    precedence. Otherwise the file inherits the best-matching license file in the nearest ancestor
    directory that has one. Ties are broken by license name and then path, both descending.

    A license is identified only if the passage contains all of the template's markers, and neither
    the passage nor the file's first license-related line has a marker outside that license's set.
    A notice or license file that fails this check, or matches no template, is ``unknown``. Unknown
    license files are inherited like any other, so they override licenses in parent directories.

    A null repo is treated as a regular key. Files with a null path are excluded from inheritance
    in both directions. All rows are preserved, and duplicate rows get identical results.
    """
    text = F.coalesce("text", F.lit(""))
    path = F.col("path")
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    output_cols = ("license", "cosine", "license_path", "inherited")
    path_parts = F.array_remove(F.split(path, "/"), "")
    dir_parts = F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0)))
    title = F.regexp_extract(text, _TITLE_PATTERN, 0).alias("title")
    passages = _extract_passages(text, is_license_file).alias("passages")
    scanned_df = stage(
        files.select(
            F.struct(*files.drop("text", *output_cols).columns).alias("file"),
            "repo",
            "path",
            F.array_join(dir_parts, "/").alias("dir"),
            is_license_file.alias("is_license_file"),
            F.when(text.rlike(_KEYWORD_PATTERN), F.struct(title, passages)).alias(
                "said"
            ),
        ).withColumn("content", F.md5(F.to_json("said")))
    )
    title_markers_df = scanned_df.select(
        "content",
        _extract_license_markers("said.title").alias("title"),
        "said.passages",
    )
    passages = title_markers_df.select(
        "content", "title", F.explode("passages").alias("passage")
    ).distinct()
    match_lookup = Lookup(
        _find_best_matches(passages, templates, min_cosine), ["content"]
    )
    unknown_match = F.expr(
        f"struct(-1 AS rank, double(NULL) AS cosine, '{UNKNOWN}' AS license, path)"
    )
    direct_match = F.when(F.isnotnull("match"), F.struct("match.*", "path"))
    direct_match = direct_match.when(
        F.col("is_license_file") | F.col("claims"), unknown_match
    )
    flagged_df = scanned_df.withColumn(
        "claims", F.col("said.title").rlike(_DECLARATION_PATTERN)
    )
    matched_df = join_lookups(flagged_df.drop("said"), match_lookup).withColumn(
        "own", direct_match
    )
    resolved_df = join_lookups(
        matched_df,
        Lookup(
            _resolve_inherited_licenses(matched_df), ["repo", "dir"], nulls_match=True
        ),
    )
    final_match = F.coalesce("own", "above")
    is_inherited = F.when(final_match.isNotNull(), F.isnull("own"))
    values = (
        final_match["license"],
        final_match["cosine"],
        final_match["path"],
        is_inherited,
    )
    return resolved_df.select(
        "file.*", *(value.alias(name) for value, name in zip(values, output_cols))
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Return the distinct passages that contain a license keyword.

    Candidates are the header comment (or a license file's full text), paragraphs and sentences.
    """
    header = F.when(is_license_file, text).otherwise(
        F.regexp_extract(text, _LEADING_COMMENT_PATTERN, 1)
    )
    candidates = F.concat(
        F.array(header),
        F.split(text, _PARAGRAPH_END_PATTERN),
        F.split(text, _SENTENCE_END_PATTERN),
    )
    return F.array_distinct(
        F.filter(candidates, lambda passage: passage.rlike(_KEYWORD_PATTERN))
    )


def _extract_license_markers(text: Column | str) -> Column:
    markers = F.regexp_extract_all(text, F.lit(_LICENSE_MARKER_PATTERN), 0)
    return F.array_distinct(F.transform(markers, lambda marker: F.lower(marker)))


def _compute_term_frequencies(
    df: DataFrame, text_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return each row's distinct unigrams and bigrams as ``term``, with log-scaled ``tf``.

    Terms are counted within each row by run-length encoding a sorted array, avoiding a shuffle.
    """
    words = F.col("words")
    terms = F.col("terms")
    runs = F.col("runs")
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    run_starts = F.transform(
        terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i - 1)), i)
    )

    def to_term_frequency(start: Column, i: Column) -> Column:
        count = F.coalesce(F.get(runs, i + 1), F.size(terms)) - start
        return F.struct(
            F.get(terms, start).alias("term"), (1 + F.log(count)).alias("tf")
        )

    return (
        df.select(
            *keep_cols,
            F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .select(
            *keep_cols,
            F.sort_array(F.array_compact(F.concat(words, bigrams))).alias("terms"),
        )
        .withColumn("runs", F.array_compact(run_starts))
        .select(*keep_cols, F.inline(F.transform(runs, to_term_frequency)))
    )


def _create_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    records = [
        template._asdict() | {"number": n} for n, template in enumerate(templates)
    ]
    schema = (
        "array<struct<number: int, license: string, grants: boolean, text: string>>"
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(json.dumps(records)), schema))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build an inverted index of each term's ``idf`` and L2-normalized weight per template.

    IDF is computed over the licenses, so a file's result doesn't depend on the other files.
    """
    terms_df = _compute_term_frequencies(
        _create_template_df(spark, templates), "text", ["number", "license"]
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    num_licenses = len({template.license for template in templates})
    weight = F.col("tf") * F.col("idf")
    normalized_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("number"))
    )
    return (
        terms_df.withColumn("idf", F.log((num_licenses + 1) / doc_frequency))
        .withColumn("weight", normalized_weight)
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("number", "weight")).alias("postings"))
    )


def _find_best_matches(
    passages: DataFrame, templates: Sequence[LicenseTemplate], min_cosine: float
) -> DataFrame:
    """Return the best ``match`` across all passages and templates for each ``content`` hash.

    Identified licenses rank first, then unknown ones, then templates that grant no rights.
    """
    spark = passages.sparkSession
    passage_keys = ["content", "place"]
    keyed_df = passages.withColumn("place", F.xxhash64("passage"))
    # Both broadcasts are safe: their size depends on the templates, not on the input data.
    index_df = F.broadcast(_build_template_index(spark, templates))
    allowed_markers = F.flatten(
        F.collect_set("needed").over(Window.partitionBy("license"))
    )
    template_df = _create_template_df(spark, templates).withColumn(
        "needed", _extract_license_markers("text")
    )
    template_df = F.broadcast(template_df.withColumn("allowed", allowed_markers))

    terms_df = _compute_term_frequencies(keyed_df, "passage", passage_keys).join(
        index_df, "term", "left"
    )
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    # Count each term once in the passage norm: at its first posting, or its only row if unindexed.
    squared_weight = F.when(F.coalesce("pos", F.lit(0)) == 0, weight * weight)
    dot_products_df = (
        terms_df.select("*", F.posexplode_outer("postings"))
        .groupBy(*passage_keys, "col.number")
        .agg(
            F.sum(weight * F.col("col.weight")).alias("product"),
            F.sum(squared_weight).alias("square"),
        )
    )
    norm = F.sqrt(F.sum("square").over(Window.partitionBy(*passage_keys)))
    markers_df = keyed_df.select(
        *passage_keys, "title", _extract_license_markers("passage").alias("marks")
    ).hint("merge")
    unexpected_markers = F.array_except(F.concat("marks", "title"), "allowed")
    mismatched_markers = F.concat(F.array_except("needed", "marks"), unexpected_markers)
    rank = (
        F.when(~F.col("grants"), 0).when(F.size(mismatched_markers) > 0, 1).otherwise(2)
    )
    license_name = F.when(rank == 1, UNKNOWN).otherwise(F.col("license"))
    return (
        dot_products_df.withColumn("cosine", F.round(F.col("product") / norm, 6))
        .where(F.col("cosine") >= min_cosine)
        .join(template_df, "number")
        .join(markers_df, passage_keys)
        .groupBy("content")
        .agg(
            F.max(
                F.struct(rank.alias("rank"), "cosine", license_name.alias("license"))
            ).alias("match")
        )
    )


def _resolve_inherited_licenses(matched_df: DataFrame) -> DataFrame:
    """Return, as ``above``, the nearest license file's match in each directory or its ancestors."""
    with_dir_df = matched_df.where(F.isnotnull("dir"))
    dir_licenses_df = (
        with_dir_df.where(F.col("is_license_file") & F.isnotnull("own"))
        .groupBy("repo", F.col("dir").alias("ancestor"))
        .agg(F.max("own").alias("own"))
    )
    depths = F.sequence(F.lit(0), F.size(F.split("dir", "/")))
    ancestors = F.transform(
        depths, lambda n: F.array_join(F.slice(F.split("dir", "/"), 1, n), "/")
    )
    ancestors_df = (
        with_dir_df.select("repo", "dir")
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return (
        join_lookups(
            ancestors_df,
            Lookup(dir_licenses_df, ["repo", "ancestor"], "inner", nulls_match=True),
        )
        .groupBy("repo", "dir")
        .agg(F.max_by("own", F.length("ancestor")).alias("above"))
    )
