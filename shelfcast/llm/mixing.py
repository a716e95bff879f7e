"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only Spark SQL.

Among all per-document sampling rates that meet each source's token target, entropy balancing picks
those closest in KL divergence to sampling every document once. The rates have the form
``min(cap, exp(tilt * size))`` with one tilt per source. Rates change most for long documents, since
they shift the most tokens per document changed. Upsampling a source never drops a document, and
downsampling never repeats one. The tilts minimize a convex dual, solved with Newton's method.

All per-source state stays in DataFrames. Only scalar aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.lookups import Lookup, join_lookups, join_on
from shelfcast.operators.ranking import with_rank, with_running_total
from shelfcast.sources.scratch import stage

# Convergence threshold for the dual gradient, relative to the target. Rounding absorbs the rest.
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``scale`` times the corpus tokens, up to ``most_copies`` per document."""

    scale: float = 1.5
    most_copies: int = 2
    seed: int = 0

    @property
    def rate(self) -> Column:
        """A document's expected number of copies, given its ``size`` and its source's ``tilt``."""
        capped_rate = F.least(
            F.exp(F.col("tilt") * F.col("size")), F.lit(float(self.most_copies))
        )
        return F.when(F.isnotnull("tilt") & (F.col("size") > 0), capped_rate).otherwise(
            0.0
        )

    @property
    def priority(self) -> Column:
        """Round-up order, lowest first: odds ratio of a seeded draw to the rate's fractional part."""
        size = F.col("size").cast("long")
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", size), 12
        )
        uniform = (hash_bits + 0.5) / 2**52
        fraction = self.rate % 1
        return F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)


def cyclic_weights(df: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling the pattern in name order, nulls last."""
    ranked_df = with_rank(df.select("source").distinct(), [F.asc_nulls_last("source")])
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked_df.select("source", F.get(weights, index).alias("weight"))


def plan_mix(
    df: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, ``tilt`` and round-up ``cutoff``.

    ``df`` must have ``doc_id``, ``source`` and ``size``. Tokens are allocated in proportion to
    ``weight``; each target is capped at ``most_copies`` times the source size, and the excess is
    redistributed. A null source is a regular key, and a source without a weight gets no tokens.
    """
    docs_df = df.select(
        "doc_id", "source", null_to_zero("size").cast("long").alias("size")
    )
    # Rates depend only on source and size, so solve on a histogram instead of on every document.
    histogram_df = stage(
        docs_df.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    sources_df = histogram_df.groupBy("source").agg(
        F.sum("tokens").alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
        F.max("size").alias("longest"),
        F.try_divide(
            F.sum(F.col("tokens") * 1.0 * F.col("size")), F.sum("tokens")
        ).alias("usual"),
    )
    sources_df = _join_on_source(sources_df, weights.select("source", "weight"), "left")
    sources_df = stage(
        sources_df.withColumn("weight", null_to_zero("weight").cast("double"))
    )
    tilts_df = _solve_tilts(histogram_df, _with_targets(sources_df, settings), settings)
    plan = _join_on_source(
        tilts_df, _compute_cutoffs(docs_df, tilts_df, settings), "left"
    )
    return plan.select("source", "source_size", "target", "tilt", "cutoff")


def with_copies(
    df: DataFrame, plan: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``source_size``, ``target``, the sampling ``rate`` and an integer number of ``copies``.

    Each source's token count is within half a document of its target. Rows with a null or zero size
    get no copies. Duplicate rows are all counted and rounded identically, as are rows with a null
    ID and the same source and size. The result is deterministic and independent of row order.
    """
    plan_cols = [name for name in plan.columns if name != "source"]
    joined_df = join_lookups(
        df.drop(*plan_cols), Lookup(plan, ["source"], nulls_match=True)
    )
    extra_copy = null_to_zero((settings.priority <= F.col("cutoff")).cast("int"))
    copies = (F.floor(settings.rate) + extra_copy).cast("int")
    return joined_df.withColumns({"rate": settings.rate, "copies": copies}).drop(
        "tilt", "cutoff"
    )


def repeat_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return df.withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies"))))


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    return join_on(left, right, ["source"], how, nulls_match=True)


def _with_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until the budget is allocated."""
    max_tokens = settings.most_copies * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= max_tokens
        remaining = settings.scale * F.sum("source_size") - null_to_zero(
            F.sum(F.when(is_capped, max_tokens))
        )
        next_level = sources_df.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn(
                "target", F.least(weight * level, max_tokens.cast("double"))
            )
        level = next_level


def _solve_tilts(
    histogram_df: DataFrame, sources_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Solve for each source's tilt and its token shortfall (``missing``) when rates are floored.

    Sources share no documents, so the dual's Hessian is diagonal and one aggregation computes the
    Newton step for every source. If a step leaves the bracketing interval, which the cap can
    cause, the solver falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    tokens = F.col("tokens")
    log_ratio = F.log(F.try_divide(target, "source_size"))
    bounds = F.try_divide(log_ratio, "shortest"), F.try_divide(log_ratio, "longest")
    is_capped = (target > 0) & (target >= settings.most_copies * F.col("source_size"))
    state_df = sources_df.select(
        "source",
        "source_size",
        "target",
        F.when(is_capped, 2 * bounds[0])
        .otherwise(F.try_divide(log_ratio, "usual"))
        .alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )
    gradient = F.col("gradient")
    not_converged = F.abs(gradient) > _TOLERANCE * target
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "curvature")
    next_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    updates = {
        "tilt": F.when(not_converged, next_tilt).otherwise(tilt),
        "low": low,
        "high": high,
    }
    uncapped_rate = F.when(settings.rate < settings.most_copies, settings.rate)
    for _ in range(_MAX_NEWTON_STEPS):
        # Single precision is sufficient, and masks nondeterminism caused by summation order.
        state_df = state_df.withColumn("tilt", tilt.cast("float").cast("double"))
        moments_df = stage(
            _join_on_source(histogram_df, state_df)
            .groupBy(*state_df.columns)
            .agg(
                (F.sum(settings.rate * tokens) - target).alias("gradient"),
                F.sum(uncapped_rate * tokens * F.col("size")).alias("curvature"),
                (target - F.sum(F.floor(settings.rate) * tokens)).alias("missing"),
            )
        )
        if not moments_df.agg(F.bool_or(not_converged)).first()[0]:
            return moments_df.select(
                "source", "source_size", "target", "tilt", "missing"
            )
        state_df = moments_df.withColumns(updates).select(*state_df.columns)
    raise ArithmeticError("the mixing rates did not converge")


def _compute_cutoffs(
    docs_df: DataFrame, tilts_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's priority cutoff at which rounding up best matches the token shortfall."""
    tilt_lookup = Lookup(
        tilts_df.select("source", "tilt", "missing"), ["source"], nulls_match=True
    )
    candidates_df = (
        join_lookups(docs_df, tilt_lookup)
        .groupBy("source", "missing", settings.priority.alias("priority"))
        .agg(F.sum("size").alias("tokens"))
        .where(F.isnotnull("priority"))
    )
    candidates_df = with_running_total(
        candidates_df, "reached", F.col("tokens"), ["priority"], ["source"]
    )
    rounded_up_df = candidates_df.where(
        F.col("reached") - F.col("tokens") / 2 <= F.col("missing")
    )
    return rounded_up_df.groupBy("source").agg(F.max("priority").alias("cutoff"))
