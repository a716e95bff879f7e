"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark sorts the turns and detects faults; only one character per role and fault is sent to Python,
where ``alignment`` computes the edits. A typical conversation needs one shuffle. A long one is
split into pieces that are aligned in parallel, and only their costs are gathered in a single task.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.functions import arrays
from shelfcast.llm.alignment import (
    END,
    START,
    EditCosts,
    find_min_cost_repair,
    select_boundary_states,
    crossings,
    iter_repaired_turns,
)
from shelfcast.llm.staging import stage_and_release
from shelfcast.operators.lookups import Lookup, join_lookups, join_on
from shelfcast.operators.ranking import with_rank

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TRANSITION_TYPE = pa.struct(
    {"after": pa.string(), "until": pa.string(), "cost": pa.int64()}
)
_REPAIRED_TURN_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "places": pa.list_(_REPAIRED_TURN_TYPE)}
)


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), piece_turns: int = 32
) -> DataFrame:
    """Repair conversations, given as ``conv_id, turn, role, text`` rows, at minimum edit cost.

    Returns one row per ``piece`` (0-based) of a conversation's ``n_pieces``, with its
    ``COUNT_COLUMNS``, ``audit`` and ``repaired`` turns. A conversation with more than twice
    ``piece_turns`` rows is split into pieces of ``piece_turns`` rows. Summing the counts and
    concatenating the other outputs across pieces gives the same result for any ``piece_turns``.

    A row's fault is the first that applies: ``blank``, ``duplicate`` (same role and text as an
    earlier row), or ``truncated`` (no sentence-ending punctuation). Blank and duplicate rows are
    always deleted. ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role
    transitions between adjacent turns. Roles are identified by their first letter, and inserted
    turns have empty text.

    Rows are ordered by ``turn``, nulls first, with ties broken by role and then text, so a repeated
    row counts as a duplicate. A null role or text is treated as empty, a null ``conv_id`` is
    treated as a regular key, and other columns are ignored.
    """
    if piece_turns < 1:
        raise ValueError(f"piece_turns must be at least 1, got {piece_turns}")
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    df = turns_df.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *filled_cols
    )
    piece_counts_df = df.groupBy("conv_id").agg(
        F.ceil(F.count("*") / piece_turns).alias("n_pieces")
    )
    long_convs_df = stage_and_release(piece_counts_df.where(F.col("n_pieces") > 2))
    if long_convs_df.isEmpty():
        return _repair_pieces(_as_single_piece(df), costs)
    df = join_lookups(df, Lookup(long_convs_df, ["conv_id"], nulls_match=True))
    unsplit_df = _as_single_piece(df.where(F.isnull("n_pieces")))
    split_df = _with_boundary_states(
        _pieces(df.where(F.isnotnull("n_pieces")), piece_turns), costs
    )
    return _repair_pieces(unsplit_df, costs).unionByName(
        _repair_pieces(split_df, costs)
    )


def summarize_repairs(pieces_df: DataFrame) -> DataFrame:
    """Return one row per conversation, with a checksum of its repaired ``role:text`` lines.

    Partial checksums can't be merged, so the pieces of a long conversation are streamed through
    the hash in order.
    """
    lines = F.transform(
        "repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    rendered_df = pieces_df.withColumn(
        "repaired", F.array_join(lines, "\n").cast("binary")
    )
    checksum = F.sha2("repaired", 256).alias("repaired_sha256")
    unsplit_df = rendered_df.where(F.col("n_pieces") == 1).select(
        "conv_id", *COUNT_COLUMNS, "audit", checksum
    )
    schema = to_arrow_schema(unsplit_df.schema.toNullable())

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_aggregate_pieces(pieces)}], schema
            )

    split_df = rendered_df.where(F.col("n_pieces") > 1).repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions("conv_id", "piece")
    return unsplit_df.unionByName(
        sorted_df.mapInArrow(summarize_partition, unsplit_df.schema.toNullable())
    )


def _aggregate_pieces(pieces: Iterator[dict]) -> dict:
    totals = Counter()
    audits = []
    checksum = hashlib.sha256()
    separator = b""
    for piece in pieces:
        totals.update({name: piece[name] for name in COUNT_COLUMNS})
        audits.append(piece["audit"])
        if piece["repaired"]:
            checksum.update(separator + piece["repaired"])
            separator = b"\n"
    return {**totals, "audit": "".join(audits), "repaired_sha256": checksum.hexdigest()}


def _collect_turns(df: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each group's sorted ``turns`` with their faults. Requires a ``repeated`` column."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("repeated"), "duplicate")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
    )
    turn = F.struct("turn", "role", "text", "repeated", fault.alias("fault"))
    return df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def _as_single_piece(df: DataFrame) -> DataFrame:
    """Collect each conversation into a single piece. Use only for short conversations."""
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged_df = df.repartition("conv_id").withColumn("repeated", occurrence > 1)
    return _collect_turns(flagged_df, "conv_id").withColumns(
        {
            "piece": F.lit(0).cast("long"),
            "n_pieces": F.lit(1).cast("long"),
            "after": F.lit(START),
            "until": F.lit(END),
            "previous": F.lit(None).cast("struct<turn: long, initial: string>"),
        }
    )


def _pieces(df: DataFrame, piece_turns: int) -> DataFrame:
    """Split conversations of any length into pieces.

    No step gathers a whole conversation, or all copies of a message, in a single task.
    """
    # Salt with the partition ID to spread exact duplicates, whose relative order doesn't matter.
    salted_df = df.withColumn("origin", F.spark_partition_id())
    ranked_df = with_rank(
        salted_df, ["turn", "role", "text", "origin"], ["conv_id"], "place"
    )
    ranked_df = stage_and_release(ranked_df.withColumn("digest", F.sha2("text", 256)))
    message_keys = ["conv_id", "role", "digest"]
    occurrences_df = ranked_df.groupBy(*message_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("times")
    )
    flagged_df = join_lookups(
        ranked_df,
        Lookup(
            occurrences_df.where(F.col("times") > 1), message_keys, nulls_match=True
        ),
    )
    derived_cols = {
        "repeated": F.col("place") > F.coalesce("first", "place"),
        "piece": F.floor((F.col("place") - 1) / piece_turns),
    }
    # An explicit partition count stops AQE from coalescing the pieces, which are small but costly.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flagged_df = flagged_df.withColumns(derived_cols).repartition(
        num_partitions, "conv_id", "piece"
    )
    return _collect_turns(flagged_df, "conv_id", "piece", "n_pieces")


def _turn_headers() -> Column:
    """Return the turn number and role initial of each turn in a piece."""

    def to_header(turn: Column) -> Column:
        return F.struct(
            turn["turn"].alias("turn"), F.left(turn["role"], F.lit(1)).alias("initial")
        )

    return F.transform("turns", to_header)


def _encode_roles_and_faults() -> tuple[Column, Column]:
    """Encode a piece's roles and faults as two strings with one character per turn."""
    roles = F.transform(
        _turn_headers()["initial"],
        lambda initial: F.when(initial.isin(*"sua"), initial),
    )
    faults = F.transform("turns.fault", lambda fault: F.left(fault, F.lit(1)))
    return F.array_join(roles, "", "-"), F.array_join(faults, "", "-")


def _with_boundary_states(pieces_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each piece's boundary states, ``after`` and ``until``, and its ``previous`` turn."""

    @F.arrow_udf("array<struct<after: string, until: string, cost: long>>")
    def transitions_udf(
        roles: pa.Array, faults: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        cached_crossings = cache(crossings)
        rows = zip(roles.to_pylist(), faults.to_pylist(), is_last.to_pylist())
        return pa.array(
            [cached_crossings(*row, costs) for row in rows], pa.list_(_TRANSITION_TYPE)
        )

    def resolve_boundaries(group: pa.Table) -> pa.Table:
        group = group.sort_by("piece")
        states = list(select_boundary_states(group["crossings"].to_pylist()))
        boundary_cols = {
            "after": states[:-1],
            "until": states[1:],
            "previous": group["last"].take([None, *range(len(group) - 1)]),
        }
        return pa.table(
            {"conv_id": group["conv_id"], "piece": group["piece"], **boundary_cols}
        )

    join_keys = ["conv_id", "piece"]
    is_last = F.col("piece") == F.col("n_pieces") - 1
    summary_cols = {
        "crossings": transitions_udf(*_encode_roles_and_faults(), is_last),
        "last": arrays.element_from_end(_turn_headers()),
    }
    pieces_df = stage_and_release(pieces_df.withColumns(summary_cols))
    boundary_ddl = (
        "after string, until string, previous struct<turn: long, initial: string>"
    )
    schema = f"{pieces_df.select(*join_keys).schema.toDDL()}, {boundary_ddl}"
    boundaries_df = (
        pieces_df.select(*join_keys, *summary_cols)
        .groupBy("conv_id")
        .applyInArrow(resolve_boundaries, schema)
    )
    return join_on(
        pieces_df.hint("merge"), boundaries_df, join_keys, "inner", nulls_match=True
    )


def _repair_pieces(pieces_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Align each piece between its boundary states, apply the edits, and count the issues found."""

    def repair_piece(roles: str, faults: str, start_state: str, end_state: str) -> dict:
        cost, audit = find_min_cost_repair(roles, faults, start_state, end_state, costs)
        return {
            "cost": cost,
            "audit": audit,
            "places": list(iter_repaired_turns(roles, audit, start_state)),
        }

    @F.arrow_udf(
        "cost long, audit string, places array<struct<source: int, role: string>>"
    )
    def align_udf(
        roles: pa.Array, faults: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (roles, faults, start_states, end_states)
        )
        return pa.array(list(map(cache(repair_piece), *columns)), _REPAIR_TYPE)

    def build_repaired_turn(turn_ref: Column) -> Column:
        source = F.get("turns", turn_ref["source"])
        role = F.coalesce(turn_ref["role"], source["role"])
        text = F.nvl(source["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    def count_missing_turns(previous: Column, current: Column) -> Column:
        return F.greatest(current["turn"] - previous["turn"] - 1, F.lit(0))

    def is_illegal_transition(previous: Column, current: Column) -> Column:
        return ~F.concat(previous["initial"], current["initial"]).isin(
            *_VALID_ROLE_TRANSITIONS
        )

    def flag_fault(name: str) -> Column:
        return F.transform("turns.fault", lambda fault: fault == name)

    previous_headers = arrays.drop_last(F.concat(F.array("previous"), _turn_headers()))
    per_turn_counts = {
        "gaps": F.zip_with(previous_headers, _turn_headers(), count_missing_turns),
        **{name: flag_fault(name) for name in FAULT_TYPES},
        "illegal": F.zip_with(previous_headers, _turn_headers(), is_illegal_transition),
    }
    alignment = align_udf(*_encode_roles_and_faults(), "after", "until")
    return pieces_df.select(
        "conv_id",
        "piece",
        "n_pieces",
        *(_sum_counts(counts).alias(name) for name, counts in per_turn_counts.items()),
        alignment["cost"].alias("cost"),
        alignment["audit"].alias("audit"),
        F.transform(alignment["places"], build_repaired_turn).alias("repaired"),
    )


def _sum_counts(counts: Column) -> Column:
    """Return the exact sum of an array of integers or booleans, ignoring nulls."""
    non_null = F.array_compact(counts).cast("array<long>")
    return F.aggregate(non_null, F.lit(0).cast("long"), lambda acc, x: acc + x)
