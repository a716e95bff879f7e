"""Pack documents into training sequences, ordered along a space-filling curve.

Each text is tokenized once. Only keys and lengths are range-sorted, which gives every document
an offset in a global token stream; that stream is split at multiples of the sequence length. Every
sequence except the last is therefore full, regardless of how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    RaggedArray,
    iter_chunk_slices,
    concat_ranges,
    releasing_memory,
)
from shelfcast.llm.curve import compute_curve_keys
from shelfcast.llm.staging import stage_and_release
from shelfcast.llm.tokens import Encoder, Vocabulary
from shelfcast.operators.ranking import with_rank, with_running_total

PIECE_SCHEMA = """doc_id long, copy int, curve_key long, doc_tokens long, start long, length long,
    sequence_id long, offset long, ids binary"""

_CHUNK_BYTES = 2 << 20
# Each distinct word is encoded once per batch, so larger batches save time.
_TOKENIZER_BATCH_BYTES = 16_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of ``length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so an empty document is just
    ``end_id``. A piece covers ``length`` tokens from ``start`` in its document and is placed at
    ``offset`` in sequence ``sequence_id``; ``ids`` stores the tokens as little-endian uint32.

    Documents are ordered by ``curve_key``, with ties broken by id. Every row is packed, including
    rows with a null id. Duplicate rows are numbered from 0 in ``copy``, and each additional copy
    goes into a later pass over the curve to keep duplicates from being adjacent.
    """
    vocabulary = Vocabulary.load(tokenizer_file)
    if length < 1 or not 0 <= end_id < len(vocabulary.token_bytes):
        raise ValueError("length must be positive, and end_id an id of the tokenizer")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    tokenized = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(
        partial(_tokenize, vocabulary=broadcast_vocab, end_id=end_id),
        "doc_id long, curve_key long, doc_tokens long, ids binary",
    )
    # Row ids can differ between task attempts, but are stable once the table is staged.
    identity_cols = {
        "checksum": F.xxhash64("ids"),
        "row": F.monotonically_increasing_id(),
    }
    tokenized = stage_and_release(
        tokenized.withColumns(identity_cols), _TOKENIZER_BATCH_BYTES
    )
    # A row can have any number of duplicates, so rank them across range partitions to avoid skew.
    keys = with_rank(
        tokenized.drop("ids"), ["row"], by=["doc_id", "checksum"], name="copy"
    )
    keys = keys.withColumn("copy", (F.col("copy") - 1).cast("int"))
    sort_cols = ["copy", "curve_key", "doc_id", "checksum"]
    end_offsets = with_running_total(keys, "end", F.col("doc_tokens"), sort_cols)
    with_offsets = tokenized.join(end_offsets.select("row", "copy", "end"), "row")
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, length=length, id_type=vocabulary.id_type),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``n_tokens``, piece ``doc_ids`` and ``offsets``, and padded ``ids``."""
    parts = F.col("parts")
    concatenated_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            F.rpad(
                concatenated_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
        )
    )


@releasing_memory
def _tokenize(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(Vocabulary(**vocabulary.value))
        row_offset = 0
        for tokens in encoder.encode(batch["text"]):
            tokens_with_eos = RaggedArray(
                np.insert(tokens.values, tokens.bounds[1:], end_id),
                tokens.bounds + np.arange(len(tokens) + 1),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(tokens)),
                    "curve_key": compute_curve_keys(tokens),
                    "doc_tokens": tokens_with_eos.sizes,
                    "ids": tokens_with_eos.to_binary(),
                }
            )
            row_offset += len(tokens)


@releasing_memory
def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["ids"], _CHUNK_BYTES):
            docs = batch[chunk_slice]
            ids = RaggedArray.from_binary(docs["ids"], id_type)
            doc_end = docs["end"].to_numpy()
            doc_start = doc_end - ids.sizes
            piece_counts = (doc_end - 1) // length - doc_start // length + 1
            doc_idx, sequence_ids = np.repeat(
                np.arange(len(docs)), piece_counts
            ), concat_ranges(doc_start // length, piece_counts)
            global_start = np.maximum(doc_start[doc_idx], sequence_ids * length)
            start_in_doc = global_start - doc_start[doc_idx]
            piece_bounds = np.append(ids.bounds[doc_idx] + start_in_doc, ids.bounds[-1])
            pieces = RaggedArray(ids.values.astype("<u4"), piece_bounds)
            passthrough_cols = ("doc_id", "copy", "curve_key", "doc_tokens")
            yield pa.record_batch(
                {name: docs[name].take(doc_idx) for name in passthrough_cols}
                | {
                    "start": start_in_doc,
                    "length": pieces.sizes,
                    "sequence_id": sequence_ids,
                }
                | {
                    "offset": global_start - sequence_ids * length,
                    "ids": pieces.to_binary(),
                }
            )
