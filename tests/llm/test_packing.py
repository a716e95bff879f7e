import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.curve import hilbert_index
from shelfcast.llm.packing import assemble_sequences, pack_documents
from shelfcast.llm.queries import packed_pieces
from shelfcast.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder, Vocabulary
from tests.llm.corpus import random_text, read_sample_rows, texts

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "\0",
    "'s",
    "'",
    "a",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "é",
    "12",
    "!",
    "<",
    "<|endoftext|>",
    "語",
    "🙂",
    "ж",
    "€",
    "\xad",
    "²",
]
EDGE_CASE_TEXT = strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map(
    "".join
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary.load())


@settings(max_examples=500, deadline=None, database=None)
@given(strategies.lists(EDGE_CASE_TEXT, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, batch):
    (tokens,) = encoder.encode(pa.array(batch))
    assert [tokens.row(i).tolist() for i in range(len(batch))] == [
        ids_of(text) for text in batch
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_job_packs_every_token_once_without_gaps(spark, small_dir, ids_of):
    ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_sample_rows(small_dir, "documents")
    }
    pieces = packed_pieces(spark, small_dir).orderBy("sequence_id", "offset").collect()
    global_offset, packed_counts = 0, defaultdict(int)
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 1024)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert 0 < piece.length <= 1024 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids, "<u4")[piece.start :][: piece.length]
        )
        global_offset += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )


def test_same_topic_documents_are_packed_together(spark):
    topics = ["abcdef", "ghijkl", "mnopqr", "stuvwx"]
    docs = texts(spark, [(i, random_text(i, 400, topics[i % 4])) for i in range(120)])
    pieces = (
        pack_documents(docs)
        .where("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    same_topic = [a.doc_id % 4 == b.doc_id % 4 for a, b in itertools.pairwise(pieces)]
    assert np.mean(same_topic) > 0.75


def test_edge_case_rows_round_trip(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, random_text(0, 120_000)),
    ]
    docs = texts(spark, rows).withColumns({"ids": F.lit(1), "row": F.lit("x")})
    pieces = pack_documents(docs, length=64, end_id=7)
    reconstructed = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        reconstructed[piece.doc_id, piece["copy"]] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    expected = {(doc_id, 0): [*ids_of(text), 7] for doc_id, text in rows}
    assert reconstructed == expected | {(3, 1): expected[3, 0]}

    *full_sequences, last = (
        assemble_sequences(pieces, 64, pad_id=9).orderBy("sequence_id").collect()
    )
    assert {(row.n_tokens, len(row.ids)) for row in full_sequences} == {(64, 256)}
    assert 64 * len(full_sequences) + last.n_tokens == sum(
        map(len, reconstructed.values())
    )
    assert np.frombuffer(last.ids, "<u4")[last.n_tokens :].tolist() == [9] * (
        64 - last.n_tokens
    )


def test_duplicates_spanning_many_ranges_are_numbered_consecutively(spark):
    docs = texts(spark, [(None, "again")] * 600 + [(i, "again") for i in range(20)])
    pieces = (
        pack_documents(docs)
        .where("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [piece["copy"] for piece in pieces] == [0] * 21 + list(range(1, 600))


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(texts(spark, [])).collect() == []
