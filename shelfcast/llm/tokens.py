"""Batch tokenization that deduplicates words so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    iter_chunk_slices,
    run_starts,
)
from shelfcast.llm.text import SPACE, decode_texts

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_SHARED_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 19
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# The byte-level BPE pre-tokenizer regex, and the bytes that vocabulary files store unmapped.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Outside Latin, Greek, Cyrillic and common punctuation, libraries may differ by Unicode version.
_OTHER_SCRIPTS_PATTERN = r"[^\x00-\u04ff\u2010-\u2027\u20ac]"


@dataclass(frozen=True)
class Vocabulary:
    """A serializable byte-level BPE tokenizer definition that can be sent to executors.

    Tokens never cross the boundary at a word's leading space, so a text's token ids are the
    concatenation of its words' token ids.
    """

    definition: str
    token_bytes: np.ndarray
    begins_word: np.ndarray
    added: list[str]
    ranks: dict[bytes, int] | None

    @staticmethod
    def load(path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        config = json.loads(Path(path).read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or config["normalizer"]
            or any(
                t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        size_by_id = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        size_by_id |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        token_bytes = np.zeros(max(size_by_id) + 1, np.int32)
        token_bytes[list(size_by_id)] = list(size_by_id.values())
        begins_word = np.arange(256) > SPACE
        begins_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in added_tokens]
        ] = False
        added_contents = [token["content"] for token in added_tokens]
        ranks = _merge_ranks(config["model"])
        return Vocabulary(
            json.dumps(config), token_bytes, begins_word, added_contents, ranks
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(len(self.token_bytes) - 1)


def _merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, for use as ``tiktoken`` merge ranks.

    Return None if a byte or merged token has no id, or if ids do not follow the merge order.
    """
    remapped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(remapped_bytes, 256)
    )
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if (
        not vocab.keys() >= set(tokens)
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


class Encoder:
    """Encodes texts to the same ids as whole-text tokenization, without adding special tokens.

    Uses the faster ``tiktoken`` to apply the same merges when the vocabulary and script allow it.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._unusual = re.compile(
            "|".join([_OTHER_SCRIPTS_PATTERN, *map(re.escape, vocabulary.added)])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary.definition)

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        ranks = self._vocabulary.ranks
        return tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _ids(self, text: str) -> list[int]:
        if self._vocabulary.ranks and not self._unusual.search(text):
            return self._by_rank.encode_ordinary(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the token ids of each text in input order, in chunks of bounded size."""
        for batch_slice in iter_chunk_slices(texts, _SHARED_BYTES, len(texts)):
            batch = texts[batch_slice]
            words, bounds = zip(
                *(
                    self._split(batch[chunk])
                    for chunk in iter_chunk_slices(batch, _CHUNK_BYTES)
                )
            )
            dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
            word_indices = RaggedArray(
                dict_encoded.indices.to_numpy(),
                sizes_to_offsets([len(chunk_words) for chunk_words in words]),
            )
            ids_by_word = self._encode_words(
                RaggedArray.from_binary(dict_encoded.dictionary)
            )
            for chunk_index, text_bounds in enumerate(bounds):
                tokens = ids_by_word.take(word_indices.row(chunk_index))
                yield RaggedArray(tokens.values, tokens.bounds[text_bounds])

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including their leading spaces, and the word offset of each text."""
        text_bytes = RaggedArray.from_binary(texts)
        spaces = np.flatnonzero(text_bytes.values[:-1] == SPACE)
        spaces = spaces[self._vocabulary.begins_word[text_bytes.values[1:][spaces]]]
        word_offsets = np.insert(
            spaces, np.searchsorted(spaces, text_bytes.bounds), text_bytes.bounds
        )
        word_offsets = word_offsets[run_starts(word_offsets)]
        return RaggedArray(
            text_bytes.values, word_offsets
        ).to_binary(), np.searchsorted(word_offsets, text_bytes.bounds)

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode multiple words per tokenizer call, then split the ids by word using byte lengths."""
        padded = np.append(words.values, np.uint8(0))
        starts = words.bounds[:-1]
        has_word_boundary = (padded[starts] == SPACE) & self._vocabulary.begins_word[
            padded[starts + 1]
        ]
        is_segment_start = (
            ~has_word_boundary
            | (words.sizes < 2)
            | (np.arange(len(words)) % _WORDS_PER_CALL == 0)
        )
        segments = RaggedArray(
            words.values, np.append(starts[is_segment_start], words.bounds[-1])
        ).to_binary()
        chunks = iter_chunk_slices(segments, _CHUNK_BYTES)
        encodings = (
            self._ids(segment)
            for chunk in chunks
            for segment in decode_texts(segments[chunk])
        )
        ids = np.fromiter(chain.from_iterable(encodings), self._vocabulary.id_type)
        token_offsets = sizes_to_offsets(self._vocabulary.token_bytes[ids])
        return RaggedArray(ids, np.searchsorted(token_offsets, words.bounds))
