"""Vectorized word tokenization that stores words as raw bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from shelfcast.llm.text import SPACE, span_hashes

# Translation tables that map every delimiter byte to a space.
WHITESPACE_TRANSLATION = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
# This table also lowercases ASCII letters. All non-ASCII characters are treated as letters.
ALPHANUMERIC_TRANSLATION = re.sub(
    rb"[^0-9a-z\x80-\xFF]", b" ", bytes(range(256)).lower()
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    ``spelled`` holds the bytes of each word with a trailing space. Text ``i`` consists of the words
    ``bounds[i]:bounds[i + 1]``.
    """

    spelled: RaggedArray
    bounds: np.ndarray

    @staticmethod
    def split(texts: pa.Array, translation: bytes) -> TokenizedTexts:
        """Split texts into words using a translation table. Null texts have no words."""
        text_bytes = RaggedArray.from_binary(texts)
        terminated = np.insert(text_bytes.values, text_bytes.bounds[1:], SPACE)
        data = np.frombuffer(terminated.tobytes().translate(translation), np.uint8)
        is_extra_space = data == SPACE
        is_extra_space[1:] &= data[:-1] == SPACE
        text_offsets = text_bytes.bounds + np.arange(len(text_bytes) + 1)
        text_offsets -= np.searchsorted(np.flatnonzero(is_extra_space), text_offsets)
        data = data[~is_extra_space]
        word_offsets = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return TokenizedTexts(
            RaggedArray(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.spelled)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash each phrase of ``lengths`` words beginning at ``starts``."""
        byte_starts = self.spelled.bounds[starts]
        byte_ends = self.spelled.bounds[starts + lengths]
        return span_hashes(self.spelled.values, byte_starts, byte_ends - byte_starts)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return each phrase as a space-separated string. Lengths must be at least 1."""
        byte_starts = self.spelled.bounds[starts]
        sizes = self.spelled.bounds[starts + lengths] - byte_starts - 1
        phrases = RaggedArray(
            self.spelled.values[concat_ranges(byte_starts, sizes)],
            sizes_to_offsets(sizes),
        )
        return phrases.to_binary().view(pa.string())

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        selected_words = RaggedArray.from_binary(
            self.spelled.to_binary().filter(keep_mask)
        )
        text_offsets = selected_words.bounds[
            sizes_to_offsets(RaggedArray(keep_mask, self.bounds).sums(keep_mask))
        ]
        return pc.ascii_rtrim(
            RaggedArray(selected_words.values, text_offsets)
            .to_binary()
            .view(pa.string()),
            " ",
        )

    def by_text(self, starts: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
        """Group the sorted ``starts`` and their ``fields`` into one list of structs per text.

        Each output ``start`` is relative to the first word of its text.
        """
        columns = [starts - self.bounds[self.text_of(starts)], *fields.values()]
        structs = pa.StructArray.from_arrays(columns, names=["start", *fields])
        offsets = np.searchsorted(starts, self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, structs)
