"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from balcao.llm.arrays import extend_hashes, flatten_bytes, splitmix64

WHITE_SPACE = string.whitespace.encode()
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


class Hashes(NamedTuple):
    """64-bit hashes for a batch of texts. The hashes of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        """Return one view of ``values`` per text."""
        bounds = self.offsets.tolist()
        return [self.values[start:stop] for start, stop in zip(bounds, bounds[1:])]


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return _hash_spans(self.data, self.starts, self.lengths)

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words selected by ``indices`` to strings."""
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self.data[start : start + length].decode() for start, length in spans]


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Hashes:
    """Tokenize the texts with ``split_words`` and hash each word."""
    words = split_words(texts, separators)
    return Hashes(words.hashes(), words.offsets)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
    """Split each text on the ASCII ``separators`` into non-empty words, in order. Null texts yield no words."""
    data, offsets = flatten_bytes(texts)
    # Prefix each text with a separator, and pad the end so that eight-byte reads stay in bounds.
    bounds = offsets.tolist()
    separator = separators[:1]
    padded = separator.join(
        [
            b"",
            *(data[start:stop] for start, stop in zip(bounds, bounds[1:])),
            separator * 8,
        ]
    )
    in_word = np.frombuffer(
        padded.translate(bytes(code not in separators for code in range(256))), bool
    )
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = transitions[::2].copy()
    lengths = transitions[1::2] - transitions[::2]
    return WordSpans(
        padded,
        starts,
        lengths,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = extend_hashes(
        lengths, uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = (
            uint64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = extend_hashes(hashes[pending], chunks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return splitmix64(hashes)
