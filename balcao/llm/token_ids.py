"""Helpers for loading tokenizers and working with token id columns.

Each text's ids are stored as one binary value of little-endian unsigned 32-bit integers. Training data loaders
memory-map this format, and Spark can slice and hash it without processing individual ids.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from balcao.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from balcao.llm.runtime import ship_library
from balcao.llm.words import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
# Number of slots in each worker's word cache, and the maximum number of token ids per cached word.
WORD_SLOTS = 1 << 22
IDS_PER_SLOT = 8

_CHUNK_BYTES = 1 << 18
_DIVIDER, _WORDS_PER_CALL = "~", 128

Encoder = Callable[[pa.Array], pa.Array]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


class DirectMappedWordCache:
    """Caching encoder for tokenizers that encode each space-separated word independently of its context.

    Each word hashes to one slot in a fixed-size table, and a new word evicts the previous entry. Only cache misses are
    converted to Python strings and passed to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, slots: int = WORD_SLOTS) -> None:
        self._tokenizer = tokenizer
        [self._divider] = tokenizer.encode(_DIVIDER, add_special_tokens=False).ids
        self._hashes = np.zeros(slots, np.uint64)
        self._counts = np.zeros(slots, np.uint8)
        self._ids = np.zeros(
            slots * IDS_PER_SLOT,
            np.min_scalar_type(max(tokenizer.get_vocab().values())),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary token ids."""
        words = split_words(texts, b" ")
        hashes = words.hashes()
        slots = (hashes % np.uint64(len(self._hashes))).view(np.int64)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_ids, new_starts, new_counts = self._tokenize(words.spelled(unique_misses))

        counts = self._counts[slots].astype(np.int64)
        counts[misses] = new_counts[inverse]
        offsets = lengths_to_offsets(counts)
        ids = self._ids.take(
            concat_ranges(slots * IDS_PER_SLOT, counts), mode="clip"
        ).astype(TOKEN_ID_DTYPE)
        ids[concat_ranges(offsets[misses], counts[misses])] = new_ids[
            concat_ranges(new_starts[inverse], counts[misses])
        ]

        cacheable = np.flatnonzero(new_counts <= IDS_PER_SLOT)
        target_slots, first_per_slot = np.unique(
            slots[unique_misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_per_slot]
        self._hashes[target_slots], self._counts[target_slots] = (
            hashes[unique_misses[to_cache]],
            new_counts[to_cache],
        )
        self._ids[concat_ranges(target_slots * IDS_PER_SLOT, new_counts[to_cache])] = (
            new_ids[concat_ranges(new_starts[to_cache], new_counts[to_cache])]
        )
        return to_binary_array(
            ids, offsets[words.offsets] * TOKEN_ID_DTYPE.itemsize
        ).cast(pa.binary())

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids with each word's start and count. Words are batched using a single-token delimiter."""
        all_ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            [ids] = _encode_batch_with_library(
                self._tokenizer, [f" {_DIVIDER} ".join([*batch, ""])]
            )
            word_ends = [
                position for position, token in enumerate(ids) if token == self._divider
            ]
            if len(word_ends) == len(batch):
                counts += [
                    end - prev_end - 1
                    for prev_end, end in zip([-1, *word_ends], word_ends)
                ]
            else:
                ids_per_word = _encode_batch_with_library(self._tokenizer, batch)
                counts += map(len, ids_per_word)
                ids = [
                    token
                    for word_ids in ids_per_word
                    for token in (*word_ids, self._divider)
                ]
            all_ids += ids
        counts = np.array(counts, np.int64)
        return (
            np.array(all_ids, TOKEN_ID_DTYPE),
            lengths_to_offsets(counts + 1)[:-1],
            counts,
        )


def encode_in_chunks(
    encode: Encoder, batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Encode texts in small chunks, preserving order. Nulls are encoded as empty strings."""
    for texts in batches:
        for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
            yield encode(texts[chunk_slice].fill_null(""))


def encode_column(
    text: Column | str, tokenizer_path: str, load_encoder: Callable[[str], Encoder]
) -> Column:
    """Tokenize ``text`` with the encoder that ``load_encoder`` builds from a tokenizer file.

    The file is read on the driver and its contents are shipped with the UDF, so executors do not need a copy.
    """
    ship_library(SparkSession.active())
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_in_chunks(load_encoder(definition), batches)

    return token_ids(text)


def encode_with_library(text: Column | str, tokenizer_path: str) -> Column:
    """Tokenize ``text`` with the ``tokenizers`` library, without special tokens, truncation or padding."""
    return encode_column(text, tokenizer_path, library_encoder)


def to_id_array(ids: Column | str) -> Column:
    """Convert binary token ids to an integer array. Null yields an empty array."""
    ship_library(SparkSession.active())

    @arrow_udf("array<bigint>")
    def unpack_ids(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        return pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize,
            data.view(TOKEN_ID_DTYPE).astype(np.int64),
        )

    return unpack_ids(ids)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Encoder:
    """Build a ``tokenizers`` encoder from a JSON definition, with a word cache if spaces act only as separators."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    has_tokens_with_spaces = any(
        " " in token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    combined_ids, letter_ids, delimiter_ids = _encode_batch_with_library(
        tokenizer, [f" a  {_DIVIDER} a ", "a", _DIVIDER]
    )
    if (
        end_of_word_suffix
        and not has_tokens_with_spaces
        and len(delimiter_ids) == 1
        and combined_ids == letter_ids + delimiter_ids + letter_ids
    ):
        return DirectMappedWordCache(tokenizer).encode
    return lambda texts: pa.array(
        [
            np.array(ids, TOKEN_ID_DTYPE).tobytes()
            for ids in _encode_batch_with_library(tokenizer, texts.to_pylist())
        ]
    )


def _encode_batch_with_library(
    tokenizer: Tokenizer, texts: list[str]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
