"""Backtracking byte-level BPE, which produces the same token ids as standard BPE in linear time.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that encoding the
pair's bytes on their own yields the same two tokens. The encoder takes the longest Aho-Corasick match at the current
position, falls back to shorter matches until one is compatible with the previous token, and backtracks if none is.
Dead-end positions are never revisited.
"""

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse, islice
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from balcao.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from balcao.llm.runtime import ship_library
from balcao.llm.token_ids import (
    TOKEN_ID_DTYPE,
    Encoder,
    encode_in_chunks,
    encode_column,
)

# Byte-level pre-tokenization pattern. Merges never cross word boundaries.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pair-compatibility cache is populated lazily and cleared when it reaches this size.
MAX_PAIRS = 500_000
# Limits for the per-worker word cache: number of entries and word length.
REMEMBERED_WORDS = 650_000
MAX_CACHED_WORD_LENGTH = 48

_NO_MERGE_RANK = 1 << 62
_MAYBE_NEW_UNICODE_PATTERN = re.compile("[\u0370-\U0010ffff]")
_CHUNK_BYTES = 1 << 18


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode the full ``text`` with a byte-level BPE ``tokenizer.json``. See ``token_ids`` for the output format.

    Added tokens are recognised in the text but never inserted. Null and empty texts produce no ids. Each value is
    encoded independently, so other columns, duplicate rows and the row count do not affect the result.
    """
    Vocabulary.read(tokenizer_path)
    return encode_column(text, tokenizer_path, _build_encoder)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode binary token ``ids`` to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ship_library(SparkSession.active())
    table = OffsetTable(Vocabulary.read(tokenizer_path))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_chunk_slices(values, _CHUNK_BYTES):
                yield pa.array(table.decode(values[chunk]), pa.string())

    return decode_udf(ids)


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Encode and decode ``text`` in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
    ship_library(SparkSession.active())
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    table = OffsetTable(Vocabulary(definition))

    @arrow_udf("ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_in_chunks(_build_encoder(definition), batches):
            yield pa.StructArray.from_arrays(
                [ids, pa.array(table.decode(ids), pa.string())], ["ids", "decoded"]
            )

    return round_trip_udf(text)


class Vocabulary:
    """A byte-level BPE model: ``tokens`` as bytes, ``merges`` in rank order, and ``added`` tokens."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        _validate_byte_level_bpe(tokenizer)
        ids = tokenizer["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        self.added = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        self.tokens = {
            ids[name]: bytes(map(char_to_byte.get, name))
            for name in ids
            if name not in self.added
        }
        self.merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        if sum(len(token) == 1 for token in self.tokens.values()) != 256:
            raise ValueError("the vocabulary needs a token for every byte")

    @classmethod
    def read(cls, path: str) -> Self:
        """Load the model from a ``tokenizer.json``. Raise an error if it is not plain byte-level BPE."""
        return cls(Path(path).read_text(encoding="utf-8"))


class WordCache:
    """Caches token ids per word, calling ``encode_words`` only for cache misses."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Return the binary token ids of each pre-tokenized text."""
        if len(self._known) > REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS * 3 // 4))
        cache = self._known
        misses = list(set(filterfalse(cache.__contains__, chain.from_iterable(texts))))
        cache.update(zip(misses, self._encode_words(misses)))
        encoded = [b"".join(map(cache.__getitem__, words)) for words in texts]
        for word in misses:
            if len(word) > MAX_CACHED_WORD_LENGTH:
                del cache[word]
        return encoded


class BacktrackingEncoder:
    """BPE encoder for one vocabulary. Bytes are represented as Latin-1 characters so the automaton can match them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._memory = WordCache(lambda words: map(self._word_ids, words))
        self._compatible: dict[int, bool] = {}
        self._rank = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }

        # Keep only reachable tokens, whose bytes encode to the token itself. Single bytes need no merge.
        self._origin = {
            token: (-1, token, token)
            for token, data in vocabulary.tokens.items()
            if len(data) == 1
        }
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            if (
                left in self._origin
                and right in self._origin
                and not self._merged_across(left, right)
            ):
                self._origin[token] = (rank, left, right)

        token_ids = {
            vocabulary.tokens[token].decode("latin-1"): token for token in self._origin
        }
        self._length = {token: len(text) for text, token in token_ids.items()}
        self._next_shorter = {
            token: next(
                (
                    token_ids[text[:end]]
                    for end in range(len(text) - 1, 0, -1)
                    if text[:end] in token_ids
                ),
                None,
            )
            for text, token in token_ids.items()
        }
        self._automaton = ahocorasick.Automaton()
        for text, token in token_ids.items():
            self._automaton.add_word(text, (token, len(text) - 1))
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the binary token ids of each text."""
        return pa.array(
            self._memory.encode([self._words(text) for text in texts.to_pylist()]),
            pa.binary(),
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Return the BPE token ids of ``word``."""
        size = len(word)
        longest_match = [None] * (size + 1)
        for match_end, (token, distance_to_start) in self._automaton.iter(
            word.decode("latin-1")
        ):
            longest_match[match_end - distance_to_start] = token

        lengths = self._length
        next_shorter = self._next_shorter
        pair_cache = self._compatible
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < size:
            end = position + lengths[token]
            is_valid = end not in dead_ends
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache.get(tokens[-1] << 32 | token)) is None
            ):
                is_valid = self._judge_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
                continue
            while next_shorter[token] is None:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]
            token = next_shorter[token]
        return tokens

    def _words(self, text: str) -> list[str]:
        if not any(token in text for token in self._added):
            return _pretokenize(text)
        parts = self._around_added.split(text)
        return [
            word
            for index, part in enumerate(parts)
            for word in ([part] if index % 2 else _pretokenize(part))
        ]

    def _word_ids(self, word: str) -> bytes:
        tokens = (
            [self._added[word]]
            if word in self._added
            else self.encode_word(word.encode())
        )
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _judge_pair(self, left: int, right: int) -> bool:
        """Check whether two tokens can be adjacent in a BPE encoding, and cache the result."""
        if len(self._compatible) >= MAX_PAIRS:
            self._compatible.clear()
        is_compatible = (left, right) not in self._rank and not self._merged_across(
            left, right
        )
        self._compatible[left << 32 | right] = is_compatible
        return is_compatible

    def _merged_across(self, left: int, right: int) -> bool:
        """Return whether a merge would cross the boundary between two tokens before both are fully formed.

        Undo the tokens' merges in reverse rank order, checking at each step whether the subtokens at the boundary have
        a merge that takes priority over the one just undone. On equal ranks, the leftmost merge takes priority.
        """
        while True:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return False
            if self._rank.get((left, right), _NO_MERGE_RANK) < rank_limit:
                return True


class OffsetTable:
    """Concatenated token bytes with an offset per token id, so that decoding is a single gather."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = vocabulary.tokens | {
            token: text.encode() for text, token in vocabulary.added.items()
        }
        # Out-of-range ids map to an empty sentinel entry after the last id.
        token_bytes = [tokens.get(token, b"") for token in range(max(tokens) + 2)]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = lengths_to_offsets(
            np.array([len(data) for data in token_bytes])
        )

    def decode(self, values: pa.Array) -> list[str]:
        """Decode each binary sequence of token ids to a string."""
        data, offsets = flatten_bytes(values)
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self._offsets) - 2).astype(
            np.intp
        )
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        text_bytes = self._bytes[concat_ranges(starts, lengths)].tobytes()
        boundaries = lengths_to_offsets(lengths)[
            offsets // TOKEN_ID_DTYPE.itemsize
        ].tolist()
        return [
            text_bytes[start:stop].decode(errors="replace")
            for start, stop in zip(boundaries, boundaries[1:])
        ]


def _pretokenize(text: str) -> list[str]:
    """Split text into words. Defer to ``tokenizers`` for the newest Unicode letters, on which libraries disagree."""
    if text.isascii() or all(
        unicodedata.category(char) != "Cn"
        for char in set(_MAYBE_NEW_UNICODE_PATTERN.findall(text))
    ):
        return WORD.findall(text)
    return [
        text[start:stop]
        for _, (start, stop) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Encoder:
    return BacktrackingEncoder(Vocabulary(definition)).encode


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    visible = [
        code for code in range(256) if chr(code).isprintable() and code != ord(" ")
    ]
    remapped = [code for code in range(256) if code not in visible]
    return {chr(code): code for code in visible} | {
        chr(256 + index): code for index, code in enumerate(remapped)
    }


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in tokenizer["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefixes, suffixes or dropout"
        )
