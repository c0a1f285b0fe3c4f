"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained in Spark without pruning.

Training runs three aggregations, each with one shuffle:

1. Count words and assign their ids.
2. Partition n-grams by their second-to-last word. Their lower-order n-grams and contexts share that word, so each
   shard can compute all continuation counts and context totals above the unigram level locally. Words too frequent
   for one shard are salted by the following word.
3. Aggregate the cross-shard counts: unigram continuation counts and the context totals of salted words.

Each shard is written as a sorted hash array. Workers memory-map these files, so scoring needs no shuffle.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from balcao.llm.arrays import (
    extend_hashes,
    splitmix64,
    lengths_to_offsets,
    iter_chunk_slices,
)
from balcao.llm.hash_arrays import look_up, distribute_files, write_hash_array
from balcao.llm.runtime import ship_library, stored
from balcao.llm.tallies import PARTIAL_COUNTS_SCHEMA, Tally, reduce_shards
from balcao.llm.words import hash_words
from balcao.storage.files import Folder
from balcao.storage.scratch import scratch_folder

ORDER = 3
# Training tokens per shard. Bounds the memory a task needs to build one shard.
SHARD_TOKENS = 600_000

# Sentinel hash for the end-of-text token, and reserved ids for unknown words and the start-of-text token.
_END_HASH = np.uint64(0)
_UNKNOWN, _START, _FIRST_ID = 0, 1, 2
_NGRAM, _CONTEXT = np.uint64(1), np.uint64(2)
_HASH_CHUNK_BYTES = 1 << 18
_CHUNK_BYTES = 3 << 20
_SHARD_FILES_SCHEMA = "shard int, file string, figures array<bigint>, parcel binary"


@dataclass(frozen=True)
class KneserNeyModel:
    """The shard file locations and summary statistics of a trained model.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token, so a null or empty text
    consists of only that token. Out-of-vocabulary words are all treated as a single unseen word.
    """

    order: int
    train_tokens: int
    distinct_tokens: int
    salt_tokens: int
    word_files: list[str | None]
    ngram_files: list[str | None]
    crossing_files: list[str | None]
    # Discounts for counts of 0, 1, 2 and 3+, per order starting with unigrams.
    discounts: list[list[float]]
    # The sum of the unigram continuation counts, followed by how many of them are 1, 2 and 3+.
    unigram_totals: list[int]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        order: int = ORDER,
        folder: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Train on the full ``text`` of each row, writing to a new ``folder`` (default: an application scratch folder).

        Duplicate rows are each counted and other columns are ignored. Empty input produces an empty vocabulary.
        """
        if order < 2:
            raise ValueError("the order must be at least 2")
        spark = documents.sparkSession
        ship_library(spark)
        model_dir = Folder(spark, folder or scratch_folder(spark))
        model_dir.create_text("_started", "")
        texts = documents.select("text")

        word_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        counts_df = texts.mapInArrow(
            partial(_count_words, word_shards), PARTIAL_COUNTS_SCHEMA
        )
        words_df = reduce_shards(
            counts_df,
            word_shards,
            partial(_write_word_shard, model_dir.uri, word_shards),
            _SHARD_FILES_SCHEMA,
        )
        word_files, (num_tokens, vocab_size) = _collect_shard_files(
            stored(words_df), word_shards, 2
        )

        shards = max(1, math.ceil(num_tokens / shard_tokens))
        layout = _ShardLayout(order, word_files, shards, max(1, shard_tokens // 2))
        counts_df = texts.mapInArrow(
            partial(_count_ngrams, layout), PARTIAL_COUNTS_SCHEMA
        )
        ngrams_df = stored(
            reduce_shards(
                counts_df,
                shards,
                partial(_write_ngram_shard, model_dir.uri, word_shards),
                _SHARD_FILES_SCHEMA,
            )
        )
        ngram_files, counts_of_counts = _collect_shard_files(
            ngrams_df, shards, 4 * (order - 1)
        )

        cross_shard_df = ngrams_df.filter("parcel IS NOT NULL").select(
            "shard", "parcel"
        )
        totals_df = reduce_shards(
            cross_shard_df,
            word_shards,
            partial(_write_cross_shard_totals, model_dir.uri),
            _SHARD_FILES_SCHEMA,
        )
        crossing_files, unigrams = _collect_shard_files(totals_df, word_shards, 8)

        discounts = [
            _estimate_discounts(*counts)
            for counts in np.reshape(
                unigrams[4:] + counts_of_counts, (order, 4)
            ).tolist()
        ]
        files = word_files, ngram_files, crossing_files
        model = cls(
            order,
            num_tokens,
            vocab_size,
            layout.salt_tokens,
            *files,
            discounts,
            unigrams[:4],
        )
        model_dir.create_text("model.json", json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a trained model from ``folder``."""
        model = cls(**json.loads(Folder(spark, folder).read_text("model.json")))
        distribute_files(
            spark, [*model.word_files, *model.ngram_files, *model.crossing_files]
        )
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Add score columns for the full ``text`` of each row, keeping all rows and replacing same-named columns.

        ``score`` is the log10 probability and ``perplexity`` is the per-token perplexity. ``n_tokens`` counts all
        tokens and ``n_known`` those seen in training. ``base_score`` is a baseline log10 probability from a unigram
        model with add-one smoothing.
        """
        ship_library(documents.sparkSession)
        metrics = self._figures("text")
        columns = {
            name: metrics[name]
            for name in ("n_tokens", "n_known", "base_score", "score")
        }
        return documents.withColumns(columns).withColumn(
            "perplexity", expr("pow(10, -score / n_tokens)")
        )

    def _figures(self, text_column: str) -> Column:
        @arrow_udf("n_tokens bigint, n_known bigint, base_score double, score double")
        def kneser_ney(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES // 2):
                    yield self._score_texts(texts[chunk])

        return kneser_ney(text_column)

    def _score_texts(self, texts: pa.Array) -> pa.StructArray:
        layout = _ShardLayout(
            self.order, self.word_files, len(self.ngram_files), self.salt_tokens
        )
        tokens = layout.tokens(texts)
        files = [*self.ngram_files, *self.crossing_files]
        crossing_shards = len(self.crossing_files)

        unigram_counts = look_up(
            self.crossing_files,
            _get_shard_ids(tokens.ids, crossing_shards),
            tokens.ids,
            4,
        )[:, 0]
        uniform_probs = np.full(len(unigram_counts), 1 / (self.distinct_tokens + 1))
        probs = self._interpolated(
            1, unigram_counts, np.array([self.unigram_totals]), uniform_probs
        )[tokens.word]

        # Only look up a context or n-gram if its lower-order suffix was found; otherwise it cannot be in the model.
        active, ngram_found = (
            np.flatnonzero(tokens.ngrams[1] != _UNKNOWN),
            tokens.ngrams[0] != _UNKNOWN,
        )
        for order in range(2, self.order + 1):
            words, shard_ids = [
                column[active] for column in tokens.ngrams[:order]
            ], tokens.shards[active]
            contexts = _hash_ngram(_CONTEXT, words[1:])
            file_ids = np.where(
                tokens.salted[active],
                layout.shards + _get_shard_ids(contexts, crossing_shards),
                shard_ids,
            )
            totals = look_up(files, file_ids, contexts, 4)
            candidates = np.flatnonzero(ngram_found[active] & (totals[:, 0] > 0))
            counts = np.zeros(len(active), np.int64)
            counts[candidates] = look_up(
                files,
                shard_ids[candidates],
                _hash_ngram(_NGRAM, [word[candidates] for word in words]),
                4,
            )[:, 0]
            probs[active] = self._interpolated(order, counts, totals, probs[active])
            ngram_found[active] = counts > 0
            active = active[totals[:, 0] > 0]

        base_scores = np.log10(
            (tokens.counts + 1) / (self.train_tokens + self.distinct_tokens + 1)
        )
        per_token = (
            (tokens.counts[tokens.word] > 0).astype(np.int64),
            base_scores[tokens.word],
            np.log10(probs),
        )
        metrics = [
            np.diff(tokens.offsets),
            *(np.add.reduceat(values, tokens.offsets[:-1]) for values in per_token),
        ]
        return pa.StructArray.from_arrays(
            metrics, ["n_tokens", "n_known", "base_score", "score"]
        )

    def _interpolated(
        self,
        order: int,
        counts: np.ndarray,
        totals: np.ndarray,
        lower_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute interpolated probabilities, redistributing the discounted mass by the lower-order probabilities."""
        discounts = np.array(self.discounts[order - 1])
        backoff_mass = sum(totals[:, count] * discounts[count] for count in (1, 2, 3))
        discounted = counts - discounts[np.minimum(counts, 3)]
        return np.where(
            totals[:, 0] > 0,
            (discounted + backoff_mass * lower_probs) / np.maximum(totals[:, 0], 1),
            lower_probs,
        )


class _TokenBatch(NamedTuple):
    """A batch of tokenized texts. ``word`` indexes into ``ids`` and ``counts``, which have one entry per distinct word.

    ``ngrams[k]`` holds the id of the token ``k`` positions before each token.
    """

    offsets: np.ndarray
    word: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    ngrams: list[np.ndarray]
    shards: np.ndarray
    salted: np.ndarray


class _ShardLayout(NamedTuple):
    """The n-gram partitioning scheme. A word gets one more salt bucket for every ``salt_tokens`` occurrences."""

    order: int
    word_files: list[str | None]
    shards: int
    salt_tokens: int

    def tokens(self, texts: pa.Array) -> _TokenBatch:
        offsets, word_indices, hashes = _index_distinct_words(texts)
        ids, counts = look_up(
            self.word_files, _get_shard_ids(hashes, len(self.word_files)), hashes, 2
        ).T.copy()
        ngrams = [ids[word_indices]]
        for _ in range(1, self.order):
            ngrams.append(np.roll(ngrams[-1], 1))
            ngrams[-1][offsets[:-1]] = _START
        # The roll gives each text's first token the end token's salt count. Start and end tokens are equally frequent.
        num_salts = np.roll((counts // self.salt_tokens + 1)[word_indices], 1)
        salted = num_salts > 1
        shard_keys = splitmix64(ngrams[1]) >> np.uint64(1)
        shard_keys[salted] += splitmix64(ngrams[0][salted]) % num_salts[salted].view(
            np.uint64
        )
        return _TokenBatch(
            offsets,
            word_indices,
            ids,
            counts,
            ngrams,
            (shard_keys % np.uint64(self.shards)).view(np.int64),
            salted,
        )


def _index_distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts, returning text offsets, token indices and distinct word hashes."""
    parts = [
        hash_words(pc.ascii_lower(texts[chunk]))
        for chunk in iter_chunk_slices(texts, _HASH_CHUNK_BYTES)
    ]
    tokens = np.concatenate(
        [np.insert(words, offsets[1:], _END_HASH) for words, offsets in parts]
    )
    encoded = pa.array(tokens).dictionary_encode()
    lengths = np.concatenate([np.diff(offsets) + 1 for _, offsets in parts])
    return (
        lengths_to_offsets(lengths),
        encoded.indices.to_numpy().astype(np.intp),
        encoded.dictionary.to_numpy(),
    )


def _get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return (
        (splitmix64(keys) & np.uint64(0xFFFFFFFF)) * np.uint64(shards) >> np.uint64(32)
    ).view(np.int64)


def _hash_ngram(key_type: np.uint64, words: list[np.ndarray]) -> np.ndarray:
    """Hash an n-gram or context. The top bit is set to avoid collisions with word ids."""
    keys = splitmix64(words[0]) + key_type
    for word in words[1:]:
        keys = extend_hashes(keys, word)
    return splitmix64(keys) | np.uint64(1 << 63)


def _count_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunk_counts(texts: pa.Array) -> Iterator[Tally]:
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            _, word_indices, hashes = _index_distinct_words(texts[chunk])
            yield Tally([hashes], [np.bincount(word_indices)])

    for batch in batches:
        words = Tally.total(iter_chunk_counts(batch["text"]))
        yield words.parcels(_get_shard_ids(words.items[0], shards))


def _write_word_shard(
    folder: str, shards: int, shard: int, words: Tally
) -> Iterable[dict]:
    ids = _FIRST_ID + np.arange(len(words)) * shards + shard
    file = write_hash_array(
        folder, words.items[0], np.column_stack([ids, *words.counts]), whole_keys=True
    )
    return [
        {"shard": shard, "file": file, "figures": [words.counts[0].sum(), len(words)]}
    ]


def _count_ngrams(
    layout: _ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(
            batch["text"], _CHUNK_BYTES, max_rows=len(batch)
        ):
            tokens = layout.tokens(batch["text"][chunk])
            ngrams = Tally(
                [*tokens.ngrams, 2 * tokens.shards + tokens.salted],
                [np.ones_like(tokens.word)],
            ).summed()
            *words, routing_key = ngrams.items
            yield Tally([*words, routing_key & 1], ngrams.counts).parcels(
                routing_key >> 1, together=words[1]
            )


def _write_ngram_shard(
    folder: str, crossing_shards: int, shard: int, ngrams: Tally
) -> Iterable[dict]:
    """Write a shard's n-grams and contexts for every order, and emit partial counts for cross-shard aggregation."""
    local_counts = []
    cross_shard_counts = []
    counts_of_counts = []
    while len(ngrams.items) > 2:
        (*words, salted), (counts,) = ngrams.items, ngrams.counts
        counts_of_counts = _counts_of_counts(counts) + counts_of_counts
        contexts = Tally(
            [_hash_ngram(_CONTEXT, words[1:]), salted], _to_context_totals(counts)
        ).summed()
        is_local = contexts.items.pop() == 0
        local_counts += [
            Tally([_hash_ngram(_NGRAM, words)], _pad_counts(counts)),
            contexts[is_local],
        ]
        cross_shard_counts.append(contexts[~is_local])
        # Lower orders use continuation counts: each distinct higher-order n-gram contributes 1 regardless of frequency.
        ngrams = Tally([*words[:-1], salted], [np.ones_like(counts)]).summed()
    cross_shard_counts.append(
        Tally(ngrams.items[:1], _pad_counts(*ngrams.counts)).summed()
    )

    local_counts = Tally.joined(local_counts)
    cross_shard_counts = Tally.joined(cross_shard_counts)
    file = write_hash_array(
        folder, local_counts.items[0], np.stack(local_counts.counts).T
    )
    shuffle_rows = cross_shard_counts.parcels(
        _get_shard_ids(cross_shard_counts.items[0], crossing_shards)
    ).to_pylist()
    return [{"shard": shard, "file": file, "figures": counts_of_counts}, *shuffle_rows]


def _write_cross_shard_totals(folder: str, shard: int, sums: Tally) -> Iterable[dict]:
    unigram_counts = sums.counts[0][sums.items[0] >= 0]
    stats = [
        *(column.sum() for column in _to_context_totals(unigram_counts)),
        *_counts_of_counts(unigram_counts),
    ]
    file = write_hash_array(folder, sums.items[0], np.stack(sums.counts).T)
    return [{"shard": shard, "file": file, "figures": stats}]


def _to_context_totals(counts: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to its context totals: its count, and indicators for counts of 1, 2 and 3+."""
    return [counts, counts == 1, counts == 2, counts >= 3]


def _pad_counts(counts: np.ndarray) -> list[np.ndarray]:
    return [counts, *[np.broadcast_to(np.int64(0), len(counts))] * 3]


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [np.count_nonzero(counts == count) for count in (1, 2, 3, 4)]


def _estimate_discounts(*histogram: int) -> list[float]:
    """Estimate discounts from the counts of counts 1 to 4. Fall back to half the count if undefined or out of range."""
    discounts = [0.0]
    for k in (1, 2, 3):
        is_defined = histogram[0] and histogram[k - 1]
        estimate = (
            is_defined
            and k
            - (k + 1)
            * histogram[0]
            / (histogram[0] + 2 * histogram[1])
            * histogram[k]
            / histogram[k - 1]
        )
        discounts.append(estimate if 0 < estimate < k else k / 2)
    return discounts


def _collect_shard_files(
    shards_df: DataFrame, shards: int, num_stats: int
) -> tuple[list[str | None], list[int]]:
    """Distribute the shard files to workers, and return their locations and the statistics summed across shards."""
    rows = (
        shards_df.filter("file IS NOT NULL")
        .select("shard", "file", "figures")
        .collect()
    )
    file_by_shard = {row.shard: row.file for row in rows}
    files = [file_by_shard.get(shard) for shard in range(shards)]
    distribute_files(shards_df.sparkSession, files)
    return files, [
        sum(row.figures[index] for row in rows) for index in range(num_stats)
    ]
