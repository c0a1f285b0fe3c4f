"""Language identification using n-gram rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters in lowercased words, with a space marking each word
boundary. The distance between a document and a language is the out-of-place measure: the total difference between the
n-gram ranks in the document and in the language's profile.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct

from balcao.llm.arrays import positions_in_runs, iter_chunk_slices, run_offsets
from balcao.llm.runtime import ship_library

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Every task holds all profiles in memory, so exceeding this many labels raises an error.
MAX_LANGUAGES = 1000
# A text scores below this only if nearly all of its frequent n-grams are missing from every profile.
MIN_SCORE = 0.1

# An n-gram is encoded as three zero-padded 21-bit code points, so codes sort in the same order as the n-grams.
_CHAR_BIT_SHIFTS = (42, 21, 0)
_PADDING, _EDGE = 0, 1
_CHUNK_BYTES = 1 << 17

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    labelled_df: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> dict[str, list[str]]:
    """Return the top ``size`` n-grams for each ``lang`` by descending frequency, counted over the full ``text``.

    Ties are broken by n-gram sort order. Rows with a null ``lang`` or ``text`` are skipped, duplicate rows are counted
    each time, and other columns are ignored. Empty input produces no profiles.
    """
    ship_library(labelled_df.sparkSession)
    valid_df = labelled_df.select("lang", "text").dropna()
    counts_df = valid_df.mapInArrow(
        _count_by_language, "lang string, ngram bigint, seen bigint"
    )
    ranked_df = (
        counts_df.groupBy("lang", "ngram")
        .agg(F.sum("seen").alias("seen"))
        .selectExpr(
            "lang",
            "row_number() OVER (PARTITION BY lang ORDER BY seen DESC, ngram) AS place",
            "ngram",
        )
        .filter(f"place <= {size}")
    )
    profiles_df = ranked_df.groupBy("lang").agg(
        expr("array_sort(collect_list(struct(place, ngram))).ngram")
    )
    rows = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {lang: [_decode_ngram(code) for code in codes] for lang, codes in rows}


def identify_languages(
    documents: DataFrame, profiles: Profiles, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for the profile closest to the top ``size`` n-grams of the full ``text``.

    ``score`` ranges from 0 (the profile contains none of the n-grams) to 1 (all ranks match). Ties are broken by
    language sort order. Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` is
    empty. Every row is preserved and classified on its text alone. Existing output columns are overwritten.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = _ProfileRanks(profiles)
        for texts in batches:
            predictions = [
                ranks.nearest(texts[chunk], size)
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            ]
            yield pa.concat_arrays(predictions)

    prediction = predict_language("text")
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    profiles: Profiles,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the unmodified rows classified as one of ``languages`` (default: any) with at least ``min_score``."""
    allowed_langs = [
        lang
        for lang in (profiles if languages is None else languages)
        if lang != UNDETERMINED
    ]
    scored_df = identify_languages(
        documents.select("text", struct("*").alias("row")), profiles
    )
    return scored_df.filter(
        col("lang_pred").isin(allowed_langs) & (col("score") >= min_score)
    ).select("row.*")


class _ProfileRanks:
    """Lookup table of n-gram ranks per profile. A missing n-gram incurs the maximum out-of-place penalty."""

    def __init__(self, profiles: Profiles) -> None:
        languages = sorted(profiles) or [UNDETERMINED]
        encoded = [
            np.array(
                [_encode_ngram(ngram) for ngram in profiles.get(lang, ())], np.int64
            )
            for lang in languages
        ]
        self._languages = np.array(languages, dtype=object)
        self._penalty = max(1, *map(len, encoded))
        self._ngrams = np.unique(np.concatenate([[np.iinfo(np.int64).max], *encoded]))
        self._places = np.full(
            (len(languages), len(self._ngrams)), -1, np.min_scalar_type(-self._penalty)
        )
        for profile_ranks, codes in zip(self._places, encoded):
            profile_ranks[np.searchsorted(self._ngrams, codes)] = np.arange(len(codes))

    def nearest(self, text_array: pa.Array, size: int) -> pa.StructArray:
        texts = text_array.fill_null("").to_pylist()
        text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort(
            text_ids * (counts.max(initial=0) + 1) - counts, kind="stable"
        )
        ranks = positions_in_runs(text_ids)
        top_mask = ranks < size
        text_ids = text_ids[top_mask]
        ngrams = ngrams[order[top_mask]]
        ranks = ranks[top_mask]

        vocab_idx = np.searchsorted(self._ngrams, ngrams)
        vocab_idx[self._ngrams[vocab_idx] != ngrams] = -1
        raw_scores = np.empty((len(self._places), len(texts)))
        for lang_scores, profile_ranks in zip(raw_scores, self._places):
            expected_ranks = profile_ranks[vocab_idx]
            similarity = np.maximum(
                self._penalty - np.abs(expected_ranks - ranks), 0
            ) * (expected_ranks >= 0)
            lang_scores[:] = np.bincount(text_ids, similarity, len(texts))

        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        language = np.where(
            has_letters, self._languages[raw_scores.argmax(axis=0)], UNDETERMINED
        )
        score = (
            has_letters
            * raw_scores.max(axis=0)
            / (np.bincount(text_ids, minlength=len(texts)).clip(1) * self._penalty)
        )
        return pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), pa.array(score)], ["lang_pred", "score"]
        )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        chunk_counts = [
            _count_ngrams(
                batch["text"][chunk].to_pylist(), languages.indices[chunk].to_numpy()
            )
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
        ]
        partial_counts = pa.table(
            [np.concatenate(parts) for parts in zip(*chunk_counts)],
            ["lang", "ngram", "seen"],
        )
        totals = partial_counts.group_by(
            ["lang", "ngram"], use_threads=False
        ).aggregate([("seen", "sum")])
        columns = [
            languages.dictionary.take(totals["lang"]),
            totals["ngram"],
            totals["seen_sum"],
        ]
        yield from pa.table(columns, partial_counts.column_names).to_batches()


def _count_ngrams(
    texts: list[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group IDs, n-gram codes and counts, sorted by group and code. Multiple texts may share a group."""
    code_points = np.frombuffer(
        f" {'  '.join(texts)}   ".encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    # Dictionary-encode only the observed characters to keep the keys narrow, which sorts several times faster.
    observed = np.flatnonzero(np.bincount(code_points))
    alphabet, symbol_ids = np.unique(
        [_PADDING, *map(_normalize_code_point, observed.tolist())], return_inverse=True
    )
    unique_groups, group_ids = np.unique(group_ids, return_inverse=True)
    bits = (len(alphabet) - 1).bit_length()
    symbol_lookup = np.zeros(
        observed[-1] + 1,
        np.uint32 if len(unique_groups) << 3 * bits <= 1 << 32 else np.uint64,
    )
    symbol_lookup[observed] = symbol_ids[1:]
    symbols = symbol_lookup[code_points]

    symbol_groups = np.repeat(
        group_ids.astype(symbols.dtype), [len(text) + 2 for text in texts]
    )
    unigrams = (symbol_groups << bits | symbols[:-2]) << 2 * bits
    bigrams = unigrams | symbols[1:-1] << bits
    keys = np.concatenate([unigrams, bigrams, bigrams | symbols[2:]])
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]

    first, second, third = (
        keys >> shift * bits & (1 << bits) - 1 for shift in (2, 1, 0)
    )
    valid_idx = np.flatnonzero((second > _EDGE) | (first > _EDGE) & (third == _PADDING))
    codes = sum(
        (alphabet << shift)[symbol[valid_idx]]
        for symbol, shift in zip((first, second, third), _CHAR_BIT_SHIFTS)
    )
    return (
        unique_groups[keys[valid_idx] >> 3 * bits].astype(np.int64),
        codes,
        np.diff(offsets)[valid_idx],
    )


@cache
def _normalize_code_point(point: int) -> int:
    """Lowercase a letter or combining mark, and map any other code point to a space."""
    character = chr(point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << shift for character, shift in zip(ngram, _CHAR_BIT_SHIFTS)
    )


def _decode_ngram(code: int) -> str:
    return "".join(
        chr(code >> shift & (1 << 21) - 1) for shift in _CHAR_BIT_SHIFTS
    ).rstrip("\0")
