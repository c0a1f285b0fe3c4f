"""Document fingerprints from spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

Stopwords such as articles are frequent in prose but rare in menus or ads. A spot signature is one of these anchor words
plus the chain of content words that follows it. A text's fingerprint is the multiset of its spot signatures.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)

from balcao.functions.expressions import named
from balcao.llm import linking
from balcao.llm.arrays import (
    extend_hashes,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_runs,
    iter_chunk_slices,
)
from balcao.llm.runtime import ship_library, stored
from balcao.llm.words import WHITE_SPACE_AND_PUNCTUATION, Hashes, hash_words
from balcao.operators.joins import lookup

# Articles and auxiliary verbs in English, German, French, Spanish and Portuguese.
ANCHOR_WORDS = """
    a an the is are was were be been has have had can will do does did
    der die das den dem ein eine ist sind war hat wird
    le la les un une des est sont ont
    el los las una es son fue
    o os um uma foi são
"""
# Other function words in the same languages. Chains skip both these and the anchor words.
FUNCTION_WORDS = """
    and or of to in on at by for from with as that this it not
    und oder von zu mit für auf im nicht sich
    et ou de du à au en dans pour sur avec que qui pas
    y del al con por para se su no
    e da em com na não
"""

_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class SpotSignatures:
    """Extracts a chain of ``chain`` content words, spaced ``distance`` content words apart, after each anchor.

    Text is lowercased and split on ASCII whitespace and punctuation. Chains are truncated at the end of the text.
    A word acts as a fallback anchor if no anchor with a full chain is within ``reach`` words on either side. Lists and
    other languages therefore contribute to the fingerprint wherever they appear, but a short menu next to prose does not.
    """

    anchors: str = ANCHOR_WORDS
    function_words: str = FUNCTION_WORDS
    distance: int = 1
    chain: int = 3
    reach: int = 20

    def fingerprint(self, text: Column | str) -> Column:
        """Return all spot signatures of ``text`` as a sorted array of hashes, with a distinct hash per occurrence.

        Identical texts have identical fingerprints. Null text or text without words yields an empty array. Values are
        processed independently, so other columns, duplicate rows and the row count do not affect the result.
        """
        ship_library(SparkSession.active())

        @arrow_udf("array<bigint>")
        def spot_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
                    values, offsets = self.of(texts[chunk_slice])
                    yield pa.ListArray.from_arrays(offsets, values)

        return spot_signatures(text)

    def classes(
        self,
        documents_df: DataFrame,
        threshold: float = 0.8,
        block_sets: int = linking.SETS_PER_BLOCK,
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

        Documents are connected if their similarity is at least ``threshold``. The result is exact. Fingerprints are
        partitioned by length, so matches can only be in the same or an adjacent partition. Prefix filtering indexes
        each by its rarest signatures until too few remain for a match, and only pairs sharing a bucket are compared.

        An empty fingerprint forms its own cluster. Null and duplicate ids are allowed, other columns are ignored, and
        an empty input returns an empty result.
        """
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        texts_df = linking.with_document_key(documents_df)
        fingerprints_df = stored(
            texts_df.withColumn("spots", self.fingerprint("text")).selectExpr(
                *linking.DOCUMENT_KEY,
                "spots",
                "size(spots) AS size",
                "unhex(md5(string(spots))) AS digest",
            )
        )
        distinct_sets_df = linking.deduplicate_sets(fingerprints_df, "spots")
        signatures_df = distinct_sets_df.selectExpr(
            "node", "size", "explode(spots) AS spot"
        )
        partition_expr = f"floor(log({1.001 / threshold}, size))"
        # Signatures found in only one set yield no candidates and rank last, so dropping them preserves ``remaining``.
        shared_signatures_df = stored(
            signatures_df.groupBy("spot")
            .agg(*named(holders="count(*)"))
            .filter("holders > 1")
        )
        postings_df = stored(
            lookup(signatures_df, shared_signatures_df, "spot", "inner")
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY node ORDER BY holders DESC, spot DESC) AS remaining",
            )
            .filter(f"remaining / size >= {threshold}D")
            .selectExpr(
                "node",
                f"explode(array(xxhash64(spot, {partition_expr}), xxhash64(spot, {partition_expr} + 1))) AS bucket",
            )
        )
        cells_df = (
            linking.assign_bucket_cells(postings_df)
            .groupBy("node")
            .agg(*named(cells="collect_set(cell)"))
        )
        candidates_df = stored(
            cells_df.join(
                distinct_sets_df.select(
                    "node", *linking.DOCUMENT_KEY, "size", "copies"
                ),
                "node",
            )
        )
        matches_df = linking.compare_in_tiles(
            texts_df,
            candidates_df,
            lambda tile: tile.similar(self.of(tile.rows["text"]).per_text(), threshold),
            block_sets,
        )
        return linking.assign_duplicate_classes(
            fingerprints_df, distinct_sets_df, matches_df
        ).select("doc_id", "class_id")

    def of(self, texts: pa.Array) -> Hashes:
        """Compute the fingerprints of a batch of texts."""
        word_hashes, offsets = _words(texts)
        anchor_hashes, function_word_hashes = _words(
            pa.array([self.anchors, self.function_words])
        ).per_text()
        stopword_indices = (
            pc.index_in(
                word_hashes,
                pa.array(np.concatenate([anchor_hashes, function_word_hashes])),
            )
            .fill_null(-1)
            .to_numpy()
        )
        text_indices = offsets_to_segment_ids(offsets)
        is_content = stopword_indices < 0
        is_anchor = ~is_content & (stopword_indices < len(anchor_hashes))
        content_hashes = np.append(word_hashes[is_content], np.uint64(0))
        content_cumsum = lengths_to_offsets(is_content)

        positions = np.arange(len(word_hashes))
        start = offsets[text_indices]
        stop = offsets[text_indices + 1]
        has_full_chain = (
            content_cumsum[stop] - content_cumsum[1:] >= self.distance * self.chain
        )
        chain_cumsum = lengths_to_offsets(is_anchor & has_full_chain)
        window_start = np.maximum(positions - self.reach, start)
        window_stop = np.minimum(positions + self.reach + 1, stop)
        anchor_positions = np.flatnonzero(
            is_anchor | (chain_cumsum[window_start] == chain_cumsum[window_stop])
        )

        text_indices = text_indices[anchor_positions]
        signatures = word_hashes[anchor_positions]
        content_indices = content_cumsum[anchor_positions + 1] - 1
        text_end = content_cumsum[offsets[text_indices + 1]]
        for _ in range(self.chain):
            content_indices += self.distance
            signatures = extend_hashes(
                signatures,
                content_hashes[
                    np.where(content_indices < text_end, content_indices, -1)
                ],
            )

        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        signatures = _sort_hashes_per_text(Hashes(signatures, offsets)).values
        occurrence_hashes = splitmix64(
            extend_hashes(signatures, positions_in_runs(text_indices, signatures))
        )
        return _sort_hashes_per_text(Hashes(occurrence_hashes.view(np.int64), offsets))


def multiset_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the multiset Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )


def _words(texts: pa.Array) -> Hashes:
    return hash_words(pc.utf8_lower(texts), WHITE_SPACE_AND_PUNCTUATION)


def _sort_hashes_per_text(hashes: Hashes) -> Hashes:
    for values in hashes.per_text():
        values.sort()
    return hashes
