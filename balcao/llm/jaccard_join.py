"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

Candidate generation shuffles only band hashes. Documents that share a band hash are verified on their full n-gram sets,
so there are no false positives, and a pair at the threshold is missed with probability at most ``1 - recall``.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct, xxhash64

from balcao.functions.expressions import named
from balcao.llm import linking
from balcao.llm.arrays import (
    extend_hashes,
    splitmix64,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    run_offsets,
)
from balcao.llm.runtime import ship_library, materialize_for_join, stored
from balcao.llm.words import Hashes, hash_words
from balcao.operators.joins import null_safe_join

_CHUNK_BYTES = 1 << 19
_NGRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``ngram`` words forms a single n-gram.
    Null texts and texts without words never match. Only ``doc_id`` and ``text`` are read, so other columns may have
    any name and content. Null and duplicate ids are allowed, and empty input produces an empty result.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 128
    block_sets: int = linking.SETS_PER_BLOCK

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram >= 1):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and ngram must be positive"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that still meet ``recall`` to limit false candidates."""
        if self.threshold == 1:
            return 1, self.max_hashes
        for rows_per_band in range(self.max_hashes, 0, -1):
            log_band_miss_prob = math.log1p(-(self.threshold**rows_per_band))
            if log_band_miss_prob * (self.max_hashes // rows_per_band) <= math.log1p(
                -self.recall
            ):
                return (
                    math.ceil(math.log1p(-self.recall) / log_band_miss_prob),
                    rows_per_band,
                )
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` and number of links to other rows (``n_links``).

        ``class_id`` is the smallest id in the row's connected component, and is null only if all of those ids are
        null. Duplicate rows are linked to each other.
        """
        return self._classified(documents).select("doc_id", "class_id", "n_links")

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each class unchanged, breaking ties by smallest text hash."""
        dedup_flags = (
            self._classified(documents)
            .filter("n_links > 0")
            .groupBy(*linking.DOCUMENT_KEY)
            .agg(*named(stays="any(is_first)", repeated="count(*) > 1"))
        )
        keyed_docs = documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
        )
        dedup_flags = materialize_for_join(
            dedup_flags.filter("repeated OR NOT stays"), "48"
        )
        unique_docs = null_safe_join(
            keyed_docs, dedup_flags, linking.DOCUMENT_KEY, "left_anti"
        )
        duplicate_docs = null_safe_join(
            keyed_docs, dedup_flags.filter("stays"), linking.DOCUMENT_KEY, "left_semi"
        )
        return unique_docs.union(
            duplicate_docs.dropDuplicates(linking.DOCUMENT_KEY)
        ).select("row.*")

    def ngram_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit hashes of each text's n-grams, in ascending order."""
        words = hash_words(pc.utf8_lower(texts))
        lengths = np.diff(words.offsets)
        ngram_counts = np.maximum(lengths - self.ngram + 1, lengths > 0)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        text_lengths = np.repeat(lengths, ngram_counts)
        hashes = words.values[starts]
        for step in range(1, self.ngram):
            hashes = extend_hashes(
                hashes,
                words.values.take(starts + step, mode="clip") * (step < text_lengths),
            )
        sorted_ngrams = map(
            np.sort,
            Hashes(splitmix64(hashes), lengths_to_offsets(ngram_counts)).per_text(),
        )
        return [ngrams[run_offsets(ngrams)[:-1]] for ngrams in sorted_ngrams]

    def _classified(self, documents: DataFrame) -> DataFrame:
        ship_library(documents.sparkSession)
        texts = linking.with_document_key(documents)
        signatures = stored(
            texts.withColumn("signature", self._signature()).select(
                *linking.DOCUMENT_KEY, "signature.*"
            )
        )
        distinct_sets = linking.deduplicate_sets(signatures, "bands")
        cells = linking.assign_bucket_cells(
            distinct_sets.selectExpr("node", "posexplode(bands) AS (band, bucket)")
        )
        # In bands where a node has no collisions, assign it a unique cell id so it cannot match another node.
        cells_expr = f"transform(sequence(0, {self.banding()[0] - 1}), band -> coalesce(met[band], -1 - node))"
        members = (
            cells.groupBy("node")
            .agg(*named(met="map_from_entries(collect_list(struct(band, cell)))"))
            .selectExpr(
                "node",
                "array_distinct(map_values(met)) AS cells",
                f"{cells_expr} AS cell_by_band",
            )
            .join(
                distinct_sets.select("node", *linking.DOCUMENT_KEY, "size", "copies"),
                "node",
            )
        )
        links = linking.compare_in_tiles(
            texts, stored(members), self._links, self.block_sets
        )
        return linking.assign_duplicate_classes(signatures, distinct_sets, links)

    def _signature(self) -> Column:
        """Compute the ``digest``, ``size`` and band hashes of the n-gram set of ``text``."""
        num_bands, rows_per_band = self.banding()
        multipliers = (
            splitmix64(np.arange(num_bands * rows_per_band)).astype(np.uint32)[:, None]
            | 1
        )

        def compute_signatures(texts: pa.Array) -> pa.StructArray:
            sets = self.ngram_sets(texts)
            minhashes = np.full(
                (len(sets), num_bands * rows_per_band),
                np.iinfo(np.uint32).max,
                np.uint64,
            )
            for minima, ngrams in zip(minhashes, sets):
                odd_hashes = ngrams.astype(np.uint32) | 1
                for i in range(0, len(odd_hashes), _NGRAMS_PER_BATCH):
                    np.minimum(
                        minima,
                        (multipliers * odd_hashes[i : i + _NGRAMS_PER_BATCH]).min(
                            axis=1
                        ),
                        out=minima,
                    )
            hashes = np.tile(np.arange(num_bands), len(sets))
            for row in minhashes.reshape(-1, rows_per_band).T:
                hashes = extend_hashes(hashes, row)
            fields = {
                "digest": pa.array(
                    [hashlib.sha256(ngrams).digest()[:16] for ngrams in sets],
                    pa.binary(),
                ),
                "size": pa.array(map(len, sets), pa.int64()),
                "bands": pa.ListArray.from_arrays(
                    num_bands * np.arange(len(sets) + 1), hashes.view(np.int64)
                ),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        @arrow_udf("digest binary, size bigint, bands array<bigint>")
        def minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        compute_signatures(texts[chunk])
                        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
                    ]
                )

        return minhash("text")

    def _links(self, tile: linking.Tile) -> np.ndarray:
        """Verify each candidate pair only in the cell of its first shared band, to avoid double counting."""
        cells = (
            tile.rows["cell_by_band"].flatten().to_numpy().reshape(len(tile.rows), -1)
        )
        shared_bands = cells[tile.left, None] == cells[tile.right]
        first_cell = np.take_along_axis(
            cells[tile.left], shared_bands.argmax(axis=2), axis=1
        )
        candidates = shared_bands.any(axis=2) & (first_cell == tile.cell)
        if not candidates.any():
            return candidates
        return candidates & tile.similar(
            self.ngram_sets(tile.rows["text"]), self.threshold
        )
