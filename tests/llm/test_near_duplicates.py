"""Test the n-gram Jaccard join and spot signatures against brute-force references."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from balcao.llm.jaccard_join import JaccardJoin
from balcao.llm.spot_signatures import (
    ANCHOR_WORDS,
    FUNCTION_WORDS,
    SpotSignatures,
    multiset_jaccard,
)
from balcao.llm.words import hash_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    jaccard,
    generate_text,
    generate_texts_with_duplicates,
)
from tests.support import sort_rows, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    long_text = generate_text(rng, 20_000)
    texts = [
        *generate_texts_with_duplicates(rng, 40, [3, 6, 60, 150], 4),
        *EDGE_CASE_TEXTS,
        "X",
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[:9000],
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "another text under one id"),
        (None, texts[5]),
        (None, "nobody"),
    ]


def ngrams(text):
    words = re.findall(r"\S+", (text or "").lower(), re.ASCII)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_spot_signatures(text, distance=1, chain_length=3, anchor_radius=20):
    words = re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower(), re.ASCII)
    anchors = set(ANCHOR_WORDS.split())
    stopwords = set(f"{ANCHOR_WORDS} {FUNCTION_WORDS}".split())
    chains = [
        [word for word in words[pos + 1 : pos + 60] if word not in stopwords][
            distance - 1 :: distance
        ][:chain_length]
        for pos in range(len(words))
    ]
    has_full_signature = [
        word in anchors and len(chain_words) == chain_length
        for word, chain_words in zip(words, chains)
    ]
    signatures = Counter(
        (word, *chains[pos])
        for pos, word in enumerate(words)
        if word in anchors
        or not any(
            has_full_signature[max(pos - anchor_radius, 0) : pos + anchor_radius + 1]
        )
    )
    return {
        (signature, occurrence)
        for signature, count in signatures.items()
        for occurrence in range(count)
    }


def test_word_hashes_are_consistent_and_collision_free():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join("q" * size + suffix for size in range(80) for suffix in "ab"),
        "x x",
    ]
    words = [word for text in texts for word in (text or "").encode().split()]
    hashes = hash_words(pa.array(["skipped", *texts])[1:])
    assert [len(text_hashes) for text_hashes in hashes.per_text()] == [
        len((text or "").encode().split()) for text in texts
    ]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.5, 0.9), (0.8, 0.9999), (0.95, 0.99), (1, 0.5)]
)
def test_lsh_banding_meets_target_recall_with_max_rows_per_band(threshold, recall):
    bands, rows = JaccardJoin(threshold, recall=recall).banding()
    assert bands * rows <= 128
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold ** (rows + 1)) ** (128 // (rows + 1))
    )


@pytest.mark.parametrize("block_sets", [8, 1024])
def test_clusters_and_degrees_match_brute_force_across_block_sizes(
    spark, executed_plans, rows, block_sets
):
    ids, texts = zip(*rows)
    with executed_plans.all_scalable(spark):
        actual = collect_sorted_rows(
            JaccardJoin(block_sets=block_sets).classes(make_documents_df(spark, rows))
        )
    assert actual == sort_rows(
        brute_force_components(ids, [ngrams(text) for text in texts], 0.8)
    )


def test_keeps_one_unchanged_row_per_cluster_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("balcao.llm.runtime.BROADCAST_BYTES", -1)
    eight_words, nine_words, ten_words = (
        " ".join("abcdefghij"[:size]) for size in (8, 9, 10)
    )
    rows = [
        (4, eight_words),
        (3, nine_words.upper()),
        (5, ten_words),
        (3, nine_words.upper()),
        (6, "a b c d e f"),
        (7, None),
        (8, ""),
        (None, "y"),
    ]
    input_df = make_documents_df(spark, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = JaccardJoin().drop_near_duplicates(input_df)
        assert deduped_df.columns == input_df.columns
        assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(rows[3:])


@pytest.mark.parametrize(("distance", "chain"), [(1, 3), (2, 2)])
def test_fingerprint_similarity_matches_spot_signature_jaccard(
    spark, rows, distance, chain
):
    texts = sorted(text or "" for _, text in rows)
    pairs = [(None, ""), *zip(texts, texts[1:])]
    fingerprint = SpotSignatures(distance=distance, chain=chain).fingerprint
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        multiset_jaccard(fingerprint("a"), fingerprint("b"))
    )
    expected = [
        (
            compute_spot_signatures(a, distance, chain),
            compute_spot_signatures(b, distance, chain),
        )
        for a, b in pairs
    ]
    assert [row[0] for row in similarity_df.collect()] == [
        jaccard(a, b) or a == b for a, b in expected
    ]


def test_fingerprint_ignores_boilerplate_without_anchors():
    article = "the quick fox jumps over a lazy dog today again"
    article_sigs, page_sigs = (
        SpotSignatures()
        .of(pa.array([article, f"Home | News | Login\n{article.upper()}.\nCopyright"]))
        .per_text()
    )
    assert len(article_sigs) == 2
    assert article_sigs.tolist() == page_sigs.tolist()


def test_single_anchor_line_does_not_dominate_list_fingerprint():
    # The licence line and the lists are synthetic.
    licence_line = "shared under the open badge licence"
    items_a, items_b = (
        [f"{prefix}{i}" for i in range(300)] for prefix in ("bolt", "seed")
    )
    lists = [
        [licence_line, *items_a],
        [licence_line, *items_b],
        [licence_line, *items_a[:150], *items_b[:150]],
        items_a,
    ]
    texts = [*map(" ".join, lists), "caged badge the", "faded cabbage the"]
    sigs_a, sigs_b, mixed_sigs, no_licence_sigs, short_sigs_a, short_sigs_b = map(
        set, SpotSignatures().of(pa.array(texts)).per_text()
    )
    assert jaccard(sigs_a, sigs_b) < 0.01
    assert 0.25 < jaccard(sigs_a, mixed_sigs) < 0.4
    assert jaccard(sigs_a, no_licence_sigs) > 0.9
    assert jaccard(short_sigs_a, short_sigs_b) < 0.5


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_fingerprint_clusters_match_brute_force(spark, executed_plans, rows, threshold):
    ids, texts = zip(*rows)
    with executed_plans.all_scalable(spark):
        actual = collect_sorted_rows(
            SpotSignatures().classes(
                make_documents_df(spark, rows), threshold, block_sets=16
            )
        )
    assert actual == sort_rows(
        row[:2]
        for row in brute_force_components(
            ids, [compute_spot_signatures(text) for text in texts], threshold
        )
    )


def test_empty_input_produces_no_clusters(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_sorted_rows(JaccardJoin().classes(empty_df))
        == collect_sorted_rows(SpotSignatures().classes(empty_df))
        == []
    )
