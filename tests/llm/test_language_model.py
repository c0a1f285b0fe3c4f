"""Test the sharded Kneser-Ney model's probabilities against a reference implementation of the standard formula."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from balcao.llm.hash_arrays import look_up, write_hash_array
from balcao.llm.kneser_ney import KneserNeyModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    generate_texts_with_duplicates,
)
from tests.support import assert_same_rows, collect_sorted_rows

START, END = "start", "end"


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + (text or "").encode().lower().split() + [END]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            for k in (1, 2, 3):
                base_discount = count_of_counts[1] and count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimate = (
                    base_discount
                    and count_of_counts[k]
                    and k
                    - (k + 1)
                    * base_discount
                    * count_of_counts[k + 1]
                    / count_of_counts[k]
                )
                self.discounts[length, k] = estimate if 0 < estimate < k else k / 2
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                counts.total(),
                sum(
                    self.discount(len(context) + 1, count) for count in counts.values()
                ),
            )
            for context, counts in self.followers.items()
        }

    def discount(self, length, count):
        return self.discounts.get((length, min(count, 3)), 0)

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]][ngram[-1]],
            self.totals[ngram[:-1]],
        )
        return (
            count - self.discount(len(ngram), count) + discount_mass * lower_order_prob
        ) / total


@pytest.mark.parametrize("size", [0, 1, 9, 5000])
def test_hash_array_lookup_matches_only_stored_keys(tmp_path, size):
    keys = np.arange(2 * size + 1) * 7
    rows = np.column_stack([keys % 900 + 1, keys % 2 << 40])[:size]
    actual = look_up(
        [write_hash_array(str(tmp_path), keys[:size], rows)],
        np.zeros_like(keys),
        keys,
        2,
    )
    assert actual.tolist() == rows.tolist() + [[0, 0]] * (size + 1)


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 10**6), (3, 300), (5, 2000)])
def test_scores_match_reference_with_and_without_salting(spark, order, shard_tokens):
    rng = random.Random(order)
    train_texts = [
        *generate_texts_with_duplicates(rng, 40, [1, 20, 90], 5),
        *EDGE_CASE_TEXTS,
        "the " * 3000,
    ]
    texts = [
        *train_texts[::4],
        *EDGE_CASE_TEXTS,
        "THE É unseen é",
        generate_text(rng, 20_000),
    ]
    model = KneserNeyModel.train(
        make_documents_df(spark, enumerate(train_texts)),
        order,
        shard_tokens=shard_tokens,
    )
    scored_df = model.score(
        make_documents_df(spark, enumerate(texts)).selectExpr("*", "'old' AS score")
    )

    reference_model = ReferenceNgramModel(train_texts, order)
    word_counts = Counter(
        word for text in train_texts for word in extract_ngrams(text, 1)
    )
    expected = [
        (
            doc_id,
            len(extract_ngrams(text, 1)),
            sum(word in word_counts for word in extract_ngrams(text, 1)),
            sum(
                math.log10(
                    (word_counts[word] + 1)
                    / (word_counts.total() + len(word_counts) + 1)
                )
                for word in extract_ngrams(text, 1)
            ),
            sum(
                math.log10(reference_model.chance(ngram))
                for ngram in extract_ngrams(text, order)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (model.train_tokens, model.distinct_tokens) == (
        word_counts.total(),
        len(word_counts),
    )
    assert_same_rows(
        collect_sorted_rows(
            scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
        ),
        expected,
    )
    context = extract_ngrams("the a", order)[1][:-1]
    assert sum(
        reference_model.chance(context + word) for word in [*word_counts, ("unseen",)]
    ) == pytest.approx(1)


def test_saved_model_scores_held_out_text_higher_than_reversed_text(spark, tmp_path):
    rng = random.Random(1)
    model_dir = str(tmp_path / "model")
    phrases = [generate_text(rng, 4) for _ in range(30)]
    held_out, *train_texts = (" ".join(rng.choices(phrases, k=20)) for _ in range(60))
    trained_model = KneserNeyModel.train(
        make_documents_df(spark, enumerate(train_texts)), folder=model_dir
    )
    loaded_model = KneserNeyModel.load(spark, model_dir)
    assert loaded_model == trained_model
    scored_df = loaded_model.score(
        make_documents_df(
            spark, enumerate([held_out, " ".join(held_out.split()[::-1])])
        )
    )
    original_row, reversed_row = scored_df.orderBy("doc_id").collect()
    assert original_row.score > original_row.base_score
    assert 5 * original_row.perplexity < reversed_row.perplexity
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(make_documents_df(spark, []), folder=model_dir)


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark):
    model = KneserNeyModel.train(make_documents_df(spark, []))
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(None, "a b")])),
        "n_tokens",
        "n_known",
        "score",
    ) == [(3, 0, 0)]
    assert model.score(make_documents_df(spark, [])).isEmpty()
