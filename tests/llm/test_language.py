"""Test n-gram language profiles and out-of-place distances against a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from balcao.llm.language import identify_languages, filter_by_language, learn_profiles
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic languages, each with its own alphabet.
LETTERS = {
    "one": "bcdefgh",
    "two": "efghijké",
    "三": "".join(map(chr, range(0x4E00, 0x5E00))),
}


def build_ngram_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return {
        lang: [generate_text(rng, 300, letters) for _ in range(5)]
        for lang, letters in LETTERS.items()
    }


@pytest.fixture(scope="module")
def profiles(spark, examples):
    rows = [(lang, text) for lang, texts in examples.items() for text in texts]
    rows += [(None, "xyz"), ("none", None), ("digits", "1")]
    return learn_profiles(
        spark.createDataFrame(rows, "lang string, text string"), size=200
    )


def test_profiles_rank_ngrams_from_all_labelled_texts(profiles, examples):
    assert profiles == {
        lang: build_ngram_profile(texts, 200) for lang, texts in examples.items()
    }


def test_predicts_language_with_smallest_out_of_place_distance(spark, profiles):
    rng = random.Random(2)
    texts = [
        generate_text(rng, length, letters).title()
        for letters in LETTERS.values()
        for length in (1, 3, 40, 30_000)
    ]
    texts += ["xyz", texts[0], f"{texts[2]} {texts[7]}"]
    expected = [(None, "und", 0.0)] * 3
    for doc_id, text in enumerate(texts):
        doc_profile = build_ngram_profile([text], 50)
        distance, lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 200
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in profiles.items()
        )
        expected.append((doc_id, lang, 1 - distance / (200 * len(doc_profile))))
    input_df = make_documents_df(
        spark, [*enumerate(texts), (None, None), (None, ""), (None, "12 ́ !?")]
    )
    input_df = input_df.selectExpr("*", "'old' AS score")
    assert_same_rows(
        collect_sorted_rows(
            identify_languages(input_df, profiles, 50), "doc_id", "lang_pred", "score"
        ),
        expected,
    )


def test_filter_keeps_target_language_rows_unchanged(spark, profiles, examples):
    input_df = make_documents_df(
        spark,
        enumerate([examples["one"][0], examples["two"][0], "чужой язык", "123", None]),
    )
    assert collect_sorted_rows(
        filter_by_language(input_df, profiles)
    ) == collect_sorted_rows(input_df.filter("doc_id < 2"))
    assert collect_sorted_rows(
        filter_by_language(input_df, profiles, ["two"]), "doc_id"
    ) == [(1,)]


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, []).selectExpr("*", "'one' AS lang")
    assert learn_profiles(empty_df) == {}
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "abc")]), {}),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(empty_df, {}).isEmpty()
