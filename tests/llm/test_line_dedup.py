"""Test that line deduplication matches a brute-force reference and runs entirely in Spark SQL."""

import random
import re

import pytest
from pyspark.sql import functions as F

from balcao.llm.line_dedup import _PostingLists, dedupe_lines
from balcao.llm.runtime import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    jaccard,
    generate_text,
    generate_texts_with_duplicates,
)
from tests.support import get_final_plan, sort_rows, collect_sorted_rows, settings


def brute_force_line_dedup(rows, threshold):
    seen_word_sets = []
    for doc_id, text in rows:
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            words = set(re.findall(r"[^ \t\r]+", line))
            if not any(
                jaccard(words, seen_words) >= threshold for seen_words in seen_word_sets
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


def run_line_dedup(spark, rows, **options):
    return collect_sorted_rows(
        dedupe_lines(make_documents_df(spark, rows), **{"counter_bits": 8, **options}),
        "doc_id",
        "text",
        "lines_removed",
    )


@pytest.mark.parametrize(("threshold", "counter_bits"), [(0.8, 12), (0.6, 2), (1, 8)])
def test_line_dedup_matches_brute_force(spark, executed_plans, threshold, counter_bits):
    rng = random.Random(threshold)
    long_line = generate_text(rng, 1500)
    lines = generate_texts_with_duplicates(rng, 150, [1, 2, 5, 9, 30, 90], 7) + [
        apply_random_edits(rng, long_line, num_edits) for num_edits in range(0, 200, 10)
    ]
    lines += ["", " ", lines[0].replace(" ", "\t") + "\r", f"  {lines[1]}"] * 3
    rng.shuffle(lines)
    rows = list(
        enumerate(
            [
                *(
                    "\n".join(lines[start : start + 7])
                    for start in range(0, len(lines), 7)
                ),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    with executed_plans.all_scalable(spark):
        actual = run_line_dedup(
            spark, rows, threshold=threshold, counter_bits=counter_bits
        )
    assert actual == sort_rows(brute_force_line_dedup(rows, threshold))


def test_finds_duplicates_across_salted_hot_keys(spark, monkeypatch):
    def fake_hot_keys(words_df, key):
        return collect_sorted_rows(
            words_df.where(f"{key} % 2 = 0")
            .selectExpr(f"xxhash64({key}) AS hot", "5 AS salts")
            .distinct()
        )

    monkeypatch.setattr("balcao.llm.line_dedup.hot_keys", fake_hot_keys)
    rows = list(
        enumerate(
            generate_texts_with_duplicates(random.Random(5), 80, [2, 5, 9, 30, 70], 4)
        )
    )
    assert run_line_dedup(spark, rows) == sort_rows(brute_force_line_dedup(rows, 0.8))


def test_hot_key_is_split_across_posting_lists(spark):
    constant_columns = (
        f"1 AS {name}" for name in ("size", "position", "bitmap", "half_bitmap")
    )
    words_df = spark.range(90_000).selectExpr(
        "int(if(id % 3 = 0, -7, id)) AS word", "id AS line", *constant_columns
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 12}):
        list_sizes_df = _PostingLists(words_df).spread(words_df).groupBy("list").count()
        total_postings, max_list_size = list_sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert total_postings == 90_000 and max_list_size < total_postings / 12


@pytest.mark.parametrize("hot", [[], [(1, 4)]])
def test_prefix_join_reuses_shuffle_exchange(spark, monkeypatch, hot):
    plans = []

    def capture_plan_and_store(df, *args):
        if "partnered" in df.columns:
            plans.append(get_final_plan(df))
        return stored(df, *args)

    monkeypatch.setattr("balcao.llm.line_dedup.hot_keys", lambda *_: hot)
    monkeypatch.setattr("balcao.llm.line_dedup.stored", capture_plan_and_store)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        dedupe_lines(
            make_documents_df(spark, [(1, "a b c d e\na b c d")]), counter_bits=4
        )
    assert re.search(r"ReusedExchange \[list#", plans[0])


def test_handles_transitive_duplicates_ties_and_null_ids_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("balcao.llm.runtime.BROADCAST_BYTES", -1)
    rows = [
        (1, "a b c d\nd c b a"),
        (1, "a b c d\nd c b a"),
        (2, "a b c d e"),
        (3, "b c d e\n\na b c"),
        (None, "c b a"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = run_line_dedup(spark, rows)
    assert actual == sort_rows(
        [
            (1, "a b c d", 1),
            (1, "a b c d", 1),
            (2, "", 1),
            (3, "\na b c", 1),
            (None, "", 1),
        ]
    )


def test_removes_near_duplicate_lines_within_long_document(spark):
    text = "\n".join(f"a b c d e f g h i j k{i}\nown{i}" for i in range(20_000))
    [(_, deduped_text, lines_removed)] = run_line_dedup(
        spark, [(1, text)], counter_bits=16
    )
    assert (deduped_text.count("a b c"), lines_removed) == (1, 19_999)


def test_words_with_colliding_sort_keys_remain_distinct(spark):
    words_df = spark.range(400_000).selectExpr(
        "md5(string(id)) AS word", "hash(word) AS key"
    )
    word_a, word_b = (
        words_df.groupBy("key")
        .agg(F.min("word"), F.max("word"))
        .where("`min(word)` < `max(word)`")
        .first()[1:]
    )
    texts = [
        word_a,
        word_b,
        f"{word_a} a b",
        f"{word_b} a b",
        f"{word_a} {word_b} c d",
        f"{word_a} {word_b} c d e",
    ]
    assert run_line_dedup(spark, list(enumerate(texts))) == [
        *((n, text, 0) for n, text in enumerate(texts[:5])),
        (5, "", 1),
    ]


def test_dedup_ignores_word_order_repetition_and_whitespace(spark):
    rng = random.Random(3)
    word_sets = [list("abc"), list("defghijklmnopqrstuvw")]
    rows = [
        (n, "  ".join(rng.sample(word_sets[n % 2] * 2, 2 * len(word_sets[n % 2]))))
        for n in range(200)
    ]
    assert [doc_id for doc_id, text, _ in run_line_dedup(spark, rows) if text] == [0, 1]


@pytest.mark.parametrize(
    "options",
    [{"threshold": 0}, {"threshold": 1.1}, {"counter_bits": 0}, {"counter_bits": 25}],
)
def test_rejects_out_of_range_parameters(spark, options):
    with pytest.raises(ValueError, match="must"):
        dedupe_lines(make_documents_df(spark, []), **options)


def test_preserves_input_columns_and_uses_no_python_udfs(spark):
    input_df = make_documents_df(spark, [])
    result_df = dedupe_lines(input_df, counter_bits=4)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        [*input_df.columns, "lines_removed"],
        [],
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
