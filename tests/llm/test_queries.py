"""Test the corpus queries and pipeline on the sample tables."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from balcao.llm import queries
from balcao.llm.runtime import stored
from balcao.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, vocabulary
from tests.support import sort_rows, collect_as_dict, collect_sorted_rows


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def test_bpe_round_trip_digests_match_reference_token_ids_and_text(spark, small_sample):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    for row in table(small_sample, "documents"):
        token_ids = np.array(
            tokenizer.encode(row["text"], add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(
                    hashlib.sha256(data).hexdigest()
                    for data in (token_ids, row["text"].encode())
                ),
            )
        )
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, small_sample)
    ) == sort_rows(expected)


def test_extracts_article_text_from_sample_pages(spark, large_sample):
    def extract_article_text(page_html):
        markup = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in table(large_sample, "pages")
    }
    assert (
        collect_as_dict(queries.page_texts(spark, large_sample), "page_id", "text")
        == expected
    )


def test_language_id_accuracy_on_held_out_documents(spark, large_sample):
    predicted = collect_as_dict(
        queries.document_languages(spark, large_sample).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    held_out = [
        row
        for row in table(large_sample, "documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    ]
    assert len(predicted) == len(held_out)
    assert (
        np.mean([predicted[row["doc_id"]] == row["lang"] for row in held_out]) >= 0.98
    )


def test_each_stage_drops_only_expected_documents(spark):
    words = vocabulary()
    text_a, text_b, text_c = (
        " ".join(words[start : start + 80]) for start in (0, 80, 160)
    )
    rewrapped = text_a.replace(f" {words[40]} ", f"\n{words[40]} ")
    texts = [
        f"{text_a}\ncaged badge",
        f"{text_b}\nbadge caged",
        text_a,
        rewrapped,
        text_c,
        "чужой язык",
        *EDGE_CASE_TEXTS[:5],
    ]
    docs = make_documents_df(
        spark, [*enumerate(texts), (4, text_c), (None, " ".join(words[500:] * 9))]
    )
    docs = docs.selectExpr(
        "*",
        "if(doc_id < 4, 'made-up', NULL) AS lang",
        "NULL::bigint AS n_chars",
        "7 AS lines_removed",
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
        assert docs.dtypes == input_dtypes
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 4, None],
        [0, 1, 3, 4, 4, None],
        [0, 1, 4, None],
    ]
    assert collect_sorted_rows(
        docs.filter("doc_id = 1"), "text", "n_chars", "lines_removed"
    ) == [(text_b, len(text_b), 7)]
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs, "")
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert [
        doc_tokens == packed_tokens
        for _, doc_tokens, packed_tokens in collect_sorted_rows(token_counts_df)
    ] == [True] * 4


def test_language_filter_keeps_texts_with_letters_in_unlabelled_corpus(spark):
    docs = make_documents_df(
        spark, enumerate(["caged badge", "漢字", "123 !", "", None])
    )
    docs = docs.selectExpr("*", "NULL::string AS lang")
    assert collect_sorted_rows(
        corpus_pipeline.filter_languages(spark, docs, "")
    ) == collect_sorted_rows(docs.filter("doc_id < 2"))


@pytest.mark.parametrize("condition", ["true", "false"])
def test_pipeline_packs_sample_and_empty_inputs(
    spark, small_sample, tmp_path, condition
):
    docs = spark.read.parquet(f"{small_sample}/documents.parquet").filter(condition)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_doc_count = (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count()
    )
    assert (
        0.8 * docs.count() <= packed_doc_count <= docs.select("text").distinct().count()
    )
