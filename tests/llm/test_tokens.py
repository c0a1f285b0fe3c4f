"""The backtracking encoder matches the tokenizers library, and sequence packing preserves every token."""

import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from balcao.llm import bpe
from balcao.llm.packing import (
    OpenSequences,
    pack,
    pack_documents,
    build_padded_sequences,
)
from balcao.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from balcao.llm.token_ids import (
    TOKEN_ID_DTYPE,
    DirectMappedWordCache,
    to_id_array,
    library_encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import (
    get_final_plan,
    sort_rows,
    collect_as_dict,
    collect_sorted_rows,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "'s",
    "'ll",
    " ",
    "  ",
    "\n",
    "=" * 7,
    "~",
    "aaa",
    "000",
    "ΟΣ",
    "́",
    "࢏",
]
TEXT_STRATEGY = st.lists(
    st.one_of(
        st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=6), st.text("theran")
    )
).map("".join)


def load_reference_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders():
    byte_tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    word_tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    return [
        (
            byte_tokenizer,
            bpe.BacktrackingEncoder(bpe.Vocabulary(byte_tokenizer.to_str())).encode,
        ),
        *(
            (tokenizer, library_encoder(tokenizer.to_str()))
            for tokenizer in (byte_tokenizer, word_tokenizer)
        ),
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TEXT_STRATEGY)
def test_token_ids_match_reference_tokenizer(encoders, text):
    for tokenizer, encode in encoders:
        assert np.frombuffer(
            encode(pa.array([text]))[0].as_py(), TOKEN_ID_DTYPE
        ).tolist() == get_token_ids(tokenizer, text)


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(bpe, "MAX_PAIRS", 50)
    word_tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    for tokenizer, encode in [
        encoders[0],
        (word_tokenizer, DirectMappedWordCache(word_tokenizer, slots=16).encode),
    ]:
        for text in (generate_text(random.Random(seed), 300) for seed in range(5)):
            assert np.frombuffer(
                encode(pa.array([text]))[0].as_py(), TOKEN_ID_DTYPE
            ).tolist() == get_token_ids(tokenizer, text)


def test_encode_decode_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "".join(EDGE_CASE_FRAGMENTS),
        generate_text(random.Random(1), 60_000),
    ]
    encoded_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "ids", bpe.encode("text", path)
    )
    result_df = encoded_df.select(
        "doc_id",
        to_id_array("ids"),
        bpe.decode("ids", path),
        "ids",
        bpe.round_trip("text", path),
    )
    for doc_id, ids, decoded, id_bytes, round_trip in result_df.collect():
        assert (ids, decoded, round_trip) == (
            get_token_ids(tokenizer, texts[doc_id]),
            texts[doc_id] or "",
            (id_bytes, decoded),
        )
    assert make_documents_df(spark, []).select(bpe.round_trip("text", path)).isEmpty()


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(spark):
    rng = random.Random(2)
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=rng.randrange(8))
        for _ in range(300)
    ]
    ids_df = spark.createDataFrame(
        [(np.array(ids, TOKEN_ID_DTYPE).tobytes(),) for ids in id_lists] + [(None,)],
        "ids binary",
    )
    decoded = [
        row[0]
        for row in ids_df.select(
            bpe.decode("ids", resolve_tokenizer_path(BYTE_TOKENIZER))
        ).collect()
    ]
    assert decoded == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
    ]


def test_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(
            json.dumps(
                {
                    **json.loads(load_reference_tokenizer(BYTE_TOKENIZER).to_str()),
                    "normalizer": {"type": "NFC"},
                }
            )
        )


def test_segment_tree_selects_best_fit_sequence():
    rng, sequences, free_capacities = random.Random(3), OpenSequences(100), []
    for length in (rng.randint(1, 100) for _ in range(2000)):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=100,
        )
        sequence_index, offset = sequences.add(length)
        free_capacities += [100] * (sequence_index == len(free_capacities))
        assert free_capacities[sequence_index] == best_fit == 100 - offset
        free_capacities[sequence_index] -= length


def test_packing_splits_only_oversized_documents_and_needs_little_padding(spark):
    rng = random.Random(4)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, int(rng.expovariate(1 / 25))) for _ in range(500)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "nobody")]
    packed_df = pack_documents(
        make_documents_df(spark, rows), path, 1, sequence_length=128, pool_documents=200
    )
    chunks = packed_df.collect()

    expected = [(doc_id, [*get_token_ids(tokenizer, text), 1]) for doc_id, text in rows]
    assert collect_sorted_rows(
        packed_df, "doc_id", "start", "ids", "doc_tokens"
    ) == sort_rows(
        (
            doc_id,
            start,
            np.array(ids[start : start + 128], TOKEN_ID_DTYPE).tobytes(),
            len(ids),
        )
        for doc_id, ids in expected
        for start in range(0, len(ids), 128)
    )
    ids_by_sequence = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (4 * chunk.offset, 4 * chunk.length) == (
            len(ids_by_sequence.get(chunk.sequence_id, b"")),
            len(chunk.ids),
        )
        ids_by_sequence[chunk.sequence_id] = (
            ids_by_sequence.get(chunk.sequence_id, b"") + chunk.ids
        )
    assert max(map(len, ids_by_sequence.values())) == 512
    assert sum(chunk.length for chunk in chunks) > 0.98 * 128 * len(ids_by_sequence)
    assert collect_as_dict(
        build_padded_sequences(packed_df, 0, 128), "sequence_id", "ids"
    ) == {
        sequence_id: ids.ljust(512, b"\0")
        for sequence_id, ids in ids_by_sequence.items()
    }

    reordered_df = make_documents_df(spark, rows[::-1]).repartition(2)
    assert collect_sorted_rows(
        pack_documents(reordered_df, path, 1, sequence_length=128, pool_documents=200)
    ) == collect_sorted_rows(packed_df)
    assert pack_documents(make_documents_df(spark, []), path, 1).isEmpty()


def test_chunk_placement_uses_only_lengths_and_ignores_downstream_filters(spark):
    tokenized_df = spark.range(300).selectExpr(
        "id AS doc_id", "binary(repeat('abcd', int(id % 90 + 1))) AS ids"
    )
    packed_df = pack(tokenized_df, pools=2, sequence_length=64)
    [udf_args] = re.findall(r"\bplace\(([^)]*)\)", get_final_plan(packed_df))
    assert re.findall(r"(\w+)#", udf_args) == ["pool", "length"]
    assert collect_sorted_rows(packed_df.filter("doc_id % 7 = 0")) == [
        chunk for chunk in collect_sorted_rows(packed_df) if chunk[0] % 7 == 0
    ]
