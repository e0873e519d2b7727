"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import Codec, Tokenizer, load_vocabulary
from tests.llm.support import make_documents_df, generate_text
from tests.support import get_executed_plan, values

EDGE_CASE_FRAGMENTS = [
    *"'  \n\t\xa0 \x1c\x85stdmSé1٣!-漢😀՘\0",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return Codec(load_vocabulary(tokenizer_file))


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=12))
def test_encode_matches_reference_and_round_trips(codec, library_tokenizer, texts):
    ids = codec.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == reference_token_ids(library_tokenizer, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_unsplittable_fragments(codec, library_tokenizer):
    texts = [
        unit * n
        for unit in ("a", "=", "the", "漢", " ", "0")
        for n in (16, 48, 49, 20_001)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library_tokenizer, texts
    )


def test_splits_at_byte_pair_absent_from_all_tokens(codec):
    tokens = codec.vocabulary.tokens.to_pylist()
    assert not any(b"qz" in token for token in tokens)
    assert codec.split(pa.array(["iraqzone is"])).to_pylist() == [
        [b"iraq", b"zone", b" is"]
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_400)))
def test_decode_matches_reference(codec, library_tokenizer, ids):
    decoded = codec.decode(pa.array([[1], ids], pa.list_(pa.int32()))[1:]).to_pylist()
    assert decoded == [library_tokenizer.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(tokenizer_file.with_name("word_bpe_49k.json"))


def test_handles_edge_case_rows(spark, library_tokenizer):
    texts = [None, "", "twice", "twice", generate_text(1, 450_000)]
    tokenizer = Tokenizer(spark)
    text_col = col("text")
    docs_df = make_documents_df(spark, texts, clashing=True).withColumn(
        "ids", tokenizer.encode(text_col)
    )
    result_df = docs_df.select(
        "doc_id", "ids", tokenizer.count(text_col), tokenizer.decode(col("ids"))
    )
    texts[0] = ""
    expected_ids = reference_token_ids(library_tokenizer, texts)
    assert values(result_df) == list(
        zip(range(5), expected_ids, map(len, expected_ids), texts)
    )
    assert (
        make_documents_df(spark, []).select(tokenizer.encode(text_col)).collect() == []
    )
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64],)], "ids array<int>"
    )
    assert values(invalid_ids_df.select(tokenizer.decode(col("ids")))) == [
        ("",),
        ("a",),
    ]


def test_sample_documents_round_trip_without_shuffle(
    spark, corpus_dir, corpus_texts, library_tokenizer
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_ids = reference_token_ids(library_tokenizer, list(corpus_texts.values()))
    result_df = queries.token_round_trip(spark, corpus_dir)
    assert values(result_df) == sorted(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for (doc_id, text), ids in zip(corpus_texts.items(), expected_ids)
    )
    assert "Exchange" not in get_executed_plan(result_df)
