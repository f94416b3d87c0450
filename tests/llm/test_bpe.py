import hashlib
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, read_rows, records
from tollgauge.llm.bpe import BytePairCodec, decode_tokens, encode_texts
from tollgauge.llm.queries import token_digests
from tollgauge.llm.tables import VOCABULARY_FILE, load_codec


@pytest.fixture(scope="module")
def codec():
    return load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


TEXT_FRAGMENTS = st.sampled_from(
    [
        "'s",
        "'LL",
        "'",
        " ",
        "  ",
        "\n",
        "\r\n",
        "a",
        "the",
        "11",
        "<|endoftext|>",
        "<|",
        "!",
    ]
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join))
def test_encode_matches_tokenizers_library_and_round_trips(codec, library, text):
    token_ids = codec.encode(text.encode()).tolist()
    assert token_ids == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(token_ids) == text


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(90, 260) | st.integers(50_000, 50_300)))
def test_decode_matches_tokenizers_library(codec, library, token_ids):
    assert codec.decode(token_ids) == library.decode(
        token_ids, skip_special_tokens=False
    )


def test_unicode_character_classes_match_tokenizers_library(codec, library):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert (
        codec.encode(text.encode()).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_edge_case_texts_and_long_words_round_trip(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, "a" * 50_001, " " * 9_999 + "x", "ab<|endoftext|> c"]
    rows = records(
        decode_tokens(encode_texts(create_documents_df(spark, texts), codec), codec)
    )
    assert [row["token_ids"] for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_handles_null_or_unknown_token_ids_and_invalid_utf8(spark, codec):
    tokens_df = spark.sql(
        "VALUES (1, array(64, NULL, 99999, 65)), (2, NULL) AS coded(doc_id, token_ids)"
    )
    assert [row["decoded"] for row in records(decode_tokens(tokens_df, codec))] == [
        "ab",
        "",
    ]
    invalid_utf8_df = tokens_df.limit(1).withColumn(
        "text", unhex(lit("61FF")).cast("string")
    )
    assert (
        records(
            decode_tokens(encode_texts(invalid_utf8_df, codec).drop("text"), codec)
        )[0]["decoded"]
        == "a�"
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_digests_match_tokenizers_library(spark, medium_dir, library):
    def compute_digests(text):
        token_ids = library.encode(text, add_special_tokens=False).ids
        parts = ",".join(map(str, token_ids)), library.decode(
            token_ids, skip_special_tokens=False
        )
        return [
            len(token_ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        ]

    expected = sorted(
        [row["doc_id"], *compute_digests(row["text"] or "")]
        for row in read_rows(medium_dir, "documents")
    )
    assert [
        list(row.values()) for row in records(token_digests(spark, medium_dir))
    ] == expected
