import random
import zlib

import numpy as np
import pytest

from tests.llm.support import create_documents_df, generate_text, read_rows, records
from tests.support import create_df
from tollgauge.llm.language_id import (
    LanguageModel,
    build_codewords,
    identify_languages,
    least_distance,
    train_language_model,
)
from tollgauge.llm.queries import document_languages

TRAINING_SCHEMA = "text string, lang string"


def generate_syllables(language):
    rng = random.Random(language)
    return [rng.choice("bcdfgklmnprstжλ") + rng.choice("aeiouäé") for _ in range(14)]


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_decode_corrects_bit_errors_up_to_correction_limit(languages):
    codewords = build_codewords(languages)
    assert (
        least_distance(codewords) >= min(4, 2 ** (languages - 2))
        and (np.ptp(codewords, axis=0) == 2).all()
    )
    model = LanguageModel([], codewords, np.empty(0), np.ones_like(codewords))
    for language, codeword in enumerate(codewords):
        error_mask = np.arange(len(codeword)) < (least_distance(codewords) - 1) // 2
        assert (
            model.decode(np.where(error_mask, -codeword, codeword)).argmax() == language
        )


def test_zero_weight_bit_does_not_penalize_language():
    codewords = build_codewords(3)
    margins = codewords[0] * np.array([1, 1, -9])
    assert (
        LanguageModel([], codewords, np.empty(0), np.ones_like(codewords))
        .decode(margins)
        .argmax()
        != 0
    )
    bit_weights = np.array([[1.5, 1.5, 0], [1, 1, 1], [1, 1, 1]])
    assert (
        LanguageModel([], codewords, np.empty(0), bit_weights).decode(margins).argmax()
        == 0
    )


def test_classifies_synthetic_languages_and_flags_unknown_language(spark):
    rows = [
        (generate_text(40, seed, generate_syllables(seed % 8)), f"l{seed % 8}")
        for seed in range(320)
    ] + [(None, "l0"), ("x", None)]
    model = train_language_model(create_df(spark, TRAINING_SCHEMA, rows))
    held_out_texts = [
        generate_text(12, 1000 + seed, generate_syllables(seed % 8))
        for seed in range(80)
    ]
    *known_rows, unknown_row, digits_row, null_row = records(
        identify_languages(
            create_documents_df(spark, [*held_out_texts, "漢字", "12 ² _", None]), model
        )
    )
    assert [(row["lang_pred"], row["ambiguous"]) for row in known_rows] == [
        (f"l{seed % 8}", False) for seed in range(80)
    ]
    assert unknown_row["ambiguous"] and unknown_row["lang_pred"] in model.languages
    assert [(row["lang_pred"], row["score"]) for row in (digits_row, null_row)] == [
        ("und", 0.0)
    ] * 2


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("one", "en")], ("en", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    [row] = records(
        identify_languages(
            create_documents_df(spark, ["text"]),
            train_language_model(create_df(spark, TRAINING_SCHEMA, rows)),
        )
    )
    assert (row["lang_pred"], row["score"]) == expected


def test_learns_language_from_mostly_duplicate_rows(spark):
    rows = [
        (generate_text(40, seed, generate_syllables(seed % 2)), f"l{seed % 2}")
        for seed in range(40)
    ]
    model = train_language_model(
        create_df(spark, TRAINING_SCHEMA, rows + rows[:1] * 5000), rows_per_label=10
    )
    held_out_df = create_documents_df(
        spark,
        [generate_text(40, 100, generate_syllables(language)) for language in range(2)],
    )
    assert [
        row["lang_pred"] for row in records(identify_languages(held_out_df, model))
    ] == ["l0", "l1"]


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    result = records(document_languages(spark, medium_dir))
    assert [row["held_out"] for row in result] == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in sorted(true_labels)
    ]
    assert all(0 <= row["score"] <= 1 for row in result)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in result
                if row["held_out"]
            ]
        )
        >= 0.97
    )
