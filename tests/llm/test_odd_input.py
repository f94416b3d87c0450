"""Contract tests for every operator and stage: nulls, duplicates, long texts, empty tables and extra columns."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    records,
    write_corpus,
)
from tests.support import create_df
from tollgauge.llm import grouping, quality_rules
from tollgauge.llm.bpe import encode_and_decode
from tollgauge.llm.byte_network import initialize_weights
from tollgauge.llm.decontamination import find_contamination
from tollgauge.llm.language_id import (
    FEATURE_BITS,
    LanguageModel,
    build_codewords,
    identify_languages,
)
from tollgauge.llm.licenses import scan_licenses
from tollgauge.llm.line_dedup import remove_repeated_lines
from tollgauge.llm.near_dedup import near_duplicate_groups
from tollgauge.llm.quality_classifier import QualityModel, score_quality
from tollgauge.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from tollgauge.llm.sharding import assign_shards
from tollgauge.llm.suffix_dedup import remove_repeated_strings
from tollgauge.llm.tables import load_codec

UNTRAINED_LANGUAGE_MODEL = LanguageModel(
    ["a", "b"],
    build_codewords(2),
    np.zeros((2**FEATURE_BITS, 1), np.float32),
    np.ones((2, 1)),
)
UNTRAINED_QUALITY_MODEL = QualityModel(initialize_weights(0), prior=0)

# Maps each name to (operator, expected output for null text).
OPERATORS = {
    "lines": (remove_repeated_lines, {"text": None, "n_removed_lines": 0}),
    "near copies": (
        near_duplicate_groups,
        {"n_shingles": 0, "component_id": 0, "kept": True},
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs,
            create_df(docs.sparkSession, BENCHMARK_SCHEMA, [(1, generate_text(5, 7))]),
        ),
        {"n_words": 0, "item_ids": [], "contaminated": False},
    ),
    "tokens": (
        lambda docs: encode_and_decode(docs, load_codec()),
        {"token_ids": [], "decoded": ""},
    ),
    "licenses": (scan_licenses, {"licenses": [], "license": None, "dice": None}),
    "languages": (
        lambda docs: identify_languages(docs, UNTRAINED_LANGUAGE_MODEL),
        {"lang_pred": "und", "score": 0},
    ),
    "rules": (
        lambda docs: apply_quality_rules(docs, fit_likelihood_ratios(docs, docs)),
        {"n_words": 0, "log_ratio": 0, "base_failed": True, "kept": False},
    ),
    "strings": (
        remove_repeated_strings,
        {"n_bytes": 0, "removed_spans": [], "kept_bytes": b""},
    ),
    "classifier": (
        lambda docs: score_quality(docs, UNTRAINED_QUALITY_MODEL),
        {"score": 0.5, "predicted": 1},
    ),
    "shards": (lambda docs: assign_shards(docs, [1]), {"shard": 0}),
}

# Half a million words in duplicated lines. An operator that is quadratic in text length would effectively hang.
VERY_LONG_TEXT = "\n".join(generate_text(5, seed) for seed in range(50_000)) * 2
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT]),
    *[(21, "twice")] * 2,
    (21, "same id"),
    (None, "no id"),
    (None, None),
]
INTERNAL_COLUMN_NAMES = "digest DIGEST_0 salt_0 found_0 fields_0 summary text_no node row id others order_0 label a.b".split()


def with_extra_columns(docs, column_names):
    return docs.withColumns(
        {
            "tags": create_map(lit("a"), lit(1)),
            **dict.fromkeys(column_names, lit("mine")),
        }
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_overwrites_only_output_columns(
    spark, name
):
    operator, expected_for_null = OPERATORS[name]
    result_df = operator(
        with_extra_columns(
            create_documents_df(spark, EDGE_CASE_ROWS),
            [*INTERNAL_COLUMN_NAMES, *(set(expected_for_null) - {"text"})],
        )
    )
    rows = records(result_df)
    assert len(result_df.columns) == len(set(result_df.columns))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert {
        column: rows[0][column] for column in expected_for_null
    } == expected_for_null


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_output_columns_for_empty_input(spark, name):
    operator, expected_for_null = OPERATORS[name]
    result_df = operator(create_documents_df(spark, []))
    assert set(expected_for_null) <= set(result_df.columns) and records(result_df) == []


@pytest.mark.parametrize("name", ["lines", "contamination", "licenses", "rules"])
def test_native_operator_plan_has_no_python_udfs_or_cross_joins(
    spark, name, monkeypatch, capsys
):
    for module in (grouping, quality_rules):
        monkeypatch.setattr(module, "materialize", lambda df: df.explain() or df)
    OPERATORS[name][0](create_documents_df(spark, ["some text"])).explain()
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, name, stage
):
    extra_columns = [
        *INTERNAL_COLUMN_NAMES,
        "score",
        "predicted",
        "kept",
        "n_words",
        "n_removed_lines",
        "contaminated",
        "decoded",
    ]
    docs = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), extra_columns
    ).withColumn("n_chars", lit(None).cast("long"))
    result_df = stage(
        spark,
        docs,
        write_corpus(tmp_path, labels=[(None, 0), (3, None)], benchmark=[(None, None)]),
    )
    rows = records(result_df)
    assert len(rows) == len(EDGE_CASE_ROWS) - (name == "minhash_near_dedup")
    if name == "bpe_encoding":
        assert all(row["lossless"] for row in rows)
    else:
        assert result_df.dtypes == docs.dtypes and {
            row[column] for row in rows for column in extra_columns
        } == {"mine"}
