import hashlib
import random
import re
from unittest import mock

import pytest

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    generate_text,
    records,
    spans,
    write_corpus,
)
from tests.support import assert_rows, create_df
from tollgauge.llm import decontamination
from tollgauge.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tollgauge.llm.queries import benchmark_contamination


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items, window_words):
    doc_words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        width = min(window_words, len(item_words))
        windows = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(doc_words)):
            if doc_words[start : start + width] in windows:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20], ids=["joined", "broadcast"])
def test_random_texts_match_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(1)

    def generate_random_text(length):
        return "".join(
            rng.choice("aAbcÉé1") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [
        (i % 9 or None, generate_random_text(rng.randint(2, 9))) for i in range(14)
    ] + [(20, None), (21, "?!")]
    texts = [
        generate_random_text(rng.randint(0, 400)) for _ in range(40)
    ] + EDGE_CASE_TEXTS
    flagged_df = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        4,
        5,
        max_broadcast_bytes,
    )
    actual = [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in records(flagged_df)
    ]
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]


def test_drops_documents_at_five_percent_overlap_and_removes_spans(spark):
    item = generate_text(13, 1)
    texts = [
        f"{generate_text(247, 2)} {item}",
        f"{generate_text(248, 2)} {item}",
        f"- Before: {item.upper()}. After!",
        item[:-9],
        None,
    ]
    flagged_df = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, [(1, item)]),
    )
    assert [row["doc_id"] for row in records(drop_contaminated(flagged_df))] == [
        1,
        3,
        4,
    ]
    cleaned_rows = records(remove_contaminated_spans(flagged_df))
    assert [row["text"] for row in cleaned_rows[2:]] == [
        "- Before: After!",
        texts[3],
        None,
    ]
    assert spans(cleaned_rows[2]["hit_spans"]) == [(1, 14)]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination.F, "xxhash64", lambda column: decontamination.F.hash(column) % 2
    )
    flagged_df = find_contamination(
        create_documents_df(spark, [generate_text(50, 1), "one two"]),
        create_df(spark, BENCHMARK_SCHEMA, [(1, "one two")]),
    )
    assert [row["n_hit"] for row in records(flagged_df)] == [0, 2]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20], ids=["joined", "broadcast"])
def test_builds_windows_only_near_benchmark_words(spark, max_broadcast_bytes):
    item = generate_text(13, 1)
    build_windows = decontamination._document_windows
    docs = create_documents_df(
        spark,
        [
            generate_text(2000, 2),
            f"{generate_text(1000, 3)} {item} {generate_text(1000, 4)}",
        ],
    )
    with mock.patch.object(
        decontamination, "_document_windows", wraps=build_windows
    ) as windows_spy:
        flagged_df = find_contamination(
            docs,
            create_df(spark, BENCHMARK_SCHEMA, [(1, item)]),
            max_broadcast_bytes=max_broadcast_bytes,
        )
    assert [row["n_hit"] for row in records(flagged_df)] == [0, 13]
    assert build_windows(*windows_spy.call_args.args).count() == 7


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20], ids=["joined", "broadcast"])
def test_detects_items_of_any_length_at_any_offset(spark, max_broadcast_bytes):
    items = {
        width: " ".join(f"w{width}n{i}" for i in range(width)) for width in range(1, 15)
    }
    starts = range(decontamination.WINDOWS_PER_BLOCK + 10)
    cases = [
        (width, start, n_trailing)
        for width in items
        for start in starts
        for n_trailing in (0, 9)
    ]
    docs = create_documents_df(
        spark,
        [
            "x " * start + items[width].upper() + ", y" * n_trailing
            for width, start, n_trailing in cases
        ],
    )
    flagged_df = find_contamination(
        docs,
        create_df(spark, BENCHMARK_SCHEMA, items.items()),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = [(spans(row["hit_spans"]), row["item_ids"]) for row in records(flagged_df)]
    assert actual == [([(start, start + width)], [width]) for width, start, _ in cases]


def test_document_runs_split_text_once_in_single_codegen_stage(spark, capsys):
    decontamination._build_document_runs(
        spark.range(3).selectExpr("string(id) AS text"), [2, 13]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1
    assert all("*(1) " in plan_node for plan_node in plan.strip().splitlines()[1:])


@pytest.mark.parametrize("language", ["en", "tr", "lt"])
def test_case_folding_is_ascii_only_and_locale_independent(spark, language):
    items = [(1, "i é"), (2, "k"), (3, "aΣ b"), (4, "j\u0301")]
    cases = {
        "I-é": [1],
        "i É": [],
        "K": [2],
        "\N{KELVIN SIGN}": [],
        "AΣ.B": [3],
        "aς b": [],
        "J\u0301": [4],
    }
    locale_class = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(language))
    try:
        rows = records(
            find_contamination(
                create_documents_df(spark, cases),
                create_df(spark, BENCHMARK_SCHEMA, items),
            )
        )
    finally:
        locale_class.setDefault(original_locale)
    assert [row["item_ids"] for row in rows] == list(cases.values())


def test_splits_words_on_exactly_the_listed_ascii_separators(spark):
    assert "-" not in decontamination.SEPARATORS
    texts = [
        f"{chr(code_point)}a{chr(code_point)}b{chr(code_point) * 2}"
        for code_point in range(300)
    ]
    rows = records(
        find_contamination(
            create_documents_df(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, [(1, "a b")]),
        )
    )
    actual = [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows]
    assert actual == [
        brute_force_contamination(text, [(1, "a b")], 13) for text in texts
    ]


def test_null_and_duplicate_ids_and_texts_get_per_row_results(spark):
    hit = ("...One, two; three", 3, 2)
    clean = ("one three!", 2, 0)
    empty = (None, 0, 0)
    expected = [
        (1, *hit),
        (1, *hit),
        (1, *clean),
        (None, *hit),
        (None, *empty),
        (2, *empty),
        (3, "", 0, 0),
    ]
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(None, "one two"), (None, "one two"), (5, None)]
    )
    flagged_df = find_contamination(
        create_documents_df(spark, [row[:2] for row in expected]), benchmark_df
    )
    assert_rows(flagged_df.select("doc_id", "text", "n_words", "n_hit"), expected)


def test_item_ids_are_hashed_in_lexicographic_order(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, "x y"), (2, "z")], benchmark=[(9, "x"), (10, "y"), (10, "x y")]
    )
    digests = [
        row["items_sha256"] for row in records(benchmark_contamination(spark, data_dir))
    ]
    assert digests == [hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b"")]


def test_empty_benchmark_produces_no_matches(spark):
    [row] = records(
        find_contamination(
            create_documents_df(spark, ["some words"]),
            create_df(spark, BENCHMARK_SCHEMA, []),
        )
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(benchmark_contamination, spark, medium_dir)
