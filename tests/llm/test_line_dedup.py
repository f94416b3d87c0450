import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    records,
    spans,
)
from tollgauge.llm.columns import WHITE_SPACE
from tollgauge.llm.line_dedup import remove_repeated_lines
from tollgauge.llm.queries import deduplicated_lines


def brute_force_line_dedup(texts, width):
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(WHITE_SPACE)
        ]
        for start in range(len(nonblank_indices) - width + 1):
            window = tuple(
                lines[i].strip(WHITE_SPACE)
                for i in nonblank_indices[start : start + width]
            )
            if window in seen:
                removed.update(nonblank_indices[start : start + width])
            seen.add(window)
        gaps = [
            range(left, right)
            for left, right in zip(nonblank_indices, nonblank_indices[1:])
            if {left, right} <= removed
        ]
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed.union(*gaps)
        )


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "x\na\nb\nc\nd\ny\nc\nd\ne",
        "a\nb\nz\nc",
        " a\r\n\nb\nc\n\nend",
        "p\nq\nr\np\nq\nr",
    ]
    actual = [
        (row["text"], spans(row["removed_lines"]))
        for row in records(remove_repeated_lines(create_documents_df(spark, texts)))
    ]
    assert actual == [
        (texts[0], []),
        ("x\ny", [(1, 5), (6, 9)]),
        (texts[2], []),
        ("\nend", [(0, 4)]),
        ("p\nq\nr", [(3, 6)]),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_random_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    lines = [*"abcdefg", "", " ", "a "]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(120)
    ] + EDGE_CASE_TEXTS * 2
    result = records(remove_repeated_lines(create_documents_df(spark, texts), width))
    assert [row["text"] for row in result] == list(brute_force_line_dedup(texts, width))


def test_null_id_sorts_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [(None, "a\nb\nc\nd"), (7, "a\nb\nc"), (7, "a\nb\nc"), (9, "a\nb\nc")]
    result = records(remove_repeated_lines(create_documents_df(spark, rows)))
    assert [(row["doc_id"], row["text"]) for row in result] == [
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (9, ""),
        (None, "d"),
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(deduplicated_lines, spark, medium_dir)
