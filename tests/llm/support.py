"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests import support
from tests.support import create_arrow_table, create_df
from tollgauge.llm.sql import expected_sql

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "É é ß İ ΣΑΣ",
    "a\x00b\xa0c\u2003d\x85e\x1cf",
    "😀 漢字 😀",
    "\n\n\n",
]
SYLLABLES = "ba be di do fu ga ki lo mu na pe ri so tu vi wa".split()


def words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables))


def generate_low_quality_text(count: int, seed: int) -> str:
    """Generate synthetic text with one of three kinds of noise, selected by `seed`."""
    clean_words = words(count, seed)
    return [
        " | ".join(clean_words),
        "!! ".join(clean_words).upper(),
        "$$$ ".join(clean_words),
    ][seed % 3]


def create_documents_df(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) tuples or bare texts, which use their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, "doc_id bigint, text string", pairs).repartition(
        num_partitions
    )


def records(df) -> list[dict]:
    """Collect rows as dicts, sorted by `doc_id` ascending with nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )


def spans(span_structs: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in span_structs]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_corpus(data_dir: Path, texts=(), labels=(), benchmark=()) -> str:
    documents = [
        (doc_id, text, "xx", "test", text and len(text) or 0) for doc_id, text in texts
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": (LABELS_SCHEMA, labels),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_sql(query, spark, data_dir: str) -> None:
    support.assert_matches_sql(
        query(spark, data_dir), data_dir, expected_sql(query.__name__)
    )


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
