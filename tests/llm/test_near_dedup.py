import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    generate_text,
    records,
    words,
)
from tests.support import create_df, collect_tuples
from tollgauge.llm.components import connected_components
from tollgauge.llm.minhash import MinHasher
from tollgauge.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tollgauge.llm.queries import near_duplicates


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def brute_force_near_dedup(texts, width):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 5 * len(left & right) >= 4 * len(left | right)
    ]
    return list(
        zip(map(len, shingle_sets), brute_force_components(range(len(texts)), edges))
    )


def run_near_dedup(spark, texts, config):
    result = records(near_duplicate_groups(create_documents_df(spark, texts), config))
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in result)
    return [(row["n_shingles"], row["component_id"]) for row in result]


def replace_random_words(original_words, n_edits, rng):
    positions = rng.sample(range(len(original_words)), n_edits)
    return " ".join(
        f"x{rng.random()}" if i in positions else word
        for i, word in enumerate(original_words)
    )


def test_overlapping_and_edge_case_texts_match_brute_force(spark):
    rng, chain_words = random.Random(1), words(200, 2)
    variants = [
        replace_random_words(words(100, 1), rng.randint(0, 8), rng) for _ in range(150)
    ]
    sliding_windows = [
        " ".join(chain_words[start : start + 80]) for start in range(0, 120, 8)
    ]
    shared_prefix_texts = [
        f"{generate_text(60, 3)} {generate_text(rng.randint(5, 30), 100 + seed)}"
        for seed in range(150)
    ]
    boundary_cases = ["a b c d e f", "A b\tc d\ne", "a b c d", "É x", "é x"]
    texts = (
        variants
        + sliding_windows
        + shared_prefix_texts
        + boundary_cases
        + EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)
    assert run_near_dedup(
        spark, texts, SimilarityConfig(shingle_words=2)
    ) == brute_force_near_dedup(texts, 2)


def test_finds_all_near_duplicates_in_large_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        MinHasher, "sketch", lambda hasher, text: (len(hasher.shingles(text)), [0])
    )
    rng = random.Random(2)
    texts = [" ".join(rng.sample("abcdefghijklmnop", 9)) for _ in range(60)]
    expected = brute_force_near_dedup(texts, 1)
    assert 20 < len({component_id for _, component_id in expected}) < 58
    assert run_near_dedup(spark, texts, SimilarityConfig(shingle_words=1)) == expected


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    rows = [
        (5, text),
        (5, text),
        (5, f"{text} more"),
        (None, text),
        (8, text),
        (None, other_text),
        (1, None),
        (2, " "),
    ]
    docs = create_documents_df(spark, rows)
    assert [row["doc_id"] for row in records(drop_near_duplicates(docs))] == [
        1,
        2,
        5,
        None,
    ]
    groups = {
        (row["doc_id"], row["component_id"], row["kept"])
        for row in records(near_duplicate_groups(docs))
    }
    assert groups == {
        (1, 1, True),
        (2, 2, True),
        (5, 5, True),
        (8, 5, False),
        (None, 5, False),
        (None, None, True),
    }


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(size):
    full_text, subset_text = (
        " ".join(map(str, range(count))).encode() for count in (size, size * 4 // 5)
    )
    hashers = [MinHasher(1, 48, 6, seed) for seed in range(30)]
    agreement = [
        hasher.signature(hasher.shingles(full_text))
        == hasher.signature(hasher.shingles(subset_text))
        for hasher in hashers
    ]
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.025)


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:190]),
    ] * 2
    expected = {
        (node, root)
        for node, root in zip(nodes, brute_force_components(nodes, edges))
        if node != root
    }
    assert sorted(
        collect_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
    ) == sorted(expected)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(near_duplicates, spark, medium_dir)
