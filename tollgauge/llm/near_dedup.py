"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    btrim,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tollgauge.llm.columns import WHITE_SPACE, make_struct, text_or_empty
from tollgauge.llm.components import connected_components
from tollgauge.llm.grouping import (
    DistinctTexts,
    salted_join,
    with_group_aggregates,
    written,
)
from tollgauge.llm.minhash import MinHasher
from tollgauge.llm.workers import apply_arrow_udf, text_bytes
from tollgauge.operators.relational import bloom_prefilter
from tollgauge.workspace import materialize

# Star centres per bucket, excluding the hub, in the first two iterations and in each later one. Spark applies
# window rank limits of up to 1,000 before the shuffle.
EARLY_STARS, LATER_STARS = (0, 32), 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two texts match if their shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle counts as a single
    shingle. Texts are compared only if their MinHash signatures collide in at least one of the `bands`. With the
    defaults, a pair with similarity 0.8 is missed with a probability of about 5e-7.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Shingle words, bands and band rows must be positive, and the threshold in (0, 1]"
            )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with its connected component in the near-duplicate graph.

    Texts that collide in a band share an LSH bucket. Each member is compared with the bucket's centre using the full
    shingle sets. If a bucket still spans several components, its other members may match each other, so an exact
    similarity search resolves them. No match between two members of a bucket is lost.

    Adds `n_shingles`, `component_id` (the smallest `doc_id` in the component) and `kept` (whether that is the row's
    own id). Null or blank texts have no shingles and match nothing. A null id labels a component only if it has no
    other id. Rows are compared by text even when they share an id, and duplicate rows get the same result.
    """
    texts, nodes = _cluster_distinct_texts(docs, likeness)
    labelled_nodes = with_group_aggregates(
        nodes, "component", "node", F.min("first_id").alias("group_id")
    )

    def assign_component(text_info: Column) -> Column:
        component_id = when(text_info.n_shingles > 0, text_info.group_id).otherwise(
            col("doc_id")
        )
        is_representative = component_id.eqNullSafe(col("doc_id"))
        return make_struct(
            n_shingles=text_info.n_shingles,
            component_id=component_id,
            kept=is_representative,
        )

    return texts.attach(
        labelled_nodes.selectExpr("node AS text_no", "n_shingles", "group_id"),
        assign_component,
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, plus all rows with null or blank text.

    The row with the group's smallest id is kept. Ties are broken by digest and hash.
    """
    texts, nodes = _cluster_distinct_texts(docs, likeness)
    groups = nodes.filter("n_shingles > 0").groupBy("component")
    representatives = groups.agg(min_by("node", texts.seniority()).alias("text_no"))
    return texts.first_rows(representatives).union(
        docs.filter(btrim(text_or_empty(), lit(WHITE_SPACE)) == "")
    )


def _cluster_distinct_texts(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DistinctTexts, DataFrame]:
    """Return the distinct texts and a DataFrame that maps each one (`node`) to its `component`."""
    hasher = MinHasher(
        likeness.shingle_words, likeness.bands, likeness.band_rows, likeness.seed
    )
    texts = DistinctTexts(
        docs,
        apply_arrow_udf(hasher.sketch, "size long, buckets array<long>", text_bytes()),
    )

    node_buckets = texts.table.select(
        col("text_no").alias("node"), explode("summary.buckets").alias("bucket")
    )
    aggregates = F.min("node").alias("centre"), F.count("*").alias("members")
    members = written(
        with_group_aggregates(
            node_buckets, "bucket", "node", *aggregates, having=col("members") > 1
        )
    )

    shingles = apply_arrow_udf(
        lambda text: hasher.shingles(text).view(np.int64), "array<long>", text_bytes()
    )
    candidates = texts.fetch(members.selectExpr("node AS text_no").distinct())
    shingle_sets = materialize(
        candidates.select(col("text_no").alias("node"), shingles.alias("shingles"))
    )
    components = _components_from_buckets(
        members, shingle_sets, Fraction(likeness.threshold).limit_denominator()
    )

    nodes = texts.table.selectExpr(
        "text_no AS node", "first_id", "digest", "summary.size AS n_shingles"
    )
    return texts, _with_component(nodes, components)


def _components_from_buckets(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build components from verified member-centre edges, then merge them using matches in multi-component buckets.

    Members of those buckets are re-bucketed by their rarest shingles. Each iteration compares them with new centres,
    until the members of each bucket that have never been a centre all belong to one component.
    """
    candidate_pairs = members.filter("node != centre")
    components = connected_components(
        _verify_candidate_pairs(candidate_pairs, shingle_sets, threshold)
    )
    unresolved_nodes = written(
        _filter_multi_component_buckets(_with_component(candidate_pairs, components))
        .select("node", "component")
        .distinct()
    )
    unresolved_sets = materialize(
        bloom_prefilter(shingle_sets, unresolved_nodes, ["node"]).join(
            unresolved_nodes, "node"
        )
    )
    pending_members = written(_bucket_by_prefix_shingles(unresolved_sets, threshold))

    for max_extra_centres in chain(EARLY_STARS, repeat(LATER_STARS)):
        candidates = written(
            _filter_candidate_members(
                _with_component(pending_members, components), threshold
            )
        )
        if candidates.filter("component != hub.component").isEmpty():
            break
        centres = _select_next_centres(candidates, max_extra_centres)
        edges = written(
            _verify_candidate_pairs(
                _generate_candidate_pairs(candidates, centres, threshold),
                unresolved_sets,
                threshold,
            )
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        pending_members = candidates.drop("hub").join(
            centres, ["bucket", "node"], "left_anti"
        )
    return components


def _reaches(count: Column, total: Column, min_ratio: Fraction) -> Column:
    return (
        count.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return _reaches(overlap, total_size, threshold / (1 + threshold))


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (`node`, `centre`) pairs whose full shingle sets meet the Jaccard threshold."""
    distinct_pairs = written(candidate_pairs.select("node", "centre").distinct())
    centres = bloom_prefilter(
        shingle_sets.selectExpr("node AS centre", "shingles AS centre_shingles"),
        distinct_pairs,
        ["centre"],
    )
    pairs = salted_join(distinct_pairs, centres, "centre", "node").join(
        shingle_sets, "node"
    )
    overlap = F.size(array_intersect("shingles", "centre_shingles"))
    is_match = _meets_jaccard_threshold(
        overlap, F.size("shingles") + F.size("centre_shingles"), threshold
    )
    return pairs.filter(is_match).select("node", "centre")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.drop("component").join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_multi_component_buckets(
    members: DataFrame, *aggregates: Column
) -> DataFrame:
    is_multi_component = (F.min("component") != F.max("component")).alias("mixed")
    return with_group_aggregates(
        members, "bucket", "node", is_multi_component, *aggregates, having=col("mixed")
    ).drop("mixed")


def _bucket_by_prefix_shingles(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the `bucket` of every shingle that could be the rarest it shares with a near duplicate.

    This is prefix filtering (Xiao et al., 2008). `reach` counts that shingle plus the set's more frequent ones, giving
    an upper bound on the overlap. Texts that share only a common passage are pruned without being compared.
    """
    shingles = nodes.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS bucket"
    )
    shared_shingles = _filter_multi_component_buckets(
        shingles, F.count("*").alias("frequency")
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), "bucket")
    )
    node_buckets = shared_shingles.select(
        "bucket", "node", "size", max_overlap.alias("reach")
    )
    return node_buckets.filter(_reaches(col("reach"), col("size"), threshold))


def _filter_candidate_members(
    pending_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the members of multi-component buckets that could still match within their bucket.

    Adds each bucket's `hub`, the member with the fewest shingles rarer than the bucket's own.
    """
    size, max_overlap = col("size"), col("reach")
    hub = F.min(
        make_struct(
            rarer=size - max_overlap, node=col("node"), component=col("component")
        )
    )
    members = _filter_multi_component_buckets(
        pending_members, hub.alias("hub"), F.min(size).alias("smallest")
    )
    passes_positional_filter = _reaches(max_overlap, size + col("hub.rarer"), threshold)
    return members.filter(
        passes_positional_filter
        & _meets_jaccard_threshold(max_overlap, size + col("smallest"), threshold)
    ).drop("smallest")


def _select_next_centres(members: DataFrame, max_extra_centres: int) -> DataFrame:
    """Select each bucket's hub and up to `max_extra_centres` members from outside the hub's component."""
    rank = row_number().over(
        Window.partitionBy("bucket").orderBy(col("size") - col("reach"), "node")
    )
    extra_centres = (
        members.filter("component != hub.component")
        .withColumn("turn", rank)
        .filter(col("turn") <= max_extra_centres)
    )
    return members.filter("node = hub.node").unionByName(extra_centres.drop("turn"))


def _generate_candidate_pairs(
    members: DataFrame, centres: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return member-centre pairs that share a bucket, belong to different components and could meet the threshold."""
    bucket_centres = centres.select(
        "bucket", struct("node", "component", "size", "reach").alias("other")
    )
    could_match = _meets_jaccard_threshold(
        least("reach", "other.reach"), col("size") + col("other.size"), threshold
    )
    pairs = (
        salted_join(members, bucket_centres, "bucket", "node")
        .filter(could_match)
        .filter("component != other.component")
    )
    return pairs.selectExpr("node", "other.node AS centre")
