"""Find licence texts and notices in documents."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tollgauge.llm.columns import (
    index_range,
    let,
    map_sliding_windows,
    make_struct,
    split_words,
    text_or_empty,
    with_struct_fields,
)
from tollgauge.llm.license_templates import standard_templates

MAX_TEMPLATE_BYTES = 4 * 2**20
BLOOM_FILTER_WORDS = 2**12
# Matches a copyright notice at the start of a line, including years and holders, up to the end of the sentence.
COPYRIGHT_NOTICE = r"(?m)^[^\p{L}\n]{0,8}(?:copyright|©)[ (c)©]{0,8}\d{4}[^\n.]{0,120}"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Match passages of each text against licence templates using the Dice coefficient of their word bigrams.

    `templates` holds (licence name, text) pairs and defaults to `standard_templates`. They are embedded in the query
    plan, which avoids a shuffle but limits them to 4 MiB. Candidate passages are the full text, each line, each
    paragraph, and each run of paragraphs matching a template's paragraph count. Matching ignores case, punctuation,
    copyright lines and the licence/license spelling. Each passage is compared only with templates whose size makes
    `threshold` attainable, and is assigned the most similar one that meets it.

    To find licences that are not delimited by line breaks, the text is also scanned with a sliding window of each
    template's word count. A window that meets `threshold` against such a template also counts as a passage. To avoid
    reporting the wrong licence, an inexact window is dropped if a better one covers most of it, or if it ties between
    several licences and lacks the template's last bigram, as in "This work is licensed under the ...".

    Adds `licenses` (the sorted distinct names found) and the `license` and `dice` of the best match. Ties go to the
    name that sorts first. Unmatched texts, including null and empty ones, get an empty list and two nulls. Templates
    with fewer than two words never match. Each row's result depends only on its text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    template_pairs = standard_templates() if templates is None else templates
    template_records = [
        {"license": name, "text": text} for name, text in template_pairs
    ]
    if len(json.dumps(template_records)) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates exceed {MAX_TEMPLATE_BYTES} bytes; scan with a part of them at a time"
        )
    templates_literal = _json_literal(
        template_records, "array<struct<license: string, text: string>>"
    )
    templates_df = docs.sparkSession.range(1).select(inline(templates_literal))
    template_words = flatten(flatten(_word_hashes()))
    template_rows = templates_df.select(
        "license",
        _distinct_bigrams(template_words).alias("bigrams"),
        try_element_at(_bigram_sequence(template_words), lit(-1)).alias("ending"),
        F.size(template_words).alias("words"),
        F.size(_word_hashes()).alias("paragraphs"),
    ).collect()

    index = _TemplateIndex(
        [row.asDict() for row in template_rows if row.bigrams],
        Fraction(threshold).limit_denominator(),
    )
    run_lengths = sorted({1, *(row.paragraphs for row in template_rows if row.bigrams)})

    def build_candidate_passages(paragraphs: Column) -> Column:
        def prefilter_passages(words: Column) -> Column:
            all_passages = concat(
                _build_passages(paragraphs, run_lengths), index.windows(words)
            )
            return when(index.could_match(words), all_passages).otherwise(array())

        return let(flatten(flatten(paragraphs)), prefilter_passages)

    passages = let(_word_hashes(), build_candidate_passages)
    matches = array_compact(
        transform(passages, lambda words: let(_distinct_bigrams(words), index.closest))
    )

    def summarize_matches(doc_matches: Column) -> Column:
        best = array_min(doc_matches)
        return make_struct(
            licenses=sort_array(array_distinct(doc_matches.license)),
            license=best.license,
            dice=-best.order,
        )

    return with_struct_fields(docs, let(matches, summarize_matches))


class _TemplateIndex:
    """Template bigram sets stored as query plan literals, with a Bloom filter (`sieve`) over all their bigrams."""

    def __init__(self, templates: list[dict[str, Any]], threshold: Fraction):
        bloom_filter = [0] * BLOOM_FILTER_WORDS
        bigrams = sorted(
            {bigram for template in templates for bigram in template["bigrams"]}
        )
        for bigram in bigrams:
            bloom_filter[(bigram >> 5) % BLOOM_FILTER_WORDS] |= 1 << (bigram & 31)
        self.sieve = _json_literal(bloom_filter, "array<long>")
        self.bigrams = _json_literal(bigrams, "array<long>")
        self.templates = _json_literal(
            templates, "array<struct<license: string, bigrams: array<long>>>"
        )
        self.threshold = threshold

        groups = {}
        for template in templates:
            # Even a passage with no other bigrams must share this many with the template to meet the threshold.
            min_overlap = math.ceil(
                len(template["bigrams"]) * threshold / (2 - threshold)
            )
            group = groups.setdefault(
                template["words"],
                {"words": template["words"], "needed": min_overlap, "members": []},
            )
            group["needed"] = min(group["needed"], min_overlap)
            group["members"].append(template)
        members_schema = (
            "array<struct<license: string, bigrams: array<long>, ending: long>>"
        )
        self.groups = _json_literal(
            list(groups.values()),
            f"array<struct<words: int, needed: int, members: {members_schema}>>",
        )
        self.least_needed = min(
            (group["needed"] for group in groups.values()), default=1
        )

    def could_match(self, words: Column) -> Column:
        """Check whether a text contains enough of any template's bigrams. If not, none of its passages can match."""

        def has_candidate_template(known_bigrams: Column) -> Column:
            def has_enough_overlap(template: Column) -> Column:
                overlap_size = F.size(array_intersect(known_bigrams, template.bigrams))
                return let(
                    overlap_size,
                    lambda overlap: self._reaches(
                        overlap, overlap + F.size(template.bigrams)
                    ),
                )

            return (F.size(known_bigrams) >= self.least_needed) & exists(
                self.templates, has_enough_overlap
            )

        return let(
            array_intersect(self.bigrams, _bigram_sequence(words)),
            has_candidate_template,
        )

    def closest(self, bigrams: Column) -> Column:
        """Return the best match's `license` and negated Dice coefficient (`order`), or null if nothing matches.

        The overlap is bounded by both the template's size and the passage's Bloom filter hit count. Only templates
        within a size range can therefore meet the threshold, and for most prose that range is empty.
        """
        size = F.size(bigrams)

        def score_template(template: Column) -> Column:
            total_size = size + F.size(template.bigrams)
            return let(
                F.size(array_intersect(template.bigrams, bigrams)),
                lambda overlap: when(
                    self._reaches(overlap, total_size),
                    make_struct(
                        order=-2 * overlap / total_size, license=template.license
                    ),
                ),
            )

        def find_best_match(hit_count: Column) -> Column:
            def is_candidate(template: Column) -> Column:
                return self._reaches(
                    least(hit_count, F.size(template.bigrams)),
                    size + F.size(template.bigrams),
                )

            best = array_min(
                transform(F.filter(self.templates, is_candidate), score_template)
            )
            return when(
                (hit_count > 0) & self._reaches(hit_count, size + hit_count), best
            )

        return let(F.size(F.filter(bigrams, self._passes_sieve)), find_best_match)

    def windows(self, words: Column) -> Column:
        """Return the words of each sliding window that qualifies as a passage.

        Pruning skips only what cannot meet the threshold: windows with too few Bloom filter hits, and templates
        that share too few bigrams with the full text.
        """

        def find_matches(sequence: Column) -> Column:
            def match_groups(hits: Column) -> Column:
                return let(
                    array_distinct(transform(hits, lambda hit: sequence[hit])),
                    lambda hit_bigrams: transform(
                        self.groups,
                        lambda group: self._slide(group, sequence, hits, hit_bigrams),
                    ),
                )

            hit_positions = F.filter(
                index_range(F.size(sequence)),
                lambda pos: self._passes_sieve(sequence[pos]),
            )
            return flatten(let(hit_positions, match_groups))

        best_windows = let(
            let(_bigram_sequence(words), find_matches), _select_best_windows
        )
        return transform(
            best_windows,
            lambda window: F.slice(words, window.start + 1, window.end - window.start),
        )

    def _slide(
        self, group: Column, sequence: Column, hits: Column, hit_bigrams: Column
    ) -> Column:
        """Return the windows that match any template in a `group` of templates with the same word count."""

        def has_enough_overlap(template: Column) -> Column:
            return (
                F.size(array_intersect(hit_bigrams, template.bigrams)) >= group.needed
            )

        def match_windows(starts: Column) -> Column:
            def match_templates(templates: Column) -> Column:
                matches = transform(
                    starts,
                    lambda start: self._window_match(
                        sequence, start, group.words, templates
                    ),
                )
                return when(F.size(templates) > 0, array_compact(matches))

            return when(
                F.size(starts) > 0,
                let(F.filter(group.members, has_enough_overlap), match_templates),
            )

        return coalesce(
            let(
                _dense_window_starts(
                    hits, group.needed, group.words - 1, F.size(sequence)
                ),
                match_windows,
            ),
            array(),
        )

    def _window_match(
        self, sequence: Column, start: Column, word_count: Column, templates: Column
    ) -> Column:
        """Return a window's span and `order` (unshared minus shared bigrams), or null if it identifies no licence."""

        def evaluate_window(bigrams: Column) -> Column:
            def score_template(template: Column) -> Column:
                total_size = F.size(bigrams) + F.size(template.bigrams)

                def score_overlap(overlap: Column) -> Column:
                    window = make_struct(
                        order=total_size - 3 * overlap,
                        start=start,
                        end=start + word_count,
                        exact=total_size == 2 * overlap,
                    )
                    is_truncated = ~array_contains(bigrams, template.ending)
                    score = make_struct(
                        order=-2 * overlap / total_size,
                        license=template.license,
                        cut_off=is_truncated,
                        window=window,
                    )
                    return when(self._reaches(overlap, total_size), score)

                return let(
                    F.size(array_intersect(template.bigrams, bigrams)), score_overlap
                )

            return let(
                sort_array(array_compact(transform(templates, score_template))),
                select_best_match,
            )

        def select_best_match(scores: Column) -> Column:
            best = get(scores, 0)
            is_tied = exists(
                scores,
                lambda other: (other.order == best.order)
                & (other.license != best.license),
            )
            return when(~(best.cut_off & is_tied), best.window)

        return let(
            array_distinct(F.slice(sequence, start + 1, word_count - 1)),
            evaluate_window,
        )

    def _passes_sieve(self, bigram: Column) -> Column:
        filter_word = get(
            self.sieve,
            shiftright(bigram, 5).bitwiseAND(BLOOM_FILTER_WORDS - 1).cast("int"),
        )
        return getbit(filter_word, bigram.bitwiseAND(31).cast("int")) == 1

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        return (
            2 * overlap.cast("long") * self.threshold.denominator
            >= total_size.cast("long") * self.threshold.numerator
        )


def _json_literal(value: Any, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _word_hashes() -> Column:
    """Hash the normalized words of `text`, nested by paragraph and line. A line with no words ends a paragraph."""
    text = replace(
        regexp_replace(lower(text_or_empty()), COPYRIGHT_NOTICE, ""),
        lit("licenc"),
        lit("licens"),
    )

    def hash_words(line: Column) -> Column:
        return transform(
            split_words(line, r"[^\p{L}\p{N}]+"), lambda word: xxhash64(word)
        )

    paragraphs = F.filter(
        split(text, r"\n[^\p{L}\p{N}\n]*+\n"), lambda part: part.rlike(r"[\p{L}\p{N}]")
    )
    return transform(
        paragraphs, lambda paragraph: transform(split(paragraph, "\n"), hash_words)
    )


def _build_passages(lines_by_paragraph: Column, run_lengths: list[int]) -> Column:
    def build_paragraph_runs(paragraphs: Column) -> Column:
        runs = (
            map_sliding_windows(paragraphs, length, flatten) for length in run_lengths
        )
        full_text = when(F.size(paragraphs).isin(run_lengths), array()).otherwise(
            array(flatten(paragraphs))
        )
        return concat(*runs, full_text)

    paragraphs = transform(lines_by_paragraph, lambda lines: flatten(lines))
    return concat(flatten(lines_by_paragraph), let(paragraphs, build_paragraph_runs))


def _dense_window_starts(
    hits: Column, min_hits: Column, width: Column, length: Column
) -> Column:
    """Return the start of each `width`-sized window in [0, `length`) with at least `min_hits` of the sorted `hits`."""

    def get_starts_for_first_hit(hit_index: Column) -> Column:
        after_previous_hit = coalesce(get(hits, hit_index - 1) + 1, lit(0))
        min_start = greatest(
            after_previous_hit, hits[hit_index + min_hits - 1] - width + 1
        )
        max_start = least(hits[hit_index], length - width)
        return when(min_start <= max_start, F.sequence(min_start, max_start)).otherwise(
            array()
        )

    first_hit_indices = F.filter(
        index_range(F.size(hits) - min_hits + 1),
        lambda i: hits[i + min_hits - 1] - hits[i] < width,
    )
    return flatten(transform(first_hit_indices, get_starts_for_first_hit))


def _select_best_windows(windows: Column) -> Column:
    """Greedily select windows, best first, skipping inexact ones that are more than half covered by a selected window."""

    def add_window(selected: Column, window: Column) -> Column:
        def covers_majority(other: Column) -> Column:
            overlap = least(window.end, other.end) - greatest(window.start, other.start)
            return 2 * overlap > window.end - window.start

        return when(
            window.exact | ~exists(selected, covers_majority),
            concat(array(window), selected),
        ).otherwise(selected)

    return aggregate(sort_array(windows), F.slice(windows, 1, 0), add_window)


def _bigram_sequence(words: Column) -> Column:
    return map_sliding_windows(words, 2, xxhash64)


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_bigram_sequence(words))
