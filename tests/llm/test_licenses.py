import itertools
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    records,
)
from tollgauge.llm.license_templates import standard_templates
from tollgauge.llm.licenses import MAX_TEMPLATE_BYTES, scan_licenses
from tollgauge.llm.queries import document_licenses

FULL_TEXTS = dict(standard_templates())
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def brute_force_license_matches(text, templates, threshold, windows=True):
    def get_bigrams(passage):
        tokens = re.findall(r"\w+", passage)
        return set(zip(tokens, tokens[1:]))

    def find_best_match(bigrams):
        return min(
            (
                -2
                * len(bigrams & get_bigrams(template))
                / (len(bigrams) + len(get_bigrams(template))),
                name,
            )
            for name, template in templates
        )

    def find_matching_windows(words):
        for start, end in itertools.combinations(range(len(words) + 1), 2):
            bigrams, scores = get_bigrams(" ".join(words[start:end])), []
            for name, template in templates:
                if len(template.split()) == end - start:
                    template_bigrams = get_bigrams(template)
                    is_truncated = tuple(template.split()[-2:]) not in bigrams
                    dice = (
                        2
                        * len(bigrams & template_bigrams)
                        / (len(bigrams) + len(template_bigrams))
                    )
                    scores.append(
                        (
                            -dice,
                            name,
                            is_truncated,
                            len(bigrams ^ template_bigrams)
                            - len(bigrams & template_bigrams),
                        )
                    )
            neg_dice, name, is_truncated, rank = min(
                scores, default=(0, None, None, None)
            )
            if -neg_dice >= threshold and not (
                is_truncated and any(s[0] == neg_dice and s[1] != name for s in scores)
            ):
                yield rank, start, end, neg_dice == -1

    words, selected_spans = text.split(), []
    for _, start, end, is_exact in (
        sorted(find_matching_windows(words)) if windows else []
    ):
        if is_exact or all(
            2 * (min(end, span_end) - max(start, span_start)) <= end - start
            for span_start, span_end in selected_spans
        ):
            selected_spans.append((start, end))

    passages = [
        text,
        *text.split("\n"),
        *text.split("\n\n"),
        *(" ".join(words[start:end]) for start, end in selected_spans),
    ]
    matches = [
        match
        for passage in passages
        if -(match := find_best_match(get_bigrams(passage)))[0] >= threshold
    ]
    neg_dice, name = min(matches, default=(None, None))
    return sorted({name for _, name in matches}), name, neg_dice and -neg_dice


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_line(max_words, letters):
        return " ".join(rng.choices(letters, k=rng.randint(2, max_words)))

    templates = [(f"L{i}", generate_line(14, "abcd")) for i in range(12)]
    texts = [
        "".join(
            generate_line(8, "abcde") + rng.choice(["\n", "\n\n"]) for _ in range(4)
        )
        for _ in range(150)
    ]
    expected = [brute_force_license_matches(text, templates, 0.625) for text in texts]
    n_matched_without_windows = sum(
        bool(brute_force_license_matches(text, templates, 0.625, windows=False)[0])
        for text in texts
    )
    assert 20 < n_matched_without_windows < 140
    assert (
        n_matched_without_windows
        < sum(bool(names) for names, _, _ in expected)
        < len(texts)
    )
    rows = records(scan_licenses(create_documents_df(spark, texts), templates, 0.625))
    assert [(row["licenses"], row["license"], row["dice"]) for row in rows] == expected


def test_detects_rewrapped_commented_and_embedded_licenses(spark):
    commented = "\n".join(
        f" * {line}"
        for line in f"Copyright (c) 2020 Someone\n\n{FULL_TEXTS['MIT']}".split("\n")
    )
    cases = {
        f"/*\n{commented}\n */\n\n{generate_text(500, 1)}": ["MIT"],
        " ".join(FULL_TEXTS["BSD-3-Clause"].upper().split()): ["BSD-3-Clause"],
        f"{generate_text(300, 2)}\n\n{FULL_TEXTS['BSD-2-Clause']}\n{generate_text(300, 3)}": [
            "BSD-2-Clause"
        ],
        FULL_TEXTS["GPL-2.0"].replace("\n", "\r\n"): ["GPL-2.0"],
        "Copyright 2021 Made Up Ltd. All rights reserved.\nLicenced under CC-BY-SA 4.0": [
            "All-Rights-Reserved",
            "CC-BY-SA-4.0",
        ],
        "She studied under the MIT professor who reserved all rights.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    assert [
        row["licenses"]
        for row in records(scan_licenses(create_documents_df(spark, list(cases))))
    ] == list(cases.values())


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_detects_every_template_in_long_text_without_blank_lines(spark, gap):
    names, texts = zip(*standard_templates())
    docs = [
        gap.join(
            [
                generate_text(400, 1),
                *filter(None, text.split("\n")),
                generate_text(400, 2),
            ]
        )
        for text in texts
    ]
    rows = records(scan_licenses(create_documents_df(spark, docs)))
    assert [(row["licenses"], row["license"], row["dice"]) for row in rows] == [
        ([name], name, 1) for name in names
    ]


def test_sliding_windows_detect_modified_and_adjacent_licenses_without_false_positives(
    spark,
):
    def embed_in_filler(text):
        return " ".join([generate_text(400, 1), *text.split(), generate_text(400, 2)])

    # These license modifications are synthetic test data.
    cases = {
        embed_in_filler(
            FULL_TEXTS["GPL-3.0"].replace("useful,", "useful to some people,")
        ): ["GPL-3.0"],
        embed_in_filler(
            FULL_TEXTS["MIT"].replace("free of charge", "all rights reserved")
        ): ["All-Rights-Reserved", "MIT"],
        embed_in_filler(f"{FULL_TEXTS['BSD-2-Clause']} {FULL_TEXTS['BSD-3-Clause']}"): [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        embed_in_filler(" ".join(NOTICES)): sorted(NOTICES.values()),
        f"Released under the MIT License. {generate_text(400, 3)} All rights reserved.": [
            "All-Rights-Reserved",
            "MIT",
        ],
        embed_in_filler(
            "This project is licensed under the terms of the MIT license."
        ): ["MIT"],
        "This project is licensed under the terms of the GPLv3.": ["GPL-3.0"],
        embed_in_filler("This work is licensed under the rules of the guild."): [],
        embed_in_filler("The doves were released under the bridge."): [],
    }
    assert [
        row["licenses"]
        for row in records(scan_licenses(create_documents_df(spark, list(cases))))
    ] == list(cases.values())


@pytest.mark.parametrize("templates", [[], [("A", None), ("B", "word")]])
def test_missing_null_or_single_word_templates_produce_no_matches(spark, templates):
    assert [
        row["license"]
        for row in records(
            scan_licenses(create_documents_df(spark, ["word", ""]), templates)
        )
    ] == [None, None]


def test_rejects_templates_over_size_limit(spark):
    with pytest.raises(ValueError, match="exceed"):
        scan_licenses(
            create_documents_df(spark, []), [("Huge", "x" * MAX_TEMPLATE_BYTES)]
        )


def test_query_detects_all_notice_lines_without_false_positives(spark, medium_dir):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")
    }
    result = records(document_licenses(spark, medium_dir))
    assert any(row["license"] for row in result)
    for row in result:
        text = texts_by_id[row["doc_id"]]
        assert {NOTICES[line] for line in text.split("\n") if line in NOTICES} <= set(
            row["licenses"].split(",")
        )
        assert not row["license"] or re.search(
            "licens|rights reserved|under the", text.lower()
        )
