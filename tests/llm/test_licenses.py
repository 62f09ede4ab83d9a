"""Tests for detecting license texts and notices embedded in synthetic documents."""

from collections import Counter

import pytest

from navlake.llm.license_templates import TEMPLATES, Template
from navlake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    row_counts,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)


def collect_licenses(spark, texts, **options):
    result_df = scan_licenses(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [row.licenses for row in result_df.collect()]


def test_detects_every_template_with_correct_span(spark):
    texts = [
        f"{generate_text(n, 30, 'él')}.\n{template.text.upper()}\n{generate_text(-n, 30)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for template, text, (match,) in zip(
        TEMPLATES, texts, collect_licenses(spark, texts), strict=True
    ):
        assert (match.license_id, match.category, match.dice) == (
            template.license_id,
            template.category,
            1,
        )
        assert text[match.start : match.end] == template.text.upper().rstrip("./")


def test_distinguishes_similar_notices_and_ignores_incidental_mentions(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed*** under%%% CC&&& BY-NC$$$ 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under the ISC License. Licensed under the MIT License. Licensed under it.": [
            "ISC",
            "MIT",
        ],
        f"All rights reserved.\n{TEMPLATES[3].text.replace('the copyright holder', 'Some Firm')}": [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"Licensed under the Made-Up License. {generate_text(1, 20)} She studied at MIT.": [],
        "The table was reserved, and all knew their rights under the license.": [],
    }
    assert [
        [match.license_id for match in matches]
        for matches in collect_licenses(spark, cases)
    ] == list(cases.values())


def test_full_texts_tolerate_small_edits_and_notices_match_by_license_name(spark):
    # These wording variants are synthetic.
    cases = {
        TEMPLATES[0].text.replace("sublicense", "sub-license"): ["MIT"],
        TEMPLATES[0]
        .text.replace("sublicense", "sublicence")
        .replace("ermission", "ermit"): ["MIT"],
        TEMPLATES[3].text.replace("endorse", "support"): ["BSD-3-Clause"],
        TEMPLATES[7].text.replace("version 3", "v. 3.0"): ["GPL-3.0"],
        "Licensed under the Apache License, Version 2": ["Apache-2.0"],
        "Released under the BSD 3-Clause Licence": ["BSD-3-Clause"],
        "Licensed under the Apache License, Version 1.1": [],
        "SPDX-License-Identifier: Zlib": [],
    }
    assert [
        [match.license_id for match in matches]
        for matches in collect_licenses(spark, cases)
    ] == list(cases.values())


def test_dice_coefficient_is_max_over_passages_and_threshold_is_inclusive(spark):
    template_words = [f"term{n}" for n in range(31)]
    bigrams = set(zip(template_words, template_words[1:]))
    variants = [
        [
            f"other{n}" if n in range(4, 4 * k + 1, 4) else template_words[n]
            for n in range(31)
        ]
        for k in range(6)
    ]
    texts = [
        words(1, 5) + middle + words(2, 5)
        for middle in (*variants, template_words[:21], template_words[:20])
    ]

    def max_dice(text):
        pairs = list(zip(text, text[1:]))
        passages = (
            set(pairs[a:b])
            for a in range(len(pairs))
            for b in range(a + 1, len(pairs) + 1)
        )
        return max(
            2 * len(passage & bigrams) / (len(passage) + len(bigrams))
            for passage in passages
        )

    actual = collect_licenses(
        spark,
        map(" ".join, texts),
        templates=[Template("Own", "other", " ".join(template_words), "term1")],
    )
    expected = [[dice] if dice >= 0.8 else [] for dice in map(max_dice, texts)]
    assert [[match.dice for match in matches] for matches in actual] == expected
    assert expected[-2:] == [[0.8], []]


def test_handles_edge_case_inputs(spark):
    rows = edge_case_rows() + [
        (9, edge_case_rows()[-1][1] + " Released under the MIT License")
    ]
    result_df = scan_licenses(
        with_clashing_columns(documents(spark, rows), "licenses", "dice")
    )
    assert row_counts(result_df, "doc_id license_id") == Counter(
        (n, "MIT" if n == 9 else None) for n, _ in rows
    )
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_licenses(spark, ["All rights reserved"], templates=[]) == [[]]
    with pytest.raises(ValueError):
        scan_licenses(
            documents(spark, []), [Template("Short", "other", "word", "word")]
        )
