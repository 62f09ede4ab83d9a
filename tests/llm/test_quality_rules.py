"""Tests for the quality ledger against a pure Python reference. The low-quality text is synthetic."""

import random
from collections import Counter

import pytest

from navlake.llm import quality_rules as rules
from navlake.llm.quality_rules import (
    Policy,
    Rule,
    apply_policy,
    build_ledger,
    evaluate_rules,
    rule_ablations,
)
from tests.llm.corpus import (
    row_counts,
    documents,
    edge_case_rows,
    generate_text,
    split,
    with_clashing_columns,
    words,
)


def reference_quality_metrics(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_including_edge_cases(spark):
    rng, fragments = random.Random(0), [
        "a",
        "a",
        "é\U0001f600",
        "#",
        "<",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        " ",
        "y" * 60,
    ]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(70)))) for n in range(400)
    ]
    ledger = build_ledger(
        with_clashing_columns(documents(spark, rows), "n_words", "failure_bits")
    )
    actual = row_counts(
        ledger, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"
    )
    assert actual == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        generate_text(1, 50),
        generate_text(2, 49),
        None,
        f"{generate_text(3, 15)} {generate_text(4, 30)} {generate_text(3, 15)}",
        f"{generate_text(3, 15)} {generate_text(4, 29)} {generate_text(3, 15)}",
        "# ".join(words(5, 60)),
        generate_text(6, 60).upper(),
        generate_text(7, 60) + "\nfooter\n" + generate_text(8, 5) + "\nfooter\nfooter",
    ]
    return build_ledger(documents(spark, enumerate(texts))).drop("text")


def test_failed_rules_set_bits_and_policies_use_only_the_bitmask(ledger):
    failures = [[], [0], [0], [], [1], [3], [6], [4]]
    masks = [sum(1 << bit for bit in bits) for bits in failures]
    assert row_counts(ledger, "doc_id failure_bits") == Counter(enumerate(masks))
    strict_policy = Policy(3, fatal=rules.RULES)
    for policy, expected_ids in [
        (rules.BASE_POLICY, {0, 3, 5, 6, 7}),
        (rules.CURRENT_POLICY, {0, 3, 7}),
        (strict_policy, {0, 3}),
    ]:
        retained_df = apply_policy(
            ledger.select("doc_id", "failure_bits"), policy
        ).filter("kept")
        assert set(row_counts(retained_df, "doc_id policy_version")) == {
            (doc_id, policy.version) for doc_id in expected_ids
        }


def test_ablations_report_data_recovered_by_disabling_each_rule(ledger):
    ablations = {
        (row.policy_version, row.rule): tuple(row)[2:]
        for row in rule_ablations(ledger).collect()
    }
    assert len(ablations) == 2 + 8
    assert ablations[1, "too_few_words"] == (2, 5, 2, 49)
    assert ablations[2, "shouting"] == (1, 3, 1, 60)
    assert ablations[2, "repeated_lines"] == (1, 3, 0, 0)


def test_new_rule_is_evaluated_from_stored_metrics(ledger):
    failed_df = evaluate_rules(ledger, [Rule(62, "wordy", "n_words > 60")]).filter(
        "failure_bits != 0"
    )
    assert row_counts(failed_df, "doc_id failure_bits") == {(7, 1 << 62): 1}
    with pytest.raises(ValueError):
        evaluate_rules(
            ledger, [rules.MANY_UPPERCASE_WORDS, Rule(6, "same bit", "true")]
        )


def test_handles_empty_table_and_empty_text(spark):
    assert rule_ablations(build_ledger(documents(spark, []))).count() == 0
    assert row_counts(
        apply_policy(build_ledger(documents(spark, [(1, "")]))), "n_words kept"
    ) == {(0, False): 1}
