"""Rule-based quality filtering: measure each text once and record its rule failures in a bitmask.

The resulting table, the ledger, is meant to be persisted. A policy is just a mask over the failure bits, so applying
a new policy version or running rule ablations never requires rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from navlake.llm.arrays import representative_indices, factorize, mix_hash, run_sums
from navlake.llm.frames import annotate
from navlake.llm.texts import Words

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
    "n_digits",
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the measurements, true on failure. Stored ledgers depend on ``bit`` never changing."""

    bit: int
    name: str
    fails_if: str


TOO_FEW_WORDS = Rule(0, "too_few_words", "n_words < 50")
REPEATED_WORDS = Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words")
ODD_WORD_LENGTH = Rule(
    2, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"
)
MANY_SYMBOLS = Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words")
REPEATED_LINES = Rule(4, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
FEW_LETTER_WORDS = Rule(5, "few_letter_words", "100 * n_letter_words < 80 * n_words")
MANY_UPPERCASE_WORDS = Rule(6, "shouting", "100 * n_upper_words > 50 * n_words")
MANY_DIGITS = Rule(7, "many_digits", "100 * n_digits > 30 * word_chars")
RULES = (
    TOO_FEW_WORDS,
    REPEATED_WORDS,
    ODD_WORD_LENGTH,
    MANY_SYMBOLS,
    REPEATED_LINES,
    FEW_LETTER_WORDS,
    MANY_UPPERCASE_WORDS,
    MANY_DIGITS,
)


def _rule_bitmask(rules: Sequence[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class Policy:
    """Rejects a text that fails any ``fatal`` rule, or more than ``tolerance`` of the ``minor`` rules."""

    version: int
    fatal: tuple[Rule, ...]
    minor: tuple[Rule, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        minor_failures = bit_count(failure_bits.bitwiseAND(_rule_bitmask(self.minor)))
        return (failure_bits.bitwiseAND(_rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )


BASE_POLICY = Policy(1, fatal=(TOO_FEW_WORDS, REPEATED_WORDS))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, MANY_SYMBOLS, FEW_LETTER_WORDS, MANY_UPPERCASE_WORDS),
    minor=(ODD_WORD_LENGTH, REPEATED_LINES, MANY_DIGITS),
    tolerance=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)

# UTF-8 byte class flags. The leading byte of any non-ASCII character is treated as a caseless letter.
_LOWER, _UPPER, _CASELESS, _DIGIT, _SYMBOL, _CONTINUATION = (
    1 << bit for bit in range(6)
)
_BYTE_CLASS_FLAGS = np.zeros(256, np.uint8)
_BYTE_CLASS_FLAGS[ord("a") : ord("z") + 1] = _LOWER
_BYTE_CLASS_FLAGS[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASS_FLAGS[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASS_FLAGS[list(b"#*$%&|<>")] = _SYMBOL
_BYTE_CLASS_FLAGS[0x80:0xC0] = _CONTINUATION
_BYTE_CLASS_FLAGS[0xC0:] = _CASELESS


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate(([0], ends[:-1] + 1))
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    text_indices = np.searchsorted(words.text_offsets, starts, "right") - 1
    distinct, codes = factorize(
        words.span_hashes(starts, ends) ^ mix_hash(text_indices)
    )
    n_texts = len(words.counts)
    return np.bincount(text_indices, minlength=n_texts), np.bincount(
        text_indices[representative_indices(codes, len(distinct))], minlength=n_texts
    )


def _compute_measurements(texts: pa.Array) -> dict:
    words = Words(texts)
    byte_flags = _BYTE_CLASS_FLAGS.take(words.data)
    word_flags = np.bitwise_or.reduceat(byte_flags, words.starts)
    n_lines, n_distinct_lines = _line_counts(words)

    def count_bytes(byte_class: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_flags == byte_class), words.text_offsets
            )
        )

    return {
        "n_words": words.counts,
        "word_chars": run_sums(words.ends - words.starts, words.offsets)
        - count_bytes(_CONTINUATION),
        "n_symbols": count_bytes(_SYMBOL),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": run_sums(words.repeated(words.hashes(), 3), words.offsets),
        "n_lines": n_lines,
        "n_letter_words": run_sums(
            word_flags & (_LOWER | _UPPER | _CASELESS) > 0, words.offsets
        ),
        "n_upper_words": run_sums(
            word_flags & (_LOWER | _UPPER) == _UPPER, words.offsets
        ),
        "n_digits": count_bytes(_DIGIT),
    }


def evaluate_rules(measurements: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute ``failure_bits`` from stored measurements. Only this step needs rerunning for a new or changed rule."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    flags = (when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    return measurements.withColumn(
        "failure_bits",
        reduce(lambda a, b: a.bitwiseOR(b), flags, lit(0).cast("bigint")),
    )


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the :data:`MEASUREMENTS` and ``failure_bits`` in one pass without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once. All measurements are 0
    for a null or empty text, so it fails ``too_few_words``.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    return evaluate_rules(annotate(docs, lambda: _compute_measurements, schema), rules)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version``. ``kept`` is false where ``failure_bits`` is null."""
    is_kept = coalesce(policy.keeps(col("failure_bits")), lit(False))
    return ledger.withColumns({"kept": is_kept, "policy_version": lit(policy.version)})


def rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count failing and kept documents per policy and rule, and the documents and words recovered without the rule.

    The ledger is pre-aggregated by ``failure_bits``, so additional policies and rules add negligible cost.
    """
    counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    bits = col("failure_bits")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            (bits.bitwiseAND(1 << rule.bit) != 0).alias("fails"),
            policy.keeps(bits).alias("kept"),
            (
                policy.keeps(bits.bitwiseAND(~(1 << rule.bit))) & ~policy.keeps(bits)
            ).alias("regained"),
        )
        for policy in policies
        for rule in (*policy.fatal, *policy.minor)
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    outcomes = counts.select("documents", "words", inline(array(*ablations)))
    return outcomes.groupBy("policy_version", "rule").agg(
        sum_if("documents", "fails").alias("failing_documents"),
        sum_if("documents", "kept").alias("kept_documents"),
        sum_if("documents", "regained").alias("regained_documents"),
        sum_if("words", "regained").alias("regained_words"),
    )
