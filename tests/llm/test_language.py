"""Test language identification on synthetic languages."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from navlake.llm.frames import broadcast_model
from navlake.llm.language import KneserNey, identify_language, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    row_counts,
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)


def make_labelled_docs(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_text(n, 80, language), language)
        for language in ("ka", "ör")
        for n in range(120)
    ]
    return make_labelled_docs(
        spark,
        [
            *rows,
            (None, "ka"),
            ("123", "no letters"),
            (generate_text(0, 500, "él"), None),
            rows[0],
        ],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / 4096
    backoff_prob = reference_probability(
        Counter(seen_ngram[1:] for seen_ngram in counts), ngram[1:]
    )
    successor_counts = [
        count for seen_ngram, count in counts.items() if seen_ngram[:-1] == ngram[:-1]
    ]
    singletons, doubletons = (
        list(counts.values()).count(frequency) for frequency in (1, 2)
    )
    discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
    if not successor_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    code_points = [ord(character) for character in generate_text(1, 60)]
    counts = Counter(zip(code_points, code_points[1:], code_points[2:]))
    model = KneserNey(np.array(list(counts)), np.array(list(counts.values())))
    query_ngrams = [
        tuple(map(ord, ngram))
        for ngram in ("kak", "a k", "zka", "zzk", "kaz", "zzz", "shi")
    ]
    np.testing.assert_allclose(
        model.probabilities(np.array(query_ngrams)),
        [reference_probability(counts, ngram) for ngram in query_ngrams],
    )
    for context in ("ka", "za", "zz"):
        all_continuations = np.array(
            [[*map(ord, context), code_point] for code_point in range(4096)]
        )
        assert model.probabilities(all_continuations).sum() == pytest.approx(1)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, model):
    languages = list(SYLLABLES)
    rows = [(n, generate_text(f"new {n}", 25, languages[n % 3])) for n in range(90)] + [
        (92, "и " * 20 + "это другой язык")
    ]
    for row in identify_language(documents(spark, rows), model).collect():
        is_known = languages[row.doc_id % 3] != "él"
        assert (
            row.lang_pred == languages[row.doc_id % 3]
            if is_known
            else row.lang_pred in model.languages
        )
        assert (row.rejected, row.score > 0.9) == (not is_known, is_known)


def cross_validation_scores(docs_df):
    """Return each distinct text's one-hot label, length and out-of-fold bits per character for each language.

    The models are trained on n-gram counts that include duplicate rows.
    """
    distinct_rows, all_rows = [], []
    duplicate_counts = Counter(
        docs_df.selectExpr("text", "lang", "pmod(xxhash64(text), 8)").collect()
    )
    for (text, language, fold), count in duplicate_counts.items():
        code_points = [1, 1, 1, *map(ord, text + " ")]
        distinct_rows.append(
            (
                language,
                fold,
                list(
                    zip(code_points, code_points[1:], code_points[2:], code_points[3:])
                ),
            )
        )
        all_rows += distinct_rows[-1:] * count
    languages = sorted({language for language, _, _ in distinct_rows})
    models = {}
    for language, fold in product(languages, range(8)):
        counts = Counter(
            ngram
            for row_language, row_fold, ngrams in all_rows
            if row_language == language and row_fold != fold
            for ngram in ngrams
        )
        models[language, fold] = KneserNey(
            np.array(list(counts)), np.array(list(counts.values()))
        )
    bits_per_char = [
        [
            -np.log2(models[language, fold].probabilities(np.array(ngrams))).mean()
            for language in languages
        ]
        for _, fold, ngrams in distinct_rows
    ]
    label_mask = np.array(
        [
            [language == candidate for candidate in languages]
            for language, _, _ in distinct_rows
        ]
    )
    return (
        label_mask,
        np.array([len(ngrams) for _, _, ngrams in distinct_rows]),
        np.array(bits_per_char),
    )


@pytest.mark.parametrize("max_ngrams", [2_000_000, 5_000])
def test_calibration_uses_all_labelled_texts(spark, max_ngrams):
    rows = [
        (generate_text(n, 10 + n, language), language)
        for language in ("ka", "ör")
        for n in range(40)
    ]
    mixed_language_rows = [
        (f"{generate_text(0, 6, 'ka')} {generate_text(0, 20, 'él')}", "ka")
    ]
    docs_df = make_labelled_docs(spark, rows + mixed_language_rows + rows[:5])
    trained_model = train_language_model(docs_df, max_ngrams=max_ngrams)

    label_mask, lengths, bits_per_char = cross_validation_scores(docs_df)
    median_entropy = np.nanmedian(np.where(label_mask, bits_per_char, np.nan), axis=0)
    entropy_thresholds = median_entropy + 4 / np.sqrt(lengths)[:, None]
    unknown_language_excess = np.median(
        (np.where(label_mask, 12, bits_per_char) - entropy_thresholds).min(axis=1)
    )
    expected_margin = np.quantile(
        (bits_per_char - entropy_thresholds)[label_mask], 0.999
    )
    assert unknown_language_excess / 2 < expected_margin < unknown_language_excess
    np.testing.assert_allclose(
        [*trained_model.typical, trained_model.margin],
        [*median_entropy, expected_margin],
    )


def test_total_calibration_broadcast_size_is_smaller_than_full_model(
    spark, monkeypatch
):
    broadcast_sizes = []

    def record_broadcast_size(session, model):
        broadcast_sizes.append(len(cloudpickle.dumps(model)))
        return broadcast_model(session, model)

    monkeypatch.setattr("navlake.llm.language.broadcast_model", record_broadcast_size)
    # Synthetic text made of random letters produces many distinct n-grams.
    letters = np.random.default_rng(0).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (200, 1000)
    )
    trained_model = train_language_model(
        make_labelled_docs(spark, [("".join(text), "ka") for text in letters])
    )
    assert 0 < sum(broadcast_sizes) < len(cloudpickle.dumps(trained_model))


def test_near_duplicates_with_conflicting_labels_do_not_cause_short_text_rejections(
    spark, examples
):
    near_duplicates = [
        (
            f"{generate_text('copied', 60)} {generate_text(n, 1)}",
            "ör" if n % 3 else "ka",
        )
        for n in range(90)
    ]
    noisy_model = train_language_model(
        examples.union(make_labelled_docs(spark, near_duplicates))
    )
    short_docs_df = documents(
        spark, [(n, generate_text(f"short {n}", 3, "ör")) for n in range(50)]
    )
    assert row_counts(
        identify_language(short_docs_df, noisy_model), "lang_pred rejected"
    ) == {("ör", False): 50}


def test_prediction_uses_entire_text(spark, model):
    text = f"{generate_text(1, 2000, 'ka')} {generate_text(2, 9000, 'ör')}"
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "ör"
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("ka", "ör")
    result_df = identify_language(
        with_clashing_columns(
            documents(spark, edge_case_rows()), "lang_pred", "rejected"
        ),
        model,
    )
    assert row_counts(result_df, "doc_id text") == Counter(edge_case_rows())
    for row in result_df.collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(documents(spark, []), model).count() == 0
    empty_model = train_language_model(make_labelled_docs(spark, []))
    assert row_counts(
        identify_language(documents(spark, [(1, "kaki")]), empty_model),
        "lang_pred score",
    ) == {("und", 0): 1}


def test_pruned_model_distinguishes_languages(spark, examples):
    pruned_model = train_language_model(examples, max_ngrams=300)
    docs_df = documents(
        spark, [(1, generate_text("a", 30, "ka")), (2, generate_text("b", 30, "ör"))]
    )
    assert row_counts(identify_language(docs_df, pruned_model), "doc_id lang_pred") == {
        (1, "ka"): 1,
        (2, "ör"): 1,
    }


@pytest.mark.parametrize("least_count", [1, 3, 1000])
def test_pruning_estimates_from_full_counts_and_moves_pruned_mass_to_backoff(
    spark, least_count
):
    text = generate_text(1, 90)
    code_points = [1, 1, 1, *map(ord, text + " ")]
    counts = Counter(
        zip(code_points, code_points[1:], code_points[2:], code_points[3:])
    )
    retained_ngrams = {ngram for ngram, count in counts.items() if count >= least_count}
    trained_model = train_language_model(
        make_labelled_docs(spark, [(text, "ka")]), max_ngrams=len(retained_ngrams)
    )

    singletons, doubletons = (
        list(counts.values()).count(frequency) for frequency in (1, 2)
    )
    discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
    continuation_counts = Counter(ngram[1:] for ngram in counts)
    context_totals = Counter(ngram[:-1] for ngram in counts.elements())
    discounted_probs = {
        ngram: (counts[ngram] - discount) / context_totals[ngram[:-1]]
        for ngram in retained_ngrams
    }
    backoff_weights = {
        context: 1
        - sum(prob for ngram, prob in discounted_probs.items() if ngram[:-1] == context)
        for context in context_totals
    }
    expected = [
        discounted_probs.get(ngram, 0)
        + backoff_weights[ngram[:-1]]
        * reference_probability(continuation_counts, ngram[1:])
        for ngram in counts
    ]
    assert trained_model.languages == ("ka",)
    np.testing.assert_allclose(
        trained_model.models[0].probabilities(np.array(list(counts))), expected
    )
    np.testing.assert_allclose(
        trained_model.typical,
        np.average(-np.log2(expected), weights=list(counts.values())),
    )
