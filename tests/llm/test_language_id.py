from collections import Counter
from itertools import combinations, product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.errors import DataError
from tollbook.llm import language_id
from tollbook.llm.language_id import (
    fit_language_model,
    identify_languages,
    ngram_profile,
)
from tollbook.llm.queries import document_languages
from tollbook.sources.tables import create_literal_table

# Synthetic languages. The first three share most of their syllables.
SYLLABLES = {
    "es": "la de ra co mi ta cion os",
    "pt": "la de ra co mi ta ção nh",
    "it": "la de ra co mi ta zio gli",
    "de": "sch ein ung ver ich au",
    "x'1": "кра мо ли ну ст",
}


def create_labelled_df(spark, rows):
    return create_literal_table(
        spark, {"doc_id": "BIGINT", "text": "STRING", "lang": "STRING"}, rows
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(13)
    rows = [
        (None, generate_prose(rng, 40, SYLLABLES[lang]), lang)
        for lang in 60 * list(SYLLABLES)
    ]
    rows += [*50 * rows[:1], (1, None, "fr"), (2, "123", "fr"), (3, "unlabelled", None)]
    return fit_language_model(
        with_conflicting_columns(create_labelled_df(spark, rows)), max_rows=240
    )


def test_pairwise_classifiers_distinguish_languages_within_family(model):
    shapes = [(family.languages, family.duels.shape[1]) for family in model.families]
    assert shapes == [(["de"], 0), (["es", "it", "pt"], 3), (["x'1"], 0)]
    for seed, lang in enumerate(20 * list(SYLLABLES)):
        predicted, score = model.predict(
            generate_prose(Random(seed), 30, SYLLABLES[lang]).title()
        )
        assert predicted == lang and 0.3 < score <= 1


def test_regional_variants_share_base_language_family(spark):
    labels = ["es", "pt-BR", "PT_pt", "zh-Hans", "zh-Hant"]
    rows = [
        (1, syllables, label) for label, syllables in zip(labels, SYLLABLES.values())
    ]
    families = fit_language_model(create_labelled_df(spark, rows)).families
    assert [family.languages for family in families] == [sorted(labels[:3]), labels[3:]]


def test_classifies_edge_case_rows_and_long_text_without_truncation(spark, model):
    rng = Random(14)
    german_text = generate_prose(rng, 2000, SYLLABLES["de"])
    long_text = f"{german_text} {generate_prose(rng, 250_000, SYLLABLES['it'])}"
    expected = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "42 ́😀", "und"),
        (4, long_text, "it"),
    ]
    expected += 2 * [(None, german_text, "de")]
    docs = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in expected])
    )
    actual = rows_of(
        identify_languages(docs, model), "doc_id", "text", "lang_pred", "score"
    )
    assert [row[:3] for row in actual] == in_order(expected)
    assert all((score == 0) == (lang == "und") for *_, lang, score in actual)


def test_ngram_profile_is_independent_of_block_size(monkeypatch):
    text = generate_prose(Random(15), 50)
    expected = ngram_profile(text)
    for block_size in (1, 7):
        monkeypatch.setattr(language_id, "BLOCK_BYTES", block_size)
        assert all(map(np.array_equal, ngram_profile(text), expected))


def test_unseen_script_scores_zero_and_conflicting_labels_score_low(spark):
    model = fit_language_model(
        create_labelled_df(spark, [(1, "same", "fr"), (2, "same", "es")])
    )
    assert model.predict("漢") == ("es", 0.0)
    assert model.predict("same")[1] < 0.1


def test_learns_every_label_or_raises_if_labels_exceed_max_rows(spark):
    rows = [(n, 3 * chr(0x4E00 + n), f"x{n}") for n in range(201)]
    train_df = create_labelled_df(
        spark, [*rows, *((n, "common", "en") for n in range(5000))]
    )
    model = fit_language_model(train_df, max_rows=202)
    assert [model.predict(text)[0] for _, text, _ in rows] == [
        lang for *_, lang in rows
    ]
    assert model.predict("common")[0] == "en"
    with pytest.raises(DataError, match="202 languages"):
        fit_language_model(train_df, max_rows=201)


def test_ngram_profile_matches_brute_force_frequencies():
    text = "Abra, cadabra 42 ÉÉ"
    padded = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    spans = product(range(len(padded)), (1, 2, 3))
    ngrams = Counter(
        padded[start : start + size]
        for start, size in spans
        if start + size <= len(padded)
    )
    counts = np.array(sorted(count for ngram, count in ngrams.items() if ngram.strip()))
    assert sorted(ngram_profile(text).values ** 2) == pytest.approx(
        counts / counts.sum()
    )


def test_predictions_match_exact_svm_solution(spark):
    def to_dense_features(text: str) -> np.ndarray:
        return np.bincount(*ngram_profile(text), minlength=1 << 15)

    rng = Random(23)
    rows = [
        (1, generate_prose(rng, 25, SYLLABLES[lang]), lang)
        for lang in 12 * list(SYLLABLES)
    ]
    features = np.array([to_dense_features(row[1]) for row in rows])
    labels = np.array([row[2] for row in rows])
    mixed_syllables = (
        " ".join(rng.choices(list(SYLLABLES.values()), k=2)) for _ in range(100)
    )
    texts = [generate_prose(rng, 8, syllables) for syllables in mixed_syllables]

    def compute_margins(positive_classes: list[str], classes: list[str]) -> np.ndarray:
        """Fit a linear SVM and return its margin for each test text.

        Uses Newton's method on the squared hinge loss: each step is a ridge regression on the
        rows inside the margin.
        """
        x = features[np.isin(labels, classes)]
        y = 2 * np.isin(labels, positive_classes)[np.isin(labels, classes)] - 1
        in_margin = np.ones(len(y), bool)
        for _ in range(10):
            gram_matrix = x[in_margin] @ x[in_margin].T + np.eye(in_margin.sum()) / 20
            weights = np.linalg.solve(gram_matrix, y[in_margin]) @ x[in_margin]
            in_margin = y * (x @ weights) < 1
        return np.array([to_dense_features(text) @ weights for text in texts])

    families = [["de"], ["es", "it", "pt"], ["x'1"]]
    family_margins = np.array(
        [compute_margins(family, list(SYLLABLES)) for family in families]
    ).T
    pairwise_margins = {
        pair: compute_margins(pair[:1], pair) for pair in combinations(families[1], 2)
    }
    model = fit_language_model(create_labelled_df(spark, rows))
    n_compared = 0
    for i, (language, score) in enumerate(map(model.predict, texts)):
        votes = Counter(
            pair[int(margins[i] < 0)] for pair, margins in pairwise_margins.items()
        )
        # Training stops at a tolerance, so only predictions near a decision boundary may differ.
        if score > 0.05:
            assert language == max(
                families[family_margins[i].argmax()], key=votes.__getitem__
            )
            n_compared += 1
    assert n_compared > 80


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_labelled_df(spark, []))
    assert model.predict("words") == ("und", 0.0)
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample(spark, sample):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    predictions = document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.99
    )
