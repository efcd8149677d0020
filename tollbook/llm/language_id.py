"""Two-stage language identification: predict the family, then the language within it.

A text is represented by the profile of all its character n-grams. One-vs-rest linear support vector
machines (SVMs) pick the family. Within it, one-vs-one SVMs vote on the language, so that each SVM's
weights capture only what separates two related languages.
"""

import re
import sys
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.llm.frames import sanitize_text, with_struct_fields
from tollbook.llm.workers import BLOCK_BYTES, apply_row_udf
from tollbook.sources.scratch import materialize

UNDETERMINED = "und"
HAS_LETTER = r"text RLIKE r'\p{L}'"

# Related languages by ISO 639-1 code. Any other language is a family of its own. A label such as
# `pt-BR` falls back to the family of its base language, the part before the hyphen or underscore.
FAMILIES = {
    "Baltic": ["lt", "lv"],
    "Celtic": ["br", "cy", "ga", "gd"],
    "Finnic": ["et", "fi"],
    "Germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "Indo-Aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "Malayic": ["id", "ms"],
    "Romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Turkic": ["az", "kk", "ky", "tr", "uz"],
}

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SVM_PENALTY = 10.0
_TOLERANCE = 0.05


class NgramProfile(NamedTuple):
    """A sparse unit vector holding the square roots of the hashed n-grams' relative frequencies."""

    features: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each SVM's decision value, given one column of `weights` per SVM."""
        return self.values @ weights.take(self.features, axis=0)


class LanguageFamily(NamedTuple):
    """Related languages and their one-vs-one SVMs (`duels`), positive for the first of each pair."""

    languages: list[str]
    duels: np.ndarray

    def vote(self, profile: NgramProfile) -> tuple[str, float]:
        """Return the top-voted language, breaking ties by total margin, and its minimum margin."""
        n_languages = len(self.languages)
        margins = np.zeros((n_languages, n_languages))
        margins[_pair_indices(n_languages)] = profile.margins(self.duels)
        margins -= margins.T
        best = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        return self.languages[best], np.delete(margins[best], best).min(initial=1.0)


@dataclass(frozen=True)
class LanguageModel:
    """The fitted language families and their one-vs-rest SVM weights (`machines`)."""

    families: Sequence[LanguageFamily]
    machines: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and its score."""
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        profile = ngram_profile(text)
        margins = profile.margins(self.machines)
        best = margins.argmax()
        family_margin = (
            margins[best] - np.delete(margins, best).max(initial=-np.inf)
        ) / 2
        language, language_margin = self.families[best].vote(profile)
        return language, float(max(0.0, min(family_margin, language_margin)))


def fit_language_model(
    labelled: DataFrame,
    max_rows: int = 8000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit on the `text` and `lang` of a deterministic sample of at most `max_rows` documents.

    The sample is stratified evenly by label, with at least one row each; if there are more labels
    than `max_rows`, `DataError` is raised. Rows without a label or a letter are skipped, duplicate
    rows count once, and empty input gives an empty model. Profiles are computed on the executors;
    only they are collected to the driver, and each is bounded in size.
    """
    profiles, labels = _sample_training_data(labelled, max_rows)
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family: dict[object, list[str]] = {}
    for language in sorted(set(labels)):
        base = re.split("[-_]", language.lower())[0]
        family = family_by_language.get(language) or family_by_language.get(
            base, (base,)
        )
        languages_by_family.setdefault(family, []).append(language)

    def fit_classifiers(
        label_splits: list[tuple[Sequence[str], Sequence[str]]],
    ) -> np.ndarray:
        weights = np.zeros((_NUM_FEATURES, len(label_splits)), np.float32)
        for i, (positives, negatives) in enumerate(label_splits):
            targets = [
                1 if label in positives else -1 if label in negatives else 0
                for label in labels
            ]
            weights[:, i] = _fit_svm(profiles, targets)
        return weights

    fitted_families = [
        LanguageFamily(
            members, fit_classifiers([([a], [b]) for a, b in combinations(members, 2)])
        )
        for members in languages_by_family.values()
    ]
    return LanguageModel(
        fitted_families,
        fit_classifiers(
            [(family.languages, set(labels)) for family in fitted_families]
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, predicted from each row's full `text` alone, without a shuffle.

    The score is the minimum margin across both stages: 0 on a decision boundary, 1 when outside
    every SVM's margin. Exact ties go to the first language by name. A text that is null or has no
    letter is `und` with score 0, and so is every text if the model is empty. Returns one row per
    input row, so empty input gives an empty result. Existing columns with those names are replaced.
    """
    return_type = "STRUCT<lang_pred: STRING, score: DOUBLE>"
    return with_struct_fields(
        docs,
        apply_row_udf(docs.sparkSession, model.predict, return_type, sanitize_text()),
    )


def ngram_profile(text: str) -> NgramProfile:
    """Compute a case-insensitive n-gram profile, treating non-word characters as separators."""
    padded, counts = f" {text} ", 0
    for start in range(0, len(padded), BLOCK_BYTES):
        block = padded[start : start + BLOCK_BYTES + _MAX_NGRAM_LENGTH - 1]
        code_points = _build_lowercase_table().take(
            np.frombuffer(block.encode("utf-32-le"), "<u4")
        )
        rolling_hashes = np.zeros_like(code_points)
        features = []
        for offset in range(_MAX_NGRAM_LENGTH):
            shifted = code_points[offset:]
            rolling_hashes = (
                rolling_hashes[: len(shifted)] + shifted
            ) * _HASH_MULTIPLIER
            ngram_hashes = rolling_hashes[:BLOCK_BYTES] * np.uint32(2 * offset + 1)
            features.append(ngram_hashes >> (32 - _FEATURE_BITS))
        counts += np.bincount(np.concatenate(features), minlength=_NUM_FEATURES)
    # Skip feature 0, which holds the n-grams made up entirely of separators.
    indices = np.flatnonzero(counts[1:] > 0) + 1
    frequencies = counts[indices] / counts[indices].sum()
    return NgramProfile(
        indices.astype(np.int16), np.sqrt(frequencies, dtype=np.float32)
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map each code point to its lowercase code point, or to 0 if it is not a letter or a mark."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowercased = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(lowercased, np.uint32)


@cache
def _pair_indices(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size, 1)


def _sample_training_data(
    labelled: DataFrame, max_rows: int
) -> tuple[list[NgramProfile], list[str]]:
    uniform_hash = f"pmod(xxhash64(doc_id, text), {1 << 52}) / {1 << 52}"
    valid_df = labelled.filter(f"lang IS NOT NULL AND {HAS_LETTER}")
    valid_df = valid_df.select(
        "lang", *aliased_columns(text=sanitize_text(), draw=uniform_hash)
    )
    label_stats = valid_df.groupBy("lang").agg(
        *aliased_columns(size="count(*)", first_draw="min(draw)")
    )
    label_stats = materialize(label_stats, "labels")
    if (n_labels := label_stats.count()) > max_rows:
        raise DataError(
            f"{n_labels} languages cannot be learned from max_rows = {max_rows} rows"
        )
    # Estimate each row's zero-based rank in a random ordering of its language's rows.
    ranked = with_columns(
        valid_df.join(F.broadcast(label_stats), "lang"),
        place="(draw - first_draw) * size",
    )
    sampled_df = ranked.filter(f"place * {n_labels} < {max_rows}")
    sampled_df = sampled_df.select("lang", "text", "place").distinct()
    return_type = "STRUCT<features: ARRAY<SMALLINT>, shares: ARRAY<FLOAT>>"
    profiles_df = with_struct_fields(
        sampled_df,
        apply_row_udf(labelled.sparkSession, ngram_profile, return_type, "text"),
    )
    sample = profiles_df.drop("text").orderBy("place", "lang").limit(max_rows).toArrow()
    profiles = [
        NgramProfile(features.values.to_numpy(), feature_values.values.to_numpy())
        for features, feature_values in zip(sample["features"], sample["shares"])
    ]
    return profiles, sample["lang"].to_pylist()


def _fit_svm(profiles: Sequence[NgramProfile], targets: Sequence[int]) -> np.ndarray:
    """Fit a squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008).

    Samples with a target of 0 are excluded.
    """
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(profiles))
    ridge = 0.5 / _SVM_PENALTY
    rng = np.random.default_rng(0)
    max_step = np.inf
    while max_step > _TOLERANCE:
        max_step = 0.0
        for row in rng.permutation(np.flatnonzero(targets)):
            features, values = profiles[row]
            gradient = (
                targets[row] * (weights.take(features) @ values)
                - 1
                + ridge * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights[features] += step * targets[row] * values
                max_step = max(max_step, abs(step))
    return weights
