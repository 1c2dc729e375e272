"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed character n-grams.
Each family's SVMs are trained only on that family's texts, so their weights concentrate on the
few features that distinguish closely related languages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from rolodisc.llm.features import (
    code_points,
    count_buckets,
    ngram_hashes,
    sample_examples,
)
from rolodisc.llm.rows import filter_texts, map_texts

UNDETERMINED = "und"
# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}
FEATURE_BITS = 16
NGRAM_SIZES = (2, 4)
SNIPPET_WORDS = (1, 2, 5)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# An L2-normalized sparse vector, stored as (bucket indices, values).
Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``classes``, each stored as a column of ``weights``."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def train(
        cls, examples: Sequence[tuple[Vector, str]], cost: float, epochs: int
    ) -> OneVsOneClassifier:
        classes = sorted({label for _, label in examples})
        pairs = list(combinations(classes, 2))
        weights = np.zeros((2**FEATURE_BITS, len(pairs)), np.float32)
        for column, pair in enumerate(pairs):
            pair_examples = [
                (x, 1 if label == pair[0] else -1)
                for x, label in examples
                if label in pair
            ]
            weights[:, column] = fit_svm(pair_examples, cost, epochs)
        return cls(classes, weights)

    def winner(self, vector: Vector) -> tuple[str, float]:
        """Return the class with the most votes and its lowest pairwise probability.

        Under the squared hinge loss, a margin m gives the probability estimate (1 + m) / 2.
        """
        buckets, values = vector
        margins = (values @ self.weights.take(buckets, axis=0)).tolist()
        votes = dict.fromkeys(self.classes, 0)
        min_margins = dict.fromkeys(self.classes, 1.0)
        for (pos, neg), margin in zip(combinations(self.classes, 2), margins):
            votes[pos if margin >= 0 else neg] += 1
            min_margins[pos], min_margins[neg] = min(min_margins[pos], margin), min(
                min_margins[neg], -margin
            )
        best = max(self.classes, key=lambda label: (votes[label], min_margins[label]))
        return best, max(1 + min_margins[best], 0) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float, str | None]:
        """Return the language, a score from 0 to 1, and the family."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, None
        vector = vectorize(text)
        family, family_prob = self.families.winner(vector)
        language, language_prob = self.languages[family].winner(vector)
        return language, family_prob * language_prob, family


def train_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 2000,
    max_characters: int = 20_000_000,
    cost: float = 1.0,
    epochs: int = 5,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows where either is null or the text is empty.

    The SVMs are fitted on a language-balanced sample of at most ``max_examples`` texts and
    ``max_characters`` characters. The sample is augmented with short snippets from each text,
    since short texts are the hardest to classify.
    """
    labelled = documents.selectExpr("string(text) AS text", "string(lang) AS label")
    rng, examples = np.random.default_rng(0), []
    for text, language in sample_examples(
        labelled, max_examples, max_characters, balanced=True
    ):
        words = text.split()
        starts = rng.integers(max(len(words), 1), size=len(SNIPPET_WORDS))
        snippets = (
            " ".join(words[start : start + n])
            for start, n in zip(starts, SNIPPET_WORDS)
        )
        examples += [
            (vectorize(x), language) for x in (text, *snippets) if _has_letter(x)
        ]

    lang_to_family = {
        lang: family for family, members in families.items() for lang in members
    }
    by_family: dict[str, list[tuple[Vector, str]]] = {}
    for vector, language in examples:
        by_family.setdefault(lang_to_family.get(language, language), []).append(
            (vector, language)
        )
    family_examples = [
        (vector, family)
        for family, members in by_family.items()
        for vector, _ in members
    ]
    return LanguageModel(
        OneVsOneClassifier.train(family_examples, cost, epochs),
        {
            family: OneVsOneClassifier.train(members, cost, epochs)
            for family, members in by_family.items()
        },
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred``, ``score`` and ``family``.

    Predictions use only the text. Texts that are null or have no letters get 'und' with score 0,
    as do all texts if the model had no training data. Ties go to the label that sorts first.
    """
    schema = "lang_pred string, score double, family string"
    return map_texts(
        documents, "text", keep, lambda texts: map(model.predict, texts), schema
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.55,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows predicted as one of ``languages`` with at least ``min_score``, unchanged.

    By default all trained languages are allowed. Texts without letters are always dropped. If the
    model had no training data, all other texts are kept.
    """

    def should_keep(text: str) -> bool:
        language, score, _ = model.predict(text)
        is_allowed = (
            language != UNDETERMINED if languages is None else language in languages
        )
        return is_allowed and score >= min_score

    return filter_texts(documents, should_keep if model.languages else _has_letter)


def vectorize(text: str) -> Vector:
    """Hash the character n-grams of the lowercased words, weighted by square-root frequency."""
    words = text.lower().encode().translate(_LETTERS_ONLY).decode()
    symbols = code_points(f" {words} ")
    is_space = symbols == ord(" ")
    symbols = symbols[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    buckets, counts = count_buckets(ngram_hashes(symbols, *NGRAM_SIZES), FEATURE_BITS)
    return buckets, np.sqrt(counts / counts.sum(), dtype=np.float32)


def fit_svm(
    examples: Sequence[tuple[Vector, int]], cost: float, epochs: int
) -> np.ndarray:
    """Fit a linear SVM to examples labelled 1 or -1, minimising the squared hinge loss.

    Uses dual coordinate descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, ICML 2008).
    """
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    regularization = 1 / (2 * cost)
    for _ in range(epochs):
        for index in rng.permutation(len(examples)).tolist():
            (buckets, values), label = examples[index]
            margin = label * float(weights.take(buckets) @ values)
            gradient = margin - 1 + regularization * alphas[index]
            if step := max(-gradient / (1 + regularization), -alphas[index]):
                alphas[index] += step
                weights[buckets] += step * label * values
    return weights


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
