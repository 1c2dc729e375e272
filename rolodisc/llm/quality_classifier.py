"""Score document quality with supervised subword embeddings.

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by its mean embedding, which a softmax layer maps to class probabilities. Both are
trained jointly by stochastic gradient descent (Joulin, Grave, Bojanowski and Mikolov, Bag of
tricks for efficient text classification, 2017). Case and punctuation are preserved because they are
strong signals of low quality. Averaging cannot capture word repetition, so word n-grams are also
computed over a second sequence that encodes each word by the distance to its previous occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.llm.features import (
    code_points,
    count_buckets,
    ngram_hashes,
    sample_examples,
)
from rolodisc.llm.rows import map_texts
from rolodisc.sources.scratch import scratch_scope, stage

# Word and character n-grams each get 2**BUCKET_BITS hash buckets.
BUCKET_BITS = 17
WORD_NGRAM_SIZES = (1, 2)
CHARACTER_NGRAM_SIZES = (1, 4)
CLASSES = 2
MAX_PASSES = 50


@dataclass(frozen=True)
class QualityModel:
    """An embedding for each hash bucket, plus the softmax layer's weights and bias."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability of label 1."""
        buckets, weights = subwords(text)
        doc_embedding = weights @ self.embeddings.take(buckets, axis=0)
        return float(_softmax(doc_embedding @ self.output + self.bias)[1])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_characters: int = 20_000_000,
    dimensions: int = 8,
    steps: int = 25_000,
    learning_rate: float = 0.25,
) -> QualityModel:
    """Train on the document texts and ``labels``, which has ``doc_id`` and a 0 or 1 ``label``.

    Rows without an id, a text or a valid label are skipped. The model is fitted on a sample of at
    most ``max_examples`` labels, chosen by a hash of the id, and ``max_characters`` characters.
    Training runs for ``steps`` single-example updates, capped at ``MAX_PASSES`` epochs, with a
    learning rate that decays linearly to zero. With no examples, every score is 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", "label"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope(documents.sparkSession):
        examples = stage(
            labelled.selectExpr("string(text) AS text", "int(label) AS label")
        )
        sample = sample_examples(examples, max_examples, max_characters)
    train_data = [(*subwords(text), label) for text, label in sample]
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2 * 2**BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, CLASSES)).astype(np.float32)
    bias = np.zeros(CLASSES, np.float32)

    epochs = min(-(-steps // max(len(train_data), 1)), MAX_PASSES)
    order = np.concatenate([rng.permutation(len(train_data)) for _ in range(epochs)])[
        :steps
    ]
    for step, index in enumerate(order.tolist()):
        buckets, weights, label = train_data[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        error = _softmax(doc_embedding @ output + bias)
        error[label] -= 1
        error *= learning_rate * (1 - step / len(order))
        # Scale the update so the mean embedding moves one full step regardless of feature count.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(doc_embedding, error) / (1 + doc_embedding @ doc_embedding)
        bias -= error / dimensions
    return QualityModel(embeddings, output, bias)


def score_quality(
    documents: DataFrame, model: QualityModel, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns`` and ``score``, the probability of label 1 given only the text.

    Null text is scored as an empty string, which contains only the start and end markers.
    """
    return map_texts(
        documents,
        "text",
        keep_columns,
        lambda texts: [(model.score(x),) for x in texts],
        "score double",
    )


def subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and character n-gram hash buckets and their weights, which sum to 1."""
    word_hashes = np.fromiter(map(crc32, text.encode().split()), np.uint32)
    characters = code_points(f"\x02{text}\x03")
    word_ngrams = (
        ngram_hashes(x, *WORD_NGRAM_SIZES)
        for x in (word_hashes, _recency_buckets(word_hashes))
    )
    word_buckets, word_counts = count_buckets(
        map(np.hstack, zip(*word_ngrams)), BUCKET_BITS
    )
    buckets, counts = count_buckets(
        ngram_hashes(characters, *CHARACTER_NGRAM_SIZES), BUCKET_BITS
    )
    counts = np.concatenate([word_counts, counts])
    buckets = np.concatenate([word_buckets, buckets + 2**BUCKET_BITS])
    return buckets, (counts / counts.sum()).astype(np.float32)


def _recency_buckets(word_hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence, or 0 if none."""
    order = np.argsort(word_hashes, kind="stable")
    distances = np.zeros(len(word_hashes))
    distances[order[1:]] = np.diff(order) * (np.diff(word_hashes[order]) == 0)
    return np.frexp(distances)[1].astype(np.uint32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
