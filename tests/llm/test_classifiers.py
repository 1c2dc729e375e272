"""Tests for the language and quality classifiers, including held-out accuracy and label leakage."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from rolodisc.llm import features, jobs
from rolodisc.llm.language import fit_svm, filter_by_language, train_language_model
from rolodisc.llm.quality_classifier import train_quality_model
from tests.llm.corpus import SYLLABLES, generate_text, write_corpus
from tests.support import assert_rows

LABELLED_DOCUMENTS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 15)
]


def assign_fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


def test_slicing_long_text_preserves_ngram_counts(monkeypatch):
    def count_ngrams():
        hashes = features.ngram_hashes(features.code_points(generate_text(1)), 2, 4)
        return [array.tolist() for array in features.count_buckets(hashes, 12)]

    expected = count_ngrams()
    assert sum(expected[1]) == 3 * len(generate_text(1)) - 6
    monkeypatch.setattr(features, "CHARACTERS_PER_SLICE", 7)
    assert count_ngrams() == expected


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(f"text {n:05}", "rare" if n < 20 else "usual") for n in range(2000)]
    rows += [("copy 00000", "usual")] * 2000 + [(None, "usual"), ("unlabelled", None)]
    examples_df = spark.createDataFrame(rows, "text string, label string")
    sample = features.sample_examples(examples_df, 100, 10**6, balanced=True)
    assert Counter(label for _, label in set(sample)) == {"rare": 20, "usual": 80}
    assert sample == features.sample_examples(
        examples_df.repartition(3), 100, 10**6, balanced=True
    )
    assert len(features.sample_examples(examples_df, 100, 305)) == 30


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 5)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.sign(points[:, 0] + rng.normal(0, 0.2, 60))
    weights = fit_svm(
        [((np.arange(5), x), int(y)) for x, y in zip(points, labels)], 1.0, 60
    )[:5]
    slack = np.maximum(1 - labels * (points @ weights), 0)
    assert weights == pytest.approx(2 * (slack * labels) @ points, abs=1e-3)


def test_distinguishes_languages_in_same_family(documents):
    model = train_language_model(documents(LABELLED_DOCUMENTS))
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "Germanic": ["en", "nl"],
        "Romance": ["es", "pt"],
    }
    for seed, lang in enumerate(list(SYLLABLES) * 20, 1000):
        assert model.predict(generate_text(seed, 12, lang).upper())[0] == lang
    assert model.predict("12 + 3 = 15 ½") == ("und", 0, None)

    unseen_df = documents(
        [
            generate_text(1, lang="pt"),
            generate_text(2, lang="nl"),
            "Совсем другой язык",
            "42",
            None,
        ]
    )
    assert_rows(filter_by_language(unseen_df, model).select("doc_id"), [(0,), (1,)])
    assert_rows(
        filter_by_language(unseen_df, model, languages=["pt"]).select("doc_id"), [(0,)]
    )


def test_training_handles_single_class_or_no_labels(documents):
    assert train_language_model(documents([(1, "word", "xx")])).predict("ж") == (
        "xx",
        1,
        "xx",
    )
    unlabelled_df = documents(["word", "42"])
    empty_model = train_language_model(unlabelled_df)
    assert empty_model.predict("word") == ("und", 0, None)
    assert_rows(
        filter_by_language(unlabelled_df, empty_model).select("text"), [("word",)]
    )
    invalid_labels_df, positive_labels_df = (
        unlabelled_df.selectExpr("doc_id", f"{label} AS label") for label in (7, 1)
    )
    assert train_quality_model(unlabelled_df, invalid_labels_df).score("word") == 0.5
    assert train_quality_model(unlabelled_df, positive_labels_df).score("word") > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, documents, tmp_path):
    rows = [
        (n, text, "leak" if assign_fold(n, 4) == 2 else lang, None)
        for n, text, lang in LABELLED_DOCUMENTS
    ]
    assert list(jobs.learn_languages(documents(rows)).families.classes) == [
        "Germanic",
        "Romance",
    ]
    corpus_dir = write_corpus(
        tmp_path, [row for row in rows if assign_fold(row[0], 5) == 0]
    )
    assert {
        (row.held_out, row.score)
        for row in jobs.quality_scores(spark, corpus_dir).collect()
    } == {(True, 0.5)}


def test_language_accuracy_on_held_out_documents(spark, generated_dir, generated):
    true_labels = {row["doc_id"]: row["lang"] for row in generated}
    rows = jobs.document_languages(spark, generated_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )


def test_quality_recall_on_held_out_documents(spark, generated_dir):
    labels = pq.read_table(f"{generated_dir}/labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["quality"] for row in labels}
    rows = jobs.quality_scores(spark, generated_dir).collect()
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    for label, min_recall in {0: 0.85, 1: 0.98}.items():
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
