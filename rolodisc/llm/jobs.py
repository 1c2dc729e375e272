"""Jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html)
and ``labels`` (doc_id, quality), each stored as ``<name>.parquet``. Tokenizer files are loaded
from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.llm import quality_rules
from rolodisc.llm.exact_dedup import find_exact_duplicates
from rolodisc.llm.extraction import extract_main_text
from rolodisc.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from rolodisc.llm.mixing import TemperedMixture, schedule_sources
from rolodisc.llm.packing import Windows, pack_documents
from rolodisc.llm.quality_classifier import score_quality, train_quality_model
from rolodisc.llm.rows import text_or_empty
from rolodisc.llm.secret_scan import RANDOM, SECRET_PATTERNS, scan_secrets
from rolodisc.llm.simhash import find_near_duplicates
from rolodisc.llm.token_counts import count_tokens
from rolodisc.sources.scratch import stage

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def source_schedule(
    spark: SparkSession, data_dir: str, exponent: float = 0.5
) -> DataFrame:
    """Assign each document a position in a mixture that downweights the largest sources."""
    return schedule_sources(
        read_table(spark, data_dir, "documents"), TemperedMixture(exponent)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and count its code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate the base and current policies."""
    results = quality_rules.apply_policy(_stage_quality_metrics(spark, data_dir))
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failures"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = results.drop(*leading_cols, "kept").columns
    return results.select(
        *leading_cols, base_failed.alias("base_failed"), "kept", *other_cols
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each quality rule, and those dropped only because of it."""
    return quality_rules.ablate_rules(_stage_quality_metrics(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(documents, learn_languages(documents))
    return predictions.select(
        "doc_id", _language_holdout(), "lang_pred", "score", "family"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts by kind.

    ``base_sha256`` hashes only the spans that match known patterns. Unlike random-string spans,
    these don't depend on the rest of the corpus.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    counts = {
        kind: F.size(filter_spans(kind)).cast("bigint")
        for kind in (*SECRET_PATTERNS, RANDOM)
    }
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(counts[kind].alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        counts[RANDOM].alias(f"n_{RANDOM}"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", n_bytes
    )
    model_path = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    token_counts = count_tokens(documents, model_path, keep=["doc_id", "n_bytes"])
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_pre_tokens", "n_whole_words"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the last document with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents in ``doc_id`` order and return the pieces with checksums."""
    documents = read_table(spark, data_dir, "documents")
    return pack_with_checksums(documents, "doc_id", tokenizer_dir).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    clusters = find_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=5, fold=0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(
        documents, labels.selectExpr("doc_id", "quality AS label")
    )
    scored = score_quality(documents, model)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Train the language identification model, excluding the holdout set."""
    return train_language_model(documents.filter(~_language_holdout()))


def pack_with_checksums(
    documents: DataFrame, order_by: Column | str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and add an ``ids_crc32`` checksum to each piece."""
    path = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        documents, path, END_OF_DOCUMENT, Windows(SEQUENCE_LENGTH), order_by
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _stage_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        quality_rules.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def _language_holdout() -> Column:
    return _is_in_fold(folds=4, fold=2)


def _is_in_fold(folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold. A null ``doc_id`` belongs to no fold."""
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    return (id_hash % folds).eqNullSafe(fold).alias("held_out")
