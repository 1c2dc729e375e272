"""Unsupervised record linkage to identify client records that describe the same person.

Implements the Fellegi-Sunter model (A theory for record linkage, 1969) with a third class: a pair
of records is the same person, the same household, or a non-match. Each pair gets a comparison level
for first name, last name, email and phone. Non-matches agree by chance at the frequency of the
value (the u-probability), so a rare surname is stronger evidence than a common one. Agreement rates
for the other two classes (the m-probabilities) are estimated by expectation maximisation (EM).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.functions.text import (
    normalize_text,
    normalize_email,
    multiset_fingerprint,
    places,
    delete_char_at,
)
from rolodisc.operators import graph
from rolodisc.operators.directory.contacts import dialable_phones
from rolodisc.operators.joins import (
    skew_join,
    repartition_for_fanout,
    union_all,
    with_group_size,
)
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage, stage_and_count

NAME_FIELDS = ("first_name", "last_name")
FIELDS = (*NAME_FIELDS, "email", "phone")
COMPARISON_LEVELS = ("equal", "close", "different")
# A name or contact shared by more records than this is too common to indicate a match by itself.
SELECTIVE_BLOCK_SIZE = 24
# Initial m-probabilities for EM: the fraction of each class's pairs at each level of a field.
INITIAL_PROBABILITIES = {
    "person": {
        "first_name": (0.85, 0.145, 0.005),
        "last_name": (0.75, 0.2, 0.05),
        "email": (0.5, 0, 0.5),
        "phone": (0.7, 0, 0.3),
    },
    "household": {
        "first_name": (0, 0.0001, 0.9999),
        "last_name": (0.4, 0.2, 0.4),
        "email": (0.05, 0, 0.95),
        "phone": (0.9, 0, 0.1),
    },
}
# First names distinguish the two classes, so their probabilities stay fixed during EM.
LEARNED_FIELDS = ("last_name", "email", "phone")
LEARNING_STEPS = 30

# A comparison level per field, plus the surprisal in bits of those agreements for a non-match.
ComparisonPattern = tuple[str, str, str, str, int]


def link_clients(tables: Tables, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Return every client with its ``person_id``, and the linked record pairs.

    A person is a connected component of pairs with a ``match_probability`` of at least
    ``threshold``, identified by its lowest ``client_id``. Pairs include each field's comparison
    level.
    """
    phones_df = stage(dialable_phones(tables).select("client_id", "digits").distinct())
    records_df, record_count = stage_and_count(
        _records(tables["directory_clients"], phones_df), "is_original"
    )
    records_df, phones_df = _with_frequencies(records_df, phones_df)
    pairs_df = stage(
        _compare_pairs(
            _candidates(records_df, phones_df), records_df, phones_df, record_count
        )
    )
    # Safe to collect: patterns are bounded by a few levels per field and ~150 bits of surprisal.
    pattern_counts = pairs_df.groupBy(*FIELDS, "surprise").count().collect()
    match_probs = learn_probabilities(
        {row[:-1]: row[-1] for row in pattern_counts}, record_count
    )
    map_entries = ", ".join(
        f"'{' '.join(map(str, key))}', {value}D" for key, value in match_probs.items()
    )
    pattern_expr = f"concat_ws(' ', {', '.join(FIELDS)}, surprise)"
    probability_expr = f"map({map_entries})[{pattern_expr}]" if match_probs else "0D"
    links_df = pairs_df.selectExpr("*", f"{probability_expr} AS match_probability")
    links_df = links_df.filter(F.col("match_probability") >= threshold)

    nodes_df = records_df.selectExpr("client_id AS node")
    clusters_df = graph.connected_components(nodes_df, links_df.select("node", "other"))
    best_links_df = (
        links_df.selectExpr("explode(array(node, other)) AS node", "match_probability")
        .groupBy("node")
        .max("match_probability")
    )
    clusters_df = clusters_df.join(best_links_df, "node", "left")
    return (
        clusters_df.toDF("client_id", "person_id", "record_count", "match_probability"),
        links_df.withColumnsRenamed({"node": "client_id", "other": "other_client_id"}),
    )


def learn_probabilities(
    pattern_counts: Mapping[ComparisonPattern, int], record_count: int
) -> dict[ComparisonPattern, float]:
    """Estimate with EM the probability that a pair with each pattern is the same person.

    ``pattern_counts`` covers the candidate pairs; all other pairs among the ``record_count``
    records are treated as non-matches.
    """
    m_probs = {
        (pair_class, field, level): prob
        for pair_class, field_priors in INITIAL_PROBABILITIES.items()
        for field, level_priors in field_priors.items()
        for level, prob in zip(COMPARISON_LEVELS, level_priors)
    }
    total_pairs = max(record_count * (record_count - 1) / 2, 1)
    class_sizes, match_probs = (
        dict.fromkeys(
            INITIAL_PROBABILITIES, min(sum(pattern_counts.values()), record_count) / 10
        ),
        {},
    )
    for _ in range(LEARNING_STEPS):
        expected_counts = Counter()
        for (*levels, surprisal), count in sorted(pattern_counts.items()):
            comparisons = [
                comparison
                for comparison in zip(FIELDS, levels)
                if comparison[1] != "missing"
            ]
            odds = {
                pair_class: size
                / total_pairs
                * 2**surprisal
                * prod(m_probs[pair_class, *comparison] for comparison in comparisons)
                for pair_class, size in class_sizes.items()
            }
            posteriors = {
                pair_class: class_odds / (1 + sum(odds.values()))
                for pair_class, class_odds in odds.items()
            }
            match_probs[*levels, surprisal] = posteriors["person"]
            for pair_class, posterior in posteriors.items():
                for key in (
                    pair_class,
                    *((pair_class, *comparison) for comparison in comparisons),
                ):
                    expected_counts[key] += count * posterior
        class_sizes = {
            pair_class: expected_counts[pair_class] + 1
            for pair_class in INITIAL_PROBABILITIES
        }
        for pair_class, field_priors in INITIAL_PROBABILITIES.items():
            for field in LEARNED_FIELDS:
                counts = [
                    expected_counts[pair_class, field, level] + prior
                    for level, prior in zip(COMPARISON_LEVELS, field_priors[field])
                ]
                # A fuzzy match must never be stronger evidence than an exact match.
                counts[1] = min(counts[:2])
                m_probs |= {
                    (pair_class, field, level): n / sum(counts)
                    for level, n in zip(COMPARISON_LEVELS, counts)
                }
    return match_probs


def _records(clients_df: DataFrame, phones_df: DataFrame) -> DataFrame:
    """Normalize client fields, convert blanks to null and count distinct phones as ``numbers``.

    Exact duplicates that have an email or phone reference their canonical record, the one with the
    lowest ``client_id``, in ``original``.
    """
    # Strip dots and +tags from the local part, as they are common aliases of the same mailbox.
    canonical_email = F.regexp_replace(
        normalize_email("email"), r"(\+[^@]*|\.)(?=[^@]*@)", ""
    )
    name_cols = [
        F.nullif(normalize_text(field), F.lit("")).alias(field) for field in NAME_FIELDS
    ]
    phone_sets_df = phones_df.groupBy("client_id").agg(
        F.expr("count(*) AS numbers"), multiset_fingerprint("digits").alias("phones")
    )
    dedup_key = """struct(first_name, last_name, email, phones,
                        if(email IS NULL AND phones IS NULL, client_id, NULL) AS own)"""
    records_df = (
        clients_df.join(phone_sets_df, "client_id", "left")
        .select(
            "client_id", *name_cols, canonical_email.alias("email"), "numbers", "phones"
        )
        .withColumn("profile", F.expr(dedup_key))
    )
    canonical_df = records_df.groupBy("profile").agg(
        F.expr("min(client_id) AS original")
    )
    return skew_join(records_df, canonical_df, "profile").selectExpr(
        "client_id",
        *NAME_FIELDS,
        "email",
        "struct(first_name, last_name) AS full_name",
        "numbers",
        "original",
        "client_id = original AS is_original",
    )


def _with_frequencies(
    records_df: DataFrame, phones_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add value frequencies over canonical records: ``<column>_count``, or ``holders`` for phones."""
    canonical_df = records_df.filter("is_original")
    for column in (*NAME_FIELDS, "full_name", "email"):
        counts_df = canonical_df.groupBy(column).agg(
            F.count("*").alias(f"{column}_count")
        )
        records_df = skew_join(records_df, counts_df, column, "left")
    canonical_phones_df = skew_join(phones_df, canonical_df, "client_id", "left_semi")
    phone_counts_df = canonical_phones_df.groupBy("digits").agg(
        F.expr("count(*) AS holders")
    )
    return stage(records_df.drop("full_name")), stage(
        skew_join(phones_df, phone_counts_df, "digits")
    )


def _candidates(records_df: DataFrame, phones_df: DataFrame) -> DataFrame:
    """Return the candidate pairs to score, as ``node`` and ``other`` with ``other < node``.

    Canonical records are blocked by shared contact or similar name, and small blocks produce all
    pairs. Blocks for a high-frequency contact, such as a switchboard, are sub-blocked by name. If a
    sub-block is still too large, its members all share the same evidence, so each is paired only
    with the first. Exact duplicates are paired with their canonical record.
    """
    canonical_df = records_df.filter("is_original").withColumnRenamed(
        "client_id", "node"
    )
    name_keys_df = stage(
        union_all(
            _spellings(canonical_df, *field_order)
            for field_order in (NAME_FIELDS, NAME_FIELDS[::-1])
        )
    )
    shared_phones_df = phones_df.withColumnRenamed("client_id", "node").filter(
        "holders > 1"
    )
    shared_phones_df = skew_join(shared_phones_df, canonical_df, "node", "left_semi")
    shared_emails_df = canonical_df.filter("email_count > 1")
    contact_keys_df = shared_phones_df.selectExpr(
        "node", "xxhash64(digits) AS group_id", "holders"
    ).union(shared_emails_df.selectExpr("node", "xxhash64(email)", "email_count"))
    is_selective = F.col("holders") <= SELECTIVE_BLOCK_SIZE
    sub_blocks_df = skew_join(
        contact_keys_df.filter(~is_selective), name_keys_df.toDF("node", "name"), "node"
    )
    blocking_key_dfs = [
        name_keys_df,
        contact_keys_df.filter(is_selective).drop("holders"),
        sub_blocks_df.selectExpr(
            "node", "xxhash64(group_id, name) AS group_id", "true AS is_final"
        ),
    ]
    blocks_df = with_group_size(union_all(blocking_key_dfs), "group_id", "holders")
    blocks_df = stage(
        blocks_df.filter((F.col("holders") > 1) & (is_selective | F.col("is_final")))
    )
    selective_df = blocks_df.filter(is_selective).select("group_id", "node")
    pair_dfs = [
        selective_df.join(selective_df.toDF("group_id", "other"), "group_id").filter(
            "node > other"
        ),
        graph.star_edges(blocks_df.filter(~is_selective)),
        records_df.filter("NOT is_original").selectExpr(
            "client_id AS node", "original AS other"
        ),
    ]
    return union_all(pair_dfs).select("node", "other").distinct()


def _spellings(records_df: DataFrame, exact_col: str, fuzzy_col: str) -> DataFrame:
    """Return blocking keys that match ``exact_col`` exactly and ``fuzzy_col`` within one typo."""
    deletion_variants = F.transform(
        places(fuzzy_col), lambda position: delete_char_at(fuzzy_col, position)
    )
    keys = F.transform(
        deletion_variants,
        lambda variant: F.xxhash64(F.lit(exact_col), exact_col, variant),
    )
    return repartition_for_fanout(records_df).select(
        "node", F.explode(F.array_distinct(keys)).alias("group_id")
    )


def _compare_pairs(
    pairs_df: DataFrame, records_df: DataFrame, phones_df: DataFrame, record_count: int
) -> DataFrame:
    """Add each pair's comparison level per field, or 'missing', and its surprisal as ``surprise``."""

    def build_level_expr(field: str, is_close: str = "false") -> str:
        return f"""CASE WHEN a.{field} IS NULL OR b.{field} IS NULL THEN 'missing'
                        WHEN a.{field} = b.{field} THEN 'equal'
                        WHEN {is_close} THEN 'close' ELSE 'different' END AS {field}"""

    def build_u_prob_expr(field: str) -> str:
        return f"""CASE {field} WHEN 'equal' THEN a.{field}_count / {record_count}
                   WHEN 'close' THEN (a.{field}_count + b.{field}_count) / {record_count} ELSE 1 END"""

    # First and last names are correlated, so also count other records with the same full name.
    both_names_agree = " AND ".join(
        f"{field} IN ('equal', 'close')" for field in NAME_FIELDS
    )
    other_name_count = (
        "if(first_name = 'equal' AND last_name = 'equal', 0, b.full_name_count)"
    )
    same_name_count = f"greatest(a.full_name_count + {other_name_count} - 2, 0)"
    name_u_prob = f"{' * '.join(map(build_u_prob_expr, NAME_FIELDS))} + if({both_names_agree}, {same_name_count}, 0) / {record_count}"
    record_structs_df = records_df.selectExpr("client_id", "struct(*)")
    compared_df = stage(
        pairs_df.join(record_structs_df.toDF("node", "a"), "node")
        .join(record_structs_df.toDF("other", "b"), "other")
        .selectExpr(
            "*",
            *(
                build_level_expr(field, f"levenshtein(a.{field}, b.{field}) = 1")
                for field in NAME_FIELDS
            ),
            build_level_expr("email"),
        )
        .selectExpr(
            "node",
            "other",
            *NAME_FIELDS,
            "email",
            f"least({name_u_prob}, 1) * {build_u_prob_expr('email')} AS chance",
            "a.numbers + b.numbers IS NOT NULL AS have_numbers",
            "if(a.numbers <= b.numbers, node, other) AS fewer",
        )
    )
    # Start from the record with fewer phone numbers and look them up among the other record's.
    shared_phones_df = (
        compared_df.join(phones_df.selectExpr("client_id AS fewer", "digits"), "fewer")
        .withColumn("client_id", F.expr("if(fewer = node, other, node)"))
        .join(phones_df, ["client_id", "digits"])
        .groupBy("node", "other")
        .agg(F.expr("min(holders) AS holders"))
    )
    phone_level_expr = """CASE WHEN holders > 0 THEN 'equal' WHEN have_numbers THEN 'different'
                    ELSE 'missing' END AS phone"""
    surprisal_expr = (
        f"int(round(-log2(chance * coalesce(holders / {record_count}, 1)))) AS surprise"
    )
    joined_df = compared_df.join(shared_phones_df, ["node", "other"], "left")
    return joined_df.selectExpr(
        "node", "other", *NAME_FIELDS, "email", phone_level_expr, surprisal_expr
    )
