"""Find clients by case-insensitive substring search on their names, email and phone numbers.

A client must match every given term; the phone term may match any of its numbers. Null and empty
terms are ignored, and a search without terms returns no rows. See ``rolodisc.functions.patterns``
for the wildcard syntax.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodisc.functions.patterns import contains_term, literal_runs, prepare_term
from rolodisc.operators.directory.requests import CLIENT_VALUE_COLUMNS
from rolodisc.operators.joins import prefilter, skew_join, repartition_for_fanout
from rolodisc.schema import CLIENTS, Tables
from rolodisc.sources.scratch import stage, stage_and_count

FIELDS = (*CLIENT_VALUE_COLUMNS, "phone")
TERM_COLUMNS = [f"{field}_term" for field in FIELDS]
# Sizes of the n-grams used as join keys between searches and values. Each size in use costs one
# pass over a field's characters; longer n-grams produce fewer false positives.
NGRAM_SIZES = (0, 1, 2, 3, 5, 9)


def find_clients(
    tables: Tables,
    first_name: str | None = None,
    last_name: str | None = None,
    email: str | None = None,
    phone: str | None = None,
) -> DataFrame:
    """Run a single search. The phones table is read only if a phone term is given."""

    def matches(column: str, term: str) -> Column:
        return contains_term(F.lower(column), prepare_term(F.lower(F.lit(term))))

    matched_clients = tables[CLIENTS.name].filter(
        F.lit(any([first_name, last_name, email, phone]))
    )
    for column, term in zip(CLIENT_VALUE_COLUMNS, [first_name, last_name, email]):
        if term:
            matched_clients = matched_clients.filter(matches(column, term))
    if phone:
        phone_matches = (
            tables["phones"].filter(matches("phone_number", phone)).select("client_id")
        )
        matched_clients = matched_clients.join(
            phone_matches.distinct(), "client_id", "left_semi"
        )
    return matched_clients.select(CLIENTS.columns)


def find_clients_batch(tables: Tables, searches: DataFrame) -> DataFrame:
    """Run a batch of searches, returning one row per ``request_id`` and matching client.

    Substring search has no natural join key, so n-grams are used as one: a match must contain
    every n-gram of the search's literal text. Each search is joined to the values that contain its
    rarest n-gram, and only these candidates are fully evaluated. Duplicate searches run once.
    """
    term_exprs = [f"lower(coalesce({field}, '')) AS {field}_term" for field in FIELDS]
    requests = searches.selectExpr("request_id", *term_exprs).filter(
        f"concat({', '.join(TERM_COLUMNS)}) != ''"
    )
    distinct_searches = requests.groupBy(TERM_COLUMNS).agg(
        F.expr("min(request_id) AS search_id")
    )
    patterns = {
        f"{field}_test": prepare_term(F.col(f"{field}_term")) for field in FIELDS
    }
    results = _answers(tables, stage(distinct_searches.withColumns(patterns)))
    return skew_join(requests.distinct(), results, TERM_COLUMNS).select(
        "request_id", *CLIENTS.columns
    )


def _answers(tables: Tables, searches: DataFrame) -> DataFrame:
    """Return one row per distinct search and matching client, including the search terms.

    The values' n-grams far outnumber the input rows, so they are never materialized: one pass
    counts their frequencies, and a second keeps only those selected as a search's join key.
    """
    ngrams, ngram_count = stage_and_count(_search_grams(searches))
    ngram_specs = stage(ngrams.select("field", "width", "min_length").distinct())
    client_values, phone_values = _field_values(tables)
    values = client_values.union(phone_values)
    value_counts = values.groupBy("field", "value").agg(F.expr("count(*) AS holders"))
    weighted_postings = _postings(
        repartition_for_fanout(value_counts), ngram_specs, ngrams, ngram_count
    )
    frequencies = weighted_postings.groupBy("gram").agg(F.expr("sum(holders) AS count"))
    rarest_ngrams, rarest_count = stage_and_count(_rarest_grams(ngrams, frequencies))

    postings = _postings(values, ngram_specs, rarest_ngrams, rarest_count)
    pattern_cases = " ".join(f"WHEN '{field}' THEN {field}_test" for field in FIELDS)
    candidates = (
        skew_join(
            postings, rarest_ngrams.join(searches, "search_id"), ["gram", "field"]
        )
        .filter(
            contains_term(F.col("value"), F.expr(f"CASE field {pattern_cases} END"))
        )
        .select("search_id", "client_id", "phone_gram")
        .distinct()
        .join(searches, "search_id")
        .transform(skew_join, tables[CLIENTS.name], "client_id")
    )
    for field in CLIENT_VALUE_COLUMNS:
        pattern = F.col(f"{field}_test")
        candidates = candidates.filter(
            (pattern["text"] == "") | contains_term(F.lower(field), pattern)
        )
    candidates = stage(
        candidates.select(*TERM_COLUMNS, *CLIENTS.columns, "phone_gram", "phone_test")
    )

    unverified_ids = (
        candidates.filter("phone_gram IS NOT NULL").select("client_id").distinct()
    )
    candidate_phones = skew_join(phone_values, unverified_ids, "client_id", "left_semi")
    phone_ngrams = rarest_ngrams.selectExpr("phone_gram AS gram")
    return _filter_by_phone_term(
        candidates, _postings(candidate_phones, ngram_specs, phone_ngrams, rarest_count)
    )


def _search_grams(searches: DataFrame) -> DataFrame:
    """Extract n-grams of the largest size that fits from each literal segment of each term.

    A wildcard-only term gets an empty n-gram keyed by its minimum length, so it also joins only
    to values that are long enough to match.
    """
    stack_args = ", ".join(f"'{field}', {field}_test" for field in FIELDS)
    width_cases = " ".join(
        f"WHEN length(run) >= {width} THEN {width}" for width in NGRAM_SIZES[::-1]
    )
    return (
        searches.selectExpr(
            "search_id", f"stack({len(FIELDS)}, {stack_args}) AS (field, test)"
        )
        .filter("test.text != ''")
        .withColumn("run", F.explode_outer(literal_runs(F.col("test.text"))))
        .fillna("", ["run"])
        .withColumn("width", F.expr(f"CASE {width_cases} END"))
        .withColumn("min_length", F.coalesce("test.min_length", "width"))
        .transform(_with_grams, "run")
        .select("search_id", "field", "width", "min_length", "gram")
    )


def _rarest_grams(ngrams: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each search's rarest n-gram and, unless it is a phone n-gram, its rarest ``phone_gram``."""
    return (
        skew_join(ngrams, frequencies, "gram", "left")
        .fillna(0, ["count"])
        .groupBy("search_id")
        .agg(
            F.expr("min(struct(count, gram, field)) AS rarest"),
            F.expr(
                "min(struct(count, gram)) FILTER (WHERE field = 'phone') AS of_phone"
            ),
        )
        .withColumn(
            "phone_gram", F.expr("if(rarest.field = 'phone', NULL, of_phone.gram)")
        )
        .select("search_id", "rarest.gram", "rarest.field", "phone_gram")
    )


def _field_values(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Unpivot clients and phones into rows of ``client_id``, ``field`` and lowercased ``value``."""
    stack_args = ", ".join(
        f"'{field}', lower({field})" for field in CLIENT_VALUE_COLUMNS
    )
    unpivot_expr = f"stack({len(CLIENT_VALUE_COLUMNS)}, {stack_args}) AS (field, value)"
    # Avoid a literal here: Spark would plan a join on a constant key as a nested loop join.
    phone_field_expr = "nvl2(phone_number, 'phone', NULL) AS field"
    return (
        tables[CLIENTS.name]
        .selectExpr("client_id", unpivot_expr)
        .filter("value IS NOT NULL"),
        tables["phones"].selectExpr(
            "client_id", phone_field_expr, "lower(phone_number) AS value"
        ),
    )


def _postings(
    values: DataFrame,
    ngram_specs: DataFrame,
    search_ngrams: DataFrame,
    ngram_count: int,
) -> DataFrame:
    """Explode values into n-gram postings, prefiltered by ``search_ngrams`` (may keep false positives)."""
    eligible_values = skew_join(values, ngram_specs, "field").filter(
        "length(value) >= min_length"
    )
    postings = _with_grams(eligible_values, "value").select("gram", *values.columns)
    return prefilter(postings, search_ngrams, ["gram"], ngram_count)


def _with_grams(rows: DataFrame, text: str) -> DataFrame:
    """Explode ``text`` into n-grams of size ``width``, hashed with field and minimum length into ``gram``."""
    start_expr = (
        f"explode(sequence(1, if(width = 0, 1, length({text}) - width + 1))) AS start"
    )
    ngram_expr = f"xxhash64(field, min_length, substring({text}, start, width)) AS gram"
    return rows.selectExpr("*", start_expr).selectExpr("*", ngram_expr)


def _filter_by_phone_term(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Apply the phone term to candidates that were matched on another field.

    Including the n-gram in the join key limits fan-out for clients with many phone numbers.
    """
    unverified = candidates.filter("phone_gram IS NOT NULL").selectExpr(
        "*", "phone_gram AS gram"
    )
    verified = (
        skew_join(postings, unverified, ["gram", "client_id"])
        .filter(contains_term(F.col("value"), F.col("phone_test")))
        .select(candidates.columns)
        .distinct()
    )
    return candidates.filter("phone_gram IS NULL").union(verified)
