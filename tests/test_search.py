"""Test that single search, batch search and a regex reference interpret terms consistently.

All names, addresses and phone numbers are synthetic test data.
"""

import re
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rolodisc.operators.directory.search import find_clients, find_clients_batch
from rolodisc.plans import directory_lookups
from tests.support import assert_matches_sql, assert_rows, make_request, collect_rows

TEXT_STRATEGY = st.text("aAbEQя%_\\.$(\n🎵", max_size=14)


def fits(value, term):
    tokens = re.findall(r"\\.|.", f"%{term.lower()}%", re.DOTALL)
    pattern = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return re.fullmatch(pattern, value.lower(), re.DOTALL) is not None


def assert_batch_finds_what_fits(make_tables, values, terms):
    tables = make_tables(
        directory_clients=[
            (client_id, "Ann", value, None) for client_id, value in enumerate(values)
        ],
        directory_requests=[
            make_request(n, "find_client", last_name=t) for n, t in enumerate(terms)
        ],
    )
    matches_df = find_clients_batch(tables, tables["directory_requests"])
    expected = [
        (request_id, client_id)
        for (request_id, term), (client_id, value) in product(
            enumerate(terms), enumerate(values)
        )
        if term and fits(value, term)
    ]
    assert_rows(matches_df.select("request_id", "client_id"), expected)


def test_batch_search_matches_reference_for_all_short_strings(make_tables):
    texts = [
        "".join(chars) for size in range(4) for chars in product("aB%_\\", repeat=size)
    ]
    assert_batch_finds_what_fits(make_tables, texts, texts)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(TEXT_STRATEGY, min_size=60, max_size=60, unique=True))
def test_batch_search_matches_reference_for_random_substrings(make_tables, values):
    assert_batch_finds_what_fits(
        make_tables, values, [*values, *(text[2:7] for text in values)]
    )


def test_batch_search_matches_sql_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("rolodisc.operators.joins.MAX_BROADCAST_KEYS", 0)
    matches_df = directory_lookups.find_clients_batch(spark, awkward_dir)
    assert_matches_sql(matches_df, awkward_dir, "find_clients_batch")


def test_single_search_requires_all_terms_and_matches_any_phone(make_tables):
    tables = make_tables(
        directory_clients=[(1, "Ann", "abc", "a@x.test"), (2, "Ann", "a_c", None)],
        phones=[(1, 1, "555 01"), (2, 1, "555 02"), (3, 2, "777")],
    )

    def find_ids(**terms):
        return sorted(row[0] for row in collect_rows(find_clients(tables, **terms)))

    assert find_ids() == find_ids(first_name="", phone=None) == []
    assert find_ids(last_name="A_C", email="") == [1, 2]
    assert find_ids(last_name="a\\_c") == [2]
    assert (
        find_ids(last_name="a\\bc")
        == find_ids(email="%")
        == find_ids(phone="555")
        == [1]
    )
    assert find_ids(first_name="ann", phone="01%02") == find_ids(last_name="c\\") == []


def test_many_wildcards_do_not_cause_catastrophic_backtracking(make_tables):
    tables = make_tables(directory_clients=[(1, "Ann", "Lee", "a" * 255)])
    assert find_clients(tables, email="a%" * 40 + "b").isEmpty()
    assert find_clients(tables, email="a%" * 255).count() == 1
