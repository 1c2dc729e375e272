"""Test secret detection and span offsets. All keys and passwords here are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import erfc, sqrt
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from rolodisc.llm import jobs
from rolodisc.llm.randomness import randomness_tests
from rolodisc.llm.secret_scan import ASSIGNMENT, clearance_thresholds, scan_secrets
from tests.llm.corpus import generate_text, write_corpus
from tests.support import get_physical_plan, collect_rows

HEX = digits + "abcdef"
ALPHABETS = {
    "hex": HEX,
    "base32": ascii_uppercase + "234567",
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "-_",
}
NON_SECRETS = [
    "donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALISATIONS",
    "AbstractSingletonProxyFactoryBean",
    "a-rather-long-slug-of-a-blog-post-from-2024",
    "/usr/local/share/applications/settings",
    "0123456789abcdef0123456789abcdef",
    "0f" * 20,
    "-" * 40,
]


def shaped_spans(text):
    matches = [
        *(
            (x, 0, "assign")
            for x in re.finditer(ASSIGNMENT, text, re.ASCII)
            if len(x[2]) >= 6
        ),
        *(
            (x, 1, "access")
            for x in re.finditer("AKIA[A-Z0-9]+", text)
            if len(x[0]) >= 20
        ),
        *((x, 2, "hex") for x in re.finditer("[0-9a-f]+", text) if len(x[0]) >= 24),
    ]
    matches.sort(key=lambda item: (item[0].start(), item[1]))
    return [f"{kind}:{match.start()}:{match.end()}" for match, _, kind in matches]


def test_known_secret_patterns_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token=",
        "API_KEY : '",
        'Passwd":"',
        "ſecret=",
        "AKIA",
        "EXAMPLE0",
        "0a1b2c3d",
        "abc",
    ]
    fragments += ["0a1b2c3d" * 2, "😀", " ", "\n", "="]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token=token : abcdefg",
        "a" * 23,
        "a" * 24,
        f"é token={'f' * 30} " * 3000,
    ]
    data_dir = write_corpus(
        tmp_path, [(n, text, None, None) for n, text in enumerate(texts)]
    )
    result_df = jobs.document_secrets(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    for row in result_df.collect():
        expected = shaped_spans(texts[row.doc_id])
        kind_counts = Counter(span.split(":")[0] for span in expected)
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )


def test_randomness_tests_match_reference_statistics(spark):
    value = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"
    result = spark.range(1).select(randomness_tests(F.lit(value))).first()[0]
    lag_products = [(int(a, 16) - 7.5) * (int(b, 16) - 7.5) for a, b in pairwise(value)]
    z_scores = {
        "runs": (2 * sum(product < 0 for product in lag_products) - 39) / sqrt(39),
        "serial": sum(lag_products) / (255 / 12) / sqrt(39),
        "classes": (sum(map(str.isdigit, value)) - 25) / sqrt(40 * 10 / 16 * 6 / 16),
    }
    for test_name, z in z_scores.items():
        assert result[test_name] == pytest.approx(erfc(abs(z) / sqrt(2)), rel=0.03)
    assert sum(
        (value.count(symbol) - 2.5) ** 2 / 2.5 for symbol in HEX
    ) == pytest.approx(15.2)
    # Tabulated chi-squared upper-tail probability at 15.2, with 15 degrees of freedom.
    assert result.symbols == pytest.approx(0.437, abs=0.003)


def test_p_values_of_random_strings_are_calibrated(spark):
    rng = random.Random(1)
    keys = [
        (name, "".join(rng.choices(alphabet, k=200)))
        for name, alphabet in list(ALPHABETS.items()) * 200
    ]
    keys_df = spark.createDataFrame(keys, "name string, value string")
    rows = keys_df.select(
        "name", randomness_tests(F.col("value")).alias("test")
    ).collect()
    assert sum(row.name == row.test.encoding for row in rows) > 0.99 * len(rows)
    assert 0.06 < sum(row.test.p_value < 0.1 for row in rows) / len(rows) < 0.14


def test_thresholds_match_benjamini_hochberg(spark):
    rng = random.Random(2)
    rows = [(n % 3, int(rng.expovariate(0.008))) for n in range(600)] + [(5, 10)]
    evidence_df = spark.createDataFrame(rows, "length_class long, evidence long")
    expected = {}
    for length_class in range(3):
        ranked = sorted(
            (x for row_class, x in rows if row_class == length_class), reverse=True
        )
        fdr = 0.05 / 2**length_class
        significant = (
            x
            for rank, x in enumerate(ranked, 1)
            if 10 ** (-x / 100) <= fdr * rank / 200
        )
        expected[length_class] = min(significant)
    assert dict(collect_rows(clearance_thresholds(evidence_df, 0.05))) == expected


def test_reports_random_keys_and_ignores_non_secrets(documents):
    rng = random.Random(3)
    alphabets = list(ALPHABETS.values()) * 50
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 64))) for alphabet in alphabets
    ]
    values = [*keys, *NON_SECRETS * 10]
    texts = [
        f"{generate_text(n, 5)} 😀 {value} and so on" for n, value in enumerate(values)
    ]
    reported = [
        texts[row.doc_id][span.start : span.end]
        for row in scan_secrets(documents(texts)).collect()
        for span in row.spans
        if span.kind == "random"
    ]
    assert set(reported) <= set(keys)
    assert len(reported) >= 0.97 * len(keys)
