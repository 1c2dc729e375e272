"""Column expressions that test whether a string could be uniformly random in its encoding."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolodisc.llm.expressions import chi_squared_tail, let, normal_tail, total

# Regex and character classes for each encoding, smallest alphabet first. Single-case strings must
# contain a digit to match base32 or base36, so plain words are tested against all of base62.
ENCODINGS = {
    "hex": ("[0-9a-f]+", (digits, "abcdef")),
    "upper hex": ("[0-9A-F]+", (digits, "ABCDEF")),
    "base32": ("[A-Z]*+[2-7][A-Z2-7]*", (ascii_uppercase, "234567")),
    "base36": ("[a-z]*+[0-9][0-9a-z]*", (digits, ascii_lowercase)),
    "upper base36": ("[A-Z]*+[0-9][0-9A-Z]*", (digits, ascii_uppercase)),
    "base62": ("[0-9A-Za-z]+", (digits, ascii_uppercase, ascii_lowercase)),
    "base64": (".+", (ascii_uppercase, ascii_lowercase, digits, "+/")),
}
TESTS = ("symbols", "classes", "runs", "serial")


def randomness_tests(value: Column) -> Column:
    """Return a struct of the inferred ``encoding``, a p-value for each test, and ``p_value``.

    ``value`` must consist of two or more standard or URL-safe base64 characters. A small p-value
    is evidence that the string is not random:

    - ``symbols``, ``classes``: chi-squared uniformity tests on the counts of individual symbols and
      of character classes (digits, uppercase, etc.). The latter has more power on short strings.
    - ``runs``: tests that half of the adjacent symbol pairs cross the alphabet's midpoint.
    - ``serial``: tests that adjacent symbols are uncorrelated.
    - ``p_value``: the minimum of the four, with a Sidak correction for multiple testing.
    """

    def combine_p_values(results: Column) -> Column:
        min_p_value = F.least(*(results[test] for test in TESTS), F.lit(1.0))
        return results.withField("p_value", 1 - F.pow(1 - min_p_value, len(TESTS)))

    def run_tests(text: Column) -> Column:
        return let(
            _infer_encoding(text), lambda encoding: _run_test_battery(text, encoding)
        )

    return let(let(F.translate(value, "-_", "+/"), run_tests), combine_p_values)


def _infer_encoding(text: Column) -> Column:
    return F.coalesce(
        *(
            F.when(
                text.rlike(f"^{pattern}$"),
                F.struct(
                    F.lit(name).alias("name"),
                    F.lit("".join(classes)).alias("alphabet"),
                    F.lit(list(classes)).alias("classes"),
                ),
            )
            for name, (pattern, classes) in ENCODINGS.items()
        )
    )


def _run_test_battery(text: Column, encoding: Column) -> Column:
    alphabet = encoding["alphabet"]
    radix = F.length(alphabet)

    def compute_p_values(centred: Column) -> Column:
        n_pairs = F.size(centred) - 1
        previous = F.slice(centred, 1, n_pairs)
        current = F.slice(centred, 2, n_pairs)
        products = F.zip_with(previous, current, lambda x, y: x * y)
        crossings = F.size(F.filter(products, lambda product: product < 0))
        variance = (radix * radix - 1) / 12
        return F.struct(
            encoding["name"].alias("encoding"),
            _uniformity_test(text, F.split(alphabet, ""), radix).alias("symbols"),
            _uniformity_test(text, encoding["classes"], radix).alias("classes"),
            _two_sided_p_value((2 * crossings - n_pairs) / F.sqrt(n_pairs)).alias(
                "runs"
            ),
            _two_sided_p_value(total(products) / variance / F.sqrt(n_pairs)).alias(
                "serial"
            ),
        )

    midpoint = (radix + 1) / 2
    return let(
        F.transform(F.split(text, ""), lambda x: F.instr(alphabet, x) - midpoint),
        compute_p_values,
    )


def _uniformity_test(text: Column, bins: Column, radix: Column) -> Column:
    """Return the chi-squared p-value over ``bins``, each a string of symbols from the alphabet."""
    length = F.octet_length(text)

    def chi_squared_term(symbols: Column) -> Column:
        observed = length - F.octet_length(
            F.call_function("translate", text, symbols, F.lit(""))
        )
        expected = length / radix * F.length(symbols)
        return F.pow(observed - expected, 2) / expected

    return chi_squared_tail(
        total(F.transform(bins, chi_squared_term)), F.size(bins) - 1
    )


def _two_sided_p_value(z: Column) -> Column:
    return 2 * normal_tail(F.abs(z))
