"""Normalization and matching helpers for titles, names, emails and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def words(text: Column | str) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters and numbers, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def normalize_email(email: Column | str) -> Column:
    """Lowercase and trim an email address; return null if the result is empty."""
    return F.nullif(F.trim(F.lower(email)), F.lit(""))


def phone_digits(phone: Column | str) -> Column:
    """Extract a phone number's digits; return null if there are too few or all are identical."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.regexp_substr(digits, F.lit(rf"^(?!(.)\1*+$).{{{MIN_PHONE_DIGITS},}}"))


def places(text: Column | str) -> Column:
    """Return the 1-based code point positions of the text, plus one position past the end."""
    return F.sequence(F.lit(1), F.length(text) + 1)


def delete_char_at(text: Column | str, position: Column | str) -> Column:
    """Delete the code point at ``position``.

    Applied over all ``places``, this gives texts that differ by one typo a common variant.
    """
    return F.overlay(text, F.lit(""), position, 1)


def multiset_fingerprint(*cols: Column | str) -> Column:
    """Aggregate a group into a 128-bit digest that ignores row order but counts duplicates.

    The digest is two sums of hashes, so it supports partial aggregation and no group has to be
    collected in a single task.
    """
    sums = [
        F.sum(F.xxhash64(F.lit(seed), *cols).cast("decimal(28, 0)")) for seed in (1, 2)
    ]
    return F.struct(sums[0].alias("first_sum"), sums[1].alias("second_sum"))
