"""An inverted index of the words in track titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.functions import text
from rolodisc.schema import Tables


def build_word_index(tables: Tables) -> DataFrame:
    """Build an index with one row per word and track, sorted for data skipping on file statistics.

    The sort key includes the track id to spread very common words across many files.
    """
    titles = tables["tracks"].select(
        "track_id", "album_id", text.words("title").alias("words")
    )
    # explode_outer stops Spark from tokenizing each title again just to check for an empty array.
    postings = titles.selectExpr("*", "explode_outer(array_distinct(words)) AS word")
    occurrences_expr = "size(words) - size(array_remove(words, word)) AS occurrences"
    return (
        postings.filter("word IS NOT NULL")
        .selectExpr("word", "track_id", "album_id", occurrences_expr)
        .orderBy("word", "track_id")
    )


def word_statistics(index: DataFrame) -> DataFrame:
    """Count the tracks, distinct albums and total occurrences for each indexed word."""
    return index.groupBy("word").agg(
        F.expr("count(*) AS track_count"),
        F.expr("count(DISTINCT album_id) AS album_count"),
        F.expr("sum(occurrences) AS occurrences"),
    )


def look_up_words(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return ids of tracks whose title contains any of ``words`` as a whole word, ignoring case."""
    matches = F.col("word").isin([F.lower(F.lit(word)) for word in words])
    return index.filter(matches).select("track_id").distinct()
