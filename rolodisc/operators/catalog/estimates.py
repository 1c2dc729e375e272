"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.functions import text
from rolodisc.operators.catalog.links import album_genres
from rolodisc.operators.joins import skew_join
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage

# The error of a frequent-items sketch is at most this factor * input size / capacity.
FREQUENT_ITEMS_ERROR = 3.5
# The largest capacity that Spark allows. Valid titles never need it at the default error.
MAX_SKETCH_ITEMS = 1_000_000


def genre_reach(tables: Tables, precision: int = 14) -> DataFrame:
    """Estimate each genre's distinct track count on compilations, per year and over all years.

    The yearly HyperLogLog sketches have ``2 ** precision`` registers, for a standard error of 0.8%
    by default. Their union gives the total without a second pass.
    """
    years = tables["compilations"].select("compilation_id", "release_year")
    compilation_tracks = (
        tables["compilation_track"]
        .join(years, "compilation_id")
        .join(tables["tracks"].select("track_id", "album_id"), "track_id")
    )
    return (
        skew_join(compilation_tracks, album_genres(tables), "album_id")
        .groupBy("genre_id", "release_year")
        .agg(F.hll_sketch_agg("track_id", precision).alias("sketch"))
        .groupingSets(
            [["genre_id", "release_year"], ["genre_id"]], "genre_id", "release_year"
        )
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS track_estimate"))
        .selectExpr("if(release_year IS NULL, 'all', 'year') AS grain", "*")
    )


def duration_quantiles(tables: Tables, sketch_size: int = 2000) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentile of each genre's non-null durations.

    Each estimate is an observed duration. At the default KLL sketch size, the normalised rank error
    is within 0.15% with 99% confidence.
    """
    tracks = tables["tracks"].filter("duration_seconds IS NOT NULL")
    sketch = f"kll_sketch_agg_bigint(duration_seconds, {int(sketch_size)})"
    quantiles = (
        f"kll_sketch_get_quantile_bigint({sketch}, array(0.1D, 0.5D, 0.9D, 0.99D))"
    )
    return (
        skew_join(tracks, album_genres(tables), "album_id")
        .groupBy("genre_id")
        .agg(
            F.expr("count(*) AS track_count"),
            F.expr(f"CAST({quantiles} AS ARRAY<INT>) AS q"),
        )
        .selectExpr(
            "genre_id",
            "track_count",
            "q[0] AS p10",
            "q[1] AS p50",
            "q[2] AS p90",
            "q[3] AS p99",
        )
    )


def frequent_title_words(
    tables: Tables, support: float = 0.01, error: float = 0.005
) -> DataFrame:
    """Estimate which words occur in at least a ``support`` fraction of track titles per year.

    A frequent-items sketch never underestimates, so there are no false negatives. It is sized from
    the title lengths to overestimate by less than ``error`` times the release year's track count.
    """
    tracks = tables["tracks"]
    years = tables["albums"].select("album_id", "release_year")
    totals = stage(
        tracks.groupBy("album_id")
        .agg(
            F.expr("count(*) AS tracks"),
            F.expr("sum(octet_length(title) + 1) / 2 AS max_words"),
        )
        .join(years, "album_id")
        .groupBy("release_year")
        .agg(F.expr("sum(tracks) AS tracks"), F.expr("sum(max_words) AS max_words"))
    )
    capacity_expr = (
        f"least(max_words, {FREQUENT_ITEMS_ERROR / error} * max_words / tracks)"
    )
    capacity = ceil(totals.selectExpr(f"max({capacity_expr})").first()[0] or 1)
    if capacity > MAX_SKETCH_ITEMS:
        raise ValueError(
            f"an error of {error} needs a larger sketch than Spark allows: {capacity}"
        )
    words = F.explode_outer(F.array_distinct(text.words("title"))).alias("word")
    return (
        tracks.join(years, "album_id")
        .select("release_year", words)
        .filter("word IS NOT NULL")
        .groupBy("release_year")
        .agg(F.expr(f"approx_top_k(word, {capacity}, {capacity}) AS frequent"))
        .join(totals, "release_year")
        .selectExpr(
            "release_year", "tracks", "inline(frequent) AS (word, track_estimate)"
        )
        .filter(f"track_estimate >= {float(support)} * tracks")
        .drop("tracks")
    )
