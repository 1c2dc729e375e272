"""Find and merge duplicate tracks, albums, artists and compilations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.functions.text import (
    normalize_text,
    multiset_fingerprint,
    places,
    delete_char_at,
)
from rolodisc.operators.joins import (
    pairs_within_groups,
    skew_join,
    repartition_for_fanout,
    with_group_size,
)
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage


def duplicate_tracks(tables: Tables, tolerance_seconds: int = 2) -> DataFrame:
    """Group tracks with the same lead artist and normalised title, and similar durations.

    Duration matching is transitive and needs no self-join: a new group starts wherever the gap
    between sorted distinct durations exceeds the tolerance (gaps and islands).
    """
    leads = (
        tables["artist_album"]
        .groupBy("album_id")
        .agg(F.min("artist_id").alias("artist_id"))
    )
    eligible = tables["tracks"].filter(
        "duration_seconds IS NOT NULL AND trim(title) != ''"
    )
    tracks = skew_join(
        eligible.withColumn("title", normalize_text("title")), leads, "album_id"
    )
    match_keys = ["artist_id", "title", "duration_seconds"]
    duration_window = "OVER (PARTITION BY artist_id, title ORDER BY duration_seconds)"
    group_window = "OVER (PARTITION BY artist_id, title, jumps)"
    gap_expr = f"CAST(duration_seconds AS BIGINT) - lag(duration_seconds) {duration_window} AS step"
    groups = (
        tracks.groupBy(match_keys)
        .agg(F.expr("min(track_id) AS first_id"), F.expr("count(*) AS copies"))
        .selectExpr("*", gap_expr)
        .selectExpr(
            "*", f"count_if(step > {int(tolerance_seconds)}) {duration_window} AS jumps"
        )
        .selectExpr(
            *match_keys,
            f"min(first_id) {group_window} AS keep_track_id",
            f"sum(copies) {group_window} AS group_size",
        )
        .filter("group_size > 1")
    )
    return skew_join(tracks, groups, match_keys).select(
        "track_id", "keep_track_id", "group_size"
    )


def album_reissues(tables: Tables) -> DataFrame:
    """Find albums with an earlier album's normalised track titles and durations, in any order."""
    albums = (
        tables["tracks"]
        .groupBy("album_id")
        .agg(
            multiset_fingerprint(normalize_text("title"), "duration_seconds").alias(
                "track_list"
            ),
            F.expr("count(*) AS track_count"),
        )
        .filter("track_count > 1")
        .join(tables["albums"].select("album_id", "release_year"), "album_id")
    )
    originals = albums.groupBy("track_list", "track_count").agg(
        F.expr("min(struct(release_year, album_id)) AS original"),
        F.expr("count(*) AS issues"),
    )
    return (
        skew_join(albums, originals.filter("issues > 1"), ["track_list", "track_count"])
        .filter("album_id != original.album_id")
        .selectExpr("album_id", "original.album_id AS original_album_id", "track_count")
    )


def merge_duplicate_artists(tables: Tables) -> Changes:
    """Merge artists with the same normalised name into the lowest id and remap foreign keys.

    Each removed ``artist_id`` is appended to ``artist_merges`` with its ``survivor_id``.
    """
    artists = (
        tables["artists"]
        .filter("trim(name) != ''")
        .withColumn("name", normalize_text("name"))
    )
    survivors = (
        artists.groupBy("name")
        .agg(F.expr("min(artist_id) AS survivor_id"), F.expr("count(*) AS spellings"))
        .filter("spellings > 1")
    )
    merges = skew_join(artists, survivors, "name").filter("artist_id != survivor_id")
    merges = stage(merges.select("artist_id", "survivor_id"))
    changes = Changes(remove={"artists": merges.select("artist_id")})
    changes.append["artist_merges"] = merges
    for table_name in ("artist_genre", "artist_album"):
        remapped = tables[table_name].join(merges, "artist_id", "left")
        remapped = remapped.withColumn(
            "artist_id", F.coalesce("survivor_id", "artist_id")
        )
        changes.replace[table_name] = remapped.drop("survivor_id").distinct()
    return changes


def similar_artist_names(tables: Tables, min_length: int = 5) -> DataFrame:
    """Find pairs of normalised artist names at a Levenshtein distance of one code point.

    Both joins use the hash of a name with one code point deleted, so their matches are the desired
    pairs. The number of names that differ at just one position is bounded by the alphabet size.
    """
    normalized = tables["artists"].select(normalize_text("name").alias("name"))
    names = stage(
        normalized.filter(F.length("name") >= min_length).groupBy("name").count()
    )
    variants = (
        repartition_for_fanout(names)
        .withColumn("place", F.explode(places("name")))
        .filter("place <= length(name)")
        .withColumn("rest", F.xxhash64(delete_char_at("name", "place")))
    )
    others = variants.toDF("other", "other_count", "place", "rest")
    columns = ["name", "count", "other", "other_count"]
    substitutions = (
        variants.join(others, ["rest", "place"]).filter("name < other").select(columns)
    )
    insertions = (
        others.join(names, F.expr("rest = xxhash64(name)")).select(columns).distinct()
    )
    pairs = substitutions.union(insertions).filter("levenshtein(name, other) = 1")
    return pairs.selectExpr(
        "least(name, other) AS name_a",
        "greatest(name, other) AS name_b",
        "if(name < other, count, other_count) AS artists_a",
        "if(name < other, other_count, count) AS artists_b",
    )


def similar_compilations(
    tables: Tables, threshold: float = 0.7, min_tracks: int = 5
) -> DataFrame:
    """Find compilation pairs whose track sets have a Jaccard similarity of at least ``threshold``.

    The result is exact. Identical sets are deduplicated to one representative, and representatives
    are compared only if they share one of their rarest tracks (prefix filtering; Chaudhuri, Ganti
    and Kaushik, ICDE 2006).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold_sql = f"{Decimal(str(threshold)):f}"
    links = stage(tables["compilation_track"].distinct())
    members = stage(_equal_sets(links, min_tracks))
    canonical = members.filter("compilation_id = set_id")
    tracks = links.join(canonical, "compilation_id").select(
        "set_id", "size", "track_id"
    )
    tracks = stage(
        with_group_size(tracks, "track_id", "frequency").filter("frequency > 1")
    )

    overlaps = _overlaps(tracks, _candidate_sets(tracks, threshold_sql))
    similar_pairs = (
        overlaps.filter(f"shared >= {threshold_sql} * (size + other_size - shared)")
        .join(members.select("set_id", "compilation_id"), "set_id")
        .join(
            members.selectExpr("set_id AS other_set", "compilation_id AS other"),
            "other_set",
        )
        .selectExpr(
            "least(compilation_id, other) AS compilation_id",
            "greatest(compilation_id, other) AS other_compilation_id",
            "shared AS shared_tracks",
            "shared / (size + other_size - shared) AS similarity",
        )
    )
    equal_pairs = pairs_within_groups(members, "set_id", "compilation_id").join(
        canonical, "set_id"
    )
    return similar_pairs.union(equal_pairs.selectExpr("low", "high", "size", "1D"))


def _equal_sets(links: DataFrame, min_tracks: int) -> DataFrame:
    """Return each compilation's ``size`` and ``set_id``, the lowest id with the same track set."""
    sets = links.groupBy("compilation_id").agg(
        multiset_fingerprint("track_id").alias("tracks"), F.expr("count(*) AS size")
    )
    sets = sets.filter(F.col("size") >= min_tracks)
    canonical_ids = sets.groupBy("tracks", "size").agg(
        F.expr("min(compilation_id) AS set_id")
    )
    return skew_join(sets, canonical_ids, ["tracks", "size"]).drop("tracks")


def _candidate_sets(tracks: DataFrame, threshold_sql: str) -> DataFrame:
    """Find candidate set pairs using prefix and size filtering.

    In each of two similar sets, the fraction of tracks at least as frequent as their rarest shared
    track must reach the threshold. A track on most compilations sorts last and generates no pairs.
    """
    suffix_size = (
        "sum(count) OVER (PARTITION BY set_id ORDER BY frequency DESC) AS from_here"
    )
    frequency_limits = (
        tracks.groupBy("set_id", "size", "frequency")
        .count()
        .selectExpr("*", suffix_size)
        .filter(f"from_here >= {threshold_sql} * size")
        .groupBy("set_id")
        .agg(F.expr("max(frequency) AS max_frequency"))
    )
    prefix_tracks = (
        skew_join(tracks, frequency_limits, "set_id")
        .filter("frequency <= max_frequency")
        .selectExpr("track_id", "struct(size, set_id) AS holder")
    )
    return (
        pairs_within_groups(prefix_tracks, "track_id", "holder")
        .filter(f"low.size >= {threshold_sql} * high.size")
        .selectExpr("low.*", "high.set_id AS other_set", "high.size AS other_size")
        .distinct()
    )


def _overlaps(tracks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` tracks by looking up the smaller set's tracks in the larger."""
    return (
        candidates.join(tracks.select("set_id", "track_id"), "set_id")
        .join(
            tracks.selectExpr("set_id AS other_set", "track_id"),
            ["other_set", "track_id"],
        )
        .groupBy(candidates.columns)
        .agg(F.expr("count(*) AS shared"))
    )
