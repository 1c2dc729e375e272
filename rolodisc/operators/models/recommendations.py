"""Recommend tracks for compilations using overlapping MinHash clusters.

Compilations are clustered several times, each time by the minimum hash of their tracks, so the
probability that two share a cluster approximates the similarity of their track sets. Every
compilation-track link adds a weighted vote for its track in each of the compilation's clusters.
A cluster's top tracks become candidates for its members, and a candidate's score is summed over
the clusters that produced it (Das, Datar, Garg and Rajaram, WWW 2007). The cost is linear in the
number of links, even with very popular tracks or very large compilations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.joins import (
    repartition_by_row_count,
    skew_join,
    repartition_for_fanout,
    union_all,
    with_group_size,
)
from rolodisc.operators.ordering import assign_keys, top_per_group
from rolodisc.sources.scratch import stage, stage_and_count

LINK_COLUMNS = ["compilation_id", "track_id"]
CLUSTER_COLUMNS = ["founder", "clustering"]
# A compilation or cluster with more links than this is split across several tasks.
LINKS_PER_GROUP = 20_000
_RANKS_PER_ROW = 10_000


def recommend_tracks(
    links: DataFrame, count: int = 10, clusterings: int = 16
) -> DataFrame:
    """Return the top ``count`` tracks not already in each compilation, ranked by ``place``.

    Falls back to the most popular tracks when the clusters produce too few candidates.
    """
    sized_links = with_group_size(links.distinct(), "track_id", "holders")
    sized_links, link_count = stage_and_count(
        with_group_size(sized_links, "compilation_id", "size")
    )
    scores = _scores(sized_links, link_count, count, clusterings)
    top_tracks = stage(
        top_per_group(scores, "compilation_id", "score DESC, track_id", count)
    )

    complete = top_tracks.filter(F.col("place") == count)
    incomplete_links = skew_join(links, complete, "compilation_id", "left_anti")
    fallback_tracks = popular_tracks(links, incomplete_links, count)
    ranked = (
        top_tracks.selectExpr(*LINK_COLUMNS, "place AS rank")
        .union(fallback_tracks.selectExpr(*LINK_COLUMNS, f"place + {count}"))
        .groupBy(LINK_COLUMNS)
        .agg(F.expr("min(rank) AS rank"))
    )
    recommendations = top_per_group(ranked, "compilation_id", "rank", count)
    return recommendations.select("compilation_id", "place", "track_id")


def popular_tracks(links: DataFrame, target_links: DataFrame, count: int) -> DataFrame:
    """Return the most popular tracks not already in each compilation of ``target_links``.

    Popularity is counted over ``links``. A compilation with n tracks only needs to be joined to
    the top ``count`` + n of the ranking.
    """
    popularity = links.groupBy("track_id").agg(F.expr("-count(*) AS rarity"))
    ranking, _ = assign_keys(popularity, "rank", ["rarity", "track_id"])
    sizes = target_links.groupBy("compilation_id").count()
    candidate_ranks = _with_ranks(sizes, "1L", f"count + {count}")
    candidates = candidate_ranks.join(ranking, "rank").join(
        target_links, LINK_COLUMNS, "left_anti"
    )
    return top_per_group(candidates, "compilation_id", "rank", count).select(
        *LINK_COLUMNS, "place"
    )


def evaluate_recommendations(
    recommended: DataFrame, held_out: DataFrame, training: DataFrame, count: int = 10
) -> DataFrame:
    """Return one row counting the held-out links, model hits and popularity baseline hits."""
    model = recommended.selectExpr(*LINK_COLUMNS, "true AS by_model")
    baseline = popular_tracks(training, training, count).selectExpr(
        *LINK_COLUMNS, "true AS by_baseline"
    )
    return (
        held_out.join(model, LINK_COLUMNS, "left")
        .join(baseline, LINK_COLUMNS, "left")
        .selectExpr(
            "count(*) AS held_out_links",
            "count(by_model) AS model_hits",
            "count(by_baseline) AS baseline_hits",
        )
    )


def _scores(
    links: DataFrame, link_count: int, count: int, clusterings: int
) -> DataFrame:
    """Score the candidates from each compilation's clusters, excluding tracks it already has.

    As in ``popular_tracks``, a member with n tracks gets a cluster's top ``count`` + n.
    Votes and candidates far outnumber the links, so partitions are sized by their count.
    """
    members = stage(_assign_clusters(links, clusterings))
    is_large = f"volume > {LINKS_PER_GROUP}"
    small_cluster_rows, large_cluster_rows = members.selectExpr(
        f"nvl(sum(tracks + {count}) FILTER (WHERE NOT {is_large}), 0)",
        f"nvl(sum(tracks + {count}) FILTER (WHERE {is_large}), 0)",
    ).first()
    # Add existing tracks with null votes, so they can be excluded without joining all candidates.
    candidate_dfs = [
        links.selectExpr(*LINK_COLUMNS, "size AS tracks"),
        _nominate_in_small_clusters(
            links, members.filter(f"NOT {is_large}"), count, small_cluster_rows
        ),
    ]
    if large_cluster_rows:
        candidate_dfs.append(
            _nominate_in_large_clusters(
                links, members.filter(is_large), count, large_cluster_rows
            )
        )
    bucketed = union_all(candidate_dfs).selectExpr(
        *LINK_COLUMNS, "deficit", _track_bucket_expr("tracks")
    )
    return (
        repartition_by_row_count(
            bucketed,
            link_count + small_cluster_rows + large_cluster_rows,
            "compilation_id",
            "part",
        )
        .groupBy(*LINK_COLUMNS, "part")
        .agg(F.expr("-sum(deficit) AS score"), F.expr("any(deficit IS NULL) AS is_own"))
        .filter("NOT is_own")
        .drop("is_own", "part")
    )


def _nominate_in_small_clusters(
    links: DataFrame, members: DataFrame, count: int, candidate_count: int
) -> DataFrame:
    """Collect each cluster's ranking into one array and emit its top tracks for each member."""
    vote_totals = _aggregate_votes(
        repartition_by_row_count(
            _votes(links, members, candidate_count), candidate_count, *CLUSTER_COLUMNS
        )
    )
    ranking = F.expr("sort_array(collect_list(struct(deficit, track_id))) AS chart")
    return (
        repartition_by_row_count(members, candidate_count, *CLUSTER_COLUMNS)
        .join(vote_totals.groupBy(CLUSTER_COLUMNS).agg(ranking), CLUSTER_COLUMNS)
        .selectExpr(
            "compilation_id", "tracks", f"inline(slice(chart, 1, tracks + {count}))"
        )
    )


def _nominate_in_large_clusters(
    links: DataFrame, members: DataFrame, count: int, candidate_count: int
) -> DataFrame:
    """Rank each cluster's tracks with a distributed sort and join each member to its rank range."""
    vote_totals = _aggregate_votes(_votes(links, members, candidate_count))
    rankings, _ = assign_keys(
        vote_totals, "rank", [*CLUSTER_COLUMNS, "deficit", "track_id"]
    )
    rank_bounds = rankings.groupBy(CLUSTER_COLUMNS).agg(
        F.expr("min(rank) AS top"), F.expr("max(rank) AS bottom")
    )
    member_bounds = repartition_for_fanout(
        skew_join(members, rank_bounds, CLUSTER_COLUMNS)
    )
    candidate_ranks = _with_ranks(
        member_bounds, "top", f"least(bottom, top + tracks + {count - 1})", "tracks"
    )
    return skew_join(
        candidate_ranks, rankings.select("rank", "track_id", "deficit"), "rank"
    ).drop("rank")


def _votes(links: DataFrame, members: DataFrame, max_rows: int) -> DataFrame:
    """Compute each link's ``vote`` per cluster; ``max_rows`` is an upper bound on the row count."""
    join_keys = ["compilation_id", "part"]
    bucketed_links = links.selectExpr("*", _track_bucket_expr("size"))
    replicated_members = members.selectExpr(
        "*", f"explode(sequence(0, {_parts('tracks')} - 1)) AS part"
    )
    # Integer sums are order-independent, so ties break deterministically across reruns.
    vote_expr = (
        "bigint(1e12 / size / sqrt(members)) + bigint(ln(holders) * 100) AS vote"
    )
    return (
        repartition_by_row_count(bucketed_links, max_rows, *join_keys)
        .join(
            repartition_by_row_count(replicated_members, max_rows, *join_keys),
            join_keys,
        )
        .selectExpr(*CLUSTER_COLUMNS, "track_id", vote_expr)
    )


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy(*CLUSTER_COLUMNS, "track_id").agg(
        F.expr("-sum(vote) AS deficit")
    )


def _parts(size: str) -> str:
    return f"int(ceil({size} / {LINKS_PER_GROUP}))"


def _track_bucket_expr(size: str) -> str:
    """Return SQL for a track's hash bucket (``part``) in a compilation of the given size."""
    return f"pmod(hash(track_id), {_parts(size)}) AS part"


def _assign_clusters(links: DataFrame, clusterings: int) -> DataFrame:
    """Assign each compilation to one cluster per clustering, identified by its ``founder`` track.

    That track is chosen by weighted MinHash, favouring rare tracks because they say more about a
    compilation. Tracks in only one compilation are skipped, as they cannot produce a match. A
    cluster's ``volume`` is the total number of its members' links.
    """
    uniform_template = (
        "(shiftrightunsigned(xxhash64(track_id, {}), 11) + 1) / pow(2, 53)"
    )
    minhash_exprs = ", ".join(
        f"min_by(track_id, -ln({uniform_template.format(seed)}) * sqrt(holders))"
        for seed in range(clusterings)
    )
    members = (
        links.filter("holders > 1")
        .groupBy("compilation_id", F.expr("size AS tracks"))
        .agg(F.expr(f"array({minhash_exprs}) AS founders"))
        .selectExpr(
            "compilation_id", "tracks", "posexplode(founders) AS (clustering, founder)"
        )
    )
    cluster_sizes = members.groupBy(CLUSTER_COLUMNS).agg(
        F.expr("count(*) AS members"), F.expr("sum(tracks) AS volume")
    )
    return skew_join(members, cluster_sizes.filter("members > 1"), CLUSTER_COLUMNS)


def _with_ranks(
    compilations: DataFrame, first_rank: str, last_rank: str, *keep: str
) -> DataFrame:
    """Explode each ``compilation_id`` into one row per ``rank`` in a possibly very long range.

    Spark estimates the output to be as small as the input, so a merge hint prevents a broadcast.
    """
    starts_expr = (
        f"explode(sequence({first_rank}, {last_rank}, {_RANKS_PER_ROW})) AS start"
    )
    ranks_expr = (
        f"explode(sequence(start, least(last, start + {_RANKS_PER_ROW - 1}))) AS rank"
    )
    chunks = compilations.selectExpr(
        "compilation_id", *keep, f"{last_rank} AS last", starts_expr
    )
    return chunks.selectExpr("compilation_id", *keep, ranks_expr).hint("merge")
