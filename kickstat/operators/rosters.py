"""Stored player-match rows: typing, merging repeated loads, team totals.

The stored table keeps every cell as text and holds some matches twice. The
rule used everywhere: a cell counts when it reads as a plain decimal, and the
rows sharing ``(match_id, id)`` are one player whose measure is the largest
counted value among them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstat.functions.text import plain_number

#: Rows of a partition, on average, in which the players of matches are merged.
PARTITION_ROWS = 200_000

# Team-level measures: output name -> stored column.
TEAM_MEASURES = {
    "goals": "goals",
    "shots": "shots",
    "xg": "xG",
    "key_passes": "key_passes",
    "assists": "assists",
    "xa": "xA",
    "xg_chain": "xGChain",
    "xg_buildup": "xGBuildup",
}

# All numeric player columns: output name -> stored column.
PLAYER_DOUBLES = {
    "goals": "goals",
    "own_goals": "own_goals",
    "shots": "shots",
    "xg": "xG",
    "key_passes": "key_passes",
    "assists": "assists",
    "xa": "xA",
    "xg_chain": "xGChain",
    "xg_buildup": "xGBuildup",
}
PLAYER_INTS = {
    "time": "time",
    "yellow_card": "yellow_card",
    "red_card": "red_card",
    "position_order": "positionOrder",
}
PLAYER_TEXT = ["team", "h_a", "player_id", "player", "team_id", "position", "league", "season"]


def match_day(c: str = "match_date"):
    """Calendar day of a stored 'YYYY-MM-DD HH:MM:SS' text timestamp."""
    return F.to_date(F.col(c).try_cast("timestamp_ntz"))


def by_match(rosters: DataFrame) -> DataFrame:
    """The rows dealt by match, with as many partitions as their number asks for.

    Roster cells repeat so much that a partition of few shuffled bytes can hold millions of rows, all of
    which the task that merges players would sort.
    """
    return rosters.repartition(max(1, math.ceil(rosters.count() / PARTITION_ROWS)), "match_id")


def merged_players(rosters: DataFrame, measures: dict[str, str] = TEAM_MEASURES,
                   extra_keys: tuple[str, ...] = (), smallest: tuple[str, ...] = ()) -> DataFrame:
    """One row per player of a match side, with repeated loads merged.

    Grouped by ``(match_id, id, team, h_a, match_date)`` plus ``extra_keys``;
    each measure is the largest counted value, each column of ``smallest`` its smallest. Rows keep NULL ``h_a`` here so
    that callers can decide; ``match_date`` becomes the calendar day.
    """
    keys = ["match_id", "id", "team", "h_a", *extra_keys]
    return (rosters
            .withColumn("match_date", match_day())
            .groupBy(*keys, "match_date")
            .agg(*[F.max(plain_number(src)).alias(dst) for dst, src in measures.items()],
                 *[F.min(c).alias(c) for c in smallest]))


def side_totals(players: DataFrame, measures: dict[str, str] = TEAM_MEASURES,
                extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum merged players into one row per (match_id, team, h_a, match_date).

    A side whose values are all missing sums to 0.0.
    """
    return (players
            .groupBy(*extra_keys, "match_id", "team", "h_a", "match_date")
            .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures]))


def clean_rosters(rosters: DataFrame) -> DataFrame:
    """One typed row per distinct (match_id, id): repeated loads merged.

    Numbers take the largest counted value among the copies (NULL when none
    counts); text columns take the smallest non-null value, '' included.
    """
    aggs = [F.min(match_day()).alias("match_date")]
    aggs += [F.min(c).alias(c) for c in PLAYER_TEXT]
    aggs += [F.max(plain_number(src)).try_cast("int").alias(dst) for dst, src in PLAYER_INTS.items()]
    aggs += [F.max(plain_number(src)).alias(dst) for dst, src in PLAYER_DOUBLES.items()]
    # Dealt before merging: the smallest text of a group is found by sorting, else in whole parts of the table.
    out = by_match(rosters).groupBy("match_id", "id").agg(*aggs)
    return out.select("match_id", "id", "match_date", *PLAYER_TEXT,
                      "time", *PLAYER_DOUBLES, "yellow_card", "red_card", "position_order")
