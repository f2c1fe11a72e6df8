"""Data-quality, reconciliation and season-report jobs; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstat.operators import extract as ex
from kickstat.operators import quality as q
from kickstat.operators import reports as rp
from kickstat.operators.rosters import clean_rosters
from kickstat.session import fresh_subdir
from kickstat.sources import tables


def roster_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per player per match, repeated loads merged."""
    return clean_rosters(tables.match_rosters(spark, data_dir))


def roster_measure_validation(spark: SparkSession, data_dir: str,
                              quarantine: str | None = None) -> DataFrame:
    """Stored numeric cells that do not read as plain decimals, with their reason.

    They are written as a quarantine table to a new folder, by default below the shared folder.
    """
    quarantine = quarantine or fresh_subdir(spark, "match-quarantine")
    q.measure_problems(tables.match_rosters(spark, data_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def roster_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches stored more than once, and whether the copies agree."""
    return q.duplicate_loads(tables.match_rosters(spark, data_dir))


def one_sided_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored matches without exactly two named teams on two sides."""
    return q.one_sided(tables.match_rosters(spark, data_dir))


def team_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored team names that match no league-history team exactly."""
    return q.name_mismatches(tables.match_rosters(spark, data_dir),
                             tables.team_match_log(spark, data_dir))


def goals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """League-history goals per team and day against summed player goals."""
    return q.goals_by_day(tables.match_rosters(spark, data_dir),
                          tables.team_match_log(spark, data_dir))


def player_season_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored player-season totals against totals summed from player-match rows."""
    return q.player_season_totals(tables.match_rosters(spark, data_dir),
                                  tables.player_seasons(spark, data_dir))


def stored_match_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored player rows compared with the latest good page of the same match."""
    pages = tables.web_pages(spark, data_dir)
    return q.roster_drift(ex.match_roster_extract(pages), tables.match_rosters(spark, data_dir))


def league_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a league-history rebuild from the crawl changes in the stored table."""
    pages = tables.web_pages(spark, data_dir)
    rebuilt = ex.league_history_rows(ex.league_page_rows(pages, "teamsData"))
    return q.history_diff(rebuilt, tables.team_match_log(spark, data_dir))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored match with both teams, goals, expected goals and result."""
    return rp.match_results(tables.match_rosters(spark, data_dir))


def venue_goal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home advantage per league season: goals, expected goals and win shares by venue."""
    return rp.venue_rates(rp.match_results(tables.match_rosters(spark, data_dir)))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table per league and season from the stored league history."""
    return rp.standings(tables.team_match_log(spark, data_dir))


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over- and under-performing teams: points against expected points per league season."""
    return rp.expected_points(tables.team_match_log(spark, data_dir))


def rolling_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's points and expected-goal difference over its previous 5 and 10 matches."""
    return rp.rolling_form(tables.team_match_log(spark, data_dir))


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten goal scorers per league and season from the stored player history."""
    return rp.top_scorers(tables.player_seasons(spark, data_dir))
