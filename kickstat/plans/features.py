"""Feature jobs over the stored tables: each takes ``(spark, data_dir)``.

``data_dir`` holds the stored tables as ``<name>.parquet``. The league
parameter defaults to ``EPL``, as the original single-league study did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.operators import features as feat
from kickstat.operators import matchups, reports
from kickstat.sources import tables
from kickstat.sources.sinks import EXACT_CSV

DEFAULT_LEAGUE = "EPL"


def feature_build(spark: SparkSession, data_dir: str, leagues: list[str] | None) -> feat.FeatureBuild:
    return feat.FeatureBuild(tables.match_rosters(spark, data_dir),
                             tables.team_match_log(spark, data_dir), leagues)



def league_teams(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Teams that ever played in the league, with first and last season."""
    return feat.league_teams_report(tables.team_match_log(spark, data_dir), league)


def team_match_totals(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """The league teams' player rows summed per team per match."""
    b = feature_build(spark, data_dir, [league])
    return b.totals.select("match_id", "team", "h_a", "match_date", *feat.TEAM_MEASURES)


def team_match_ranks(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Team totals numbered 1, 2, ... from each team's latest match backwards."""
    b = feature_build(spark, data_dir, [league])
    return b.ranks.select("match_id", "team", "h_a", "match_date", "match_rank",
                          *feat.TEAM_MEASURES)


def fixture_anchor(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Each match of a league team, named by its alphabetically first league team."""
    b = feature_build(spark, data_dir, [league])
    return b.anchors.select("match_id", "match_date", "anchor")


def fixture_list(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Anchor paired with each other team of the match, mirrored: one row per side."""
    b = feature_build(spark, data_dir, [league])
    return b.fixtures.select("match_id", "match_date", "team", "opponent")


def league_rows_ranked(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """League-history rows with the rank of the same team's match on that day."""
    b = feature_build(spark, data_dir, [league])
    return feat.league_rows_ranked(b).drop("league")


def historic_team_stat(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                       feature: str = "goals", lag: int = 1) -> DataFrame:
    """One measure of the same team's match ``lag`` matches earlier."""
    b = feature_build(spark, data_dir, [league])
    return feat.historic_stat(b, feature, lag).drop("league")


def xg_goals_lags(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Expected goals and goals of each team's previous three matches."""
    b = feature_build(spark, data_dir, [league])
    return b.features.select("team", "match_id", "match_date", "match_rank",
                             "xg_lag_1", "xg_lag_2", "xg_lag_3",
                             "goals_lag_1", "goals_lag_2", "goals_lag_3")


def form_rates(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Share of wins, draws and losses over the previous five matches (divisor 5)."""
    b = feature_build(spark, data_dir, [league])
    return b.features.select("team", "match_id", "match_rank", *feat.FORM.values())


def previous_pressing(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Pressing counts of each team's previous match in the league history."""
    b = feature_build(spark, data_dir, [league])
    return b.features.select("team", "match_id", "match_rank", *feat.PPDA)


def opponent_pressing(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Fixture rows with the opponent's pressing from its own previous match."""
    b = feature_build(spark, data_dir, [league])
    return b.opponent_pressing("previous").select(
        "match_id", "team", "opponent", *[f"{c}_opp" for c in feat.PPDA_TRAINING])


def opponent_pressing_own_rank(spark: SparkSession, data_dir: str,
                               league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Fixture rows with the opponent's pressing read at the team's own rank plus one."""
    b = feature_build(spark, data_dir, [league])
    return b.opponent_pressing("own_rank").select(
        "match_id", "team", "opponent", *[f"{c}_opp" for c in feat.PPDA_TRAINING])


def opponent_alignment_leaks(spark: SparkSession, data_dir: str,
                             league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Counts of fixture rows by how the original opponent lookup was aligned."""
    return feat.alignment_status(feature_build(spark, data_dir, [league]))


def training_table(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                   opponent_mode: str = "previous") -> DataFrame:
    """The 25-column modelling table for one league."""
    b = feature_build(spark, data_dir, [league])
    return b.training(opponent_mode).select(*feat.TRAINING_COLUMNS)


def training_table_all_leagues(spark: SparkSession, data_dir: str,
                               leagues: list[str] | None = None,
                               opponent_mode: str = "previous") -> DataFrame:
    """The modelling table of every league (or of ``leagues``) in one plan."""
    b = feature_build(spark, data_dir, leagues)
    return b.training(opponent_mode).select("league", *feat.TRAINING_COLUMNS)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side of every match with its record in past meetings with the same opponent."""
    return matchups.head_to_head(reports.match_results(tables.match_rosters(spark, data_dir)))


def lineup_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each starting line-up with its players' own earlier expected goals and assists."""
    return matchups.lineup_form(tables.match_rosters(spark, data_dir))


def league_duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with more than one league-history row on one calendar day."""
    return feat.duplicate_days(tables.team_match_log(spark, data_dir))


def write_training_csv(training: DataFrame, path: str) -> None:
    """Export the modelling table as CSV with a header, ordered by match id then team.

    Missing values are written as empty fields.
    """
    (training.orderBy(F.col("match_id"), F.col("team"))
     .write.mode("overwrite").option("header", True).options(**EXACT_CSV)
     .csv(path))


def write_training_by_league(training: DataFrame, path: str) -> None:
    """Write the all-league modelling table as Parquet partitioned by league."""
    training.write.mode("overwrite").partitionBy("league").parquet(path)
