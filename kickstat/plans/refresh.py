"""Keep a stored modelling table equal to a full rebuild after each load.

The stored table has one partition per team. Beside it lies one number per team, a fingerprint of
everything that the table reads about the team. After a load, a team whose fingerprint differs has
changed. Its own rows change and so do those of the teams it met, which carry its pressing counts.
Only these partitions are computed, from the histories of their teams and opponents, and overwritten.
A team that has vanished is overwritten with one row marked as not present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.operators.features import TRAINING_COLUMNS, FeatureBuild
from kickstat.operators.rosters import TEAM_MEASURES
from kickstat.plans.features import DEFAULT_LEAGUE
from kickstat.session import materialize
from kickstat.sources.sinks import gathered, read_if_exists


def _partition(team: str = "team") -> Column:
    """Partition of a team; a missing name, an empty one and any other differ."""
    return F.coalesce(F.concat(F.lit("team "), team), F.lit("none")).alias("team_part")


def _stored(rows: DataFrame) -> DataFrame:
    return rows.select(*TRAINING_COLUMNS, F.lit(True).alias("present"), _partition())


def write_training_store(training: DataFrame, path: str) -> None:
    """Write a modelling table as the stored, team-partitioned table (replacing it)."""
    gathered(_stored(training), "team_part").write.mode("overwrite").partitionBy("team_part").parquet(path)


def read_training_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("present").select(*TRAINING_COLUMNS)


def fingerprints(rosters: DataFrame, log: DataFrame, league: str) -> DataFrame:
    """(team_part, mark): the sum of the hashes of each team's rows in both stored tables."""
    played = rosters.select(_partition(), F.xxhash64(
        "match_id", "id", "h_a", "match_date", *TEAM_MEASURES.values()).alias("mark"))
    listed = log.where(F.col("league") == league).select(_partition(), F.xxhash64(*sorted(log.columns)).alias("mark"))
    return played.unionByName(listed).groupBy("team_part").agg(
        F.sum(F.col("mark").cast("decimal(20,0)")).alias("mark"))


def _with_opponents(teams: DataFrame, sides: DataFrame) -> DataFrame:
    """The teams and all that met them; ``sides`` lists the teams of each match."""
    matches = sides.join(teams, "team_part", "left_semi").select("match_id").distinct()
    return materialize(sides.join(matches, "match_id", "left_semi").select("team_part").unionByName(teams).distinct())


def affected_teams(changed: DataFrame, stored: DataFrame, rosters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Teams whose rows may differ after a load, and those whose histories the new rows read."""
    sides = rosters.select("match_id", _partition()).distinct()
    alone = sides.groupBy("match_id").agg(F.count("*").alias("n")).where("n = 1").select(
        "match_id", F.lit("none").alias("team_part"))  # its opponent has no name
    sides = materialize(sides.unionByName(alone).distinct())
    met_before = stored.select(_partition(), _partition("opponent").alias("opponent_part")).join(
        changed.select(F.col("team_part").alias("opponent_part")), "opponent_part", "left_semi")
    # A match that lost a side now has one without a name.
    unnamed = changed.limit(1).select(F.lit("none").alias("team_part"))
    affected = _with_opponents(changed, sides).unionByName(met_before.select("team_part")).unionByName(
        unnamed).distinct()
    return affected, _with_opponents(affected, sides)


def refresh_training_store(spark: SparkSession, path: str, rosters: DataFrame, log: DataFrame,
                           league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Bring the stored table at ``path`` up to date with the updated stored inputs; returns the rows written.

    Without fingerprints, as on a first run, the whole table is built. They are replaced last, so a run
    that breaks off is made up for by the next.
    """
    marks_path = f"{path.rstrip('/')}-fingerprints"
    marks, known = materialize(fingerprints(rosters, log, league)), read_if_exists(spark, marks_path)
    if known is None:
        rows = materialize(FeatureBuild(rosters, log, [league]).training().select(*TRAINING_COLUMNS))
        write_training_store(rows, path)
    else:
        changed = materialize(marks.join(known.withColumnRenamed("mark", "known"), "team_part", "full").where(
            ~F.col("mark").eqNullSafe(F.col("known"))).select("team_part"))
        stored = read_training_store(spark, path)
        affected, needed = affected_teams(changed, stored, rosters)
        read = log.withColumn("team_part", _partition()).join(needed, "team_part", "left_semi").drop("team_part")
        built = _stored(FeatureBuild(rosters, read, [league]).training())
        rows = materialize(built.join(affected, "team_part", "left_semi").select(built.columns))
        # Teams of other leagues change too, but have no rows here to remove.
        gone = affected.join(stored.select(_partition()), "team_part", "left_semi").join(
            rows, "team_part", "left_anti").select(
            *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in TRAINING_COLUMNS],
            F.lit(False).alias("present"), "team_part")
        # Checkpointed before writing: the rows depend on the table being overwritten.
        (gathered(materialize(rows.unionByName(gone)), "team_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("team_part").parquet(path))
    marks.write.mode("overwrite").parquet(marks_path)
    return rows.select(*TRAINING_COLUMNS)
