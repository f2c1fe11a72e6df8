"""Readers for the stored tables and the crawl.

Each stored table is a Parquet data set named after the table below one data
folder: ``<data_dir>/<name>.parquet``. Readers return lazy DataFrames, so the
column selection and filters of the job that uses them reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WEB_PAGES = "web_pages"
MATCH_ROSTERS = "match_rosters"
TEAM_MATCH_LOG = "team_match_log"
PLAYER_SEASONS = "player_seasons"
EMBEDDINGS = "embeddings"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table as a lazy DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl: one row per fetch (page_id, url, fetched_at, status, html)."""
    return read_table(spark, data_dir, WEB_PAGES)


def match_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored player-match rows, all columns text as loaded."""
    return read_table(spark, data_dir, MATCH_ROSTERS)


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored league history: one row per team per league match."""
    return read_table(spark, data_dir, TEAM_MATCH_LOG)


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored player history: one row per player per league season."""
    return read_table(spark, data_dir, PLAYER_SEASONS)


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled embedding vectors (vec_id, embedding, label)."""
    return read_table(spark, data_dir, EMBEDDINGS)
