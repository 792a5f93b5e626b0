"""Loading the delivered tables from a folder of Parquet files.

The feed tables hold each physical line of every delivered feed file as
text.  A line stored twice (same file and line number) is one line, so the
loader keeps one copy; the de-duplication groups on all columns, which lets
it share the shuffle of the quality checks that partition on feed columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dropwise.sources.feeds import FEEDS

INPUT_TABLES = ("drop_files", "corrections", "quarantine_reviews", "master_changes") + tuple(
    spec.table for spec in FEEDS)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Inputs:
    """The delivered tables as DataFrames."""

    drop_files: DataFrame
    feeds: dict            # feed name -> DataFrame of raw feed rows
    corrections: DataFrame | None = None
    quarantine_reviews: DataFrame | None = None
    master_changes: DataFrame | None = None
    # Feed name -> records with a wrong number of fields; only delivered files have them.
    malformed: dict | None = None

    @property
    def spark(self) -> SparkSession:
        return self.drop_files.sparkSession


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the delivered tables of ``data_dir``; optional tables may be absent."""

    def optional(name):
        try:
            return read_table(spark, data_dir, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    feeds = {}
    for spec in FEEDS:
        raw = read_table(spark, data_dir, spec.table)
        feeds[spec.feed] = raw.select("file_name", "line_no", *spec.columns)
    return Inputs(
        drop_files=read_table(spark, data_dir, "drop_files"),
        feeds=feeds,
        corrections=optional("corrections"),
        quarantine_reviews=optional("quarantine_reviews"),
        master_changes=optional("master_changes"),
    )
