"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the
scan, so callers select what they need rather than reading whole rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLES = ("box_lines", "boxscore_docs", "schedule_docs", "scoreboard_docs", "teams",
          "forecast_log", "win_calls")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


@dataclass
class Tables:
    """A data folder with newer versions of some of its tables, such as those of a running job.

    Jobs take it in place of the folder.
    """
    folder: str
    newer: dict[str, DataFrame] = field(default_factory=dict)


def read_table(spark: SparkSession, data_dir: str | Tables, name: str) -> DataFrame:
    """The stored table ``name`` under ``data_dir``."""
    if isinstance(data_dir, Tables):
        if name in data_dir.newer:
            return data_dir.newer[name]
        data_dir = data_dir.folder
    return spark.read.parquet(table_path(data_dir, name))
