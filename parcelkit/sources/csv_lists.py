"""Contact lists landed as CSV.

Every column is read as text: type inference would turn postcode ``01000``
into ``1000``. Malformed lines are tolerated (``PERMISSIVE``), an empty field
reads as NULL, and values keep their padding, doubled quotes and line breaks. Each file's header is checked
against the columns (``enforceSchema=False``), so a file of the folder with
reordered columns fails instead of silently swapping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_list(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    rows = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("sep", sep)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    # a file that mixes line endings leaves carriage returns at the ends of its lines
    return rows.select(*(F.nullif(F.regexp_replace(F.col(f"`{c}`"), "\r$", ""), F.lit("")).alias(c) for c in rows.columns))


def read_optin_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The opt-in list: a folder of comma-separated files with a header."""
    return read_csv_list(spark, folder, sep=",")


def read_optout_csv(spark: SparkSession, path: str) -> DataFrame:
    """The opt-out list: one ``;``-separated file with a header."""
    return read_csv_list(spark, path, sep=";")
