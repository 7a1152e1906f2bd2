"""Exports: Parquet and CSV folders, and the dated single-file CSV.

An export writes into a folder that must not exist yet: exports never delete
or replace files that are already there. Each run publishes to a new folder
(for example one per reference date), and readers pick the latest.

Marketing tools expect one file per export. ``repartition(1)`` moves the data
to one task only for the write itself, so the stages that compute the result
keep their full parallelism (``coalesce(1)`` would pull the whole last stage
into that one task). Pass ``single_file=False`` for outputs too large for one
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',  # a quote within a value is doubled
    # keep padding: the writer trims values by default
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _one(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def export_parquet(df: DataFrame, folder: str, single_file: bool = True) -> str:
    """Write ``df`` as Parquet into the new folder ``folder``."""
    _one(df, single_file).write.mode("errorifexists").parquet(folder)
    return folder


def export_csv(df: DataFrame, folder: str, single_file: bool = True) -> str:
    """Write ``df`` as UTF-8 CSV with a header into the new folder ``folder``."""
    _one(df, single_file).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(folder)
    return folder


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def part_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Names of the data files Spark wrote into ``folder`` (hidden files excluded)."""
    fs, jvm = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))]
    return sorted(n for n in names if n.startswith("part-") and n.endswith(suffix))


def export_dated_csv(df: DataFrame, folder: str, prefix: str, stamp: str) -> str:
    """Write one CSV file named ``<prefix>_<stamp>.csv`` into ``folder``.

    ``folder`` must not exist yet, so it ends up holding this one dated file.
    Spark writes exactly one ``part-*.csv`` (a header-only file for an empty
    result); it is then renamed through the Hadoop file system of the folder,
    which also works for object stores. Returns the final file path.
    """
    spark = df.sparkSession
    export_csv(df, folder, single_file=True)
    parts = part_files(spark, folder, ".csv")
    if len(parts) != 1:
        raise RuntimeError(f"expected exactly one CSV part file in {folder}, found {parts}")
    fs, jvm = _fs(spark, folder)
    target = f"{folder.rstrip('/')}/{prefix}_{stamp}.csv"
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{parts[0]}"),
                     jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not rename {parts[0]} to {target}")
    return target
