"""Where jobs keep the tables they write.

Jobs that promise to write a table (the shipment master, the customer e-mail
base, exports, stream state) write it under a shared folder: the session's
``spark.checkpoint.dir``, which on a cluster names storage every executor can
reach. Writing and reading back also cuts the lineage of long plans, which is
what makes a lost executor cheap to recover from: only the last stage reruns.

Each call gets a fresh sub-folder, so a job never overwrites or removes a
folder that it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared folder for job tables, without trailing slash.

    Reads ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``); when neither is set, uses a
    ``_parcelkit`` folder in the session's warehouse directory
    (``spark.sql.warehouse.dir``), where managed tables live. It never falls
    back to a machine-local temporary folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to shared storage before running jobs that write tables")
        path = f"{warehouse.rstrip('/')}/_parcelkit"
    return path.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path ``<shared>/parcelkit/<name>/<id>``."""
    return f"{shared_dir(spark)}/parcelkit/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return a DataFrame reading it.

    Downstream plans start from the written files, so their lineage is short
    and a lost executor only recomputes its own read tasks.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


class Versions:
    """Tables that a job writes again and again, of which only the newest version is needed.

    Each version is a fresh folder that this object made. It is removed once the
    next version of its name has been written completely, so that tasks can be
    repeated until then.
    """

    def __init__(self) -> None:
        self._newest: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write the next version of table ``name`` and return a DataFrame reading it."""
        spark = df.sparkSession
        path = new_folder(spark, name)
        write_table(df, path)
        before = self._newest.get(name)
        self._newest[name] = path
        if before:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.parquet(path)
