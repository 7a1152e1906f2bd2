"""Keeping the shipment master current as announcements land.

Both entry points reduce each batch to its best row per shipment (the same
validity, window and tie rules as the batch build) and append that. The master
is the best row per shipment over all batches. "Best row" is a total order, so
the master equals the batch build over all landed rows whatever the batch
boundaries, the arrival order, or the number of restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from parcelkit import DEFAULT_AS_OF, store
from parcelkit.functions.dates import ts
from parcelkit.operators import shipments as sh
from parcelkit.sources.tables import read_table
from parcelkit.streaming.batches import drain, new_run, read_batches

MASTER_SCHEMA = StructType([
    StructField(c, TimestampNTZType() if c == "dateannonce" else StringType())
    for c in sh.MASTER_COLUMNS
])
REJECTED_SCHEMA = StructType([StructField("json", StringType()), StructField("ingested_at", TimestampNTZType()),
                              StructField("reject_reason", StringType()), StructField("attempt", StringType())])
DAYS_SCHEMA = StructType([StructField("day", DateType()), StructField("landed", LongType()), StructField("attempt", StringType())])


def read_master(spark: SparkSession, root: str) -> DataFrame:
    """The best row per shipment over all batches in ``root``."""
    rows = read_batches(spark, root, MASTER_SCHEMA)
    return sh.latest_per_key(rows, ["idfast"], sh.newest_first_order())


def stream_announcements_to_master(spark: SparkSession, landed: DataFrame, table_root: str,
                                   checkpoint: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run a streaming DataFrame of landed announcements (json, ingested_at) into the master.

    Processes what is available, then returns the master. A restarted query
    goes on from ``checkpoint``; a query with a new one adds to what is there.
    """
    folder = new_run(spark, table_root, MASTER_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sh.shipment_master(batch, as_of).write.mode("append").parquet(folder)

    drain(landed, apply, checkpoint)
    return read_master(spark, table_root)


def _merged_days(spark: SparkSession, root: str) -> DataFrame:
    """Each merged day's fullest attempt, with the rows that had landed by then."""
    best = F.max(F.struct("landed", "attempt")).alias("best")
    return read_batches(spark, f"{root}/days", DAYS_SCHEMA).groupBy("day").agg(best).select("day", "best.*")


def upsert_master_by_day(spark: SparkSession, announcements: DataFrame, root: str,
                         as_of: str = DEFAULT_AS_OF, until: str | None = None) -> DataFrame:
    """Merge landed announcements into the master, each landing day as a batch of its own.

    All days that gained rows since they were last merged, up to the day
    ``until``, are reduced and written in one job, a folder per day. Their
    invalid rows go, with the reason, to a quarantine. The days are recorded last,
    with how many rows each had: after a stop in between, the next call takes them
    again, which changes neither master nor quarantine. Rows without a landing
    time form a day of their own.
    """
    root = root.rstrip("/")
    folder, rejects, record = (new_run(spark, f"{root}/{name}", schema) for name, schema in
                               (("rows", MASTER_SCHEMA), ("rejected", REJECTED_SCHEMA), ("days", DAYS_SCHEMA)))
    landed = announcements.select("json", "ingested_at")
    day = F.to_date("ingested_at")
    if until is not None:
        landed = landed.filter(F.col("ingested_at").isNull() | (day <= F.lit(until).cast("date")))
    done = _merged_days(spark, root).select(F.col("day").alias("done"), F.col("landed").alias("merged"))
    # counted before the rows are read: what lands in between makes the day pending once more
    pending = store.materialize(landed.groupBy(day.alias("day")).agg(F.count("*").alias("landed"))
                                .join(done, F.col("day").eqNullSafe(F.col("done")) & (F.col("landed") <= F.col("merged")), "left_anti"), "pending-days")
    first, last, undated, days = pending.agg(F.min("day"), F.max("day"), F.count_if(F.col("day").isNull()), F.count("*")).first()
    if days:
        # the range on the raw column lets the Parquet scan skip row groups of earlier days
        wanted = F.col("ingested_at").isNull() if undated else F.lit(False)
        if first is not None:
            wanted |= (F.col("ingested_at") >= ts(f"{first} 00:00:00")) & (F.col("ingested_at") < F.timestamp_add("DAY", F.lit(1), ts(f"{last} 00:00:00")))
        batch = landed.filter(wanted).join(pending, day.eqNullSafe(F.col("day")), "left_semi")
        parsed = sh.parse_announcements(batch, keep=("json", "ingested_at"))
        parsed = parsed.withColumn("reject_reason", sh.reject_reason()).persist()
        attempt = F.lit(uuid.uuid4().hex).alias("attempt")
        try:
            (parsed.filter(F.col("reject_reason").isNotNull()).select("json", "ingested_at", "reject_reason", attempt)
             .write.mode("append").parquet(rejects))
            valid = parsed.filter(F.col("reject_reason").isNull() & sh.in_announcement_window(as_of))
            rows = sh.master_rows(valid.withColumn("landed_day", day), "landed_day")
            best = sh.latest_per_key(rows, ["landed_day", "idfast"], sh.newest_first_order())
            # rebalancing keeps a day in few files, and splits a day that is too large for one
            best.hint("rebalance", F.col("landed_day")).write.partitionBy("landed_day").parquet(f"{folder}/days")
        finally:
            parsed.unpersist()
        pending.select("day", "landed", attempt).write.mode("append").parquet(record)
    return read_master(spark, f"{root}/rows")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All invalid rows of the days merged into the master at ``root``, with their reasons."""
    root = root.rstrip("/")
    days = _merged_days(spark, root).select(F.col("day").alias("merged_day"), F.col("attempt").alias("merged_by"))
    of_day = F.to_date("ingested_at").eqNullSafe(F.col("merged_day")) & (F.col("attempt") == F.col("merged_by"))
    return read_batches(spark, f"{root}/rejected", REJECTED_SCHEMA).join(days, of_day, "left_semi").drop("attempt")


def compact_master(spark: SparkSession, root: str, new_root: str) -> None:
    """Write the master at ``root``, kept by day, to the new folder ``new_root`` with one row per shipment.

    Batches only ever add rows, so reading a master costs more with every merge.
    Afterwards merge into ``new_root`` and read from there. ``root`` stays as it
    is, so a stop loses nothing: try again with another new folder. Days merged
    into ``root`` meanwhile are merged into the new master by its next merge.
    """
    root, new_root = root.rstrip("/"), new_root.rstrip("/")
    days = store.materialize(_merged_days(spark, root), "merged-days")
    rejected = read_batches(spark, f"{root}/rejected", REJECTED_SCHEMA).join(days.select("attempt").distinct(), "attempt", "left_semi")
    store.write_table(read_master(spark, f"{root}/rows"), f"{new_root}/rows")
    store.write_table(rejected.select(*REJECTED_SCHEMA.names), f"{new_root}/rejected")
    store.write_table(days.select(*DAYS_SCHEMA.names), f"{new_root}/days")


def shipment_master_incremental_upsert(spark: SparkSession, data_dir: str,
                                       as_of: str = DEFAULT_AS_OF,
                                       table_root: str | None = None) -> DataFrame:
    """Catch the master table up with every landed day of the announcements table."""
    root = table_root or store.new_folder(spark, "shipment_master_incremental")
    return upsert_master_by_day(spark, read_table(spark, data_dir, "announcements"), root, as_of)
