"""Incremental and streaming maintenance equals the batch jobs, across restarts."""

import os

from pyspark.sql import functions as F

from parcelkit.operators import consent as co
from parcelkit.operators import shipments as sh
from parcelkit.sources.tables import read_table
from parcelkit.streaming.handover import stream_first_handovers
from parcelkit.streaming.master import compact_master, read_master, read_quarantine, stream_announcements_to_master, upsert_master_by_day
from parcelkit.streaming.optouts import stream_optout_suppression

AS_OF = "2024-10-31 00:00:00"


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, "" if v is None else str(v)) for v in t))


def land_by_year(df, folder, years):
    """Append one file per landing year to ``folder`` (oldest first)."""
    for y in years:
        df.filter(F.year("ingested_at") == y).repartition(1).write.mode("append").parquet(folder)


def test_a_new_checkpoint_adds_to_an_existing_master(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "announcements")
    for half in range(2):
        raw.filter(F.abs(F.hash("json")) % 2 == half).write.parquet(f"{scratch_dir}/landing{half}")
        source = spark.readStream.schema(raw.schema).parquet(f"{scratch_dir}/landing{half}")
        got = stream_announcements_to_master(spark, source, f"{scratch_dir}/master", f"{scratch_dir}/ckpt{half}", AS_OF)
    expected = rows(sh.shipment_master(raw, AS_OF))
    assert rows(got) == expected
    # the same batches once more
    again = stream_announcements_to_master(spark, source, f"{scratch_dir}/master", f"{scratch_dir}/ckpt2", AS_OF)
    assert rows(again) == expected


def test_a_stream_without_rows_gives_an_empty_master(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "announcements")
    raw.limit(0).write.parquet(f"{scratch_dir}/landing")
    source = spark.readStream.schema(raw.schema).parquet(f"{scratch_dir}/landing")
    assert stream_announcements_to_master(spark, source, f"{scratch_dir}/master", f"{scratch_dir}/ckpt", AS_OF).isEmpty()


def test_master_stream_equals_batch_and_survives_restart(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "announcements")
    landing, ckpt, root = (f"{scratch_dir}/{n}" for n in ("landing", "ckpt", "master"))
    land_by_year(raw, landing, [2019, 2020, 2021])
    source = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    first = stream_announcements_to_master(spark, source, root, ckpt, AS_OF)
    assert rows(first) == rows(sh.shipment_master(raw.filter(F.year("ingested_at") <= 2021), AS_OF))
    # later landings, including late documents, picked up by a restarted query
    land_by_year(raw, landing, [2022, 2023, 2024, 2025])
    source = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 2).parquet(landing)
    final = stream_announcements_to_master(spark, source, root, ckpt, AS_OF)
    assert rows(final) == rows(sh.shipment_master(raw, AS_OF))


def test_day_upsert_resumes_after_a_stop(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "announcements")
    undated = raw.limit(5).withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    raw = raw.union(undated)
    root = f"{scratch_dir}/master"
    partial = upsert_master_by_day(spark, raw, root, AS_OF, until="2022-06-30")
    landed = raw.filter("ingested_at is null or ingested_at < timestamp_ntz'2022-07-01 00:00:00'")
    assert rows(partial) == rows(sh.shipment_master(landed, AS_OF))
    for _ in range(2):
        assert rows(upsert_master_by_day(spark, raw, root, AS_OF)) == rows(sh.shipment_master(raw, AS_OF))
    # a stop before the days were recorded leaves rows of an attempt that doesn't count
    rejected = read_quarantine(spark, root)
    rejected.withColumn("attempt", F.lit("stopped")).write.parquet(f"{root}/rejected/run=stopped")
    expected = sh.validate_announcements(raw).filter(F.col("reject_reason").isNotNull())
    assert rows(read_quarantine(spark, root)) == rows(expected)


def test_rows_landing_late_on_a_merged_day_count(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "announcements")
    root, expected = f"{scratch_dir}/master", rows(sh.shipment_master(raw, AS_OF))
    early = raw.filter(F.abs(F.hash("json")) % 3 > 0)
    assert rows(upsert_master_by_day(spark, early, root, AS_OF)) != expected
    assert rows(upsert_master_by_day(spark, raw, root, AS_OF)) == expected
    rejected = rows(sh.validate_announcements(raw).filter(F.col("reject_reason").isNotNull()))
    assert rejected and rows(read_quarantine(spark, root)) == rejected


def test_a_compacted_master_is_smaller_and_goes_on(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "announcements")
    old, new = f"{scratch_dir}/old", f"{scratch_dir}/new"
    upsert_master_by_day(spark, raw, old, AS_OF, until="2022-06-30")
    compact_master(spark, old, new)
    assert rows(read_master(spark, f"{new}/rows")) == rows(read_master(spark, f"{old}/rows"))
    stored = spark.read.option("recursiveFileLookup", True).parquet(f"{new}/rows").count()
    assert stored == read_master(spark, f"{new}/rows").count() < spark.read.option("recursiveFileLookup", True).parquet(f"{old}/rows").count()
    assert rows(upsert_master_by_day(spark, raw, new, AS_OF)) == rows(sh.shipment_master(raw, AS_OF))
    assert rows(read_quarantine(spark, new)) == rows(sh.validate_announcements(raw).filter(F.col("reject_reason").isNotNull()))


def test_first_handover_stream_lets_late_earlier_events_win(spark, sf0001, scratch_dir):
    events = read_table(spark, sf0001, "shipment_events")
    landing, ckpt, root = (f"{scratch_dir}/{n}" for n in ("landing", "ckpt", "first"))
    land_by_year(events, landing, range(2015, 2027))
    source = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    got = stream_first_handovers(spark, source, root, ckpt, AS_OF)
    assert rows(got) == rows(sh.first_handover(events, AS_OF))


def test_optout_stream_equals_null_safe_cleaning(spark, sf0001, scratch_dir):
    optin = read_table(spark, sf0001, "optin")
    optout = read_table(spark, sf0001, "optout")
    landing = f"{scratch_dir}/landing"
    for i in range(3):
        optout.filter(F.abs(F.hash("email_optout", "optout_date", "channel")) % 3 == i) \
            .repartition(1).write.mode("append").parquet(landing)
    source = spark.readStream.schema(optout.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    got = stream_optout_suppression(spark, optin, source, f"{scratch_dir}/list", f"{scratch_dir}/ckpt")
    assert rows(got) == rows(co.suppress_optouts(optin, optout, null_aware=False))
    assert os.path.isdir(f"{scratch_dir}/ckpt/commits")
