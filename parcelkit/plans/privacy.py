"""Jobs that data-protection law asks for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit import store
from parcelkit.operators import erasure
from parcelkit.sources.tables import open_table, table_path


def personal_data_erasure(spark: SparkSession, data_dir: str, channel: str = "rgpd", out_dir: str | None = None) -> DataFrame:
    """Write every table that holds e-mail addresses anew, without the people who asked to be erased.

    They are those who opted out through ``channel``. The opt-out list itself is
    copied whole, so they stay suppressed, and ``out_dir`` can serve as data folder
    of all jobs on these tables. The given tables stay as they are: deleting them
    is up to whoever owns them. Returns, for each table, its rows before, the rows
    removed and the distinct people found in it.
    """
    out_dir = out_dir or store.new_folder(spark, "erased")
    optout = open_table(spark, data_dir, "optout")
    store.write_table(optout, table_path(out_dir, "optout"))
    people = store.materialize(erasure.people_to_erase(optout, channel), "people-to-erase")
    report = []
    for name in erasure.ADDRESSES:
        table = open_table(spark, data_dir, name)
        store.write_table(erasure.without(table, name, people), table_path(out_dir, name))
        kept = open_table(spark, out_dir, name)
        counts = [table.select(F.lit("rows").alias("what")), kept.select(F.lit("kept").alias("what")), erasure.people_in(table, name, people).select(F.lit("people").alias("what"))]
        n = lambda what: F.count_if(F.col("what") == what)
        report.append(reduce(DataFrame.union, counts).agg(n("rows").alias("rows"), (n("rows") - n("kept")).alias("erased_rows"), n("people").alias("people"))
                      .select(F.lit(name).alias("table_name"), "rows", "erased_rows", "people"))
    return reduce(DataFrame.union, report)
