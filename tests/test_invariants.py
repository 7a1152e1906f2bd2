"""Invariants over the sf0.01 tables."""

import os
import pytest
from pyspark.sql import functions as F
from parcelkit.operators import shipments as sh
from parcelkit.sources.tables import read_table


def test_newest_per_key_is_idempotent(spark, sf001):
    master = sh.shipment_master(read_table(spark, sf001, "announcements"))
    twice = sh.latest_per_key(master, ["idfast"], sh.newest_first_order())
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, master.collect()), key=str)
    assert master.count() == master.select("idfast").distinct().count()


def test_only_the_newest_version_of_a_table_stays(spark):
    from parcelkit import store
    tables = store.Versions()
    other = tables.write(spark.range(2), "other")
    first = tables.write(spark.range(3), "numbers")
    files = first.inputFiles()
    second = tables.write(first.filter("id > 0"), "numbers")
    assert sorted(r["id"] for r in second.collect()) == [1, 2] and other.count() == 2
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)
