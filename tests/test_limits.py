"""Large counts, malformed documents and awkward text."""

from pyspark.sql import functions as F

from parcelkit.functions.documents import parse
from parcelkit.operators.handover import handover_delay_by_month
from parcelkit.operators.labels import _pairs
from parcelkit.sources.csv_lists import read_optin_csv
from parcelkit.sources.exports import export_csv


def test_mean_delay_of_millions_of_slow_shipments(spark):
    handled = spark.range(4_000_000).selectExpr("'X1' as marquetech", "timestamp_ntz'2024-01-01 00:00:00' as dateannonce",
                                                "timestamp_ntz'2024-02-01 00:00:00' as date_premier_pec")
    assert [r["avg_delay_hours"] for r in handover_delay_by_month(handled).collect()] == [31 * 24]


def test_product_of_large_counts(spark):
    counts = spark.createDataFrame([(10**11, 10**9)], "labels bigint, created bigint")
    assert int(counts.select(_pairs()).first()[0]) == 10**20


def test_only_whole_objects_are_documents(spark):
    texts = ['{"a": 1}', ' {"a": {"b": 2}}\n', '{"a": 1} trailing', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '[{"a": 1}]', '{"a": 1', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, json string").select("i", parse(F.col("json")).isNotNull().alias("valid"))
    assert [r["i"] for r in rows.filter("valid").orderBy("i").collect()] == [0, 1]


def test_csv_values_survive(spark, scratch_dir):
    # made-up contacts with quotes, a backslash and a line break
    rows = [("a@x.test", 'Jean "JJ" D'), ("b@x.test", "back\\slash"), ("c@x.test", "two\nlines"), ("d@x.test", 'ends in \\"')]
    export_csv(spark.createDataFrame(rows, "email string, first_name string"), f"{scratch_dir}/list")
    assert sorted(map(tuple, read_optin_csv(spark, f"{scratch_dir}/list").collect())) == rows
