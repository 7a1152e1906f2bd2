"""Opt-out suppression and the dated opt-in export. Contacts are made up for the tests."""

import datetime as dt
import os

import pytest

from parcelkit.operators import consent as co
from parcelkit.operators.campaigns import campaign_audience
from parcelkit.plans.consent import publish_optin_list, read_published
from parcelkit.sources.csv_lists import read_optin_csv

OPTIN = "email string, name string"
OPTOUT = "email_optout string"


def emails(df):
    return sorted((r.email is None, r.email or "") for r in df.collect())


@pytest.mark.parametrize("optouts,expected,expected_safe", [
    ([(" A ",)], [(False, "b")], [(False, "b")]),
    ([("a",), (None,)], [], [(False, "b")]),
    ([], [(False, "a"), (False, "b"), (True, "")], [(False, "a"), (False, "b")]),
    ([("",)], [(False, "a"), (False, "b")], [(False, "a"), (False, "b")]),
])
def test_not_in_semantics(spark, optouts, expected, expected_safe):
    optin = spark.createDataFrame([("a", "1"), ("b", "2"), (None, "3")], OPTIN)
    optout = spark.createDataFrame(optouts, OPTOUT)
    assert emails(co.suppress_optouts(optin, optout)) == expected
    assert emails(co.suppress_optouts(optin, optout, null_aware=False)) == expected_safe


def test_rows_are_kept_unchanged_with_repeats(spark):
    optin = spark.createDataFrame([("b", "1"), ("b", "1"), ("not-an-email", "2"), ("\ta", "3")], OPTIN)
    optout = spark.createDataFrame([("a",)], OPTOUT)
    out = sorted(tuple(r) for r in co.suppress_optouts(optin, optout).collect())
    assert out == [("\ta", "3"), ("b", "1"), ("b", "1"), ("not-an-email", "2")]


def test_null_safe_cleaning_is_idempotent(spark):
    optin = spark.createDataFrame([("a", "1"), (" B", "2"), (None, "3"), ("c", "4")], OPTIN)
    optout = spark.createDataFrame([("b",), (None,)], OPTOUT)
    once = co.suppress_optouts(optin, optout, null_aware=False)
    twice = co.suppress_optouts(once, optout, null_aware=False)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_audit_lists_all_statuses(spark):
    optin = spark.createDataFrame([("a", "1"), ("A ", "2"), ("b", "3"), (None, "4")], OPTIN)
    optout = spark.createDataFrame([("a",), (None,)], OPTOUT)
    got = {r.status: (r.rows, r.keys) for r in co.suppression_audit(optin, optout).collect()}
    assert got == {"kept": (1, 1), "opted_out": (2, 1), "no_email": (1, 0)}


def test_no_broadcast_of_the_optout_list_when_broadcasts_are_off(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        optin = spark.createDataFrame([("a", "1")], OPTIN)
        optout = spark.createDataFrame([("a",)], OPTOUT)
        plan = co.suppress_optouts(optin, optout)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def write_lists(folder):
    os.makedirs(f"{folder}/optin")
    with open(f"{folder}/optin/part-1.csv", "w", encoding="utf-8") as f:
        f.write("email,first_name,postal_code\n")
        f.write(" padded@x.test ,Zoé,01000\r\n")
        f.write("out@x.test,Al,75001\n")
        f.write("short@x.test\n")
        f.write("long@x.test,Bo,13001,extra\n")
        f.write(",Nobody,69000\n")
    with open(f"{folder}/optout.csv", "w", encoding="utf-8") as f:
        f.write("email_optout;channel\n OUT@x.test ;mail\n")


def test_dated_export_round_trips_values(spark, scratch_dir):
    write_lists(scratch_dir)
    out = f"{scratch_dir}/published"
    path = publish_optin_list(spark, f"{scratch_dir}/optin", f"{scratch_dir}/optout.csv", out,
                              "2024-10-31")
    assert os.path.basename(path) == "Base_Optin_20241031.csv"
    visible = [n for n in os.listdir(out) if n.endswith(".csv") and not n.startswith(".")]
    assert visible == ["Base_Optin_20241031.csv"]
    rows = sorted((r.email or "", r.first_name, r.postal_code) for r in read_published(spark, path).collect())
    assert rows == [(" padded@x.test ", "Zoé", "01000"), ("long@x.test", "Bo", "13001"),
                    ("short@x.test", None, None)]
    assert read_optin_csv(spark, f"{scratch_dir}/optin").schema.simpleString() == \
        "struct<email:string,first_name:string,postal_code:string>"


def test_publishing_never_replaces_files_and_empty_gives_a_header(spark, scratch_dir):
    write_lists(scratch_dir)
    out = f"{scratch_dir}/published"
    first = publish_optin_list(spark, f"{scratch_dir}/optin", f"{scratch_dir}/optout.csv", out, "2024-10-30")
    with pytest.raises(Exception):
        publish_optin_list(spark, f"{scratch_dir}/optin", f"{scratch_dir}/optout.csv", out, "2024-10-31")
    assert os.path.exists(first)
    with open(f"{scratch_dir}/optout.csv", "a", encoding="utf-8") as f:
        f.write(";blank\n")                       # a NULL opt-out empties the NOT IN result
    path = publish_optin_list(spark, f"{scratch_dir}/optin", f"{scratch_dir}/optout.csv",
                              f"{scratch_dir}/published-2", "2024-10-31")
    visible = sorted(n for n in os.listdir(f"{scratch_dir}/published-2")
                     if n.endswith(".csv") and not n.startswith("."))
    assert visible == ["Base_Optin_20241031.csv"]
    with open(path, encoding="utf-8") as f:
        assert f.read().strip() == "email,first_name,postal_code"


def test_campaign_audience(spark):
    optin = spark.createDataFrame([(" a@x.test",), ("A@x.test ",), ("b@x.test",), ("gone@x.test",), (None,), ("",), ("@x.test",), ("a@b@x.test",), ("a b@x.test",), ("a\u00a0@x.test",), ("b@x.test\n",), ("\tb@x.test",)], "email string")
    users = spark.createDataFrame([("A@X.TEST", True), ("c@x.test", True), ("b@x.test", False), ("d@x.test", None), ("Gone@x.test", True), (None, True)], "email string, is_email_optin boolean")
    optout = spark.createDataFrame([(" GONE@x.test",), (None,)], "email_optout string")
    day = lambda month, number: dt.datetime(2024, month, number, 23)
    events = spark.createDataFrame([
        ("a@x.test ", day(5, 1), "Shipped", None, None), ("a@x.test", day(6, 30), "Shipped", None, None), ("a@x.test", day(9, 1), "Created", None, None),
        ("C@x.test", dt.datetime(2020, 1, 1), "Shipped", None, None), ("b@x.test", dt.datetime(2021, 1, 1), "Closed", "Delivered", day(1, 1)), (None, day(9, 1), "Shipped", None, None)],
        "recipient_email string, creation_date timestamp_ntz, status string, event_type string, event_date timestamp_ntz")
    got = sorted(tuple(r) for r in campaign_audience(optin, optout, users, events, "2024-10-31 00:00:00").collect())
    assert got == [("A@X.TEST", True, True, dt.date(2024, 6, 30), "3-6 months"), ("B@X.TEST", True, False, dt.date(2021, 1, 1), "6+ months"), ("C@X.TEST", False, True, None, "Prospect")]
    assert campaign_audience(optin.limit(0), optout, users.limit(0), events).count() == 0
