"""Master history, journeys, recruitment, retention and erasure.

All documents and addresses below are made up for the tests.
"""

import datetime as dt
import json
import uuid

import pytest

from parcelkit.operators import customers, erasure, journeys, retention
from parcelkit.operators import shipments as sh
from parcelkit.plans import customers as customer_jobs
from parcelkit.plans import privacy
from parcelkit.plans import shipments as jobs
from parcelkit.sources import tables
from tests.test_shipments import announcement, landed


def at(day, hour=0):
    return dt.datetime(2024, 5, day, hour)


def scan(id_, code, date, **more):
    return json.dumps({"expedition": {"idExpedition": id_}, "code": code, "date": date, **more})


SCANS = [
    scan("1", "PEC", "2024-05-02T00:00:00", site="B"), scan("1", "PEC", "2024-05-01T12:00:00", site="A"), scan("1", "PEC", "2024-05-01T12:00:00", site="A"),
    scan("1", "PEC", "2024-05-01T12:00:00"), scan("1", "LIV", "2024-05-03T00:00:00", site="B"), scan("1", "liv", "2024-05-01T00:00:00"),
    scan(2, "PEC", "2024-05-01T00:00:00", site=None), scan(2, "TRA", "2024-05-02T00:00:00", site="D"), scan(2, "TRA", "2024-05-02T00:00:00", site="C"), scan(2, "RET", None),
    scan("3", "PEC", "2024-05-01T00:00:00"), scan("3", "LIV", "2024-10-31T00:00:01"), scan(None, "PEC", "2024-05-01T00:00:00"), "{",
]


def test_journeys(spark):
    rows = {r["id_expedition"]: r for r in journeys.shipment_journeys(landed(spark, SCANS)).collect()}
    assert set(rows) == {"1", "2", "3"}
    assert tuple(rows["1"])[1:] == (at(1, 12), at(3), None, 5, 2, 36.0)
    assert tuple(rows["2"])[1:] == (at(1), None, None, 3, 2, None)


def test_lost_shipments(spark):
    master = sh.shipment_master(landed(spark, [announcement(k, "2024-05-01T00:00:00") for k in "123"]))
    handled = sh.handled_shipments(master, sh.first_handover(landed(spark, SCANS)))
    found = journeys.lost_shipments(handled, landed(spark, SCANS), "2024-10-31 00:00:00", 10).collect()
    assert {r["idfast"]: (r["last_seen"], r["last_site"], r["days_missing"]) for r in found} == {"2": (at(2), "C", 182), "3": (at(1), None, 183)}
    assert journeys.lost_shipments(handled, landed(spark, SCANS), "2024-05-10 00:00:00", 10).count() == 0


def test_master_history(spark):
    docs = [announcement("1", "2024-05-01T00:00:00", retailer="E1")] * 2 + [announcement("1", "2024-05-03T00:00:00", retailer=r) for r in (None, "E3", "E2")] + [announcement("2", "2024-05-01T00:00:00")]
    rows = sh.master_history(landed(spark, docs)).orderBy("idfast", "version").collect()
    assert [(r["idfast"], r["codeenseigne"], r["version"], r["valid_from"], r["valid_to"]) for r in rows] == [
        ("1", "E1", 1, at(1), at(3)), ("1", None, 2, at(3), at(3)), ("1", "E3", 3, at(3), at(3)), ("1", "E2", 4, at(3), None), ("2", "E1", 1, at(1), None)]


def test_current_history_is_the_master(spark, sf001, scratch_dir):
    history = jobs.shipment_master_history(spark, sf001, out_dir=f"{scratch_dir}/history")
    current = history.filter("valid_to is null").drop("version", "valid_from", "valid_to")
    master = jobs.shipment_master_build(spark, sf001, out_dir=f"{scratch_dir}/master")
    assert current.exceptAll(master).isEmpty() and master.exceptAll(current).isEmpty() and current.count() < history.count()


def test_recruitment(spark):
    handled = spark.createDataFrame([("1", " a@x.test ", "B@X.TEST", at(3)), ("2", "b@x.test", "B@X.TEST", at(2)), ("3", None, "", at(1)), ("4", "c@x.test", None, at(5))],
                                    "idfast string, email_expediteur string, email_destinataire string, date_premier_pec timestamp_ntz")
    events = landed(spark, [scan(2, "RET", None), scan(2, "RET", None), scan("4", "ret", None)])
    found = customers.recruitment(handled, events)
    assert sorted(map(tuple, found.collect())) == [("A@X.TEST", True, False, at(3), False), ("B@X.TEST", True, True, at(2), True), ("C@X.TEST", True, False, at(5), False)]
    accounts = spark.createDataFrame([("b@x.test", "WEB", True, True, at(1))], "email string, origine string, estabonneoptinmr boolean, membreactif boolean, datepremiercolis timestamp_ntz")
    cohorts = {r["email"]: r for r in customers.activity_cohorts(found, accounts).collect()}
    assert len(cohorts) == 3 and cohorts["B@X.TEST"]["compte_cree_sur_site"] and cohorts["B@X.TEST"]["activ_12"] and cohorts["B@X.TEST"]["client"] is None


def test_jobs_read_and_write_catalog_tables(spark, sf0001):
    schema = f"lake_{uuid.uuid4().hex}"
    source = tables.register_tables(spark, sf0001, schema)
    built = customer_jobs.customer_recruitment_build(spark, source, table=f"{schema}.recruitment")
    assert tables.read_table(spark, source, "recruitment", built.columns).exceptAll(customer_jobs.customer_recruitment_build(spark, sf0001, table=f"{schema}.again")).isEmpty()
    assert built.count() == spark.table(f"{schema}.again").count() > 0
    assert jobs.announcement_flatten(spark, source).count() == jobs.announcement_flatten(spark, sf0001).count()
    with pytest.raises(Exception, match="exists"):
        tables.save_table(built, f"{schema}.recruitment")


def test_retention(spark):
    month = lambda year, m: dt.datetime(year, m, 28)
    rows = [(" a@x.test", "Shipped", month(2024, 8)), ("A@X.test", "Shipped", month(2024, 8)), ("A@X.TEST", "Shipped", month(2024, 10)), ("b@x.test", "Shipped", month(2024, 8)),
            ("b@x.test", "Shipped", month(2024, 11)), ("c@x.test", "shipped", month(2024, 9)), ("d@x.test", "Shipped", None), (" ", "Shipped", month(2024, 9)), ("e@x.test", "Shipped", month(2023, 12))]
    found = retention.recipient_retention(spark.createDataFrame(rows, "recipient_email string, status string, creation_date timestamp_ntz")).collect()
    assert sorted(tuple(r) for r in found if r["cohort"] != "2023-12") == [("2024-08", 0, 2, 2, 100.0), ("2024-08", 1, 2, 0, 0.0), ("2024-08", 2, 2, 1, 50.0)]
    assert sorted(r["months_since"] for r in found if r["cohort"] == "2023-12") == list(range(11))


def test_erasure(spark, sf0001, scratch_dir):
    first = {r["table_name"]: r for r in privacy.personal_data_erasure(spark, sf0001, out_dir=f"{scratch_dir}/first").collect()}
    assert set(first) == set(erasure.ADDRESSES)
    people = {" ".join(r["email_optout"].split(" ")).strip(" ").upper() for r in spark.read.parquet(f"{sf0001}/optout.parquet").filter("channel = 'rgpd' and email_optout is not null").collect()} - {""}
    for name, fields in erasure.ADDRESSES.items():
        before = spark.read.parquet(f"{sf0001}/{name}.parquet")
        assert first[name]["rows"] == before.count()
        assert spark.read.parquet(f"{scratch_dir}/first/{name}.parquet").schema == before.schema
        if name != "announcements":
            held = [(r[0] or "").strip(" ").upper() for r in before.select(fields[0]).collect()]
            assert (first[name]["erased_rows"], first[name]["people"]) == (sum(x in people for x in held), len(people & set(held)))
    assert sum(r["erased_rows"] for r in first.values()) > 0
    again = privacy.personal_data_erasure(spark, f"{scratch_dir}/first", out_dir=f"{scratch_dir}/second").collect()
    assert all(r["erased_rows"] == r["people"] == 0 and r["rows"] == first[r["table_name"]]["rows"] - first[r["table_name"]]["erased_rows"] for r in again)


def test_erasure_reads_both_parties_of_a_document(spark):
    docs = [announcement(k, "2024-05-01T00:00:00", expediteur={"email": a}, destinataire={"email": b}) for k, a, b in (("1", " a@x.test", None), ("2", "b@x.test", "A@x.test"), ("3", None, None))] + ["{"]
    table, people = landed(spark, docs), spark.createDataFrame([("A@X.TEST",)], "person string")
    kept = erasure.without(table, "announcements", people)
    assert [r["json"] for r in kept.collect()] == docs[2:] and kept.columns == table.columns
    assert erasure.people_in(table, "announcements", people).count() == 1
