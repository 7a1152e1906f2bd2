"""Announcement parsing, phone cleaning, shipment master and first handovers.

All documents, e-mails and phone numbers below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from parcelkit.functions.phones import normalize_phone, plausible_phone
from parcelkit.operators import shipments as sh

AS_OF = "2024-10-31 00:00:00"


def announcement(id_, date, brand="X1", number=None, retailer="E1", lirem=None, **extra):
    doc = {"codeMarque": brand, "numeroExpedition": number or f"N{id_}", "idExpedition": id_,
           "codeEnseigne": retailer, "dateAnnonce": date, "lirem": lirem,
           "expediteur": {"email": "s@example.test", "telephone1": "06 12 34 56 78", "telephone2": None,
                          "adresse": {"codePostal": "01000", "pays": "FR"}},
           "destinataire": {"email": " r@example.test ", "telephone1": None, "telephone2": None,
                            "adresse": {"codePostal": "75001"}},
           "livraison": {"mode": "REL", "pays": "FR"}}
    doc.update(extra)
    return json.dumps(doc)


def landed(spark, docs):
    rows = [(d, dt.datetime(2024, 1, 1)) for d in docs]
    return spark.createDataFrame(rows, "json string, ingested_at timestamp_ntz")


def test_invalid_documents_are_dropped(spark):
    docs = [
        announcement("1", "2024-05-01T10:00:00"),
        announcement("2", "2024-05-01T10:00:00", brand=None),          # JSON null
        json.dumps({"numeroExpedition": "N3", "idExpedition": "3",     # missing key
                    "dateAnnonce": "2024-05-01T10:00:00"}),
        announcement("4", "2024-05-01T10:00:00")[:40],                  # truncated
        announcement("5", "01/05/2024 10:00"),                          # unparseable date
        "[1, 2]",                                                       # not an object
    ]
    out = sh.flatten_announcements(landed(spark, docs), AS_OF).select("idfast").collect()
    assert [r.idfast for r in out] == ["1"]
    reasons = [r.reject_reason for r in sh.validate_announcements(landed(spark, docs)).collect()]
    assert sorted(reasons, key=str) == [None, "bad_date", "missing_key", "missing_key",
                                        "unparseable", "unparseable"]


def test_json_number_id_and_date_formats(spark):
    docs = [announcement(42, "2024-05-01T10:00:00.123456789Z"),
            announcement("43", "2024-05-01 10:00:00")]
    rows = {r.idfast: r.dateannonce for r in sh.flatten_announcements(landed(spark, docs), AS_OF).collect()}
    assert rows == {"42": dt.datetime(2024, 5, 1, 10, 0, 0, 123456),
                    "43": dt.datetime(2024, 5, 1, 10, 0, 0)}


def test_window_is_applied_before_choosing_the_newest(spark):
    docs = [announcement("7", "2024-10-01T08:00:00", retailer="A"),
            announcement("7", "2024-10-20T08:00:00", retailer="B"),
            announcement("7", "2024-11-05T08:00:00", retailer="C")]
    (row,) = sh.shipment_master(landed(spark, docs), AS_OF).collect()
    assert row.codeenseigne == "B"
    assert row.date_dpc_fk == "20241020"
    assert row.email_destinataire == "R@EXAMPLE.TEST"
    assert row.point_remise == "N/A"
    assert row.clientoriginetech == "X1B"


def test_ties_go_to_the_smallest_columns_nulls_last(spark):
    docs = [announcement("8", "2024-10-01T08:00:00", retailer=None),
            announcement("8", "2024-10-01T08:00:00", retailer="Z"),
            announcement("8", "2024-10-01T08:00:00", retailer="M")]
    (row,) = sh.shipment_master(landed(spark, docs), AS_OF).collect()
    assert row.codeenseigne == "M"


def test_announcement_window_compares_dates(spark):
    docs = [announcement("1", "2020-10-31T09:00:00"), announcement("2", "2024-10-31T09:00:00"),
            announcement("3", "2020-11-01T00:00:00")]
    ids = sorted(r.idfast for r in sh.flatten_announcements(landed(spark, docs), AS_OF).collect())
    assert ids == ["2", "3"]


@pytest.mark.parametrize("t1,t2,expected", [
    ("06 12.34 56 78", None, "0612345678"),
    (None, "0612", None),
    ("0600000000", None, "0600000000"),
    ("0600000000", "0700000000", None),
    ("0600000000", "0712345678", "0600000000"),
    ("0612345678", "", None),
    (None, None, None),
    ("abcdef", None, "abcdef"),
    ("0600+5", "0700-5", None),
    ("0600+5", "0700-6", "0600+5"),
    ("0600-0", "0700+00", None),
    ("0612", "0613", None),
    ("06123", "07001", "06123"),
])
def test_phone_plausibility(spark, t1, t2, expected):
    df = spark.createDataFrame([(t1, t2)], "a string, b string")
    a, b = normalize_phone(df["a"]), normalize_phone(df["b"])
    (row,) = df.select(plausible_phone(a, b).alias("p")).collect()
    assert row.p == expected


def events(spark, rows):
    docs = [json.dumps({"expedition": {"idExpedition": i}, "code": c, "date": d}) for i, c, d in rows]
    return landed(spark, docs)


def test_first_handover_window_applies_after_the_minimum(spark):
    ev = events(spark, [
        ("1", "PEC", "2020-10-31T09:00:00"),   # in: after as_of - 4y at midnight
        ("2", "PEC", "2024-10-31T09:00:00"),   # out: after as_of
        ("3", "PEC", "2019-05-01T00:00:00"),   # first PEC too old ...
        ("3", "PEC", "2023-05-01T00:00:00"),   # ... so the later one does not count
        ("4", "pec", "2023-05-01T00:00:00"),   # code is case sensitive
        ("5", "PEC", None),                    # no date
        (6, "PEC", "2023-05-01T00:00:00Z"),    # JSON number id
    ])
    got = {r.id_expedition: r.date_premier_pec for r in sh.first_handover(ev, AS_OF).collect()}
    assert got == {"1": dt.datetime(2020, 10, 31, 9), "6": dt.datetime(2023, 5, 1)}


def test_handled_and_not_handed_over(spark):
    master = sh.shipment_master(landed(spark, [announcement("1", "2024-05-01T00:00:00"),
                                               announcement("2", "2024-05-01T00:00:00"),
                                               announcement("3", "2024-05-01T00:00:00")]), AS_OF)
    ev = events(spark, [("1", "PEC", "2024-05-02T00:00:00"), ("2", "PEC", None), ("9", "PEC", "2024-05-02T00:00:00")])
    handled = sh.handled_shipments(master, sh.first_handover(ev, AS_OF))
    assert [r.idfast for r in handled.collect()] == ["1"]
    assert handled.columns == sh.MASTER_COLUMNS + ["id_expedition", "date_premier_pec"]
    missing = sorted(r.idfast for r in sh.not_handed_over(master, ev).collect())
    assert missing == ["3"]


def test_master_keeps_one_row_per_shipment_whatever_the_partitioning(spark):
    docs = [announcement(str(i % 5), f"2024-0{1 + i % 9}-01T00:00:00", retailer=f"E{i}") for i in range(40)]
    raw = landed(spark, docs)
    a = sorted(sh.shipment_master(raw, AS_OF).collect())
    b = sorted(sh.shipment_master(raw.repartition(7), AS_OF).collect())
    assert a == b and len(a) == 5


def test_parse_happens_once_per_document(spark):
    plan = sh.valid_announcements(landed(spark, [announcement("1", "2024-05-01T00:00:00")]))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("parseJson") == 1


def test_quarantine_job_routes_rows_in_one_write(spark, sf0001, scratch_dir):
    from parcelkit.plans import shipments as jobs
    out = f"{scratch_dir}/checks"
    every = jobs.announcement_validation_quarantine(spark, sf0001, out_dir=out)
    valid = jobs.valid_announcements_table(spark, out)
    rejected = jobs.quarantine_table(spark, out)
    assert valid.count() + rejected.count() == every.count()
    assert rejected.filter("reject_reason IS NULL").count() == 0
    assert valid.columns == ["json", "ingested_at"]
