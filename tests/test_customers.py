"""Account flags and recruitment cohorts. E-mails are made up for the tests."""

import datetime as dt

from parcelkit.operators import customers as cu

AS_OF = "2024-10-31 00:00:00"
ACCOUNTS = "account_id long, email string, origine string, estabonneoptinmr boolean, membreactif boolean, datepremiercolis timestamp_ntz"
RECRUITS = "email string, client string, expediteur boolean, destinataire boolean, premiere_activite timestamp_ntz, retour boolean"


def test_account_flags_filters_and_normalises(spark):
    accounts = spark.createDataFrame([
        (1, " a@x.test ", "WEB", True, True, dt.datetime(2024, 1, 1)),
        (2, "A@X.TEST", "web", True, True, dt.datetime(2024, 1, 1)),
        (3, "b@x.test", "WEB", None, True, dt.datetime(2024, 10, 31, 9)),   # after as_of
        (4, "c@x.test", None, None, None, dt.datetime(2024, 1, 1)),         # not active
        (5, "d@x.test", None, None, True, None),                           # no first parcel
    ], ACCOUNTS)
    rows = sorted(tuple(r) for r in cu.account_flags(accounts, AS_OF).collect())
    assert rows == [(False, "A@X.TEST", True), (True, "A@X.TEST", True)]


def test_cohorts_are_disjoint_ranges_of_first_activity(spark):
    accounts = spark.createDataFrame([
        (1, "A@X.TEST", "WEB", True, True, dt.datetime(2024, 1, 1)),
        (2, "A@X.TEST", "SHOP", False, True, dt.datetime(2024, 1, 1)),
    ], ACCOUNTS)
    recruits = spark.createDataFrame([
        ("A@X.TEST", "c", True, False, dt.datetime(2023, 10, 31), False),
        ("B@X.TEST", "c", True, False, dt.datetime(2023, 11, 1), None),
        ("C@X.TEST", "c", True, False, dt.datetime(2024, 11, 1), None),   # after as_of
        ("D@X.TEST", "c", True, False, dt.datetime(2021, 10, 31, 1), None),
    ], RECRUITS)
    rows = cu.activity_cohorts(recruits, accounts, AS_OF).collect()
    a = sorted((r.compte_cree_sur_site, r.estabonneoptinmr) for r in rows if r.email == "A@X.TEST")
    assert a == [(False, False), (True, True)]
    b = [r for r in rows if r.email == "B@X.TEST"][0]
    assert (b.compte_cree_sur_site, b.estabonneoptinmr) == (False, False)
    assert (b.activ_an_1, b.activ_12, b.activ_24, b.activ_36) == (True, True, False, False)
    a0 = [r for r in rows if r.email == "A@X.TEST"][0]
    assert (a0.activ_an_1, a0.activ_12, a0.activ_24, a0.activ_36) == (True, False, True, False)
    d = [r for r in rows if r.email == "D@X.TEST"][0]
    assert (d.activ_12, d.activ_24, d.activ_36) == (False, False, True)
    assert not [r for r in rows if r.email == "C@X.TEST"]
    for r in rows:
        assert sum([r.activ_12, r.activ_24, r.activ_36]) <= 1

    summary = {r.cohort: (r.rows, r.emails, r.optin_emails)
               for r in cu.cohort_summary(cu.activity_cohorts(recruits, accounts, AS_OF)).collect()}
    assert summary == {"activ_an_1": (3, 2, 1), "activ_12": (1, 1, 0), "activ_24": (2, 1, 1),
                       "activ_36": (1, 1, 0)}


def test_segmentation_build_registers_three_session_tables(spark, sf0001):
    from parcelkit.plans import customers as jobs
    from parcelkit.plans import shipments
    counts = {r.table: r.rows for r in jobs.segmentation_database_build(spark, sf0001).collect()}
    assert set(counts) == {"datalake_client", "client", "base_client_email"}
    assert counts["datalake_client"] == spark.table("datalake_client").count() \
        == shipments.shipment_master_build(spark, sf0001).count()
    assert counts["client"] == shipments.handled_shipments(spark, sf0001).count()
    assert counts["base_client_email"] == jobs.customer_activity_cohorts(spark, sf0001).count()
    assert spark.sql("SELECT COUNT(*) AS n FROM client c JOIN datalake_client d USING (idfast)").first().n \
        == counts["client"]
