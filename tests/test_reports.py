"""Share reports, label bands, web-user profile, order statistics, identities.

Rows are made up for the tests.
"""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from parcelkit.operators import identity, labels, quantiles, web_users

AS_OF = "2024-10-31 00:00:00"
SNAPSHOT = ("shipping_id string, event_type string, event_country string, delivery_mode string, "
            "first_event_date timestamp_ntz, recipient_email string, recipient_postal_code string, "
            "recipient_country string, sender_postal_code string, sender_country string, "
            "sender_city string, event_time timestamp_ntz")
RECENT = dt.datetime(2024, 1, 1)


def snap(spark, rows):
    full = [(s, e, "FR", m, RECENT, mail, zp, "FR", szp, "FR", city, RECENT)
            for s, e, m, mail, zp, szp, city in rows]
    return spark.createDataFrame(full, SNAPSHOT)


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (5, 0)], "n long, t long")
    from parcelkit.functions.shares import percent, ratio
    got = [r.p for r in df.select(percent(F.col("n"), F.col("t")).alias("p")).collect()]
    assert got == [1.01, 33.33, 66.67, None]
    assert [r.q for r in df.select(ratio(F.col("n"), F.col("t")).alias("q")).collect()] == [0.0, 0.3, 0.7, None]


PARCELS = ("numero_colis string, id_utilisateur long, email_expediteur string, marque string, "
           "code_client string, date_creation timestamp_ntz")
USERS = "id long, email string, est_pro boolean"


def test_label_bands_pair_count_and_by_parcel(spark):
    may, june = dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 3)
    parcels = spark.createDataFrame([
        ("P1", 7, "s@x.test", "X1", "CANAL_WEB", may),
        ("P2", 7, "s@x.test", "X2", "PARTENAIRE_Y", may),
        ("P3", 7, "s@x.test", "X1", "CANAL_WEB", june),
        ("P4", 8, "S@X.TEST", "X1", "CANAL_WEB", may),       # other case: another sender
        ("P5", 9, "pro@x.test", "X1", "CANAL_WEB", may),     # professional
    ], PARCELS)
    users = spark.createDataFrame([(7, "s@x.test", False), (8, "S@X.TEST", None), (9, "pro@x.test", True)], USERS)
    pairs = {(r.annee, r.mois, r.email_expediteur): r.segment_etiquettes
             for r in labels.monthly_label_segments(parcels, users).collect()}
    assert pairs == {(2024, 5, "s@x.test"): "4 à 8 étiquettes", (2024, 6, "s@x.test"): "3 étiquettes"}
    own = {(r.annee, r.mois, r.email_expediteur): r.segment_etiquettes
           for r in labels.monthly_label_segments_by_parcel(parcels, users).collect()}
    assert own == {(2024, 5, "s@x.test"): "2 étiquettes", (2024, 6, "s@x.test"): "1 étiquette"}


def test_top_senders_ranks_by_count_then_id(spark):
    t = dt.datetime(2024, 6, 1)
    parcels = spark.createDataFrame(
        [(str(i), uid, None, None, None, t) for i, uid in enumerate([3, 3, 1, 1, 2])], PARCELS)
    got = [tuple(r) for r in labels.top_senders(parcels, AS_OF, k=2).collect()]
    assert got == [(1, 1, 2), (2, 3, 2)]


def users_df(spark, rows):
    schema = ("id long, title string, last_name string, first_name string, email string, phone string, "
              "language string, is_inactive boolean, business_id long, est_pro boolean, "
              "favorite_pickup_code string, billing_address struct<id:long,postal_code:string,country_code:string>, "
              "is_email_optin boolean, created_at timestamp_ntz")
    full = [(i, title, "L", "F", mail, None, lang, None, biz, False, fav, addr, True, dt.datetime(2020, 1, 1))
            for i, title, mail, lang, biz, fav, addr in rows]
    return spark.createDataFrame(full, schema)


def test_web_user_segments(spark):
    fr = (1, "75001", "FR")
    users = users_df(spark, [
        (1, "", "A@x.test", "en", None, "FR-1", fr),          # favourite listed as PUDO and LOCKER
        (2, "mr", "b@x.test", "Afrikaans", 5, None, None),    # %FR% matches, business account
        (3, "mme", "c@x.test", "fr", None, None, (2, "1000", "BE")),   # billed abroad
        (4, "m.", "d@x.test", "fr", None, None, fr),          # no events: prospect
        (5, "m.", "e@x.test", "fr", None, None, fr),
        (6, "m.", "f@x.test", "fr", None, None, fr),
    ])
    events = spark.createDataFrame([
        (10, " a@X.test", dt.datetime(2024, 8, 1), "Shipped", "Created", dt.datetime(2024, 8, 1), "FR-1", "FR-2"),
        (11, "b@x.test", dt.datetime(2024, 10, 20), "Created", "Delivered", dt.datetime(2024, 10, 21), None, None),
        (12, "e@x.test", dt.datetime(2024, 4, 30), "Shipped", "Created", dt.datetime(2024, 4, 30), None, None),
        (13, "f@x.test", dt.datetime(2023, 10, 1), "Shipped", "Created", dt.datetime(2023, 10, 1), None, None),
        (14, "c@x.test", dt.datetime(2024, 8, 1), "Shipped", "Created", dt.datetime(2024, 8, 1), None, None),
    ], "id long, recipient_email string, creation_date timestamp_ntz, status string, event_type string, "
       "event_date timestamp_ntz, pickup_point_code string, delivery_point_code string")
    locations = spark.createDataFrame(
        [("FR", "1", "PUDO"), ("FR", "1", "LOCKER"), ("FR", "2", "LOCKER"), ("FR", "2", "LOCKER")],
        "country string, code string, type string").withColumn("name", F.lit(None).cast("string")) \
        .withColumn("postal_code", F.lit(None).cast("string"))
    rows = web_users.web_user_segments(users, events, locations, AS_OF).collect()
    by = {}
    for r in rows:
        by.setdefault(r.id, []).append(r)
    assert sorted(by) == [1, 2, 5, 6]
    assert sorted(r.favorite_pickup_type for r in by[1]) == ["LOCKER", "PUDO"]
    one = by[1][0]
    assert (one.civility, one.email, one.user_type) == (None, "a@x.test", "Client")
    assert (one.has_dropped_in_locker, one.has_dropped_in_pudo, one.has_sent_to_locker,
            one.has_sent_to_pudo) == (True, True, True, False)
    assert (one.usage_recency_segment, one.active_optin_12mo) == ("less than 3 months", True)
    two = by[2][0]
    assert (two.civility, two.is_business_account, two.active_optin_12mo) == ("MR", True, False)
    assert by[5][0].usage_recency_segment == "6+ months"      # 30 Apr -> 31 Oct is 6 months
    assert (by[6][0].usage_recency_segment, by[6][0].active_optin_12mo) == ("6+ months", True)

    with_prospects = web_users.web_user_segments(users, events, locations, AS_OF, keep_prospects=True)
    four = [r for r in with_prospects.collect() if r.id == 4][0]
    assert (four.user_type, four.usage_recency_segment, four.has_dropped_in_locker,
            four.last_parcel_date, four.active_optin_12mo) == ("Prospect", "Prospect", False, None, False)


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_median_matches_a_sort(spark, seed):
    rnd = random.Random(seed)
    rows = [(g, rnd.randint(-10**12, 10**12)) for g in "abc" for _ in range(rnd.randint(1, 300))]
    rows += [("d", 5), ("d", 5), ("e", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in quantiles.exact_median(df, ["g"], "v").collect()}
    for g in {g for g, _ in rows}:
        values = [v for k, v in rows if k == g]
        assert got[g] == pytest.approx(float(statistics.median(values)), rel=1e-12)


def brute_force_identities(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for e, p in pairs:
        a, b = find(("e", e)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = {}
    for e, _ in pairs:
        groups.setdefault(find(("e", e)), set()).add(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_identity_links_match_union_find(spark):
    rnd = random.Random(3)
    pairs = {(f"E{rnd.randint(0, 60)}", f"P{rnd.randint(0, 45)}") for _ in range(80)}
    pairs |= {(f"C{i}", f"Q{i}") for i in range(8)} | {(f"C{i + 1}", f"Q{i}") for i in range(8)}  # a chain
    pairs |= {(f"H{i}", "0600000000") for i in range(30)}   # one placeholder number shared widely
    links = spark.createDataFrame(sorted(pairs), "email string, phone string")
    labels_ = identity.connected_labels(links)
    sizes = labels_.groupBy("label").count()
    got = {r.email: (r.label, r["count"]) for r in labels_.join(sizes, "label").collect()}
    assert got == brute_force_identities(pairs)


def test_approximate_delay_quantiles_are_within_one_percent_of_rank(spark):
    from parcelkit.operators.handover import approx_delay_quantiles
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = [("X1", base, base + dt.timedelta(seconds=rnd.randint(-50_000, 500_000))) for _ in range(5000)]
    handled = spark.createDataFrame(rows, "marquetech string, dateannonce timestamp_ntz, date_premier_pec timestamp_ntz")
    (got,) = approx_delay_quantiles(handled).collect()
    delays = sorted((p - a).total_seconds() / 3600 for _, a, p in rows)
    n = len(delays)
    assert got.shipments == n
    for q, value in ((0.5, got.p50_delay_hours), (0.9, got.p90_delay_hours)):
        exact_rank = -(-int(q * n * 1000) // 1000)
        ranks = [i + 1 for i, d in enumerate(delays) if d == pytest.approx(value, abs=1e-9)]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_reports_read_a_written_master(spark, sf0001, scratch_dir):
    from parcelkit.plans import shipments as jobs
    path = f"{scratch_dir}/master"
    jobs.shipment_master_build(spark, sf0001, out_dir=path)
    for job in (jobs.phone_quality_by_brand, jobs.handover_rate_by_retailer, jobs.announced_not_handed_over, jobs.shipment_status_funnel):
        found, expected = job(spark, sf0001, master=path), job(spark, sf0001)
        assert not [f for f in found.inputFiles() if "announcements" in f]
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
