"""Propensity models judged on outcomes they did not see.

The models are trained at an earlier cut-off and scored at ``CUTOFF``; the
outcomes after ``CUTOFF`` (present in the tables, unseen by the models) are
the held-out labels.
"""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from parcelkit.functions.dates import ts
from parcelkit.functions.keys import email_key
from parcelkit.operators import mode_evaluation as me
from parcelkit.operators import propensity as pm
from parcelkit.plans.propensity import delivery_mode_preference_evaluation
from parcelkit.sources.tables import read_table

CUTOFF = "2024-07-31 00:00:00"


def test_reorder_scores_rank_future_receivers_above_others(spark, sf001):
    users = read_table(spark, sf001, "web_users")
    events = read_table(spark, sf001, "parcel_events")
    scored = pm.reorder_propensity(users, events, CUTOFF, 3)
    future = (pm.received_parcels(events)
              .filter((F.col("created") >= ts(CUTOFF))
                      & (F.col("created") < F.timestamp_add("MONTH", F.lit(3), ts(CUTOFF))))
              .select("key").distinct().withColumn("y", F.lit(1.0)))
    judged = (scored.withColumn("key", email_key("email")).join(future, "key", "left")
              .fillna(0.0, subset=["y"]))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_reorder", labelCol="y").evaluate(judged)
    assert auc > 0.55, auc


def test_next_mode_predictions_are_probabilities_with_consistent_labels(spark, sf001):
    snapshot = read_table(spark, sf001, "parcel_snapshot")
    scored = pm.delivery_mode_preference(snapshot, CUTOFF)
    bad = scored.filter((F.col("p_locker") < 0) | (F.col("p_locker") > 1)
                        | ((F.col("p_locker") >= 0.5) != (F.col("predicted_next_mode") == "locker")))
    assert bad.count() == 0
    future = pm.next_mode_labels(pm.pickup_deliveries(snapshot), ts(CUTOFF), 6)
    judged = scored.join(future, "recipient")
    assert judged.count() > 0


def test_optout_scores_cover_only_subscribed_contacts(spark, sf001):
    optin, optout = read_table(spark, sf001, "optin"), read_table(spark, sf001, "optout")
    scored = pm.optout_propensity(optin, optout, read_table(spark, sf001, "web_users"))
    when = F.try_to_timestamp("optout_date", F.lit("yyyy-MM-dd")).cast("timestamp_ntz")
    gone = (optout.filter(when.isNull() | (when < ts("2024-10-31 00:00:00")))
            .select(email_key("email_optout").alias("email_key")).distinct())
    assert scored.join(gone, "email_key").count() == 0
    assert scored.select("email_key").distinct().count() == scored.count()
    assert os.environ.get("TEST_DATA_DIR")


def test_cases_know_only_earlier_deliveries(spark):
    draw = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    rows = [(draw.randrange(6), f"d{k}", start + dt.timedelta(hours=12 * draw.randrange(200)), draw.choice(["APM", "PUDO", "PUDO", "HOME"])) for k in range(300)]
    table = spark.createDataFrame(rows + rows[:20], "recipient_id bigint, delivery_id string, delivered_at timestamp_ntz, delivery_mode string")
    wanted = []
    used = [r for r in rows if r[3] != "HOME"]
    for who, _, at, mode in used:
        past = [(r[3] == "APM", (at - r[2]) / dt.timedelta(days=1)) for r in used if r[0] == who and r[2] < at]
        odds = lambda life: math.log((sum(2 ** (-age / life) for apm, age in past if apm) + 0.5) / (sum(2 ** (-age / life) for apm, age in past if not apm) + 0.5))
        if past:
            wanted.append((at, int(mode == "APM"), odds(math.inf), odds(30), odds(180)))
    found = sorted(map(tuple, me.mode_cases(table, "2024-02-01 00:00:00").collect()))
    assert len(found) == len(wanted)
    assert all(a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], abs=1e-6) for a, b in zip(found, sorted(wanted)))


def test_monthly_quality_equals_all_pairs(spark):
    draw = random.Random(2)
    rows = [(f"2024-0{draw.randint(1, 3)}", draw.randint(0, 1), draw.randint(0, 9) / 10) for _ in range(300)] + [("2024-04", 1, 0.9), ("2024-05", 1, None)]
    found = {r["month"]: r for r in me.monthly_quality(spark.createDataFrame(rows, "month string, locker int, score double")).collect()}
    for month in ("2024-01", "2024-02", "2024-03"):
        own = [r for r in rows if r[0] == month]
        pairs = [(a[2] > b[2]) + (a[2] == b[2]) / 2 for a in own for b in own if a[1] > b[1]]
        assert found[month]["auc"] == pytest.approx(sum(pairs) / len(pairs))
        assert found[month]["accuracy"] == pytest.approx(sum((r[2] >= 0.5) == r[1] for r in own) / len(own))
    assert (found["2024-04"]["auc"], found["2024-04"]["accuracy"], found["2024-05"]["accuracy"], found["2024-05"]["cases"]) == (None, 1.0, None, 1)


def test_mode_model_ranks_lockers_above_staffed_points(spark):
    found = delivery_mode_preference_evaluation(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).collect()
    early = [r for r in found if r["month"] < "2024-05" and r["cases"] >= 400]
    assert early and all(r["auc"] >= 0.7 for r in early)
    untrained = delivery_mode_preference_evaluation(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "2000-01-01 00:00:00").collect()
    assert untrained and all(r["auc"] is r["accuracy"] is None for r in untrained)


def test_models_use_no_fact_from_after_the_cutoff(spark, sf0001):
    cut = ts(CUTOFF)
    optin, users, events = (read_table(spark, sf0001, name) for name in ("optin", "web_users", "parcel_events"))
    signed = F.coalesce(F.try_to_timestamp("signup_date", F.lit("yyyy-MM-dd")), F.try_to_timestamp("signup_date", F.lit("dd/MM/yyyy"))).cast("timestamp_ntz")
    known_then = optin.filter(signed.isNull() | (signed < cut)), users.filter(F.col("created_at") < cut), events.filter(F.col("event_date") < cut)
    now, then = pm._contacts(optin, users, cut), pm._contacts(*known_then[:2], cut)
    assert now.count() > 0 and now.exceptAll(then).isEmpty() and then.exceptAll(now).isEmpty()
    features = lambda rows, people: pm._reorder_features(pm.received_parcels(rows), people, cut).select("id", "delivered_share", "pickup_share")
    late = events.withColumn("event_type", F.when(F.col("event_date") >= cut, F.lit("Delivered")).otherwise(F.col("event_type")))
    assert features(late, users).exceptAll(features(events, known_then[1])).isEmpty()
