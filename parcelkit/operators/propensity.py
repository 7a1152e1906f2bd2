"""Propensity scores: next delivery mode, opt-out risk, re-order chance.

Each model follows the same time-split recipe, so no future information leaks
into training:

* features describe each subject as of a cut-off date, from history strictly
  before it;
* the label is what happened in the horizon after the cut-off;
* the model is trained at ``as_of - horizon`` (whose outcome is known by
  ``as_of``) and applied to the features as of ``as_of``.

Features are grouped aggregates (partial aggregation before each shuffle) and
the model is Spark ML logistic regression, trained with distributed gradient
aggregation; no subject's history is ever collected in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF
from parcelkit.functions.dates import months_before, ts
from parcelkit.functions.keys import email_key

_DAY_US = 86_400_000_000.0


def _days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(_DAY_US)


def fit_and_score(train: DataFrame, score: DataFrame, features: list[str], label: str,
                  out: str = "probability") -> DataFrame:
    """Fit a logistic regression on ``train`` and add P(label = 1) to ``score`` as ``out``.

    A missing feature value (no signup date, no web account) counts as 0.
    """
    train = train.fillna(0.0, subset=features)
    score = score.fillna(0.0, subset=features)
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="error")
    model = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100,
                               regParam=0.01, elasticNetParam=0.0, standardization=True)
    fitted = Pipeline(stages=[assembler, model]).fit(
        train.select(*features, F.col(label).cast("double").alias(label)))
    scored = fitted.transform(score)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "probability", "prediction")


# -- next delivery: locker or staffed pickup point -----------------------------

LOCKER, PICKUP = "APM", "PUDO"


def pickup_deliveries(snapshot: DataFrame) -> DataFrame:
    """One row per delivered shipment to a pickup point or locker, with its recipient."""
    return (snapshot.filter((F.col("event_type") == "ParcelDelivered")
                            & F.col("delivery_mode").isin(LOCKER, PICKUP))
            .select(email_key("recipient_email").alias("recipient"), "shipping_id",
                    F.col("delivery_mode").alias("mode"), F.col("event_time").alias("t"))
            .filter(F.col("recipient").isNotNull())
            .groupBy("recipient", "shipping_id")
            .agg(F.min("t").alias("t"), F.min("mode").alias("mode")))


def mode_features(deliveries: DataFrame, cutoff: Column) -> DataFrame:
    past = deliveries.filter(F.col("t") < cutoff)
    last = F.max_by("mode", "t")
    return past.groupBy("recipient").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("mode") == LOCKER).alias("locker_deliveries"),
        F.count_if((F.col("mode") == LOCKER) & (F.col("t") >= F.timestamp_add("DAY", F.lit(-180), cutoff)))
        .alias("recent_locker"),
        F.count_if((F.col("mode") == PICKUP) & (F.col("t") >= F.timestamp_add("DAY", F.lit(-180), cutoff)))
        .alias("recent_pickup"),
        (last == LOCKER).cast("double").alias("last_was_locker"),
        _days(F.max("t"), cutoff).alias("days_since_last"),
    ).withColumn("locker_share", F.col("locker_deliveries") / F.col("deliveries"))


MODE_FEATURES = ["deliveries", "locker_deliveries", "recent_locker", "recent_pickup",
                 "last_was_locker", "days_since_last", "locker_share"]


def next_mode_labels(deliveries: DataFrame, cutoff: Column, horizon_months: int) -> DataFrame:
    """Mode of each recipient's first delivery in [cutoff, cutoff + horizon)."""
    end = F.timestamp_add("MONTH", F.lit(horizon_months), cutoff)
    return (deliveries.filter((F.col("t") >= cutoff) & (F.col("t") < end))
            .groupBy("recipient")
            .agg((F.min_by("mode", F.struct("t", "shipping_id")) == LOCKER).cast("double")
                 .alias("next_is_locker")))


def delivery_mode_preference(snapshot: DataFrame, as_of: str = DEFAULT_AS_OF,
                             horizon_months: int = 6) -> DataFrame:
    """Per recipient with past pickup deliveries: P(next delivery goes to a locker)."""
    deliveries = pickup_deliveries(snapshot)
    train_cut = months_before(as_of, horizon_months)
    train = mode_features(deliveries, train_cut).join(
        next_mode_labels(deliveries, train_cut, horizon_months), "recipient")
    current = mode_features(deliveries, ts(as_of))
    scored = fit_and_score(train, current, MODE_FEATURES, "next_is_locker", "p_locker")
    return scored.select(
        "recipient", "deliveries", "locker_share",
        F.when(F.col("last_was_locker") == 1.0, F.lit("locker")).otherwise(F.lit("pickup_point"))
        .alias("last_mode"),
        "p_locker",
        F.when(F.col("p_locker") >= 0.5, F.lit("locker")).otherwise(F.lit("pickup_point"))
        .alias("predicted_next_mode"))


# -- opt-out risk of opted-in contacts ---------------------------------------------

def _list_date(c: str) -> Column:
    return F.coalesce(F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd")),
                      F.try_to_timestamp(F.col(c), F.lit("dd/MM/yyyy"))).cast("timestamp_ntz")


def _contacts(optin: DataFrame, users: DataFrame, cutoff: Column) -> DataFrame:
    """One row per contact key listed by ``cutoff``, with the list and web-account facts dated before it.

    Listings without a readable date keep their contact but count for nothing.
    """
    dated = F.col("signed").isNotNull()
    listed = (optin.filter(F.col("email").isNotNull())
              .select(email_key("email").alias("key"), _list_date("signup_date").alias("signed"),
                      F.col("source"))
              .filter(~dated | (F.col("signed") < cutoff))
              .groupBy("key")
              .agg(_days(F.min("signed"), cutoff).alias("tenure_days"), F.count("signed").alias("listings"),
                   F.count_distinct(F.when(dated, F.col("source"))).alias("sources"),
                   F.max((dated & (F.col("source") == "site")).cast("int")).alias("from_site")))
    accounts = (users.select(email_key("email").alias("key"), F.col("created_at"))
                .filter(F.col("key").isNotNull() & (F.col("created_at") < cutoff))
                .groupBy("key")
                .agg(F.count("*").alias("accounts"), _days(F.min("created_at"), cutoff).alias("account_days")))
    return listed.join(accounts, "key", "left").fillna(0, subset=["accounts"])


def _optouts(optout: DataFrame) -> DataFrame:
    return (optout.select(email_key("email_optout").alias("key"), _list_date("optout_date").alias("out"))
            .filter(F.col("key").isNotNull())
            .groupBy("key").agg(F.min("out").alias("out"), F.lit(True).alias("opted")))


OPTOUT_FEATURES = ["tenure_days", "listings", "sources", "from_site", "accounts", "account_days"]


def optout_propensity(optin: DataFrame, optout: DataFrame, users: DataFrame,
                      as_of: str = DEFAULT_AS_OF, horizon_months: int = 6) -> DataFrame:
    """Per opted-in contact still subscribed at ``as_of``: P(opt-out within the horizon).

    Contacts whose opt-out has no readable date count as already opted out.
    """
    gone = _optouts(optout)
    train_cut = months_before(as_of, horizon_months)
    train = (_contacts(optin, users, train_cut).join(gone, "key", "left")
             .filter(F.col("opted").isNull() | (F.col("out") >= train_cut))
             .withColumn("opted_out", (F.col("out").isNotNull() & (F.col("out") < ts(as_of)))
                         .cast("double")))
    current = (_contacts(optin, users, ts(as_of)).join(gone, "key", "left")
               .filter(F.col("opted").isNull() | (F.col("out") >= ts(as_of))))
    scored = fit_and_score(train, current, OPTOUT_FEATURES, "opted_out", "p_optout")
    return scored.select(
        F.col("key").alias("email_key"), "listings", "tenure_days", "accounts", "p_optout",
        F.when(F.col("p_optout") >= 0.5, F.lit("high"))
        .when(F.col("p_optout") >= 0.2, F.lit("medium"))
        .otherwise(F.lit("low")).alias("pressure_band"))


# -- re-order chance of web clients ----------------------------------------------

def received_parcels(events: DataFrame) -> DataFrame:
    """One row per (recipient key, parcel id): when it was created, delivered and first seen at a pickup point."""
    return (events.filter(F.col("id").isNotNull())
            .select(email_key("recipient_email").alias("key"), "id", "creation_date",
                    "pickup_point_code", "event_type", "event_date")
            .filter(F.col("key").isNotNull())
            .groupBy("key", "id")
            .agg(F.min("creation_date").alias("created"),
                 F.min(F.when(F.col("event_type") == "Delivered", F.col("event_date"))).alias("delivered"),
                 F.min(F.when(F.col("pickup_point_code").isNotNull(), F.col("event_date"))).alias("pickup")))


REORDER_FEATURES = ["parcels_3m", "parcels_12m", "parcels_all", "days_since_last",
                    "delivered_share", "pickup_share", "account_days"]


def _reorder_features(parcels: DataFrame, users: DataFrame, cutoff: Column) -> DataFrame:
    past = parcels.filter(F.col("created") < cutoff)
    by_then = lambda c: F.coalesce(F.col(c) < cutoff, F.lit(False)).cast("int")
    history = past.groupBy("key").agg(
        F.count_if(F.col("created") >= F.timestamp_add("MONTH", F.lit(-3), cutoff)).alias("parcels_3m"),
        F.count_if(F.col("created") >= F.timestamp_add("MONTH", F.lit(-12), cutoff)).alias("parcels_12m"),
        F.count("*").alias("parcels_all"),
        _days(F.max("created"), cutoff).alias("days_since_last"),
        F.avg(by_then("delivered")).alias("delivered_share"),
        F.avg(by_then("pickup")).alias("pickup_share"))
    people = (users.filter(F.col("created_at") < cutoff)
              .select("id", "email", email_key("email").alias("key"),
                      _days(F.col("created_at"), cutoff).alias("account_days")))
    return people.join(history, "key", "left").fillna(
        0, subset=["parcels_3m", "parcels_12m", "parcels_all", "delivered_share", "pickup_share"]
    ).fillna(10_000.0, subset=["days_since_last"])


def reorder_propensity(users: DataFrame, events: DataFrame, as_of: str = DEFAULT_AS_OF,
                       horizon_months: int = 3) -> DataFrame:
    """Per web account: P(receiving a parcel in the ``horizon_months`` after ``as_of``)."""
    parcels = received_parcels(events)
    train_cut = months_before(as_of, horizon_months)
    label = (parcels.filter((F.col("created") >= train_cut) & (F.col("created") < ts(as_of)))
             .select("key").distinct().withColumn("reordered", F.lit(1.0)))
    train = (_reorder_features(parcels, users, train_cut).join(label, "key", "left")
             .fillna(0.0, subset=["reordered"]))
    current = _reorder_features(parcels, users, ts(as_of))
    scored = fit_and_score(train, current, REORDER_FEATURES, "reordered", "p_reorder")
    return scored.select("id", "email", "parcels_12m", "days_since_last", "p_reorder")
