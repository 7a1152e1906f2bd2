"""Marketing profile of web users, and pickup-point usage.

Parcel events are the largest input and one returns-hub address holds a large
share of them. They are therefore filtered, tagged with pickup types and
reduced to one row per normalised e-mail (flags are ``bool_or``, the last
parcel a ``max``; all combine map-side) *before* meeting the users. Every
aggregate is a maximum or an existence test, so pre-aggregating gives the same
result as grouping after the join.

The pickup-point lookup is a fixed-size dimension (distinct code/type pairs);
Catalyst broadcasts it when its measured size is under the broadcast
threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF
from parcelkit.functions.dates import months_before, ts, whole_months_between
from parcelkit.functions.keys import email_key, location_code

PICKUP_TYPES = ("PUDO", "LOCKER")

SEGMENT_COLUMNS = [
    "id", "civility", "last_name", "first_name", "email", "phone", "language", "user_type",
    "postal_code", "country_code", "is_active", "is_business_account", "favorite_pickup_code",
    "favorite_pickup_type", "has_dropped_in_locker", "has_dropped_in_pudo", "has_sent_to_locker",
    "has_sent_to_pudo", "last_parcel_date", "usage_recency_segment", "active_optin_12mo",
]


def pickup_point_lookup(locations: DataFrame, types: Sequence[str] = PICKUP_TYPES) -> DataFrame:
    """Distinct (location_code, pickup_type) for the given point types."""
    return (locations.filter(F.col("type").isin(list(types)))
            .select(location_code("country", "code").alias("location_code"),
                    F.col("type").alias("pickup_type"))
            .distinct())


def pickup_point_activity(events: DataFrame, locations: DataFrame, as_of: str = DEFAULT_AS_OF,
                          months: int = 36) -> DataFrame:
    """Distinct parcels dropped at and delivered to each pickup point.

    Events with an id created in the last ``months``; codes compared exactly.
    Each event contributes two (role, code, id) rows, distinct counts are taken
    per (role, code), and the two roles are put side by side per point.
    """
    recent = events.filter(F.col("id").isNotNull()
                           & (F.col("creation_date") >= months_before(as_of, months)))
    roles = recent.select(
        "id",
        F.explode(F.array(
            F.struct(F.lit("dropped").alias("role"), F.col("pickup_point_code").alias("code")),
            F.struct(F.lit("delivered").alias("role"), F.col("delivery_point_code").alias("code")),
        )).alias("r"),
    ).select("id", "r.role", "r.code").filter(F.col("code").isNotNull())
    counts = roles.groupBy("code").agg(
        F.count_distinct(F.when(F.col("role") == "dropped", F.col("id"))).alias("dropped_parcels"),
        F.count_distinct(F.when(F.col("role") == "delivered", F.col("id"))).alias("delivered_parcels"),
    )
    lookup = pickup_point_lookup(locations)
    return lookup.join(counts, lookup["location_code"] == counts["code"], "left").select(
        "location_code", "pickup_type",
        F.coalesce("dropped_parcels", F.lit(0)).cast("bigint").alias("dropped_parcels"),
        F.coalesce("delivered_parcels", F.lit(0)).cast("bigint").alias("delivered_parcels"),
    )


def eligible_users(users: DataFrame) -> DataFrame:
    """Opted-in users billed in France, or with no billing country and a French language."""
    country = F.col("billing_address.country_code")
    french = (country == "FR") | (country.isNull() & F.upper("language").contains("FR"))
    return users.filter((F.col("is_email_optin") == F.lit(True)) & F.coalesce(french, F.lit(False)))


def kept_events(events: DataFrame, as_of: str = DEFAULT_AS_OF, months: int = 36) -> DataFrame:
    """Events shipped, or delivered, in the last ``months``."""
    w = months_before(as_of, months)
    return events.filter(((F.col("status") == "Shipped") & (F.col("creation_date") >= w))
                         | ((F.col("event_type") == "Delivered") & (F.col("event_date") >= w)))


def usage_per_email(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per normalised recipient e-mail of kept events, with usage flags."""
    types = lookup.groupBy("location_code").agg(
        F.bool_or(F.col("pickup_type") == "LOCKER").alias("locker"),
        F.bool_or(F.col("pickup_type") == "PUDO").alias("pudo"))
    drop = types.select(F.col("location_code").alias("pickup_point_code"),
                        F.col("locker").alias("drop_locker"), F.col("pudo").alias("drop_pudo"))
    sent = types.select(F.col("location_code").alias("delivery_point_code"),
                        F.col("locker").alias("sent_locker"), F.col("pudo").alias("sent_pudo"))
    tagged = (events.select(email_key("recipient_email").alias("_key"), "id", "creation_date",
                            "pickup_point_code", "delivery_point_code")
              .filter(F.col("_key").isNotNull())
              .join(drop, "pickup_point_code", "left")
              .join(sent, "delivery_point_code", "left"))

    def ever(c: str) -> F.Column:
        return F.bool_or(F.coalesce(F.col(c), F.lit(False)))

    return tagged.groupBy("_key").agg(
        (F.count("id") > 0).alias("has_parcel"),
        ever("drop_locker").alias("has_dropped_in_locker"),
        ever("drop_pudo").alias("has_dropped_in_pudo"),
        ever("sent_locker").alias("has_sent_to_locker"),
        ever("sent_pudo").alias("has_sent_to_pudo"),
        F.max(F.to_date("creation_date")).alias("last_parcel_date"),
    )


def recency_band(last_parcel: str, as_of: str) -> F.Column:
    """How long ago a date was, in whole months; a prospect if it is NULL."""
    m = whole_months_between(F.col(last_parcel), ts(as_of))
    return (F.when(m < 3, F.lit("less than 3 months"))
            .when(m.between(3, 5), F.lit("3-6 months"))
            .when(m >= 6, F.lit("6+ months"))
            .otherwise(F.lit("Prospect")))


def _flag(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(False)).alias(c)


def web_user_segments(users: DataFrame, events: DataFrame, locations: DataFrame,
                      as_of: str = DEFAULT_AS_OF, months: int = 36,
                      keep_prospects: bool = False) -> DataFrame:
    """Marketing profile per eligible user and favourite pickup type.

    By default users without a kept event are absent (the profile is filtered
    on the joined events); ``keep_prospects=True`` keeps them as prospects
    with all usage flags false.
    """
    lookup = pickup_point_lookup(locations)
    usage = usage_per_email(kept_events(events, as_of, months), lookup)
    people = eligible_users(users).withColumn("_key", email_key("email"))
    how = "left" if keep_prospects else "inner"
    joined = people.join(usage, "_key", how)
    fav = lookup.select(F.col("location_code").alias("favorite_pickup_code"),
                        F.col("pickup_type").alias("favorite_pickup_type"))
    joined = joined.join(fav, "favorite_pickup_code", "left")

    m = whole_months_between(F.col("last_parcel_date"), ts(as_of))
    business = F.col("business_id").isNotNull()
    return joined.select(
        "id",
        F.upper(F.nullif(F.col("title"), F.lit(""))).alias("civility"),
        "last_name", "first_name",
        F.lower("email").alias("email"),
        "phone", "language",
        F.when(F.col("has_parcel"), F.lit("Client")).otherwise(F.lit("Prospect")).alias("user_type"),
        F.col("billing_address.postal_code").alias("postal_code"),
        F.col("billing_address.country_code").alias("country_code"),
        (~F.coalesce(F.col("is_inactive") == F.lit(True), F.lit(False))).alias("is_active"),
        business.alias("is_business_account"),
        "favorite_pickup_code", "favorite_pickup_type",
        _flag("has_dropped_in_locker"), _flag("has_dropped_in_pudo"),
        _flag("has_sent_to_locker"), _flag("has_sent_to_pudo"),
        "last_parcel_date",
        recency_band("last_parcel_date", as_of).alias("usage_recency_segment"),
        F.coalesce((m <= 12) & ~business, F.lit(False)).alias("active_optin_12mo"),
    )


def recency_counts(segments: DataFrame) -> DataFrame:
    """Distinct users and distinct 12-month-active users per status and recency band."""
    return (segments.groupBy("user_type", "usage_recency_segment")
            .agg(F.count_distinct("id").alias("users"),
                 F.count_distinct(F.when(F.col("active_optin_12mo"), F.col("id"))).alias("active_12mo")))
