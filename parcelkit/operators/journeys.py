"""What tracking events tell about each shipment's way.

The feed repeats scans and lands them late and out of order, so every result is a
minimum, a maximum or a count of distinct scans. Repeats are dropped first: that is
combined before the shuffle and spreads the scans of a much-scanned id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import documents as doc
from parcelkit.functions.dates import hours_between, ts

HANDED_OVER, DELIVERED, RETURNED = "PEC", "LIV", "RET"


def tracking_scans(events: DataFrame) -> DataFrame:
    """(id_expedition, code, event_time, site) of every distinct scan that has the first three."""
    fields = {"id_expedition": doc.EVENT_FIELDS["id_expedition"], "code": doc.EVENT_FIELDS["code"], "site": "$.site"}
    scans = doc.with_parsed(events).select(*(doc.text(F.col("_doc"), path).alias(name) for name, path in fields.items()),
                                           doc.timestamp(F.col("_doc"), doc.EVENT_DATE).alias("event_time"))
    return scans.dropna(subset=["id_expedition", "code", "event_time"]).distinct()


def shipment_journeys(events: DataFrame) -> DataFrame:
    """One row per tracked shipment: first handover, delivery and return, distinct scans and sites, and hours in transit.

    ``transit_hours`` is negative where the feed dates the delivery before the handover.
    """
    first = {name: F.min(F.when(F.col("code") == code, F.col("event_time"))).alias(name)
             for name, code in (("date_premier_pec", HANDED_OVER), ("date_livraison", DELIVERED), ("date_retour", RETURNED))}
    by_site = tracking_scans(events).groupBy("id_expedition", "site").agg(*first.values(), F.count("*").alias("scans"))
    journeys = by_site.groupBy("id_expedition").agg(*(F.min(name).alias(name) for name in first), F.sum("scans").alias("scans"), F.count("site").alias("sites"))
    return journeys.withColumn("transit_hours", hours_between(F.col("date_premier_pec"), F.col("date_livraison")))


def lost_shipments(handled: DataFrame, events: DataFrame, as_of: str, days: int) -> DataFrame:
    """Handled shipments without a delivery or return by ``as_of``, handed over at least ``days`` before it.

    ``last_site`` is where the latest scan took place; of several at that time, the
    first site by name, and null only if none of them has one.
    """
    scans = tracking_scans(events).filter(F.col("event_time") <= ts(as_of))
    at_time = scans.groupBy("id_expedition", "event_time").agg(F.min("site").alias("site"), F.max(F.col("code").isin(DELIVERED, RETURNED)).alias("ended"))
    seen = at_time.groupBy("id_expedition").agg(F.max(F.struct("event_time", "site")).alias("last"), F.max("ended").alias("ended")).filter(~F.col("ended"))
    due = F.timestamp_add("DAY", F.lit(-days), ts(as_of))
    return (handled.filter(F.col("date_premier_pec") <= due).drop("id_expedition").join(seen, F.col("idfast") == F.col("id_expedition"))
            .select("idfast", "marquetech", "codeenseigne", "email_destinataire", "date_premier_pec", F.col("last.event_time").alias("last_seen"),
                    F.col("last.site").alias("last_site"), F.timestamp_diff("DAY", F.col("last.event_time"), ts(as_of)).alias("days_missing")))
