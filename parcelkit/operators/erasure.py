"""Removing people from tables by their e-mail address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import documents as doc
from parcelkit.functions.keys import email_key

#: Where each table holds addresses: a column, or paths in its JSON document.
ADDRESSES = {
    "optin": ("email",),
    "web_users": ("email",),
    "accounts": ("email",),
    "recruits": ("email",),
    "parcels": ("email_expediteur",),
    "parcel_events": ("recipient_email",),
    "parcel_snapshot": ("recipient_email",),
    "announcements": (doc.ANNOUNCEMENT_FIELDS["email_expediteur"], doc.ANNOUNCEMENT_FIELDS["email_destinataire"]),
}


def people_to_erase(optout: DataFrame, channel: str) -> DataFrame:
    """Distinct keys (``person``) of those who opted out through exactly this channel."""
    return optout.filter(F.col("channel") == channel).select(email_key("email_optout").alias("person")).filter("person <> ''").distinct()


def with_keys(table: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    """The table's rows with the keys of their addresses, in added columns whose names are returned."""
    fields = ADDRESSES[name]
    keys = [f"_address_{i}" for i in range(len(fields))]
    if fields[0].startswith("$"):
        table = doc.with_parsed(table, tuple(table.columns))
        address: list[Column] = [doc.text(F.col("_doc"), path) for path in fields]
    else:
        address = [F.col(c) for c in fields]
    return table.withColumns({k: email_key(x) for k, x in zip(keys, address)}).drop("_doc"), keys


def without(table: DataFrame, name: str, people: DataFrame) -> DataFrame:
    """The rows that hold none of the people's addresses, unchanged."""
    kept, keys = with_keys(table, name)
    for key in keys:
        kept = kept.join(people, F.col(key) == F.col("person"), "left_anti")
    return kept.drop(*keys)


def people_in(table: DataFrame, name: str, people: DataFrame) -> DataFrame:
    """Those of the people whose address the table holds."""
    held, keys = with_keys(table, name)
    return people.join(held.select(F.explode(F.array(*keys)).alias("key")).distinct(), F.col("person") == F.col("key"), "left_semi")
