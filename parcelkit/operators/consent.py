"""Opt-out suppression for e-mail opt-in lists.

Contacts match on a normalised key (outer spaces trimmed, upper-cased), so
case and padding never matter. Suppression is a ``left_anti`` join on that
key: Catalyst may broadcast the opt-out keys when they are small and falls
back to a sort-merge anti join when they are not, so the list size is never
assumed.

The default mode reproduces SQL ``NOT IN`` exactly: an empty opt-out list
keeps every row; otherwise a NULL opt-in e-mail is dropped, and a single NULL
opt-out empties the result. The two facts it needs (list size and NULL count)
are scalar subqueries evaluated once, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.keys import email_key

STATUSES = ("kept", "opted_out", "no_email")


def _optout_keys(optout: DataFrame, optout_key: str) -> DataFrame:
    return optout.select(email_key(optout_key).alias("_key")).filter(F.col("_key").isNotNull())


def suppress_optouts(optin: DataFrame, optout: DataFrame, key: str = "email",
                     optout_key: str = "email_optout", null_aware: bool = True) -> DataFrame:
    """Opt-in rows, unchanged and with repeats, whose key is not opted out.

    ``null_aware=False`` ignores NULL opt-outs and drops opt-in rows without
    an e-mail instead of following ``NOT IN``.
    """
    keyed = optin.withColumn("_key", email_key(key))
    if not null_aware:
        keyed = keyed.filter(F.col(key).isNotNull())
    kept = keyed.join(_optout_keys(optout, optout_key), "_key", "left_anti")
    if null_aware:
        listed = optout.select(F.count("*")).scalar()
        nulls = optout.select(F.count_if(F.col(optout_key).isNull())).scalar()
        kept = kept.filter((listed == 0) | ((nulls == 0) & F.col("_key").isNotNull()))
    return kept.select(*optin.columns)


def suppression_audit(optin: DataFrame, optout: DataFrame, key: str = "email",
                      optout_key: str = "email_optout") -> DataFrame:
    """Rows and distinct keys per status, always all three statuses.

    Opt-in rows are counted per key before the join, so neither a contact listed
    very often nor the rows without an e-mail gather in one task.
    """
    listed = optin.groupBy(email_key(key).alias("_key")).agg(F.count("*").alias("n"))
    hits = _optout_keys(optout, optout_key).distinct().withColumn("_hit", F.lit(True))
    status = (F.when(F.col("_key").isNull(), F.lit("no_email"))
              .when(F.col("_hit"), F.lit("opted_out"))
              .otherwise(F.lit("kept")))
    stats = (listed.join(hits, "_key", "left").groupBy(status.alias("status"))
             .agg(F.sum("n").alias("rows"), F.count("_key").alias("keys")))
    names = optin.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"))
    return names.join(stats, "status", "left").select(
        "status", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "keys")])


# A plausible e-mail address: one '@', no whitespace, a dot in the domain.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def list_quality(optin: DataFrame, key: str = "email", by: str = "source") -> DataFrame:
    """Quality of an opt-in list per ``by`` value (NULL is a value of its own).

    rows: listed rows; no_email: rows without an e-mail; invalid: rows whose
    trimmed e-mail does not look like an address; padded: rows whose e-mail has
    outer spaces; contacts: distinct match keys; repeats: rows with an e-mail
    beyond the first of their key.
    """
    e = F.col(key)
    stats = optin.groupBy(by).agg(
        F.count("*").alias("rows"),
        F.count_if(e.isNull()).alias("no_email"),
        F.count_if(e.isNotNull() & ~F.trim(e).rlike(EMAIL_SHAPE)).alias("invalid"),
        F.count_if(e != F.trim(e)).alias("padded"),
        F.count_distinct(email_key(e)).alias("contacts"),
    )
    return stats.select(by, "rows", "no_email", "invalid", "padded", "contacts",
                        (F.col("rows") - F.col("no_email") - F.col("contacts")).alias("repeats"))
