"""Customer e-mail base: account flags and recruitment cohorts.

Accounts are reduced to distinct (site-created, e-mail, opt-in) triples
*before* the join with first-activity records, so the join sees at most a few
rows per e-mail on its right side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF
from parcelkit.functions.dates import months_before, ts
from parcelkit.functions.keys import email_key
from parcelkit.operators.shipments import handover_events

COHORTS = ("activ_an_1", "activ_12", "activ_24", "activ_36")

COHORT_COLUMNS = [
    "email", "client", "expediteur", "destinataire", "premiere_activite", "retour",
    "compte_cree_sur_site", "estabonneoptinmr", *COHORTS,
]


def account_flags(accounts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct (compte_cree_sur_site, email, estabonneoptinmr) of active members.

    Members must be active (NULL fails) with a first parcel at or before
    ``as_of``. Only ``origine = 'WEB'`` counts as created on the site. An
    e-mail with conflicting flags keeps one row per combination.
    """
    return (
        accounts.filter(F.col("membreactif") & (F.col("datepremiercolis") <= ts(as_of)))
        .select(F.coalesce(F.col("origine") == "WEB", F.lit(False)).alias("compte_cree_sur_site"),
                email_key("email").alias("email"),
                "estabonneoptinmr")
        .distinct()
    )


def recruitment(handled: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer of handled shipments: roles, first activity, and whether a shipment came back.

    Sender and recipient of a shipment are customers alike. ``events`` are the
    tracking events, of which returns count whatever their date.
    """
    returned = handover_events(events, "RET").select(F.col("id_expedition").alias("returned")).distinct()
    party = lambda email, sends: F.struct(email.alias("email"), F.lit(sends).alias("expediteur"), F.lit(not sends).alias("destinataire"))
    parties = F.inline(F.array(party(email_key("email_expediteur"), True), party(F.col("email_destinataire"), False)))
    shipments = handled.select("idfast", "email_expediteur", "email_destinataire", "date_premier_pec").join(returned, F.col("idfast") == F.col("returned"), "left")
    return (shipments.select("date_premier_pec", F.col("returned").isNotNull().alias("retour"), parties).filter("email <> ''")
            .groupBy("email").agg(F.max("expediteur").alias("expediteur"), F.max("destinataire").alias("destinataire"),
                                  F.min("date_premier_pec").alias("premiere_activite"), F.max("retour").alias("retour")))


def activity_cohorts(recruits: DataFrame, accounts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers first active by ``as_of`` with account flags and cohort flags.

    ``recruits.email`` is matched as it is (it is expected trimmed and
    upper-cased already); no match gives both account flags false. Cohorts
    test the *first* activity: ``activ_12``, ``activ_24`` and ``activ_36`` are
    the disjoint ranges (-12, 0], (-24, -12] and (-36, -24] months, and
    ``activ_an_1`` is the previous calendar year.
    """
    flags = account_flags(accounts, as_of)
    if "client" not in recruits.columns:  # the table that ``recruitment`` derives has no customer type
        recruits = recruits.withColumn("client", F.lit(None).cast("string"))
    first = F.col("premiere_activite")
    m12, m24, m36 = (months_before(as_of, m) for m in (12, 24, 36))
    joined = recruits.filter(first <= ts(as_of)).join(flags, "email", "left")
    return joined.select(
        "email", "client", "expediteur", "destinataire", "premiere_activite", "retour",
        F.coalesce("compte_cree_sur_site", F.lit(False)).alias("compte_cree_sur_site"),
        F.coalesce("estabonneoptinmr", F.lit(False)).alias("estabonneoptinmr"),
        (F.year(first) == F.year(ts(as_of)) - 1).alias("activ_an_1"),
        (first > m12).alias("activ_12"),
        ((first > m24) & (first <= m12)).alias("activ_24"),
        ((first > m36) & (first <= m24)).alias("activ_36"),
    )


def cohort_summary(cohorts: DataFrame) -> DataFrame:
    """Rows, distinct e-mails and distinct opted-in e-mails per cohort (all four listed)."""
    member = F.explode(F.array(*[F.when(F.col(c), F.lit(c)) for c in COHORTS])).alias("cohort")
    stats = (
        cohorts.select(member, "email", "estabonneoptinmr")
        .filter(F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(F.count("*").alias("rows"),
             F.count_distinct("email").alias("emails"),
             F.count_distinct(F.when(F.col("estabonneoptinmr"), F.col("email"))).alias("optin_emails"))
    )
    names = cohorts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in COHORTS])).alias("cohort"))
    return names.join(stats, "cohort", "left").select(
        "cohort", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("rows", "emails", "optin_emails")])
