"""Shipping-label volumes per sender and month.

The monthly export matches labels to senders by e-mail and senders to *all*
their labels of the month by user id, so a sender's count is the number of
(qualifying label, monthly label) pairs: their product. Materialising the
pairs is quadratic per sender, and one reseller account holds a large share of
all labels. The same counts are computed here from two pre-aggregated sides:
qualifying labels per e-mail and labels per (user, year, month). Each side is
reduced with map-side partial aggregation before any shuffle, and the joins
then see one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF, DEFAULT_SINCE
from parcelkit.functions.dates import months_before, ts

BRANDS = ("X1", "X2")
CHANNELS = ("CANAL_WEB", "PARTENAIRE_Y")

SEGMENT_COLUMNS = ["annee", "mois", "email_expediteur", "segment_etiquettes"]


def label_band(n: Column) -> Column:
    """Label-volume band of a monthly count."""
    return (
        F.when(n == 1, F.lit("1 étiquette"))
        .when(n == 2, F.lit("2 étiquettes"))
        .when(n == 3, F.lit("3 étiquettes"))
        .when(n.between(4, 8), F.lit("4 à 8 étiquettes"))
        .when(n > 8, F.lit("9+ étiquettes"))
    )


def _qualifying(parcels: DataFrame, brands: Sequence[str], channels: Sequence[str]) -> DataFrame:
    return parcels.filter(F.col("marque").isin(list(brands)) & F.col("code_client").isin(list(channels)))


def _private_senders(users: DataFrame) -> DataFrame:
    return users.filter(F.col("est_pro") == F.lit(False)).select(
        F.col("id").alias("id_utilisateur"), F.col("email").alias("email_expediteur"))


def _monthly(parcels: DataFrame, since: str) -> DataFrame:
    return parcels.filter(F.col("date_creation") >= ts(since)).select(
        "numero_colis", "id_utilisateur",
        F.year("date_creation").alias("annee"), F.month("date_creation").alias("mois"))


def _pairs() -> Column:
    """Product of two label counts, which can exceed a bigint."""
    return F.col("labels").cast("decimal(19,0)") * F.col("created").cast("decimal(19,0)")


def monthly_label_segments(parcels: DataFrame, users: DataFrame, since: str = DEFAULT_SINCE,
                           brands: Sequence[str] = BRANDS,
                           channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Band per private sender e-mail and month, counting label pairs as the export does.

    n(e, month) = (qualifying labels typed with e-mail e) x (labels created in
    that month by the private accounts whose e-mail is exactly e).
    """
    per_email = (_qualifying(parcels, brands, channels)
                 .groupBy("email_expediteur").agg(F.count("*").alias("labels")))
    per_user_month = (_monthly(parcels, since)
                      .groupBy("id_utilisateur", "annee", "mois").agg(F.count("*").alias("created")))
    per_email_month = (
        per_user_month.join(_private_senders(users), "id_utilisateur")
        .groupBy("email_expediteur", "annee", "mois").agg(F.sum("created").alias("created"))
    )
    n = _pairs()
    return per_email_month.join(per_email, "email_expediteur").select(
        "annee", "mois", "email_expediteur", label_band(n).alias("segment_etiquettes"))


def monthly_label_segments_by_parcel(parcels: DataFrame, users: DataFrame,
                                     since: str = DEFAULT_SINCE, brands: Sequence[str] = BRANDS,
                                     channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Band per private sender e-mail and month, matching each label to itself.

    A pair needs the monthly label to be the same parcel number as the
    qualifying label and to belong to a private account with the label's
    e-mail. Repeated rows still multiply, as in the pair count.
    """
    labels = (_qualifying(parcels, brands, channels)
              .groupBy("numero_colis", "email_expediteur").agg(F.count("*").alias("labels")))
    created = (_monthly(parcels, since)
               .groupBy("numero_colis", "id_utilisateur", "annee", "mois")
               .agg(F.count("*").alias("created")))
    owned = labels.join(_private_senders(users), "email_expediteur")
    n = (
        owned.join(created, ["numero_colis", "id_utilisateur"])
        .groupBy("email_expediteur", "annee", "mois")
        .agg(F.sum(_pairs()).alias("n"))
    )
    return n.select("annee", "mois", "email_expediteur", label_band(F.col("n")).alias("segment_etiquettes"))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Senders per (year, month, band)."""
    return (segments.groupBy("annee", "mois", "segment_etiquettes")
            .agg(F.count("*").alias("senders"))
            .orderBy("annee", "mois", "segment_etiquettes"))


def label_volume(parcels: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Labels and distinct senders per brand, billing channel, year and month."""
    return (
        parcels.filter(F.col("date_creation") >= ts(since))
        .groupBy("marque", "code_client",
                 F.year("date_creation").alias("annee"), F.month("date_creation").alias("mois"))
        .agg(F.count("*").alias("labels"), F.count_distinct("id_utilisateur").alias("senders"))
    )


def top_senders(parcels: DataFrame, as_of: str = DEFAULT_AS_OF, months: int = 12,
                k: int = 100) -> DataFrame:
    """The ``k`` accounts with most labels in (as_of - months, as_of].

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (``TakeOrderedAndProject``), so no task ever sees more than ``k`` rows per
    partition; the rank is numbered on those ``k`` rows only.
    """
    counts = (
        parcels.filter((F.col("date_creation") > months_before(as_of, months))
                       & (F.col("date_creation") <= ts(as_of)))
        .groupBy("id_utilisateur").agg(F.count("*").alias("labels"))
    )
    top = counts.orderBy(F.desc("labels"), F.asc("id_utilisateur")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("labels"), F.asc("id_utilisateur")))
    return top.select(rank.alias("rank"), "id_utilisateur", "labels")
