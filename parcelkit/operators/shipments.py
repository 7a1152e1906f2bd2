"""From landed announcement and tracking documents to the shipment master.

Pipeline: parse each document once (``try_parse_json``), read the typed
fields, drop invalid rows, keep the announcement window, then keep the newest
announcement per shipment with ``row_number() == 1`` over a window partitioned
by the shipment id. Catalyst turns that into a per-partition top-1
(``WindowGroupLimit``) before the shuffle, so re-sent announcements are cut
down before they move.

Handover events are reduced to one earliest time per shipment with a grouped
``min`` (partial aggregation before the shuffle), and only then joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF
from parcelkit.functions import documents as doc
from parcelkit.functions.dates import day, months_before, ts
from parcelkit.functions.keys import email_key
from parcelkit.functions.phones import normalize_phone, plausible_phone

HANDOVER_CODE = "PEC"

FLAT_COLUMNS = [
    "idfast", "numeroexpedition", "marquetech", "codeenseigne", "lirem", "dateannonce",
    "email_expediteur", "expediteur_telephone1", "expediteur_telephone2",
    "code_postal_expediteur", "pays_expediteur", "email_destinataire",
    "destinataire_telephone1", "destinataire_telephone2", "code_postal_destinataire",
    "modelivraisoncode", "pays_livraison",
]

MASTER_COLUMNS = [
    "marquetech", "numeroexpedition", "idfast", "codeenseigne", "clientoriginetech",
    "code_postal_expediteur", "pays_expediteur", "email_expediteur",
    "expediteur_telephone1", "expediteur_telephone2", "expediteur_telephone",
    "code_postal_destinataire", "email_destinataire",
    "destinataire_telephone1", "destinataire_telephone2", "destinataire_telephone",
    "modelivraisoncode", "pays_livraison", "date_dpc_fk", "dateannonce", "point_remise",
]

REQUIRED_KEYS = ("marquetech", "numeroexpedition", "idfast")


def parse_announcements(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per landed row: ``parsed`` flag, the raw-text fields and ``dateannonce``.

    ``keep`` names input columns to carry along (e.g. ``json``, ``ingested_at``).
    """
    fields = [doc.text(F.col("_doc"), path).alias(name)
              for name, path in doc.ANNOUNCEMENT_FIELDS.items()]
    return (
        doc.with_parsed(raw, keep)
        .select(*keep, F.col("_doc").isNotNull().alias("parsed"), *fields,
                doc.timestamp(F.col("_doc"), doc.ANNOUNCEMENT_DATE).alias("dateannonce"))
    )


def reject_reason() -> Column:
    """First failing check of a parsed announcement (see ``parse_announcements``), NULL when valid."""
    missing = None
    for k in REQUIRED_KEYS:
        missing = F.col(k).isNull() if missing is None else (missing | F.col(k).isNull())
    return (
        F.when(~F.col("parsed"), F.lit("unparseable"))
        .when(missing, F.lit("missing_key"))
        .when(F.col("dateannonce").isNull(), F.lit("bad_date"))
    )


def validate_announcements(raw: DataFrame) -> DataFrame:
    """Every landed row, unchanged, with ``reject_reason`` (NULL when valid)."""
    parsed = parse_announcements(raw, keep=("json", "ingested_at"))
    return parsed.select("json", "ingested_at", reject_reason().alias("reject_reason"))


def in_announcement_window(as_of: str, years: int = 4) -> Column:
    """Announcement *date* in (as_of date - years, as_of date]."""
    d = F.to_date(F.col("dateannonce"))
    return (d > F.add_months(day(as_of), -12 * years)) & (d <= day(as_of))


def valid_announcements(raw: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 4,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed announcements that are valid and inside the window, one row per landed row."""
    parsed = parse_announcements(raw, keep=keep)
    return parsed.filter(reject_reason().isNull() & in_announcement_window(as_of, years))


def flatten_announcements(raw: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 4) -> DataFrame:
    """Typed raw-text fields of every valid announcement in the window (copies stay)."""
    return valid_announcements(raw, as_of, years).select(*FLAT_COLUMNS)


def clean_phones(df: DataFrame, party: str) -> DataFrame:
    """Normalise ``<party>_telephone1/2`` and add the plausible ``<party>_telephone``."""
    t1, t2 = f"{party}_telephone1", f"{party}_telephone2"
    df = df.withColumns({t1: normalize_phone(F.col(t1)), t2: normalize_phone(F.col(t2))})
    return df.withColumn(f"{party}_telephone", plausible_phone(F.col(t1), F.col(t2)))


def master_rows(valid: DataFrame, *keep: str) -> DataFrame:
    """Cleaned master columns for each valid announcement row, and the columns ``keep``."""
    df = clean_phones(clean_phones(valid, "expediteur"), "destinataire")
    return df.select(
        *keep, "marquetech", "numeroexpedition", "idfast", "codeenseigne",
        F.concat("marquetech", "codeenseigne").alias("clientoriginetech"),
        "code_postal_expediteur", "pays_expediteur", "email_expediteur",
        "expediteur_telephone1", "expediteur_telephone2", "expediteur_telephone",
        "code_postal_destinataire", email_key("email_destinataire").alias("email_destinataire"),
        "destinataire_telephone1", "destinataire_telephone2", "destinataire_telephone",
        "modelivraisoncode", "pays_livraison",
        F.date_format("dateannonce", "yyyyMMdd").alias("date_dpc_fk"),
        "dateannonce",
        F.coalesce(F.col("lirem"), F.lit("N/A")).alias("point_remise"),
    )


def newest_first_order() -> list[Column]:
    """Ranking of master rows of one shipment: newest announcement, then the
    smallest remaining output columns (NULLs last), so the winner is unique."""
    rest = [c for c in MASTER_COLUMNS if c not in ("idfast", "dateannonce")]
    return [F.col("dateannonce").desc()] + [F.col(c).asc_nulls_last() for c in rest]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def shipment_master(raw: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 4) -> DataFrame:
    """One cleaned row per shipment from its newest valid announcement in the window."""
    rows = master_rows(valid_announcements(raw, as_of, years))
    return latest_per_key(rows, ["idfast"], newest_first_order()).select(*MASTER_COLUMNS)


def master_history(raw: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 4) -> DataFrame:
    """Every version of each shipment's master row, with the period in which it held.

    Rows that are equal in all columns are one version. Versions follow each other
    by announcement time; of several at one time, the one that the master prefers
    is the last, so the versions without an end (``valid_to`` null) are the master.
    """
    shipment = Window.partitionBy("idfast")
    oldest_first = [F.col("dateannonce")] + [F.col(c).desc_nulls_first() for c in MASTER_COLUMNS if c not in ("idfast", "dateannonce")]
    versions = master_rows(valid_announcements(raw, as_of, years)).select(*MASTER_COLUMNS).repartition("idfast").distinct()  # one shuffle serves both steps
    return versions.select(
        *MASTER_COLUMNS,
        F.row_number().over(shipment.orderBy(*oldest_first)).alias("version"),
        F.col("dateannonce").alias("valid_from"),
        F.lead("dateannonce").over(shipment.orderBy(*oldest_first)).alias("valid_to"))


def announcement_versions(raw: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 4) -> DataFrame:
    """Per shipment: newest valid time in the window, landed rows and distinct times."""
    return (
        valid_announcements(raw, as_of, years)
        .groupBy("idfast")
        .agg(F.max("dateannonce").alias("dateannonce"),
             F.count("*").alias("announcements"),
             F.count_distinct("dateannonce").alias("distinct_times"))
    )


def duplicate_announcements(raw: DataFrame, as_of: str = DEFAULT_AS_OF, years: int = 4) -> DataFrame:
    """Shipments with at least two distinct valid landed rows in the window.

    Documents are compared by their SHA-256 digest, so the shuffles move 32
    bytes per row instead of the document text. Landed rows are first reduced
    to distinct (shipment, document, landing time), then counted per shipment.
    """
    rows = (valid_announcements(raw, as_of, years, keep=("json", "ingested_at"))
            .select("idfast", F.sha2(F.col("json"), 256).alias("doc"), "ingested_at",
                    "dateannonce", "codeenseigne")
            .groupBy("idfast", "doc", "ingested_at")
            .agg(F.min("dateannonce").alias("dateannonce"), F.min("codeenseigne").alias("codeenseigne")))
    return (
        rows.groupBy("idfast")
        .agg(F.count("*").alias("_rows"),
             F.count_distinct("doc").alias("versions"),
             F.min("dateannonce").alias("first_announced"),
             F.max("dateannonce").alias("last_announced"),
             F.count_distinct("codeenseigne").alias("retailers"))
        .filter(F.col("_rows") >= 2)
        .drop("_rows")
    )


def parse_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tracking events: ``parsed`` flag, shipment id, code and event time."""
    return (
        doc.with_parsed(events, keep)
        .select(*keep, F.col("_doc").isNotNull().alias("parsed"),
                *[doc.text(F.col("_doc"), p).alias(n) for n, p in doc.EVENT_FIELDS.items()],
                doc.timestamp(F.col("_doc"), doc.EVENT_DATE).alias("event_time"))
    )


def handover_events(events: DataFrame, code: str = HANDOVER_CODE) -> DataFrame:
    """Parsed events with exactly ``code`` and a shipment id (any date, NULL included)."""
    return parse_events(events).filter(
        F.col("parsed") & (F.col("code") == code) & F.col("id_expedition").isNotNull())


def earliest_handover(events: DataFrame, code: str = HANDOVER_CODE) -> DataFrame:
    """Earliest dated handover per shipment over all history."""
    return (
        handover_events(events, code)
        .filter(F.col("event_time").isNotNull())
        .groupBy("id_expedition")
        .agg(F.min("event_time").alias("date_premier_pec"))
    )


def handover_window(as_of: str, years: int = 4) -> Column:
    """First handover after ``as_of`` - years and at most ``as_of`` (timestamps)."""
    c = F.col("date_premier_pec")
    return (c > months_before(as_of, 12 * years)) & (c <= ts(as_of))


def first_handover(events: DataFrame, as_of: str = DEFAULT_AS_OF, code: str = HANDOVER_CODE,
                   years: int = 4) -> DataFrame:
    """Each shipment's first handover, kept only when it falls in the window.

    The window applies after the minimum over all history, so a shipment whose
    first handover is older is absent even if later handovers are recent.
    """
    return earliest_handover(events, code).filter(handover_window(as_of, years))


def handled_shipments(master: DataFrame, first: DataFrame) -> DataFrame:
    """Master rows that were handed over, with the first handover time."""
    return master.join(first, master["idfast"] == first["id_expedition"], "inner").select(
        *[master[c] for c in MASTER_COLUMNS], first["id_expedition"], first["date_premier_pec"])


def not_handed_over(master: DataFrame, events: DataFrame, code: str = HANDOVER_CODE) -> DataFrame:
    """Master shipments without any handover event, whatever its date."""
    ids = handover_events(events, code).select(F.col("id_expedition").alias("idfast")).distinct()
    return master.join(ids, "idfast", "left_anti").select(
        "idfast", "marquetech", "codeenseigne", "dateannonce")
