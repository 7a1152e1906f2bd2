"""Input tables: one Parquet dataset per table under a data folder, or the tables of a catalog schema.

Wherever a job takes a data folder, it also takes ``catalog:<schema>``, such as
``catalog:lake.parcels``, and then reads its tables by name from Spark's catalog.

``read_table`` checks that the columns a job needs are there, so a missing or
renamed column fails at plan time with a clear message instead of deep inside
an analysis error. Only the needed columns are selected, so the scan's
``ReadSchema`` stays minimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input table is expected to carry (all may be NULL unless stated
# in the table's own documentation).
TABLE_COLUMNS = {
    "announcements": ("json", "ingested_at"),
    "shipment_events": ("json", "ingested_at"),
    "parcel_snapshot": (
        "shipping_id", "event_type", "event_country", "delivery_mode", "first_event_date",
        "recipient_email", "recipient_postal_code", "recipient_country", "sender_postal_code",
        "sender_country", "sender_city", "event_time",
    ),
    "parcel_facts": ("numero_colis", "type_point_retrait", "evenement", "date_premier_evenement"),
    "parcels": ("numero_colis", "id_utilisateur", "email_expediteur", "marque", "code_client",
                "date_creation"),
    "parcel_events": ("id", "recipient_email", "creation_date", "status", "event_type",
                      "event_date", "pickup_point_code", "delivery_point_code"),
    "web_users": ("id", "title", "last_name", "first_name", "email", "phone", "language",
                  "is_inactive", "business_id", "est_pro", "favorite_pickup_code",
                  "billing_address", "is_email_optin", "created_at"),
    "pickup_locations": ("country", "code", "type", "name", "postal_code"),
    "accounts": ("account_id", "email", "origine", "estabonneoptinmr", "membreactif",
                 "datepremiercolis"),
    "recruits": ("email", "client", "expediteur", "destinataire", "premiere_activite", "retour"),
    "optin": ("email", "first_name", "last_name", "postal_code", "signup_date", "source"),
    "recipient_deliveries": ("recipient_id", "delivery_id", "delivered_at", "delivery_mode", "recipient_postal_code"),
    "optout": ("email_optout", "optout_date", "channel"),
}


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; has {df.columns}")


CATALOG = "catalog:"


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All columns of table ``name`` of a data folder or catalog schema."""
    if data_dir.startswith(CATALOG):
        return spark.table(f"{data_dir.removeprefix(CATALOG)}.{name}")
    return spark.read.parquet(table_path(data_dir, name))


def open_written(spark: SparkSession, where: str) -> DataFrame:
    """A table that a job has written: a Parquet folder or ``catalog:<schema>.<table>``."""
    return spark.table(where.removeprefix(CATALOG)) if where.startswith(CATALOG) else spark.read.parquet(where)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of the catalog, which must not have one of this name yet, and return the table."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def register_tables(spark: SparkSession, data_dir: str, schema: str, names=tuple(TABLE_COLUMNS)) -> str:
    """Make a folder's tables known to the catalog, where they lie; returns the name under which jobs take the schema.

    The schema is created if there is none. Tables that it already has raise an error.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in names:
        spark.catalog.createTable(f"{schema}.{name}", path=table_path(data_dir, name), source="parquet")
    return CATALOG + schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from a data folder or ``catalog:<schema>`` and keep ``columns`` (default: all known)."""
    df = open_table(spark, data_dir, name)
    wanted = tuple(columns) if columns is not None else TABLE_COLUMNS[name]
    require_columns(df, wanted, name)
    return df.select(*wanted)
