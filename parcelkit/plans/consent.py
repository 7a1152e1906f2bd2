"""Opt-in list cleaning jobs and the dated opt-in publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit import DEFAULT_AS_OF, store
from parcelkit.operators import consent as co
from parcelkit.operators.campaigns import campaign_audience
from parcelkit.sources.csv_lists import read_csv_list, read_optin_csv, read_optout_csv
from parcelkit.sources.exports import export_csv, export_dated_csv
from parcelkit.sources.tables import read_table


def optin_list_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in rows not opted out, with ``NOT IN`` NULL semantics."""
    return co.suppress_optouts(read_table(spark, data_dir, "optin"),
                               read_table(spark, data_dir, "optout"))


def optin_list_cleaning_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in rows with an e-mail that is not opted out; NULL opt-outs ignored."""
    return co.suppress_optouts(read_table(spark, data_dir, "optin"),
                               read_table(spark, data_dir, "optout"), null_aware=False)


def optin_suppression_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys kept, opted out, or without e-mail."""
    return co.suppression_audit(read_table(spark, data_dir, "optin"),
                                read_table(spark, data_dir, "optout"))


def stamp(as_of: str) -> str:
    """``yyyyMMdd`` of a ``yyyy-MM-dd...`` reference date."""
    return as_of[:10].replace("-", "")


def publish_optin_list(spark: SparkSession, optin_dir: str, optout_file: str, out_dir: str,
                       as_of: str, optout_key: str = "email_optout") -> str:
    """Read the CSV lists, remove opt-outs and publish ``Base_Optin_<yyyyMMdd>.csv``.

    ``out_dir`` must be a new folder; it ends up holding exactly that one
    file. Returns the path of the published file.
    """
    optin = read_optin_csv(spark, optin_dir)
    optout = read_optout_csv(spark, optout_file)
    cleaned = co.suppress_optouts(optin, optout, optout_key=optout_key)
    return export_dated_csv(cleaned, out_dir, "Base_Optin", stamp(as_of))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published list back with every column as text."""
    return read_csv_list(spark, path)


def optin_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, malformed, padded and repeated e-mails of the opt-in list, per source."""
    return co.list_quality(read_table(spark, data_dir, "optin"))


def campaign_audience_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Mailing list of a campaign: consenting contacts of both sources with how recently each received a parcel; exported as one CSV."""
    tables = (read_table(spark, data_dir, name) for name in ("optin", "optout", "web_users", "parcel_events"))
    audience = store.materialize(campaign_audience(*tables, as_of), "campaign-audience")
    export_csv(audience, out_dir or store.new_folder(spark, "exports/campaign_audience"))
    return audience
