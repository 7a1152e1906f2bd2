"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime
import math
import os

import duckdb

INPUT_TABLES = (
    "announcements", "shipment_events", "parcel_snapshot", "parcel_facts", "parcels",
    "parcel_events", "web_users", "pickup_locations", "accounts", "recruits", "optin", "optout",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit=5):
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return {"spark_rows": len(a), "duckdb_rows": len(b),
            "only_spark": sorted(sa - sb, key=_key)[:limit],
            "only_duckdb": sorted(sb - sa, key=_key)[:limit]}
