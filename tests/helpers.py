"""Comparison of Spark results with reference rows, values made canonical."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("place_list", "gazetteer", "nuts_regions", "osm_nodes", "osm_ways", "way_changes",
          "way_arrivals_a", "way_arrivals_b", "way_arrivals_c", "way_arrivals_d")


def canon(v, digits: int = 9):
    """A hashable, order-independent form of a value (maps sorted, floats rounded)."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=False), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in tuple(r)) for r in df.collect()), key=repr)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, sorted((tuple(canon(x) for x in r) for r in rows), key=repr)
