"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tests.conftest import TABLES, data_dir


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duck_rows(sql: str, sf: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(sf)}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, sf: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, sf)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    sc, dc = Counter(srows), Counter(drows)
    if sc != dc:
        only_s = list((sc - dc).elements())[:5]
        only_d = list((dc - sc).elements())[:5]
        raise AssertionError(
            f"{len(srows)} spark rows vs {len(drows)} reference rows\nonly spark: {only_s}\nonly reference: {only_d}"
        )
