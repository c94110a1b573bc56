"""Row-multiset comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = ["raw_gold", "raw_coin", "landed_responses", "interval_bounds", "export_manifest", "alert_allow_list"]
_EPOCH_UTC = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EPOCH = datetime(1970, 1, 1)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            return ("ts", (v - _EPOCH_UTC) // _us())
        return ("ts", (v - _EPOCH) // _us())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return bool(v)
    return v


def _us():
    from datetime import timedelta
    return timedelta(microseconds=1)


def spark_rows(df: DataFrame) -> Counter:
    """Rows as a multiset; instants and wall times become epoch microseconds in Spark."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(c).alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType):
            cols.append(F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c).alias(f.name))
        else:
            cols.append(c.alias(f.name))
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))}
    out = Counter()
    for r in df.select(*cols).collect():
        out[tuple(("ts", r[n]) if (n in ts_cols and r[n] is not None) else _norm(r[n]) for n in r.__fields__)] += 1
    return out


def duck_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())
    return names, out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
