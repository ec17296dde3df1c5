"""Shared test helpers: plain-Python re-implementations and result comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import duckdb

CONTRACT = ["event_id", "user_id", "event_time", "product", "region", "facility",
            "metric_name", "metric_value"]
_TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})([T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$")
_DEC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def parse_line(line):
    """The JSON object of a raw line, or None when the line is not a JSON object."""
    try:
        obj = json.loads(line)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def field(obj, name):
    """(present, value) of the first key equal to ``name`` ignoring case."""
    if obj is None:
        return False, None
    for k, v in obj.items():
        if k.lower() == name:
            return True, v
    return False, None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def event_time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(v * 1_000_000))
    if not isinstance(v, str):
        return None
    m = _TIME.match(v)
    if not m:
        return None
    date, _, clock, frac, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(date + "T" + (clock or "00:00:00"))
    except ValueError:
        return None
    if frac:
        base = base.replace(microsecond=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def metric_value(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if not isinstance(v, str):
        return None
    s = v.strip()
    if _DEC.match(s):
        return float(s)
    low = s.lower()
    if low in ("nan", "+nan", "-nan"):
        return float("nan")
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return float("inf")
    if low in ("-inf", "-infinity"):
        return float("-inf")
    return None


def curate_line(line, run_date):
    obj = parse_line(line)
    out = {}
    for name in CONTRACT:
        _, v = field(obj, name)
        if name == "event_time":
            out[name] = event_time(v)
        elif name == "metric_value":
            out[name] = metric_value(v)
        else:
            out[name] = as_text(v)
    out["run_date"] = run_date
    return out


def norm(v):
    """Comparable form of a value: rounded floats, NaN as text, naive UTC datetimes."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def sql_rows(con, sql):
    res = con.execute(sql)
    return [d[0] for d in res.description], sorted(
        (tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)


def read_rows(con, table, cols):
    return con.execute(f"SELECT {', '.join(cols)} FROM {table}").fetchall()
