"""Small helpers for building test frames and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from datetime import datetime, timezone

from strata.plans.trips import SOURCE_SCHEMA

TS = datetime(2024, 1, 1, 10, 0, 0)


def trip(trip_id, fare, distance, pickup_zip="10001", **extra):
    """A raw trip with the 20 source columns; unnamed ones are NULL."""
    row = {f.name: None for f in SOURCE_SCHEMA.fields}
    row.update(trip_id=trip_id, fare_amount=fare, trip_distance=distance, pickup_zip=pickup_zip)
    row.update(extra)
    return tuple(row[f.name] for f in SOURCE_SCHEMA.fields)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows, columns=None):
    out = Counter()
    for r in rows:
        if isinstance(r, tuple) and not hasattr(r, "asDict"):
            out[tuple(norm(v) for v in r)] += 1
            continue
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        keys = columns or list(d)
        out[tuple(norm(d[k]) for k in keys)] += 1
    return out


def plan_text(df, mode="formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def close_multisets(left, right, tol=0.0101):
    """True when two lists of row tuples are equal as multisets, doubles within ``tol``."""
    from datetime import timezone

    def key(v):
        if isinstance(v, datetime) and v.tzinfo is not None:
            return v.astimezone(timezone.utc).replace(tzinfo=None)
        return norm(v)

    a = sorted((tuple(key(v) for v in r) for r in left), key=repr)
    b = sorted((tuple(key(v) for v in r) for r in right), key=repr)
    if Counter(a) == Counter(b):
        return True
    rest = list((Counter(b) - Counter(a)).elements())
    for row in (Counter(a) - Counter(b)).elements():
        hit = next((i for i, o in enumerate(rest) if _near(row, o, tol)), None)
        if hit is None:
            return False
        rest.pop(hit)
    return not rest


def _near(a, b, tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol:
                return False
        elif x != y:
            return False
    return True


def duckdb_over(folder, tables=("trip_records", "trip_arrivals", "trip_corrections", "zone_snapshot")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
