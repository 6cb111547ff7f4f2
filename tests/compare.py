"""Comparing Spark results with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f'CREATE VIEW "{name}" AS SELECT * FROM read_parquet(\'{path}\')')
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows with timestamps as UTC instants, whatever the session or process time zone."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = df.columns
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    fixed = df.select(*[F.unix_micros(F.col(c)).alias(c) if c in ts_cols else F.col(c) for c in cols])
    epoch = dt.datetime(1970, 1, 1)
    rows = []
    for r in fixed.collect():
        rows.append(
            tuple(epoch + dt.timedelta(microseconds=r[c]) if c in ts_cols and r[c] is not None else r[c] for c in cols)
        )
    return cols, rows


def assert_same_bag(df, source_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(source_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_bag, d_bag = bag(s_rows), bag(d_rows)
    if s_bag != d_bag:
        only_s = list((s_bag - d_bag).elements())[:5]
        only_d = list((d_bag - s_bag).elements())[:5]
        raise AssertionError(
            f"{sum(s_bag.values())} spark rows vs {sum(d_bag.values())} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
