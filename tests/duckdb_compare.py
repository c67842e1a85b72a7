"""Comparing a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["applicants", "result_records", "ingest_marks", "university_names", "program_names",
          "model_replies", "task_messages", "result_pages", "crawl_rules"]


def duck(dataset_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(dataset_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is not None and type(v).__name__ in ("Decimal",):
        return round(float(v), 9)
    return v


def canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return canon([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return canon(con.execute(sql).fetchall())
