"""Comparing a job's rows with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb


def run_sql(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("posts", "tags", "post_xml", "clean_posts", "clean_tags"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _coarse(v):
    if isinstance(v, float):
        return (False, f"{v:.6g}")
    return (v is None, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, data_dir: str) -> None:
    cols, want = run_sql(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    key = lambda r: tuple(_coarse(x) for x in r)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=key)
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=key)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"first differences: {bad[:3]}"
