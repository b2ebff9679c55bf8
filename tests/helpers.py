"""Comparing result sets: rows as multisets, floats with a relative tolerance."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["project", "organization", "euroscivoc", "topics", "legal_basis", "programme",
          "project_vectors", "proposals"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return out


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the multisets agree, else a description of the first difference."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"widths differ: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(w, (int, float)) and not isinstance(u, bool):
                if not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol):
                    return f"values differ: {x} vs {y}"
            elif u != w:
                return f"values differ: {x} vs {y}"
    return None


def most_joined_rows(df) -> int:
    """Runs a query and returns the rows that its largest join made."""
    df.collect()
    most, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
        rows = node.metrics().get("numOutputRows")
        if "Join" in name and rows.isDefined():
            most = max(most, rows.get().value())
    return most
