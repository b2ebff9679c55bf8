"""Keeping a current table: merge incoming rows so each key holds its latest version.

The latest version of a key is the row with the latest update time (a
missing or unreadable time is older than any time); among rows tied on time
the later one in input order wins, where every batch comes after the rows
already stored. Choosing it is one group-by with ``max_by``: partial
aggregation keeps only one candidate per key and task before the shuffle, so
a key repeated in a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expressions import parse_datetime
from fundscope.session import list_dirs, path_exists
from fundscope.sources.raw import SRC_ORDER

TS, SEQ = "_update_ts", "_batch"


def version_key(ts: Column, batch: Column, order: Column) -> Column:
    """Sort key of a row version: known times after unknown ones, then time, batch and input position."""
    return F.struct(ts.isNotNull().alias("known"), ts.alias("ts"), batch.alias("batch"), order.alias("pos"))


def latest_versions(rows: DataFrame, keys: list[str | Column], ts_col: str = "contentUpdateDate",
                    batch_col: str | None = None, order: str = SRC_ORDER,
                    key_names: list[str] | None = None) -> DataFrame:
    """One row per key: the latest version, all columns kept.

    ``keys`` may be expressions (for example a stripped role); ``key_names``
    then names them for grouping.
    """
    key_names = key_names or [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    key_exprs = [(F.col(k) if isinstance(k, str) else k).alias(f"_key{i}") for i, k in enumerate(keys)]
    ts = F.col(TS) if TS in rows.columns else parse_datetime(ts_col)
    batch = F.col(batch_col) if batch_col else F.lit(0)
    cols = [c for c in rows.columns]
    picked = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), version_key(ts, batch, F.col(order)))
    out = rows.select("*", *key_exprs).groupBy(*[f"_key{i}" for i in range(len(keys))]).agg(picked.alias("_v"))
    return out.select(*[F.col(f"_v.`{c}`").alias(c) for c in cols])


def _versions(spark, table_dir: str) -> list[str]:
    return [d for d in list_dirs(spark, table_dir)
            if d.rstrip("/").rsplit("/", 1)[-1].startswith("v") and path_exists(spark, f"{d}/_SUCCESS")]


def read_current(spark, table_dir: str) -> DataFrame | None:
    """The latest committed version of a stored table, or None when there is none."""
    versions = _versions(spark, table_dir)
    return spark.read.parquet(versions[-1]) if versions else None


def merge_into(incoming: DataFrame, table_dir: str, keys: list[str | Column],
               ts_col: str = "contentUpdateDate", order: str = SRC_ORDER) -> DataFrame:
    """Merge incoming rows into the stored table under ``table_dir`` and return the new version.

    Versions are folders ``v000001``, ``v000002``, ... each written in one job
    and valid once committed. The incoming batch gets the next number; a
    stopped run left no committed folder, so rerunning it writes the same
    version again. Exact repeats change nothing, and merging the same rows
    twice gives the same table.
    """
    spark = incoming.sparkSession
    versions = _versions(spark, table_dir)
    number = len(versions) + 1
    batch = incoming.withColumns({TS: parse_datetime(ts_col), SEQ: F.lit(number)})
    if versions:
        current = spark.read.parquet(versions[-1])
        batch = current.unionByName(batch.select(*current.columns))
    merged = latest_versions(batch, keys, ts_col, batch_col=SEQ, order=order)
    target = f"{table_dir.rstrip('/')}/v{number:06d}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
