"""Reading the six raw project-data tables.

Tables are read by header name with every source column kept as it is. Text
values that spell a missing value become null, and each row gets an explicit
``src_order``: the position of its file among the input files sorted by path,
then its row position within the file. Order-sensitive operators (first row,
lists in input order) sort on this column instead of trusting partition order.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that mean "missing" when they make up the whole value (case-sensitive).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
               "None", "<NA>", "#N/A", "#NA"]

RAW_TABLES = ["project", "organization", "euroscivoc", "topics", "legal_basis", "programme"]

# Columns each table must carry for the preparation jobs.
REQUIRED_COLUMNS = {
    "project": ["id", "acronym", "status", "title", "startDate", "endDate", "totalCost",
                "ecMaxContribution", "topics", "fundingScheme", "objective"],
    "organization": ["projectID", "organisationID", "name", "SME", "activityType", "country",
                     "city", "geolocation", "organizationURL", "order", "role", "totalCost"],
    "euroscivoc": ["projectID", "euroSciVocTitle"],
    "topics": ["projectID", "title"],
    "legal_basis": ["projectID", "title"],
    "programme": ["id", "objective"],
}

# Typed columns of the raw tables when they arrive as text (CSV).
ID_COLUMNS = {
    "project": {"id": "bigint", "rcn": "bigint"},
    "organization": {"projectID": "bigint", "organisationID": "bigint", "order": "bigint"},
    "euroscivoc": {"projectID": "bigint"},
    "topics": {"projectID": "bigint"},
    "legal_basis": {"projectID": "bigint"},
    "programme": {},
}

SRC_ORDER = "src_order"
_ROW_BITS = 40  # up to 2**40 rows per file, 2**23 files


class MissingColumnsError(ValueError):
    """A required column is absent from an input table."""


def check_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> None:
    """Fail, naming the missing columns, when ``df`` lacks any of ``required``."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_to_null(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn whole-value missing tokens into nulls in every text column.

    Built as one SQL projection, so a wide table costs one analysis step.
    """
    in_list = ", ".join(_sql_string(t) for t in tokens)
    if not in_list:
        return df
    exprs = []
    for field in df.schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        if isinstance(field.dataType, T.StringType):
            exprs.append(f"CASE WHEN {name} IN ({in_list}) THEN NULL ELSE {name} END AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def _normalised_paths(spark: SparkSession, files: list[str]) -> list[str]:
    jvm = spark._jvm
    return sorted({str(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString()) for f in files})


def _with_order(spark: SparkSession, df: DataFrame, within: Column, paths: list[str] | None = None) -> DataFrame:
    """Add ``src_order``: the file's rank among the input files sorted by path, then ``within``.

    The rank comes from a join with the file list, or is 0 for a single file.
    ``paths`` are the files to rank by, when ``df`` reads only some of them.
    """
    paths = paths or _normalised_paths(spark, df.inputFiles())
    if len(paths) <= 1:
        return df.select("*", within.cast("bigint").alias(SRC_ORDER))
    ranks = spark.createDataFrame(list(enumerate(paths)), "_file_rank bigint, _file_path string")
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file_path"), within.alias("_within"))
    joined = tagged.join(ranks, "_file_path")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.shiftleft(F.col("_file_rank"), _ROW_BITS) + F.col("_within")).alias(SRC_ORDER))


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """A columnar table with ``src_order`` from file rank and row index."""
    return _with_order(spark, spark.read.parquet(path), F.col("_metadata.row_index"))


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated table with a header, every value read as text.

    Quoted fields may hold commas, doubled quotes and newlines, so files are
    read whole (multi-line CSV is not splittable: convert large inputs to
    Parquet once with :func:`land_tables`). Files may order their columns
    differently: each header layout is read by itself and rows are united by name.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    files = sorted(set(reader.csv(path).inputFiles()))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        layouts.setdefault(tuple(reader.csv(file).columns), []).append(file)
    paths = _normalised_paths(spark, files)
    # A whole file sits in one partition, so the row part of the generated id
    # rises with the row position inside each file.
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    parts = [_with_order(spark, reader.csv(own), within, paths) for own in layouts.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else _with_order(spark, reader.csv(path), within)


def _table_path(base: str, name: str, fmt: str) -> str:
    if base.endswith((".parquet", ".csv")):
        return base
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
             tokens: Iterable[str] = NULL_TOKENS, check: bool = True) -> DataFrame:
    """Read one raw table from folder ``base`` (``<base>/<name>.<fmt>``).

    Missing-value tokens become null, ``src_order`` is added, and for CSV the
    id columns are cast to integers. A missing required column is an error
    naming the missing columns.
    """
    path = _table_path(base, name, fmt)
    if fmt == "csv":
        df = read_csv_table(spark, path)
    elif fmt == "parquet":
        df = read_parquet_table(spark, path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if check:
        check_columns(df, REQUIRED_COLUMNS.get(name, []), name)
    df = null_tokens_to_null(df, tokens)
    if fmt == "csv":
        casts = ID_COLUMNS.get(name, {})
        df = df.select(*[(F.col(f"`{c}`").try_cast(casts[c]).alias(c) if c in casts else F.col(f"`{c}`"))
                         for c in df.columns])
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` as stored (no tokens, no order column)."""
    return spark.read.parquet(_table_path(base, name, "parquet"))


def read_raw_tables(spark: SparkSession, base: str, fmt: str = "parquet",
                    tokens: Iterable[str] = NULL_TOKENS) -> dict[str, DataFrame]:
    """All six raw tables, keyed by name."""
    return {name: read_raw(spark, base, name, fmt, tokens) for name in RAW_TABLES}


def without_order(df: DataFrame) -> DataFrame:
    """The table without its ``src_order`` column."""
    return df.drop(SRC_ORDER)


def land_tables(spark: SparkSession, base: str, out_dir: str, fmt: str = "parquet",
                tokens: Iterable[str] = NULL_TOKENS) -> dict[str, str]:
    """Read the six raw tables and write each, with ``src_order``, as Parquet under ``out_dir``.

    Returns the written path of every table. Landing multi-line CSV once
    makes every later read splittable and columnar.
    """
    paths = {}
    for name in RAW_TABLES:
        df = read_raw(spark, base, name, fmt, tokens)
        target = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        paths[name] = target
    return paths


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`land_tables`; it keeps its stored ``src_order``."""
    return spark.read.parquet(path)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, rows, columns (``src_order`` excluded) and null cells."""
    cols = [c for c in df.columns if c != SRC_ORDER]
    nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in cols]
    total = nulls[0] if nulls else F.lit(0)
    for n in nulls[1:]:
        total = total + n
    return df.agg(F.count(F.lit(1)).alias("n_rows"), total.cast("bigint").alias("n_null_cells")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(cols)).cast("int").alias("n_columns"),
        "n_null_cells")
