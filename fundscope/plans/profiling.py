"""Profiling jobs: table shapes, null counts, frequencies and distributions.

Every chart of the exploratory analysis is re-aimed as the table of numbers
behind it. All jobs read a folder of raw tables; distribution jobs work on the
wide project table under the exploratory settings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.expressions import parse_date, parse_datetime, parse_money
from fundscope.operators import distributions as dist
from fundscope.operators.cleaning import clean_projects, split_geolocation
from fundscope.plans.prepare import NOTEBOOK, prepare_organisations_from, prepare_projects_from
from fundscope.session import checkpoint_root
from fundscope.plans.sql_rules import NOTEBOOK_ROWS_SQL, iso_date, iso_datetime, money, plain_decimal, tok
from fundscope.sources.raw import RAW_TABLES, SRC_ORDER, read_raw_tables, table_profile, without_order, read_table

LOG_FUNDING_SERIES = ["totalCost", "avg_funding_per_participant", "avg_annual_funding_per_participant"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_projects_from(read_raw_tables(spark, tables_dir), NOTEBOOK)


def all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The six raw tables (without ``src_order``) and the two prepared ones."""
    raw = read_raw_tables(spark, tables_dir)
    tables = {name: without_order(raw[name]) for name in RAW_TABLES}
    tables["project_merged"] = prepare_projects_from(raw, NOTEBOOK)
    tables["org_unique_detailed"] = prepare_organisations_from(raw["organization"])
    return tables


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of every raw and prepared table."""
    frames = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in all_tables(spark, tables_dir).items()]
    return _union(frames)


def null_counts_of(name: str, df: DataFrame) -> DataFrame:
    """Nulls per column of one table, one aggregation pass, as ``(table_name, column_name, n_null)``."""
    cols = [c for c in df.columns if c != SRC_ORDER]
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null"))
                                  for i, c in enumerate(cols)]))
    return counts.select(stacked.alias("_s")).select(
        F.lit(name).alias("table_name"), "_s.column_name", F.col("_s.n_null").cast("bigint").alias("n_null"))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of every raw and prepared table."""
    return _union([null_counts_of(name, df) for name, df in all_tables(spark, tables_dir).items()])


def ingest_raw_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Land the six raw tables (tokens to null, input order tagged) and profile what was landed.

    Returns one row per table: rows, source columns and null cells, read back
    from the landed Parquet tables (written to ``out_dir``, by default a fresh
    folder under the shared checkpoint root).
    """
    from fundscope.session import new_work_dir
    from fundscope.sources.raw import land_tables, read_landed

    paths = land_tables(spark, tables_dir, out_dir or new_work_dir(spark, "landed"), fmt)
    tables = {name: read_landed(spark, p) for name, p in paths.items()}
    return _union([table_profile(name, tables[name]) for name in RAW_TABLES])


def rows_with_null(spark: SparkSession, tables_dir: str, column: str = "ecSignatureDate") -> DataFrame:
    """Project rows whose cleaned ``column`` is missing, with the raw text it came from."""
    raw = read_raw_tables(spark, tables_dir)["project"]
    cleaned = clean_projects(raw.withColumn("_raw", F.col(column)))
    return cleaned.filter(F.col(column).isNull()).select(
        "id", "acronym", "title", F.col("_raw").alias("raw_value"))


def status_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage per non-null status (share rounded half-even to 3 places, then x100)."""
    counts = (_notebook(spark, tables_dir).filter(F.col("status").isNotNull())
              .groupBy("status").agg(F.count(F.lit(1)).alias("n_rows")))
    # the window runs over the aggregated rows: one per distinct status
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    return counts.select("status", "n_rows", (F.rint(share * 1000.0) / 1000.0 * 100.0).alias("percent"))


def zero_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of prepared rows whose total cost is exactly zero (nulls count in the total)."""
    df = _notebook(spark, tables_dir)
    out = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("totalCost") == 0).alias("n_zero"))
    return out.select("n_rows", F.col("n_zero").cast("bigint").alias("n_zero"),
                      F.try_divide(F.col("n_zero") * 100.0, F.col("n_rows")).alias("zero_percent"))


def threshold_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the positive-cost subset and the at-most-25-partners subset."""
    df = _notebook(spark, tables_dir)
    kept = {"positive_cost": F.col("totalCost") > 0, "at_most_25_partners": F.col("n_organisations") <= 25}
    counts = df.agg(*(f.alias(f"{name}_{what}") for name, ok in kept.items() for what, f in (
        ("rows", F.count_if(ok)), ("projects", F.count_distinct(F.when(ok, F.col("projectID")))))))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("subset"), F.col(f"{name}_rows").alias("n_rows"), F.col(f"{name}_projects").alias("n_projects"))
        for name in kept))))


def _materialised(spark: SparkSession, values: DataFrame) -> DataFrame:
    """Write a long ``(series, value)`` table to the shared checkpoint folder once.

    The distribution operators read their values in several passes
    (statistics, then bins or whiskers); without this each pass would rerun
    the whole preparation.
    """
    checkpoint_root(spark)
    return values.checkpoint()


def _hist(values: DataFrame, bins: int) -> DataFrame:
    return dist.histogram(values, bins).drop("series")


def duration_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of project duration in years."""
    values = dist.long_form(_notebook(spark, tables_dir), {"duration_years": "duration_years"})
    return _hist(_materialised(spark, values), bins)


def partner_count_histogram(spark: SparkSession, tables_dir: str, bins: int = 48,
                            most: int = 25) -> DataFrame:
    """Equal-width bins of partners per project for projects with at most ``most`` partners."""
    df = _notebook(spark, tables_dir).filter(F.col("n_organisations") <= most)
    return _hist(_materialised(spark, dist.long_form(df, {"n_organisations": "n_organisations"})), bins)


def _log_funding_values(df: DataFrame) -> DataFrame:
    positive = df.filter(F.col("totalCost") > 0)
    return dist.long_form(positive, {
        c: F.when(F.col(c) > 0, F.log10(F.col(c))) for c in LOG_FUNDING_SERIES})


def log_funding_histograms(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin histograms of log10 total cost and of both funding averages (positive cost only)."""
    return dist.histogram(_materialised(spark, _log_funding_values(_notebook(spark, tables_dir))), bins)


def density_curves(spark: SparkSession, tables_dir: str, points: int = 200, bins: int = 50) -> DataFrame:
    """Exact Gaussian kernel densities of the three log-funding series."""
    values = _materialised(spark, _log_funding_values(_notebook(spark, tables_dir)))
    return dist.density_curve(values, points, bins)


def approx_density_curves(spark: SparkSession, tables_dir: str, points: int = 200,
                          bins: int = 50) -> DataFrame:
    """Kernel densities of the log-funding series from pre-binned values."""
    values = _materialised(spark, _log_funding_values(_notebook(spark, tables_dir)))
    return dist.density_curve_binned(values, points, bins)


def _box_values(df: DataFrame) -> DataFrame:
    cost = dist.long_form(df.filter(F.col("totalCost") > 0), {"log_totalCost": F.log10("totalCost")})
    partners = dist.long_form(df, {"n_organisations": "n_organisations"})
    return cost.unionByName(partners)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of log total cost and of partners per project."""
    return dist.box_stats(_materialised(spark, _box_values(_notebook(spark, tables_dir))))


def approx_box_stats(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of the box-plot series, with exact counts."""
    return dist.approx_quartiles(_box_values(_notebook(spark, tables_dir)), accuracy)


def projects_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows per start year."""
    return (_notebook(spark, tables_dir).filter(F.col("startYear").isNotNull())
            .groupBy("startYear").agg(F.count(F.lit(1)).alias("n_rows")))


def size_vs_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consortium size against total cost for rows with positive cost."""
    df = _notebook(spark, tables_dir)
    return (df.filter((F.col("totalCost") > 0) & F.col("n_organisations").isNotNull())
            .select("projectID", "n_organisations", "totalCost", F.log10("totalCost").alias("log10_cost")))


def cast_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned column: rows, present raw values, and present values the cleaning nulled."""
    raw = read_raw_tables(spark, tables_dir)
    project, org = raw["project"], raw["organization"]
    project_rules = {"startDate": parse_date("startDate"), "endDate": parse_date("endDate"),
                     "ecSignatureDate": parse_date("ecSignatureDate"),
                     "totalCost": parse_money("totalCost"),
                     "ecMaxContribution": parse_money("ecMaxContribution")}
    coords = split_geolocation(org.select("geolocation"))
    org_rules = {"totalCost": (F.col("totalCost"), parse_money(F.coalesce("totalCost", F.lit("0")))),
                 "contentUpdateDate": (F.col("contentUpdateDate"), parse_datetime("contentUpdateDate"))}

    def audit(name: str, df: DataFrame, rules: dict) -> DataFrame:
        aggs = []
        for i, (col, (raw_c, clean_c)) in enumerate(rules.items()):
            present = raw_c.isNotNull()
            aggs += [F.count_if(present).alias(f"p{i}"), F.count_if(present & clean_c.isNull()).alias(f"l{i}")]
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(f"p{i}").alias("n_present"),
                     F.col(f"l{i}").alias("n_lost")) for i, col in enumerate(rules)]))
        return counts.select("n_rows", stacked.alias("_s")).select(
            F.lit(name).alias("table_name"), "_s.column_name", "n_rows",
            F.col("_s.n_present").cast("bigint").alias("n_present"),
            F.col("_s.n_lost").cast("bigint").alias("n_lost"))

    p = audit("project", project, {c: (F.col(c), e) for c, e in project_rules.items()})
    o = audit("organization", org, org_rules)
    c = audit("organization", coords, {
        "latitude": (F.col("geolocation"), F.col("latitude")),
        "longitude": (F.col("geolocation"), F.col("longitude"))})
    return _union([p, o, c])


def repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that occur in more than one row of tables joined by key, with distinct whole rows among them.

    Rows are compared as stored, every column included (nulls equal).
    """
    base = tables_dir.rstrip("/")
    tables = {name: (read_table(spark, base, name), key) for name, key in
              [("project", "id"), ("topics", "projectID"), ("programme", "id"), ("project_vectors", "projectID")]}
    frames = []
    for name, (df, key) in tables.items():
        keyed = df.withColumn("_key", F.col(key).cast("string"))
        # Only keys are shuffled to find the repeated ones; whole rows are compared for these alone.
        repeated = df.groupBy(F.col(key).cast("string").alias("_key")).count().filter("count > 1").select("_key")
        keyed = keyed.join(repeated, "_key", "left_semi")
        per_row = keyed.groupBy("_key", *[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count(F.lit(1)).alias("_n"))
        frames.append(per_row.groupBy("_key").agg(
            F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .filter(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("table_name"), F.col("_key").alias("key_value"), "n_rows",
                    "n_distinct_rows"))
    return _union(frames)


# SQL statements of the results above that do not depend on input order,
# over the raw tables registered as views under their own names (DuckDB).

PROJECTS_PER_YEAR_SQL = NOTEBOOK_ROWS_SQL + """
SELECT CAST(startYear AS INTEGER) AS startYear, count(*) AS n_rows FROM nb
WHERE startYear IS NOT NULL GROUP BY startYear
"""

STATUS_FREQUENCIES_SQL = NOTEBOOK_ROWS_SQL + """
SELECT status, n_rows, round_even(n_rows / sum(n_rows) OVER () * 1000.0, 0) / 1000.0 * 100.0 AS percent
FROM (SELECT status, count(*) AS n_rows FROM nb WHERE status IS NOT NULL GROUP BY status)
"""

ZERO_COST_SHARE_SQL = NOTEBOOK_ROWS_SQL + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE totalCost = 0) AS n_zero,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE totalCost = 0) * 100.0 / count(*) END AS zero_percent
FROM nb
"""

THRESHOLD_SUBSETS_SQL = NOTEBOOK_ROWS_SQL + """
SELECT 'positive_cost' AS subset, count(*) AS n_rows, count(DISTINCT projectID) AS n_projects
FROM nb WHERE totalCost > 0
UNION ALL
SELECT 'at_most_25_partners', count(*), count(DISTINCT projectID) FROM nb WHERE n_organisations <= 25
"""

SIZE_VS_COST_SQL = NOTEBOOK_ROWS_SQL + """
SELECT projectID, n_organisations, totalCost, log10(totalCost) AS log10_cost
FROM nb WHERE totalCost > 0 AND n_organisations IS NOT NULL
"""


def _histogram_sql(values_sql: str, bins: int) -> str:
    return NOTEBOOK_ROWS_SQL + f""", v AS ({values_sql}),
s0 AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n FROM v),
s AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, n FROM s0),
sw AS (SELECT lo, hi, n, (hi - lo) / {float(bins)} AS w FROM s),
b AS (SELECT CAST(least(floor((x - lo) / w) + 1, {bins}) AS INTEGER) AS bin, count(*) AS n
      FROM v, sw GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(b.n, 0) AS n
FROM sw CROSS JOIN range(1, {bins + 1}) g(bin) LEFT JOIN b ON b.bin = g.bin
WHERE sw.n > 0
"""


DURATION_HISTOGRAM_SQL = _histogram_sql(
    "SELECT duration_years AS x FROM nb WHERE duration_years IS NOT NULL", 10)

PARTNER_COUNT_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(n_organisations AS DOUBLE) AS x FROM nb WHERE n_organisations <= 25", 48)

BOX_STATS_SQL = NOTEBOOK_ROWS_SQL + """, v AS (
  SELECT 'log_totalCost' AS series, log10(totalCost) AS x FROM nb WHERE totalCost > 0
  UNION ALL
  SELECT 'n_organisations', CAST(n_organisations AS DOUBLE) FROM nb WHERE n_organisations IS NOT NULL
), q AS (
  SELECT series, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM v GROUP BY series
)
SELECT q.series, q.n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON v.series = q.series
GROUP BY q.series, q.n, q1, median, q3
"""

ROWS_WITH_NULL_SQL = f"""
SELECT id, {tok('acronym')} AS acronym, {tok('title')} AS title, {tok('ecSignatureDate')} AS raw_value
FROM project WHERE {iso_date('ecSignatureDate')} IS NULL
"""

_GEO_PARTS = f"string_split({tok('geolocation')}, ',')"

CAST_LOSS_AUDIT_SQL = f"""
WITH pr AS (SELECT * FROM project), o AS (
  SELECT *, {_GEO_PARTS} AS parts FROM organization
), g AS (
  SELECT {tok('geolocation')} AS geo,
         CASE WHEN len(parts) <= 2 THEN {plain_decimal('parts[1]')} END AS lat,
         CASE WHEN len(parts) <= 2 THEN {plain_decimal('parts[2]')} END AS lon
  FROM o
)
SELECT 'project' AS table_name, 'startDate' AS column_name, count(*) AS n_rows,
       count({tok('startDate')}) AS n_present,
       count(*) FILTER (WHERE {tok('startDate')} IS NOT NULL AND {iso_date('startDate')} IS NULL) AS n_lost FROM pr
UNION ALL
SELECT 'project', 'endDate', count(*), count({tok('endDate')}),
       count(*) FILTER (WHERE {tok('endDate')} IS NOT NULL AND {iso_date('endDate')} IS NULL) FROM pr
UNION ALL
SELECT 'project', 'ecSignatureDate', count(*), count({tok('ecSignatureDate')}),
       count(*) FILTER (WHERE {tok('ecSignatureDate')} IS NOT NULL AND {iso_date('ecSignatureDate')} IS NULL) FROM pr
UNION ALL
SELECT 'project', 'totalCost', count(*), count({tok('totalCost')}),
       count(*) FILTER (WHERE {tok('totalCost')} IS NOT NULL AND {money(tok('totalCost'))} IS NULL) FROM pr
UNION ALL
SELECT 'project', 'ecMaxContribution', count(*), count({tok('ecMaxContribution')}),
       count(*) FILTER (WHERE {tok('ecMaxContribution')} IS NOT NULL
                        AND {money(tok('ecMaxContribution'))} IS NULL) FROM pr
UNION ALL
SELECT 'organization', 'totalCost', count(*), count({tok('totalCost')}),
       count(*) FILTER (WHERE {tok('totalCost')} IS NOT NULL
                        AND {money("coalesce(" + tok('totalCost') + ", '0')")} IS NULL) FROM o
UNION ALL
SELECT 'organization', 'contentUpdateDate', count(*), count({tok('contentUpdateDate')}),
       count(*) FILTER (WHERE {tok('contentUpdateDate')} IS NOT NULL
                        AND {iso_datetime('contentUpdateDate')} IS NULL) FROM o
UNION ALL
SELECT 'organization', 'latitude', count(*), count(geo), count(*) FILTER (WHERE geo IS NOT NULL AND lat IS NULL) FROM g
UNION ALL
SELECT 'organization', 'longitude', count(*), count(geo), count(*) FILTER (WHERE geo IS NOT NULL AND lon IS NULL) FROM g
"""


REPEATED_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, r.key_value, r.n_rows, d.n_distinct_rows
FROM (SELECT CAST({key} AS VARCHAR) AS key_value, count(*) AS n_rows FROM {table}
      GROUP BY 1 HAVING count(*) >= 2) r
JOIN (SELECT key_value, count(*) AS n_distinct_rows
      FROM (SELECT DISTINCT CAST({key} AS VARCHAR) AS key_value, * FROM {table}) GROUP BY 1) d
  ON d.key_value = r.key_value""" for table, key in [
    ("project", "id"), ("topics", "projectID"), ("programme", "id"), ("project_vectors", "projectID")])


def table_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of every raw and prepared table."""
    rows = [(name, f.name, f.dataType.simpleString())
            for name, df in all_tables(spark, tables_dir).items() for f in df.schema.fields if f.name != SRC_ORDER]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def table_preview(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of every raw table in input order, each row as JSON text.

    Taking the first rows is a distributed top-k on the input-order column
    (each partition keeps its first rows), not a scan on the driver.
    """
    raw = read_raw_tables(spark, tables_dir)
    frames = []
    for name in RAW_TABLES:
        df = raw[name]
        cols = [c for c in df.columns if c != SRC_ORDER]
        head = df.orderBy(SRC_ORDER).limit(rows).select(
            F.lit(name).alias("table_name"), SRC_ORDER,
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols])).alias("row_json"))
        w = Window.partitionBy("table_name").orderBy(SRC_ORDER)
        frames.append(head.select("table_name", F.row_number().over(w).cast("int").alias("row_number"), "row_json"))
    return _union(frames)
