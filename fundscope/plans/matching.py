"""Matching proposals to funded projects.

A table of proposals is matched at once (a single proposal is the one-row
case). Ranking happens on ids and scores only; the wide project rows are
joined to the at most ``n`` winners per proposal afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.expressions import is_blank, vector_norm
from fundscope.operators.similarity import cosine_top_k
from fundscope.operators.themes import group_into_themes
from fundscope.plans.prepare import NOTEBOOK, prepare_projects_from
from fundscope.plans.sql_rules import NOTEBOOK_ROWS_SQL, blank
from fundscope.session import checkpoint_root
from fundscope.sources.raw import SRC_ORDER, read_raw_tables, read_table
from fundscope.sources.vector_index import IndexValidationError, load_project_index

MATCH_COLUMNS = ["query_id", "rank", "projectID", "similarity", "acronym", "title", "objective",
                 "title_topic", "topic_objective", "funding_id", "ecMaxContribution",
                 "avg_annual_funding_per_participant", "cordis_project_url", "cordis_funding_url",
                 "coordinator", "participant", "thirdParty", "associatedPartner"]


def proposal_vectors(proposals: DataFrame, vec: str = "embedding") -> DataFrame:
    """Proposals that can be matched: non-blank text and a vector, with its norm."""
    return (proposals.filter(~is_blank("text") & F.col(vec).isNotNull())
            .select("query_id", F.col(vec).alias("embedding"))
            .withColumn("norm", vector_norm("embedding")))


def top_matches(queries: DataFrame, index: DataFrame, n: int = 10, index_stats: dict | None = None,
                **kw) -> DataFrame:
    """Per query the ``n`` most cosine-similar indexed projects: ``(query_id, rank, projectID, similarity)``.

    Query vectors of another width than the index are refused.
    ``index_stats`` (rows and width, as returned by index validation) saves a
    scan of the index.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    if index_stats is None:
        row = index.agg(F.min(F.size("embedding")).alias("w"), F.count(F.lit(1)).alias("n")).first()
        index_stats = {"min_width": row["w"], "n_rows": row["n"]}
    width = index_stats["min_width"]
    try:
        top = cosine_top_k(queries, index, n, left_key="query_id", right_key="projectID",
                           right_rows=index_stats["n_rows"], width=width, expected_width=width, **kw)
    except ValueError as err:
        raise IndexValidationError(str(err)) from err
    return top.select(F.col("lkey").alias("query_id"), "rank", F.col("rkey").alias("projectID"),
                      "similarity")


def attach_projects(top: DataFrame, projects: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Join ranked ids to their wide project rows (ids without a row vanish).

    A project with several prepared rows repeats under the same rank.
    """
    return top.join(projects, "projectID", "inner").select(*MATCH_COLUMNS, *extra)


CHILD_TABLES = ("organization", "euroscivoc", "topics", "legal_basis")


def restrict_to_projects(raw: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The raw tables reduced to the rows of the given project ids.

    Every per-project summary depends only on its own project's rows, so the
    wide rows of these projects come out exactly as from the full tables,
    while the summaries run over a few rows instead of all of them. The id
    list is small (at most ``n`` per proposal), so the semi-joins broadcast it.
    """
    out = dict(raw)
    out["project"] = raw["project"].join(ids.withColumnRenamed("projectID", "id"), "id", "left_semi")
    for name in CHILD_TABLES:
        out[name] = raw[name].join(ids, "projectID", "left_semi")
    return out


def match_vectors_from(raw: dict[str, DataFrame], vectors: DataFrame, proposals: DataFrame,
                       n: int = 10, expected_model: str | None = None,
                       extra: tuple[str, ...] = (), restrict: bool = True) -> DataFrame:
    """Matches with prepared rows (exploratory settings) from already-read tables.

    The ranked ids (at most ``n`` per proposal) are written
    once to the shared checkpoint folder; they feed both the restriction of
    the raw tables to the matched projects and the final join, so scoring
    runs once and only matched projects are prepared. ``extra`` names further
    prepared columns to carry along.
    """
    keep_order = SRC_ORDER in extra
    index, stats = load_project_index(vectors, expected_model, with_stats=True, distinct=False)
    top = top_matches(proposal_vectors(proposals), index, n, index_stats=stats)
    if not restrict:
        return attach_projects(top, prepare_projects_from(raw, NOTEBOOK, keep_order), extra)
    checkpoint_root(proposals.sparkSession)
    top = top.checkpoint()
    matched = restrict_to_projects(raw, top.select("projectID").distinct())
    return attach_projects(top, prepare_projects_from(matched, NOTEBOOK, keep_order), extra)


def match_proposal_vectors(spark: SparkSession, tables_dir: str, n: int = 10,
                           expected_model: str | None = None, restrict: bool = True) -> DataFrame:
    """For every proposal, the ``n`` projects with the most similar stored vectors, with their rows."""
    raw = read_raw_tables(spark, tables_dir)
    vectors = read_table(spark, tables_dir, "project_vectors")
    proposals = read_table(spark, tables_dir, "proposals")
    return match_vectors_from(raw, vectors, proposals, n, expected_model, restrict=restrict)


def load_index_job(spark: SparkSession, tables_dir: str, expected_model: str | None = None) -> DataFrame:
    """The validated project index with norms: ``(projectID, embedding, model, norm)``."""
    vectors = read_table(spark, tables_dir, "project_vectors")
    return load_project_index(vectors, expected_model)


def project_themes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Every indexed project's theme, of ``k``, and its similarity to the theme's centre."""
    checkpoint_root(spark)
    return group_into_themes(load_index_job(spark, tables_dir), k)


def all_pairs_similar(index: DataFrame, n: int = 10, rows: int | None = None,
                      width: int | None = None, broadcast_bytes: int = 0, **kw) -> DataFrame:
    """For every indexed project its ``n`` most similar other projects.

    The work grows with the square of the index, so it is dealt in blocks
    whatever the number of files that hold the index.
    """
    top = cosine_top_k(index, index, n, left_key="projectID", right_key="projectID", exclude_same=True,
                       left_rows=rows, right_rows=rows, width=width, broadcast_bytes=broadcast_bytes, **kw)
    return top.select(F.col("lkey").alias("projectID"), "rank", F.col("rkey").alias("neighbourID"),
                      "similarity")


def all_pairs_similar_projects(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Related-project links: the ten nearest other projects of every indexed project."""
    vectors = read_table(spark, tables_dir, "project_vectors")
    index, stats = load_project_index(vectors, with_stats=True, distinct=False)
    return all_pairs_similar(index, n, stats["n_rows"], stats["min_width"])


DEFAULT_SCHEMES = ("HORIZON-RIA", "HORIZON-IA")


def eligible_projects(projects: DataFrame, schemes=DEFAULT_SCHEMES, first_year: int = 2023,
                      last_year: int = 2026, most_partners: int = 24) -> DataFrame:
    """Distinct ids of prepared rows passing the scheme, start-year and consortium-size filters."""
    ok = (F.col("fundingScheme").isin(list(schemes)) & F.col("startYear").between(first_year, last_year)
          & (F.col("n_organisations") <= most_partners))
    return projects.filter(ok).select("projectID").distinct()


def filtered_matches(spark: SparkSession, tables_dir: str, n: int = 10, schemes=DEFAULT_SCHEMES,
                     first_year: int = 2023, last_year: int = 2026, most_partners: int = 24) -> DataFrame:
    """Matches restricted to projects of chosen schemes, start years and consortium sizes.

    The filter is applied to the index before ranking (a semi-join), so all
    ``n`` places go to eligible projects.
    """
    base = tables_dir.rstrip("/")
    raw = read_raw_tables(spark, base)
    eligible = eligible_projects(prepare_projects_from(raw, NOTEBOOK), schemes, first_year, last_year,
                                 most_partners)
    index, stats = load_project_index(read_table(spark, base, "project_vectors"), with_stats=True, distinct=False)
    index = index.join(eligible, "projectID", "left_semi")
    proposals = read_table(spark, base, "proposals")
    return top_matches(proposal_vectors(proposals), index, n, index_stats=stats)


# SQL statements of the ranked results (DuckDB, raw tables as views).
_INDEX_SQL = """
idx AS (
  SELECT projectID, embedding,
         sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS nrm
  FROM (SELECT DISTINCT ON (projectID) projectID, embedding FROM project_vectors)
)"""


def _cosine_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a}.nrm > 0 AND {b}.nrm > 0 THEN list_dot_product(CAST({a}.embedding AS DOUBLE[]), "
            f"CAST({b}.embedding AS DOUBLE[])) / ({a}.nrm * {b}.nrm) ELSE 0.0 END")


ALL_PAIRS_SIMILAR_PROJECTS_SQL = f"""
WITH {_INDEX_SQL},
s AS (SELECT a.projectID, b.projectID AS neighbourID, {_cosine_sql('a', 'b')} AS similarity
      FROM idx a JOIN idx b ON a.projectID <> b.projectID)
SELECT projectID, CAST(rank AS INTEGER) AS rank, neighbourID, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY projectID ORDER BY similarity DESC, neighbourID) AS rank FROM s)
WHERE rank <= 10
"""

FILTERED_MATCHES_SQL = NOTEBOOK_ROWS_SQL + f""", {_INDEX_SQL},
eligible AS (SELECT DISTINCT projectID FROM nb WHERE fundingScheme IN ('HORIZON-RIA', 'HORIZON-IA')
             AND startYear BETWEEN 2023 AND 2026 AND n_organisations <= 24),
q AS (SELECT query_id, embedding,
             sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS nrm
      FROM proposals WHERE NOT {blank('text')} AND embedding IS NOT NULL),
s AS (SELECT q.query_id, idx.projectID, {_cosine_sql('q', 'idx')} AS similarity
      FROM q CROSS JOIN idx WHERE idx.projectID IN (SELECT projectID FROM eligible))
SELECT query_id, CAST(rank AS INTEGER) AS rank, projectID, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, projectID) AS rank FROM s)
WHERE rank <= 10
"""


def approx_top_matches(spark: SparkSession, tables_dir: str, n: int = 10, nprobe: int | None = None) -> DataFrame:
    """Approximate top ``n`` projects per proposal from an inverted-file search over the index.

    Returned similarities are exact cosines of the returned pairs; which
    projects are returned may differ from the exact search.
    """
    from fundscope.operators.ann import approx_top_k
    checkpoint_root(spark)
    base = tables_dir.rstrip("/")
    index, stats = load_project_index(read_table(spark, base, "project_vectors"), with_stats=True)
    queries = proposal_vectors(read_table(spark, base, "proposals"))
    n_rows = index.count()
    top = approx_top_k(queries, index, n, n_rows, stats["min_width"], nprobe=nprobe)
    return top.select(F.col("lkey").alias("query_id"), "rank", F.col("rkey").alias("projectID"), "similarity")
