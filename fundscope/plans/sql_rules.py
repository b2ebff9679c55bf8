"""SQL building blocks shared by the per-query SQL texts that test the Spark jobs.

The SQL is DuckDB dialect over the raw tables registered as views under
their own names (``project``, ``organization``, ...). It restates the
cleaning rules value by value: missing-value tokens, plain-decimal money with
comma decimals, ``yyyy-MM-dd`` dates, white-space stripping with Unicode
spaces. Only results that do not depend on input order are stated this way.
"""

# Whole-value text tokens that mean "missing".
TOKENS_SQL = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
              "'<NA>', '#N/A', '#NA'")

# Unicode white space, as matched by Java's (?U)\s.
WS_CLASS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def tok(col: str) -> str:
    """A text column with missing-value tokens as null."""
    return f"(CASE WHEN {col} IN ({TOKENS_SQL}) THEN NULL ELSE {col} END)"


def money(expr: str) -> str:
    """Comma-decimal money text (an expression, tokens already mapped) as a double, else null."""
    t = f"replace({expr}, ',', '.')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def iso_date(col: str) -> str:
    """``yyyy-MM-dd`` text as a date, else null."""
    t = tok(col)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def iso_datetime(col: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp, else null."""
    t = tok(col)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({t} AS TIMESTAMP) END)")


def plain_decimal(expr: str) -> str:
    """Plain decimal text as a double, else null."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({expr} AS DOUBLE) END)"


def blank(col: str) -> str:
    """Null, empty or all-white-space text."""
    return f"({col} IS NULL OR regexp_full_match({col}, '{WS_CLASS}*'))"


def stripped(col: str) -> str:
    """Text with Unicode white space removed at both ends."""
    return f"regexp_replace({tok(col)}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


# Rows of the wide project table under the exploratory settings, reduced to
# the columns that do not depend on input order.
NOTEBOOK_ROWS_SQL = f"""
WITH p AS (
  SELECT id AS projectID, {tok('acronym')} AS acronym, {tok('title')} AS title,
         {tok('objective')} AS objective, {tok('status')} AS status,
         {tok('fundingScheme')} AS fundingScheme, {tok('topics')} AS topics,
         {money(tok('totalCost'))} AS totalCost, {money(tok('ecMaxContribution'))} AS ecMaxContribution,
         {iso_date('startDate')} AS startDate, {iso_date('endDate')} AS endDate
  FROM project
), roles AS (
  SELECT projectID,
         count(*) FILTER (WHERE {stripped('role')} IN ('coordinator', 'participant', 'thirdParty',
                                                     'associatedPartner')) AS n_organisations
  FROM organization GROUP BY projectID
), nb AS (
  SELECT p.projectID, p.acronym, p.title, p.objective, p.status, p.fundingScheme, p.totalCost,
         p.ecMaxContribution, p.startDate, year(p.startDate) AS startYear, roles.n_organisations,
         date_diff('day', p.startDate, p.endDate) / 365.25 AS duration_years,
         {tok('t.title')} AS title_topic, {tok('g.objective')} AS topic_objective,
         'HORIZON_' || p.topics AS funding_id,
         'https://cordis.europa.eu/project/id/' || CAST(p.projectID AS VARCHAR) AS cordis_project_url,
         'https://cordis.europa.eu/programme/id/HORIZON_' || p.topics AS cordis_funding_url
  FROM p
  LEFT JOIN roles ON roles.projectID = p.projectID
  LEFT JOIN topics t ON t.projectID = p.projectID
  LEFT JOIN (SELECT {tok('id')} AS id, objective FROM programme) g ON g.id = 'HORIZON_' || p.topics
)
"""

# Top ten indexed projects per matchable proposal joined to those rows (as ``m``).
MATCH_ROWS_SQL = NOTEBOOK_ROWS_SQL + f""", idx AS (
  SELECT projectID, embedding,
         sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS nrm
  FROM (SELECT DISTINCT ON (projectID) projectID, embedding FROM project_vectors)
), q AS (
  SELECT query_id, embedding,
         sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS nrm
  FROM proposals WHERE NOT {blank('text')} AND embedding IS NOT NULL
), scored AS (
  SELECT q.query_id, idx.projectID,
         CASE WHEN q.nrm > 0 AND idx.nrm > 0 THEN list_dot_product(CAST(q.embedding AS DOUBLE[]),
              CAST(idx.embedding AS DOUBLE[])) / (q.nrm * idx.nrm) ELSE 0.0 END AS similarity
  FROM q CROSS JOIN idx
), top AS (
  SELECT query_id, CAST(rank AS INTEGER) AS rank, projectID, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, projectID) AS rank FROM scored)
  WHERE rank <= 10
), m AS (
  SELECT top.query_id, top.rank, top.projectID, top.similarity, nb.* EXCLUDE (projectID)
  FROM top JOIN nb ON nb.projectID = top.projectID
)
"""
