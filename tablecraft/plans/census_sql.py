"""Reference SQL (DuckDB dialect) for the deterministic census queries."""

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CENSUS_ROWS_SQL = rf"""
census_rows AS (
  WITH f AS (
    SELECT line_id, split, list_transform(string_split(line, ','), lambda s: trim(s, ' ')) AS f FROM census_lines
  ), v AS (
    SELECT line_id, split, f,
           list_transform(f, lambda s: CASE WHEN regexp_full_match(s, '{_NUM}') THEN TRY_CAST(s AS DOUBLE) END) AS v
    FROM f
  )
  SELECT line_id, split, v[15] - 1.0 AS label, v[1:14] AS features,
         len(f) = 15 AND len(list_filter(v, lambda x: x IS NULL)) = 0 AND v[15] IN (1.0, 2.0) AS ok
  FROM v
)
"""

INGEST_CENSUS_SQL = f"WITH {CENSUS_ROWS_SQL} SELECT line_id, split, label, features FROM census_rows WHERE ok"

CENSUS_LABEL_SHARES_SQL = f"""WITH {CENSUS_ROWS_SQL}
SELECT split, count(*)::BIGINT AS n, count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_share,
       least(count(*) FILTER (WHERE label = 1) / count(*), 1 - count(*) FILTER (WHERE label = 1) / count(*)) AS majority_error
FROM census_rows WHERE ok GROUP BY split"""
