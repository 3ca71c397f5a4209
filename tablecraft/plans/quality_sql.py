"""Reference SQL (DuckDB dialect) for the quarantine summary."""

from tablecraft.plans.census_sql import CENSUS_ROWS_SQL
from tablecraft.plans.ratings_sql import RATINGS_SQL, TITLES_SQL
from tablecraft.plans.stars_sql import _NUM
from tablecraft.plans.weblog_sql import REQUESTS_SQL

QUARANTINE_SUMMARY_SQL = rf"""WITH {REQUESTS_SQL}, {RATINGS_SQL}, {TITLES_SQL}, {CENSUS_ROWS_SQL},
meter_bad AS (
  SELECT count(*) AS n FROM (SELECT string_split(line, ';') AS f FROM meter_lines)
  WHERE NOT coalesce(regexp_full_match(f[1], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 AND regexp_full_match(f[2], '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                 AND try_strptime(f[1] || ' ' || f[2], '%d/%m/%Y %H:%M:%S') IS NOT NULL, false)
),
star_bad AS (
  SELECT count(*) AS n FROM (
    SELECT list_transform(string_split(line, ','), lambda s: trim(s, ' ')) AS f FROM star_lines)
  WHERE NOT coalesce(len(f) = 5
    AND len(list_filter(f[2:5], lambda s: NOT coalesce(regexp_full_match(s, '{_NUM}')
                                                      AND isfinite(TRY_CAST(s AS DOUBLE)), false))) = 0, false)
)
SELECT 'weblog_lines' AS source, (SELECT count(*) FROM weblog_lines)::BIGINT AS lines,
       (SELECT count(*) FROM requests WHERE n_fields <> 8)::BIGINT AS rejected
UNION ALL SELECT 'meter_lines', (SELECT count(*) FROM meter_lines), (SELECT n FROM meter_bad)
UNION ALL SELECT 'rating_lines', (SELECT count(*) FROM rating_lines), (SELECT count(*) FROM parsed_ratings WHERE NOT ok)
UNION ALL SELECT 'title_lines', (SELECT count(*) FROM title_lines), (SELECT count(*) FROM parsed_titles WHERE item IS NULL)
UNION ALL SELECT 'census_lines', (SELECT count(*) FROM census_lines), (SELECT count(*) FROM census_rows WHERE NOT coalesce(ok, false))
UNION ALL SELECT 'star_lines', (SELECT count(*) FROM star_lines), (SELECT n FROM star_bad)"""
