"""Reference SQL (DuckDB dialect) stating what the point-catalogue queries return.

Pair queries are written as plain self-joins: correct by construction,
quadratic, and therefore only a check for small test tables.
"""

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

POINTS_SQL = rf"""
points AS (
  WITH f AS (
    SELECT line_id, list_transform(string_split(line, ','), lambda s: trim(s, ' ')) AS f FROM star_lines
  ), typed AS (
    SELECT line_id, f[1] AS id,
           CASE WHEN regexp_full_match(f[2], '{_NUM}') THEN TRY_CAST(f[2] AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(f[3], '{_NUM}') THEN TRY_CAST(f[3] AS DOUBLE) END AS y,
           CASE WHEN regexp_full_match(f[4], '{_NUM}') THEN TRY_CAST(f[4] AS DOUBLE) END AS magnitude,
           CASE WHEN regexp_full_match(f[5], '{_NUM}') THEN TRY_CAST(f[5] AS DOUBLE) END AS extra
    FROM f WHERE len(f) = 5
  ), ok AS (
    SELECT * FROM typed
    WHERE isfinite(x) AND isfinite(y) AND isfinite(magnitude) AND isfinite(extra)
  )
  SELECT id, arg_min(x, line_id) AS x, arg_min(y, line_id) AS y,
         arg_min(magnitude, line_id) AS magnitude, arg_min(extra, line_id) AS extra
  FROM ok GROUP BY id
)
"""

_WITH = f"WITH {POINTS_SQL}"

INGEST_STAR_CATALOGUE_SQL = f"{_WITH} SELECT id, x, y, magnitude, extra FROM points"

MAGNITUDE_SUMMARY_SQL = f"""{_WITH}
SELECT count(*)::BIGINT AS n, avg(magnitude) AS mean, stddev_samp(magnitude) AS stddev,
       min(magnitude) AS min, max(magnitude) AS max FROM points"""

BRIGHTEST_STAR_SQL = f"{_WITH} SELECT id, x, y, magnitude, extra FROM points ORDER BY magnitude, id LIMIT 1"

MAGNITUDE_HISTOGRAM_SQL = f"""{_WITH}
SELECT CAST(trunc(magnitude) AS BIGINT) AS bin, count(*)::BIGINT AS n FROM points GROUP BY bin ORDER BY bin"""

FARTHEST_PAIR_SQL = f"""{_WITH}, pairs AS (
  SELECT a.id AS id_a, b.id AS id_b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM points a JOIN points b ON a.id < b.id
  UNION ALL SELECT id, id, 0.0 FROM points WHERE (SELECT count(*) FROM points) = 1
)
SELECT id_a, id_b, distance FROM pairs ORDER BY distance DESC, id_a, id_b LIMIT 1"""

DENSEST_STARS_SQL = f"""{_WITH}, c AS (
  SELECT a.id, count(*)::BIGINT AS n FROM points a JOIN points b
    ON sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 10
  GROUP BY a.id
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, id) AS INTEGER) AS rank, id, n FROM c ORDER BY n DESC, id LIMIT 10"""

STAR_NEIGHBOUR_PAIRS_SQL = f"""{_WITH}
SELECT a.id AS id_a, b.id AS id_b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM points a JOIN points b ON a.id < b.id
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 10"""

STAR_GROUPS_SQL = f"""WITH RECURSIVE {POINTS_SQL}, links AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM points a JOIN points b
    ON sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 10
), reached AS (
  SELECT id, id AS other FROM points
  UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
), grouped AS (SELECT id, min(other) AS group_id FROM reached GROUP BY id)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM grouped"""

REGION_STAR_SHARE_SQL = f"""{_WITH}
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE magnitude < 20)::BIGINT AS hits,
       1.0 * count(*) FILTER (WHERE magnitude < 20) / nullif(count(*), 0) AS share FROM points"""

STAR_CATALOGUE_REPORT_SQL = f"""{_WITH},
hist AS (SELECT CAST(trunc(magnitude) AS BIGINT) AS bin, count(*) AS n FROM points GROUP BY bin),
far AS ({FARTHEST_PAIR_SQL.replace(_WITH + ", ", "WITH ")}),
dense AS ({DENSEST_STARS_SQL.replace(_WITH + ", ", "WITH ")})
SELECT 'summary' AS section, 'count' AS label, count(*)::DOUBLE AS value FROM points
UNION ALL SELECT 'summary', 'mean', avg(magnitude) FROM points
UNION ALL SELECT 'summary', 'stddev', stddev_samp(magnitude) FROM points
UNION ALL SELECT 'summary', 'min', min(magnitude) FROM points
UNION ALL SELECT 'summary', 'max', max(magnitude) FROM points
UNION ALL SELECT * FROM (SELECT 'brightest', id, magnitude FROM points ORDER BY magnitude, id LIMIT 1)
UNION ALL SELECT 'histogram', CAST(bin AS VARCHAR), n::DOUBLE FROM hist
UNION ALL SELECT 'farthest', id_a || '|' || id_b, distance FROM far
UNION ALL SELECT 'densest', id, n::DOUBLE FROM dense"""
