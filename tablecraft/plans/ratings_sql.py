"""Reference SQL (DuckDB dialect) for the deterministic rating and title queries."""

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ID = "CASE WHEN regexp_full_match({f}, '[0-9]{{1,38}}') AND TRY_CAST({f} AS DECIMAL(38,0)) BETWEEN 1 AND 2147483647 THEN CAST({f} AS INTEGER) END"

RATINGS_SQL = rf"""
parsed_ratings AS (
  WITH f AS (SELECT line_id, line, string_split(line, chr(9)) AS f FROM rating_lines),
  typed AS (
    SELECT line_id, line, len(f) AS n_fields,
           {_ID.format(f="f[1]")} AS "user",
           {_ID.format(f="f[2]")} AS item,
           CASE WHEN regexp_full_match(f[3], '{_NUM}') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]{{1,38}}') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
    FROM f
  )
  SELECT *, coalesce(n_fields >= 3 AND "user" IS NOT NULL AND item IS NOT NULL AND rating BETWEEN 1 AND 5, false) AS ok
  FROM typed
),
ratings AS (SELECT line_id, "user", item, rating, ts FROM parsed_ratings WHERE ok),
current_ratings AS (
  SELECT "user", item, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY "user", item ORDER BY ts IS NOT NULL DESC, ts DESC, line_id DESC) AS rn
    FROM ratings) WHERE rn = 1
)
"""

TITLES_SQL = rf"""
parsed_titles AS (
  WITH f AS (SELECT line_id, string_split(line, '|') AS f FROM title_lines)
  SELECT line_id, {_ID.format(f="f[1]")} AS item, f[2] AS title FROM f
),
titles AS (SELECT item, arg_min(title, line_id) AS title FROM parsed_titles WHERE item IS NOT NULL GROUP BY item)
"""

_WITH = f"WITH {RATINGS_SQL}, {TITLES_SQL}"

INGEST_RATINGS_SQL = f"WITH {RATINGS_SQL} SELECT line_id, \"user\", item, rating, ts FROM ratings"

UPSERT_RATINGS_SQL = f"WITH {RATINGS_SQL} SELECT \"user\", item, rating, ts FROM current_ratings"

INGEST_TITLES_SQL = f"WITH {TITLES_SQL} SELECT item, title FROM titles"

MOST_RATED_TITLES_SQL = f"""{_WITH}, c AS (SELECT item, count(*)::BIGINT AS n FROM current_ratings GROUP BY item),
top AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER) AS rank, item, n FROM c ORDER BY n DESC, item LIMIT 10)
SELECT rank, top.item, title, n FROM top LEFT JOIN titles USING (item)"""

TITLE_MEAN_RATINGS_SQL = f"""{_WITH}
SELECT c.item, t.title, count(*)::BIGINT AS n, avg(c.rating) AS mean_rating
FROM current_ratings c LEFT JOIN titles t USING (item) GROUP BY c.item, t.title"""

RATED_ITEMS_WITHOUT_TITLE_SQL = f"""{_WITH}
SELECT item, count(*)::BIGINT AS n_ratings FROM current_ratings WHERE item NOT IN (SELECT item FROM titles) GROUP BY item"""

TITLES_NEVER_RATED_SQL = f"""{_WITH}
SELECT item, title FROM titles WHERE item NOT IN (SELECT item FROM current_ratings)"""

RATING_VALUE_COUNTS_SQL = f"{_WITH} SELECT rating, count(*)::BIGINT AS n FROM current_ratings GROUP BY rating"

RATING_STRINGS_BY_USER_SQL = f"""WITH {RATINGS_SQL}
SELECT "user", count(*)::BIGINT AS n,
       string_agg(CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE CAST(rating AS VARCHAR) END, ''
                  ORDER BY ts IS NOT NULL, ts, line_id) AS history
FROM ratings GROUP BY "user" """

USER_RATING_HISTORY_SQL = f"""{_WITH}, r AS (
  SELECT "user", item, rating,
         count(*) OVER (PARTITION BY "user")::BIGINT AS n_rated,
         CAST(row_number() OVER (PARTITION BY "user" ORDER BY rating DESC, item) AS INTEGER) AS rank
  FROM current_ratings
)
SELECT "user", n_rated, rank, r.item, title, rating FROM r LEFT JOIN titles USING (item) WHERE rank <= 10"""

RATING_COUNT_DISTRIBUTION_SQL = f"""WITH {RATINGS_SQL}, u AS (SELECT "user", count(*) AS n FROM current_ratings GROUP BY "user")
SELECT (1::BIGINT << (length(bin(n)) - 1)) AS bucket_low, (1::BIGINT << length(bin(n))) - 1 AS bucket_high,
       count(*)::BIGINT AS users, sum(n)::BIGINT AS ratings
FROM u GROUP BY ALL"""

SIMILAR_TITLES_SQL = f"""{_WITH}, size AS (SELECT item, sqrt(sum(rating * rating)) AS size FROM current_ratings GROUP BY item),
pairs AS (
  SELECT a.item, b.item AS similar_item, count(*)::BIGINT AS n_common, sum(a.rating * b.rating) AS product
  FROM current_ratings a JOIN current_ratings b ON a."user" = b."user" AND a.item <> b.item GROUP BY ALL
), alike AS (
  SELECT pairs.*, round(product / (s.size * o.size), 9) AS similarity
  FROM pairs JOIN size s USING (item) JOIN size o ON o.item = similar_item
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item ORDER BY similarity DESC, similar_item) AS INTEGER) AS rank FROM alike
)
SELECT item, t.title, rank, similar_item, o.title AS similar_title, n_common, similarity
FROM ranked LEFT JOIN titles t USING (item) LEFT JOIN titles o ON o.item = similar_item WHERE rank <= 10"""
