"""Reference SQL (DuckDB dialect) stating what the corpus word queries return.

Tokens follow a JVM-style split at single spaces: trailing empty tokens are
dropped, an empty line is one empty token, a line of spaces has none.
"""

TOKENS_SQL = """
tokens AS (
  WITH t AS (
    SELECT line_id,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM corpus_lines
  )
  SELECT line_id, unnest(range(len(toks)))::INTEGER AS position, unnest(toks) AS word FROM t
)
"""

_WITH = f"WITH {TOKENS_SQL}, wc AS (SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word)"

TOKENIZE_CORPUS_SQL = f"WITH {TOKENS_SQL} SELECT line_id, position, word FROM tokens"

TOKEN_COUNT_SQL = f"WITH {TOKENS_SQL} SELECT count(*)::BIGINT AS n FROM tokens"

WORD_COUNTS_SQL = f"{_WITH} SELECT word, n FROM wc"

VOCABULARY_SIZE_SQL = f"{_WITH} SELECT count(*)::BIGINT AS n FROM wc"

TOP_WORDS_SQL = f"""{_WITH}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM wc ORDER BY n DESC, word LIMIT 10"""

TOP_LONG_WORDS_SQL = f"""{_WITH}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM wc WHERE length(word) >= 6 ORDER BY n DESC, word LIMIT 10"""

CHARACTER_COUNTS_SQL = f"""WITH {TOKENS_SQL}, ch AS (SELECT unnest(regexp_extract_all(word, '(?s).')) AS ch FROM tokens)
SELECT ch, count(*)::BIGINT AS n FROM ch GROUP BY ch"""

CORPUS_WORD_REPORT_SQL = f"""{_WITH}
SELECT 'tokens' AS section, 1 AS rank, NULL::VARCHAR AS word, (SELECT coalesce(sum(n), 0) FROM wc)::BIGINT AS n
UNION ALL SELECT 'vocabulary', 1, NULL, (SELECT count(*) FROM wc)::BIGINT
UNION ALL SELECT * FROM (SELECT 'top_words', CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER), word, n
                         FROM wc ORDER BY n DESC, word LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'top_long_words', CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER), word, n
                         FROM wc WHERE length(word) >= 6 ORDER BY n DESC, word LIMIT 10)"""

CORPUS_TERM_WEIGHTS_SQL = f"""WITH {TOKENS_SQL},
per_line AS (SELECT line_id, word, count(*)::BIGINT AS n FROM tokens WHERE word != '' GROUP BY ALL),
per_word AS (SELECT word, count(*)::BIGINT AS n_lines FROM per_line GROUP BY word)
SELECT line_id, word, n, n_lines, n * ln((SELECT count(DISTINCT line_id) FROM per_line) / n_lines) AS weight
FROM per_line JOIN per_word USING (word)"""
