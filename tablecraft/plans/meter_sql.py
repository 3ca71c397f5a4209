"""Reference SQL (DuckDB dialect) stating what the smart-meter queries return."""

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MEASURES = [
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]


def _measure(i: int, name: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{i}], '{_NUM}') THEN TRY_CAST(f[{i}] AS DOUBLE) END AS {name}"


READINGS_SQL = f"""
readings AS (
  WITH f AS (SELECT line_id, meter_id, string_split(line, ';') AS f FROM meter_lines),
  typed AS (
    SELECT line_id, meter_id,
           CASE WHEN regexp_full_match(f[1], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 AND regexp_full_match(f[2], '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                THEN try_strptime(f[1] || ' ' || f[2], '%d/%m/%Y %H:%M:%S') END AS ts,
           {", ".join(_measure(i + 3, m) for i, m in enumerate(_MEASURES))}
    FROM f
  ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY line_id DESC) AS rn FROM typed WHERE ts IS NOT NULL
  )
  SELECT meter_id, ts, {", ".join(_MEASURES)} FROM ranked WHERE rn = 1
)
"""

_WITH = f"WITH {READINGS_SQL}"

INGEST_METER_READINGS_SQL = f"{_WITH} SELECT * FROM readings"

YEARLY_USAGE_SQL = f"""{_WITH}
SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, sum(global_active_power) AS usage FROM readings GROUP BY ALL"""

ANNUALISED_USAGE_SQL = f"""{_WITH}, y AS (
  SELECT meter_id, CAST(year(ts) AS INTEGER) AS year,
         CAST(count(DISTINCT month(ts)) FILTER (WHERE global_active_power IS NOT NULL) AS INTEGER) AS months,
         sum(global_active_power) AS usage
  FROM readings GROUP BY ALL
)
SELECT meter_id, year, months, usage, usage * 12 / months AS annualised FROM y WHERE months >= 2"""

MONTHLY_USAGE_SQL = f"""{_WITH}
SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       sum(global_active_power) AS usage FROM readings GROUP BY ALL"""

DAILY_USAGE_SQL = f"""{_WITH}
SELECT meter_id, CAST(ts AS DATE) AS day, sum(global_active_power) AS usage FROM readings GROUP BY ALL"""

DAY_PROFILE_SQL = f"""{_WITH}
SELECT meter_id, strftime(ts, '%H:%M:%S') AS time, global_active_power FROM readings
WHERE CAST(ts AS DATE) = (SELECT min(CAST(ts AS DATE)) FROM readings)"""

SUBMETER_DAILY_USAGE_SQL = f"""{_WITH}
SELECT meter_id, CAST(ts AS DATE) AS day, sum(sub_metering_1) AS kitchen_wh, sum(sub_metering_2) AS laundry_wh,
       sum(sub_metering_3) AS heater_wh FROM readings GROUP BY ALL"""

SUBMETER_DAY_PROFILE_SQL = f"""{_WITH}
SELECT meter_id, strftime(ts, '%H:%M:%S') AS time, sub_metering_1 AS kitchen_wh, sub_metering_2 AS laundry_wh
FROM readings WHERE CAST(ts AS DATE) = (SELECT min(CAST(ts AS DATE)) FROM readings)"""

HOURLY_PROFILE_SQL = f"""{_WITH}
SELECT dayofweek(ts) IN (0, 6) AS is_weekend, CAST(hour(ts) AS INTEGER) AS hour, count(*)::BIGINT AS n,
       avg(global_active_power) AS mean_power
FROM readings WHERE global_active_power IS NOT NULL GROUP BY ALL"""

CHANNEL_OVERLAP_SQL = f"""{_WITH}, p AS (
  SELECT meter_id, CAST(ts AS DATE) AS day, sub_metering_1 AS a, sub_metering_2 AS b,
         sub_metering_1 IS NOT NULL AND sub_metering_2 IS NOT NULL AS both_present FROM readings
)
SELECT meter_id, day, count(*) FILTER (WHERE both_present)::BIGINT AS n_pairs,
       count(*) FILTER (WHERE both_present AND a > 0 AND b > 0)::BIGINT AS both_on,
       CASE WHEN count(*) FILTER (WHERE both_present) >= 2
             AND stddev_samp(a) FILTER (WHERE both_present) > 0
             AND stddev_samp(b) FILTER (WHERE both_present) > 0
            THEN covar_samp(a, b) FILTER (WHERE both_present)
                 / (stddev_samp(a) FILTER (WHERE both_present) * stddev_samp(b) FILTER (WHERE both_present)) END AS corr
FROM p GROUP BY meter_id, day"""

WEEKLY_HABITS_SQL = f"""{_WITH}, d AS (
  SELECT meter_id, CAST(ts AS DATE) AS day, sum(sub_metering_2) AS laundry, sum(sub_metering_1) AS kitchen
  FROM readings GROUP BY ALL
), w AS (SELECT *, CAST(day - CAST((dayofweek(day) + 1) % 7 AS INTEGER) AS DATE) AS week_start FROM d)
SELECT meter_id, week_start,
       arg_max(day, (laundry, -epoch(day))) FILTER (WHERE laundry IS NOT NULL) AS peak_day,
       max(laundry) AS peak_laundry_wh,
       count(*) FILTER (WHERE kitchen <= 0)::BIGINT AS idle_kitchen_days,
       count(*)::BIGINT AS days_with_readings
FROM w GROUP BY meter_id, week_start"""

MISSING_PROFILE_SQL = f"""{_WITH}
SELECT meter_id, CAST(ts AS DATE) AS day, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE {" AND ".join(f"{m} IS NULL" for m in _MEASURES)})::BIGINT AS n_missing,
       count(*) FILTER (WHERE {" AND ".join(f"{m} IS NULL" for m in _MEASURES)}) / count(*) AS missing_share
FROM readings GROUP BY ALL"""

UNMETERED_ENERGY_SQL = f"""{_WITH}
SELECT meter_id, ts, global_active_power * 1000 / 60 - sub_metering_1 - sub_metering_2 - sub_metering_3 AS wh FROM readings"""

READING_GAPS_SQL = f"""{_WITH}, s AS (
  SELECT meter_id, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS gap_start, ts AS gap_end FROM readings
)
SELECT meter_id, gap_start, gap_end, (date_diff('minute', gap_start, gap_end) - 1)::BIGINT AS missing_minutes
FROM s WHERE gap_start IS NOT NULL AND gap_end > gap_start + INTERVAL 1 MINUTE"""

MONTHLY_PEAK_SUM_SQL = f"""{_WITH}, d AS (
  SELECT meter_id, CAST(ts AS DATE) AS day, greatest(0.0, coalesce(max(global_active_power), 0.0)) AS peak
  FROM readings GROUP BY ALL
)
SELECT meter_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       count(*)::BIGINT AS days, 0.0 + sum(peak) AS peak_sum FROM d GROUP BY ALL"""

BUCKETED_FOLD_TOTAL_SQL = f"""{_WITH}, b AS (
  SELECT meter_id, CAST(ts AS DATE) AS day, 1.0 + coalesce(sum(global_active_power), 0.0) AS folded
  FROM readings GROUP BY ALL
)
SELECT meter_id, count(*)::BIGINT AS buckets, 1.0 + sum(folded) AS total FROM b GROUP BY meter_id"""

METER_POWER_SUMMARY_SQL = f"""{_WITH}
SELECT meter_id, count(global_active_power)::BIGINT AS n, avg(global_active_power) AS mean,
       stddev_samp(global_active_power) AS stddev, min(global_active_power) AS min, max(global_active_power) AS max
FROM readings GROUP BY meter_id"""

METER_USAGE_REPORT_SQL = f"""{_WITH}, y AS (
  SELECT meter_id, year(ts) AS year,
         count(DISTINCT month(ts)) FILTER (WHERE global_active_power IS NOT NULL) AS months,
         sum(global_active_power) AS usage FROM readings GROUP BY ALL
)
SELECT meter_id, 'year' AS grain, CAST(year AS VARCHAR) AS period, usage FROM y
UNION ALL SELECT meter_id, 'annualised', CAST(year AS VARCHAR), usage * 12 / months FROM y WHERE months >= 2
UNION ALL SELECT meter_id, 'month', strftime(ts, '%Y-%m'), sum(global_active_power) FROM readings GROUP BY ALL
UNION ALL SELECT meter_id, 'day', strftime(ts, '%Y-%m-%d'), sum(global_active_power) FROM readings GROUP BY ALL"""

METER_VOLTAGE_PROFILE_SQL = f"""{_WITH}
SELECT meter_id, CAST(hour(ts) AS INTEGER) AS hour, count(*)::BIGINT AS n, avg(voltage) AS mean_voltage,
       min(voltage) AS min_voltage, max(voltage) AS max_voltage
FROM readings WHERE voltage IS NOT NULL GROUP BY ALL"""


FILLED_METER_SERIES_SQL = f"""{_WITH}, m AS (
  SELECT *, date_trunc('minute', ts) AS minute FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, date_trunc('minute', ts) ORDER BY ts DESC) = 1
), d AS (
  SELECT meter_id, CAST(minute AS DATE) AS day, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
  FROM m GROUP BY meter_id, CAST(minute AS DATE)
), s AS (
  SELECT d.*, m.ts IS NOT NULL AS has_reading, {", ".join(_MEASURES)} FROM d LEFT JOIN m USING (meter_id, minute)
), b AS (
  SELECT *, {", ".join(
      f"last_value(CASE WHEN {m} IS NOT NULL THEN minute END IGNORE NULLS) OVER before AS {m}_t0, "
      f"last_value({m} IGNORE NULLS) OVER before AS {m}_v0, "
      f"first_value(CASE WHEN {m} IS NOT NULL THEN minute END IGNORE NULLS) OVER after AS {m}_t1, "
      f"first_value({m} IGNORE NULLS) OVER after AS {m}_v1" for m in _MEASURES)}
  FROM s WINDOW before AS (PARTITION BY meter_id, day ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                after AS (PARTITION BY meter_id, day ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT meter_id, minute, has_reading,
       ({" + ".join(f"({m} IS NULL AND {m}_v0 + {m}_v1 IS NOT NULL)::INTEGER" for m in _MEASURES)}) AS n_filled,
       {", ".join(
           f"coalesce({m}, {m}_v0 + ({m}_v1 - {m}_v0) * epoch({m}_t0 - minute) / epoch({m}_t0 - {m}_t1)) AS {m}"
           for m in _MEASURES)}
FROM b"""
