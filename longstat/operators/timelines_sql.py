"""Reference SQL (DuckDB dialect) for the states of the Gold rates after every load."""

GOLD_VINTAGES_SQL = r"""
WITH o AS (
  SELECT DATAFLOW AS dataflow, geo AS country_code_eurostat, CAST(TIME_PERIOD AS BIGINT) AS year,
         freq, wst_oper, TIME_PERIOD AS period, CAST(_loaded_at AS TIMESTAMP) AS loaded_at,
         CASE WHEN regexp_full_match(OBS_VALUE, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(OBS_VALUE AS DOUBLE) END AS v
  FROM obs_totals WHERE unit = 'PC' AND wst_oper IN ('RCY_REU', 'RCV_REU')),
times AS (SELECT DISTINCT dataflow, country_code_eurostat, year, loaded_at AS t FROM o),
kept AS (
  SELECT times.*, o.wst_oper, o.v
  FROM times JOIN o ON o.dataflow = times.dataflow AND o.country_code_eurostat = times.country_code_eurostat
                   AND o.year = times.year AND o.loaded_at <= times.t
  QUALIFY o.loaded_at = max(o.loaded_at) OVER (
    PARTITION BY times.dataflow, times.country_code_eurostat, times.year, times.t, o.freq, o.wst_oper, o.period)),
states AS (
  SELECT dataflow, country_code_eurostat, year, t, max(v) FILTER (WHERE wst_oper = 'RCY_REU') AS recycling,
         max(v) FILTER (WHERE wst_oper = 'RCV_REU') AS recovery
  FROM kept GROUP BY ALL),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY dataflow, country_code_eurostat, year ORDER BY t)
  QUALIFY recycling IS DISTINCT FROM lag(recycling) OVER w OR recovery IS DISTINCT FROM lag(recovery) OVER w)
SELECT dataflow, country_code_eurostat, year, t AS known_from,
       lead(t) OVER (PARTITION BY dataflow, country_code_eurostat, year ORDER BY t) AS known_until,
       recycling AS reuse_recycling_rate, recovery AS reuse_recovery_rate
FROM changes
"""

SQL_BY_QUERY = {"gold_vintages": GOLD_VINTAGES_SQL}
