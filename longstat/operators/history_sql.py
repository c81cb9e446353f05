"""Reference SQL (DuckDB dialect) for the history that the observation tables hold."""

OBSERVATION_HISTORY_SQL = """
WITH o AS (
  SELECT 'obs_totals' AS table_name, DATAFLOW, LAST_UPDATE, freq, wst_oper, NULL AS waste, unit, geo, TIME_PERIOD,
         OBS_VALUE, OBS_FLAG, CONF_STATUS, _source_uri, _loaded_at FROM obs_totals
  UNION ALL
  SELECT 'obs_detail', DATAFLOW, LAST_UPDATE, freq, wst_oper, waste, unit, geo, TIME_PERIOD,
         OBS_VALUE, OBS_FLAG, CONF_STATUS, _source_uri, _loaded_at FROM obs_detail),
ranked AS (
  SELECT *, _loaded_at = max(_loaded_at) OVER (
    PARTITION BY table_name, DATAFLOW, freq, wst_oper, waste, unit, geo, TIME_PERIOD) AS is_current FROM o),
keys AS (
  SELECT table_name, count(*) AS n, count(DISTINCT _loaded_at) AS loads, count(*) FILTER (WHERE is_current) AS current_rows
  FROM ranked GROUP BY table_name, DATAFLOW, freq, wst_oper, waste, unit, geo, TIME_PERIOD)
SELECT table_name, CAST(sum(n) AS BIGINT) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM o) d WHERE d.table_name = keys.table_name) AS n_distinct_rows,
       count(*) AS n_keys, count(*) FILTER (WHERE loads > 1) AS n_revised_keys,
       CAST(sum(current_rows) AS BIGINT) AS n_current_rows, CAST(sum(n - current_rows) AS BIGINT) AS n_superseded_rows
FROM keys GROUP BY table_name
"""

SQL_BY_QUERY = {"observation_history": OBSERVATION_HISTORY_SQL}
