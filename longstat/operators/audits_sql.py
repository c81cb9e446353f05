"""Reference SQL (DuckDB dialect) for the Bronze audits.

Used by the tests over the stored tables registered as views under their
table names.  The sketch audits (approximate counts and quantiles) have no
entry: their results are estimates checked against exact counts instead.
"""

_NUMBER = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_VALUE = f"CASE WHEN regexp_full_match(OBS_VALUE, {_NUMBER}) THEN CAST(OBS_VALUE AS DOUBLE) END"

_OBS = ("DATAFLOW, LAST_UPDATE, freq, wst_oper, {waste} AS waste, unit, geo, TIME_PERIOD, "
        "OBS_VALUE, OBS_FLAG, CONF_STATUS, _source_uri, _loaded_at")
_BOTH = (f"SELECT 'obs_totals' AS table_name, {_OBS.format(waste='CAST(NULL AS VARCHAR)')} FROM obs_totals "
         f"UNION ALL SELECT 'obs_detail', {_OBS.format(waste='waste')} FROM obs_detail")

_TOTALS_COLS = ["DATAFLOW", "LAST_UPDATE", "freq", "wst_oper", "unit", "geo", "TIME_PERIOD",
                "OBS_VALUE", "OBS_FLAG", "CONF_STATUS", "_source_uri", "_loaded_at"]
_DETAIL_COLS = ["DATAFLOW", "LAST_UPDATE", "freq", "wst_oper", "waste", "unit", "geo", "TIME_PERIOD",
                "OBS_VALUE", "OBS_FLAG", "CONF_STATUS", "_source_uri", "_loaded_at"]
_EXPORT_COLS = ["STRUCTURE", "STRUCTURE_ID", "STRUCTURE_NAME", "freq", "time_frequency", "wst_oper",
                "waste_management_operations", "waste", "waste_label", "unit", "unit_of_measure", "geo",
                "geo_label", "TIME_PERIOD", "time_label", "OBS_VALUE", "observation_value_label",
                "OBS_FLAG", "obs_flag_label", "CONF_STATUS", "conf_status_label", "_source_uri",
                "_loaded_at"]


def _profile(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        blank = ("0" if c == "_loaded_at"
                 else f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND regexp_full_match(\"{c}\", '\\s*'))")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS n_null, "
            f"CAST({blank} AS BIGINT) AS n_blank, "
            f"count(*) FILTER (WHERE \"{c}\" IS NULL) = count(*) AS all_null FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("obs_totals", _TOTALS_COLS), _profile("obs_detail", _DETAIL_COLS),
    _profile("obs_export", _EXPORT_COLS)])

UNKNOWN_GEOS_SQL = f"""
WITH b AS ({_BOTH}),
u AS (SELECT table_name, geo, CAST(count(*) AS BIGINT) AS n_rows,
             CAST(count(DISTINCT DATAFLOW) AS BIGINT) AS n_dataflows
      FROM b WHERE geo NOT IN (SELECT geo_code FROM countries) GROUP BY table_name, geo)
SELECT u.table_name, u.geo, u.n_rows, u.n_dataflows, c.geo_code AS near_code
FROM u LEFT JOIN countries c ON upper(trim(u.geo)) = c.geo_code
"""

UNPARSEABLE_VALUES_SQL = f"""
WITH b AS ({_BOTH})
SELECT table_name, OBS_VALUE AS obs_value_text, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT DATAFLOW) AS BIGINT) AS n_dataflows
FROM b WHERE OBS_VALUE IS NOT NULL AND NOT regexp_full_match(OBS_VALUE, {_NUMBER})
GROUP BY table_name, OBS_VALUE
"""

FLAG_CODE_PROFILE_SQL = f"""
WITH b AS ({_BOTH})
SELECT table_name, OBS_FLAG AS obs_flag, CAST(count(*) AS BIGINT) AS n_rows,
       CASE WHEN OBS_FLAG = 'e' THEN 'estimated' WHEN OBS_FLAG = 'i' THEN 'imputed'
            WHEN OBS_FLAG = 'u' THEN 'low_reliability'
            WHEN OBS_FLAG = 'p' AND table_name = 'obs_detail' THEN 'provisional' END AS decoded_as
FROM b GROUP BY table_name, OBS_FLAG
"""

SERIES_GAPS_SQL = """
WITH y AS (SELECT DISTINCT DATAFLOW AS dataflow, geo, wst_oper, unit, CAST(TIME_PERIOD AS BIGINT) AS year
           FROM obs_totals),
s AS (SELECT dataflow, geo, wst_oper, unit, min(year) AS first_year, max(year) AS last_year,
             CAST(count(*) AS BIGINT) AS n_years, list(year) AS years
      FROM y GROUP BY dataflow, geo, wst_oper, unit)
SELECT dataflow, geo, wst_oper, unit, first_year, last_year, n_years,
       CAST(list_sort(list_filter(range(first_year + 1, last_year), lambda x: NOT list_contains(years, x)))
            AS BIGINT[]) AS missing_years
FROM s
"""

LATE_LOADED_ROWS_SQL = f"""
WITH b AS ({_BOTH}),
f AS (SELECT table_name, DATAFLOW, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
             CAST(count(DISTINCT _loaded_at) AS BIGINT) AS n_loads, CAST(count(*) AS BIGINT) AS n_rows
      FROM b GROUP BY table_name, DATAFLOW),
k AS (SELECT b.table_name, b.DATAFLOW, freq, wst_oper, waste, unit, geo, TIME_PERIOD,
             bool_or(_loaded_at = f.first_loaded_at) AS in_first,
             count(*) FILTER (WHERE _loaded_at > f.first_loaded_at) AS late
      FROM b JOIN f ON b.table_name = f.table_name AND b.DATAFLOW = f.DATAFLOW
      GROUP BY b.table_name, b.DATAFLOW, freq, wst_oper, waste, unit, geo, TIME_PERIOD),
l AS (SELECT table_name, DATAFLOW, CAST(sum(late) AS BIGINT) AS n_late_rows,
             CAST(sum(CASE WHEN NOT in_first THEN late ELSE 0 END) AS BIGINT) AS n_late_new_keys
      FROM k GROUP BY table_name, DATAFLOW)
SELECT f.table_name, f.DATAFLOW AS dataflow, f.first_loaded_at, f.last_loaded_at, f.n_loads, f.n_rows,
       l.n_late_rows, l.n_late_new_keys
FROM f JOIN l ON f.table_name = l.table_name AND f.DATAFLOW = l.DATAFLOW
"""

REPEATED_KEY_REPORT_SQL = f"""
WITH b AS ({_BOTH})
SELECT table_name, DATAFLOW AS dataflow, freq, wst_oper, waste, unit, geo, TIME_PERIOD AS time_period,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (DATAFLOW, LAST_UPDATE, freq, wst_oper, waste, unit, geo, TIME_PERIOD,
                            OBS_VALUE, OBS_FLAG, CONF_STATUS, _source_uri, _loaded_at)) AS BIGINT)
         AS n_distinct_rows,
       CAST(count(DISTINCT _loaded_at) AS BIGINT) AS n_loads,
       coalesce(list_sort(list_distinct(list(OBS_VALUE) FILTER (WHERE OBS_VALUE IS NOT NULL))), []) AS obs_values,
       max(_loaded_at) AS latest_loaded_at
FROM b GROUP BY table_name, DATAFLOW, freq, wst_oper, waste, unit, geo, TIME_PERIOD
HAVING count(*) >= 2
"""

LATEST_OBSERVATIONS_SQL = f"""
WITH b AS ({_BOTH}),
m AS (SELECT *, max(_loaded_at) OVER (PARTITION BY table_name, DATAFLOW, freq, wst_oper, waste, unit,
                                      geo, TIME_PERIOD) AS mx FROM b)
SELECT DISTINCT table_name, DATAFLOW, LAST_UPDATE, freq, wst_oper, waste, unit, geo, TIME_PERIOD,
       OBS_VALUE, OBS_FLAG, CONF_STATUS, _source_uri, _loaded_at
FROM m WHERE _loaded_at = mx
"""


def _uniq(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_keys, "
            f"CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_repeated_keys, sum(n) = count(*) AS is_unique "
            f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})")


KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join([
    _uniq("obs_totals", "DATAFLOW, freq, wst_oper, unit, geo, TIME_PERIOD"),
    _uniq("obs_detail", "DATAFLOW, freq, wst_oper, waste, unit, geo, TIME_PERIOD"),
    _uniq("obs_export", "STRUCTURE_ID, freq, wst_oper, waste, unit, geo, TIME_PERIOD"),
])

_DETAIL = f"""SELECT DATAFLOW AS dataflow, geo AS country_code_eurostat, CAST(TIME_PERIOD AS BIGINT) AS year,
       wst_oper, waste, unit, {_VALUE} AS v FROM obs_detail"""

EXPORT_SHARE_SQL = f"""
WITH d AS ({_DETAIL}),
g AS (SELECT dataflow, country_code_eurostat, year,
             max(CASE WHEN waste = 'EXP' THEN v END) AS exported_tonnes,
             max(CASE WHEN waste = 'TOTAL' THEN v END) AS total_tonnes
      FROM d WHERE wst_oper = 'GEN' AND unit = 'T' GROUP BY dataflow, country_code_eurostat, year)
SELECT *, CASE WHEN total_tonnes <> 0 THEN exported_tonnes / total_tonnes END AS export_share FROM g
"""

EXPORT_MASS_BALANCE_SQL = f"""
WITH d AS ({_DETAIL}),
g AS (SELECT dataflow, country_code_eurostat, year,
             max(CASE WHEN wst_oper = 'GEN' THEN v END) AS gen, max(CASE WHEN wst_oper = 'DSP' THEN v END) AS dsp,
             max(CASE WHEN wst_oper = 'RCV' THEN v END) AS rcv, max(CASE WHEN wst_oper = 'RCY' THEN v END) AS rcy
      FROM d WHERE waste = 'EXP' AND unit = 'T' GROUP BY dataflow, country_code_eurostat, year)
SELECT *, gen - (dsp + rcv) AS residual, abs(gen - (dsp + rcv)) <= 0 AS balanced FROM g
"""

SQL_BY_QUERY = {
    "null_profile": NULL_PROFILE_SQL,
    "unknown_geos": UNKNOWN_GEOS_SQL,
    "unparseable_values": UNPARSEABLE_VALUES_SQL,
    "flag_code_profile": FLAG_CODE_PROFILE_SQL,
    "series_gaps": SERIES_GAPS_SQL,
    "late_loaded_rows": LATE_LOADED_ROWS_SQL,
    "repeated_key_report": REPEATED_KEY_REPORT_SQL,
    "latest_observations": LATEST_OBSERVATIONS_SQL,
    "key_uniqueness": KEY_UNIQUENESS_SQL,
    "export_share": EXPORT_SHARE_SQL,
    "export_mass_balance": EXPORT_MASS_BALANCE_SQL,
}
