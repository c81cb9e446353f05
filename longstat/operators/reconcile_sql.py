"""Reference SQL (DuckDB dialect) for the export-versus-API reconciliation.

Written the direct way (a full outer join of rows, counting pairs), which
states the expected counters independently of the grouped DataFrame plan.
"""

_NUMBER = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUMBER}) THEN CAST({c} AS DOUBLE) END"


_RAW = ("SELECT STRUCTURE_ID AS dataflow, freq, wst_oper, waste, unit, geo, TIME_PERIOD AS time_period, "
        "OBS_VALUE AS obs_value, OBS_FLAG AS obs_flag, CONF_STATUS AS conf_status FROM obs_export")


def _api(table: str, waste: str, period: str = "TIME_PERIOD") -> str:
    return (f"SELECT DATAFLOW AS dataflow, freq, wst_oper, {waste} AS waste, unit, geo, {period} AS time_period, "
            f"OBS_VALUE AS obs_value, OBS_FLAG AS obs_flag, CONF_STATUS AS conf_status FROM {table} "
            f"WHERE DATAFLOW IN (SELECT STRUCTURE_ID FROM obs_export)")


_KEYS = ["dataflow", "freq", "wst_oper", "waste", "unit", "geo", "time_period"]
_ON = " AND ".join(f"r.{k} = a.{k}" for k in _KEYS)
# Totals have no waste category, so their key leaves it out.
_ON_T = " AND ".join(f"r.{k} = a.{k}" for k in _KEYS if k != "waste")


def _sides(shift: bool) -> str:
    period = "CAST(CAST(TIME_PERIOD AS BIGINT) + 1 AS VARCHAR)" if shift else "TIME_PERIOD"
    return (f"raw_t AS ({_RAW} WHERE waste IS NULL), raw_d AS ({_RAW} WHERE waste IS NOT NULL), "
            f"api_t AS ({_api('obs_totals', 'CAST(NULL AS VARCHAR)', period)}), "
            f"api_d AS ({_api('obs_detail', 'waste', period)}), "
            "pairs AS (SELECT 'totals' AS dataset, r.*, a.dataflow AS a_dataflow, a.obs_value AS a_obs_value, "
            "a.obs_flag AS a_obs_flag, a.conf_status AS a_conf_status, r.dataflow IS NOT NULL AS in_r, "
            f"a.dataflow IS NOT NULL AS in_a FROM raw_t r FULL OUTER JOIN api_t a ON {_ON_T} "
            "UNION ALL SELECT 'detail', r.*, a.dataflow, a.obs_value, a.obs_flag, a.conf_status, "
            f"r.dataflow IS NOT NULL, a.dataflow IS NOT NULL FROM raw_d r FULL OUTER JOIN api_d a ON {_ON})")


_COUNTERS = f"""
  CAST(count(*) FILTER (WHERE in_r AND NOT in_a) AS BIGINT) AS keys_only_in_raw,
  CAST(count(*) FILTER (WHERE in_a AND NOT in_r) AS BIGINT) AS keys_only_in_api,
  CAST(count(*) FILTER (WHERE in_r AND in_a) AS BIGINT) AS keys_matched,
  CAST(count(*) FILTER (WHERE in_r AND in_a AND obs_value IS DISTINCT FROM a_obs_value) AS BIGINT) AS obs_value_diff,
  CAST(count(*) FILTER (WHERE in_r AND in_a AND obs_flag IS DISTINCT FROM a_obs_flag) AS BIGINT) AS obs_flag_diff,
  CAST(count(*) FILTER (WHERE in_r AND in_a AND conf_status IS DISTINCT FROM a_conf_status) AS BIGINT)
    AS conf_status_diff,
  CAST(count(*) FILTER (WHERE in_r AND in_a AND {_num('obs_value')} IS DISTINCT FROM {_num('a_obs_value')})
    AS BIGINT) AS obs_value_numeric_diff"""

_TOTAL = ("keys_only_in_raw + keys_only_in_api + obs_value_diff + obs_flag_diff + conf_status_diff "
          "+ obs_value_numeric_diff AS total_differences")


def _summary(shift: bool) -> str:
    return f"""
WITH {_sides(shift)},
c AS (SELECT d.dataset, {_COUNTERS}
      FROM (SELECT 'totals' AS dataset UNION ALL SELECT 'detail') d LEFT JOIN pairs p ON p.dataset = d.dataset
      GROUP BY d.dataset)
SELECT dataset, keys_only_in_raw, keys_only_in_api, keys_matched, obs_value_diff, obs_flag_diff,
       conf_status_diff, obs_value_numeric_diff, {_TOTAL} FROM c
"""


DIFF_SUMMARY_SQL = _summary(False)
SHIFTED_CONTROL_DIFF_SQL = _summary(True)

DIFF_BY_DATAFLOW_SQL = f"""
WITH {_sides(False)},
c AS (SELECT dataset, coalesce(dataflow, a_dataflow) AS dataflow, {_COUNTERS}
      FROM pairs GROUP BY dataset, coalesce(dataflow, a_dataflow))
SELECT dataset, dataflow, keys_only_in_raw, keys_only_in_api, keys_matched, obs_value_diff, obs_flag_diff,
       conf_status_diff, obs_value_numeric_diff, {_TOTAL} FROM c
"""

DIFF_CELL_LISTING_SQL = f"""
WITH {_sides(False)}, m AS (SELECT * FROM pairs WHERE in_r AND in_a)
SELECT dataset, dataflow, freq, wst_oper, waste, unit, geo, time_period, 'OBS_VALUE' AS measure,
       obs_value AS raw_value, a_obs_value AS api_value FROM m WHERE obs_value IS DISTINCT FROM a_obs_value
UNION ALL
SELECT dataset, dataflow, freq, wst_oper, waste, unit, geo, time_period, 'OBS_FLAG', obs_flag, a_obs_flag
FROM m WHERE obs_flag IS DISTINCT FROM a_obs_flag
UNION ALL
SELECT dataset, dataflow, freq, wst_oper, waste, unit, geo, time_period, 'CONF_STATUS', conf_status, a_conf_status
FROM m WHERE conf_status IS DISTINCT FROM a_conf_status
"""

SYMMETRIC_DIFFERENCE_SQL = f"""
WITH r AS ({_RAW}),
a AS ({_api('obs_totals', 'CAST(NULL AS VARCHAR)')} UNION ALL {_api('obs_detail', 'waste')})
SELECT 'raw_only' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM a)
UNION ALL
SELECT 'api_only' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM r)
"""

_FLOW = "regexp_extract({c}, '^[^:]*:([^(]*)', 1)"

VINTAGE_CHECK_SQL = f"""
WITH e AS (SELECT {_FLOW.format(c='STRUCTURE_ID')} AS flow_id, list_sort(list(DISTINCT STRUCTURE_ID)) AS export_ids
           FROM obs_export GROUP BY 1),
api AS (SELECT DATAFLOW, LAST_UPDATE FROM obs_totals UNION ALL SELECT DATAFLOW, LAST_UPDATE FROM obs_detail),
a AS (SELECT {_FLOW.format(c='DATAFLOW')} AS flow_id, list_sort(list(DISTINCT DATAFLOW)) AS api_ids,
             list_sort(list(DISTINCT LAST_UPDATE)) AS api_last_updates FROM api GROUP BY 1)
SELECT coalesce(e.flow_id, a.flow_id) AS flow_id, coalesce(export_ids, []) AS export_ids,
       coalesce(api_ids, []) AS api_ids, coalesce(api_last_updates, []) AS api_last_updates,
       coalesce(len(export_ids) > 0 AND len(api_ids) > 0 AND export_ids = api_ids, false) AS same_version
FROM e FULL OUTER JOIN a ON e.flow_id = a.flow_id
"""


def _uniq(side: str) -> str:
    return (f"(SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n, coalesce(max(c), 0) <= 1 AS u FROM (SELECT count(*) AS c FROM "
            f"{side} GROUP BY dataflow, freq, wst_oper, waste, unit, geo, time_period))")



RECONCILE_LOADS_SQL = f"""
WITH {_sides(False)},
real AS (SELECT dataset, {_COUNTERS} FROM pairs GROUP BY dataset),
shifted AS (SELECT * FROM ({SHIFTED_CONTROL_DIFF_SQL})),
ru_t AS {_uniq('raw_t')}, ru_d AS {_uniq('raw_d')}, au_t AS {_uniq('api_t')}, au_d AS {_uniq('api_d')},
base AS (SELECT 'totals' AS dataset, ru_t.n AS raw_rows, au_t.n AS api_rows, ru_t.u AS raw_key_unique,
                au_t.u AS api_key_unique FROM ru_t, au_t
         UNION ALL SELECT 'detail', ru_d.n, au_d.n, ru_d.u, au_d.u FROM ru_d, au_d),
r AS (SELECT dataset, {_TOTAL} FROM real)
SELECT b.dataset, b.raw_rows, b.api_rows, b.raw_key_unique, b.api_key_unique,
       CASE WHEN b.raw_key_unique AND b.api_key_unique THEN coalesce(r.total_differences, 0) END AS real_total,
       CASE WHEN b.raw_key_unique AND b.api_key_unique THEN s.total_differences END AS control_total,
       coalesce(b.raw_key_unique AND b.api_key_unique AND coalesce(r.total_differences, 0) = 0
                AND s.total_differences > 0, false) AS passed
FROM base b LEFT JOIN r ON r.dataset = b.dataset LEFT JOIN shifted s ON s.dataset = b.dataset
"""

SQL_BY_QUERY = {
    "diff_summary": DIFF_SUMMARY_SQL,
    "shifted_control_diff": SHIFTED_CONTROL_DIFF_SQL,
    "diff_by_dataflow": DIFF_BY_DATAFLOW_SQL,
    "diff_cell_listing": DIFF_CELL_LISTING_SQL,
    "symmetric_difference": SYMMETRIC_DIFFERENCE_SQL,
    "vintage_check": VINTAGE_CHECK_SQL,
    "reconcile_loads": RECONCILE_LOADS_SQL,
}
