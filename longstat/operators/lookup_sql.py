"""Reference SQL (DuckDB dialect) for the queries that read the codelist table.

They expect the built codelist table as a view ``codelists`` and its distinct
lookup as ``code_reference``, beside the stored tables.
"""

UNRESOLVED_LABELS_SQL = """
WITH u AS (
  SELECT 'obs_totals' AS table_name, r.role, r.code FROM obs_totals,
    (VALUES ('WST_OPER'), ('UNIT'), ('OBS_FLAG')) AS x(role),
    LATERAL (SELECT x.role AS role, CASE x.role WHEN 'WST_OPER' THEN wst_oper WHEN 'UNIT' THEN unit
             ELSE OBS_FLAG END AS code) r
  UNION ALL
  SELECT 'obs_detail', r.role, r.code FROM obs_detail,
    (VALUES ('WST_OPER'), ('UNIT'), ('OBS_FLAG'), ('WASTE')) AS x(role),
    LATERAL (SELECT x.role AS role, CASE x.role WHEN 'WST_OPER' THEN wst_oper WHEN 'UNIT' THEN unit
             WHEN 'WASTE' THEN waste ELSE OBS_FLAG END AS code) r)
SELECT table_name, role, code, CAST(count(*) AS BIGINT) AS n_rows
FROM u WHERE code IS NOT NULL AND NOT regexp_full_match(code, '\\s*')
  AND NOT EXISTS (SELECT 1 FROM code_reference c WHERE c.codelist_id = u.role AND c.code = u.code)
GROUP BY table_name, role, code
"""

LABEL_PARITY_SQL = """
WITH e AS (
  SELECT DISTINCT role, code, export_label FROM (
    SELECT 'WST_OPER' AS role, wst_oper AS code, waste_management_operations AS export_label FROM obs_export
    UNION ALL SELECT 'WASTE', waste, waste_label FROM obs_export
    UNION ALL SELECT 'UNIT', unit, unit_of_measure FROM obs_export
    UNION ALL SELECT 'OBS_FLAG', OBS_FLAG, obs_flag_label FROM obs_export
    UNION ALL SELECT 'GEO', geo, geo_label FROM obs_export) WHERE code IS NOT NULL)
SELECT e.role, e.code, e.export_label, c.label AS codelist_label,
       e.export_label IS NOT DISTINCT FROM c.label AS matches
FROM e LEFT JOIN code_reference c ON c.codelist_id = e.role AND c.code = e.code
"""

CODES_IN_USE_SQL = """
WITH roles(codelist_id) AS (VALUES ('FREQ'), ('WST_OPER'), ('WASTE'), ('UNIT'), ('GEO'), ('OBS_FLAG'),
                                  ('CONF_STATUS')),
used AS (
  SELECT DISTINCT codelist_id, code FROM (
    SELECT 'FREQ' AS codelist_id, freq AS code FROM obs_totals UNION ALL SELECT 'FREQ', freq FROM obs_detail
    UNION ALL SELECT 'WST_OPER', wst_oper FROM obs_totals UNION ALL SELECT 'WST_OPER', wst_oper FROM obs_detail
    UNION ALL SELECT 'WASTE', waste FROM obs_detail
    UNION ALL SELECT 'UNIT', unit FROM obs_totals UNION ALL SELECT 'UNIT', unit FROM obs_detail
    UNION ALL SELECT 'GEO', geo FROM obs_totals UNION ALL SELECT 'GEO', geo FROM obs_detail
    UNION ALL SELECT 'OBS_FLAG', OBS_FLAG FROM obs_totals UNION ALL SELECT 'OBS_FLAG', OBS_FLAG FROM obs_detail
    UNION ALL SELECT 'CONF_STATUS', CONF_STATUS FROM obs_totals
    UNION ALL SELECT 'CONF_STATUS', CONF_STATUS FROM obs_detail) WHERE code IS NOT NULL)
SELECT r.codelist_id,
       CAST((SELECT count(*) FROM codelists c WHERE c.codelist_id = r.codelist_id) AS BIGINT) AS n_entries,
       CAST((SELECT count(*) FROM used u WHERE u.codelist_id = r.codelist_id) AS BIGINT) AS n_used,
       CAST((SELECT count(*) FROM used u WHERE u.codelist_id = r.codelist_id AND EXISTS (
             SELECT 1 FROM code_reference k WHERE k.codelist_id = u.codelist_id AND k.code = u.code)) AS BIGINT)
         AS n_used_labelled
FROM roles r
"""

SQL_WITH_LOOKUP = {
    "unresolved_labels": UNRESOLVED_LABELS_SQL,
    "label_parity": LABEL_PARITY_SQL,
    "codes_in_use": CODES_IN_USE_SQL,
}
