"""Reference SQL (DuckDB dialect) for the reports built on Gold.

The tests run it over the stored tables and a view ``gold``.  Positions and
ranks are spelled out, so results compare without depending on row order.
"""

_STATUS = """CASE WHEN anomaly_type = 'documented' THEN 'documented'
     WHEN anomaly_type = 'flagged_undiagnosed' THEN 'undiagnosed'
     WHEN target_met_recycling IS NULL THEN NULL
     WHEN target_met_recycling THEN 'pass' ELSE 'fail' END"""

_LABEL = """CASE status WHEN 'pass' THEN 'Meets 85% target' WHEN 'fail' THEN 'Below 85% target'
     WHEN 'documented' THEN 'Documented anomaly' WHEN 'undiagnosed' THEN 'Flagged, undiagnosed' END"""

_PCT = "CASE WHEN {c} IS NULL THEN 'n/a' ELSE printf('%.1f', {c}) || '%' END"

COUNTRY_STATUS_SQL = f"""
WITH s AS (SELECT DISTINCT dataflow, country_code_eurostat, year, {_STATUS} AS status FROM gold)
SELECT dataflow, country_code_eurostat, year, status, {_LABEL} AS status_label FROM s
"""

COMPLIANCE_BY_YEAR_SQL = f"""
WITH s AS (SELECT *, {_STATUS} AS status FROM gold WHERE is_aggregate = false)
SELECT dataflow, year,
       CAST(count(*) FILTER (WHERE reuse_recycling_rate IS NOT NULL AND status = 'pass') AS BIGINT) AS n_pass,
       CAST(count(*) FILTER (WHERE reuse_recycling_rate IS NOT NULL) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE reuse_recycling_rate IS NOT NULL AND target_met_recycling) AS BIGINT)
         AS n_target_met
FROM s GROUP BY dataflow, year
"""

AVAILABLE_YEARS_SQL = f"""
WITH y AS (SELECT DISTINCT dataflow, year FROM gold WHERE is_aggregate = false AND year IS NOT NULL)
SELECT dataflow, year, CAST(row_number() OVER (PARTITION BY dataflow ORDER BY year DESC) AS BIGINT) AS position
FROM y
"""

REPORTING_COUNTRIES_SQL = f"""
SELECT dataflow, year, CAST(count(DISTINCT country_name) AS BIGINT) AS n_countries
FROM gold WHERE is_aggregate = false AND reuse_recycling_rate IS NOT NULL GROUP BY dataflow, year
"""

RANK_COUNTRIES_SQL = f"""
WITH g AS (
  SELECT DISTINCT dataflow, country_code_eurostat, year, country_name, reuse_recycling_rate, {_STATUS} AS status
  FROM gold WHERE is_aggregate = false AND reuse_recycling_rate IS NOT NULL)
SELECT dataflow, year,
       CAST(row_number() OVER (PARTITION BY dataflow, year
            ORDER BY reuse_recycling_rate, country_name, country_code_eurostat) AS BIGINT) AS position,
       country_code_eurostat, country_name, reuse_recycling_rate, status, {_LABEL} AS status_label
FROM g
"""

LATEST_YEAR_SLICE_SQL = f"""
WITH r AS (SELECT * FROM gold WHERE is_aggregate = false AND reuse_recycling_rate IS NOT NULL),
latest AS (SELECT dataflow, max(year) AS y FROM r GROUP BY dataflow)
SELECT DISTINCT r.dataflow, r.year, r.country_code_eurostat, r.country_code_iso, r.country_name,
       r.reuse_recycling_rate
FROM r JOIN latest l ON r.dataflow = l.dataflow AND r.year = l.y
"""

AGGREGATE_TREND_SQL = f"""
SELECT DISTINCT dataflow, country_code_eurostat, year, reuse_recycling_rate, reuse_recovery_rate,
       85.0::DOUBLE AS recycling_target, 95.0::DOUBLE AS recovery_target
FROM gold WHERE is_aggregate = true
"""

LATEST_AGGREGATE_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY dataflow, country_code_eurostat ORDER BY year DESC) AS rn
  FROM gold WHERE is_aggregate = true)
SELECT dataflow, country_code_eurostat, year, reuse_recycling_rate, reuse_recovery_rate,
       {_PCT.format(c='reuse_recycling_rate')} AS recycling_pct,
       {_PCT.format(c='reuse_recovery_rate')} AS recovery_pct
FROM a WHERE rn = 1
"""

DOCUMENTED_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dataflow, country_name, year, anomaly_note NULLS FIRST) AS BIGINT)
         AS position,
       dataflow, country_name, year, reuse_recycling_rate, reuse_recovery_rate,
       {_PCT.format(c='reuse_recycling_rate')} AS recycling_pct,
       {_PCT.format(c='reuse_recovery_rate')} AS recovery_pct, anomaly_note
FROM gold WHERE is_aggregate = false AND anomaly_type = 'documented'
"""

UNDIAGNOSED_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dataflow, country_name, year, country_code_eurostat) AS BIGINT)
         AS position,
       dataflow, country_code_eurostat, country_name, year, reuse_recycling_rate, reuse_recovery_rate,
       {_PCT.format(c='reuse_recycling_rate')} AS recycling_pct,
       {_PCT.format(c='reuse_recovery_rate')} AS recovery_pct
FROM gold WHERE is_aggregate = false AND anomaly_type = 'flagged_undiagnosed'
"""

COMPARE_YEARS_SQL = f"""
WITH r AS (SELECT * FROM gold WHERE is_aggregate = false AND reuse_recycling_rate IS NOT NULL),
anchor AS (
  SELECT dataflow, country_code_eurostat, min(country_name) AS country_name, max(reuse_recycling_rate) AS ar
  FROM r WHERE year = 2023 GROUP BY dataflow, country_code_eurostat),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataflow ORDER BY ar, country_name, country_code_eurostat)
         AS BIGINT) AS anchor_position FROM anchor),
years AS (SELECT CAST(unnest([2021, 2022, 2023]) AS BIGINT) AS year),
rates AS (SELECT dataflow, country_code_eurostat, year, max(reuse_recycling_rate) AS rate FROM r
          GROUP BY dataflow, country_code_eurostat, year)
SELECT a.dataflow, a.country_code_eurostat, a.country_name, a.anchor_position, y.year,
       rates.rate AS reuse_recycling_rate
FROM ranked a CROSS JOIN years y
LEFT JOIN rates ON rates.dataflow = a.dataflow AND rates.country_code_eurostat = a.country_code_eurostat
               AND rates.year = y.year
"""

COUNTRY_ROWS_SELECTION_SQL = f"""
WITH c AS (SELECT * FROM gold WHERE is_aggregate = false),
latest AS (SELECT dataflow, max(year) AS y FROM c GROUP BY dataflow)
SELECT c.dataflow, c.country_code_eurostat, c.country_name, c.year, c.reuse_recycling_rate,
       c.reuse_recovery_rate, c.target_met_recycling, c.anomaly_type, c.anomaly_note
FROM c JOIN latest l ON c.dataflow = l.dataflow AND c.year = l.y
WHERE c.reuse_recycling_rate IS NOT NULL
"""

LARGEST_SWINGS_TOP10_SQL = f"""
WITH g AS (
  SELECT DISTINCT dataflow, country_code_eurostat, year, is_aggregate, reuse_recycling_rate FROM gold),
p AS (SELECT *, lag(reuse_recycling_rate) OVER (PARTITION BY dataflow, country_code_eurostat ORDER BY year)
        AS previous_rate FROM g),
c AS (SELECT *, reuse_recycling_rate - previous_rate AS change FROM p
      WHERE is_aggregate = false AND reuse_recycling_rate IS NOT NULL AND previous_rate IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataflow, year ORDER BY abs(change) DESC,
        country_code_eurostat) AS rk FROM c)
SELECT dataflow, year, CAST(rk AS BIGINT) AS rank, country_code_eurostat, reuse_recycling_rate,
       previous_rate, change
FROM r WHERE rk <= 10
"""

COUNTRY_SCORECARD_SQL = f"""
WITH c AS (SELECT * FROM gold WHERE is_aggregate = false)
SELECT dataflow, country_code_eurostat, min(country_name) AS country_name,
       min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT year) FILTER (WHERE reuse_recycling_rate IS NOT NULL) AS BIGINT) AS n_years_reported,
       CAST(count(DISTINCT year) FILTER (WHERE target_met_recycling) AS BIGINT) AS n_years_target_met,
       CAST(count(DISTINCT year) FILTER (WHERE anomaly_type IS NOT NULL) AS BIGINT) AS n_years_anomalous,
       arg_max(reuse_recycling_rate, year) FILTER (WHERE reuse_recycling_rate IS NOT NULL) AS latest_rate
FROM c GROUP BY dataflow, country_code_eurostat
"""

ANNOTATION_CHECK_SQL = f"""
WITH g AS (
  SELECT dataflow, country_code_eurostat, country_code_iso, year, reuse_recycling_rate,
         reuse_recovery_rate FROM gold)
SELECT n.country_code_iso, CAST(n.year AS BIGINT) AS year, n.cause_note, g.dataflow, g.country_code_eurostat,
       g.reuse_recycling_rate, g.reuse_recovery_rate, g.dataflow IS NOT NULL AS has_data
FROM anomaly_notes n LEFT JOIN g ON g.country_code_iso = n.country_code_iso AND g.year = n.year
"""

INDICATOR_COVERAGE_SQL = f"""
WITH g AS (
  SELECT DISTINCT dataflow, country_code_eurostat, year, reuse_recycling_rate, reuse_recovery_rate,
         elv_count, elv_weight_tonnes FROM gold WHERE is_aggregate = false)
SELECT dataflow, year, CAST(count(*) AS BIGINT) AS n_countries,
       CAST(count(reuse_recycling_rate) AS BIGINT) AS n_recycling_rate,
       CAST(count(reuse_recovery_rate) AS BIGINT) AS n_recovery_rate,
       CAST(count(elv_count) AS BIGINT) AS n_elv_count,
       CAST(count(elv_weight_tonnes) AS BIGINT) AS n_elv_weight,
       CAST(count(*) FILTER (WHERE reuse_recycling_rate IS NOT NULL AND reuse_recovery_rate IS NOT NULL
            AND elv_count IS NOT NULL AND elv_weight_tonnes IS NOT NULL) AS BIGINT) AS n_complete
FROM g GROUP BY dataflow, year
"""

FLAG_ROLLUP_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT dataflow, year, '{code}' AS flag_code, count(*) AS n_groups, count(*) FILTER ({flag}) AS n_flagged, "
    f"count(*) FILTER ({flag}) / count(*) AS flagged_share "
    f"FROM (SELECT DISTINCT dataflow, country_code_eurostat, year, {flag} FROM gold) GROUP BY dataflow, year"
    for code, flag in {"e": "any_estimated", "i": "any_imputed", "u": "any_low_reliability"}.items())

SQL_BY_QUERY = {
    "flag_rollup_by_year": FLAG_ROLLUP_BY_YEAR_SQL,
    "country_status": COUNTRY_STATUS_SQL,
    "compliance_by_year": COMPLIANCE_BY_YEAR_SQL,
    "available_years": AVAILABLE_YEARS_SQL,
    "reporting_countries": REPORTING_COUNTRIES_SQL,
    "rank_countries": RANK_COUNTRIES_SQL,
    "latest_year_slice": LATEST_YEAR_SLICE_SQL,
    "aggregate_trend": AGGREGATE_TREND_SQL,
    "latest_aggregate": LATEST_AGGREGATE_SQL,
    "documented_report": DOCUMENTED_REPORT_SQL,
    "undiagnosed_report": UNDIAGNOSED_REPORT_SQL,
    "compare_years": COMPARE_YEARS_SQL,
    "country_rows_selection": COUNTRY_ROWS_SELECTION_SQL,
    "largest_swings_top10": LARGEST_SWINGS_TOP10_SQL,
    "country_scorecard": COUNTRY_SCORECARD_SQL,
    "annotation_check": ANNOTATION_CHECK_SQL,
    "indicator_coverage": INDICATOR_COVERAGE_SQL,
}
