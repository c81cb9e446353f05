"""Runnable jobs over a table folder.

Each job takes ``(spark, base_dir)``, reads the stored tables it needs and
returns the result DataFrame.  Jobs that must also store a table (Bronze,
codelists, Gold, the extract) write into a fresh folder under the session's
checkpoint root and return the stored rows read back, which also cuts the
lineage of the returned frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstat.operators import audits as a
from longstat.operators import codelists as cl
from longstat.operators import gold as g
from longstat.operators import reconcile as rc
from longstat.operators import releases
from longstat.operators import reports as r
from longstat.operators import silver as s
from longstat.operators import timelines
from longstat.operators.history import history_report, publish_by_key
from longstat.operators.repairs import repair_log
from longstat.operators.repairs import repair_observations as _repair_observations
from longstat.operators.structure_changes import code_changes
from longstat.operators.structure_changes import structure_changes as _structure_changes
from longstat.session import new_run_dir, staged
from longstat.plans import refresh
from longstat.sources import extract, ingest
from longstat.sources import landed_csv as lc
from longstat.sources.labelled_export import labelled_rows, write_labelled_files
from longstat.sources.published import database_location, publish
from longstat.sources.structure import dsd_codes as _dsd_codes
from longstat.sources.structure import dsd_components as _dsd_components
from longstat.sources.structure import dsd_guard_report as _dsd_guard_report
from longstat.sources.structure import parse_structures
from longstat.sources.tables import read_table


# --------------------------------------------------------------------------- inputs

def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_structures(read_table(spark, base_dir, "structure_docs"))


def _codelists(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.build_codelists_frame(staged(_parsed(spark, base_dir), "structures"))


def _code_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label lookup, stored once: structure documents are parsed once and
    the small stored result is read by every label join."""
    return staged(cl.code_reference(_codelists(spark, base_dir)), "code_reference")


def _gold(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.gold_country_year(read_table(spark, base_dir, "obs_totals"),
                               read_table(spark, base_dir, "countries"),
                               read_table(spark, base_dir, "anomaly_notes"))


# --------------------------------------------------------------------------- structure

def dsd_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded components of every structure document."""
    return _dsd_components(_parsed(spark, base_dir))


def dsd_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled code of every codelist of every structure document."""
    return _dsd_codes(_parsed(spark, base_dir))


def dsd_guard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: components, codelists, codes and empty lists."""
    return _dsd_guard_report(_parsed(spark, base_dir))


def codelist_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document and component that use each referenced codelist first."""
    return cl.codelist_owner(staged(_parsed(spark, base_dir), "structures"))


def build_codelists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, guard and store the Bronze codelist table; returns the stored rows."""
    target = new_run_dir(spark, "codelists")
    return cl.build_codelists(read_table(spark, base_dir, "structure_docs"), target)


def code_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct code-to-label lookup."""
    return _code_reference(spark, base_dir)


def code_lookup_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes carrying more than one label across documents."""
    return cl.code_lookup_uniqueness(_parsed(spark, base_dir))


def _stored_codelists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The codelist table built once and stored, for jobs that read it twice."""
    return staged(_codelists(spark, base_dir), "codelists")


def codes_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per codelist role: entries, codes used by observations and those labelled."""
    return cl.codes_in_use(_stored_codelists(spark, base_dir),
                           [read_table(spark, base_dir, "obs_totals"),
                            read_table(spark, base_dir, "obs_detail")])


def structure_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes that a newer fetch of a dataflow's structure added, removed or relabelled, and their use."""
    changes = code_changes(staged(_parsed(spark, base_dir), "structures"))
    return _structure_changes(staged(changes, "code_changes"), list(_bronze(spark, base_dir)))


# --------------------------------------------------------------------------- silver / gold

def silver_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, decoded and labelled totals."""
    return s.silver_totals(read_table(spark, base_dir, "obs_totals"),
                           read_table(spark, base_dir, "countries"),
                           _code_reference(spark, base_dir))


def silver_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, decoded and labelled detail with the export lens."""
    return s.silver_detail(read_table(spark, base_dir, "obs_detail"),
                           read_table(spark, base_dir, "countries"),
                           _code_reference(spark, base_dir))


def gold_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the Gold table and publish it as ``gold_country_year``, replacing it whole; returns the stored rows."""
    return publish(_gold(spark, base_dir), "gold_country_year")


def country_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard status per Gold country-year: documented, undiagnosed, pass, fail or unknown."""
    return r.country_status(_gold(spark, base_dir))


def compliance_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataflow and year: rated countries, those with status pass, those meeting the target."""
    return r.compliance_by_year(_gold(spark, base_dir))


def available_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years with country data per dataflow, newest first."""
    return r.available_years(_gold(spark, base_dir))


def reporting_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct countries with a recycling rate per dataflow and year."""
    return r.reporting_countries(_gold(spark, base_dir))


def rank_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries per dataflow and year ranked by recycling rate, with status."""
    return r.rank_countries(_gold(spark, base_dir))


def latest_year_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country and recycling rate in each dataflow's latest rated year."""
    return r.latest_year_slice(_gold(spark, base_dir))


def aggregate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The aggregate's rates by year beside the two targets."""
    return r.aggregate_trend(_gold(spark, base_dir))


def latest_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest aggregate row per dataflow with rates as percent text."""
    return r.latest_aggregate(_gold(spark, base_dir))


def documented_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-years with a documented anomaly, notes and percentages."""
    return r.documented_report(_stored_gold(spark, base_dir))


def undiagnosed_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-years flagged by the anomaly rules without a documented cause."""
    return r.undiagnosed_report(_stored_gold(spark, base_dir))


def compare_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years 2021-2023 side by side on the 2023 country list."""
    return r.compare_years(_gold(spark, base_dir), (2021, 2022, 2023))


def country_rows_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated country rows of each dataflow's latest year."""
    return r.country_rows_selection(_gold(spark, base_dir))


def largest_swings_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataflow and year, the ten largest moves from the previous reported rate."""
    return r.largest_swings_top10(_gold(spark, base_dir), 10)


def country_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary line per country and dataflow across all years."""
    return r.country_scorecard(_gold(spark, base_dir))


def flag_rollup_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataflow, year and flag, the share of country groups that rest on flagged observations."""
    return r.flag_rollup_by_year(_gold(spark, base_dir))


def indicator_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country groups per dataflow and year, and how many report each indicator."""
    return r.indicator_coverage(_gold(spark, base_dir))


def annotation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each curated note beside the Gold rows it explains."""
    return r.annotation_check(read_table(spark, base_dir, "anomaly_notes"), _gold(spark, base_dir))


def gold_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both Gold rates as they stood after every load, with the period each was current."""
    return timelines.gold_vintages(read_table(spark, base_dir, "obs_totals"))


def backlog_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running account of untreated vehicle tonnage per country, and the excess years it explains."""
    return timelines.backlog_ledger(read_table(spark, base_dir, "obs_detail"))


def target_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's recycling trend and the year in which it reaches the target."""
    return timelines.target_outlook(_gold(spark, base_dir))


# --------------------------------------------------------------------------- audits

def _obs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return a.observation_tables(read_table(spark, base_dir, "obs_totals"),
                                read_table(spark, base_dir, "obs_detail"))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and blank counts per column of the three Bronze observation tables."""
    return a.null_profile({t: read_table(spark, base_dir, t)
                           for t in ("obs_totals", "obs_detail", "obs_export")})


def unknown_geos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geo codes unknown to the country reference."""
    return a.unknown_geos({t: read_table(spark, base_dir, t) for t in ("obs_totals", "obs_detail")},
                          read_table(spark, base_dir, "countries"))


def unparseable_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value texts that the number rule turns into NULL."""
    return a.unparseable_values({t: read_table(spark, base_dir, t) for t in ("obs_totals", "obs_detail")})


def flag_code_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag codes per table and the Silver flag each decodes to."""
    return a.flag_code_profile({t: read_table(spark, base_dir, t) for t in ("obs_totals", "obs_detail")})


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """First, last and missing years of each totals series."""
    return a.series_gaps(read_table(spark, base_dir, "obs_totals"))


def repair_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``repaired_observations``, and each distinct repair as ``observation_repairs``; Bronze stays as it is."""
    tables = {name: read_table(spark, base_dir, name) for name in ("obs_totals", "obs_detail")}
    countries = read_table(spark, base_dir, "countries")
    publish(repair_log(tables, countries), "observation_repairs")
    return publish(_repair_observations(tables, countries), "repaired_observations")


def late_loaded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per dataflow that arrived after its first load."""
    return a.late_loaded_rows(_obs(spark, base_dir))


def repeated_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural keys that occur on more than one Bronze row."""
    return a.repeated_key_report(_obs(spark, base_dir))


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each load changed: values and flags of every revised key, in load order."""
    return a.revision_history(_obs(spark, base_dir))


def observation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish both observation tables by natural key, as ``<table>_by_key``, and report how much history each holds."""
    tables = zip(("obs_totals", "obs_detail"), _bronze(spark, base_dir), strict=True)
    return history_report({name: publish_by_key(table, f"{name}_by_key") for name, table in tables})


def latest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze rows of each key's latest load, repeats dropped."""
    return a.latest_observations(_obs(spark, base_dir))


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count against distinct natural keys per observation table."""
    return a.key_uniqueness({
        "obs_totals": (read_table(spark, base_dir, "obs_totals"), a.KEYS["obs_totals"]),
        "obs_detail": (read_table(spark, base_dir, "obs_detail"), a.KEYS["obs_detail"]),
        "obs_export": (read_table(spark, base_dir, "obs_export"), a.KEYS["obs_export"]),
    })


def unresolved_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes in the observations without a label in the codelist lookup."""
    return a.unresolved_labels({t: read_table(spark, base_dir, t) for t in ("obs_totals", "obs_detail")},
                               _code_reference(spark, base_dir))


def export_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported share of generated tonnage per dataflow, geo and year."""
    return a.export_share(read_table(spark, base_dir, "obs_detail"))


def domestic_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recycling and recovery rates split into domestic treatment and exported vehicles."""
    return a.domestic_rates(read_table(spark, base_dir, "obs_detail"))


def export_mass_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export-lens tonnage per operation and its DSP + RCV = GEN residual."""
    return a.export_mass_balance(read_table(spark, base_dir, "obs_detail"))


def approx_series_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct series per detail dataflow."""
    return a.approx_series_count(read_table(spark, base_dir, "obs_detail"))


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of values per dataflow, operation and unit."""
    return a.approx_value_quantiles(read_table(spark, base_dir, "obs_detail"))


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per Bronze table, entries and lists for the codelists."""
    tables = {t: read_table(spark, base_dir, t) for t in ("obs_totals", "obs_detail", "obs_export")}
    return a.load_report(tables, _codelists(spark, base_dir))


# --------------------------------------------------------------------------- reconciliation

def _datasets(spark: SparkSession, base_dir: str):
    return rc.datasets(read_table(spark, base_dir, "obs_export"),
                       read_table(spark, base_dir, "obs_totals"),
                       read_table(spark, base_dir, "obs_detail"))


def diff_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export-versus-API diff counters per dataset."""
    return rc.diff_summary(_datasets(spark, base_dir))


def shifted_control_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same diff with API periods moved one year later (negative control)."""
    return rc.diff_summary(_datasets(spark, base_dir), shift=1)


def reconcile_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per dataset: unique keys, clean real diff, non-clean control."""
    return rc.reconcile(_datasets(spark, base_dir))


def diff_by_dataflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diff counters per dataset and dataflow."""
    return rc.diff_by_dataflow(_datasets(spark, base_dir))


def diff_cell_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every differing measure cell of matched keys."""
    return rc.diff_cell_listing(_datasets(spark, base_dir))


def symmetric_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows present on one side only, export against API."""
    export = read_table(spark, base_dir, "obs_export")
    api = rc.scope_to_export(rc.api_side(read_table(spark, base_dir, "obs_totals"))
                             .unionByName(rc.api_side(read_table(spark, base_dir, "obs_detail"))), export)
    return rc.symmetric_difference(rc.export_side(export), api)


def vintage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataflow versions and release stamps of export and API per flow."""
    return rc.vintage_check(read_table(spark, base_dir, "obs_export"),
                            [read_table(spark, base_dir, "obs_totals"),
                             read_table(spark, base_dir, "obs_detail")])


def label_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels inlined in the export against codelist labels."""
    return rc.label_parity(read_table(spark, base_dir, "obs_export"), _code_reference(spark, base_dir))


# --------------------------------------------------------------------------- ingest

def _landed(spark: SparkSession, base_dir: str, file_format: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_files").filter(F.col("file_format") == file_format)


def ingest_api_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed codes-only CSV files into the Bronze table; quarantine and drift beside it."""
    out = new_run_dir(spark, "bronze_api")
    result = ingest.ingest_api_files(_landed(spark, base_dir, "sdmx_csv"), out + "/bronze",
                                     out + "/quarantine", out + "/header_drift")
    return result.rows


def ingest_labelled_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed labelled CSV exports by position into the export Bronze table."""
    out = new_run_dir(spark, "bronze_export")
    result = ingest.ingest_labelled_exports(_landed(spark, base_dir, "labelled_csv"), out + "/bronze",
                                            out + "/quarantine")
    return result.rows


def _staged_api_parse(spark: SparkSession, base_dir: str) -> ingest.ParsedFiles:
    return ingest.parse_landed(_landed(spark, base_dir, "sdmx_csv"), new_run_dir(spark, "parsed_api"))


def header_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed API file: header against the expected columns and data rows."""
    return lc.header_drift(_staged_api_parse(spark, base_dir).files)


def duplicate_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files whose bodies are byte-identical."""
    return lc.duplicate_landings(read_table(spark, base_dir, "landed_files"))


def invalid_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested API records whose period is not a plain year."""
    parsed = _staged_api_parse(spark, base_dir)
    return ingest.invalid_periods(lc.api_rows(parsed.files, parsed.records))


def release_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newly landed release against the current Bronze load, per flow."""
    parsed = _staged_api_parse(spark, base_dir)
    new = staged(lc.api_rows(parsed.files, parsed.records), "release_rows")
    return rc.release_diff(*(rc.api_side(rows) for rows in (new, *_bronze(spark, base_dir))))


def _bronze(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "obs_totals"), read_table(spark, base_dir, "obs_detail")


def _landed_release(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """All landed API files, and the rows of each flow's newest readable one."""
    parsed = _staged_api_parse(spark, base_dir)
    newest = releases.newest_files(parsed.files).withColumn("has_waste", F.array_contains("header", "waste"))
    return parsed.files, staged(lc.api_rows(newest, parsed.records, "flow_id", "has_waste"), "release_rows")


def release_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold country-years that would change if the newly landed release were adopted.

    Each flow's newest readable file stands for it.  Flows that fail the load
    guards (no rows, odd periods, repeated keys) keep their current rows.
    """
    _, rows = _landed_release(spark, base_dir)
    totals = read_table(spark, base_dir, "obs_totals")
    lookups = [read_table(spark, base_dir, name) for name in ("countries", "anomaly_notes")]
    after = releases.adopted_totals(totals, rows)
    return releases.release_impact(g.gold_country_year(releases.by_flow(totals), *lookups),
                                   g.gold_country_year(after, *lookups))


def adopt_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put the newly landed release into Bronze, rebuild Gold on it, and report each flow's outcome.

    Flows that fail the load guards keep their current rows and do not stop the
    others.  Publishes the tables ``obs_totals``, ``obs_detail`` and
    ``gold_country_year`` in the current database; a rerun leaves them as they are.
    """
    totals, detail = _bronze(spark, base_dir)
    files, rows = _landed_release(spark, base_dir)
    report = staged(releases.adoption_report(files, rows, totals, detail), "adoption")
    adopted = report.filter("adopted")
    published = publish(releases.adopted_table(totals, rows.filter("NOT has_waste"), adopted), "obs_totals")
    publish(releases.adopted_table(detail, rows.filter("has_waste"), adopted), "obs_detail")
    lookups = [read_table(spark, base_dir, name) for name in ("countries", "anomaly_notes")]
    publish(g.gold_country_year(published, *lookups), "gold_country_year")
    return report


def superseded_gold_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold indicators that show a superseded observation instead of the latest one."""
    totals = read_table(spark, base_dir, "obs_totals")
    lookups = [read_table(spark, base_dir, name) for name in ("countries", "anomaly_notes")]
    latest = a.latest_observations({"obs_totals": totals})
    return releases.superseded_values(g.gold_country_year(totals, *lookups), g.gold_country_year(latest, *lookups))


# --------------------------------------------------------------------------- extract and refresh

def _stored_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged(_gold(spark, base_dir), "gold")


def write_dashboard_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sorted CSV extract of Gold; returns its rows with file positions."""
    return extract.write_extract(_stored_gold(spark, base_dir), new_run_dir(spark, "extract"))


def read_dashboard_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the extract, then read it back under the Gold schema."""
    path = new_run_dir(spark, "extract")
    extract.write_extract(_stored_gold(spark, base_dir), path)
    return extract.read_extract(spark, path)


def write_labelled_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the latest observations as labelled CSV files under ``labelled_export`` in the current database's folder.

    Returns the rows of the files; a rerun leaves the files as they are.
    """
    rows = staged(labelled_rows(a.latest_observations(_obs(spark, base_dir)), _code_reference(spark, base_dir)), "labelled_rows")
    write_labelled_files(rows, f"{database_location(spark)}/labelled_export")
    return rows.drop("table_name")


def refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole refresh in dependency order; one row per produced table."""
    return refresh.refresh_run(spark, read_table(spark, base_dir, "landed_files"),
                               read_table(spark, base_dir, "structure_docs"),
                               read_table(spark, base_dir, "obs_totals"),
                               read_table(spark, base_dir, "countries"),
                               read_table(spark, base_dir, "anomaly_notes"),
                               new_run_dir(spark, "refresh"))
