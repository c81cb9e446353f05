"""Dashboard reports over the Gold table.

Each report is a small plan over Gold (one row per dataflow, geo, year and
note), so they are cheap; positions inside a group use partitioned windows
and whole-output positions use ``with_position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longstat.functions.ordering import with_position
from longstat.functions.values import format_pct
from longstat.operators.gold import RECOVERY_TARGET, RECYCLING_TARGET, SERIES

# Dashboard status labels.
STATUS_LABELS = {
    "pass": "Meets 85% target",
    "fail": "Below 85% target",
    "documented": "Documented anomaly",
    "undiagnosed": "Flagged, undiagnosed",
}

GROUP = ["dataflow", "country_code_eurostat", "year"]


def status_expr():
    """First matching rule: documented, undiagnosed, unknown (NULL), pass, fail."""
    return (F.when(F.col("anomaly_type") == "documented", F.lit("documented"))
             .when(F.col("anomaly_type") == "flagged_undiagnosed", F.lit("undiagnosed"))
             .when(F.col("target_met_recycling").isNull(), F.lit(None).cast("string"))
             .when(F.col("target_met_recycling"), F.lit("pass"))
             .otherwise(F.lit("fail")))


def status_label_expr(status_col: str = "status"):
    s = F.col(status_col)
    expr = F.lit(None).cast("string")
    for code, label in reversed(list(STATUS_LABELS.items())):
        expr = F.when(s == code, F.lit(label)).otherwise(expr)
    return expr


def with_status(gold: DataFrame) -> DataFrame:
    """Gold rows with ``status`` and ``status_label``."""
    return gold.withColumn("status", status_expr()).withColumn("status_label", status_label_expr())


def country_status(gold: DataFrame) -> DataFrame:
    """One status per (dataflow, geo, year); rows repeated by two notes agree and collapse."""
    return (with_status(gold)
            .select(*GROUP, "status", "status_label")
            .dropDuplicates(GROUP))


def flag_rollup_by_year(gold: DataFrame) -> DataFrame:
    """Per dataflow, year and flag code: Gold groups, those with the flag, and their share.

    A group that two notes repeat counts once; aggregates and unknown geos count.
    """
    flags = {"e": "any_estimated", "i": "any_imputed", "u": "any_low_reliability"}
    years = (gold.select(*GROUP, *flags.values()).dropDuplicates(GROUP).groupBy("dataflow", "year")
             .agg(F.count(F.lit(1)).alias("n_groups"), *[F.count_if(column).alias(column) for column in flags.values()]))
    codes = F.explode(F.array(*[F.struct(F.lit(code).alias("flag_code"), F.col(column).alias("n_flagged"))
                                for code, column in flags.items()]))
    return (years.select("dataflow", "year", "n_groups", codes.alias("__f"))
            .select("dataflow", "year", "__f.flag_code", "n_groups", "__f.n_flagged",
                    (F.col("__f.n_flagged") / F.col("n_groups")).alias("flagged_share")))


def country_rows(gold: DataFrame) -> DataFrame:
    """Country rows only: ``is_aggregate`` false (NULL, an unknown geo, is excluded)."""
    return gold.filter(F.col("is_aggregate") == F.lit(False))


def aggregate_rows(gold: DataFrame) -> DataFrame:
    return gold.filter(F.col("is_aggregate") == F.lit(True))


def compliance_by_year(gold: DataFrame) -> DataFrame:
    """Per dataflow and year with country rows: rated, passing and target-meeting counts."""
    rows = with_status(country_rows(gold))
    rated = F.col("reuse_recycling_rate").isNotNull()
    return rows.groupBy("dataflow", "year").agg(
        F.count_if(rated & (F.col("status") == "pass")).cast("bigint").alias("n_pass"),
        F.count_if(rated).cast("bigint").alias("n_total"),
        F.count_if(rated & F.coalesce(F.col("target_met_recycling"), F.lit(False))).cast("bigint")
         .alias("n_target_met"),
    ).select("dataflow", "year", "n_pass", "n_total", "n_target_met")


def available_years(gold: DataFrame) -> DataFrame:
    """Distinct country years per dataflow, newest first (position 1)."""
    years = country_rows(gold).filter(F.col("year").isNotNull()).select("dataflow", "year").distinct()
    w = Window.partitionBy("dataflow").orderBy(F.col("year").desc())
    return years.withColumn("position", F.row_number().over(w).cast("bigint"))


def reporting_countries(gold: DataFrame) -> DataFrame:
    """Distinct country names with a recycling rate per dataflow and year."""
    return (country_rows(gold).filter(F.col("reuse_recycling_rate").isNotNull())
            .groupBy("dataflow", "year")
            .agg(F.count_distinct("country_name").cast("bigint").alias("n_countries")))


def _rated_groups(gold: DataFrame) -> DataFrame:
    """Distinct rated country groups (two notes on one group collapse)."""
    return (with_status(country_rows(gold))
            .filter(F.col("reuse_recycling_rate").isNotNull())
            .dropDuplicates(GROUP))


def rank_countries(gold: DataFrame) -> DataFrame:
    """Per dataflow and year, countries by recycling rate ascending, with status."""
    w = Window.partitionBy("dataflow", "year").orderBy(
        "reuse_recycling_rate", "country_name", "country_code_eurostat")
    return (_rated_groups(gold)
            .withColumn("position", F.row_number().over(w).cast("bigint"))
            .select("dataflow", "year", "position", "country_code_eurostat", "country_name",
                    "reuse_recycling_rate", "status", "status_label"))


def latest_year_slice(gold: DataFrame) -> DataFrame:
    """Country and rate in each dataflow's latest rated year (the map)."""
    rated = country_rows(gold).filter(F.col("reuse_recycling_rate").isNotNull())
    w = Window.partitionBy("dataflow")
    return (rated.withColumn("__latest", F.max("year").over(w))
            .filter(F.col("year") == F.col("__latest"))
            .dropDuplicates(["dataflow", "country_code_eurostat"])
            .select("dataflow", "year", "country_code_eurostat", "country_code_iso",
                    "country_name", "reuse_recycling_rate"))


def aggregate_trend(gold: DataFrame, recycling_target: float = RECYCLING_TARGET,
                    recovery_target: float = RECOVERY_TARGET) -> DataFrame:
    """The aggregate rows as loaded (never derived from countries) beside the targets."""
    return (aggregate_rows(gold).dropDuplicates(GROUP)
            .select("dataflow", "country_code_eurostat", "year", "reuse_recycling_rate",
                    "reuse_recovery_rate",
                    F.lit(float(recycling_target)).alias("recycling_target"),
                    F.lit(float(recovery_target)).alias("recovery_target")))


def latest_aggregate(gold: DataFrame) -> DataFrame:
    """Newest row of each aggregate geo per dataflow, rates formatted as percent."""
    w = Window.partitionBy("dataflow", "country_code_eurostat").orderBy(F.col("year").desc())
    return (aggregate_rows(gold).withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1)
            .select("dataflow", "country_code_eurostat", "year", "reuse_recycling_rate",
                    "reuse_recovery_rate",
                    format_pct("reuse_recycling_rate").alias("recycling_pct"),
                    format_pct("reuse_recovery_rate").alias("recovery_pct")))


def documented_report(gold: DataFrame) -> DataFrame:
    """Documented country-years with rates, percentages and the curated note."""
    rows = (country_rows(gold).filter(F.col("anomaly_type") == "documented")
            .select("dataflow", "country_name", "year", "reuse_recycling_rate",
                    "reuse_recovery_rate",
                    format_pct("reuse_recycling_rate").alias("recycling_pct"),
                    format_pct("reuse_recovery_rate").alias("recovery_pct"), "anomaly_note"))
    ranked = with_position(rows, ["dataflow", "country_name", "year", "anomaly_note"],
                           bucket=["dataflow"])
    return ranked.select("position", "dataflow", "country_name", "year", "reuse_recycling_rate",
                         "reuse_recovery_rate", "recycling_pct", "recovery_pct", "anomaly_note")


def undiagnosed_report(gold: DataFrame) -> DataFrame:
    """Country-years flagged by the rules without a documented cause."""
    rows = (country_rows(gold).filter(F.col("anomaly_type") == "flagged_undiagnosed")
            .select("dataflow", "country_code_eurostat", "country_name", "year",
                    "reuse_recycling_rate", "reuse_recovery_rate",
                    format_pct("reuse_recycling_rate").alias("recycling_pct"),
                    format_pct("reuse_recovery_rate").alias("recovery_pct")))
    ranked = with_position(rows, ["dataflow", "country_name", "year", "country_code_eurostat"],
                           bucket=["dataflow"])
    return ranked.select("position", "dataflow", "country_code_eurostat", "country_name", "year",
                         "reuse_recycling_rate", "reuse_recovery_rate", "recycling_pct",
                         "recovery_pct")


def compare_years(gold: DataFrame, years: Sequence[int] = (2021, 2022, 2023)) -> DataFrame:
    """Chosen years side by side on the country list of the latest chosen year.

    The anchor list is one row per rated country in the latest chosen year;
    the chosen years are a literal array exploded onto it (a handful of rows
    per country, not a cross join of tables).
    """
    if not years:
        raise ValueError("compare_years needs at least one year")
    years = sorted({int(y) for y in years})
    anchor_year = years[-1]
    rated = country_rows(gold).filter(F.col("reuse_recycling_rate").isNotNull())
    anchor = (rated.filter(F.col("year") == anchor_year)
              .groupBy("dataflow", "country_code_eurostat")
              .agg(F.min("country_name").alias("country_name"),
                   F.max("reuse_recycling_rate").alias("__anchor_rate")))
    w = Window.partitionBy("dataflow").orderBy("__anchor_rate", "country_name", "country_code_eurostat")
    anchor = anchor.withColumn("anchor_position", F.row_number().over(w).cast("bigint"))
    grid = anchor.withColumn("year", F.explode(F.array(*[F.lit(y).cast("bigint") for y in years])))
    rates = (rated.filter(F.col("year").isin(years))
             .groupBy("dataflow", "country_code_eurostat", "year")
             .agg(F.max("reuse_recycling_rate").alias("reuse_recycling_rate")))
    return (grid.join(rates, ["dataflow", "country_code_eurostat", "year"], "left")
            .select("dataflow", "country_code_eurostat", "country_name", "anchor_position", "year",
                    "reuse_recycling_rate"))


def country_rows_selection(gold: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Rated country rows of the chosen years; default is each dataflow's latest country year."""
    rows = country_rows(gold)
    if years is not None:
        if len(years) == 0:
            raise ValueError("an empty list of years selects nothing; pass None for the latest year")
        chosen = rows.filter(F.col("year").isin([int(y) for y in years]))
    else:
        latest = rows.groupBy("dataflow").agg(F.max("year").alias("__latest"))
        chosen = (rows.join(latest, "dataflow", "inner")
                  .filter(F.col("year") == F.col("__latest")).drop("__latest"))
    return (chosen.filter(F.col("reuse_recycling_rate").isNotNull())
            .select("dataflow", "country_code_eurostat", "country_name", "year",
                    "reuse_recycling_rate", "reuse_recovery_rate", "target_met_recycling",
                    "anomaly_type", "anomaly_note"))


def largest_swings_top10(gold: DataFrame, k: int = 10) -> DataFrame:
    """Per dataflow and year, the ``k`` countries whose rate moved most from the previous row.

    The previous rate follows Gold's rule (previous group of the series,
    aggregates and unknown geos included) before the country filter.
    """
    groups = gold.dropDuplicates(GROUP)
    w_prev = Window.partitionBy(*SERIES).orderBy("year")
    moved = (groups.withColumn("previous_rate", F.lag("reuse_recycling_rate").over(w_prev))
             .filter((F.col("is_aggregate") == F.lit(False))
                     & F.col("reuse_recycling_rate").isNotNull()
                     & F.col("previous_rate").isNotNull())
             .withColumn("change", F.col("reuse_recycling_rate") - F.col("previous_rate")))
    w_rank = Window.partitionBy("dataflow", "year").orderBy(
        F.abs("change").desc(), F.col("country_code_eurostat").asc())
    return (moved.withColumn("rank", F.row_number().over(w_rank).cast("bigint"))
            .filter(F.col("rank") <= k)
            .select("dataflow", "year", "rank", "country_code_eurostat", "reuse_recycling_rate",
                    "previous_rate", "change"))


def country_scorecard(gold: DataFrame) -> DataFrame:
    """One line per dataflow and country across all years."""
    rows = country_rows(gold)
    rated_year = F.when(F.col("reuse_recycling_rate").isNotNull(), F.col("year"))
    latest = F.max_by("reuse_recycling_rate", rated_year)
    return rows.groupBy("dataflow", "country_code_eurostat").agg(
        F.min("country_name").alias("country_name"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct(rated_year).cast("bigint").alias("n_years_reported"),
        F.count_distinct(F.when(F.col("target_met_recycling"), F.col("year"))).cast("bigint")
         .alias("n_years_target_met"),
        F.count_distinct(F.when(F.col("anomaly_type").isNotNull(), F.col("year"))).cast("bigint")
         .alias("n_years_anomalous"),
        latest.alias("latest_rate"),
    )


def annotation_check(notes: DataFrame, gold: DataFrame) -> DataFrame:
    """Each curated note beside every Gold row it explains; orphans get ``has_data`` false.

    A Gold group repeated by two notes is two Gold rows, so each note matching
    it is listed twice.
    """
    rates = (gold
             .select(F.col("country_code_iso").alias("__iso"), F.col("year").alias("__year"),
                     "dataflow", "country_code_eurostat", "reuse_recycling_rate",
                     "reuse_recovery_rate"))
    n = notes.select("country_code_iso", F.col("year").cast("bigint").alias("year"), "cause_note")
    joined = n.join(rates, (F.col("country_code_iso") == F.col("__iso"))
                    & (F.col("year") == F.col("__year")), "left")
    return joined.select("country_code_iso", "year", "cause_note", "dataflow",
                         "country_code_eurostat", "reuse_recycling_rate", "reuse_recovery_rate",
                         F.col("__iso").isNotNull().alias("has_data"))


def indicator_coverage(gold: DataFrame) -> DataFrame:
    """Per dataflow and year: country groups, and how many report each Gold indicator.

    Groups repeated by two notes count once.  ``n_complete`` counts groups
    with all four indicators; gaps show where a ranking or a rate compares
    fewer countries than the year holds.
    """
    groups = country_rows(gold).dropDuplicates(GROUP)

    def have(c: str):
        return F.count(c).cast("bigint")

    complete = (F.col("reuse_recycling_rate").isNotNull() & F.col("reuse_recovery_rate").isNotNull()
                & F.col("elv_count").isNotNull() & F.col("elv_weight_tonnes").isNotNull())
    return groups.groupBy("dataflow", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_countries"),
        have("reuse_recycling_rate").alias("n_recycling_rate"),
        have("reuse_recovery_rate").alias("n_recovery_rate"),
        have("elv_count").alias("n_elv_count"),
        have("elv_weight_tonnes").alias("n_elv_weight"),
        F.count_if(complete).cast("bigint").alias("n_complete"))
