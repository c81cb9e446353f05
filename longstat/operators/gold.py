"""Gold: the country-year indicator table.

Plan shape (one job):

1. scan Bronze totals (only the seven columns used are read),
2. type and pivot the four indicators and roll up flags in ONE aggregate keyed
   by (dataflow, geo, year) - partial aggregation runs map-side, so a hot geo
   is pre-reduced before the shuffle,
3. broadcast-join the country attributes onto the aggregated rows (the join
   runs on Gold-sized data, not on observations),
4. one window per (dataflow, geo) ordered by year gives the previous rates,
5. targets, anomaly rules and a broadcast join of curated notes.

Labels are not needed here, so the label joins of Silver are skipped; ``max``
and ``bool_or`` are insensitive to the row repeats those joins could add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked
from longstat.functions.values import (
    FLAG_ESTIMATED,
    FLAG_IMPUTED,
    FLAG_LOW_RELIABILITY,
    UNDIAGNOSED_NOTE,
    flag_is,
    strict_year,
    typed_value,
)
from longstat.operators.silver import attach_countries

# Indicator columns of Gold and the (operation, unit) pair each one pivots.
INDICATORS = {
    "reuse_recycling_rate": ("RCY_REU", "PC"),
    "reuse_recovery_rate": ("RCV_REU", "PC"),
    "elv_count": ("GEN", "NR"),
    "elv_weight_tonnes": ("GEN", "T"),
}

# Targets (percent, inclusive) and anomaly limits (strict), as published.
RECYCLING_TARGET = 85.0
RECOVERY_TARGET = 95.0
RATE_CEILING = 100.0
RATE_SWING = 15.0

GOLD_COLUMNS = [
    "dataflow", "country_code_eurostat", "country_code_iso", "country_name", "is_eu_member",
    "is_aggregate", "year", "reuse_recycling_rate", "reuse_recovery_rate", "target_met_recycling",
    "target_met_recovery", "target_met", "elv_count", "elv_weight_tonnes", "any_estimated",
    "any_imputed", "any_low_reliability", "anomaly_type", "anomaly_note",
]

GOLD_SCHEMA = (
    "dataflow string, country_code_eurostat string, country_code_iso string, country_name string, "
    "is_eu_member boolean, is_aggregate boolean, year bigint, reuse_recycling_rate double, "
    "reuse_recovery_rate double, target_met_recycling boolean, target_met_recovery boolean, "
    "target_met boolean, elv_count bigint, elv_weight_tonnes double, any_estimated boolean, "
    "any_imputed boolean, any_low_reliability boolean, anomaly_type string, anomaly_note string"
)

SERIES = ["dataflow", "country_code_eurostat"]
FLAG_ROLLUPS = ["any_estimated", "any_imputed", "any_low_reliability"]

# Columns of the groups that Gold is judged from
GROUP_SCHEMA = (
    "dataflow string, country_code_eurostat string, year bigint, reuse_recycling_rate double, "
    "reuse_recovery_rate double, elv_count bigint, elv_weight_tonnes double, any_estimated boolean, "
    "any_imputed boolean, any_low_reliability boolean"
)


def pivot_indicators(bronze_totals: DataFrame) -> DataFrame:
    """Long to wide per (dataflow, geo, year) with flag rollups.

    Every group yields a row, even without any of the four indicators;
    repeated observations resolve to the maximum value.
    """
    obs = bronze_totals.select(
        F.col("DATAFLOW").alias("dataflow"),
        F.col("geo").alias("country_code_eurostat"),
        strict_year("TIME_PERIOD").alias("year"),
        F.col("wst_oper").alias("op"),
        F.col("unit").alias("unit"),
        typed_value("OBS_VALUE").alias("value"),
        flag_is("OBS_FLAG", FLAG_ESTIMATED).alias("e"),
        flag_is("OBS_FLAG", FLAG_IMPUTED).alias("i"),
        flag_is("OBS_FLAG", FLAG_LOW_RELIABILITY).alias("u"),
    )
    aggs = [
        F.max(F.when((F.col("op") == op) & (F.col("unit") == unit), F.col("value"))).alias(name)
        for name, (op, unit) in INDICATORS.items()
    ]
    aggs += [
        F.bool_or("e").alias("any_estimated"),
        F.bool_or("i").alias("any_imputed"),
        F.bool_or("u").alias("any_low_reliability"),
    ]
    wide = obs.groupBy("dataflow", "country_code_eurostat", "year").agg(*aggs)
    return wide.withColumn("elv_count", F.round("elv_count", 0).cast("bigint"))


def with_previous(df: DataFrame, cols=("reuse_recycling_rate", "reuse_recovery_rate"),
                  prefix: str = "prev_") -> DataFrame:
    """Previous row's values per series ordered by year (across gaps and NULLs)."""
    w = Window.partitionBy(*SERIES).orderBy("year")
    for c in cols:
        df = df.withColumn(prefix + c, F.lag(c).over(w))
    return df


def evaluate_targets(df: DataFrame, recycling: float = RECYCLING_TARGET,
                     recovery: float = RECOVERY_TARGET) -> DataFrame:
    """Inclusive targets with three-valued logic (a missing rate is unknown)."""
    return (df.withColumn("target_met_recycling", F.col("reuse_recycling_rate") >= F.lit(recycling))
              .withColumn("target_met_recovery", F.col("reuse_recovery_rate") >= F.lit(recovery))
              .withColumn("target_met", F.col("target_met_recycling") & F.col("target_met_recovery")))


def flag_anomalies(df: DataFrame, ceiling: float = RATE_CEILING, swing: float = RATE_SWING) -> DataFrame:
    """``looks_anomalous``: a rate above the ceiling or a swing above ``swing`` points."""
    rec, rcv = F.col("reuse_recycling_rate"), F.col("reuse_recovery_rate")
    prec, prcv = F.col("prev_reuse_recycling_rate"), F.col("prev_reuse_recovery_rate")
    cond = F.coalesce(rec > ceiling, F.lit(False)) | F.coalesce(rcv > ceiling, F.lit(False)) \
        | F.coalesce(F.abs(rec - prec) > swing, F.lit(False)) \
        | F.coalesce(F.abs(rcv - prcv) > swing, F.lit(False))
    return df.withColumn("looks_anomalous", cond)


def classify_anomalies(df: DataFrame, notes: DataFrame) -> DataFrame:
    """Attach curated notes on (ISO code, year) and classify each row.

    A note wins even when no rule fires; two notes for one key give two rows.
    """
    dim = notes.select(
        F.col("country_code_iso").alias("__iso"),
        F.col("year").cast("bigint").alias("__year"),
        F.col("cause_note").alias("__note"),
        F.lit(True).alias("__matched"),
    )
    joined = df.join(
        broadcast_checked(dim),
        (F.col("country_code_iso") == F.col("__iso")) & (F.col("year") == F.col("__year")),
        "left",
    )
    anomaly_type = (F.when(F.col("__matched"), F.lit("documented"))
                     .when(F.col("looks_anomalous"), F.lit("flagged_undiagnosed")))
    anomaly_note = F.coalesce(F.col("__note"),
                              F.when(F.col("looks_anomalous"), F.lit(UNDIAGNOSED_NOTE)))
    return joined.withColumn("anomaly_type", anomaly_type).withColumn("anomaly_note", anomaly_note)


def merge_groups(groups: DataFrame) -> DataFrame:
    """One row per group of several sets of ``pivot_indicators`` rows.

    Indicators are maxima and flags are ORs, so sets merge in any order, and
    merging one twice changes nothing.
    """
    values = [F.max(name).alias(name) for name in INDICATORS]
    flags = [F.bool_or(name).alias(name) for name in FLAG_ROLLUPS]
    return groups.groupBy(*SERIES, "year").agg(*values, *flags)


def judge_groups(groups: DataFrame, countries: DataFrame, notes: DataFrame,
                 recycling_target: float = RECYCLING_TARGET,
                 recovery_target: float = RECOVERY_TARGET,
                 ceiling: float = RATE_CEILING, swing: float = RATE_SWING) -> DataFrame:
    """Gold rows of ``pivot_indicators`` groups; each series must be complete, since years are compared."""
    df = with_previous(attach_countries(groups, countries))
    df = evaluate_targets(df, recycling_target, recovery_target)
    df = flag_anomalies(df, ceiling, swing)
    df = classify_anomalies(df, notes)
    return df.select(*GOLD_COLUMNS)


def gold_country_year(bronze_totals: DataFrame, countries: DataFrame, notes: DataFrame, **limits: float) -> DataFrame:
    """The 19-column Gold table, one row per (dataflow, geo, year) and matching note.

    ``limits`` are the targets and anomaly limits of ``judge_groups``.
    """
    return judge_groups(pivot_indicators(bronze_totals), countries, notes, **limits)
