"""Data-quality audits over the Bronze observation tables.

Every audit is one aggregation plan.  Counting work is pushed into partial
(map-side) aggregation before any shuffle, so a hot key (one geo holding a
large share of the rows) is reduced inside each task; lookups joined
afterwards are small and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from longstat.functions.dealing import dealt_by_key
from longstat.functions.joins import broadcast_checked
from longstat.functions.values import (
    FLAG_ESTIMATED,
    FLAG_IMPUTED,
    FLAG_LOW_RELIABILITY,
    FLAG_PROVISIONAL,
    NUMBER_PATTERN,
    is_blank,
    strict_year,
    typed_value,
)
from longstat.sources.tables import DETAIL_KEY, EXPORT_KEY, TOTALS_KEY

OBS_COLUMNS = [
    "DATAFLOW", "LAST_UPDATE", "freq", "wst_oper", "waste", "unit", "geo", "TIME_PERIOD",
    "OBS_VALUE", "OBS_FLAG", "CONF_STATUS", "_source_uri", "_loaded_at",
]


def with_waste(obs: DataFrame) -> DataFrame:
    """Give a totals table the detail layout (``waste`` NULL)."""
    if "waste" in obs.columns:
        return obs
    return obs.withColumn("waste", F.lit(None).cast("string"))


def _tag(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), *df.columns)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------- profiles

def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, blanks (strings only) and whether all are NULL.

    One aggregate pass per table computes every column's counters; the wide
    result row is unpivoted with ``stack``-like explode.
    """
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__n")]
        entries = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"__null{i}"))
            if isinstance(field.dataType, StringType):
                aggs.append(F.count_if(c.isNotNull() & c.rlike(r"^\s*\z")).alias(f"__blank{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"__blank{i}"))
            entries.append(F.struct(F.lit(field.name).alias("column_name"),
                                    F.col(f"__null{i}").cast("bigint").alias("n_null"),
                                    F.col(f"__blank{i}").cast("bigint").alias("n_blank")))
        wide = df.agg(*aggs)
        long = wide.select(F.col("__n").cast("bigint").alias("n_rows"),
                           F.explode(F.array(*entries)).alias("__e"))
        frames.append(long.select(F.lit(name).alias("table_name"), "__e.column_name", "n_rows",
                                  "__e.n_null", "__e.n_blank",
                                  (F.col("__e.n_null") == F.col("n_rows")).alias("all_null")))
    return _union(frames)


def unknown_geos(tables: dict[str, DataFrame], countries: DataFrame) -> DataFrame:
    """Geo codes the country reference does not know, with the near code after trim and upper case."""
    known = broadcast_checked(countries.select(F.col("geo_code").alias("__geo")))
    frames = []
    for name, df in tables.items():
        unknown = df.select("geo", "DATAFLOW").join(known, F.col("geo") == F.col("__geo"), "left_anti")
        per_geo = unknown.groupBy("geo").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("DATAFLOW").cast("bigint").alias("n_dataflows"))
        near = countries.select(F.col("geo_code").alias("near_code"))
        frames.append(_tag(
            per_geo.join(broadcast_checked(near), F.upper(F.trim("geo")) == F.col("near_code"), "left")
            .select("geo", "n_rows", "n_dataflows", "near_code"), name))
    return _union(frames)


def unparseable_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct present value texts that fail the number rule, with rows and dataflows."""
    frames = []
    for name, df in tables.items():
        bad = df.filter(F.col("OBS_VALUE").isNotNull() & ~F.col("OBS_VALUE").rlike(NUMBER_PATTERN))
        frames.append(_tag(
            bad.groupBy(F.col("OBS_VALUE").alias("obs_value_text")).agg(
                F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                F.count_distinct("DATAFLOW").cast("bigint").alias("n_dataflows")), name))
    return _union(frames)


def flag_code_profile(tables: dict[str, DataFrame], provisional_in: Sequence[str] = ("obs_detail",)
                      ) -> DataFrame:
    """Rows per flag value (NULL included) and the Silver flag it decodes to, if any."""
    frames = []
    for name, df in tables.items():
        decoded = (F.when(F.col("obs_flag") == FLAG_ESTIMATED, F.lit("estimated"))
                    .when(F.col("obs_flag") == FLAG_IMPUTED, F.lit("imputed"))
                    .when(F.col("obs_flag") == FLAG_LOW_RELIABILITY, F.lit("low_reliability")))
        if name in provisional_in:
            decoded = decoded.when(F.col("obs_flag") == FLAG_PROVISIONAL, F.lit("provisional"))
        counts = df.groupBy(F.col("OBS_FLAG").alias("obs_flag")).agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        frames.append(_tag(counts.withColumn("decoded_as", decoded), name))
    return _union(frames)


# --------------------------------------------------------------------------- keys and loads

def key_uniqueness(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows against distinct natural keys (NULL equal to NULL) per table."""
    frames = []
    for name, (df, key) in tables.items():
        per_key = dealt_by_key(df.select(*key), key).groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(per_key.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_keys"),
            F.count_if(F.col("__n") > 1).cast("bigint").alias("n_repeated_keys"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_keys", "n_repeated_keys",
                 (F.col("n_rows") == F.col("n_keys")).alias("is_unique")))
    return _union(frames)


def observation_tables(totals: DataFrame, detail: DataFrame) -> dict[str, DataFrame]:
    return {"obs_totals": with_waste(totals), "obs_detail": detail}


def repeated_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Natural keys on two or more rows: rows, distinct rows, loads, values and latest load.

    Copies of a row collapse where they are read.  Distinct rows are then dealt
    out by key once, for the count that picks repeated keys and for their summary.
    """
    of_key = Window.partitionBy(*DETAIL_KEY)
    frames = []
    for name, df in tables.items():
        whole = (with_waste(df).groupBy(*OBS_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
                 .withColumn("__n", F.sum("__copies").over(of_key)).filter(F.col("__n") >= 2))
        per_key = whole.groupBy(*DETAIL_KEY).agg(
            F.sum("__copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
            F.size(F.collect_set("_loaded_at")).cast("bigint").alias("n_loads"),
            F.array_sort(F.collect_set("OBS_VALUE")).alias("obs_values"),
            F.max("_loaded_at").alias("latest_loaded_at"))
        frames.append(_tag(per_key.select(
            F.col("DATAFLOW").alias("dataflow"), "freq", "wst_oper", "waste", "unit", "geo",
            F.col("TIME_PERIOD").alias("time_period"), "n_rows", "n_distinct_rows", "n_loads",
            "obs_values", "latest_loaded_at"), name))
    return _union(frames)


def revision_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Natural keys loaded at two or more times, each with its values and flags in load order.

    ``history`` holds the distinct (loaded_at, obs_value, obs_flag) of a key,
    sorted, NULL first; texts are as loaded.  Only keys with revisions are gathered.
    """
    of_key = Window.partitionBy(*DETAIL_KEY)
    entry = F.struct(F.col("_loaded_at").alias("loaded_at"), F.col("OBS_VALUE").alias("obs_value"),
                     F.col("OBS_FLAG").alias("obs_flag"))
    frames = []
    for name, df in tables.items():
        rows = with_waste(df).select(*DETAIL_KEY, "_loaded_at", "OBS_VALUE", "OBS_FLAG")
        loads = (dealt_by_key(rows, TOTALS_KEY, DETAIL_KEY).distinct()
                 .withColumns({"__first": F.min("_loaded_at").over(of_key), "__last": F.max("_loaded_at").over(of_key)})
                 .filter(F.col("__first") < F.col("__last")))
        per_key = loads.groupBy(*DETAIL_KEY).agg(F.sort_array(F.collect_list(entry)).alias("history"))
        frames.append(_tag(per_key.select(
            F.col("DATAFLOW").alias("dataflow"), "freq", "wst_oper", "waste", "unit", "geo",
            F.col("TIME_PERIOD").alias("time_period"), "history"), name))
    return _union(frames)


def latest_observations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each natural key's latest load, exact repeats dropped.

    Rows are dealt out by key once, which serves both steps: exact repeats are
    dropped first, and the window then sees each key's distinct rows only.
    """
    frames = []
    for name, df in tables.items():
        df = with_waste(df).select(*OBS_COLUMNS)
        w = Window.partitionBy(*DETAIL_KEY)
        latest = (dealt_by_key(df, TOTALS_KEY, DETAIL_KEY).dropDuplicates()
                  .withColumn("__max", F.max("_loaded_at").over(w))
                  .filter(F.col("_loaded_at") == F.col("__max")).drop("__max"))
        frames.append(_tag(latest, name))
    return _union(frames)


def late_loaded_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per dataflow: load spread, rows arriving after the first load and late new keys.

    Load times per dataflow are one small aggregate, broadcast back; rows are
    then reduced per natural key before the final per-dataflow sum.
    """
    frames = []
    for name, df in tables.items():
        df = with_waste(df)
        flows = df.groupBy("DATAFLOW").agg(
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
            F.count_distinct("_loaded_at").cast("bigint").alias("n_loads"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        first = flows.select("DATAFLOW", F.col("first_loaded_at").alias("__first"))
        tagged = df.join(broadcast_checked(first), "DATAFLOW")
        tagged = dealt_by_key(tagged.select(*DETAIL_KEY, "__first", "_loaded_at"), TOTALS_KEY, DETAIL_KEY)
        per_key = tagged.groupBy(*DETAIL_KEY, "__first").agg(
            F.bool_or(F.col("_loaded_at") == F.col("__first")).alias("__in_first"),
            F.count_if(F.col("_loaded_at") > F.col("__first")).alias("__late"))
        per_flow = per_key.groupBy("DATAFLOW").agg(
            F.sum("__late").cast("bigint").alias("n_late_rows"),
            F.sum(F.when(~F.col("__in_first"), F.col("__late")).otherwise(0)).cast("bigint")
             .alias("n_late_new_keys"))
        frames.append(_tag(flows.join(per_flow, "DATAFLOW").select(
            F.col("DATAFLOW").alias("dataflow"), "first_loaded_at", "last_loaded_at", "n_loads",
            "n_rows", "n_late_rows", "n_late_new_keys"), name))
    return _union(frames)


def series_gaps(totals: DataFrame) -> DataFrame:
    """Per totals series (dataflow, geo, operation, unit): span, distinct years and missing years.

    Years are first reduced to distinct (series, year) pairs, so a series
    holds at most one entry per calendar year when its years are gathered.
    """
    years = (totals.select(F.col("DATAFLOW").alias("dataflow"), "geo", "wst_oper", "unit",
                           strict_year("TIME_PERIOD").alias("year")).distinct())
    per_series = years.groupBy("dataflow", "geo", "wst_oper", "unit").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count("year").cast("bigint").alias("n_years"),
        F.collect_list("year").alias("__years"))
    span = F.when(F.col("last_year") - F.col("first_year") >= 2,
                  F.sequence(F.col("first_year") + 1, F.col("last_year") - 1)) \
        .otherwise(F.array().cast("array<bigint>"))
    return per_series.select("dataflow", "geo", "wst_oper", "unit", "first_year", "last_year",
                             "n_years",
                             F.array_sort(F.array_except(span, F.col("__years"))).alias("missing_years"))


# --------------------------------------------------------------------------- labels and export lens

# Observation columns checked against the codelist lookup, per table.
LABEL_ROLES = {"WST_OPER": "wst_oper", "UNIT": "unit", "OBS_FLAG": "OBS_FLAG", "WASTE": "waste"}


def unresolved_labels(tables: dict[str, DataFrame], code_reference: DataFrame,
                      roles: dict[str, str] = LABEL_ROLES) -> DataFrame:
    """Non-blank codes per table and role that no lookup row of that codelist matches exactly."""
    lookup = code_reference.select(F.col("codelist_id").alias("role"), "code").distinct()
    frames = []
    for name, df in tables.items():
        present = [r for r, c in roles.items() if c in df.columns]
        pairs = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(roles[r]).alias("code"))
                                    for r in present]))
        counts = (df.select(pairs.alias("__p")).select("__p.*")
                  .filter(~is_blank("code"))
                  .groupBy("role", "code").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
        frames.append(_tag(counts.join(lookup, ["role", "code"], "left_anti")
                           .select("role", "code", "n_rows"), name))
    return _union(frames)


def _detail_values(detail: DataFrame) -> DataFrame:
    return detail.select(
        F.col("DATAFLOW").alias("dataflow"), F.col("geo").alias("country_code_eurostat"),
        strict_year("TIME_PERIOD").alias("year"), F.col("wst_oper").alias("operation_code"),
        F.col("waste").alias("waste_category_code"), F.col("unit").alias("unit_code"),
        typed_value("OBS_VALUE").alias("obs_value_tonnes"))


def export_share(detail: DataFrame) -> DataFrame:
    """Exported share of generated tonnage per dataflow, geo and year."""
    rows = _detail_values(detail).filter((F.col("operation_code") == "GEN") & (F.col("unit_code") == "T"))

    def value_of(cat: str) -> Column:
        return F.max(F.when(F.col("waste_category_code") == cat, F.col("obs_value_tonnes")))

    out = rows.groupBy("dataflow", "country_code_eurostat", "year").agg(
        value_of("EXP").alias("exported_tonnes"), value_of("TOTAL").alias("total_tonnes"))
    share = F.when(F.col("total_tonnes") != 0, F.col("exported_tonnes") / F.col("total_tonnes"))
    return out.withColumn("export_share", share)


def domestic_rates(detail: DataFrame) -> DataFrame:
    """Recycling and recovery rates split into what was treated at home and what left in exported vehicles.

    Rates are percent of the generated tonnage and are neither rounded nor
    clipped.  A missing tonnage, exports included, makes its rates NULL, and so
    does a generated tonnage of 0.
    """
    rows = _detail_values(detail).filter(F.col("unit_code") == "T")

    def tonnes(operation: str, category: str) -> Column:
        chosen = (F.col("operation_code") == operation) & (F.col("waste_category_code") == category)
        return F.max(F.when(chosen, F.col("obs_value_tonnes")))

    def rate(amount: Column) -> Column:
        return F.when(F.col("generated_tonnes") != 0, 100 * amount / F.col("generated_tonnes"))

    groups = rows.groupBy("dataflow", "country_code_eurostat", "year").agg(
        tonnes("GEN", "TOTAL").alias("generated_tonnes"),
        *[tonnes(op, category).alias(f"{op}_{category}") for op in ("RCY", "RCV") for category in ("TOTAL", "EXP")])
    return groups.select("dataflow", "country_code_eurostat", "year", "generated_tonnes", *[
        column for op, name in (("RCY", "recycling"), ("RCV", "recovery")) for column in (
            rate(F.col(f"{op}_TOTAL")).alias(f"{name}_rate"),
            rate(F.col(f"{op}_EXP")).alias(f"exported_{name}"),
            rate(F.col(f"{op}_TOTAL") - F.col(f"{op}_EXP")).alias(f"domestic_{name}_rate"))])


def export_mass_balance(detail: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Export-lens tonnage per operation and the residual GEN - (DSP + RCV)."""
    rows = _detail_values(detail).filter((F.col("waste_category_code") == "EXP")
                                         & (F.col("unit_code") == "T"))

    def op(code: str) -> Column:
        return F.max(F.when(F.col("operation_code") == code, F.col("obs_value_tonnes"))).alias(code.lower())

    out = rows.groupBy("dataflow", "country_code_eurostat", "year").agg(
        op("GEN"), op("DSP"), op("RCV"), op("RCY"))
    out = out.withColumn("residual", F.col("gen") - (F.col("dsp") + F.col("rcv")))
    return out.withColumn("balanced", F.abs("residual") <= F.lit(float(tolerance)))


# --------------------------------------------------------------------------- sketches

def approx_series_count(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (geo, operation, category, unit) series per dataflow.

    ``rsd`` 0.01 puts the 5% bound at five standard errors; the sketch is
    merged map-side, so no series list is ever gathered.
    """
    series = F.struct("geo", "wst_oper", "waste", "unit")
    return detail.groupBy(F.col("DATAFLOW").alias("dataflow")).agg(
        F.approx_count_distinct(series, rsd).cast("bigint").alias("approx_series"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def approx_value_quantiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of typed values per dataflow, operation and unit.

    ``percentile_approx`` keeps a mergeable summary per group with rank error
    about ``1/accuracy`` of the group size.
    """
    vals = detail.select(F.col("DATAFLOW").alias("dataflow"), "wst_oper", "unit",
                         typed_value("OBS_VALUE").alias("v")).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("dataflow", "wst_oper", "unit")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_values"), q.alias("__q"))
            .select("dataflow", "wst_oper", "unit", "n_values",
                    F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


KEYS = {"obs_totals": TOTALS_KEY, "obs_detail": DETAIL_KEY, "obs_export": EXPORT_KEY}


def load_report(tables: dict[str, DataFrame], codelists: DataFrame) -> DataFrame:
    """Rows per loaded table; entries and distinct lists for the codelist table."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                .select(F.lit(name).alias("table_name"), "n_rows",
                        F.lit(None).cast("bigint").alias("n_lists"))
              for name, df in tables.items()]
    frames.append(codelists.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                F.count_distinct("codelist_id").cast("bigint").alias("n_lists"))
                  .select(F.lit("codelists").alias("table_name"), "n_rows", "n_lists"))
    return _union(frames)
