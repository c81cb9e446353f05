"""Reconciling two loads of the same observations, cell by cell.

The manual labelled export ("raw") is compared with the API load on the
natural key.  A key repeated on a side pairs with every match on the other
side, so the counters count pairs, but no pair is made: a key with r rows on one
side and a on the other has r x a pairs, and those that agree on a measure are
the sum of the same products over its values.  Only the listing of differing
cells joins the two sides, since it returns one row per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longstat.functions.dealing import dealt_by_key
from longstat.functions.joins import broadcast_checked
from longstat.functions.values import flow_id, strict_year, typed_value

# Comparison columns shared by both sides after projection.
KEY = ["dataflow", "freq", "wst_oper", "waste", "unit", "geo", "time_period"]
# Totals carry no waste category: their key leaves it out (a NULL part never matches).
TOTALS_KEY = [k for k in KEY if k != "waste"]
MEASURES = {"OBS_VALUE": "obs_value", "OBS_FLAG": "obs_flag", "CONF_STATUS": "conf_status"}
DIFF_COUNTERS = ["keys_only_in_raw", "keys_only_in_api", "keys_matched", "obs_value_diff",
                 "obs_flag_diff", "conf_status_diff", "obs_value_numeric_diff"]


def export_side(export: DataFrame) -> DataFrame:
    """Export rows in comparison form (``dataflow`` is the export's STRUCTURE_ID)."""
    return export.select(F.col("STRUCTURE_ID").alias("dataflow"), "freq", "wst_oper", "waste", "unit",
                         "geo", F.col("TIME_PERIOD").alias("time_period"),
                         F.col("OBS_VALUE").alias("obs_value"), F.col("OBS_FLAG").alias("obs_flag"),
                         F.col("CONF_STATUS").alias("conf_status"))


def api_side(api: DataFrame) -> DataFrame:
    """API rows in comparison form; totals get ``waste`` NULL."""
    waste = F.col("waste") if "waste" in api.columns else F.lit(None).cast("string")
    return api.select(F.col("DATAFLOW").alias("dataflow"), "freq", "wst_oper", waste.alias("waste"),
                      "unit", "geo", F.col("TIME_PERIOD").alias("time_period"),
                      F.col("OBS_VALUE").alias("obs_value"), F.col("OBS_FLAG").alias("obs_flag"),
                      F.col("CONF_STATUS").alias("conf_status"))


def scope_to_export(api: DataFrame, export: DataFrame) -> DataFrame:
    """Keep API rows whose dataflow some export row names (a broadcast semi-join on ids)."""
    ids = export.select(F.col("STRUCTURE_ID").alias("__id")).distinct()
    return api.join(broadcast_checked(ids), F.col("dataflow") == F.col("__id"), "left_semi")


def datasets(export: DataFrame, totals: DataFrame, detail: DataFrame
             ) -> dict[str, tuple[DataFrame, DataFrame, list[str]]]:
    """The two compared datasets: (raw, api, key), API scoped to the export's flows.

    Totals pair export rows without a waste category with the totals table on
    a key without ``waste``; detail pairs the rest with the detail table.
    """
    raw = export_side(export)
    return {
        "totals": (raw.filter(F.col("waste").isNull()),
                   scope_to_export(api_side(totals), export), TOTALS_KEY),
        "detail": (raw.filter(F.col("waste").isNotNull()),
                   scope_to_export(api_side(detail), export), KEY),
    }


def shift_period(api: DataFrame, by: int = 1) -> DataFrame:
    """Move every period ``by`` years (integer text); a non-integer period fails the job."""
    return api.withColumn("time_period",
                          (strict_year("time_period", "time_period") + F.lit(by)).cast("string"))


def _groups(side: DataFrame, prefix: str, key: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Distinct (key, measures) with multiplicity.

    The count is partially aggregated inside each task before any shuffle, so
    a key repeated by many exact copies is collapsed where it is read rather
    than sent whole to one task; the join then moves only these groups.
    """
    cols = list(key) + list(measures)
    g = side.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return g.select(*[F.col(c).alias(prefix + c) for c in cols + ["n"]])


def paired_groups(raw: DataFrame, api: DataFrame, key: Sequence[str] = KEY,
                  measures: Sequence[str] = tuple(MEASURES.values())) -> DataFrame:
    """Full outer join of the two sides' (key, measures) groups on the exact key.

    ``==`` makes NULL key parts never match; every row carries ``r_n``/``a_n``
    multiplicities (0 on the missing side).
    """
    r, a = _groups(raw, "r_", key, measures), _groups(api, "a_", key, measures)
    cond = None
    for k in key:
        c = F.col("r_" + k) == F.col("a_" + k)
        cond = c if cond is None else cond & c
    j = r.join(a, cond, "full_outer")
    return (j.withColumn("r_n", F.coalesce("r_n", F.lit(0)))
             .withColumn("a_n", F.coalesce("a_n", F.lit(0)))
             .withColumn(key[0], F.coalesce("r_" + key[0], "a_" + key[0])))


def key_counts(raw: DataFrame, api: DataFrame, key: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per key: rows on one side only, pairs, and pairs that differ per measure.

    Returns the key, ``only_raw``, ``only_api``, ``pairs``, ``<measure>_diff`` and
    ``numeric_diff`` (obs_value as a number).  A key with a NULL part never pairs.
    Rows are dealt out by key once; equal ones then collapse before any are compared.
    """
    columns = [*key, *measures]
    sides = (raw.select(*columns, F.lit(1).alias("r"), F.lit(0).alias("a"))
             .unionByName(api.select(*columns, F.lit(0).alias("r"), F.lit(1).alias("a"))))
    groups = (dealt_by_key(sides, key).groupBy(*columns).agg(F.sum("r").alias("r"), F.sum("a").alias("a"))
              .withColumn("numeric", typed_value("obs_value")))
    compared = [*measures, "numeric"]
    equal = {f"{m}_equal": F.col("r") * F.sum("a").over(Window.partitionBy(*key, m)) for m in compared}
    keys = groups.withColumns(equal).groupBy(*key).agg(
        F.sum("r").alias("r"), F.sum("a").alias("a"), *[F.sum(name).alias(name) for name in equal])
    paired = F.col("r") * F.col("a") > 0
    for part in key:
        paired = paired & F.col(part).isNotNull()

    def if_paired(count: Column) -> Column:
        return F.when(paired, count).otherwise(0)

    return keys.select(
        *key, (F.col("r") - if_paired(F.col("r"))).alias("only_raw"), (F.col("a") - if_paired(F.col("a"))).alias("only_api"),
        if_paired(F.col("r") * F.col("a")).alias("pairs"),
        *[if_paired(F.col("r") * F.col("a") - F.col(f"{m}_equal")).alias(f"{m}_diff") for m in compared])


def _total(count: str, name: str) -> Column:
    """The sum over keys; an empty comparison counts zero."""
    return F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias(name)


def _with_total(df: DataFrame) -> DataFrame:
    total = None
    for c in DIFF_COUNTERS:
        if c == "keys_matched":
            continue
        total = F.col(c) if total is None else total + F.col(c)
    return df.withColumn("total_differences", total.cast("bigint"))


def diff_counters(raw: DataFrame, api: DataFrame, by: Sequence[str] = (),
                  key: Sequence[str] = KEY) -> DataFrame:
    """Diff counters (optionally per ``by`` columns of the key) with their total."""
    counts = ["only_raw", "only_api", "pairs", "obs_value_diff", "obs_flag_diff", "conf_status_diff", "numeric_diff"]
    keys = key_counts(raw, api, key, list(MEASURES.values()))
    return _with_total(keys.groupBy(*by).agg(*map(_total, counts, DIFF_COUNTERS)))


def diff_summary(sets: dict[str, tuple[DataFrame, DataFrame, list[str]]], shift: int = 0) -> DataFrame:
    """One row of counters per dataset; ``shift`` moves API periods first (negative control)."""
    frames = []
    for name, (raw, api, key) in sets.items():
        if shift:
            api = shift_period(api, shift)
        frames.append(diff_counters(raw, api, key=key).select(F.lit(name).alias("dataset"), *DIFF_COUNTERS,
                                                     "total_differences"))
    return _union(frames)


def diff_by_dataflow(sets: dict[str, tuple[DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """Counters per dataset and dataflow (export id, or API id for API-only rows)."""
    frames = []
    for name, (raw, api, key) in sets.items():
        frames.append(diff_counters(raw, api, by=["dataflow"], key=key)
                      .select(F.lit(name).alias("dataset"), "dataflow", *DIFF_COUNTERS, "total_differences"))
    return _union(frames)


def diff_cell_listing(sets: dict[str, tuple[DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """Every differing measure cell of matched pairs, both texts, one row per pair and measure."""
    frames = []
    for name, (raw, api, key) in sets.items():
        paired = paired_groups(raw, api, key).filter((F.col("r_n") > 0) & (F.col("a_n") > 0))
        cells = F.array(*[
            F.struct(F.lit(src).alias("measure"), F.col("r_" + m).alias("raw_value"),
                     F.col("a_" + m).alias("api_value"))
            for src, m in MEASURES.items()])
        diff = F.filter(cells, lambda c: ~c["raw_value"].eqNullSafe(c["api_value"]))
        key_cols = [F.col("r_" + k).alias(k) if k in key else F.lit(None).cast("string").alias(k) for k in KEY]
        rows = (paired.select(*key_cols, "r_n", "a_n",
                              F.explode(diff).alias("__c"))
                .withColumn("__copy", F.explode(F.sequence(F.lit(1), (F.col("r_n") * F.col("a_n")).cast("int")))))
        frames.append(rows.select(F.lit(name).alias("dataset"), *KEY, "__c.measure", "__c.raw_value",
                                  "__c.api_value"))
    return _union(frames)


def symmetric_difference(raw: DataFrame, api: DataFrame) -> DataFrame:
    """Distinct whole rows on one side only, tagged ``raw_only`` or ``api_only`` (EXCEPT DISTINCT)."""
    cols = KEY + list(MEASURES.values())
    both = (raw.select(F.lit("raw_only").alias("side"), *cols)
            .unionByName(api.select(F.lit("api_only").alias("side"), *cols)))
    sides = both.groupBy(*cols).agg(F.min("side").alias("side"), F.max("side").alias("__other"))
    return sides.filter(F.col("side") == F.col("__other")).select("side", *cols)


def side_key_unique(side: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row: rows on the side and whether its natural key is unique (NULL equal to NULL)."""
    per_key = side.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.coalesce(F.max("__n"), F.lit(0)).alias("__max")) \
        .select("rows", (F.col("__max") <= 1).alias("unique"))


def reconcile(sets: dict[str, tuple[DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """Verdict per dataset: unique keys, zero real differences and a non-clean shifted control.

    The key check runs first (two one-row aggregates per dataset); the real
    and control diffs are only planned for datasets whose keys are unique.
    """
    spark = next(iter(sets.values()))[0].sparkSession
    frames = []
    for name, (raw, api, key) in sets.items():
        rk = side_key_unique(raw, key).first()
        ak = side_key_unique(api, key).first()
        base = spark.createDataFrame(
            [(name, rk["rows"], ak["rows"], bool(rk["unique"]), bool(ak["unique"]))],
            "dataset string, raw_rows bigint, api_rows bigint, raw_key_unique boolean, api_key_unique boolean")
        if rk["unique"] and ak["unique"]:
            real = diff_counters(raw, api, key=key).select(
                F.lit(name).alias("dataset"), F.col("total_differences").alias("real_total"))
            control = diff_counters(raw, shift_period(api, 1), key=key).select(
                F.lit(name).alias("dataset"), F.col("total_differences").alias("control_total"))
            out = base.join(real, "dataset").join(control, "dataset")
        else:
            out = base.select("*", F.lit(None).cast("bigint").alias("real_total"),
                              F.lit(None).cast("bigint").alias("control_total"))
        frames.append(out.withColumn(
            "passed", F.coalesce((F.col("real_total") == 0) & (F.col("control_total") > 0), F.lit(False))))
    return _union(frames)


class LoadsDifferError(RuntimeError):
    """Two loads of the same observations do not agree."""


def require_unique_keys(side: DataFrame, key: Sequence[str] = KEY) -> None:
    """Raise if a natural key occurs on more than one row."""
    if not side_key_unique(side, key).first()["unique"]:
        raise LoadsDifferError(f"repeated keys in {', '.join(key)}")


def require_reconciled(verdicts: DataFrame) -> None:
    """Raise if a dataset of ``reconcile`` did not pass, so that a job running it ends with a failing status."""
    failed = [row["dataset"] for row in verdicts.where("NOT passed").select("dataset").collect()]
    if failed:
        raise LoadsDifferError(f"loads differ in {', '.join(sorted(failed))}")


def vintage_check(export: DataFrame, apis: Sequence[DataFrame]) -> DataFrame:
    """Per flow id: export and API dataflow versions side by side, with API release stamps."""
    ex = (export.select(flow_id("STRUCTURE_ID").alias("flow_id"), F.col("STRUCTURE_ID").alias("id"))
          .groupBy("flow_id").agg(F.array_sort(F.collect_set("id")).alias("export_ids")))
    api = _union([a.select(flow_id("DATAFLOW").alias("flow_id"), F.col("DATAFLOW").alias("id"),
                           "LAST_UPDATE") for a in apis])
    ap = api.groupBy("flow_id").agg(F.array_sort(F.collect_set("id")).alias("api_ids"),
                                    F.array_sort(F.collect_set("LAST_UPDATE")).alias("api_last_updates"))
    empty = F.array().cast("array<string>")
    j = ex.join(ap, ex["flow_id"].eqNullSafe(ap["flow_id"]), "full_outer").select(
        F.coalesce(ex["flow_id"], ap["flow_id"]).alias("flow_id"),
        F.coalesce("export_ids", empty).alias("export_ids"),
        F.coalesce("api_ids", empty).alias("api_ids"),
        F.coalesce("api_last_updates", empty).alias("api_last_updates"))
    same = (F.size("export_ids") > 0) & (F.size("api_ids") > 0) & (F.col("export_ids") == F.col("api_ids"))
    return j.withColumn("same_version", same)


# Export code and label columns for each codelist role.
LABEL_PARITY_ROLES = {
    "WST_OPER": ("wst_oper", "waste_management_operations"),
    "WASTE": ("waste", "waste_label"),
    "UNIT": ("unit", "unit_of_measure"),
    "OBS_FLAG": ("OBS_FLAG", "obs_flag_label"),
    "GEO": ("geo", "geo_label"),
}


def label_parity(export: DataFrame, code_reference: DataFrame,
                 roles: dict[str, tuple[str, str]] = LABEL_PARITY_ROLES) -> DataFrame:
    """Distinct (role, code, export label) beside each codelist label of that code, byte for byte."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(c).alias("code"), F.col(lab).alias("export_label"))
        for r, (c, lab) in roles.items()]))
    used = export.select(*[c for columns in roles.values() for c in columns]).distinct()
    labels = (used.select(pairs.alias("__p")).select("__p.*")
              .filter(F.col("code").isNotNull()).distinct())
    lookup = code_reference.select(F.col("codelist_id").alias("__role"), F.col("code").alias("__code"),
                                   F.col("label").alias("codelist_label"))
    j = labels.join(lookup, (F.col("role") == F.col("__role")) & (F.col("code") == F.col("__code")), "left")
    return j.select("role", "code", "export_label", "codelist_label",
                    F.col("export_label").eqNullSafe(F.col("codelist_label")).alias("matches"))


def release_diff(new: DataFrame, totals: DataFrame, detail: DataFrame) -> DataFrame:
    """A newly landed release against the current totals and detail tables, per flow id.

    Versions change between releases, so rows pair on the flow id (the
    dataflow without agency and version).  New rows without a waste category
    pair with the totals, on a key without it; the others with the detail.
    Only flows present in the new release count.
    """
    key = ["flow_id", "freq", "wst_oper", "is_total", "waste", "unit", "geo", "time_period"]

    def comparable(side: DataFrame, is_total: Column) -> DataFrame:
        waste = F.when(is_total, F.lit("")).otherwise(F.col("waste"))
        return side.withColumns({"flow_id": flow_id("dataflow"), "is_total": is_total, "waste": waste})

    new = comparable(new, F.col("waste").isNull())
    current = comparable(totals, F.lit(True)).unionByName(comparable(detail, F.lit(False)))
    flows = new.select(F.col("flow_id").alias("__f")).distinct()
    current = current.join(broadcast_checked(flows), F.col("flow_id") == F.col("__f"), "left_semi")
    return key_counts(current, new, key, ["obs_value", "obs_flag"]).groupBy("flow_id").agg(
        _total("only_raw", "keys_only_in_current"), _total("only_api", "keys_only_in_new"),
        _total("pairs", "keys_matched"), _total("obs_value_diff", "obs_value_diff"),
        _total("obs_flag_diff", "obs_flag_diff"), _total("numeric_diff", "obs_value_numeric_diff"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
