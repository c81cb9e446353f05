"""What a newly landed release, or a revision, does to the Gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked
from longstat.functions.values import YEAR_PATTERN, flow_id
from longstat.operators.gold import INDICATORS
from longstat.operators.reports import GROUP, status_expr
from longstat.sources.tables import DETAIL_KEY

RATES = ["reuse_recycling_rate", "reuse_recovery_rate"]


def newest_files(files: DataFrame) -> DataFrame:
    """The newest readable file of each flow, by landing time, then id; adds ``flow_id``."""
    newest = Window.partitionBy("flow_id").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return (files.filter(F.col("status").isNull()).withColumn("flow_id", flow_id("dataflow"))
            .withColumn("__nth", F.row_number().over(newest)).filter(F.col("__nth") == 1).drop("__nth"))


def flow_checks(rows: DataFrame) -> DataFrame:
    """Per flow of ``rows`` (Bronze rows with ``flow_id``): ``n_new_rows`` and why they may not replace the current ones.

    ``fault`` is 'invalid period' if a period is not a plain year, else 'repeated
    key' if a natural key occurs twice (NULL equal to NULL), else NULL.
    """
    plain_year = F.coalesce(F.col("TIME_PERIOD").rlike(YEAR_PATTERN), F.lit(False))
    keys = rows.groupBy("flow_id", *DETAIL_KEY).agg(F.count(F.lit(1)).alias("n"), F.bool_and(plain_year).alias("plain"))
    fault = F.when(~F.bool_and("plain"), "invalid period").when(F.max("n") > 1, "repeated key")
    return keys.groupBy("flow_id").agg(F.sum("n").alias("n_new_rows"), fault.alias("fault"))


def adoptable_flows(rows: DataFrame) -> DataFrame:
    """The flows whose landed rows (those of each flow's newest file) may replace the current ones."""
    return flow_checks(rows).filter(F.col("fault").isNull()).select("flow_id")


def adoption_report(files: DataFrame, rows: DataFrame, totals: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per flow of the landed files: whether its newest readable file may be adopted, and if not why.

    ``rows`` are the Bronze rows of the ``newest_files``.  A flow is refused
    as 'unreadable' if no file of it can be read, as 'empty' if the newest has no
    rows, and for the faults that ``flow_checks`` finds.
    """
    newest = newest_files(files).select("flow_id", F.col("path").alias("source_uri"))
    current = (by_flow(totals).select("DATAFLOW").unionByName(by_flow(detail).select("DATAFLOW"))
               .groupBy(F.col("DATAFLOW").alias("flow_id")).agg(F.count(F.lit(1)).alias("n_current_rows")))
    flows = files.select(flow_id("dataflow").alias("flow_id")).distinct()
    for part in (newest, flow_checks(rows), current):
        flows = flows.join(part, "flow_id", "left")
    reason = (F.when(F.col("source_uri").isNull(), "unreadable").when(F.col("n_new_rows").isNull(), "empty")
              .otherwise(F.col("fault")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return flows.select("flow_id", reason.isNull().alias("adopted"), reason.alias("reason"), "source_uri",
                        count("n_new_rows"), count("n_current_rows"))


def adopted_table(current: DataFrame, rows: DataFrame, adopted: DataFrame) -> DataFrame:
    """A Bronze table in which the ``rows`` replace all it held of the ``adopted`` flows (flow_id)."""
    flows = broadcast_checked(adopted.select(F.col("flow_id").alias("__flow")))
    kept = current.join(flows, flow_id("DATAFLOW") == F.col("__flow"), "left_anti")
    new = rows.join(flows, F.col("flow_id") == F.col("__flow"), "left_semi")
    return kept.unionByName(new.select(*current.columns))


def adopted_totals(totals: DataFrame, rows: DataFrame) -> DataFrame:
    """The totals table after adoption; ``DATAFLOW`` holds flow ids, so that versions line up.

    Each adoptable flow of ``rows`` (see ``adoptable_flows``) replaces the rows it
    has now; ``has_waste`` tells rows that belong to the detail table instead.
    """
    adopted = broadcast_checked(adoptable_flows(rows))
    current = by_flow(totals)
    kept = current.join(adopted, current["DATAFLOW"] == adopted["flow_id"], "left_anti")
    new = by_flow(rows.filter(~F.col("has_waste")).join(adopted, "flow_id", "left_semi"))
    return kept.unionByName(new.select(*kept.columns))


def by_flow(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the flow id, free of agency and version, as their ``DATAFLOW``."""
    return bronze.withColumn("DATAFLOW", flow_id("DATAFLOW"))


def gold_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two Gold tables side by side: the group, and structs ``old`` and ``new`` (NULL where it is absent).

    Structs hold the indicators and the status.  A group that two notes repeat
    counts once.
    """
    state = F.struct(*INDICATORS, status_expr().alias("status"))
    tagged = [gold.select(*GROUP, state.alias("state"), F.lit(side).alias("side")) for side, gold in (("old", old), ("new", new))]
    return tagged[0].unionByName(tagged[1]).groupBy(*GROUP).agg(
        *[F.max(F.when(F.col("side") == side, F.col("state"))).alias(side) for side in ("old", "new")])


def release_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Gold groups that a release adds, removes or changes in a rate or the status, with both sides' values."""
    same = F.lit(True)
    for name in (*RATES, "status"):
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed"))
    return (gold_versions(before, after).withColumn("change", change).filter(F.col("change").isNotNull())
            .select(F.col("dataflow").alias("flow_id"), "country_code_eurostat", "year", "change",
                    *[F.col(f"{side}.{name}").alias(f"{side}_{name.removeprefix('reuse_')}")
                      for name in (*RATES, "status") for side in ("old", "new")],
                    (~F.col("old.status").eqNullSafe(F.col("new.status"))).alias("status_changed")))


def superseded_values(gold: DataFrame, latest: DataFrame) -> DataFrame:
    """Gold indicators whose value is not that of the latest load: one row per group and indicator.

    Gold takes the largest value of a revised key; ``latest`` is the same table
    built from the latest observations only.
    """
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("indicator"), F.col(f"old.{name}").cast("double").alias("gold_value"),
                 F.col(f"new.{name}").cast("double").alias("latest_value")) for name in INDICATORS]))
    return (gold_versions(gold, latest)
            .select(*GROUP, values.alias("v"), F.col("old.status").alias("gold_status"), F.col("new.status").alias("latest_status"))
            .filter(~F.col("v.gold_value").eqNullSafe(F.col("v.latest_value")))
            .select(*GROUP, "v.*", "gold_status", "latest_status"))
