"""How a country's figures develop: across loads, from year to year, and beyond the last year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longstat.functions.values import strict_year, typed_value
from longstat.operators.gold import INDICATORS, RECYCLING_TARGET, SERIES
from longstat.operators.reports import GROUP

RATES = ["reuse_recycling_rate", "reuse_recovery_rate"]
TREND_YEARS = 3  # a trend needs at least this many reported years
HORIZON = 30  # years beyond the last reported one in which a target year is sought


def gold_vintages(totals: DataFrame) -> DataFrame:
    """Both rates of every Gold group as each load left them: one row per load that changed one.

    A load replaces the values of the natural keys it holds; of a group's current
    values the greatest counts, as in Gold.  ``known_until`` is NULL for the state
    that still holds.

    Each key's value holds from its load up to the key's next one.  It is laid out
    over the group's load times within that span, so all steps after the first
    aggregate work on one partitioning by group and need no join.
    """
    rate_of = {INDICATORS[name]: name for name in RATES}
    wanted = F.lit(False)
    for operation, unit in rate_of:
        wanted = wanted | ((F.col("wst_oper") == operation) & (F.col("unit") == unit))
    loads = (totals.filter(wanted & F.col("_loaded_at").isNotNull())
             .groupBy(F.col("DATAFLOW").alias("dataflow"), F.col("geo").alias("country_code_eurostat"),
                      strict_year("TIME_PERIOD").alias("year"), "TIME_PERIOD", "freq", "wst_oper", "_loaded_at")
             .agg(F.max(typed_value("OBS_VALUE")).alias("value")))

    of_group = Window.partitionBy(*GROUP)
    of_key = Window.partitionBy(*GROUP, "TIME_PERIOD", "freq", "wst_oper").orderBy("_loaded_at")
    current = lambda time: (time >= F.col("_loaded_at")) & F.coalesce(time < F.col("replaced_at"), F.lit(True))
    states = (loads.repartition(*GROUP)
              .withColumns({"times": F.collect_set("_loaded_at").over(of_group), "replaced_at": F.lead("_loaded_at").over(of_key)})
              .select(*GROUP, "wst_oper", "value", F.explode(F.filter("times", current)).alias("known_from"))
              .groupBy(*GROUP, "known_from")
              .agg(*[F.max(F.when(F.col("wst_oper") == operation, F.col("value"))).alias(name)
                     for (operation, _), name in rate_of.items()]))

    in_order = of_group.orderBy("known_from")
    before = {f"before_{name}": F.lag(name).over(in_order) for name in RATES}
    same = F.lit(True)
    for name in RATES:
        same = same & F.col(name).eqNullSafe(F.col(f"before_{name}"))
    return (states.withColumns(before).filter(~same)
            .select(*GROUP, "known_from", F.lead("known_from").over(in_order).alias("known_until"), *RATES))


def backlog_ledger(detail: DataFrame) -> DataFrame:
    """Untreated tonnage per country, year by year, and whether it explains years of excess treatment.

    A year adds what was generated but neither disposed of nor recovered; a year
    in which a figure is missing adds nothing.  ``excess_explained`` tells, for
    years that treated more than was generated, whether the backlog up to the
    country's preceding row covers the excess.  The opening stock is unknown, so
    the backlog may be negative.
    """
    tonnes = typed_value("OBS_VALUE")
    years = (detail.filter((F.col("unit") == "T") & (F.col("waste") == "TOTAL"))
             .groupBy(F.col("DATAFLOW").alias("dataflow"), F.col("geo").alias("country_code_eurostat"),
                      strict_year("TIME_PERIOD").alias("year"))
             .agg(*[F.max(F.when(F.col("wst_oper") == operation, tonnes)).alias(operation) for operation in ("GEN", "DSP", "RCV")]))
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    change = F.col("backlog_change")
    return (years.select(*GROUP, F.col("GEN").alias("generated_tonnes"), (F.col("DSP") + F.col("RCV")).alias("treated_tonnes"))
            .withColumn("backlog_change", F.col("generated_tonnes") - F.col("treated_tonnes"))
            .withColumn("backlog", F.sum(change).over(by_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("excess_explained", F.when(change < 0, F.coalesce(F.lag("backlog").over(by_year) >= -change, F.lit(False)))))


def target_outlook(gold: DataFrame, target: float = RECYCLING_TARGET) -> DataFrame:
    """Each country's recycling trend, and the first year from its last one on in which it meets the target.

    The trend is the least-squares line over the reported years without an
    anomaly; years with a note are anomalous, so notes never repeat a year here.
    ``target_year`` is NULL if the line stays below the target for 30 years.
    """
    rate = F.col("reuse_recycling_rate")
    lines = (gold.filter(~F.col("is_aggregate") & rate.isNotNull() & F.col("anomaly_type").isNull() & F.col("year").isNotNull())
             .groupBy(*SERIES)
             .agg(F.count(F.lit(1)).alias("n_years"), F.max("year").alias("last_year"),
                  F.regr_slope(rate, F.col("year").cast("double")).alias("slope"),
                  F.avg(rate).alias("mean_rate"), F.avg("year").alias("mean_year"))
             .filter(F.col("n_years") >= TREND_YEARS)
             .withColumn("trend_rate", F.col("mean_rate") + F.col("slope") * (F.col("last_year") - F.col("mean_year"))))
    ahead = F.filter(F.sequence(F.lit(0), F.lit(HORIZON)), lambda n: F.col("trend_rate") + F.col("slope") * n >= target)
    return lines.select(*SERIES, "n_years", "last_year", "slope", "trend_rate",
                        (F.col("last_year") + F.get(ahead, F.lit(0))).alias("target_year"))
