"""Repair of observations whose intended country, value or flags are clear despite odd spelling.

All rules are expressions over one row, except for the country: the small
country reference is folded once and broadcast.  Bronze is only read.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked
from longstat.functions.values import FLAG_ESTIMATED, FLAG_IMPUTED, FLAG_LOW_RELIABILITY, flag_is, typed_value
from longstat.operators.audits import with_waste

WHITE_SPACE = " \t\r\n"
DECIMAL_COMMA = r"^([^,]*),([0-9]{1,2})\z"  # one comma, before one or two final digits
FLAG_LETTERS = r"^[bdeipu]+\z"
FLAGS = {"is_estimated": FLAG_ESTIMATED, "is_imputed": FLAG_IMPUTED, "is_low_reliability": FLAG_LOW_RELIABILITY}
KEPT = ["freq", "wst_oper", "waste", "unit"]


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _folded(code: Column) -> Column:
    """The code without surrounding white space and ASCII case."""
    return F.translate(_trimmed(code), ascii_uppercase, ascii_lowercase)


def _repaired(tables: dict[str, DataFrame], countries: DataFrame) -> DataFrame:
    """All rows with old texts (``OBS_VALUE``, ``OBS_FLAG``, ``old_geo``), repaired columns and ``repairs``."""
    known = broadcast_checked(countries.filter(F.col("geo_code").isNotNull()).groupBy(_folded(F.col("geo_code")).alias("folded"))
                              .agg(F.collect_set("geo_code").alias("codes")))
    rows = None
    for name, table in tables.items():
        part = with_waste(table).select(
            F.lit(name).alias("table_name"), F.col("DATAFLOW").alias("dataflow"), *KEPT, F.col("geo").alias("old_geo"),
            F.col("TIME_PERIOD").alias("time_period"), "OBS_VALUE", "OBS_FLAG")
        rows = part if rows is None else rows.unionByName(part)

    old_geo, letters = F.col("old_geo"), F.lower("OBS_FLAG")
    only_match = F.when((F.size("codes") == 1) & ~F.array_contains("codes", old_geo), F.get("codes", F.lit(0)))
    value_text = F.regexp_replace(_trimmed(F.col("OBS_VALUE")), DECIMAL_COMMA, "$1.$2")
    flags = {name: F.coalesce(F.col("OBS_FLAG").rlike("(?i)" + FLAG_LETTERS) & letters.contains(letter), F.lit(False))
             for name, letter in FLAGS.items()}
    flags_differ = F.lit(False)
    for name, letter in FLAGS.items():
        flags_differ = flags_differ | (F.col(name) != flag_is("OBS_FLAG", letter))
    repairs = F.array_compact(F.array(
        F.when(~F.col("geo").eqNullSafe(old_geo), "geo"),
        F.when(typed_value("OBS_VALUE").isNull() & F.col("obs_number").isNotNull(), "value"),
        F.when(flags_differ, "flag")))
    return (rows.join(known, _folded(old_geo) == F.col("folded"), "left")
            .withColumns({"geo": F.coalesce(only_match, old_geo), "value_text": value_text,
                          "obs_number": typed_value(value_text), **flags})
            .withColumn("repairs", repairs))


def repair_observations(tables: dict[str, DataFrame], countries: DataFrame) -> DataFrame:
    """One row per observation, repaired where its meaning is clear; ``repairs`` names what changed.

    * geo: a code that only one country has, but for ASCII case and surrounding white space;
    * value: surrounding white space, and a comma before one or two final digits, read as a point;
    * flag: any mixture of the flag letters b, d, e, i, p and u, in either case.

    A number that could mean two things ('1,234') stays NULL.
    """
    return _repaired(tables, countries).select(
        "table_name", "dataflow", *KEPT, "geo", "time_period", F.col("obs_number").alias("obs_value"), *FLAGS, "repairs")


def repair_log(tables: dict[str, DataFrame], countries: DataFrame) -> DataFrame:
    """Each distinct repair: ``table_name, repair, old_text, new_text, n_rows``; flags are written as a list of names."""
    flag_names = F.concat_ws(", ", *[F.when(F.col(name), name.removeprefix("is_")) for name in FLAGS])
    texts = {"geo": ("old_geo", F.col("geo")), "value": ("OBS_VALUE", F.col("value_text")), "flag": ("OBS_FLAG", flag_names)}
    made = F.array(*[F.struct(F.lit(repair).alias("repair"), F.col(old).alias("old_text"), new.alias("new_text"))
                     for repair, (old, new) in texts.items()])
    return (_repaired(tables, countries).filter(F.size("repairs") > 0)
            .select("table_name", F.explode(F.filter(made, lambda m: F.array_contains("repairs", m["repair"]))).alias("made"))
            .groupBy("table_name", "made.repair", "made.old_text", "made.new_text").agg(F.count(F.lit(1)).alias("n_rows")))
