"""Silver: typed, decoded and labelled observations.

One Silver row per Bronze row.  Codes are kept, values are typed under the
number rule, flags are decoded by exact match, country attributes come from
the country reference and labels from the codelist lookup.  A code carrying
two labels repeats its row, as an SQL left join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked, is_small
from longstat.functions.values import (
    FLAG_ESTIMATED,
    FLAG_IMPUTED,
    FLAG_LOW_RELIABILITY,
    FLAG_PROVISIONAL,
    flag_is,
    strict_year,
    typed_value,
)

COUNTRY_COLUMNS = [
    "country_code_eurostat", "country_code_iso", "country_name", "is_eu_member", "is_aggregate",
]


def attach_countries(df: DataFrame, countries: DataFrame, geo_col: str = "country_code_eurostat") -> DataFrame:
    """Left-join country attributes on the exact geo code; unknown geos keep NULLs.

    The country reference is a small curated table, so it is broadcast after a
    size check and the facts never shuffle for this join.
    """
    dim = countries.select(
        F.col("geo_code").alias("__geo"),
        F.col("iso_alpha2").alias("country_code_iso"),
        "country_name", "is_eu_member", "is_aggregate",
    )
    return (df.join(broadcast_checked(dim), F.col(geo_col) == F.col("__geo"), "left")
              .drop("__geo"))


def resolve_label(df: DataFrame, code_reference: DataFrame, codelist_id: str,
                  code_col: str, label_col: str, lookup_is_small: bool | None = None) -> DataFrame:
    """Left-join the label of ``code_col`` from one codelist of the lookup.

    The lookup is filtered to its codelist before the join (a filter after a
    left join would drop unmatched facts).  Its size is bounded by the
    structure definitions and checked before it is broadcast, so the facts
    never shuffle for a label.  ``lookup_is_small`` passes on a check already
    made on the whole lookup, which bounds every codelist of it.
    """
    lookup = (code_reference
              .filter(F.col("codelist_id") == F.lit(codelist_id))
              .select(F.col("code").alias("__code"), F.col("label").alias(label_col)))
    if lookup_is_small is None:
        lookup = broadcast_checked(lookup)
    elif lookup_is_small:
        lookup = F.broadcast(lookup)
    return df.join(lookup, F.col(code_col) == F.col("__code"), "left").drop("__code")


def _typed(bronze: DataFrame, detail: bool) -> DataFrame:
    cols = [
        F.col("DATAFLOW").alias("dataflow"),
        F.col("geo").alias("country_code_eurostat"),
        strict_year("TIME_PERIOD").alias("year"),
        F.col("wst_oper").alias("operation_code"),
    ]
    if detail:
        cols += [F.col("waste").alias("waste_category_code"),
                 (F.col("waste") == F.lit("EXP")).alias("is_export_lens")]
    cols += [
        F.col("unit").alias("unit_code"),
        typed_value("OBS_VALUE").alias("obs_value_tonnes" if detail else "obs_value"),
        flag_is("OBS_FLAG", FLAG_ESTIMATED).alias("is_estimated"),
        flag_is("OBS_FLAG", FLAG_IMPUTED).alias("is_imputed"),
        flag_is("OBS_FLAG", FLAG_LOW_RELIABILITY).alias("is_low_reliability"),
    ]
    if detail:
        cols.append(flag_is("OBS_FLAG", FLAG_PROVISIONAL).alias("is_provisional"))
    cols.append(F.col("OBS_FLAG").alias("obs_flag_raw"))
    return bronze.select(*cols)


TOTALS_COLUMNS = [
    "dataflow", *COUNTRY_COLUMNS, "year", "operation_code", "operation_label", "unit_code",
    "unit_label", "obs_value", "is_estimated", "is_imputed", "is_low_reliability",
    "obs_flag_raw", "obs_flag_label",
]

DETAIL_COLUMNS = [
    "dataflow", *COUNTRY_COLUMNS, "year", "operation_code", "operation_label",
    "waste_category_code", "waste_category_label", "is_export_lens", "unit_code", "unit_label",
    "obs_value_tonnes", "is_estimated", "is_imputed", "is_low_reliability", "is_provisional",
    "obs_flag_raw", "obs_flag_label",
]


def silver_totals(bronze_totals: DataFrame, countries: DataFrame, code_reference: DataFrame) -> DataFrame:
    """Typed and labelled totals: one row per Bronze row (more if a code has two labels)."""
    df = attach_countries(_typed(bronze_totals, detail=False), countries)
    small = is_small(code_reference)
    df = resolve_label(df, code_reference, "WST_OPER", "operation_code", "operation_label", small)
    df = resolve_label(df, code_reference, "UNIT", "unit_code", "unit_label", small)
    df = resolve_label(df, code_reference, "OBS_FLAG", "obs_flag_raw", "obs_flag_label", small)
    return df.select(*TOTALS_COLUMNS)


def silver_detail(bronze_detail: DataFrame, countries: DataFrame, code_reference: DataFrame) -> DataFrame:
    """Typed and labelled detail with the exported-vehicle lens (``waste = 'EXP'``)."""
    df = attach_countries(_typed(bronze_detail, detail=True), countries)
    small = is_small(code_reference)
    df = resolve_label(df, code_reference, "WST_OPER", "operation_code", "operation_label", small)
    df = resolve_label(df, code_reference, "WASTE", "waste_category_code", "waste_category_label", small)
    df = resolve_label(df, code_reference, "UNIT", "unit_code", "unit_label", small)
    df = resolve_label(df, code_reference, "OBS_FLAG", "obs_flag_raw", "obs_flag_label", small)
    return df.select(*DETAIL_COLUMNS)
