"""Codelists: which structure document owns each list, the Bronze codelist
table and the code-to-label lookup used by Silver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.session import staged
from longstat.sources.structure import dsd_codes, dsd_components, parse_structures

log = logging.getLogger(__name__)

CODELIST_COLUMNS = ["codelist_id", "component_id", "code", "label", "dataflow", "_loaded_at"]


class EmptyCodelistsError(RuntimeError):
    """The codelist build produced no row; nothing is written."""


def _owners(parsed: DataFrame) -> DataFrame:
    uses = dsd_components(parsed).join(parsed.select("doc_id", "fetched_at"), "doc_id")
    first = uses.groupBy("codelist_id").agg(
        F.min(F.struct("fetched_at", "doc_id", "component_id", "dataflow")).alias("__first"))
    return first.select("codelist_id", F.col("__first.doc_id").alias("doc_id"),
                        F.col("__first.dataflow").alias("dataflow"),
                        F.col("__first.component_id").alias("component_id"),
                        F.col("__first.fetched_at").alias("fetched_at"))


def codelist_owner(parsed: DataFrame) -> DataFrame:
    """First use of each referenced codelist: ``codelist_id, doc_id, dataflow, component_id``.

    Uses are ordered by the document's ``fetched_at``, then ``doc_id``, then
    ``component_id`` (binary order).  A ``min`` over a struct is an ordinary
    aggregate, so partial aggregation keeps a much-used list (FREQ in every
    document) from landing in one task.
    """
    return _owners(parsed).drop("fetched_at")


def build_codelists_frame(parsed: DataFrame) -> DataFrame:
    """Referenced codelists, each taken from its owner document only.

    First use wins even when the owner's list is empty: that codelist then has
    no rows.  Documents without components contribute nothing.
    """
    owners = _owners(parsed)
    codes = dsd_codes(parsed).select("doc_id", "codelist_id", "code", "label")
    return (owners.join(codes, ["doc_id", "codelist_id"], "inner")
            .select("codelist_id", "component_id", "code", "label", "dataflow",
                    F.col("fetched_at").alias("_loaded_at")))


def documents_without_components(parsed: DataFrame) -> DataFrame:
    """Documents set aside by the build because they define no coded component."""
    return (parsed.filter(F.size("components") == 0)
            .select("doc_id", "dataflow"))


def empty_owned_codelists(parsed: DataFrame) -> DataFrame:
    """Owned codelists whose owner document lists no labelled code for them."""
    owners = _owners(parsed).drop("fetched_at")
    codes = dsd_codes(parsed).select("doc_id", "codelist_id").distinct()
    return owners.join(codes, ["doc_id", "codelist_id"], "left_anti")


def build_codelists(docs: DataFrame, target: str | None = None) -> DataFrame:
    """The Bronze codelist table from all structure documents, with guards before the write.

    Raises ``EmptyCodelistsError`` before writing if no row results.  With a
    ``target`` the table replaces the previous contents there and is read
    back; the documents set aside (no components) and the empty owned lists are
    written beside it as ``<target>_set_aside`` and ``<target>_empty_lists``,
    and their counts are logged as warnings.
    """
    parsed = staged(parse_structures(docs), "structures")
    frame = build_codelists_frame(parsed)
    if frame.isEmpty():
        raise EmptyCodelistsError("the codelist build produced no rows; nothing written")
    if target is None:
        return frame
    spark = docs.sparkSession
    frame.write.mode("overwrite").parquet(target)
    documents_without_components(parsed).write.mode("overwrite").parquet(target + "_set_aside")
    empty_owned_codelists(parsed).write.mode("overwrite").parquet(target + "_empty_lists")
    n_aside = spark.read.parquet(target + "_set_aside").count()
    n_empty = spark.read.parquet(target + "_empty_lists").count()
    if n_aside:
        log.warning("%d structure documents have no components and were set aside", n_aside)
    if n_empty:
        log.warning("%d owned codelists are empty; see %s_empty_lists", n_empty, target)
    return spark.read.parquet(target)


def code_reference(codelists: DataFrame) -> DataFrame:
    """Distinct ``(codelist_id, code, label)``; the key (codelist_id, code) is not promised unique."""
    return codelists.select("codelist_id", "code", "label").distinct()


def code_lookup_uniqueness(parsed: DataFrame) -> DataFrame:
    """Codes with two or more distinct labels across all documents."""
    return (dsd_codes(parsed).groupBy("codelist_id", "code")
            .agg(F.count_distinct("label").cast("bigint").alias("n_labels"),
                 F.array_sort(F.collect_set("label")).alias("labels"),
                 F.count_distinct("doc_id").cast("bigint").alias("n_docs"))
            .filter(F.col("n_labels") >= 2))


# Observation column read for each codelist role.
CODE_ROLES = {
    "FREQ": "freq",
    "WST_OPER": "wst_oper",
    "WASTE": "waste",
    "UNIT": "unit",
    "GEO": "geo",
    "OBS_FLAG": "OBS_FLAG",
    "CONF_STATUS": "CONF_STATUS",
}


def role_codes(obs: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Distinct non-NULL ``(codelist_id, code)`` used by the observations, one row per role value.

    Distinct combinations of the role columns come first (a partial aggregate
    in every task, a few thousand combinations at most), then the roles are
    unpivoted with one ``explode`` over those and reduced again.
    """
    present = [r for r, c in roles.items() if c in obs.columns]
    combos = obs.select(*sorted({roles[r] for r in present})).distinct()
    pairs = F.explode(F.array(*[
        F.struct(F.lit(r).alias("codelist_id"), F.col(roles[r]).alias("code")) for r in present]))
    return (combos.select(pairs.alias("__p")).select("__p.*")
            .filter(F.col("code").isNotNull()).distinct())


def codes_in_use(codelists: DataFrame, observations: list[DataFrame],
                 roles: dict[str, str] = CODE_ROLES) -> DataFrame:
    """Per role: entries in the codelist table, codes the observations use, and those labelled."""
    spark = codelists.sparkSession
    used = None
    for obs in observations:
        part = role_codes(obs, roles)
        used = part if used is None else used.unionByName(part)
    used = used.distinct()
    known = code_reference(codelists).select("codelist_id", "code").distinct() \
        .withColumn("__known", F.lit(True))
    used_counts = (used.join(known, ["codelist_id", "code"], "left")
                   .groupBy("codelist_id")
                   .agg(F.count(F.lit(1)).alias("n_used"), F.count("__known").alias("n_used_labelled")))
    entries = codelists.groupBy("codelist_id").agg(F.count(F.lit(1)).alias("n_entries"))
    role_df = spark.createDataFrame([(r,) for r in roles], "codelist_id string")
    return (role_df.join(entries, "codelist_id", "left").join(used_counts, "codelist_id", "left")
            .select("codelist_id",
                    F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
                    F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"),
                    F.coalesce("n_used_labelled", F.lit(0)).cast("bigint").alias("n_used_labelled")))
