"""What changed in a dataflow's codelists from one fetch of its structure to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked
from longstat.functions.values import flow_id
from longstat.operators.codelists import CODE_ROLES
from longstat.sources.structure import dsd_codes

CODE = ["flow_id", "codelist_id", "code"]


def code_changes(parsed: DataFrame) -> DataFrame:
    """Codes added, removed or relabelled between a flow's successive documents (by fetch time, then id).

    Of a code repeated within a document, the first label in byte order counts.
    Case and white space of labels count.  A list that is empty or absent on one
    side has all its codes added or removed.
    """
    in_order = Window.partitionBy("flow_id").orderBy("fetched_at", "doc_id")
    documents = (parsed.select("doc_id", "fetched_at", flow_id("dataflow").alias("flow_id")).filter(F.col("flow_id").isNotNull())
                 .withColumns({"previous": F.lag("doc_id").over(in_order), "next": F.lead("doc_id").over(in_order)}))
    # a document's codes stand on the new side of one comparison and on the old side of the following one
    sides = F.array(F.struct(F.col("previous").alias("old_doc_id"), F.col("doc_id").alias("new_doc_id"), F.lit(True).alias("newer")),
                    F.struct(F.col("doc_id").alias("old_doc_id"), F.col("next").alias("new_doc_id"), F.lit(False).alias("newer")))
    compared = (documents.select("doc_id", "flow_id", F.explode(sides).alias("side")).select("doc_id", "flow_id", "side.*")
                .filter(F.col("old_doc_id").isNotNull() & F.col("new_doc_id").isNotNull()))
    label_of = lambda newer: F.min(F.when(F.col("newer") == newer, F.col("label")))
    old, new = F.col("old_label"), F.col("new_label")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(old != new, "relabelled")
    return (dsd_codes(parsed).select("doc_id", "codelist_id", "code", "label").join(broadcast_checked(compared), "doc_id")
            .groupBy("flow_id", "old_doc_id", "new_doc_id", "codelist_id", "code")
            .agg(label_of(False).alias("old_label"), label_of(True).alias("new_label"))
            .withColumn("change", change).filter(F.col("change").isNotNull()))


def structure_changes(changes: DataFrame, observations: list[DataFrame]) -> DataFrame:
    """The ``code_changes`` with the number of observations, of any version of the flow, that use the code.

    Only observations of flows with a change are read; they are counted by their
    codes together in one partial aggregate before these are told apart.
    """
    flows = broadcast_checked(changes.select(F.col("flow_id").alias("changed_flow")).distinct())
    used = None
    for table in observations:
        roles = {role: column for role, column in CODE_ROLES.items() if column in table.columns}
        codes = F.array(*[F.struct(F.lit(role).alias("codelist_id"), F.col(column).alias("code")) for role, column in roles.items()])
        part = (table.join(flows, flow_id("DATAFLOW") == F.col("changed_flow"), "left_semi")
                .groupBy(flow_id("DATAFLOW").alias("flow_id"), *roles.values()).agg(F.count(F.lit(1)).alias("n"))
                .select("flow_id", "n", F.explode(codes).alias("used")).select("flow_id", "used.*", "n"))
        used = part if used is None else used.unionByName(part)
    counts = used.groupBy(*CODE).agg(F.sum("n").alias("n_observations"))
    return changes.join(counts, CODE, "left").select(
        "flow_id", "old_doc_id", "new_doc_id", "codelist_id", "code", "change", "old_label", "new_label",
        F.coalesce("n_observations", F.lit(0)).cast("bigint").alias("n_observations"))
