"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so: at the first line or sentence end
after a minimum length.  Each chunk gets a 64-bit identifier.  Identifiers are
verified over the whole corpus by comparing the chunks' SHA-256 digests; chunks
that share an identifier but differ are told apart by their digest.  A document
is then its recipe, the ordered list of its chunk identifiers, and documents
with equal recipes have equal texts.  Only digests and recipes are shuffled,
never the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstat.llm.common import text_or_empty

# At least 1,000 characters up to the next line or sentence end, 8,000 at most;
# what is left at the end of a text is the last chunk.
CHUNK = r"(?s).{1000,8000}?[\n.]|.{1,8000}"


def exact_duplicates(
    documents: DataFrame,
    identifier: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per row of ``documents``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; the largest doc_id of a group stays.  A
    NULL text counts as empty, so all NULL and empty texts are one group.  Rows
    that repeat a doc_id are counted one by one and share its ``kept``.  A group
    whose ids are all NULL keeps its rows.  Other columns are ignored.

    ``identifier`` maps a chunk to a bigint; a weak one costs time, not results.
    """
    chunks = F.regexp_extract_all(text_or_empty(), F.lit(CHUNK), F.lit(0))
    texts = documents.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"), chunks.alias("chunks"))

    # identifiers that stand for more than one chunk content
    shared = (
        texts.select(F.explode("chunks").alias("chunk"))
        .select(identifier(F.col("chunk")).alias("id"), F.sha2("chunk", 256).alias("digest"))
        .distinct()
        .groupBy("id")
        .agg(F.count("*").alias("contents"))
        .where("contents > 1")
        .agg(F.collect_list("id").alias("ids"))
    )
    recipes = texts.withColumn("ids", shared.scalar()).select(
        "doc_id",
        "text_sha256",
        F.transform(
            "chunks",
            lambda chunk: F.struct(
                identifier(chunk).alias("id"),
                F.when(F.array_contains("ids", identifier(chunk)), F.sha2(chunk, 256)).alias("digest"),
            ),
        ).alias("recipe"),
    )
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
