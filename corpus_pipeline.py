"""From raw documents to packed training sequences.

Each stage applies one corpus operator to what the stage before it kept:
documents without a language go, repeated lines are removed, one document of
each group of near duplicates stays, documents that contain benchmark passages
go, and the rest is packed into sequences.  Every stage is written to the
shared checkpoint folder, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstat.llm.common import stored
from longstat.llm.decontamination import without_benchmark_text
from longstat.llm.language import UNDETERMINED, identify_language, learn_languages
from longstat.llm.line_dedup import without_repeated_lines
from longstat.llm.ngram_join import one_per_group
from longstat.llm.packing import pack_documents
from longstat.llm.queries import END_ID, SEQUENCE_TOKENS, tokenizer_path
from longstat.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that have a language; it fills in where the label is missing.

    If no document is labelled, all that have a letter stay.
    """
    aside = {name: f"given {name}" for name in docs.columns if name.lower() in ("lang_pred", "score")}
    found = identify_language(docs.withColumnsRenamed(aside), learn_languages(docs))
    kept = found.where(~F.col("lang_pred").eqNullSafe(UNDETERMINED)).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return kept.select(*(F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group."""
    return one_per_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain passages of the benchmark."""
    return without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences; one row per piece."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_ID)


STAGES = [
    ("language", with_language),
    ("line_dedup", without_repeats),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
