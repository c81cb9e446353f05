"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked
from longstat.llm.common import stored
from longstat.llm.conversations import format_conversations
from longstat.llm.decontamination import benchmark_overlaps
from longstat.llm.exact_dedup import exact_duplicates
from longstat.llm.language import held_out, identify_language, learn_languages
from longstat.llm.line_dedup import removal_report, without_repeated_lines
from longstat.llm.ngram_join import near_duplicates
from longstat.llm.packing import pack_documents
from longstat.llm.secret_scan import secret_spans
from longstat.llm.sharding import kd_tree_shards
from longstat.llm.simhash import similar_fingerprints
from longstat.llm.token_counts import token_counts
from longstat.llm.vector_codes import encode_vectors, learn_codebooks
from longstat.llm.whitening import whitened_embeddings
from longstat.sources.tables import read_table

SHARDS = 8
CONTEXT_TOKENS = 2048  # above it a document exceeds the model's context
SEQUENCE_TOKENS, END_ID = 1024, 2


def tokenizer_path(name: str) -> str:
    """A file of the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes."""
    return kd_tree_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those over the context length."""
    counts = token_counts(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the labels is held out from learning."""
    documents = read_table(spark, folder, "documents")
    parser = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return identify_language(documents.select("doc_id", "text"), parser).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render the conversations that no longer logged one contains."""
    return format_conversations(read_table(spark, folder, "conversations"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group equal texts and mark the document that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat earlier ones."""
    return without_repeated_lines(read_table(spark, folder, "documents"))


def repeated_lines_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines and bytes of each source repeat earlier lines, to judge the removal before running it."""
    return removal_report(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Locate secrets in every document, with counts and digests of the known formats."""
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return secret_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    documents = read_table(spark, folder, "documents")
    return pack_documents(documents, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_ID)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and group those whose fingerprints are close."""
    found = similar_fingerprints(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings to their eight leading components."""
    return whitened_embeddings(read_table(spark, folder, "embeddings"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to eight bytes each, with the errors of every vector and label."""
    embeddings = read_table(spark, folder, "embeddings")
    codebooks = learn_codebooks(embeddings)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = stored(encode_vectors(embeddings.select("vec_id", "embedding", "label"), codebooks), "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(broadcast_checked(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
