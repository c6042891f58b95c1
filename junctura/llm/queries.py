"""The operations of this package over the tables of a folder: ``documents``, ``labels`` and ``embeddings``.

Each function takes the session and the folder and returns the full result.
Tokenisation reads the vocabulary file in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.llm import (
    collocations,
    hard_negatives,
    language_model,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    prefix_bpe,
    quality,
    vector_search,
)
from junctura.llm.vectors import usable_vectors
from junctura.runtime import read_table


def _remainder(of: int) -> Column:
    """The id's checksum remainder, which decides whether a document is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def tokenizer_file() -> str:
    """Content of the byte-level BPE vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, number of links and kept mark of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    learnt = _remainder(3) != 1
    model = quality.fit_quality(documents.filter(learnt), labels.filter(learnt))
    return quality.score_quality(documents, model).select(
        "doc_id",
        (~learnt).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without runs of lines that occurred before, and how many lines went."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return packing.pack_pieces(pieces)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document by the weighted mix of sources."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids is held out from learning."""
    learnt = _remainder(7) != 2
    scores = language_model.score_texts(read_table(spark, tables_dir, "documents"), learnt)
    return scores.withColumn("held_out", _remainder(7) == 2)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by inner product of whole components."""
    vectors = vector_search.quantised(read_table(spark, tables_dir, "embeddings"))
    return vector_search.top_matches(vectors, F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and kept mark of every vector."""
    return near_vectors.near_vector_classes(read_table(spark, tables_dir, "embeddings"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's token ids, and checksum of the text decoded from them."""
    tokenizer = tokenizer_file()
    encoded = prefix_bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return prefix_bpe.decode_documents(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def hard_negative_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row takes the next of ten labels first."""
    table = read_table(spark, tables_dir, "embeddings").filter("vec_id is not null and label is not null")
    table = table.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    rows = usable_vectors(table.select(F.struct("vec_id", "label").alias("vec_id"), "embedding"))
    rows = rows.select("vec_id.*", vector_search.whole_components("embedding", 256).alias("embedding"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)
