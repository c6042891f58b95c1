"""Training-corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir) and works on everything its
predecessor kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.llm import line_dedup, mixing, near_duplicates, packing, quality
from junctura.llm.queries import tokenizer_file
from junctura.runtime import materialize, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the folder's labels, scores below one half.

    Null and empty texts share one score; each row of a repeated document is judged alike.
    """
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return quality.score_quality(rows, model).filter("quality_score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that occurred before; a document with nothing left goes."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))
    cut = line_dedup.remove_repeated_lines(rows).filter("removed_lines = 0 or trim(text) <> ''")
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[own.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, and one row of those that repeat.

    Rows are told apart by id and text, so a text whose id also stands on a dropped one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    classes = near_duplicates.near_duplicate_classes(docs.select(key.alias("doc_id"), "text"))
    dropped = classes.filter("not kept").select(F.col("doc_id").alias("key")).distinct()
    once = docs.dropDuplicates(["doc_id", "text"]).select(key.alias("key"), F.struct("*").alias("row"))
    return once.join(dropped, "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks; repeats are rows of their own."""
    return mixing.mix_documents(docs, mixing.plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mixed documents and place them into training sequences.

    Each piece comes with its token ids; ``copy_id`` tells apart the copies
    that the mix took of one document.  A null or empty text is one end token.
    """
    copy = F.struct("doc_id", F.monotonically_increasing_id().alias("copy_id")).alias("doc_id")
    pieces = packing.cut_documents(docs.select(copy, "text"), tokenizer_file(), keep_ids=True)
    packed = packing.pack_pieces(pieces)
    return packed.select("doc_id.doc_id", "doc_id.copy_id", *[c for c in packed.columns if c != "doc_id"])


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
