"""GFF3 annotation scans.

An annotation arrives either as raw GFF3 text files or as a table of lines
already split on tabs (columns of ``schemas.GFF3_COLUMNS`` plus ``release``).
``read_gff3_text`` turns the first form into the second; everything else
works on the line table.

Two attribute dialects are understood, chosen by the first letter of the
release name: ``g`` (GENCODE-style: every exon and CDS line carries its own
gene and transcript ids) and ``r`` (RefSeq-style: ids are resolved through
``Parent`` links and exon ids are encoded in the feature ``ID``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.functions import attribute_map, percent_decode, refseq_exon_id, second_token_number
from junctura.schemas import GFF3_COLUMNS

LINE_COLUMNS = [f.name for f in GFF3_COLUMNS.fields]
FEATURE_TYPES = ("exon", "CDS")


def dialect(release: str) -> str:
    """``g`` for GENCODE-style releases, ``r`` for RefSeq-style ones."""
    head = release[:1].lower()
    if head not in ("g", "r"):
        raise ValueError(f"release {release!r} must start with g (GENCODE) or r (RefSeq)")
    return head


def read_gff3_text(spark: SparkSession, path: str, release: str) -> DataFrame:
    """Read GFF3 text files (plain or gzip) into the line table of one release.

    Comment lines keep the whole line in ``seqname`` with the other columns
    null.  Feature lines must have nine tab-separated fields; shorter lines,
    such as a trailing FASTA section, are dropped.
    """
    raw = spark.read.text(path)
    fields = F.split(F.col("value"), "\t")
    is_comment = F.col("value").startswith("#")
    cols = [F.lit(release).alias("release")]
    for i, field in enumerate(GFF3_COLUMNS.fields):
        if field.name == "seqname":
            cols.append(F.when(is_comment, F.col("value")).otherwise(F.get(fields, 0)).alias("seqname"))
        elif field.dataType.typeName() == "long":
            cols.append(F.when(~is_comment, F.get(fields, i).try_cast("bigint")).alias(field.name))
        else:
            cols.append(F.when(~is_comment, F.get(fields, i)).alias(field.name))
    return raw.filter(is_comment | (F.size(fields) == 9)).select(*cols)


def release_lines(lines: DataFrame, release: str) -> DataFrame:
    return lines.filter(F.col("release") == F.lit(release))


def feature_lines(lines: DataFrame, release: str) -> DataFrame:
    """Feature lines of one release: comments and type-less lines removed."""
    return release_lines(lines, release).filter(
        ~F.col("seqname").startswith("#") & F.col("type").isNotNull()
    )


def scan_gff3(lines: DataFrame, release: str = "g90") -> DataFrame:
    """Typed feature rows with the decoded attribute map ``attrs``.

    One row per feature line (repeated lines repeat); column 9 becomes a
    ``map<string,string>`` (see ``functions.attribute_map``).
    """
    feats = _spread(feature_lines(lines, release))
    return feats.select(
        "seqname", "source", "type", "start", "end", "score", "strand", "phase",
        attribute_map(F.col("attributes")).alias("attrs"),
    )


def _raw_attribute(attributes_col: str, key: str) -> F.Column:
    """The undecoded value of the first ``key=`` pair of a line's attributes."""
    return F.nullif(F.regexp_extract(F.col(attributes_col), rf"(?:^|;){key}=([^;]*)", 1), F.lit(""))


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` over the cluster's cores before per-line parsing.

    An annotation is often one unsplittable file, read by a single task.
    An explicit partition count keeps adaptive execution from coalescing the
    small but CPU-heavy table back into one task; hashing on ``keys`` also
    satisfies a following de-duplication on them, so no second exchange
    is planned.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartition(n, *keys)


def _distinct_feature_lines(lines: DataFrame, release: str) -> DataFrame:
    """Exon and CDS lines of a release, exact repeats once."""
    feats = feature_lines(lines, release).filter(F.col("type").isin(*FEATURE_TYPES)).select(*LINE_COLUMNS)
    return _spread(feats, *LINE_COLUMNS).dropDuplicates()


def select_features(lines: DataFrame, release: str = "g90") -> DataFrame:
    """Exon and CDS rows projected onto the eleven feature columns.

    One row per distinct exon or CDS line and transcript it belongs to.  All
    gene types are kept.
    """
    if dialect(release) == "g":
        return _gencode_features(lines, release)
    return _refseq_features(lines, release)


def with_attributes(df: DataFrame, keys: list[str], attributes_col: str = "attributes") -> DataFrame:
    """Add one decoded column per attribute key (first value of the key, else null).

    Column 9 is split into its ``key=value`` pairs once per line; each key is
    then looked up in that short array, and only the found values are
    percent-decoded.  The three steps are separate projections so the split
    is computed once, not once per key.
    """
    pairs = F.filter(F.split(F.col(attributes_col), ";"), lambda p: p != F.lit(""))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("v"),
        ),
    )
    base = [c for c in df.columns]
    split = df.select(*base, entries.alias("_pairs"))
    raw = split.select(
        *base,
        *[_lookup(F.col("_pairs"), k).alias(f"_raw_{k}") for k in keys],
    )
    return raw.select(*base, *[percent_decode(F.col(f"_raw_{k}")).alias(k) for k in keys])


def _lookup(pairs: F.Column, key: str) -> F.Column:
    """Value of the first entry of ``pairs`` whose key is ``key``, else null."""
    return F.get(F.filter(pairs, lambda e: e["k"] == F.lit(key)), 0)["v"]


GENCODE_KEYS = ["gene_id", "gene_name", "gene_type", "transcript_id", "exon_id", "exon_number"]


def _gencode_features(lines: DataFrame, release: str) -> DataFrame:
    feats = with_attributes(_distinct_feature_lines(lines, release), GENCODE_KEYS)
    return feats.select(
        "seqname", "type", "start", "end", "strand",
        "gene_id", "gene_name", "gene_type", "transcript_id", "exon_id",
        F.col("exon_number").try_cast("int").alias("exon_number"),
    )


def _refseq_features(lines: DataFrame, release: str) -> DataFrame:
    """Resolve RefSeq-style ids through ``Parent`` links.

    An exon or CDS line belongs to every transcript line named in its
    ``Parent``.  ``transcript_id`` is that line's ``transcript_id``
    attribute; ``gene_id`` is the ``ID`` of the transcript's parent gene
    line, ``gene_name`` its ``gene`` attribute and ``gene_type`` its
    ``gene_biotype``.  Lines whose transcript or gene cannot be resolved are
    dropped.  Exon ids come from the feature ``ID`` (``exon-<id>``).
    """
    parents = parent_links(lines, release)
    nodes = id_lookup(lines, release)
    transcripts = nodes.select(
        F.col("node_id").alias("parent_id"),
        F.col("transcript_id"),
        F.col("first_parent").alias("gene_node"),
    )
    genes = nodes.select(
        F.col("node_id").alias("gene_node"),
        F.col("gene").alias("gene_name"),
        F.col("gene_biotype").alias("gene_type"),
    )
    resolved = parents.join(transcripts, "parent_id").join(genes, "gene_node")
    exon_id = refseq_exon_id(F.col("feature_id"))
    return resolved.select(
        "seqname", "type", "start", "end", "strand",
        F.col("gene_node").alias("gene_id"),
        "gene_name",
        "gene_type",
        "transcript_id",
        exon_id.alias("exon_id"),
        second_token_number(exon_id).alias("exon_number"),
    )


def parent_links(lines: DataFrame, release: str) -> DataFrame:
    """Distinct exon and CDS lines, one row per ``Parent`` id they name.

    ``Parent`` is split on literal commas before decoding, as GFF3 escapes
    commas inside ids.  Lines without ``Parent`` keep a null ``parent_id``.
    """
    feats = _distinct_feature_lines(lines, release)
    raw_parents = F.split(_raw_attribute("attributes", "Parent"), ",")
    return feats.select(
        *LINE_COLUMNS,
        percent_decode(_raw_attribute("attributes", "ID")).alias("feature_id"),
        F.explode_outer(F.transform(raw_parents, lambda p: percent_decode(p))).alias("parent_id"),
    )


def id_lookup(lines: DataFrame, release: str) -> DataFrame:
    """One row per ``ID`` of the non-exon, non-CDS lines of a release.

    Carries the attributes needed to resolve transcripts and genes.  Repeated
    lines with one ID collapse; differing values resolve to the smallest.
    """
    nodes = _spread(feature_lines(lines, release).filter(~F.col("type").isin(*FEATURE_TYPES)))
    raw_parents = F.split(_raw_attribute("attributes", "Parent"), ",")
    keyed = nodes.select(
        percent_decode(_raw_attribute("attributes", "ID")).alias("node_id"),
        percent_decode(F.get(raw_parents, 0)).alias("first_parent"),
        percent_decode(_raw_attribute("attributes", "transcript_id")).alias("transcript_id"),
        percent_decode(_raw_attribute("attributes", "gene")).alias("gene"),
        percent_decode(_raw_attribute("attributes", "gene_biotype")).alias("gene_biotype"),
    ).filter(F.col("node_id").isNotNull())
    return keyed.groupBy("node_id").agg(
        F.min("first_parent").alias("first_parent"),
        F.min("transcript_id").alias("transcript_id"),
        F.min("gene").alias("gene"),
        F.min("gene_biotype").alias("gene_biotype"),
    )


def refseq_exon_ids(lines: DataFrame, release: str = "r240") -> DataFrame:
    """Exon ids and numbers encoded in RefSeq feature IDs, one row per exon/CDS line."""
    feats = _spread(feature_lines(lines, release).filter(F.col("type").isin(*FEATURE_TYPES)))
    feature_id = percent_decode(_raw_attribute("attributes", "ID"))
    exon_id = refseq_exon_id(F.col("feature_id"))
    return feats.select(feature_id.alias("feature_id"), "type", "start", "end").select(
        "feature_id", "type", "start", "end",
        exon_id.alias("exon_id"),
        second_token_number(exon_id).alias("exon_number"),
    )
