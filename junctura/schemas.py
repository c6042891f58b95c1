"""Declared schemas of the tables the engine reads and writes.

Coordinates are 1-based and inclusive.  ``seqname`` is always text: names
such as ``1`` or ``X`` must never be read as numbers.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One line of a GFF3 file, split on tabs.
GFF3_COLUMNS = _schema(
    ("seqname", StringType()),
    ("source", StringType()),
    ("type", StringType()),
    ("start", LongType()),
    ("end", LongType()),
    ("score", StringType()),
    ("strand", StringType()),
    ("phase", StringType()),
    ("attributes", StringType()),
)

# The eleven feature columns every later step uses.
FEATURES = _schema(
    ("seqname", StringType()),
    ("type", StringType()),
    ("start", LongType()),
    ("end", LongType()),
    ("strand", StringType()),
    ("gene_id", StringType()),
    ("gene_name", StringType()),
    ("gene_type", StringType()),
    ("transcript_id", StringType()),
    ("exon_id", StringType()),
    ("exon_number", IntegerType()),
)

# An aligner junction file (SJ.out.tab): nine tab-separated fields, no header.
STAR_JUNCTIONS = _schema(
    ("seqname", StringType()),
    ("start", LongType()),
    ("end", LongType()),
    ("nstrand", IntegerType()),
    ("intron_motif", IntegerType()),
    ("annotated", IntegerType()),
    ("unique_reads", LongType()),
    ("multimapping_reads", LongType()),
    ("overhang", IntegerType()),
)

# Junction files already gathered in one table, one row per file line.
SJ_RECORDS = StructType(
    [StructField("sample_dir", StringType(), True)]
    + list(STAR_JUNCTIONS.fields)
    + [StructField("file_modified", TimestampType(), True)]
)

# A hand-labelled junction file: six tab-separated fields, no header.
LABELLED_JUNCTIONS = _schema(
    ("seqname", StringType()),
    ("start", LongType()),
    ("end", LongType()),
    ("nstrand", IntegerType()),
    ("unique_reads", LongType()),
    ("tissue", StringType()),
)

OBSERVATIONS = _schema(
    ("seqname", StringType()),
    ("start", LongType()),
    ("end", LongType()),
    ("unique_reads", LongType()),
    ("tissue", StringType()),
)

# The catalog's intron table as written with a header and read back.
INTRONS = _schema(
    ("seqname", StringType()),
    ("type", StringType()),
    ("start", LongType()),
    ("end", LongType()),
    ("strand", StringType()),
    ("gene_id", StringType()),
    ("gene_name", StringType()),
    ("gene_type", StringType()),
    ("transcript_id", StringType()),
    ("cds_coverage", StringType()),
    ("intron_number", IntegerType()),
    ("nexons", LongType()),
    ("ncds", LongType()),
)

CATALOG_COLUMNS = [
    "seqname", "type", "start", "end", "strand", "gene_id", "gene_name", "gene_type",
    "transcript_id", "exon_id", "exon_number", "start_cds", "end_cds", "cds_coverage",
    "intron_number", "nexons", "ncds",
]

EXON_COLUMNS = [c for c in CATALOG_COLUMNS if c != "intron_number"]

INTRON_COLUMNS = [f.name for f in INTRONS.fields]

SCORE_COLUMNS = ["gene_mean", "gene_mean_cds", "RNA2sj", "RNA2sj_cds", "norm_RNA2sj", "norm_RNA2sj_cds"]

JUNCTION_SCORE_COLUMNS = INTRON_COLUMNS + ["unique_reads", "tissue"] + SCORE_COLUMNS

TRANSCRIPT_SCORE_COLUMNS = [
    "seqname", "gene_id", "gene_name", "gene_type", "transcript_id", "nexons", "ncds",
    "unique_reads", "tissue",
] + SCORE_COLUMNS
