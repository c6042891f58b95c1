"""Readers of the input tables of a folder, with only the columns jobs need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.runtime import read_table

GFF_LINES = "gff_lines"
GFF_NEXT_LINES = "gff_next_lines"
SJ_RECORDS = "sj_records"
SAMPLE_SHEET = "sdrf_rows"
LABELLED = "custom_junctions"


def gff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation lines of every release (``release`` plus the nine GFF3 columns)."""
    return read_table(spark, tables_dir, GFF_LINES)


def all_gff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation lines of every release, those delivered after the main table included."""
    lines = gff_lines(spark, tables_dir)
    return lines.unionByName(read_table(spark, tables_dir, GFF_NEXT_LINES).select(lines.columns))


def sj_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every run's junction files, with ``sample_dir`` and ``file_modified``."""
    return read_table(spark, tables_dir, SJ_RECORDS)


def sample_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample sheet rows (one per FASTQ file of a run)."""
    return read_table(spark, tables_dir, SAMPLE_SHEET)


def labelled_junctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-labelled junction file."""
    return read_table(spark, tables_dir, LABELLED)
