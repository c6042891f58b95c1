"""Column functions on small, made-up values."""

from __future__ import annotations

from pyspark.sql import functions as F

from junctura.functions import (
    attribute_map,
    exon_coverage,
    percent_decode,
    refseq_exon_id,
    round_half_even,
    safe_ratio,
    second_token_number,
    tissue_label,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_percent_decode_keeps_plus(spark):
    assert _one(spark, percent_decode(F.col("v")), "A%3BB+C%2C") == "A;B+C,"
    assert _one(spark, percent_decode(F.col("v")), "100%") == "100%"


def test_attribute_map_first_value_wins_and_skips_empty_pairs(spark):
    got = _one(spark, attribute_map(F.col("v")), "ID=x;;Name=a%3Db;ID=y;flag;note=a=b")
    assert got == {"ID": "x", "Name": "a=b", "flag": None, "note": "a=b"}


def test_refseq_ids(spark):
    assert _one(spark, refseq_exon_id(F.col("v")), "exon-NM_900020.1-3") == "NM_900020.1-3"
    assert _one(spark, refseq_exon_id(F.col("v")), "cds-NP_1.1") is None
    assert _one(spark, second_token_number(F.col("v")), "NM_900020.1-3") == 3
    assert _one(spark, second_token_number(F.col("v")), "NM_900020.1") is None


def test_tissue_label(spark):
    assert _one(spark, tissue_label(F.col("v")), "bone marrow_12") == "bone marrow"
    assert _one(spark, tissue_label(F.col("v")), "Liver") == "Liver"


def test_rounding_is_half_even_and_ratio_null_on_zero(spark):
    assert _one(spark, round_half_even(F.col("v"), 4), 0.03125, "v double") == 0.0312
    assert _one(spark, round_half_even(F.col("v"), 4), 0.03135, "v double") == 0.0314
    row = spark.createDataFrame([(5, 0)], "a long, b long").select(safe_ratio(F.col("a"), F.col("b")).alias("r")).first()
    assert row["r"] is None


def test_exon_coverage_classes(spark):
    df = spark.createDataFrame(
        [(100, 200, None, None), (100, 200, 100, 200), (100, 200, 150, 200)], "s long, e long, cs long, ce long"
    )
    got = [r["c"] for r in df.select(exon_coverage(F.col("s"), F.col("e"), F.col("cs"), F.col("ce")).alias("c")).collect()]
    assert got == ["none", "full", "partial"]
