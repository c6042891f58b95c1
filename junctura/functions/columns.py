"""Scalar column expressions.

All are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run directories are named after the run id with this suffix.
RUN_DIR_SUFFIX = ".1"


def percent_decode(value: Column) -> Column:
    """Decode ``%XX`` escapes of a GFF3 attribute value, keeping ``+`` as ``+``.

    ``try_url_decode`` would turn ``+`` into a space, so ``+`` is protected as
    ``%2B`` first.  A value with a malformed escape is kept as written.
    """
    protected = F.regexp_replace(value, r"\+", "%2B")
    return F.coalesce(F.try_url_decode(protected), value)


def attribute_map(attributes: Column) -> Column:
    """Parse GFF3 column 9 into ``map<string,string>``.

    Pairs are separated by ``;`` and split at the first ``=``; empty pairs are
    skipped; values are percent-decoded; keys are case-sensitive and the first
    value of a repeated key wins.
    """
    pairs = F.filter(F.split(attributes, ";"), lambda p: p != F.lit(""))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            F.when(F.instr(p, "=") > 0, F.substring_index(p, "=", 1)).otherwise(p).alias("key"),
            F.when(F.instr(p, "=") > 0, percent_decode(_after_first_eq(p))).alias("value"),
        ),
    )
    keys = F.transform(entries, lambda e: e["key"])
    first_only = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    # Repeated keys are rare: only lines that have them pay for the
    # first-occurrence filter.
    distinct_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return (
        F.when(attributes.isNull(), F.lit(None))
        .when(distinct_keys, F.map_from_entries(entries))
        .otherwise(F.map_from_entries(first_only))
    )


def _after_first_eq(pair: Column) -> Column:
    return F.substring(pair, F.instr(pair, "=") + 1, F.length(pair))


def refseq_exon_id(feature_id: Column) -> Column:
    """Text after a leading ``exon-`` or ``CDS-`` (case-sensitive), else null."""
    return F.when(
        feature_id.rlike(r"^(exon|CDS)-"), F.regexp_extract(feature_id, r"^(?:exon|CDS)-(.*)$", 1)
    )


def second_token_number(exon_id: Column) -> Column:
    """The second ``-``-separated token of an exon id as an integer, else null."""
    return F.get(F.split(exon_id, "-"), 1).try_cast("int")


def tissue_label(source_name: Column) -> Column:
    """The text of a sample name before its first ``_`` (all of it without one)."""
    return F.substring_index(source_name, "_", 1)


def sample_key(run_id: Column, suffix: str = RUN_DIR_SUFFIX) -> Column:
    """The run directory name of a sequencing run id."""
    return F.concat(run_id, F.lit(suffix))


def exon_coverage(start: Column, end: Column, start_cds: Column, end_cds: Column) -> Column:
    """``none`` without a CDS, ``full`` when the CDS spans the exon, else ``partial``."""
    return (
        F.when(start_cds.isNull() | end_cds.isNull(), F.lit("none"))
        .when((start_cds == start) & (end_cds == end), F.lit("full"))
        .otherwise(F.lit("partial"))
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(value: Column, digits: int = 4) -> Column:
    """Round to ``digits`` decimals, half to even, after scaling: ``rint(x*10^d)/10^d``."""
    scale = float(10**digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)
