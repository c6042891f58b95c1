"""Column functions: scalar expressions built from Spark's built-in functions."""

from junctura.functions.columns import (
    attribute_map,
    exon_coverage,
    percent_decode,
    refseq_exon_id,
    round_half_even,
    safe_ratio,
    sample_key,
    second_token_number,
    tissue_label,
)

__all__ = [
    "attribute_map",
    "exon_coverage",
    "percent_decode",
    "refseq_exon_id",
    "round_half_even",
    "safe_ratio",
    "sample_key",
    "second_token_number",
    "tissue_label",
]
