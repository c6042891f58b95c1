"""The sketch-based queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import duckdb

from junctura.plans import reports
from junctura.plans import reference_sql as R


def _duck(dir_):
    con = duckdb.connect()
    for t in ("gff_lines", "sj_records", "sdrf_rows", "custom_junctions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(dir_, t + '.parquet')}')")
    return con


def test_approx_distinct_junctions_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in _duck(tables).execute(R.DISTINCT_JUNCTIONS_PER_TISSUE_SQL).fetchall()}
    got = {r["tissue"]: (r["runs"], r["distinct_junctions"]) for r in reports.approx_distinct_junctions_per_tissue(spark, tables).collect()}
    assert set(got) == set(exact)
    for tissue, (runs, estimate) in got.items():
        assert runs == exact[tissue][0]
        assert abs(estimate - exact[tissue][1]) <= 0.05 * exact[tissue][1]


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    mapped = _duck(small_dir).execute(R.MAP_JUNCTIONS_SQL).df()
    values = {g: sorted(v) for g, v in mapped.groupby("gene_id")["unique_reads"]}
    got = reports.approx_gene_read_quantiles(spark, small_dir).collect()
    assert {r["gene_id"] for r in got} == set(values)
    for r in got:
        ranked = values[r["gene_id"]]
        n = len(ranked)
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(ranked) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= slack
