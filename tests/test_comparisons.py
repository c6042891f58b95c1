"""Comparisons of runs, transcripts and splice sites against plain loops over small, made-up rows."""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from junctura.operators import isoforms, nearest, run_components, run_influence, run_profiles, scoring, statistics, usage
from junctura.operators.peaks import peak_per_junction
from junctura.operators.scoring import INTRON_COLUMNS
from junctura.schemas import SJ_RECORDS
from junctura.streaming import deliveries

_SEEN = "sample_dir string, seqname string, start long, end long, unique_reads long, tissue string"
_EXONS = "gene_id string, seqname string, transcript_id string, start long, end long"


def _close(a, b):
    if a is None or b is None or isinstance(a, (str, bool)):
        return a == b
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def seen():
    """Fourteen runs of five labels; some runs repeat a junction, one has no reads, two are alike."""
    rng = random.Random(1)
    junctions = [("1", 10, 20), ("1", 10, 30), ("1", 25, 30), ("1", 40, 50), ("2", 10, 20), ("2", 15, 20), ("2", 15, 25), ("3", 5, 9)]
    labels = ["liver"] * 4 + [" Liver"] + ["heart"] * 4 + ["skin"] * 3 + ["eye"]
    rows = []
    for i, label in enumerate(labels):
        for j in junctions:
            if rng.random() < 0.75:
                rows.append((f"r{i:02}", *j, rng.choice([0, 1, 2, 2, 5, 9]), label))
    rows += [("r00", "1", 10, 20, 7, "liver"), ("r13", "1", 10, 20, 0, "skin")]
    rows += [("r14", *r[1:]) for r in rows if r[0] == "r01"]
    return rows


def _reads(seen):
    best = defaultdict(dict)
    for run, *junction, reads, _ in seen:
        best[run][tuple(junction)] = max(reads, best[run].get(tuple(junction), 0))
    return best, {r[0]: r[-1] for r in seen}


def test_median_and_false_discovery_rate(spark):
    for values in ([3.0, 1.0, None, 10.0], [5.0, 1.0, 2.0], [4.0, 4.0, 4.0, 1.0], [None]):
        found = statistics.exact_median(spark.createDataFrame([(v,) for v in values], "v double"), F.col("v"))
        kept = sorted(v for v in values if v is not None)
        assert found == ((kept[(len(kept) - 1) // 2] + kept[len(kept) // 2]) / 2 if kept else None)
    rng = random.Random(2)
    p = [rng.choice([1.0, 0.5, rng.random() ** 3]) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(p)), "i int, p double").repartition(5)
    got = {r.i: r.q_value for r in statistics.benjamini_hochberg(rows, "p", ["i"]).collect()}
    for i, mine in enumerate(p):
        want = min(1.0, min(x * len(p) / sum(y <= x for y in p) for x in p if x >= mine))
        assert got[i] == pytest.approx(want) and got[i] >= mine


def test_bands_pass_their_minimum_on(spark, monkeypatch):
    monkeypatch.setattr(statistics, "_BAND", 3)
    p = [0.01, 0.02, 0.03, 0.5, 0.04, 0.05, 0.9, 0.06]
    rows = spark.createDataFrame(list(enumerate(p)), "i int, p double")
    got = {r.i: r.q_value for r in statistics.benjamini_hochberg(rows, "p", ["i"]).collect()}
    assert got == {i: pytest.approx(min(1.0, min(x * 8 / sum(y <= x for y in p) for x in p if x >= mine))) for i, mine in enumerate(p)}


def test_differential_usage_equals_loops(spark, seen):
    best, labels = _reads(seen)
    used = {j for reads in best.values() for j, n in reads.items() if n}
    clusters = [{j} for j in used]
    for a, b in itertools.combinations(used, 2):
        if a[0] == b[0] and (a[1] == b[1] or a[2] == b[2]):
            one, two = (next(c for c in clusters if j in c) for j in (a, b))
            if one is not two:
                clusters.remove(two)
                one |= two
    want = {}
    for cluster in (c for c in clusters if len(c) > 1):
        totals = {run: sum(reads.get(j, 0) for j in cluster) for run, reads in best.items()}
        for j, tissue in itertools.product(cluster, set(labels.values())):
            share = {run: best[run].get(j, 0) / n for run, n in totals.items() if n}
            own, others = ([v for run, v in share.items() if (labels[run] == tissue) is mine] for mine in (True, False))
            if min(len(own), len(others)) < 3:
                continue
            both = own + others
            wins = sum((a > b) + (a == b) / 2 for a in own for b in others)
            ties = sum(both.count(v) ** 3 - both.count(v) for v in set(both))
            spread = len(own) * len(others) / 12 * (len(both) + 1 - ties / (len(both) * (len(both) - 1)))
            p = 1.0 if len(set(both)) == 1 else math.erfc(abs(wins - len(own) * len(others) / 2) / math.sqrt(2 * spread))
            want[(*j, tissue)] = (len(own), len(others), sum(own) / len(own), sum(others) / len(others), p)
    got = {tuple(r)[:4]: tuple(r)[4:9] for r in usage.differential_usage(spark.createDataFrame(seen, _SEEN)).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    assert all(_close(a, b) for key in want for a, b in zip(got[key], want[key]))


def test_run_distances_equal_loops(spark, seen):
    best, labels = _reads(seen)
    totals = {run: sum(reads.values()) for run, reads in best.items()}
    profile = {run: {j: math.log(1 + 1e6 * n / totals[run]) for j, n in reads.items() if n} for run, reads in best.items() if totals[run]}
    label = {run: tissue.strip().lower() for run, tissue in labels.items()}

    def distance(run, tissue):
        others = [profile[r] for r in profile if label[r] == tissue and r != run]
        if run not in profile or not others:
            return None
        centre = {j: sum(o.get(j, 0) for o in others) / len(others) for o in others for j in o}
        dot = sum(v * centre.get(j, 0) for j, v in profile[run].items())
        return 1 - dot / math.sqrt(sum(v * v for v in centre.values()) * sum(v * v for v in profile[run].values()))

    found = {}
    for run in best:
        near = min(((round(d, 12), t) for t in set(label.values()) if (d := distance(run, t)) is not None), default=(None, None))
        found[run] = (label[run], near[1], near[0], distance(run, label[run]))
    known = sorted(f[2] for f in found.values() if f[2] is not None)
    median = lambda v: (v[(len(v) - 1) // 2] + v[len(v) // 2]) / 2
    middle = median(known)
    limit = middle + 1.5 * median(sorted(abs(d - middle) for d in known))
    got = {r.sample_dir: tuple(r)[1:] for r in run_profiles.profile_outliers(spark.createDataFrame(seen, _SEEN), 1.5).collect()}
    assert got.keys() == found.keys() and got["r13"][1:] == (None, None, None, False)
    for run, want in found.items():
        assert all(_close(a, b) for a, b in zip(got[run], (*want, want[2] is not None and want[2] > limit))), run


def test_run_that_shares_no_junction(spark):
    rows = [("a", "1", 1, 2, 5, "skin"), ("b", "1", 3, 4, 5, "eye"), ("c", "1", 5, 6, 5, "eye")]
    got = {r.sample_dir: tuple(r)[2:] for r in run_profiles.profile_outliers(spark.createDataFrame(rows, _SEEN)).collect()}
    assert got == {"a": ("eye", 1.0, None, False), "b": ("eye", 1.0, 1.0, False), "c": ("eye", 1.0, 1.0, False)}


def test_read_shares_equal_loops(spark):
    holds = {"a": [1, 2], "b": [2, 3], "c": [2], "d": [2], "e": [9], "x": [1]}
    introns = [("g" if t != "x" else "h", t, "1", 10 * j, 10 * j + 5) for t, js in holds.items() for j in js]
    reads = {"liver": {1: 10, 2: 30}, "heart": {3: 4, 2: 1, 5: 7}}
    seen = [("r", "1", 10 * j, 10 * j + 5, n - n // 2 * k, t) for t, own in reads.items() for j, n in own.items() for k in (0, 1)]
    total = defaultdict(dict)
    for _, _, start, _, n, t in seen:
        total[t][start // 10] = total[t].get(start // 10, 0) + n
    want = {}
    for gene, names in (("g", "abcde"), ("h", "x")):
        for tissue, own in total.items():
            own = {j: n for j, n in own.items() if any(j in holds[t] for t in names)}
            if not own:
                continue
            share = dict.fromkeys(names, 1 / len(names))
            while True:
                got = dict.fromkeys(names, 0.0)
                for j, n in own.items():
                    weights = {t: share[t] / len(holds[t]) for t in names if j in holds[t]}
                    for t, w in weights.items():
                        got[t] += n * w / sum(weights.values())
                new = {t: got[t] / sum(own.values()) for t in names}
                done = max(abs(new[t] - share[t]) for t in names) <= 1e-4
                share = new
                if done:
                    break
            want |= {(tissue, gene, t): (share[t], got[t]) for t in names}
    rows = isoforms.read_shares(
        spark.createDataFrame(introns, "gene_id string, transcript_id string, seqname string, start long, end long"),
        spark.createDataFrame(seen, _SEEN),
    ).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert got.keys() == want.keys() and ("heart", "h", "x") not in got
    assert all(_close(a, b) for key in want for a, b in zip(got[key], want[key]))


@pytest.fixture(scope="module")
def exons():
    """Overlapping, abutting and repeated exons of three genes."""
    rng = random.Random(5)
    pool = [(a, a + rng.choice([3, 5, 9])) for a in range(1, 90, 7)] + [(8, 14), (15, 21)]
    rows = []
    for gene in ("g", "h", "k"):
        for t in range(3 if gene == "g" else 9):
            rows += [(gene, "1", f"{gene}{t}", *e) for e in rng.sample(pool, rng.randrange(2, 9))]
    return rows + rows[:4] + [("g", "2", "g0", 1, 5), (None, "1", "g0", 1, 99), ("g", "1", None, 1, 99)]


def test_exon_segments_cover_each_position_once(spark, exons):
    here, members = defaultdict(set), defaultdict(set)
    for gene, seqname, transcript, start, end in exons:
        if gene and transcript:
            members[gene].add(transcript)
            for x in range(start, end + 1):
                here[gene, seqname, x].add(transcript)
    want = []
    for (gene, seqname, x), names in sorted(here.items()):
        if want and want[-1][:2] == [gene, seqname] and want[-1][3] == x - 1 and want[-1][4] == sorted(names):
            want[-1][3] = x
        else:
            want.append([gene, seqname, x, x, sorted(names), names == members[gene]])
    got = isoforms.exon_segments(spark.createDataFrame(exons, _EXONS)).collect()
    assert sorted(map(list, got)) == want


def test_alternative_paths_equal_all_pairs(spark, exons):
    chains = defaultdict(set)
    for gene, seqname, transcript, start, end in exons:
        if gene and transcript:
            chains[gene, seqname, transcript].add((start, end))
    rng, peaks, ways = random.Random(6), {}, defaultdict(lambda: defaultdict(set))
    for (gene, seqname, transcript), chain in chains.items():
        chain = sorted(chain)
        for a, b in zip(chain, chain[1:]):
            if b[0] > a[1] + 1 and rng.random() < 0.7:
                peaks[seqname, a[1] + 1, b[0] - 1] = rng.randrange(50)
        for i, j in itertools.combinations(range(len(chain)), 2):
            ways[gene, seqname, *chain[i], *chain[j]][tuple(chain[i + 1 : j])].add(transcript)
    want = set()
    for between, paths in ways.items():
        for path, names in paths.items():
            if any(other != path and not set(other) & set(path) for other in paths):
                steps = [between[2:4], *path, between[4:6]]
                reads = [peaks.get((between[1], a[1] + 1, b[0] - 1), 0) for a, b in zip(steps, steps[1:]) if b[0] > a[1] + 1]
                want.add((*between, ",".join(f"{a}-{b}" for a, b in path), len(names), min(reads, default=None)))
    junctions = spark.createDataFrame([(*j, n) for j, n in peaks.items()], "seqname string, start long, end long, unique_reads long")
    got = isoforms.alternative_paths(spark.createDataFrame(exons, _EXONS), junctions).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == want and len(want) > 10


def test_nearest_sites_equal_bisection(spark):
    rng = random.Random(7)
    spot = lambda: rng.choice([rng.randrange(1, 400), rng.randrange(1, 10_000_000)])
    introns = [(s, spot(), spot()) for s in "12" for _ in range(60)]
    junctions = {(s, spot(), spot()) for s in "123" for _ in range(80)} | {introns[0], ("1", introns[1][1], 5)}
    schema = "seqname string, start long, end long"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in nearest.nearest_sites(spark.createDataFrame(list(junctions), schema), spark.createDataFrame(introns, schema)).collect()}
    assert got.keys() == junctions
    for junction, found in got.items():
        want = []
        for k in (1, 2):
            known, x = sorted({i[k] for i in introns if i[0] == junction[0]}), junction[k]
            before = known[at - 1] if (at := bisect.bisect_right(known, x)) else None
            after = known[at] if (at := bisect.bisect_left(known, x)) < len(known) else None
            near = min((abs(x - y), y) for y in (before, after) if y is not None)[1] if known else None
            want += [before, after, None if near is None else x - near]
        assert found == tuple(want)


def test_bursts_join_late_deliveries(spark, scratch_dir):
    start = dt.datetime(2026, 3, 1, 22, 0)
    hours = [("a", 0), ("b", 5), ("c", 11), ("a", 17.5), ("d", 17.5), ("b", 60), ("c", 66), ("e", 200)]
    rows = [(run, "1", 1, 2, 1, 1, 1, 3, 0, 9, start + dt.timedelta(hours=h)) for run, h in hours]
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"

    def bursts(new):
        spark.createDataFrame(new, SJ_RECORDS).coalesce(1).write.mode("append").parquet(landing)
        totals = deliveries.stream_delivery_totals(spark, landing, state)
        return sorted(((r.first_landed - start).total_seconds() / 3600, (r.last_landed - start).total_seconds() / 3600, *tuple(r)[2:]) for r in deliveries.delivery_bursts(totals).collect())

    assert bursts([rows[0], rows[2], *rows[2:]]) == [
        (0, 0, 1, 1, 0, 1), (11, 11, 1, 1, 0, 2), (17.5, 17.5, 2, 2, 1, 2), (60, 66, 2, 2, 1, 2), (200, 200, 1, 1, 0, 1)
    ]
    assert bursts([rows[1]]) == [(0, 11, 3, 3, 0, 4), (17.5, 17.5, 2, 2, 1, 2), (60, 66, 2, 2, 2, 2), (200, 200, 1, 1, 0, 1)]


@pytest.mark.parametrize("n", [2, 20])
def test_run_components_equal_a_whole_decomposition(spark, seen, n):
    best, labels = _reads(seen)
    junctions = sorted({j for reads in best.values() for j in reads})
    runs = sorted(run for run, reads in best.items() if sum(reads.values()))
    table = np.array([[math.log(1 + 1e6 * best[r].get(j, 0) / sum(best[r].values())) for j in junctions] for r in runs])
    left, sizes, _ = np.linalg.svd(table - table.mean(0), full_matrices=False)
    got = run_components.run_components(spark.createDataFrame(seen, _SEEN), n).toPandas()
    k = min(n, int((sizes > 1e-6).sum()))
    assert len(got) == k * len(runs) and set(got.component) == set(range(1, k + 1))
    assert dict(zip(got.sample_dir, got.tissue)) == {r: labels[r] for r in runs}
    scores = got.pivot(index="sample_dir", columns="component", values="score").loc[runs].to_numpy()
    want = (left * sizes)[:, :k]
    want = want * np.sign([next(v for v in column if abs(v) > 1e-6) for column in want.T])
    assert np.allclose(scores, want, atol=1e-6) and np.allclose(scores.sum(0), 0, atol=1e-6)
    shares = got.groupby("component").variance_share.first().to_numpy()
    assert np.allclose(shares, (sizes**2 / (sizes**2).sum())[:k])
    assert np.allclose(scores[runs.index("r01")], scores[runs.index("r14")], atol=1e-9)  # these two have the same reads


def test_run_components_need_variance(spark, seen):
    alone = [r for r in seen if r[0] == "r01"]
    for rows in ([], alone, alone + [("r99", *r[1:]) for r in alone], alone + [(run, *r[1:]) for run in ("r98", "r99") for r in alone]):
        assert run_components.run_components(spark.createDataFrame(rows, _SEEN)).count() == 0


def test_run_components_group_rows_by_junction_once(spark, seen, monkeypatch):
    plans, materialize = [], run_components.materialize

    def recorded(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(run_components, "materialize", recorded)
    assert run_components.run_components(spark.createDataFrame(seen, _SEEN), 2).count()
    assert sum("Aggregate [seqname" in plan for plan in plans) == 1


def test_tiles_hold_whole_junctions(monkeypatch):
    monkeypatch.setattr(run_components, "_CELLS_PER_TILE", 6)  # two junctions of three runs
    reads = np.random.default_rng(3).integers(0, 9, (7, 3))
    rows = []
    for junction, row in enumerate(reads):
        cells = np.array([(run, n) for run, n in enumerate(row)], run_components._CELL)
        rows += [(junction, cells[:2].tobytes()), (junction, cells[2:].tobytes())]
    for size in (1, 3, 5, 14):
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + size])], ["junction", "cells"]) for i in range(0, 14, size)]
        tiles = [tile.copy() for tile in run_components._tiles(iter(batches), np.array([1.0, 2.0, 0.5]))]
        assert [len(tile) for tile in tiles] == [2, 2, 2, 1]
        assert np.allclose(np.vstack(tiles), np.log1p(reads * [1.0, 2.0, 0.5]))


def test_discovery_curves_average_every_choice_of_runs(spark, seen):
    seen = [*seen, ("q0", "1", 10, 20, 4, None), ("q1", "1", 10, 20, 0, None)]
    best, labels = _reads(seen)
    want = {}
    for tissue in set(labels.values()):
        found = [{j for j, n in best[run].items() if n} for run in best if labels[run] == tissue]
        for k in range(1, len(found) + 1):
            sizes = [len(set().union(*chosen)) for chosen in itertools.combinations(found, k)]
            want[tissue, k] = pytest.approx(sum(sizes) / len(sizes))
    got = run_influence.junction_discovery(spark.createDataFrame(seen, _SEEN)).collect()
    assert {(r.tissue, r.runs): r.junctions for r in got} == want and len(got) == len(want)


def test_single_run_dependence_equals_scoring_without_each_run(spark, seen):
    rng = random.Random(5)
    junctions = sorted({tuple(r[1:4]) for r in seen})
    introns = []
    for t in range(9):
        gene, coverage = f"g{t % 3}", rng.choice(["full", "none", "partial", "full"])
        for i, j in enumerate(rng.sample(junctions, 3)):
            introns.append({"gene_id": gene, "transcript_id": f"t{t}", "seqname": j[0], "start": j[1], "end": j[2], "cds_coverage": coverage, "intron_number": i})
    columns = ", ".join(f"{c} {'long' if c in ('start', 'end') or c.endswith(('number', 'exons')) else 'string'}" for c in INTRON_COLUMNS)
    table = spark.createDataFrame([tuple(r.get(c) for c in INTRON_COLUMNS) for r in introns], columns)

    def scored(rows):
        peaks = peak_per_junction(spark.createDataFrame(rows, _SEEN))
        found = scoring.weakest_junction(scoring.score_junctions(scoring.map_junctions(table, peaks))).collect()
        return {(r.gene_id, r.transcript_id): (r.unique_reads, r.RNA2sj, r.RNA2sj_cds) for r in found}

    few = [r for r in seen if r[0] in ("r00", "r02", "r05", "r06", "r09")]
    whole, want = scored(few), {}
    for run in {r[0] for r in few}:
        for key, value in scored([r for r in few if r[0] != run]).items():
            if value != whole[key]:
                want[run, *key] = whole[key] + value
    got = {tuple(r)[:3]: tuple(r)[3:] for r in run_influence.single_run_dependence(table, spark.createDataFrame(few, _SEEN)).collect()}
    assert got == want and got
    doubled = few + [("copy" + r[0], *r[1:]) for r in few]
    assert run_influence.single_run_dependence(table, spark.createDataFrame(doubled, _SEEN)).count() == 0


def test_matching_transcripts_equal_loops(spark):
    rng = random.Random(6)
    kind = "gene_id string, transcript_id string, seqname string, start long, end long"

    def release(name):
        return {(f"{name}g{i % 4}", f"{name}t{i}"): {("1", s, s + 5) for s in rng.sample(range(9), rng.randint(1, 4))} for i in range(25)}

    left, right = release("a"), release("b")
    left["ag9", "at99"] = {("2", 1, 6)}
    tables = [spark.createDataFrame([(*k, *j) for k, js in side.items() for j in js], kind) for side in (left, right)]
    want = {}
    for key, mine in left.items():
        likeness = {other[1]: len(mine & theirs) / len(mine | theirs) for other, theirs in right.items()}
        top = max(likeness.values())
        want[key] = (len(mine), top, sorted(name for name, v in likeness.items() if v == top) if top else [])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in isoforms.matching_transcripts(*tables).collect()} == want
    assert all(r.similarity == 1 for r in isoforms.matching_transcripts(tables[0], tables[0]).collect())
