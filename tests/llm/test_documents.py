"""Document operations on small made-up corpora, against brute force, with odd rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from junctura.llm import language_model, licences, line_dedup, mixing, near_duplicates, packing, quality
from junctura.llm.queries import tokenizer_file

_COLUMNS = "doc_id long, text string, source string, doc string, words int, line int, size string, copies int, hash int"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def _prose(rng, n, vocabulary=5000):
    """Made-up words; a line break follows about every twelfth."""
    return "".join(f"w{rng.randrange(vocabulary)}" + ("\n" if rng.random() < 0.08 else " ") for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    texts = [_prose(rng, rng.randrange(1, 150)) for _ in range(60)]
    texts += [texts[3]] * 4 + [texts[5].upper()]
    for k in range(8):  # near copies with one or two words changed
        words = texts[10 + k].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", "  \n\t ", "one", "one", "two words", _prose(rng, 30_000), "é ß　x y  z\n\nñ", "a  <|endoftext|>  b<|endoftext|>"]
    return {i: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def documents(spark, corpus):
    """The corpus with extra columns whose names the operations use themselves."""
    rows = [(i, t, [None, "b", "a", "é"][i % 4], "x", 1, 2, "y", 3, 4) for i, t in corpus.items()]
    return spark.createDataFrame(rows, _COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], _COLUMNS)


def test_near_duplicates_equal_all_pairs(documents, corpus):
    shingles = {}
    for i, text in corpus.items():
        words = _words(text)
        if words:
            shingles[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    links = {i: {j for j in shingles if j != i and i in shingles and len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])} for i in corpus}
    root = {i: i for i in corpus}
    for _ in corpus:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in corpus}
    rows = near_duplicates.near_duplicate_classes(documents).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.kept) for r in rows} == {i: (root[i], len(links[i]), root[i] == i) for i in corpus}
    assert len(rows) == len(corpus) and sum(map(len, links.values())) > 30


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    fewest = near_duplicates.least_matches(0.8, 1e-6, 96)
    assert fewest == sorted(fewest) and fewest[16] < 16 * 0.5 and 96 * 0.5 < fewest[96] < 96 * 0.8


def test_repeated_rows_and_null_ids_do_not_break_classes(spark):
    text = " ".join(f"v{i}" for i in range(30))
    rows = near_duplicates.near_duplicate_classes(
        spark.createDataFrame([(7, text), (7, text), (None, text), (9, None), (None, None)], "doc_id long, text string")
    ).collect()
    assert len(rows) == 5 and [r.n_links for r in rows if r.doc_id == 7] == [2, 2]


def test_removed_lines_are_those_of_runs_seen_before(spark):
    """Made-up short lines: many runs repeat while their single lines first occur elsewhere."""
    rng = random.Random(5)
    texts = ["\n".join(" ".join(rng.choices("ab", k=rng.choice([0, 1, 2, 3, 6]))) for _ in range(40)) for _ in range(6)]
    texts.append("\n".join(["again"] * 300))
    seen, want = set(), set()
    for doc, text in enumerate(texts):
        lines = [(n, line) for n, line in enumerate(text.split("\n")) if line]
        for size in range(1, 6):  # longer runs of five words or more hold one of these
            for part in (lines[i : i + size] for i in range(len(lines) - size + 1)):
                run = tuple(line for _, line in part)
                if len(" ".join(run).split()) >= 5:
                    want |= {(doc, n) for n, _ in part} if run in seen else set()
                    seen.add(run)
    got = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.line) for r in got.select("doc.doc_id", "line").collect()} == want


def test_later_runs_of_lines_go_and_nothing_is_lost(documents, corpus, spark):
    shared = "five words are shared here\nand a second line too"
    rows = [(1, f"{shared}\nmine"), (2, f"yours\n{shared}\nyes"), (3, f"{shared}\n\n{shared}"), (4, "mine\nyes"), (5, None), (6, ""), (6, "")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(got, key=lambda r: r.doc_id) == [
        (1, rows[0][1], 0), (2, "yours\nyes", 2), (3, "", 4), (4, "mine\nyes", 0), (5, None, 0), (6, "", 0), (6, "", 0),
    ]
    cut = line_dedup.remove_repeated_lines(documents)
    assert cut.columns == [*documents.columns, "removed_lines"]
    left = Counter(line.strip() for r in cut.collect() if r.text for line in r.text.split("\n"))
    before = {line.strip() for t in corpus.values() if t for line in t.split("\n") if line.strip()}
    assert before <= set(left)
    assert not [line for line, n in left.items() if n > 1 and len(line.split()) >= 5]


def test_quality_model_ranks_held_out_text(spark):
    rng = random.Random(8)
    # Made-up corpus: every fourth text is symbol noise.
    texts = [" ".join(w + "%$#"[k % 3] * 2 for w in _prose(rng, 60).split()) if k % 4 == 0 else _prose(rng, 60) for k in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(200, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(rows, quality.fit_quality(rows, labels)).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values()) and scores[400] == scores[401]
    assert np.mean([(scores[k] >= 0.5) == (k % 4 > 0) for k in range(200, 400)]) > 0.97
    assert quality.fit_quality(rows, labels.limit(0)) is None


def test_language_model_base_scores_and_gain(documents, corpus):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in corpus}
    tokens = {i: [*_words(t), None] for i, t in corpus.items()}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    learnt = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    rows = {r.doc_id: r for r in language_model.score_texts(documents, learnt).collect()}
    assert rows.keys() == corpus.keys()
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t)
        assert rows[i].base_score == pytest.approx(base, rel=1e-9)
        assert rows[i][1:4] == (len(t), sum(w in counts for w in t), total)
    seen = [i for i in corpus if not held[i]]
    assert sum(rows[i].score for i in seen) > sum(rows[i].base_score for i in seen)


def test_mixture_weights_follow_the_held_out_counts():
    # Bucket 3 is explained by pairs, bucket 1 by single words.
    cells = np.array([[3, -1, -40, 1000], [1, 1, -8, 1000]])
    weights = language_model.mixture_weights(cells, 10**6)
    assert weights[3].argmax() == 0 and weights[1].argmax() == 1 and np.allclose(weights.sum(1), 1) and (weights > 0).all()


def test_packing_round_trip(documents, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file())
    pieces = packing.pack_pieces(packing.cut_documents(documents, tokenizer_file(), keep_ids=True)).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, [])) and p.length == len(p.ids)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        found[p.doc_id] += p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in corpus.items():
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts)[:-1])]).tolist()
        assert sum(n for _, n in parts) <= 1024
    assert len(sequences) <= 1 + math.ceil(sum(map(len, found.values())) / 1024 * 1.02)


def test_patterns_place_every_length():
    counts = {1024: 5, 700: 3, 324: 2, 10: 900, 1: 7}
    placed = Counter()
    for pattern, packs in packing.pack_lengths(counts):
        assert sum(pattern) <= 1024
        placed.update({length: packs * n for length, n in Counter(pattern).items()})
    assert placed == counts


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 60), ["a", "b", None, "é"][min(3, i % 9)]) for i in range(3000)] + [(3000, None, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(table).collect()
    assert sorted(plan, key=lambda r: r.doc_id) == sorted(mixing.plan_mix(table.repartition(7)).collect(), key=lambda r: r.doc_id)
    assert len(plan) == 3001 and max(r.copies for r in plan) <= 3
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    total = sum(sizes.values())
    assert sum(targets.values()) == pytest.approx(total)
    # a, b, é and null weigh 5, 2, 1 and 5; a and null stop at three times their size.
    assert targets["a"] == 3 * sizes["a"] and targets[None] == 3 * sizes[None]
    rest = total - 3 * sizes["a"] - 3 * sizes[None]
    assert targets["b"] == pytest.approx(min(3 * sizes["b"], rest * 2 / 3))
    assert all(abs(taken[s] - targets[s]) <= 120 for s in sizes)
    assert mixing.mix_documents(table, mixing.plan_mix(table)).count() == sum(r.copies for r in plan)


@pytest.mark.parametrize("share", [0.3, 0.5, 0.85])
def test_class_prior_comes_from_positives_and_unlabelled_text(share):
    rng = np.random.default_rng(3)
    draw = lambda good: rng.normal(np.where(good, 1.5, -1.5)[:, None], 1.0, (len(good), 6))
    truth = rng.random(4000) < share
    positive, web = draw(np.ones(1500, bool)), draw(truth)
    prior = quality.class_prior(positive, web)
    assert abs(prior - share) < 0.1
    model = quality.place_threshold(quality.minimise_risk(positive, web, prior), positive, web, prior)
    fresh = rng.random(2000) < share
    called = model.score(draw(fresh)) >= 0.5
    assert called[fresh].mean() > 0.95 and called[~fresh].mean() < 0.25


def test_licence_notices_are_found_and_mentions_are_not(spark):
    rows = [
        (1, "some text here\nReleased under the MIT License.\nmore text"), (2, "Licensed under CC BY-NC 4.0."),
        (3, "the license of the driver was old and all rights of way were clear"), (4, None), (5, ""), (6, "\n\n"),
        (7, "This work is licensed under the GNU General Public License, version 3."),
    ] + [(10 + k, _prose(random.Random(k), 40)) for k in range(50)]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in got) == [(1, 1, "mit"), (2, 0, "cc-by-nc"), (7, 0, "gpl")]


def test_wrapped_licence_headers_are_found(spark):
    gpl = """# Copyright the authors
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 */"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish,"""
    short = "w1 w2 w3 w4 w5 w6\nw7 w8 Released under the\nMIT License. w9 w10"
    rows = [(1, gpl), (2, bsd), (3, mit), (4, short), (5, "This program is free software: you can\n\nuse it")]
    rows += [(10 + k, _prose(random.Random(k), 40)) for k in range(50)]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in got) == [(1, 2, "gpl"), (2, 1, "bsd"), (3, 0, "mit"), (4, 1, "mit")]


def test_near_duplicate_stage_keeps_one_row_and_other_texts_of_an_id(spark):
    import corpus_pipeline

    rng = random.Random(8)
    one, other = _prose(rng, 60), _prose(rng, 60)
    rows = [(1, one), (1, one), (2, one + " end"), (2, other), (3, None), (3, None), (None, other), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_doc", F.lit("x"))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    got = Counter((r.doc_id, r.text) for r in left.collect())
    assert set(got.values()) == {1} and {(1, one), (3, None), (4, "")} <= got.keys()
    assert sum(text == other for _, text in got) == 1 and len(got) == 4


def test_pipeline_keeps_columns_and_its_pieces_rebuild_the_texts(spark, scratch_dir):
    """Made-up corpus whose extra columns carry names that the stages might use themselves."""
    from tokenizers import Tokenizer

    import corpus_pipeline

    rng = random.Random(11)
    extra = ["_doc", "_gone", "_key", "_id", "row", "doc", "gone", "key", "copies", "quality_score", "removed_lines", "copy_id"]
    texts = [_prose(rng, 80) if k % 4 else " ".join("%$#" * 2 for _ in range(80)) for k in range(120)] + [None, "", _prose(rng, 3000)]
    texts += texts[1:4]
    rows = [(k, t, "en", "ab"[k % 2], len(t or ""), *[f"{c} {k}" for c in extra]) for k, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, names + "".join(f", {c} string" for c in extra))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch_dir).cache()
        assert left.columns == docs.columns
    left = left.collect()
    assert len(left) > 60 and all(r[c] == f"{c} {r.doc_id}" for r in left for c in extra)
    assert not {r.doc_id for r in left} & set(range(0, 120, 4))
    tokenizer, copies = Tokenizer.from_str(tokenizer_file()), {}
    for p in sorted(corpus_pipeline.run(spark, scratch_dir).collect(), key=lambda p: p.start):
        ids = copies.setdefault((p.doc_id, p.copy_id), [])
        assert len(ids) == p.start
        ids += p.ids
    rebuilt = Counter((doc, tokenizer.decode(ids[:-1], skip_special_tokens=False)) for (doc, _), ids in copies.items())
    assert rebuilt == Counter((r.doc_id, r.text or "") for r in left)


def test_encoder_agrees_on_odd_white_space():
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_str(tokenizer_file()), packing.Encoder(tokenizer_file())
    texts = ["", "a", "  a  b\n\n c \xa0x 　 y\t\tz \n", " lead", "x\n", "don't we'll  'tis  ", "\x1cq", "\n \n", "word" * 300]
    ids, first = encoder.encode_texts(*packing.text_bytes(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
