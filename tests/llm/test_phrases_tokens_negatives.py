"""Collocations, prefix encoding and hard negatives against plain loops, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from junctura.llm import collocations, hard_negatives, prefix_bpe, queries

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Extra columns carry names that the operations use themselves.
_DOCUMENTS = "doc_id long, text string, lang string, item int, words int, block int, n int, ids int, left int"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: fixed phrases among random words, copies, long and empty texts, repeated words."""
    rng = random.Random(8)
    phrases = ["New York City", "on the other hand", "ab ab ab", "x y", "long tail of rare words here"]
    texts = []
    for i in range(80):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else f"w{rng.randrange(40)}" for _ in range(rng.randrange(0, 60))]
        texts.append((i, "".join(p + rng.choice([" "] * 8 + [", ", ".\n", "\t", ";", "\x0b", "  "]) for p in parts), ["en", "de", None, ""][i % 4]))
    texts += [(80 + k, texts[1][1], "en") for k in range(5)] + [(80, texts[1][1], "en")]
    odd = [None, "", " \t\n", "one", "é ß Ä\xa0b　c 日本語 日本語", "<|endoftext|>a <|endoftext|>", "ab " * 20_000, "a" * 3000, "\x1c 'S 's don't  \n\n x\r\n"]
    return texts + [(100 + k, t, "en") for k, t in enumerate(odd)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(*t, 1, 2, 3, 4, 5, 6) for t in texts], _DOCUMENTS).repartition(4).cache()


def _best_phrases(texts, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        held = defaultdict(int)  # the most frequent longer candidate around each phrase
        for phrase, a in f.items():
            if a >= least:
                for size in range(2, len(phrase)):
                    for i in range(len(phrase) - size + 1):
                        held[phrase[i : i + size]] = max(a, held[phrase[i : i + size]])
        scored = []
        for phrase, a in f.items():
            if a >= least and len(phrase) > 1 and held[phrase] < a:
                cuts = [(1000 * a * total[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return rows


def test_collocations_equal_counting_everything(documents, texts):
    for least, top in ((3, 2000), (12, 7)):
        want = _best_phrases(texts, least, top)
        assert sorted(map(tuple, collocations.collocations(documents, least, 5, top).collect())) == sorted(want)
    assert len(want) > 10


def test_pairs_counted_in_parts(documents, texts, monkeypatch):
    monkeypatch.setattr(collocations, "_COUNTED_AT_ONCE", 50)
    blocks = collocations._occurrences(documents).select("block", "steps", "items", "codes").toArrow()
    parts = list(collocations._count_pairs(iter(blocks.to_batches())))
    counted = Counter()
    for part in parts:
        for left, right, n in zip(*(c.to_pylist() for c in part.columns)):
            counted[left, right] += n
    assert len(parts) > 1 and sum(counted.values()) == sum(
        max(0, len(re.findall(r"[^\x20\x09]+", piece)) - 1) for _, t, _ in texts for piece in re.split(r"[.,;:!?\x0A-\x0D]", t or "")
    )


def test_collocations_without_rows(documents):
    assert collocations.collocations(documents.limit(0)).count() == 0
    assert collocations.collocations(documents.filter("text is null")).count() == 0


def test_ids_and_texts_equal_the_library(documents, texts):
    library = Tokenizer.from_str(queries.tokenizer_file())
    encoded = prefix_bpe.encode_documents(documents, queries.tokenizer_file())
    got = sorted((r.doc_id, r.ids, r.text) for r in prefix_bpe.decode_documents(encoded, queries.tokenizer_file()).collect())
    want = []
    for i, text, _ in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)
    assert prefix_bpe.encode_documents(documents.limit(0), queries.tokenizer_file()).count() == 0


def test_encoder_on_random_strings():
    library, mine = Tokenizer.from_str(queries.tokenizer_file()), prefix_bpe.encoder(queries.tokenizer_file())
    known = prefix_bpe.token_bytes(queries.tokenizer_file())
    rng = random.Random(9)
    pieces = ["a", "aa", "aaa", "e", "r", "in", "the", " ", "  ", "\n", "--", "=", "'", "'s", "1", "²", "é", "日", "́", " ", "<|endoftext|>"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(20)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert mine.encode(text) == ids and prefix_bpe.decode(ids, known) == text
    assert prefix_bpe.decode(mine.encode("日")[:1], known) == library.decode(mine.encode("日")[:1])


def test_repeated_parts_of_a_column_are_encoded_once(monkeypatch):
    library, mine = Tokenizer.from_str(queries.tokenizer_file()), prefix_bpe.PrefixEncoder(queries.tokenizer_file())
    rng, read = random.Random(10), []
    encode = mine._encode_words
    monkeypatch.setattr(mine, "_encode_words", lambda text: read.append(len(text)) or encode(text))
    pieces = ["a", "the", " the", " in", "  ", "\n", "\t", "\x1c", "'s", "12", "é", " é", "日", "\u3000", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(500))]
    assert mine.encode_column(pa.array(texts)).to_pylist() == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    read.clear()
    assert len(mine.encode_column(pa.array([" one text" * 50] * 20)).flatten()) == 2000
    assert sum(read) < 500


def test_strassen_product_is_exact():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (33, 64, 35), (70, 129, 201), (100, 0, 100)):
        m, k, n = shape
        for high in (50, 1 << 27):
            a, b = rng.integers(-high, high, (m, k)), rng.integers(-high, high, (k, n))
            assert (hard_negatives.multiply(a, b) == a @ b).all()


def _hard(rows, anchors, positives=5, negatives=5):
    want = []
    for a in anchors:
        label, vector = rows[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in rows.items()}
        own = sorted((i for i in rows if i != a and rows[i][0] == label), key=lambda i: (-score[i], i))[:positives]
        for p in own:
            fits = [i for i in rows if rows[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            best = sorted(fits, key=lambda i: (-score[i], i))[:negatives]
            want += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(best)]
    return sorted(want)


def test_hard_negatives_equal_loops(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 15, (300, 8))
    vectors[40:60] = vectors[0]  # ties
    rows = {i: (int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)}
    rows[299] = (77, rows[299][1])  # an anchor without positives
    table = [(i, *r, 1, 2) for i, r in rows.items()]
    table += [(5, 9, [99] * 8, 1, 2), (6, *rows[6], 3, 4)]  # repeated ids: the smaller label counts
    table += [(None, 1, [1] * 8, 1, 2), (400, None, [1] * 8, 1, 2), (401, 1, None, 1, 2), (402, 1, [None] * 8, 1, 2)]
    table = spark.createDataFrame(table, "vec_id long, label int, embedding array<long>, targets int, rank int").repartition(3)
    anchors = [i for i in rows if i % 7 == 0 or i == 299]
    got = hard_negatives.hard_negatives(table, (F.col("vec_id") % 7 == 0) | (F.col("vec_id") == 299))
    want = _hard(rows, anchors)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_registered_functions_on_a_folder(spark, documents, texts, scratch_dir):
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(240, 16)).astype(np.float32)
    rows = [(i, v.tolist(), None if i == 3 else int(i % 10)) for i, v in enumerate(vectors)]
    rows += [(300, None, 1), (400, [float("nan")] * 16, 1), (500, [float("inf")] * 16, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")

    assert sorted(map(tuple, queries.phrase_collocations(spark, scratch_dir).collect())) == sorted(_best_phrases(texts, 100, 2000))
    library, digest = Tokenizer.from_str(queries.tokenizer_file()), lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for i, text, _ in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    assert sorted(map(tuple, queries.encoded_documents(spark, scratch_dir).collect())) == sorted(want)
    known = {i: ((l + 1) % 10 if i % 7 == 0 else l, np.floor(256 * vectors[i].astype(float)).astype(int).tolist()) for i, _, l in rows[:240] if l is not None}
    got = queries.hard_negative_vectors(spark, scratch_dir).collect()
    assert sorted(map(tuple, got)) == _hard(known, [0, 100, 200])
