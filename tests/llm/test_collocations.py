"""Phrase mining against counting everything."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercado.llm import collocations as C


def count_all(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for part in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", part)
            held = counts[lang or "und"]
            held[()] += len(words)
            for size in range(1, 6):
                held.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def best(rows, threshold, first):
    out = []
    for lang, f in count_all(rows).items():
        frequent, n, found = {p: a for p, a in f.items() if a >= threshold and len(p) > 1}, f[()], []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:first], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("spare", [16, 1])
def test_phrases_match_counting_everything(spark, rows, spare, monkeypatch):
    monkeypatch.setattr(C, "SPARE", spare)
    monkeypatch.setattr(C, "PIECE", 500)
    monkeypatch.setattr(C, "TALLIED", 50 * spare)
    rng = np.random.default_rng(1)
    vocabulary = ["The", "old", "mill", "é", "Été", "of", "new", "York", "b,c", "d.\n"] + [f"w{i}" for i in range(300)]
    odds = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [(" ".join(rng.choice(vocabulary, 60, p=odds / odds.sum())), ("en", "fr", None)[i % 3]) for i in range(90)]
    texts += [(r[1], r[2]) for r in rows] + [("new york city hall", "en")] * 20 + [("a a a a a a a", "und")] * 9
    table = spark.createDataFrame([(*t, 1) for t in texts], "text string, lang string, phrase int").repartition(5)
    got = sorted(tuple(r) for r in C.collocations(table, 12, 40).collect())
    assert got == best(texts, 12, 40)
    assert C.collocations(table.limit(0)).count() == 0


def test_few_texts_spell_a_phrase(spark, monkeypatch):
    passes, run = [], C.map_texts
    monkeypatch.setattr(C, "map_texts", lambda *args: passes.append(run(*args)) or passes[-1])
    common = " ".join(f"w{i} w{i + 1}" for i in range(200))
    table = spark.createDataFrame([(f"{common} t{i}", "en") for i in range(120)], "text string, lang string").repartition(24)
    found = C.frequent_phrases(table).count()
    assert found > 1500 and passes[-1].count() < 6 * found


def test_summaries_keep_what_is_frequent():
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.zipf(1.3, 20_000) % 5000, np.full(100, 7_000)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = C.Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 50):
        summary.add(*C._counted(part))
    frequent = {k for k, n in Counter(keys.tolist()).items() if n >= 100}
    assert frequent <= set(summary.frequent(100).tolist()) and summary.lost < 100


def test_scores_beyond_64_bits(spark):
    big = 3_000_000_000
    table = [("en", "", 9 * 10**12), ("en", "a", big), ("en", "b", big), ("en", "a b", big - 1)]
    r = C.scored(spark.createDataFrame(table, "lang string, phrase string, n long")).first()
    assert r.score == 1000 * (big - 1) * 9 * 10**12 // (big * big)
