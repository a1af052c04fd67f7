"""Each corpus operator against a plain version on a few made-up documents, and on none."""

import hashlib
import os
import tempfile
from collections import Counter, defaultdict
from math import log10, log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mercado.llm import (
    fingerprints, line_dedup, lm_scoring, mixing, near_dedup, quality_model, quality_rules, segmentation, sharding,
    substring_dedup,
)
from mercado.llm.ngram_trie import EliasFano, NgramTrie
from mercado.sources.catalog import catalog_for

SPACES = " \t\n\v\f\r"


def split(text):
    return (text or "").encode().split()


def test_quality_rules(docs, rows, nothing):
    found = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    for i, text, *_ in rows:
        words, at = [w.decode() for w in split(text)], defaultdict(list)
        for k in range(len(words) - 7):
            at[tuple(words[k : k + 8])].append(k)
        repeated = {j for v in at.values() if len(v) > 1 for k in v for j in range(k, k + 8)}
        full = [line for line in (text or "").split("\n") if line.strip(SPACES)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(repeated)
        )
        assert not (r.kept and r.base_failed) and r.base_failed == (len(words) < 20 or len(repeated) * 100 > 30 * len(words))
    kept = quality_rules.passing(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert quality_rules.quality_report(nothing).count() == 0


# Made-up sentences of common words, in any order.
WORDS = "the of and old river market people walked slowly home before winter came with bread fish letters for their children".split()


def sentences(n, seed=3):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, 120)) for _ in range(n)]


def test_copies_do_not_narrow_the_quality_band(spark):
    texts = sentences(60)
    texts += texts[:1] * 180
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert quality_rules.passing(table).count() == len(texts)


def test_random_letters_fail_in_every_script(spark):
    latin = "abcdefghijklmnopqrstuvwxyz"
    for first in ("α", "а", "ب", "一"):  # Greek, Cyrillic, Arabic, Chinese
        letters = [chr(ord(first) + i) for i in range(26)]
        good = [t.translate(str.maketrans(latin, "".join(letters))) for t in sentences(80)]
        rng = np.random.default_rng(4)  # deliberately garbled for this test
        bad = ["".join(c if c == " " else rng.choice(letters) for c in t) for t in good[:4]]
        table = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string")
        assert {r.doc_id for r in quality_rules.passing(table).collect()} == set(range(80))


def test_shared_lines(docs, rows, nothing):
    held = defaultdict(set)
    key = lambda line: line.strip(SPACES).encode().lower()
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line).decode()) >= 40:
                held[key(line)].add(i)
    want = {}
    for i, text, *_ in rows:
        stay = [x for x in (text or "").split("\n") if len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        want[i] = "\n".join(stay)
    assert {r.doc_id: r.text for r in line_dedup.deduplicated(docs).collect()} == want
    assert line_dedup.deduplicated(nothing).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    slots = line_dedup.PerfectHash(keys).slots(keys)
    assert sorted(slots) == list(range(len(keys)))


def test_near_duplicates(docs, rows, nothing):
    runs = {}
    for i, text, *_ in rows:
        words = [w.lower() for w in split(text)]
        runs[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    group = {i: i for i in runs}
    for a in runs:
        for b in runs:
            if a < b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert dict(near_dedup.duplicate_classes(docs).collect()) == group
    assert near_dedup.one_of_each(docs).count() == len(set(group.values()))
    assert near_dedup.duplicate_classes(nothing).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    elements = np.arange(300, dtype=np.uint64)
    weight = np.concatenate([np.full(300, 1.5), np.where(elements < 200, 1.5, 0.5)])
    both = near_dedup.dart_signatures(np.repeat([0, 1], 300), np.tile(elements, 2), weight, 2, 2000)
    assert abs((both[0] == both[1]).mean() - 350 / 450) < 0.04


def test_mixture_meets_targets(docs, rows, nothing):
    found = mixing.mixture(docs).collect()
    size = {i: len(split(text)) for i, text, *_ in rows}
    assert {r.doc_id: r.size for r in found} == size
    sources, taken = {i: source for i, _, _, source, *_ in rows}, Counter()
    target = {sources[r.doc_id]: r.target for r in found}
    for r in found:
        taken[sources[r.doc_id]] += r.taken
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= max(size.values()) for s, t in target.items())  # as near as whole documents come
    assert all(r.taken <= 3 * r.size and r.taken == r.copies * r.size for r in found)
    assert sorted(found) == sorted(mixing.mixture(docs).collect())
    assert mixing.mixed(docs).count() == sum(r.copies for r in found)
    assert mixing.mixture(nothing).count() == 0


def test_shards_are_even_and_slots_stay(docs, spark, nothing):
    catalog = catalog_for(spark, tempfile.mkdtemp(), "shards")
    for shard in (found := sharding.sharded(docs, 4, catalog).collect()) and {r.shard for r in found}:
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))
    totals = spark.range(sharding.SLOTS).select(F.col("id").alias("virtual_slot"), (F.col("id") % 97 + 1000).alias("bytes"))
    old = sharding.rebalanced(sharding.first_map(spark, 8), totals, 8)
    new = sharding.rebalanced(old, totals, 9).withColumnRenamed("shard", "to")
    moved = old.drop("version").join(new, "virtual_slot").where("shard != to").collect()
    assert {r.to for r in moved} == {8} and len(moved) < sharding.SLOTS / 8
    assert sharding.sharded(nothing, 4, catalog).count() == 0


def test_documents_stay_on_their_shards(spark):
    catalog = catalog_for(spark, tempfile.mkdtemp(), "shards")
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    before = {r.doc_id: r for r in sharding.sharded(table.where("doc_id < 3900"), 6, catalog).collect()}
    load = Counter()
    for r in before.values():
        load[r.shard] += r.size
    assert max(load.values()) - min(load.values()) < 200 and {r.version for r in before.values()} == {1}
    assert {r.doc_id: r for r in sharding.sharded(table.where("doc_id < 3900"), 6, catalog).collect()} == before
    after = {r.doc_id: r.shard for r in sharding.sharded(table, 6, catalog).collect()}
    assert len(after) == 4000 and sum(after[i] != r.shard for i, r in before.items()) < 0.05 * len(before)


def test_repeated_passages(docs, rows, nothing):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, s in enumerate(own):
            if s in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(own)
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.text) for r in substring_dedup.without_repeats(docs).collect()} == want
    assert substring_dedup.without_repeats(nothing).count() == 0


def test_fingerprints(docs, rows, nothing):
    found = {r.doc_id: r for r in fingerprints.fingerprinted(docs).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    for k, (i, text, *_) in enumerate(order):
        text, other = text or "", order[(k + 1) % len(order)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[48].fingerprint == found[49].fingerprint and found[49].near_next == 1.0
    assert fingerprints.fingerprinted(nothing).count() == 0


def test_anchors_are_closed_syncmers(docs, rows):
    size, part = fingerprints.RUN, fingerprints.PART

    def order(data):  # the rank of a 4-byte part
        x = int.from_bytes(data, "little") * 0x9E3779B1 % 2**32
        return (x ^ x >> 15) * 0x85EBCA77 % 2**32

    found = {r.doc_id: r.anchors for r in fingerprints.anchored(docs).collect()}
    hashes = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        want = []
        for at in range(len(data) - size + 1):
            ranks = [order(data[k : k + part]) for k in range(at, at + size - part + 1)]
            if min(ranks) in (ranks[0], ranks[-1]):
                want.append(at)
        assert [a.position for a in found[i]] == want
        for a in found[i]:
            assert hashes.setdefault(data[a.position : a.position + size], a.hash) == a.hash
    same = fingerprints.likeness([(1, 0), (2, 9), (3, 20)], [(2, 4), (3, 1), (4, 7)])
    assert same == 1 / 4  # 2 and 3 are shared, but not in the same order


def test_language_model(docs, rows, nothing):
    held_out = F.col("doc_id") % 7 == 2
    counts = Counter(w for i, text, *_ in rows if i % 7 != 2 for w in [*(x.lower() for x in split(text)), None])
    total = sum(counts.values()) + len(counts) + 1
    for r in lm_scoring.scored(docs, held_out).collect():
        words = [*(x.lower() for x in split(rows[r.doc_id][1])), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / total) for w in words))
        assert r.score < 0
    assert lm_scoring.scored(nothing, held_out).count() == 0


def test_language_model_uses_both_words_before(spark):
    # Made-up texts: what follows "b" depends on the word before it.
    texts = ["a b c d b e"] * 50 + ["a b c", "a b e"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm_scoring.scored(table, F.col("doc_id") >= 50).collect()}
    count = Counter({"b": 100, **dict.fromkeys(["a", "c", "d", "e", None], 50)})
    p = lambda w: (count[w] + 1) / (350 + 6 + 1)
    seen = count | {"start": 50}

    def part(n):  # how much single words weigh after a word seen n times, and what its followers' counts are scaled by
        size = 2 ** (round(8 * log2(n + 1)) / 8)
        return 10 * size**0.8, 0.5 * size**0.4 / (size - 1 + 10 * size**0.8)

    def after(words, triple, pair, context, w):  # counts of (v, u, w), (u, w), (v, u), and of u
        singles, scale = part(seen[words])
        return (triple + scale * (pair + singles * p(w))) / (context + scale * (seen[words] + singles))

    begin = [after("start", 50, 50, 50, "a"), after("a", 50, 50, 50, "b")]
    assert found[50] == pytest.approx(sum(map(log10, [*begin, after("b", 50, 50, 50, "c"), after("c", 0, 0, 50, None)])), abs=0.01)
    assert found[51] == pytest.approx(sum(map(log10, [*begin, after("b", 0, 50, 50, "e"), after("e", 50, 50, 50, None)])), abs=0.01)


def test_same_evidence_counts_as_much_in_a_larger_corpus(spark):
    rng = np.random.default_rng(8)
    # Made-up texts: passages on a subject of their own among many others.
    passages = [" ".join(f"p{i}" for i in rng.integers(0, 500, 100)) for _ in range(20)]
    others = [" ".join(f"w{i}" for i in rng.zipf(1.3, 100)) for _ in range(4000)]

    def gain(n):  # over single words, a token, of passages seen once before
        table = spark.createDataFrame([*enumerate(passages + others[:n]), *enumerate(passages, 10_000)], "doc_id long, text string")
        held = [r for r in lm_scoring.scored(table, F.col("doc_id") >= 10_000).collect() if r.doc_id >= 10_000]
        return sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)

    assert gain(4000) > gain(400) > 1.5


@pytest.mark.parametrize("n, top", [(0, 9), (1, 5), (1, 2**64 - 1), (64, 63), (64, 128), (3000, 1 << 20), (3000, 2**64 - 1)])
def test_coded_levels_are_searched_exactly(n, top):
    rng = np.random.default_rng(n)
    draw = lambda size: rng.integers(0, top, size, np.uint64, endpoint=True)
    values = np.unique(draw(n))
    wanted = np.concatenate([values, values + np.uint64(1), draw(500), np.array([0, 2**64 - 1], np.uint64)])
    place = {int(v): i for i, v in enumerate(values)}
    assert EliasFano.of(values).find(wanted).tolist() == [place.get(int(w), -1) for w in wanted]


def test_trie_can_be_mapped(tmp_path):
    values = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 3000, dtype=np.uint64))
    level = EliasFano.of(values)
    assert (level.values == values).all()
    trie = NgramTrie([(level, np.arange(len(values), dtype=np.int16), np.zeros(0, np.int16))])
    trie.save(tmp_path / "trie")
    keys, gain, _ = NgramTrie.open(tmp_path / "trie").levels[0]
    assert (gain[keys.find(values)] == trie.levels[0][1]).all() and keys.find(values[:1] + np.uint64(1))[0] == -1


def test_quality_classifier_learns(spark):
    good = [(i, f"the quiet harbour number {i} was full of small boats and people", 1) for i in range(300)]
    bad = [(i, f"BUY!! NOW!! {i} CHEAP$$$ OFFER!! ***", 0) for i in range(300, 600)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    found = quality_model.scored(table.drop("quality"), table.drop("text")).join(table, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)


def test_quality_classifier_without_labels_or_with_like_named_columns(spark, docs, nothing):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert quality_model.scored(nothing, labels).count() == 0
    assert {r.score for r in quality_model.scored(docs, labels.limit(0)).collect()} == {0.5}
    extra = docs.withColumns({"quality": F.lit(1), "of": F.lit("x"), "a.b": F.lit(2)})
    assert sorted(quality_model.scored(extra, labels).collect()) == sorted(quality_model.scored(docs, labels).collect())
    assert near_dedup.one_of_each(extra).columns == extra.columns


def test_n_best_segmentations(docs, rows, nothing):
    words = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))

    def every(data, at=0, score=0.0):
        if at == len(data):
            yield score
        for end in range(at + 1, len(data) + 1):
            i = words.ids.get(data[at:end], words.byte_ids[data[at]] if end == at + 1 else None)
            if i is not None:
                yield from every(data, end, score + words.score[i])

    texts = ["The cat", "a\nb é", "  x▁y", ""]
    ids, ends, score, variants = segmentation.encode_batch(pa.array(texts), words, words.table(), 4)
    for k, text in enumerate(texts[:3]):
        want = sorted(every(b" " + text.encode()), reverse=True)[:4]
        assert [score[k], *(v["score"] for v in variants[k])] == pytest.approx(want)
        assert words.decode(ids[ends[k] : ends[k + 1]].tolist()) == text.encode()
    assert all(r.exact for r in segmentation.encoded(docs).collect())
    assert {(r.n_pieces, r.score) for r in segmentation.encoded(docs.where("doc_id < 2").coalesce(1)).collect()} == {(0, 0.0)}
    assert segmentation.encoded(nothing).count() == 0


def test_text_without_spaces_has_the_same_segmentations():
    words = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))
    rng = np.random.default_rng(4)
    # Random letters of several scripts, and runs that pieces hold together.
    texts = ["".join(map(chr, rng.integers(low, low + 200, 150))) for low in (0x4E00, 0x0430, 0x0620, 0x21)]
    texts += ["=" * 300, "é" * 70, "internationalisation" * 9, "x\n" + "中文" * 40 + " end"]
    ids, ends, score, variants = segmentation.encode_batch(pa.array(texts), words, words.table(), 4)
    for k, text in enumerate(texts):
        want = [total for total, _ in words.n_best([b" " + text.encode()], 4)] if "\n" not in text else None
        found = ids[ends[k] : ends[k + 1]].tolist()
        assert want is None or [score[k], *(v["score"] for v in variants[k])] == pytest.approx(want)
        assert words.decode(found) == text.encode()
        for variant in variants[k]:
            other = list(found)
            for change in reversed(variant["changes"]):
                other[change["start"] : change["start"] + change["length"]] = change["ids"]
            assert words.decode(other) == text.encode()


def test_decoding_gives_the_texts_back(docs, rows, spark, nothing):
    texts = {r.row.doc_id: r.text for r in segmentation.decoded(segmentation.encoded(docs)).collect()}
    assert texts == {i: text or "" for i, text, *_ in rows}
    words = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))
    the, [first, second] = words.ids[b" the"], [words.byte_ids[b] for b in "é".encode()]
    odd = [(None, "a"), ([], "b"), ([the, None, -5, 10**9, 0, the], "c"), ([the, first], "d"), ([first, second], "e"), ([the], "f"), ([the], "f")]
    table = spark.createDataFrame(odd, "`my.ids` array<int>, row string").coalesce(1)
    found = [(r.row.row, r.text) for r in segmentation.decoded(table, "my.ids").collect()]
    assert found == [("a", None), ("b", ""), ("c", "the the"), ("d", "the\ufffd"), ("e", "é"), ("f", "the"), ("f", "the")]
    assert segmentation.decoded(segmentation.encoded(nothing)).count() == 0
