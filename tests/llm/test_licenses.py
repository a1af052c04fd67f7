"""Licence scans: templates against regular expressions, names against a plain search."""

import re

import pytest

from mercado.llm import licenses as L
from mercado.llm.license_templates import PHRASES, TEXTS

# Made-up texts around real licence wording.
TEXTS_FOUND = [
    ("", "", ""),
    (None, "", ""),
    ("MIT-license; mit LICENSE mit license", "mit", "mit"),
    ("Released under the MIT License.", "mit", "mit"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl", "gpl,gpl-3.0"),
    ("distributed under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 or later", "gpl", "gpl,gpl-2.0"),
    ("Licensed under CC BY-NC 4.0, or so", "cc-by", "cc-by,cc-by-nc-4.0"),
    ("licensed under a Creative Commons Attribution-Share Alike 4.0 International License", "", "cc-by-sa-4.0"),
    ("Licensed under the Apache License, Version 2.0 and the MIT license", "apache,mit", "apache,apache-2.0,mit"),
    ("licensed under the apache-like license version 2.0, permission is hereby granted, accby cc", "", ""),
    ("one cc", "", ""),
    ("by the way", "", ""),
    ("é" * 100_000 + " apache license", "apache", "apache"),
]


def test_labels(spark):
    table = spark.createDataFrame([(i, t[0], "x") for i, t in enumerate(TEXTS_FOUND)], "doc_id int, text string, matches string")
    found = {r.doc_id: r for r in L.labelled(table.unionByName(table).repartition(3)).collect()}
    for i, (text, base, labels) in enumerate(TEXTS_FOUND):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        places = [k for p in PHRASES.values() for k in range(len(words)) if words[k : k + len(p.split())] == p.lower().split()]
        r = found[i]
        assert (r.base_labels, r.labels, r.n_words, r.n_base) == (base, labels, len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(labels)
    assert L.labelled(table).count() == len(TEXTS_FOUND)
    assert L.labelled(table.limit(0)).count() == 0


def test_whole_licences_allow_only_what_the_markup_allows(spark):
    plain = re.sub(r"\[[^\]]*\]|\{([^|}]*)\|[^}]*\}", r"\1", TEXTS["mit"]).replace("*16", "Jane Doe and friends")
    other = plain.replace("free of charge", "free of any charge")
    table = spark.createDataFrame([(1, "Copyright Jane Doe\n" + plain), (2, other)], "doc_id long, text string")
    found = {r.doc_id: [(m.kind, m.label, m.first_word) for m in r.matches] for r in L.scanned(table).collect()}
    assert found == {1: [("text", "mit", 3)], 2: []}


@pytest.mark.parametrize("template, pattern", [
    ("a b [c] d", "a b( c)? d"),
    ("a b {c d|e|[f] g} h", "a b( c d| e|( f)? g) h"),
    ("a b *3 c", "a b( [a-h]){0,3} c"),
    ("a b [c [d] {e|f}] *1 g", "a b( c( d)?( e| f))?( [a-h])? g"),
])
def test_automaton_accepts_what_the_pattern_does(template, pattern):
    import itertools

    automaton = L.Automaton([("k", "l", template)])
    accepted = 0
    for n in range(2, 7):
        for tail in itertools.product("cdefgh", repeat=n - 2) if n < 6 else [("c", "d", "e", "g"), ("c", "d", "f", "h", "g")]:
            words = ["a", "b", *tail]
            coded = [automaton.words.get(w, L.ANY) for w in words]
            whole = len(words) in [size for _, size in automaton.matches(coded, 0, len(words))]
            assert whole == bool(re.fullmatch(pattern, " ".join(words))), words
            accepted += whole
    assert accepted


def test_bad_markup():
    for template in ("a b [c", "a b ] c", "a b {c]"):
        with pytest.raises(ValueError):
            L.Automaton([("k", "l", template)])
    with pytest.raises(ValueError):
        L.Automaton([("k", "l", "a *2 b")]).openings()
