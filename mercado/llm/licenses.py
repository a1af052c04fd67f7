"""Finding licence names, notices and texts by templates with optional and replaceable regions.

All templates are compiled into one automaton over words. A text is read from
every pair of words that can begin a template, and a template is found where
all of its required wording follows word by word. Each document is read on its
own, so no data moves between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.license_templates import NOTICES, PHRASES, TEXTS
from mercado.llm.tables import map_texts
from mercado.llm.text import LOWER, lists, pieces, span_hashes, spans, text_bytes, windows

WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True
_MARKUP = re.compile(r"[\[\]{}|]|\*\d+|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Any word; stands for the words that no template has.
ANY = 0
TEMPLATES = [(kind, label, t) for kind, held in (("phrase", PHRASES), ("notice", NOTICES), ("text", TEXTS)) for label, t in held.items()]
MATCH = "struct<kind:string,label:string,first_word:bigint,n_words:bigint>"


class Automaton:
    """Templates as one automaton, whose states are made as texts need them."""

    def __init__(self, templates: list[tuple[str, str, str]]):
        self.names = [t[:2] for t in templates]
        self.words: dict[str, int] = {}
        self.edges: list[list[tuple[int, int]]] = []  # by node: word and next node
        self.free: list[list[int]] = []  # by node: nodes reached without a word
        root, self.ends = self._node(), {}
        for number, (_, _, template) in enumerate(templates):
            self.tokens = _MARKUP.findall(template.lower())
            self.free[root].append(start := self._node())
            self.ends[self._wordings(start)] = number
            if self.tokens:
                raise ValueError(f"unbalanced markup in template {self.names[number]}")
        self.states: dict[frozenset, int] = {}
        self.nodes: list[frozenset] = []
        self.found: list[list[int]] = []  # by state: the templates that end there
        self.next: list[dict[int, int]] = []
        self.dead, self.start = self._state([]), self._state([root])

    def _node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def _wordings(self, start: int) -> int:
        """Read wordings up to a closing mark or the end; all lead from ``start`` to the node returned."""
        end, at = self._node(), start
        while self.tokens and self.tokens[0] not in "]}":
            token = self.tokens.pop(0)
            if token == "|":
                self.free[at].append(end)
                at = start
            elif token in "[{":
                self.free[at].append(inner := self._node())
                after = self._wordings(inner)
                if not self.tokens or self.tokens.pop(0) != {"[": "]", "{": "}"}[token]:
                    raise ValueError("a region is not closed")
                if token == "[":
                    self.free[at].append(after)
                at = after
            elif token[0] == "*":
                after = self._node()
                for _ in range(int(token[1:])):
                    self.free[at].append(after)
                    self.edges[at].append((ANY, step := self._node()))
                    at = step
                self.free[at].append(after)
                at = after
            else:
                self.edges[at].append((self.words.setdefault(token, len(self.words) + 1), step := self._node()))
                at = step
        self.free[at].append(end)
        return end

    def _state(self, nodes: list[int]) -> int:
        seen, waiting = set(nodes), list(nodes)
        while waiting:
            for node in self.free[waiting.pop()]:
                if node not in seen:
                    seen.add(node)
                    waiting.append(node)
        key = frozenset(seen)
        if key not in self.states:
            self.states[key] = len(self.nodes)
            self.nodes.append(key)
            self.found.append(sorted(self.ends[n] for n in key if n in self.ends))
            self.next.append({})
        return self.states[key]

    def step(self, state: int, word: int) -> int:
        after = self.next[state].get(word)
        if after is None:
            after = self._state([n for node in self.nodes[state] for w, n in self.edges[node] if w in (word, ANY)])
            self.next[state][word] = after
        return after

    def openings(self) -> list[tuple[str, str]]:
        """Every pair of words that a template can begin with."""
        pairs = []
        for a, first in self.words.items():
            state = self.step(self.start, first)
            pairs += [(a, b) for b, second in self.words.items() if self.step(state, second) != self.dead]
        if self.step(self.start, ANY) != self.dead or any(self.step(self.step(self.start, self.words[a]), ANY) != self.dead for a, _ in pairs):
            raise ValueError("a template has to begin with two words of its own")
        return pairs

    def matches(self, words: np.ndarray, at: int, stop: int) -> Iterator[tuple[int, int]]:
        """Templates that begin with the word ``at``, each with its longest wording's number of words."""
        state, longest = self.start, {}
        for i in range(at, stop):
            state = self.step(state, int(words[i]))
            if state == self.dead:
                break
            for number in self.found[state]:
                longest[number] = i + 1 - at
        yield from longest.items()


def _hashes(texts: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    return span_hashes(data, offsets[:-1], offsets[1:])


def scanned(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """(doc_id, n_words, covered, matches): where each document has the wording of a template.

    A match has the template's ``kind`` and ``label``, its first word (from 0) and
    its number of words; matches may overlap and come in order. ``covered``
    counts the words inside any match. Templates are (kind, label, wording) and
    begin with two words of their own. A null text counts as empty, every row has
    one result, also if it repeats another, and other columns play no part.
    """

    def run(batches):
        automaton = Automaton(templates)
        pairs = np.array(automaton.openings())
        begin = np.unique(windows(_hashes(pairs.reshape(-1).tolist()), np.arange(2 * len(pairs)) // 2, 2)[0])
        known = _hashes(list(automaton.words))
        by = np.argsort(known)
        known = known[by]
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            data = LOWER[data]
            starts, ends, row = spans(WORD[data], offsets)
            hashes = span_hashes(data, starts, ends)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            words = np.where(known[place] == hashes, by[place] + 1, ANY)
            first = np.searchsorted(row, np.arange(piece.num_rows + 1))
            pair, at = windows(hashes, row, 2)
            held, cover = [], np.zeros(len(words) + 1, np.int64)
            for i in at[np.isin(pair, begin)].tolist():
                for number, size in automaton.matches(words, i, first[row[i] + 1]):
                    held.append((row[i], number, i - first[row[i]], size))
                    cover[i] += 1
                    cover[i + size] -= 1
            of, number, start, size = np.array(held, np.int64).reshape(-1, 4).T
            covered = np.bincount(row[np.cumsum(cover[:-1]) > 0], minlength=piece.num_rows)
            kinds, labels = (pa.array([name[k] for name in automaton.names]).take(pa.array(number)) for k in (0, 1))
            matches = pa.StructArray.from_arrays([kinds, labels, pa.array(start), pa.array(size)], ["kind", "label", "first_word", "n_words"])
            ends_of = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=piece.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(first)), pa.array(covered), lists(matches, ends_of)],
                ["doc_id", "n_words", "covered", "matches"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_words long, covered long, matches array<{MATCH}>")


def labelled(docs: DataFrame) -> DataFrame:
    """Each document's licence labels, from names alone (``base_labels``) and from all templates (``labels``).

    ``n_base`` counts the names, ``first_word`` and ``last_word`` are where the first
    and last of them start, and ``score`` is the share of the document's words that
    belong to any licence wording: near 0 for a mention, 1 for a bare licence.
    """
    base = F.filter("matches", lambda m: m["kind"] == "phrase")
    places = F.transform(base, lambda m: m["first_word"])

    def joined(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")

    return scanned(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.coalesce(F.try_divide("covered", "n_words"), F.lit(0.0)).alias("score"),
    )
