"""Licence notices in documents, whole or quoted in part.

A generalised suffix automaton of all templates' words knows every run of
words that any template contains.  A text streamed through it yields, for
each word, the longest such run that ends there.  Long runs that follow each
other in one template are chained, and the share of the template that a chain
covers decides whether the text carries that licence.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.license_templates import PHRASES, TEMPLATES
from feedlens.llm.words import LOWER_ASCII, Words, text_batches

#: ASCII digits and lower-case letters, and every byte of other characters.
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


class Span(NamedTuple):
    """Words ``first`` to ``last`` of a text that cover a ``share`` of a template."""

    label: str
    first: int
    last: int
    share: float


def _hashes(texts: Sequence[str]) -> list[list[int]]:
    words = Words([t.encode().translate(LOWER_ASCII) for t in texts], _IN_WORD)
    ends = np.cumsum(words.counts)
    return [words.hashes()[e - n : e].tolist() for e, n in zip(ends, words.counts)]


class TemplateAutomaton:
    """Generalised suffix automaton of the templates' words."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        words = _hashes([text for _, text in templates])
        self.sizes = [len(w) for w in words]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for text in words:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.next]  # template, and where in it a run can end
        for template, text in enumerate(words):
            state = 0
            for at, word in enumerate(text):
                state = self.next[state][word]
                up = state
                while up > 0:
                    self.ends[up].append((template, at))
                    up = self.link[up]
        self.vocabulary = np.unique(np.array([w for text in words for w in text], dtype=np.uint64))

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the runs of ``target`` that are no longer than one word after ``state``."""
        clone = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def matches(self, words: Sequence[int], least: int) -> Iterator[tuple[int, int, int]]:
        """Longest runs of at least ``least`` words: last word, length and state."""
        state = size = 0
        for at, word in enumerate(words):
            before, held = state, size
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            state = self.next[state].get(word, 0)
            size = size + 1 if state else 0
            if size <= held and held >= least:
                yield at - 1, held, before
        if size >= least:
            yield len(words) - 1, size, state

    def spans(self, words: Sequence[int], first: int, least: int, gap: int) -> Iterator[Span]:
        """Chains of matches in one template, at most ``gap`` words apart; ``first`` numbers the first word."""
        chains: dict[int, tuple[int, int, int, int]] = {}  # first and last word, place in the template, words covered
        for end, size, state in self.matches(words, least):
            places: dict[int, list[int]] = {}
            for template, place in self.ends[state]:
                places.setdefault(template, []).append(place)
            for template, ends in places.items():
                start, last, done, covered = chains.get(template, (0, -1, -1, 0))
                later = [p for p in ends if p > done]
                if covered and later and end - size - last <= gap:
                    place = min(later)
                    chains[template] = (start, end, place, covered + min(size, place - done, end - last))
                else:
                    if covered:
                        yield self._span(template, chains[template], first)
                    chains[template] = (end - size + 1, end, min(ends), size)
        for template, chain in chains.items():
            yield self._span(template, chain, first)

    def _span(self, template: int, chain: tuple[int, int, int, int], first: int) -> Span:
        return Span(self.labels[template], first + chain[0], first + chain[1], chain[3] / self.sizes[template])


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = tuple(TEMPLATES),
    least_words: int = 4,
    gap: int = 12,
    least_share: float = 0.6,
) -> DataFrame:
    """Each document's licence phrases, labels and covered template spans.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    exact phrases; ``spans`` has the templates covered by at least
    ``least_share``, ``labels`` both kinds.  ``score`` is the largest share of
    a template that the text covers, or 1 if it has a phrase.  Words are
    letters and digits, in lower case; a null text counts as empty and has no
    labels (an empty string) and score 0.  Repeated rows are judged alike.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    named = list(zip(_hashes(list(phrases)), phrases.values()))
    automaton = TemplateAutomaton(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            words = Words([t.translate(LOWER_ASCII) for t in texts], _IN_WORD)
            hashes, counts = words.hashes(), words.counts
            ends = np.cumsum(counts)
            owner = np.repeat(np.arange(len(counts)), counts)
            places: list[list[tuple[int, str]]] = [[] for _ in texts]
            for phrase, label in named:
                total = max(len(hashes) - len(phrase) + 1, 0)
                here = owner[:total] == owner[len(phrase) - 1 :]
                for k, word in enumerate(phrase):
                    here = here & (hashes[k : k + total] == np.uint64(word))
                for at in np.flatnonzero(here).tolist():
                    places[owner[at]].append((at - int(ends[owner[at]] - counts[owner[at]]), label))
            spans: list[list[Span]] = [[] for _ in texts]
            # Only runs of template words can match; they are the only ones to go through the automaton.
            slot = np.minimum(np.searchsorted(automaton.vocabulary, hashes), len(automaton.vocabulary) - 1)
            known = np.r_[False, automaton.vocabulary[slot] == hashes, False]
            edges = np.flatnonzero(known[1:] != known[:-1])
            cuts = [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= least_words]
            for a, b in _joined(cuts, gap):
                for doc in range(owner[a], owner[b - 1] + 1):
                    start = int(ends[doc] - counts[doc])
                    low, high = max(a, start), min(b, int(ends[doc]))
                    spans[doc].extend(automaton.spans(hashes[low:high].tolist(), low - start, least_words, gap))
            found = [sorted({label for _, label in p}) for p in places]
            whole = [[s for s in own if s.share >= least_share] for own in spans]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(counts.astype(np.int64)), pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p)[0] if p else None for p in places], pa.int64()),
                    pa.array([max(p)[0] if p else None for p in places], pa.int64()),
                    pa.array([",".join(x) for x in found], pa.string()),
                    pa.array([",".join(sorted({*x, *(s.label for s in w)})) for x, w in zip(found, whole)], pa.string()),
                    pa.array([1.0 if x else min(1.0, max((s.share for s in own), default=0.0)) for x, own in zip(found, spans)], pa.float64()),
                    pa.array([[s._asdict() for s in w] for w in whole],
                             pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))),
                ],
                ["doc", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"],
            )

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    schema = (
        f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, spans array<struct<label:string,first:long,last:long,share:double>>"
    )
    return rows.mapInArrow(scan, schema).withColumnRenamed("doc", doc_id)


def _joined(cuts: list[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    """Neighbouring runs that one chain could connect, as one."""
    out: list[tuple[int, int]] = []
    for a, b in cuts:
        if out and a - out[-1][1] <= gap:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out
