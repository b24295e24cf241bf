"""Licence notices in texts, found with a suffix automaton of template words.

The generalised suffix automaton of all templates knows every run of words that
any of them contains.  A text is streamed through it word by word, which gives
for each place the longest run that ends there and occurs in a template (its
matching statistics).  Whole phrases are recognised on the way, and long runs
of the same template are chained into spans that cover a part of it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm import arrays

#: Phrases that name a licence.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: The opening words of widely used licence notices.
TEMPLATES = {
    "notice-mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
    "notice-apache": "licensed under the apache license version 2 0 the license you may not use this file except in "
                     "compliance with the license you may obtain a copy of the license at",
    "notice-gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "notice-bsd": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
    "notice-cc": "this work is licensed under a creative commons attribution license",
    "notice-mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
#: Short forms of licence names, which count only as a whole.
NAMES = {
    "name-cc-by": "cc by", "name-cc-by-sa": "cc by sa", "name-cc-by-nd": "cc by nd", "name-cc-by-nc": "cc by nc",
    "name-cc-by-nc-sa": "cc by nc sa", "name-cc-by-nc-nd": "cc by nc nd", "name-cc0": "cc0",
    "name-cc": "creative commons attribution", "name-bsd": "bsd license", "name-bsd-2": "bsd 2 clause",
    "name-bsd-3": "bsd 3 clause", "name-mpl": "mozilla public license", "name-epl": "eclipse public license",
    "name-isc": "isc license", "name-apache-2": "apache 2 0", "name-gpl-2": "gplv2", "name-gpl-3": "gplv3",
    "name-lgpl": "lesser general public license",
}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def whole_texts() -> dict[str, str]:
    """The whole texts of widely used licences, by label."""
    return {f"text-{p.stem}": p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


@dataclass
class Automaton:
    """States of the suffix automaton; a state stands for runs of words with the same places in the templates."""

    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    owners: list[set[int]] = field(default_factory=lambda: [set()])

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.owners.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that end with this step a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = (target if self.length[target] == self.length[state] + 1
                              else self._split(state, word, target))
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def mark(self, words: list[int], owner: int) -> None:
        """Let every state on the way of a template, and all shorter endings, know whose runs they hold."""
        state = 0
        for word in words:
            state = self.next[state][word]
            at = state
            while at > 0 and owner not in self.owners[at]:
                self.owners[at].add(owner)
                at = self.link[at]


class LicenseScanner:
    """Templates, phrases and names with their automaton, ready to read texts.

    A part of a template counts if it covers the share ``covered`` of it, or has
    ``certain`` words in a row, as a clause of a long licence does.
    """

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], shortest: int = 4, gap: int = 3,
                 covered: float = 0.3, names: dict[str, str] | None = None, certain: int = 12):
        self.shortest, self.gap, self.covered, self.certain = shortest, gap, covered, certain
        self.names = names or {}
        self.labels = [*phrases, *self.names, *templates]
        self.n_phrases = len(phrases) + len(self.names)
        texts = [WORD.findall(t.lower()) for t in [*phrases.values(), *self.names.values(), *templates.values()]]
        self.sizes = [len(t) for t in texts]
        column = pa.array([" ".join(t) for t in texts], pa.string())
        data, offsets = arrays.text_bytes(column)
        words = arrays.find_words(data, offsets, arrays.ALPHANUMERIC)
        hashes = words.hashes()
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        runs = [numbers[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        pairs = [np.array(r[:-1]) * len(self.vocabulary) + r[1:] for r in runs if len(r) > 1]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
        self.automaton = Automaton()
        for run in runs:
            self.automaton.add(run)
        for owner, run in enumerate(runs):
            self.automaton.mark(run, owner)
        self.single_words = {run[0]: owner for owner, run in enumerate(runs[:self.n_phrases]) if len(run) == 1}
        self.ending = self._endings(runs[:self.n_phrases])

    def _endings(self, phrases: list[list[int]]) -> list[list[int]]:
        """For each state, the phrases of two words or more that end wherever its runs end."""
        whole: dict[int, list[int]] = {}
        for owner, run in enumerate(phrases):
            state = 0
            for word in run:
                state = self.automaton.next[state][word]
            if len(run) > 1:
                whole.setdefault(state, []).append(owner)
        out = []
        for state in range(len(self.automaton.next)):
            found, at = [], state
            while at > 0:
                found += whole.get(at, [])
                at = self.automaton.link[at]
            out.append(found)
        return out

    def matches(self, words: list[int]):
        """For each word: (state, length) of the longest run of template words that ends with it."""
        step, link, length = self.automaton.next, self.automaton.link, self.automaton.length
        state = matched = 0
        for word in words:
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if word in step[state]:
                state = step[state][word]
                matched += 1
            yield state, matched

    def _runs(self, numbers: np.ndarray, first: np.ndarray):
        """Bounds of the runs of words in which each pair of neighbours occurs in a template.

        A match of two words or more lies within such a run, so the automaton
        need not see the rest.
        """
        if len(numbers) < 2:
            return np.zeros((0, 2), np.int64)
        joined = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
        at = np.flatnonzero(joined)
        pair = numbers[at] * len(self.vocabulary) + numbers[at + 1]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        joined[at] = self.pairs[place] == pair if len(self.pairs) else False
        inner = first[1:-1]
        joined[inner[(inner > 0) & (inner < len(numbers))] - 1] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        return np.stack([edges[::2], edges[1::2] + 1], axis=1)

    def scan(self, data: np.ndarray, offsets: np.ndarray):
        """(word count, phrases found, spans) for each row.

        Phrases are (label, first word, end), spans (label, first word, end,
        share of the template that is covered); ends are exclusive.  Names are
        spans that are covered in full.
        """
        words = arrays.find_words(data, offsets, arrays.ALPHANUMERIC)
        numbers = np.zeros(0, np.int64)
        if len(self.vocabulary):
            hashes = words.hashes()
            numbers = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            numbers = np.where(self.vocabulary[numbers] == hashes, numbers, -1)
        out = [(int(n), [], {}) for n in words.counts]
        runs = self._runs(numbers, words.first)
        rows = np.searchsorted(words.first, runs[:, 0], "right") - 1
        for (start, end), row in zip(runs.tolist(), rows.tolist()):
            _, phrases, pieces = out[row]
            base = start - int(words.first[row])
            found = list(self.matches(numbers[start:end].tolist()))
            for i, (state, matched) in enumerate(found):
                for owner in self.ending[state]:
                    if matched >= self.sizes[owner]:
                        phrases.append((self.labels[owner], base + i + 1 - self.sizes[owner], base + i + 1))
                longest = i + 1 == len(found) or found[i + 1][1] <= matched
                if longest and matched >= self.shortest:
                    for owner in self.automaton.owners[state]:
                        if owner >= self.n_phrases:
                            pieces.setdefault(owner, []).append((base + i + 1 - matched, base + i + 1))
        for word, owner in self.single_words.items():
            for at in np.flatnonzero(numbers == word).tolist():
                row = int(np.searchsorted(words.first, at, "right")) - 1
                place = at - int(words.first[row])
                out[row][1].append((self.labels[owner], place, place + 1))
        place = lambda x: (x[1], x[0])
        return [(n, sorted((x for x in p if x[0] not in self.names), key=place),
                 sorted(self._chained(pieces) + self._longest_names(p), key=place)) for n, p, pieces in out]

    def _longest_names(self, phrases: list) -> list:
        """The names among ``phrases`` as spans, without those inside a longer one: CC BY-NC is not CC BY."""
        spans, reached = [], 0
        for label, start, end in sorted((x for x in phrases if x[0] in self.names), key=lambda x: (x[1], -x[2])):
            if end > reached:
                spans.append((label, start, end, 1.0))
                reached = end
        return spans

    def _chained(self, pieces: dict[int, list]) -> list:
        """Join matches of a template that are at most ``gap`` words apart, and keep those that are enough of it."""
        spans = []
        for owner, found in pieces.items():
            chains = []
            for start, end in sorted(found):
                if chains and start <= chains[-1][1] + self.gap:
                    chain = chains[-1]
                    chain[2] += max(0, end - max(start, chain[1]))
                    chain[1] = max(chain[1], end)
                    chain[3] = max(chain[3], end - start)
                else:
                    chains.append([start, end, end - start, end - start])
            for start, end, covered, longest in chains:
                share = min(1.0, covered / self.sizes[owner])
                if share >= self.covered or longest >= self.certain:
                    spans.append((self.labels[owner], start, end, share))
        return spans


def license_spans(text: Column, scanner: LicenseScanner) -> Column:
    """A struct (n_words, phrases, spans) for each whole text; all empty for NULL.

    ``phrases`` lists each place of a phrase, ``spans`` each part of the text
    that a template covers, with the share of the template that was found.
    """
    place = "label:string, first:bigint, last:bigint"

    @F.arrow_udf(f"struct<n_words:bigint, phrases:array<struct<{place}>>, spans:array<struct<{place}, covered:double>>>")
    def run(texts: pa.Array) -> pa.Array:
        rows = [x for _, _, data, offsets in arrays.slices(texts) for x in scanner.scan(data, offsets)]
        fields = [("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]
        named = lambda found: [dict(zip(("label", "first", "last", "covered"), (x[0], x[1], x[2] - 1, *x[3:]))) for x in found]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _, _ in rows], pa.int64()),
             pa.array([named(p) for _, p, _ in rows], pa.list_(pa.struct(fields))),
             pa.array([named(s) for _, _, s in rows], pa.list_(pa.struct([*fields, ("covered", pa.float64())])))],
            ["n_words", "phrases", "spans"])

    return run(text)
