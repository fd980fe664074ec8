"""Licence scan: matches licence templates in files with one suffix automaton.

The automaton accepts every run of words of every template. Streaming a file through it gives, at
each word, the longest run ending there that some template holds. Long runs that follow each other
in a template's order are chained into spans; a template counts as found where its spans cover
enough of it, so edited, shortened and re-wrapped notices are found too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.words import LETTERS_AND_DIGITS, HashIndex, slices, split_words

#: Short phrases that name a licence wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices by licence, as their publishers word them. A licence may have several.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("mit", "Released under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

#: Runs shorter than this never count towards a template.
LEAST_RUN = 4
#: The part of a template's words that spans must cover.
LEAST_COVER = 0.75


@dataclass
class SuffixAutomaton:
    """All runs of words of several texts. State 0 is the empty run."""

    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: For each state, the texts that hold its runs, with the place where the first one ends.
    ends: list[dict[int, int]] = field(default_factory=lambda: [{}])

    def add(self, text: int, words: list[int]) -> None:
        last = 0
        for place, word in enumerate(words):
            last = self._extend(last, word)
            self.ends[last].setdefault(text, place)

    def _state(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.step) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the longest run of `state` followed by `word`, made if it shares one."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.step[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def finish(self) -> None:
        """Hands each state's places down to the shorter runs that end there too."""
        for state in sorted(range(1, len(self.step)), key=lambda s: -self.length[s]):
            parent = self.ends[self.link[state]]
            for text, place in self.ends[state].items():
                parent[text] = min(place, parent.get(text, place))

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest run ending here."""
        state = length = 0
        for word in words:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            yield state, length


class LicenseScanner:
    """Phrases and templates in one automaton, with the words that they use."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES):
        texts = [*phrases, *(t for _, t in templates)]
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.n_phrases = len(phrases)
        split = split_words(pa.array(texts, pa.large_string()), LETTERS_AND_DIGITS)
        hashes = split.hashes()
        self.index = HashIndex(hashes)
        numbers = np.searchsorted(self.index.keys, hashes).tolist()
        self.automaton = SuffixAutomaton()
        self.sizes = split.counts.tolist()
        for k in range(len(texts)):
            self.automaton.add(k, numbers[split.first[k] : split.first[k + 1]])
        self.automaton.finish()
        # Where a phrase ends: its state, and all states of longer runs that end in it.
        self.phrase_at: list[list[int]] = [[] for _ in self.automaton.step]
        for state in sorted(range(1, len(self.phrase_at)), key=lambda s: self.automaton.length[s]):
            own = [k for k in range(self.n_phrases) if self._is_whole(state, k)]
            self.phrase_at[state] = own + self.phrase_at[self.automaton.link[state]]

    def _is_whole(self, state: int, text: int) -> bool:
        a = self.automaton
        return a.ends[state].get(text) == self.sizes[text] - 1 and a.length[a.link[state]] < self.sizes[text] <= a.length[state]

    def scan(self, first: int, words: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Phrases (number, start) and long runs (template, start, end, place in it) in a stretch of known words."""
        phrases, runs = [], []
        a, before = self.automaton, (0, 0)
        for at, (state, length) in enumerate([*a.stream(words), (0, 0)]):
            phrases += [(k, first + at + 1 - self.sizes[k]) for k in self.phrase_at[state] if self.sizes[k] <= length]
            if before[1] >= LEAST_RUN and length <= before[1]:
                end = first + at
                runs += [(k, end - before[1], end, place) for k, place in a.ends[before[0]].items() if k >= self.n_phrases]
            before = (state, length)
        return phrases, runs

    def spans(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains runs in template order; (label, start, end, cover) of each template found in a file."""
        found = []
        for k in sorted({r[0] for r in runs}):
            start = end = covered = 0
            place = self.sizes[k]
            for _, a, b, p in sorted((r for r in runs if r[0] == k), key=lambda r: r[1:]):
                if p <= place or a - end > self.sizes[k]:  # the template begins anew
                    found.append((self.labels[k], start, end, covered / self.sizes[k]))
                    start, covered, end = a, 0, a
                covered += b - max(a, end)
                end, place = b, p
            found.append((self.labels[k], start, end, covered / self.sizes[k]))
        return [(label, a, b, min(1.0, cover)) for label, a, b, cover in found if cover >= LEAST_COVER]


SCHEMA = "key {}, n_words long, phrases array<struct<label: string, start: long>>, spans array<struct<label: string, start: long, end: long, cover: double>>"


def scan_licenses(docs: DataFrame, key: str, text: str = "text", scanner: LicenseScanner | None = None) -> DataFrame:
    """One row per file: key, its number of words, and where phrases and templates stand in it.

    Words are ASCII letters (in lower case), digits and everything beyond ASCII. Starts and ends
    count words from 0. A null text is like an empty one: no words, and two empty lists.
    """
    scanner = scanner or LicenseScanner()
    least = min(LEAST_RUN, *scanner.sizes)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    phrase_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    span_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(len(batch), dtype=np.int64)
            phrases: list[list] = [[] for _ in range(len(batch))]
            runs: list[list] = [[] for _ in range(len(batch))]
            for row, texts in slices(batch.column(1)):
                words = split_words(texts, LETTERS_AND_DIGITS)
                n_words[row : row + len(texts)] = words.counts
                for doc, first, known in _stretches(words.text_of(), *scanner.index.find(words.hashes()), least):
                    p, r = scanner.scan(first - int(words.first[doc]), known)
                    phrases[row + doc] += p
                    runs[row + doc] += r
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_words),
                    pa.array([[{"label": scanner.labels[k], "start": a} for k, a in sorted(x, key=lambda y: y[1])] for x in phrases], phrase_type),
                    pa.array([[{"label": k, "start": a, "end": b, "cover": c} for k, a, b, c in scanner.spans(x)] for x in runs], span_type),
                ],
                ["key", "n_words", "phrases", "spans"],
            )

    return rows.mapInArrow(scan, SCHEMA.format(rows.schema["key"].dataType.simpleString()))


def _stretches(text_of: np.ndarray, at: np.ndarray, number: np.ndarray, least: int) -> Iterator[tuple[int, int, list[int]]]:
    """Unbroken stretches of at least `least` known words: text, first word and the words' numbers.

    Any other word sends the automaton back to its start, so nothing is lost between them.
    """
    if not len(at):
        return
    new = np.flatnonzero((np.diff(at) > 1) | (np.diff(text_of[at]) > 0)) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new, [len(at)]])
    for a, b in zip(first[last - first >= least].tolist(), last[last - first >= least].tolist(), strict=True):
        yield int(text_of[at[a]]), int(at[a]), number[a:b].tolist()
