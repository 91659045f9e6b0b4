"""Finding licence wording by token automata compiled from marked-up templates.

A template is plain wording with two kinds of markup: ``[[words]]`` may be missing, and
``{{3}}`` stands for up to that many words of any kind, such as a name or a year. Each
template becomes an automaton over words. It accepts a place in a text if all mandatory
words stand there, in order and with nothing else between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sevkit.llm import textbuf
from sevkit.session import ship_package

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording that tells a version or quotes a licence's own terms, and its labels.
TEMPLATES = {
    "gnu general public license [[as published by the free software foundation either]] version 2": "gpl-2",
    "gnu general public license [[as published by the free software foundation either]] version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "apache license version 2 [[0]]": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution [[{{1}}]] [[{{1}}]] [[international]] license": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license [[v]] {{2}}": "mpl",
}

#: Markup and words of a template; punctuation does not count.
_PARTS = r"\[\[|\]\]|\{\{\d+\}\}|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FOUND = "n_words bigint, matches array<struct<label:string,first:bigint,last:bigint>>"
_MATCH_TYPE = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))


@dataclass
class Automaton:
    """States of all templates: ``steps`` by word, ``any_word`` by whatever word, ``free`` without one."""

    words: dict[str, int] = field(default_factory=dict)
    steps: list[dict[int, int]] = field(default_factory=list)
    any_word: list[int | None] = field(default_factory=list)
    free: list[set[int]] = field(default_factory=list)
    labels: dict[int, str] = field(default_factory=dict)
    starts: list[int] = field(default_factory=list)

    def state(self) -> int:
        self.steps.append({})
        self.any_word.append(None)
        self.free.append(set())
        return len(self.steps) - 1

    def add(self, template: str, label: str) -> None:
        at = self.state()
        self.starts.append(at)
        opened: list[int] = []
        for part in re.findall(_PARTS, template.lower()):
            if part == "[[":
                opened.append(at)
            elif part == "]]":
                self.free[opened.pop()].add(at)
            elif part.startswith("{{"):
                skipped = []
                for _ in range(int(part[2:-2])):
                    skipped.append(at)
                    self.any_word[at] = self.state()
                    at = self.any_word[at]
                for state in skipped:
                    self.free[state].add(at)
            else:
                next_ = self.state()
                self.steps[at][self.words.setdefault(part, len(self.words) + 1)] = next_
                at = next_
        self.labels[at] = label

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that follow them without a word."""
        todo, seen = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()] - seen:
                seen.add(state)
                todo.append(state)
        return seen

    def accept(self, tokens: Sequence[int], at: int, end: int) -> dict[str, int]:
        """The labels of the templates that match from ``at`` on, each with the end of its longest match."""
        found, states = {}, self.reach(set(self.starts))
        while True:
            found.update({self.labels[s]: at for s in states if s in self.labels})
            if at == end:
                return found
            token = int(tokens[at])
            after = {self.steps[s][token] for s in states if token in self.steps[s]}
            after |= {self.any_word[s] for s in states if self.any_word[s] is not None}
            if not after:
                return found
            states, at = self.reach(after), at + 1

    def first_words(self) -> list[int]:
        return sorted({token for s in self.reach(set(self.starts)) for token in self.steps[s]})


def compile_templates(templates: Mapping[str, str]) -> Automaton:
    """One automaton for all ``templates`` (wording to label). Each must begin with a word, which may be
    part of an optional region, and hold a mandatory one."""
    automaton = Automaton()
    for template, label in templates.items():
        automaton.add(template, label)
        first = automaton.reach({automaton.starts[-1]})
        if any(automaton.any_word[s] is not None or s in automaton.labels for s in first):
            raise ValueError(f"a template must begin with a word and hold a mandatory one: {template!r}")
    return automaton


def _hash_words(words: Sequence[str]) -> np.ndarray:
    data, offsets = textbuf.buffers(pa.array(words, pa.string()))
    return textbuf.span_hashes(textbuf.prefix_sums(data), offsets[:-1], offsets[1:])


def find_licenses(
    docs: DataFrame, templates: Mapping[str, str], keep: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` of each row with n_words and matches (label, first, last): the words
    [first, last) that a template accepts, counted from 0. Of matches of one label that end together, the longest counts.

    Words are runs of ASCII letters and digits, in lower case, and of all non-ASCII characters.
    Null and empty texts have no words and no matches. Columns of ``docs`` with these two names give way.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in keep if c not in ("n_words", "matches")]
    automaton = compile_templates(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _hash_words(list(automaton.words))
        order = np.argsort(hashes)
        ids, hashes = np.array(list(automaton.words.values()))[order], hashes[order]
        begin = np.zeros(len(ids) + 1, bool)
        begin[automaton.first_words()] = True
        for batch in batches:
            data, offsets = textbuf.buffers(batch.column(text_col))
            counts, matches = [], []
            for first, last in textbuf.slices(offsets):
                part = textbuf.LOWER[data[offsets[first] : offsets[last]]]
                starts, ends, heads = textbuf.word_bounds(part, offsets[first : last + 1] - offsets[first], textbuf.ALPHANUMERIC)
                words = textbuf.span_hashes(textbuf.prefix_sums(part), starts, ends)
                near = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                tokens = np.where(hashes[near] == words, ids[near], 0)  # 0: a word in no template
                own = [[] for _ in range(last - first)]
                ends_of = [{} for _ in own]  # by text: the furthest end of each label
                for at in np.flatnonzero(begin[tokens]):
                    k = int(np.searchsorted(heads, at, side="right")) - 1
                    for label, end in automaton.accept(tokens, int(at), int(heads[k + 1])).items():
                        if end > ends_of[k].get(label, 0):
                            ends_of[k][label] = end
                            own[k].append({"label": label, "first": int(at - heads[k]), "last": int(end - heads[k])})
                counts.append(np.diff(heads))
                matches += own
            columns = {c: batch.column(c) for c in keep}
            columns["n_words"] = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            columns["matches"] = pa.array(matches, _MATCH_TYPE)
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*(docs.schema[c] for c in keep), *T.DataType.fromDDL(_FOUND)])
    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(scan, schema)
