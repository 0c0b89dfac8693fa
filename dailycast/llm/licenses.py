"""License scan: match license notices written as templates with optional and replaceable regions.

A template is plain wording with two kinds of markup. ``[[ ... ]]`` encloses words that
may be missing, and ``{{2..20}}`` stands for 2 to 20 words of any kind, such as a
copyright holder. Each template is compiled into an automaton over words; a text matches
where its mandatory wording stands word for word.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import read_table, search_words, with_text_columns

#: Phrases that name a license, and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices and license texts by label; labels may repeat for different wordings.
TEMPLATES = [
    (
        "gpl-notice",
        "this {{1..3}} is licensed under the [[terms of the]] gnu general public license [[version {{1..2}}]]",
    ),
    (
        "gpl-notice",
        "{{1..3}} is free software [[you can]] redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version {{1..2}} of the license or "
        "at your option any later version",
    ),
    (
        "apache-2.0",
        "licensed under the apache license version 2.0 [[the license]] [[you may not use this file except in "
        "compliance with the license]]",
    ),
    ("cc-by-nc-4.0", "licensed under [[a]] [[the]] cc by nc 4.0 [[international]] [[license]]"),
    ("cc-by-sa-4.0", "licensed under [[a]] [[the]] cc by sa 4.0 [[international]] [[license]]"),
    ("cc-by-4.0", "licensed under [[a]] [[the]] cc by 4.0 [[international]] [[license]]"),
    ("mit-notice", "[[this {{1..3}} is]] released under the [[terms of the]] mit license"),
    (
        "mit-text",
        "[[copyright {{1..20}}]] permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software without restriction "
        "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so subject to the "
        "following conditions the above copyright notice and this permission notice [[including the next paragraph]] "
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "bsd-text",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met [[1]] redistributions of source code must retain the above copyright notice "
        "this list of conditions and the following disclaimer",
    ),
    (
        "isc-text",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
]


class TokenAutomaton:
    """Non-deterministic automaton of one template; state ``i`` waits for element ``i``."""

    def __init__(self, template: str) -> None:
        #: Words to read, None for any word; and the states that may follow each state without reading.
        self.reads: list[bytes | None] = []
        self.skips: dict[int, set[int]] = {}
        opened: list[int] = []
        literal: list[bytes] = []
        literals: list[list[bytes]] = [literal]
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\.\.\d+\}\}|[^\[\]{}]+", template):
            if part == "[[":
                opened.append(len(self.reads))
            elif part == "]]":
                self.skips.setdefault(opened.pop(), set()).add(len(self.reads))
            elif part.startswith("{{"):
                least, most = map(int, part[2:-2].split(".."))
                end = len(self.reads) + most
                for state in range(len(self.reads) + least, end):
                    self.skips.setdefault(state, set()).add(end)
                self.reads += [None] * most
            else:
                words = search_words(part.encode())
                self.reads += words
                if not opened:
                    literal += words
                    continue
            if literal:
                literal = []
                literals.append(literal)
        self.final = len(self.reads)
        #: The longest stretch of mandatory words; a text without it cannot match.
        self.anchor = b" " + b" ".join(max(literals, key=len)) + b" "
        self.first = self.closure({0})
        firsts = {self.reads[s] for s in self.first if s < self.final}
        self.opening = None if None in firsts else firsts

    def closure(self, states: set[int]) -> set[int]:
        """``states`` and all that follow them without reading a word."""
        todo, out = list(states), set(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in out:
                    out.add(state)
                    todo.append(state)
        return out

    def match(self, words: list[bytes], first: int) -> int | None:
        """The end of the longest match that starts at word ``first``."""
        states, end = self.first, None
        for i in range(first, len(words) + 1):
            if self.final in states:
                end = i
            if i == len(words):
                break
            word = words[i]
            states = self.closure({s + 1 for s in states if s < self.final and self.reads[s] in (None, word)})
            if not states:
                break
        return end

    def find(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Matches from left to right that don't overlap."""
        out, i = [], 0
        while i < len(words):
            end = self.match(words, i) if self.opening is None or words[i] in self.opening else None
            if end is not None and end > i:
                out.append((i, end))
                i = end
            else:
                i += 1
        return out


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every word position at which ``phrase`` starts."""
    out, i = [], -1
    while True:
        try:
            i = words.index(phrase[0], i + 1)
        except ValueError:
            return out
        if words[i : i + len(phrase)] == phrase:
            out.append(i)


def scan_licenses(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with the license phrases and notices found in each whole ``text``.

    Adds ``n_words``, ``phrase_starts`` (array of word positions), ``phrase_labels`` and ``notices``
    (label, first word, end). A null or empty text has none of them.
    """
    outputs = (
        "n_words bigint, phrase_starts array<int>, phrase_labels array<string>, "
        "notices array<struct<label:string,first:int,end:int>>"
    )

    def start():
        phrases = [(p.encode().split(), b" " + p.encode() + b" ", label) for p, label in PHRASES.items()]
        automata = [(label, TokenAutomaton(template)) for label, template in TEMPLATES]

        def compute(text):
            words = search_words(text)
            joined = b" " + b" ".join(words) + b" "
            starts, labels, notices = [], set(), []
            for phrase, spaced, label in phrases:
                if spaced in joined:
                    starts += phrase_places(words, phrase)
                    labels.add(label)
            for label, automaton in automata:
                if automaton.anchor in joined:
                    notices += [{"label": label, "first": a, "end": b} for a, b in automaton.find(words)]
            return len(words), sorted(starts), sorted(labels), notices

        return compute

    return with_text_columns(docs, outputs, start, drop=() if keep_text else ("text",))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places and labels of license phrases, and all labels with those of whole notices.

    The score is 1 where a whole notice matches, 0.5 where only a phrase names a license, else 0.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    starts, noticed = F.col("phrase_starts").cast("array<bigint>"), F.size("notices") > 0
    labels = F.array_sort(F.array_union("phrase_labels", F.col("notices.label")))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("bigint").alias("n_base"),
        F.try_element_at(starts, F.lit(1)).alias("first_word"),
        F.try_element_at(starts, F.lit(-1)).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(noticed, 1.0).when(F.size(starts) > 0, 0.5).otherwise(0.0).alias("score"),
    )
