"""Find licence names and licence texts in documents.

A licence is described by a template: its wording, with markup for what may
differ.  ``[...]`` is wording that may be left out, and ``{n}`` stands for up to n words of any
kind, such as a holder's name.  Everything else is mandatory and must match
word for word; punctuation, line breaks and A-Z case don't matter.

A template becomes a small automaton over words: a chain of the words, with
leaps over what may be missing.  It starts only where its first word stands, so
most documents are passed over quickly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.columns import free_name

# Plain names of licences, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Templates of exact versions and of whole notices, as (label, wording).
TEMPLATES = (
    ("gpl-2.0", "GNU General Public License [as published by the Free Software Foundation] [either] version 2"),
    ("gpl-3.0", "GNU General Public License [as published by the Free Software Foundation] [either] version 3"),
    ("apache-2.0", "Apache License [Version] 2.0"),
    ("cc-by-4.0", "CC BY 4.0"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc-by-nd-4.0", "CC BY-ND 4.0"),
    ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice [(including the next paragraph)] shall be included in all copies or substantial portions of the
        Software. [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {20} BE
        LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
        OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.]"""),
    ("isc", """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution."""),
)

# A-Z to lower case, and every ASCII character but letters and digits to a space.
WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

MARKUP = re.compile(r"\[|\]|\{[0-9]+\}|[^][{}]+")


def words_of(text: str) -> list[bytes]:
    """Words of a text: runs of letters and digits, A-Z in lower case; all beyond ASCII counts as letters."""
    return text.encode("utf-8", "replace").translate(WORDS).split()


class Wording:
    """The automaton of one template: state i is left by the word ``steps[i]`` (None: any word) or by a leap."""

    def __init__(self, label: str, template: str):
        self.label = label
        self.steps: list[bytes | None] = []
        self.leaps: dict[int, list[int]] = defaultdict(list)
        opened = []
        for part in MARKUP.findall(template):
            if part == "[":
                opened.append(len(self.steps))
            elif part == "]" and opened:
                self.leaps[opened.pop()].append(len(self.steps))
            elif part[0] == "{":
                end = len(self.steps) + int(part[1:-1])
                for state in range(len(self.steps), end):
                    self.leaps[state].append(end)
                self.steps += [None] * int(part[1:-1])
            elif part == "]":
                raise ValueError(f"template of {label!r} closes a region that isn't open")
            else:
                self.steps += words_of(part)
        self.start = self._reached([0])
        if opened or self.start != {0} or self.steps[:1] in ([], [None]):
            raise ValueError(f"template of {label!r} must close its regions and begin with a mandatory word")

    def _reached(self, states: Sequence[int]) -> set[int]:
        """``states`` and all that leaps lead to."""
        found, rest = set(), [*states]
        while rest:
            state = rest.pop()
            if state not in found:
                found.add(state)
                rest += self.leaps.get(state, ())
        return found

    def end_of(self, words: Sequence[bytes], at: int) -> int | None:
        """Where the longest match that starts at word ``at`` ends; None without a match."""
        states, found = self.start, None
        while states:
            if len(self.steps) in states:
                found = at
            if at == len(words):
                break
            going = [s + 1 for s in states if s < len(self.steps) and self.steps[s] in (words[at], None)]
            states, at = self._reached(going), at + 1
        return found


def covered(places: Sequence[tuple]) -> int:
    """How many words lie in at least one place; places are (start, end, ...)."""
    total = reached = 0
    for start, end, *_ in sorted(places):
        total += max(end - max(start, reached), 0)
        reached = max(reached, end)
    return total


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``docs`` with the licences found in every whole text.

    Added are ``n_words``; ``places``, each with label, start and end (words,
    counted from 0, end excluded) and whether it is ``named`` by one of
    ``phrases``, overlapping ones included; and ``score``, the share of the
    text's words that lie in such places.  Null and empty texts have no words
    and score 0.  All rows and columns stay; columns with the names of the new
    ones are replaced.
    """
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        starting = defaultdict(list)
        for named, pairs in ((True, [(label, phrase) for phrase, label in phrases.items()]), (False, templates)):
            for label, template in pairs:
                wording = Wording(label, template)
                starting[wording.steps[0]].append((named, wording))
        for batch in batches:
            rows = []
            for text in batch:
                words = words_of(text or "")
                places = [(at, end, wording.label, named) for at, word in enumerate(words) if word in starting
                          for named, wording in starting[word] if (end := wording.end_of(words, at))]
                rows.append((len(words), places, covered(places) / max(len(words), 1)))
            yield pd.DataFrame(rows, columns=["n_words", "places", "score"])

    once = F.pandas_udf(scan, "n_words long, places array<struct<start:int,end:int,label:string,named:boolean>>, score double").asNondeterministic()
    name = free_name(docs, "scan")
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "places", "score")]
    return docs.withColumn(name, once(docs["text"])).select(*kept, f"{name}.*")
