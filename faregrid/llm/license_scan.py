"""Licence notices in texts, matched by token automata compiled from templates with markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.texts import map_texts
from faregrid.sources.tables import read_table

# Digits, lower-case letters and everything outside ASCII.
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Names of licences, wherever their words stand together.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Parts of the BSD licences. Conditions may be numbered; names of holders are replaceable.
BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met <<any 1>> redistributions of source code must retain the above copyright notice this "
    "list of conditions and the following disclaimer <<any 1>> redistributions in binary form must reproduce the above "
    "copyright notice this list of conditions and the following disclaimer in the documentation and or other materials "
    "provided with the distribution ")
BSD_ENDORSEMENT = (
    "<<any 1>> neither the name of <<any 10>> nor the names of <<any 2>> contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission ")
BSD_DISCLAIMER = (
    "this software is provided by <<any 10>> <<any 2>> and any express or implied warranties including but not limited to "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
    "<<any 10>> be liable for any direct indirect incidental special exemplary or consequential damages including but not "
    "limited to procurement of substitute goods or services loss of use data or profits or business interruption however "
    "caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
    "arising in any way out of the use of this software even if advised of the possibility of such damage")
# Notices. ``<<optional>>...<<end>>`` may be absent, ``<<any N>>`` stands for up to N words,
# and all other wording is mandatory.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license <<any 1>> version 2 0",
    "gpl-2.0": "under the <<optional>>terms of the<<end>> gnu general public license <<any 6>> version 2",
    "gpl-3.0": "under the <<optional>>terms of the<<end>> gnu general public license <<any 6>> version 3",
    "mit-notice": "released under the <<optional>>terms of the<<end>> mit license",
    "cc-by-4.0": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by 4 0",
    "cc-by-sa-4.0": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by sa 4 0",
    "cc-by-nc-4.0": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by nc 4 0",
    # Whole licences. Quoted words keep their quotation marks if these are not ASCII, so they are replaceable.
    "mit-text":
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the <<any 1>> to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice <<optional>>including the next paragraph<<end>> shall be "
        "included in all copies or substantial portions of the software "
        "the software is provided <<any 2>> without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and <<any 2>> in no event shall the "
        "<<any 8>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
        "arising from out of or in connection with the software or the use or other dealings in the software",
    "isc-text":
        "permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose with or without "
        "fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies "
        "the software is provided <<any 2>> and <<any 8>> disclaims all warranties with regard to this software including "
        "all implied warranties of merchantability and fitness in no event shall <<any 8>> be liable for any special "
        "direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
        "whether in an action of contract negligence or other tortious action arising out of or in connection with the use "
        "or performance of this software",
    "bsd-2-clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER,
}


@dataclass
class TokenAutomaton:
    """Reads words; a template is accepted wherever its last word falls.

    ``moves[place]`` maps a word, or None for any word, to later places. The
    sets of places that texts reach become numbered states as they occur, so
    reading a known state and word is one look-up.
    """

    moves: list[dict[str | None, set[int]]] = field(default_factory=lambda: [{}])
    accepts: dict[int, str] = field(default_factory=dict)
    states: list[frozenset[int]] = field(default_factory=lambda: [frozenset()])
    numbers: dict[frozenset[int], int] = field(default_factory=lambda: {frozenset(): 0})
    steps: list[dict[str, int]] = field(default_factory=lambda: [{}])
    words: set[str] = field(default_factory=set)

    def add(self, template: str, label: str) -> None:
        """Compile one template; ``ends`` are the places that the wording so far may have reached."""
        ends, before_optional = {0}, set()
        for mark, word in re.findall(r"<<(.+?)>>|([^\s<]+)", template):
            if mark == "optional":
                before_optional = set(ends)
            elif mark == "end":
                ends |= before_optional
            elif mark:
                for _ in range(int(mark.removeprefix("any "))):
                    ends |= {self._place(ends, None)}
            else:
                ends = {self._place(ends, word)}
                self.words.add(word)
        for place in ends:
            self.accepts[place] = label

    def _place(self, after: set[int], word: str | None) -> int:
        self.moves.append({})
        for place in after:
            self.moves[place].setdefault(word, set()).add(len(self.moves) - 1)
        return len(self.moves) - 1

    def step(self, state: int, word: str) -> int:
        """The state after ``word``; a template may also begin at any word."""
        word = word if word in self.words else ""
        after = self.steps[state].get(word)
        if after is None:
            reached = frozenset(end for place in self.states[state] | {0} for kind in (word, None)
                                for end in self.moves[place].get(kind, ()))
            if reached not in self.numbers:
                self.numbers[reached] = len(self.states)
                self.states.append(reached)
                self.steps.append({})
            after = self.steps[state][word] = self.numbers[reached]
        return after

    def matches(self, words: list[str]) -> list[tuple[str, int]]:
        """``(label, place of the last word)`` of every accepted template."""
        found, state, steps, known = [], 0, self.steps, self.words
        for place, word in enumerate(words):
            if not state and word not in known:
                continue
            state = steps[state].get(word) or self.step(state, word)
            if state:
                found += [(self.accepts[end], place) for end in self.states[state] if end in self.accepts]
        return found


def license_automaton(names: dict[str, str], templates: dict[str, str]) -> TokenAutomaton:
    """Names and notices in one automaton; the phrases of ``names`` keep their wording as label."""
    automaton = TokenAutomaton()
    for phrase in names:
        automaton.add(phrase, phrase)
    for label, template in templates.items():
        automaton.add(template, label)
    return automaton


def find_licenses(documents: DataFrame, names: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """Words, licence names and accepted notices in every row's whole text.

    ``names`` holds ``(label, first_word, last_word)`` per place of a licence
    name (the words counted from 0), ``notices`` the distinct labels of
    accepted templates. Null and empty texts have no words and empty lists;
    repeated rows are scanned alike; other columns are not read.
    """
    names = NAMES if names is None else names
    automaton = license_automaton(names, TEMPLATES if templates is None else templates)
    lengths = {phrase: len(phrase.split()) for phrase in names}
    place_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]))

    def read(texts: list[str]) -> list[pa.Array]:
        counts, places, notices = [], [], []
        for text in texts:
            words = WORDS.findall(text.encode().lower().decode())  # bytes lower-case A-Z alone
            found = automaton.matches(words)
            counts.append(len(words))
            places.append([{"label": names[label], "first_word": end - lengths[label] + 1, "last_word": end}
                           for label, end in found if label in names])
            notices.append(sorted({label for label, _ in found if label not in names}))
        return [pa.array(counts, pa.int64()), pa.array(places, place_type), pa.array(notices, pa.list_(pa.string()))]

    return map_texts(documents, "n_words bigint, names array<struct<label: string, first_word: bigint, "
                                "last_word: bigint>>, notices array<string>", read)


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices per document.

    ``score`` is 1 where the whole mandatory wording of a notice stands, 0.5
    where only a licence is named, and 0 elsewhere.
    """
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    base = F.array_distinct("names.label")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.first_word").alias("first_word"), F.array_max("names.first_word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "notices")), ",").alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("names") > 0, 0.5).otherwise(0.0).alias("score"))
