"""Whole licence texts against templates, and templates against plain regular expressions."""

from __future__ import annotations

import random
import re

import pytest

from faregrid.llm import license_scan

MIT = """Copyright (c) 2024 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the “Software”), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
""" + ENDORSEMENT + """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
TEXTS = {"mit-text": MIT, "bsd-3-clause": BSD, "bsd-2-clause": BSD.replace(ENDORSEMENT, ""), "isc-text": ISC}


def _words(text):
    return license_scan.WORDS.findall(text.lower())


def _labels(automaton, words):
    return sorted({label for label, _ in automaton.matches(words)})


def _expression(template):
    """The template as a regular expression over words that each end in a space."""
    parts = re.findall(r"<<(.+?)>>|([^\s<]+)", template)
    return re.compile("(?<![^ ])" + "".join(
        re.escape(word) + " " if word else "(?:" if mark == "optional" else ")?" if mark == "end"
        else f"(?:[^ ]+ ){{0,{mark.split()[1]}}}" for mark, word in parts))


@pytest.mark.parametrize("label", TEXTS)
def test_whole_licences_and_altered_ones(label):
    automaton = license_scan.license_automaton({}, license_scan.TEMPLATES)
    words = _words(TEXTS[label])
    assert _labels(automaton, ["before", *words, "after"]) == [label]
    assert _labels(automaton, words[:len(words) // 2]) == []
    # Conditions altered for the test.
    altered = {"mit-text": ("shall be", "need not be"), "isc-text": ("appear in all", "appear in some")}
    old, new = altered.get(label, ("must retain", "may drop"))
    assert old in TEXTS[label] and _labels(automaton, _words(TEXTS[label].replace(old, new))) == []


def test_automaton_matches_regular_expressions():
    automaton = license_scan.license_automaton({}, license_scan.TEMPLATES)
    expressions = {label: _expression(template) for label, template in license_scan.TEMPLATES.items()}
    notices = ["licensed under the apache license version 2 0", "licensed under a creative commons cc by sa 4 0",
               "under the terms of the gnu general public license as published version 3", "released under the mit license"]
    random.seed(5)
    found = 0
    for _ in range(600):
        words = " ".join(random.choices([*notices, *(" ".join(_words(text)) for text in TEXTS.values())], k=2)).split()
        for _ in range(random.choice([0, 1, 1, 2])):
            place = random.randrange(len(words))
            words[place:place + random.choice([0, 1])] = random.choice([[], ["the"], ["software"], [random.choice(words)]])
        text = " ".join(words) + " "
        expected = sorted(label for label, expression in expressions.items() if expression.search(text))
        assert _labels(automaton, words) == expected
        found += len(expected)
    assert found > 300


def test_no_rows_no_licences(spark):
    assert license_scan.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
