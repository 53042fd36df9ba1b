"""Names, addresses and organisations in labelled sentences. All people, places and firms are made up for the tests."""

from __future__ import annotations

import itertools

from faregrid.llm import pii

PEOPLE = ["Anna Keller", "Thomas B. Reed", "Oluwaseun Adeyemi", "Maria Lopez-Garcia", "Zofia Nowak", "Robert Finch", "Élodie Marchand"]
ADDRESSES = ["12 Oak Hill Road", "4 Mill Lane", "1850 Sunset Boulevard"]
FIRMS = ["Norwind Systems GmbH", "Harrow & Pike Ltd", "Eastvale University"]
# Capitalised words that name nobody.
OTHERS = ["United States", "Machine Learning", "New Orleans", "World War", "Open Source", "Monday Morning", "Lake Superior"]
PERSON_FRAMES = ["we met Dr. {} there", "my name is {} and", "yours sincerely, {}", "Contact {} for more", "written by {}."]
OTHER_FRAMES = ["we went to the {} again", "all about {} today", "the history of {} is long", "{} is what counts"]


def _cases():
    for frame, name in itertools.product(PERSON_FRAMES, PEOPLE):
        yield frame, name, "person"
    for place in ADDRESSES:
        yield "she lives at {} now", place, "address"
    for firm in FIRMS:
        yield "he works for {} now", firm, "organisation"
    for frame, name in itertools.product(OTHER_FRAMES, OTHERS):
        yield frame, name, None


def test_precision_and_recall(spark):
    cases = list(_cases())
    documents = spark.createDataFrame([(n, frame.format(name)) for n, (frame, name, _) in enumerate(cases)], "doc_id long, text string")
    expected = {(n, kind, frame.index("{"), frame.index("{") + len(name)) for n, (frame, name, kind) in enumerate(cases) if kind}
    found = {(row["doc_id"], span["kind"], span["start"], span["end"])
             for row in pii.find_personal_data(documents).collect() for span in row["spans"]}
    assert len(found & expected) >= 0.9 * len(expected), sorted(expected - found)
    assert len(found & expected) >= 0.9 * len(found), sorted(found - expected)
