"""Secret, licence and personal-data scans against plain regular expressions. All values are made up for the tests."""

from __future__ import annotations

import random
import re

from faregrid.llm import license_scan, pii, secret_scan
from faregrid.llm.texts import span_list

ODD_ROWS = [(1, None), (1, None), (None, "token=abcdef12"), (2, ""), (3, "a" * 100_000), (4, "7" * 30_000)]


def _frame(spark, texts):
    """Texts by id, with extra columns named like the operators' own."""
    rows = list(enumerate(texts, 10)) + ODD_ROWS
    return spark.createDataFrame([(key, text, "x", 1) for key, text in rows],
                                 "doc_id long, text string, spans string, n_words int"), rows


def _texts(pieces, count=1500):
    random.seed(11)
    return ["".join(random.choices(pieces, k=random.randint(1, 14))) for _ in range(count)]


def _joined(found):
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def _secrets(text):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return _joined(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_match_regular_expressions(spark):
    pieces = ["token", "TOKEN", "=", ":", " ", '"', "abc", "secret", "api_key", "passwd", "é", "AKIA", "ABCD1234EF",
              "deadbeef", "0011223344", "\n", "-", "ghp_", "😀"]
    frame, rows = _frame(spark, _texts(pieces))
    found = secret_scan.find_secrets(frame).select("doc_id", span_list("spans", ["assign", "access", "hex"])).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((key, _secrets(text or ""))) for key, text in rows)


def test_issued_tokens():
    scanner = secret_scan.Scanner(secret_scan.ISSUED_RULES)
    text = "ü ghp_" + "a1" * 18 + " -----BEGIN RSA PRIVATE KEY-----"
    assert scanner.spans(text) == [("github", 2, 42), ("pem", 43, 74)]


def _luhn(digits):
    values = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def _personal(text):
    found = [(m.start(), 0, m.end(), "email")
             for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if "@" in text else []
    for match in re.finditer(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end(), "ip"))
    for place, kind, pattern, least, most in ((2, "card", r"[0-9]([\x20-]?[0-9])+", 12, 19),
                                              (3, "phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((match.start(), place, match.end(), kind))
    return _joined(found)


def test_personal_data_matches_regular_expressions(spark):
    pieces = ["a", "b.c", "@", ".", "12", "255", ".3.4.5", "256", "4111111111111111", "4111 1111 1111 1111", "-", " ",
              "+1 (555) 123-4567", "é", "😀", "x@y.z", "+", "0", "call 555-123-4567"]
    frame, rows = _frame(spark, _texts(pieces))
    found = pii.find_personal_data(frame).select("doc_id", span_list("spans", pii.BASE_KINDS)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((key, _personal(text or ""))) for key, text in rows)


def test_no_rows_no_personal_data(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_licence_templates(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "the mit license; MIT License", "under CC BY 4.0",
             "under the terms of the GNU General Public License as published, version 3", "apache software license"]
    frame, _ = _frame(spark, texts)
    found = {row["doc_id"]: row for row in license_scan.find_licenses(frame).collect()}
    names = {key: [(place["label"], place["first_word"]) for place in row["names"]] for key, row in found.items()}
    assert [names[key] for key in range(10, 15)] == [[("apache", 3)], [("mit", 1), ("mit", 3)], [("cc-by", 1)],
                                                     [("gpl", 5)], []]
    assert [found[key]["notices"] for key in range(10, 15)] == [["apache-2.0"], [], [], ["gpl-3.0"], []]
    assert found[1]["n_words"] == 0 and found[3]["n_words"] == 1
