"""Secrets in texts, found by one automaton that holds the rules of every kind."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.automaton import byte_set, compile_patterns
from faregrid.llm.texts import ARROW_SPANS, SPANS_TYPE, count_kind, map_texts, span_list
from faregrid.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A secret begins with ``opening`` and runs on through all ``tail`` characters, ``least`` of them or more.

    An opening is complete at its first possible end, and openings of one
    rule that begin earlier are complete earlier.
    """

    kind: str
    opening: str
    tail: str
    least: int
    ignore_case: bool = False


# Assigned passwords and keys, cloud access ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]""",
         r"[A-Za-z0-9+/_.=-]", 5, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]", r"[A-Z0-9]", 15),
    Rule("hex", r"[0-9a-f]{24}", r"[0-9a-f]", 0),
)
# Tokens whose issuers give them a fixed prefix, and the header of a private key.
ISSUED_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]", r"[A-Za-z0-9]", 35),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]", r"[A-Za-z0-9-]", 9),
    Rule("pem", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-", r"-", 4),
)


class Scanner:
    """The compiled rules: one forward automaton for all, one backward automaton each for where an opening began."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.forward = compile_patterns([(rule.opening, rule.ignore_case) for rule in rules])
        self.backward = [compile_patterns([(rule.opening, rule.ignore_case)], anywhere=False, backwards=True)
                         for rule in rules]
        self.tails = [byte_set(rule.tail, rule.ignore_case) for rule in rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in code points, by start, then in the order of the rules.

        Matches of one kind are leftmost and do not overlap; one that is too
        short is dropped and its characters are not tried again.
        """
        data = text.encode()
        found = sorted(self._matches(data), key=lambda match: (match[1], match[0]))
        result, place, points = [], 0, 0
        for rule, start, end in found:
            points, place = points + len(data[place:start].decode()), start
            result.append((self.rules[rule].kind, points, points + len(data[start:end].decode())))
        return result

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        machine = self.forward
        table, accepting, state = machine.table, machine.accepting, machine.start
        taken = [0] * len(self.rules)
        for place, code in enumerate(data.translate(machine.classes)):
            state = table[state + code]
            if state >= accepting:
                for rule in machine.labels[state]:
                    if place < taken[rule]:
                        continue
                    start = self._begin(data, rule, place + 1, taken[rule])
                    if start is None:
                        continue
                    end, tail = place + 1, self.tails[rule]
                    while end < len(data) and data[end] in tail:
                        end += 1
                    taken[rule] = end
                    if end - place - 1 >= self.rules[rule].least:
                        yield rule, start, end

    def _begin(self, data: bytes, rule: int, end: int, floor: int) -> int | None:
        """The first byte of the longest opening that ends before ``end`` and begins at ``floor`` or later."""
        machine, found = self.backward[rule], None
        state = machine.start
        for place in range(end - 1, floor - 1, -1):
            state = machine.table[state + machine.classes[data[place]]]
            if state == machine.dead:
                break
            if state >= machine.accepting:
                found = place
        return found


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + ISSUED_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of the secrets in every row's whole text.

    Null and empty texts have no spans, repeated rows are scanned alike, and
    other columns are not read. No shuffle: each text is scanned in its task.
    """
    scanner = Scanner(rules)

    def read(texts: list[str]) -> list[pa.Array]:
        return [pa.array([[dict(zip(("kind", "start", "end"), span)) for span in scanner.spans(text)]
                          for text in texts], ARROW_SPANS)]

    return map_texts(documents, f"spans {SPANS_TYPE}", read)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts and digest of the base kinds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    return found.select("doc_id", *[count_kind("spans", kind).alias(f"n_{kind}") for kind in kinds],
                        F.sha2(span_list("spans", kinds), 256).alias("base_sha256"), span_list("spans").alias("spans"))
