"""Quality measures against a plain count, and chat examples read back exactly. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from faregrid.llm.chat_format import format_conversations, read_back
from faregrid.llm.line_quality import measure_documents


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[n:n + 8]) for n in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {n + k for n, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_counts(spark):
    random.seed(4)
    texts = ["".join(random.choices(["a ", "b ", "c\n", "\t", "é# ", "d. ", "\n", "| "], k=random.randint(0, 90)))
             for _ in range(800)] + [None, "", "x" * 100_000]
    frame = spark.createDataFrame([(key, text, 1) for key, text in enumerate(texts)], "doc_id long, text string, kept int")
    found = measure_documents(frame).select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words", "base_failed").collect()
    for key, *measures, failed in found:
        expected = _measures(texts[key] or "")
        assert tuple(measures) == expected
        assert failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_documents_that_lose_most_lines_go(spark):
    good = "\n".join(f"Sentence number {n} says something of its own." for n in range(9))
    menu = "\n".join("Home | News | Sport | Weather | Contact us" for _ in range(3)) + "\nOnly this line says something."
    rows = [(1, good + "\nAll rights reserved."), (2, "\n".join(f"{menu} {n}" for n in range(5)))]
    found = {row["document"]["doc_id"]: row for row in measure_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["kept"] and found[1]["cleaned"] == good and not found[2]["kept"]


def test_long_lines_may_mention_boilerplate(spark):
    article = " ".join(f"Sentence number {n} says something of its own." for n in range(30))
    links = " ".join(f"Click here for offer {n}, or read our privacy policy." for n in range(30))
    rows = [(1, f"{article} The privacy policy changed."), (2, links), (3, f"{article}\nSee our privacy policy.")]
    found = {row["document"]["doc_id"]: row for row in measure_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["kept"] and found[1]["cleaned"] == rows[0][1]
    assert found[2]["cleaned"] == "" and found[3]["cleaned"] == article


def test_examples_give_every_turn_back(spark):
    control = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|says|>x", "$1 \\", "a\nb", "", None, "<|begin|>user"]
    random.seed(6)
    rows = [(conversation, turn, random.choice(["user", "assistant", "system", None]), random.choice(control))
            for conversation in range(80) for turn in range(conversation % 7 + 1)]
    examples = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row["conv_id"]: row for row in read_back(examples).collect()}
    for conversation in range(80):
        turns = [(role or "", text or "") for key, _, role, text in rows if key == conversation]
        assert [tuple(turn) for turn in found[conversation]["turns"]] == turns
        assert found[conversation]["loss_text"] == "".join(text for role, text in turns if role == "assistant")
    replies = sum(role == "assistant" for _, _, role, _ in rows)
    assert examples.filter("loss_end > loss_start").count() <= replies <= examples.count()
