"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from faregrid.llm.bpe import decode_ids, encode_texts, round_trip


def test_same_ids_as_the_library_and_exact_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    random.seed(2)
    pieces = ["a", "aa", "the", "<|endoftext|>", "<|end", " ", "  ", "\n", "'s", "'LL", "é", "日本", "😀", "²", "!!", "\x85",
              "aaaaaaa", "https://", "́", "=====", "\x00", "straße"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 25))) for _ in range(3000)] + ["word " * 50_000, None]
    frame = spark.createDataFrame([(key, text, 1) for key, text in enumerate(texts)], "doc_id long, text string, ids int")
    for row in decode_ids(encode_texts(frame, path), path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids and row["text"] == text
    for row in round_trip(frame, path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids"]) == (len(ids), ",".join(map(str, ids)))
        assert row["decoded"] == (texts[row["doc_id"]] or "")
    assert round_trip(frame.limit(0), path).count() == 0
