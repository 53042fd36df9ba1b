"""Byte-level BPE encoding over a trie of distinct words, and decoding."""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import pre_tokenizers

from faregrid.llm.texts import map_texts
from faregrid.sources.tables import read_table

# Scripts up to Cyrillic, whose letters and numbers no later Unicode version changes.
SETTLED = range(0x530)


def _settled_words() -> re.Pattern[str]:
    """How byte-level vocabularies split a text of settled characters into words before merging."""
    letters, numbers = (re.escape("".join(chr(c) for c in SETTLED if unicodedata.category(chr(c))[0] == kind))
                        for kind in "LN")
    spaces = r"\t-\r\x20\x85\xa0"
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


SETTLED_WORDS = _settled_words()
UNSETTLED = re.compile(f"[^{chr(SETTLED[0])}-{chr(SETTLED[-1])}]")
# Texts that share one trie: enough for shared words to pay off, few enough to hold their words.
TEXTS_PER_TRIE = 2000
# Encoded words that a process keeps for later tries before it starts afresh.
KNOWN_WORDS = 300_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable bytes for themselves, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


def split_words(text: str) -> list[str]:
    """The words of a text; the tokenizers library splits other scripts, as it knows its own Unicode version."""
    if UNSETTLED.search(text) is None:
        return SETTLED_WORDS.findall(text)
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return [text[start:end] for _, (start, end) in splitter.pre_tokenize_str(text)]


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file in the JSON format of the tokenizers library."""

    def __init__(self, content: str) -> None:
        loaded, letters = json.loads(content), _byte_letters()
        vocab = loaded["model"]["vocab"]
        self.bytes_of = {number: bytes(letters[c] for c in token) for token, number in vocab.items()}
        self.special = {token["content"]: token["id"] for token in loaded["added_tokens"]}
        self.bytes_of |= {number: text.encode() for text, number in self.special.items()}
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        self.rank = {number: -1 for number in vocab.values()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(loaded["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = rank
            if made not in self.parts:
                self.parts[made], self.rank[made] = pair, rank
        # Only tokens that merging really yields from their own bytes can end a word.
        self.ids: dict[bytes, int] = {}
        for number in sorted(vocab.values(), key=self.rank.__getitem__):
            pair = self.parts.get(number)
            if pair is None and len(self.bytes_of[number]) == 1 or pair and self._reachable(pair, self.rank[number]):
                self.ids[self.bytes_of[number]] = number
        self.follows: dict[tuple[int, int], bool] = {}
        self.packed = {number: number.to_bytes(4, "little") for number in self.bytes_of}
        self.known: dict[str, bytes] = {}

    def _reachable(self, pair: tuple[int, int], rank: int) -> bool:
        return all(self.bytes_of[part] in self.ids for part in pair) and self._stay_apart(*pair, rank)

    def _stay_apart(self, left: int, right: int, before: float) -> bool:
        """Whether no merge ranked below ``before`` joins bytes across the border of two neighbouring tokens.

        Takes back the merges that made the two, latest first. At each step
        the tokens that then touched must have had no earlier merge; of equal
        merges the left one comes first.
        """
        while self.merges.get((left, right), before) >= before:
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                before, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each distinct word, four bytes each.

        The words form a trie. Sorted, they visit it depth first, so only the
        path to the current word is held: ``last[n]`` is the last token of the
        path's first ``n`` bytes. It is computed once for all words below that
        node, and depends only on the last token before it.
        """
        ids, follows = self.ids, self.follows
        encoded, before, last = {}, b"", [-1]
        for data, word in sorted((word.encode(), word) for word in words):
            shared = 0
            for one, other in zip(before, data):
                if one != other:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(data) + 1):
                for start in range(end - 1, -1, -1):
                    token = ids.get(data[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = (last[start], token)
                        apart = follows.get(pair)
                        if apart is None:
                            apart = follows[pair] = self._stay_apart(*pair, float("inf"))
                        if not apart:
                            continue
                    last.append(token)
                    break
            tokens, end = [], len(data)
            while end:
                tokens.append(self.packed[last[end]])
                end -= len(self.bytes_of[last[end]])
            encoded[word] = b"".join(tokens[::-1])
            before = data
        return encoded

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; the strings of special tokens become those tokens."""
        split = []
        for text in texts:
            pieces = self.splitter.split(text) if self.splitter else [text]
            split.append([[piece] if place % 2 else split_words(piece) for place, piece in enumerate(pieces)])
        plain = {word for pieces in split for words in pieces[::2] for word in words}
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known |= {text: self.packed[number] for text, number in self.special.items()}
        self.known |= self.encode_words(plain - self.known.keys())
        for pieces in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chain.from_iterable(pieces))), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """One copy per Python process."""
    return Vocabulary(content)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))


def encode_texts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row's whole text.

    Null and empty texts have no ids; repeated rows are encoded alike; other
    columns are not read. The driver reads the vocabulary file and broadcasts
    its content (a fixed table of a few megabytes).
    """
    content = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    return map_texts(documents, "ids array<int>", lambda texts: [_lists(list(vocabulary(content.value).encode(texts)))],
                     rows=TEXTS_PER_TRIE)


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they decode to, special tokens included; null ids decode to no text."""
    content = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    source = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [vocabulary(content.value).decode(ids.values.to_numpy()) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return source.mapInArrow(run, StructType([*source.schema]).add("text", "string"))


def round_trip(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by commas) and the ``decoded`` text of every row.

    Encodes like ``encode_texts`` and decodes the ids like ``decode_ids``,
    both in one pass of one Python process.
    """
    content = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def read(texts: list[str]) -> list[pa.Array]:
        words = vocabulary(content.value)
        arrays = list(words.encode(texts))
        ids = _lists(arrays)
        written = pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string()))
        return [pa.array(map(len, arrays), pa.int64()), pc.binary_join(written, ","),
                pa.array(map(words.decode, arrays), pa.string())]

    return map_texts(documents, "n_tokens bigint, ids string, decoded string", read, rows=TEXTS_PER_TRIE)


def run_byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
