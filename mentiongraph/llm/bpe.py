"""Byte-pair encoding and decoding of whole texts.

A text is cut into words, and the ids of a word depend on nothing but the word. So each distinct
word is encoded once and then looked up. New words of one length are merged together as the rows of
a contiguous array: one array holds the parts of each word, a second the ranks of adjacent pairs.
Every step finds the lowest rank in each row, deletes that boundary and refreshes the ranks of the
two pairs beside it. Rows lose one part per step, so the arrays stay rectangular. A word too long
for that is merged with a heap of its pairs.

The vocabulary is a ``tokenizers`` JSON file with word-end suffixes, such as ``word_bpe_49k.json``.
Results equal those of that library with ``add_special_tokens=False``, except that letters newer
than Python's Unicode tables count as symbols.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow import text_udf

VOCABULARY_FILE = "word_bpe_49k.json"

#: Python splits texts at these too, though Unicode does not call them white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile("[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in _SEPARATORS) + "]+")
#: Contractions, runs of letters, single digits and runs of other characters. Python's classes count
#: number signs such as ² as letters; ``_digits_apart`` parts them.
_WORDS = re.compile(r"[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d|\d|[\W_]+")

_NO_RANK = np.int32(2**31 - 1)
#: Words of more bytes than this are merged with a heap.
_SHORT_WORD = 64
#: Distinct words kept in a Python worker, about 200 bytes each.
_MOST_WORDS = 500_000
#: Characters of text whose new words are merged together.
_CHUNK_CHARS = 4_000_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _digits_apart(word: str) -> list[str]:
    """``word`` cut around each of its number signs."""
    if word.isalpha():
        return [word]
    runs: list[str] = []
    joins = False
    for c in word:
        number = unicodedata.category(c)[0] == "N"
        if joins and not number:
            runs[-1] += c
        else:
            runs.append(c)
        joins = not number
    return runs


class WordBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max(chain(vocab.values(), self.specials.values())))
        for token, number in chain(vocab.items(), self.specials.items()):
            self.tokens[number] = token
        self._size = len(self.tokens)
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        letters = _byte_letters()
        self._inner = np.array([vocab[c] for c in letters], dtype=np.int32)
        self._last = np.array([vocab[c + suffix] for c in letters], dtype=np.int32)
        pairs = np.array([vocab[a] * self._size + vocab[b] for a, b in model["merges"]], dtype=np.int64)
        self._merged = np.array([vocab[a + b] for a, b in model["merges"]], dtype=np.int32)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], order.astype(np.int32)
        self._words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        start = size = 0
        for stop, text in enumerate(texts, 1):
            size += len(text)
            if size >= _CHUNK_CHARS or stop == len(texts):
                out += self._encode(texts[start:stop])
                start, size = stop, 0
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined by blanks as the vocabulary file asks for."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [self._split(t) for t in texts]
        if len(self._words) > _MOST_WORDS:
            self._words = {}
        new = set().union(*split)
        new.difference_update(self._words)
        self._learn(new)
        ids = self._words.__getitem__
        return [b"".join(map(ids, chunks)) for chunks in split]

    def _split(self, text: str) -> list[str]:
        """The normalised stretches of ``text`` between white space, with special tokens on their own."""
        if "<|" in text and len(parts := self._special.split(text)) > 1:
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else self._split(p))]
        if not text.isascii():
            # a capital sigma is lowered alike wherever it stands
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if any(c in text for c in _SEPARATORS):
            return [c for c in _SPACE.split(text) if c]
        return text.split()

    def _learn(self, chunks: set[str]) -> None:
        """Add the ids of new ``chunks`` to the known ones; each is a word or several."""
        several = {}
        for chunk in [c for c in chunks if not c.isalpha()]:
            if chunk in self.specials:
                self._words[chunk] = np.uint32(self.specials[chunk]).tobytes()
                chunks.discard(chunk)
                continue
            words = _WORDS.findall(chunk)
            if any(len(w) > 1 and w.isalnum() and not w.isalpha() for w in words):
                words = [w for found in words for w in (_digits_apart(found) if found.isalnum() else [found])]
            if len(words) > 1:
                several[chunk] = words
        chunks.difference_update(several)
        chunks.update(w for words in several.values() for w in words if w not in self._words)
        self._merge(chunks)
        for chunk, words in several.items():
            self._words[chunk] = b"".join(map(self._words.__getitem__, words))

    def _merge(self, words: set[str]) -> None:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            by_length.setdefault(len(raw), []).append((word, raw))
        for length, same in by_length.items():
            if length > _SHORT_WORD:
                for word, raw in same:
                    self._words[word] = self._merge_long(raw)
                continue
            raw = np.frombuffer(b"".join(r for _, r in same), dtype=np.uint8).reshape(-1, length)
            parts = self._inner[raw]
            parts[:, -1] = self._last[raw[:, -1]]
            for rows, ids in self._merge_rows(parts):
                packed, width = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
                for i, row in enumerate(rows.tolist()):
                    self._words[same[row][0]] = packed[i * width : (i + 1) * width]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._ranks[at], _NO_RANK)

    def _merge_rows(self, parts: np.ndarray):
        """Merge words of one length; yields row numbers and their ids as words are finished."""
        rows = np.arange(len(parts))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            width = parts.shape[1]
            if width == 1:
                yield rows, parts
                return
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            if (done := lowest == _NO_RANK).any():
                yield rows[done], parts[done]
                left = ~done
                rows, parts, ranks, best, lowest = rows[left], parts[left], ranks[left], best[left], lowest[left]
            every = np.arange(len(rows))
            parts[every, best] = self._merged[lowest]
            parts = parts[np.arange(width) != best[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != best[:, None]].reshape(len(rows), width - 2)
            at = np.flatnonzero(best > 0)
            ranks[at, best[at] - 1] = self._rank(parts[at, best[at] - 1], parts[at, best[at]])
            at = np.flatnonzero(best < width - 2)
            ranks[at, best[at]] = self._rank(parts[at, best[at]], parts[at, best[at] + 1])

    def _merge_long(self, raw: bytes) -> bytes:
        """Merge one long word in time that grows little faster than its length."""
        data = np.frombuffer(raw, dtype=np.uint8)
        parts = self._inner[data]
        parts[-1] = self._last[data[-1]]
        first = self._rank(parts[:-1], parts[1:])
        ids, n = parts.tolist(), len(parts)
        heap = [(int(first[i]), int(i), ids[i], ids[i + 1]) for i in np.flatnonzero(first != _NO_RANK)]
        heapq.heapify(heap)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def push(i: int) -> None:
            if 0 <= i and after[i] < n:
                a, b = ids[i], ids[after[i]]
                key = a * self._size + b
                at = int(np.searchsorted(self._pairs, key))
                if at < len(self._pairs) and self._pairs[at] == key:
                    heapq.heappush(heap, (int(self._ranks[at]), i, a, b))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self._merged[rank]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            push(before[i])
            push(i)
        return np.array([x for x in ids if x >= 0], dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The encoder of ``path``, built once per Python worker."""
    return WordBpe(path)


def encode_text(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids: an empty value.
    """
    path = vocabulary_path(path)

    @text_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(load(path).encode([t or "" for t in texts.to_pylist()]), pa.binary())

    return encode(text)


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """The text of packed token ids; null ids give an empty text."""
    path = vocabulary_path(path)

    @text_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        bpe = load(path)
        return pa.array([bpe.decode(p or b"") for p in packed.to_pylist()], pa.string())

    return decode(ids)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; one row each with its token count and digests of both.

    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit integers, and
    ``decoded_sha256`` over the decoded text in UTF-8. A null text counts as empty.
    """
    documents = read_table(spark, data_dir, "documents")
    coded = documents.select("doc_id", encode_text(F.col("text")).alias("ids"))
    decoded = coded.withColumn("decoded", decode_ids(F.col("ids")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
