"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary."""

from __future__ import annotations

import heapq
import json
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import text_slices

# How byte-level tokenizers split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+|"
         r" ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 400_000
CACHED_LENGTH = 64


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Merges(dict):
    """Token ids of a word as little-endian 32-bit bytes, computed on first use."""

    def __init__(self, spec: dict):
        super().__init__()
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.pieces = {i: bytes(letters[c] for c in token) if all(c in letters for c in token)
                       else token.encode() for token, i in vocab.items()}
        self.pieces |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.single = {b: vocab[c] for c, b in letters.items()}
        self.merged = {}  # both symbols -> rank and merged symbol
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merged[vocab[left] << 32 | vocab[right]] = rank << 32 | vocab[left + right]
        self.added = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") \
            if self.added else None
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.merge(word.encode())).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Apply merges by rank, leftmost first, over a doubly linked list of symbols.

        ``offered[i]`` is the merge now possible at symbol i. Queue entries that
        a later merge made stale no longer equal it and are skipped. n log n in
        the word's length.
        """
        possible, push, pop = self.merged.get, heapq.heappush, heapq.heappop
        symbols = list(map(self.single.__getitem__, word))
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        offered = [possible(a << 32 | b) for a, b in zip(symbols, symbols[1:])]
        queue = [rule << 32 | i for i, rule in enumerate(offered) if rule is not None]
        offered.append(None)
        heapq.heapify(queue)
        while queue:
            entry = pop(queue)
            i, rule = entry & 0xFFFFFFFF, entry >> 32
            if offered[i] != rule:
                continue
            new, gone = rule & 0xFFFFFFFF, after[i]
            right, left = after[gone], before[i]
            symbols[i], symbols[gone] = new, -1
            after[i], offered[gone], offered[i] = right, None, None
            if right < n:
                before[right] = i
                offered[i] = rule = possible(new << 32 | symbols[right])
                if rule is not None:
                    push(queue, rule << 32 | i)
            if left >= 0:
                offered[left] = rule = possible(symbols[left] << 32 | new)
                if rule is not None:
                    push(queue, rule << 32 | left)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        if self.added_pattern is None:
            return b"".join(map(self.__getitem__, self.split(text)))
        parts = self.added_pattern.split(text) if "<" in text or len(self.added) > 1 else [text]
        return b"".join(self.added[part] if k % 2 else
                        b"".join(map(self.__getitem__, self.split(part)))
                        for k, part in enumerate(parts))


class BpeCodec:
    """Column functions that turn text into token ids and back.

    ``path`` is a ``tokenizers`` JSON file of a byte-level BPE model, read on
    the driver and sent to the executors once (its size is the vocabulary's,
    whatever the data). Texts are encoded whole; null texts count as empty and
    give no ids. Text that spells an added token such as ``<|endoftext|>``
    gets that token's id.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers are supported")
        shared = spark.sparkContext.broadcast({"spec": spec})

        def merges() -> _Merges:
            held = shared.value
            if "merges" not in held:
                held["merges"] = _Merges(held["spec"])
            return held["merges"]

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            table = merges()
            ids = [table.encode(text) for _, part in text_slices(texts) for text in part.to_pylist()]
            ends = np.zeros(len(ids) + 1, np.int32)
            np.cumsum([len(x) // 4 for x in ids], out=ends[1:])
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]),
                                           [None, pa.py_buffer(b"".join(ids))])
            return pa.ListArray.from_arrays(pa.array(ends), values)

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            pieces = merges().pieces
            ends = ids.offsets.to_numpy()
            numbers = ids.values.to_numpy(zero_copy_only=False)
            return pa.array([b"".join(map(pieces.__getitem__, numbers[a:b].tolist()))
                             .decode("utf-8", "replace") for a, b in zip(ends, ends[1:])],
                            pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of a text column."""
        return self._encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """Text of a column of token ids; null ids give an empty text."""
        return self._decode(F.coalesce(ids, F.array().cast("array<int>")))
