"""Byte-level BPE: texts to token ids and back.

Every match of the split pattern is merged on its own. Its bytes form a linked list,
and each neighbouring pair that is a token waits in a queue under that
token's rank. The queue is a bitmap over all ranks with a coarser bitmap above
it, so the lowest waiting rank is two find-first-set steps away, however many
pairs wait. Merging a pair leaves entries for pairs that no longer
exist; they are skipped when their turn comes. The work per match grows with
its length alone, so megabytes without a break are no special case.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What may not be merged across: contractions, words, numbers, punctuation and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Matches whose tokens a worker remembers, and the longest match worth remembering.
REMEMBERED = 1 << 19
REMEMBERED_LENGTH = 48
#: Texts up to this length are split at once; longer ones match by match.
SPLIT_AT_ONCE = 1 << 22


class _Memory(dict):
    """Tokens of matches seen before; starts afresh when full."""

    def __init__(self, merge: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, match: str) -> tuple[int, ...]:
        ids = self.merge(match)
        if len(match) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[match] = ids
        return ids


class ByteBPE:
    """Encoder and decoder for one vocabulary: ``tokens[i]`` is the bytes of id and rank ``i``."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.ranks = {t: i for i, t in enumerate(tokens) if t}
        self.split = regex.compile(pattern)
        self.known = _Memory(self.merge)
        # The rank queue, empty between matches: positions by rank, a bitmap of ranks
        # in words of 256, and (while merging) a bitmap of the words that are not zero.
        self.waiting: list[list[int]] = [[] for _ in tokens]
        self.words = [0] * ((len(tokens) >> 8) + 1)

    def __reduce__(self):
        return ByteBPE, (self.tokens, self.pattern)

    def merge(self, match: str) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        piece = match.encode()
        find, waiting, words = self.ranks.get, self.waiting, self.words
        whole = find(piece)
        if whole is not None:
            return (whole,)
        size = len(piece)
        after = list(range(1, size + 2))
        before = list(range(-1, size))
        pair = [find(piece[i: i + 2], -1) for i in range(size - 1)]
        pair += (-1, -1)
        top = 0
        for i, rank in enumerate(pair):
            if rank >= 0:
                waiting[rank].append(i)  # ascending, so already a heap
                words[rank >> 8] |= 1 << (rank & 255)
                top |= 1 << (rank >> 8)
        while top:
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            bucket = waiting[rank]
            i = heappop(bucket)
            if not bucket:
                bits &= bits - 1
                words[word] = bits
                if not bits:
                    top &= top - 1
            if pair[i] != rank:
                continue  # one half of the pair has been merged elsewhere
            j = after[i]
            k = after[i] = after[j]
            before[k] = i
            pair[j] = -1
            pair[i] = new = find(piece[i: after[k]], -1) if k < size else -1
            if new >= 0:
                heappush(waiting[new], i)
                words[new >> 8] |= 1 << (new & 255)
                top |= 1 << (new >> 8)
            h = before[i]
            if h >= 0:
                pair[h] = new = find(piece[h: k], -1)
                if new >= 0:
                    heappush(waiting[new], h)
                    words[new >> 8] |= 1 << (new & 255)
                    top |= 1 << (new >> 8)
        out, i = [], 0
        while i < size:
            k = after[i]
            out.append(find(piece[i: k]))
            i = k
        return tuple(out)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= SPLIT_AT_ONCE:
            matches = self.split.findall(text)
        else:
            matches = (m.group() for m in self.split.finditer(text))
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, matches)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def load_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a file with lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        pairs = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file)]
    tokens = [b""] * (max(rank for rank, _ in pairs) + 1)
    for rank, token in pairs:
        tokens[rank] = token
    return tokens


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> ByteBPE:
    """The vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return ByteBPE(load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def encode_documents(docs: DataFrame, bpe: ByteBPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the whole text's token ids packed as little-endian 32-bit integers.

    One row per input row, ids included as they are. A null or empty text has
    no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)  # a vocabulary has a fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                ids = [shared.value.encode(t.as_py() or "").tobytes() for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, bpe: ByteBPE) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the UTF-8 bytes that the ids stand for.

    Null ids decode to nothing. An id that the vocabulary lacks fails.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                out = [shared.value.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
