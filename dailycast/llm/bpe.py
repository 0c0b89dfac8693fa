"""Byte-level BPE: encode whole texts by ranked merges, and decode token ids to bytes.

Merges run once per distinct word and task; texts then join the packed ids of their
words. Ids are stored as little-endian unsigned 32-bit integers, ready for token files.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import read_table, with_text_columns

#: Unicode white space. The splitting pattern of the vocabulary, with white space named outright.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Stretches whose pieces don't depend on what stands around them: a word with the space before it, or white space.
WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words a task remembers with their ids before it starts anew, and the longest that it remembers.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_ranked(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: adjacent parts merge in order of rank, the leftmost first among equals.

    Neighbours are kept in a linked list and merges in a heap, so a long piece takes
    time in proportion to its length times its logarithm.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = ends[at]
        if middle <= at or middle >= n or ends[middle] != end:
            continue
        ends[at], ends[middle] = end, -1
        if end < n:
            before[end] = at
            if (rank := ranks.get(piece[at : ends[end]])) is not None:
                heapq.heappush(heap, (rank, at, ends[end]))
        if (left := before[at]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    bounds = [0]
    while bounds[-1] < n:
        bounds.append(ends[bounds[-1]])
    return [ranks[piece[a:b]] for a, b in pairwise(bounds)]


def pair_ranks(ranks: dict[bytes, int]) -> dict[int, int]:
    """The token that two adjacent tokens ``a`` and ``b`` merge into, by ``a << 32 | b``."""
    return {
        ranks[token[:i]] << 32 | ranks[token[i:]]: rank
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }


def merge_short(ids: list[int], pairs: dict[int, int]) -> list[int]:
    """What ``merge_ranked`` returns, from the ids of single bytes; quicker for short pieces, slow for long ones."""
    merged = pairs.get
    none = 1 << 32
    near = [merged(a << 32 | b, none) for a, b in pairwise(ids)]
    while near:
        best = min(near)
        if best == none:
            break
        i = near.index(best)
        ids[i] = best
        del ids[i + 1], near[i]
        if i < len(near):
            near[i] = merged(best << 32 | ids[i + 1], none)
        if i:
            near[i - 1] = merged(ids[i - 1] << 32 | best, none)
    return ids


class PackedIds(dict):
    """Packed token ids by text, remembered for one task."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        packed = self.encode(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = packed
        return packed


def word_encoder(ranks: dict[bytes, int]) -> PackedIds:
    """The ids of words, joined from those of their pieces, which many words share."""
    packed = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
    single, pairs = [ranks[bytes([b])] for b in range(256)], pair_ranks(ranks)

    def encode(piece: str) -> bytes:
        data = piece.encode()
        if data in ranks:
            return packed[ranks[data]]
        short = len(data) <= LONGEST_REMEMBERED
        ids = merge_short([single[b] for b in data], pairs) if short else merge_ranked(data, ranks)
        return b"".join([packed[i] for i in ids])

    pieces = PackedIds(encode)
    return PackedIds(lambda word: b"".join([pieces[piece] for piece in PIECES.findall(word)]))


def decode_ids(packed: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep_text: bool = True, decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the packed token ids of its whole ``text``; null or empty text has none.

    With ``decoded``, a column of that name holds the bytes decoded from the ids. The
    vocabulary must hold all 256 single bytes. Special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        known = word_encoder(shared.value)
        tokens = {i: token for token, i in shared.value.items()}

        def compute(text):
            words = WORDS.findall(text.decode()) if text else []
            packed = b"".join(map(known.__getitem__, words))
            return (packed, decode_ids(packed, tokens)) if decoded else (packed,)

        return compute

    outputs = "ids binary" + ", decoded binary" * decoded
    return with_text_columns(docs, outputs, start, drop=() if keep_text else ("text",))


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def start():
        tokens = {i: token for token, i in shared.value.items()}
        return lambda ids: (decode_ids(ids or b"", tokens),)

    return with_text_columns(encoded, "decoded binary", start, ("ids",))


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the multilingual vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the bytes decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary(), keep_text=False, decoded=True)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
