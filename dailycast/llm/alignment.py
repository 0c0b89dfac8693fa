"""Cross-tokenizer alignment: which tokens of two vocabularies stand for the same bytes of a text.

All work on texts is done on Arrow columns, for many texts at once. Token lists are
flattened, and running sums of token lengths give the place where each token ends. A
hash join of both vocabularies on these places finds the bounds that they share and all
tokens that overlap. Each task counts its own pairs of tokens; Spark adds up the counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.bpe import read_ranks
from dailycast.llm.texts import least_count, read_table, stored, to_rows

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits texts before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that are aligned together; a longer text is aligned alone.
TOGETHER = 4_000_000
#: Token pairs whose counts every task gets at most; those of rarer pairs are joined in by a shuffle.
BROADCAST_PAIRS = 1_000_000
#: A place in a batch: the text's number above, the byte in it below.
TEXT_SHIFT = 40


@dataclass
class Vocabularies:
    """The byte-level vocabulary A and the piece vocabulary B, with the bytes of every token."""

    ranks: dict[bytes, int]
    model: bytes
    a_bytes: list[bytes]
    b_bytes: list[bytes]


def vocabularies(folder: str | None = None) -> Vocabularies:
    """Both vocabularies from ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, BYTE_VOCABULARY))
    with open(os.path.join(folder, PIECE_VOCABULARY), "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    a_bytes = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        a_bytes[rank] = token
    b_bytes = []
    for i in range(pieces.vocab_size()):
        piece = pieces.id_to_piece(i)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        b_bytes.append(bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode())
    return Vocabularies(ranks, model, a_bytes, b_bytes)


def joined(table: pa.Array, chosen: np.ndarray, starts: np.ndarray) -> list[memoryview]:
    """The ``chosen`` strings of ``table`` joined per text; ``starts`` says where each text's strings start."""
    taken = table.take(pa.array(chosen))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]
    data = memoryview(taken.buffers()[2] or b"").cast("B")
    return [data[a:b] for a, b in zip(offsets[starts[:-1]], offsets[starts[1:]])]


class Aligner:
    """Encodes texts by both vocabularies and aligns the tokens; made once per task."""

    def __init__(self, known: Vocabularies) -> None:
        self.byte_level = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=known.ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=known.model)
        self.tokens = [pa.array(side, pa.large_binary()) for side in (known.a_bytes, known.b_bytes)]
        self.lengths = [pc.binary_length(side) for side in self.tokens]
        # Every id as written in a list of groups, with what can follow it: an id of the same
        # group, or for A the group's ids of B, and for B the next group or the end.
        a, b = (list(map(str, range(len(side)))) for side in self.tokens)
        written = [i + mark for i in a for mark in ",|"] + [i + mark for i in b for mark in (",", ";", "")]
        self.written, self.first_of_b = pa.array(written, pa.large_string()), 2 * len(a)

    def encoded(self, texts: list[str]) -> list[pa.ListArray]:
        """Token ids of A and of B per text; none where the bytes of either differ from a space and the text."""
        both = [self.byte_level.encode_ordinary(" " + t) if t else [] for t in texts], self.pieces.encode(texts, num_threads=1)
        sizes = [np.fromiter(map(len, ids), np.int64, len(texts)) for ids in both]
        flat = [np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in zip(both, sizes)]
        whole = np.ones(len(texts), bool)
        for ids, n, tokens in zip(flat, sizes, self.tokens):
            data = joined(tokens, ids, np.concatenate(([0], np.cumsum(n))))
            whole &= [bytes(x) == b" " + t.encode() for x, t in zip(data, texts)]
        return [
            pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(n * whole))), pa.int32()), pa.array(ids[np.repeat(whole, n)])
            )
            for ids, n in zip(flat, sizes)
        ]

    def ends(self, ids: pa.ListArray, side: int) -> pa.Array:
        """The place at which each token ends: running sums of token lengths, from 0 in every text."""
        flat, text = pc.list_flatten(ids), pc.list_parent_indices(ids).cast(pa.int64())
        run = np.concatenate(([0], pc.cumulative_sum(self.lengths[side].take(flat).cast(pa.int64())).to_numpy(False)))
        before = pa.array(run[ids.offsets.to_numpy()[:-1]])
        return pc.add(pc.shift_left(text, TEXT_SHIFT), pc.subtract(pa.array(run[1:]), before.take(text)))

    def align(self, texts: list[str]) -> list:
        """Columns for ``texts``: n_a, n_b, n_groups, groups (a digest), pairs and times (how often each pair overlaps)."""
        ids = self.encoded(texts)
        sides = [pa.table({"place": self.ends(x, i), "ab"[i]: pc.list_flatten(x)}) for i, x in enumerate(ids)]
        met = sides[0].join(sides[1], "place", join_type="full outer", use_threads=False).sort_by("place").combine_chunks()
        shared = pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"]))
        # Between two bounds lies one token of each side: the one whose end comes next.
        a, b = (pc.fill_null_backward(met[side]) for side in "ab")
        text = pc.shift_right(met["place"], TEXT_SHIFT)
        links = pa.table({"text": text, "pair": pc.add(pc.shift_left(a, 32), b)})
        counted = links.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
        starts = pa.array(np.searchsorted(counted["text"].to_numpy(), np.arange(len(texts) + 1)), pa.int32())
        lists = (pa.ListArray.from_arrays(starts, counted[c].combine_chunks()) for c in ("pair", "count_all"))
        n_groups = np.bincount(text.filter(shared).to_numpy(), minlength=len(texts))
        ends = [pc.is_valid(met[s]).to_numpy() for s in "ab"]
        groups = self.group_digests(ids, [shared.to_numpy()[e] for e in ends])
        return [pc.list_value_length(ids[0]), pc.list_value_length(ids[1]), n_groups, groups, *lists]

    def group_digests(self, ids: list[pa.ListArray], last: list[np.ndarray]) -> list[str]:
        """SHA-256 digests of the groups written as text; ``last`` marks the last token of each group, per side.

        A token's place in the text follows from the tokens of the other side in the groups before.
        """
        group = [np.cumsum(x) - x for x in last]
        before = [np.concatenate(([0], np.cumsum(np.bincount(g)))) for g in group]
        flat, starts = [pc.list_flatten(x).to_numpy() for x in ids], [x.offsets.to_numpy() for x in ids]
        closing = last[1].astype(np.int64)
        closing[starts[1][1:][np.diff(starts[1]) > 0] - 1] = 2
        order = np.empty(len(flat[0]) + len(flat[1]), np.int64)
        order[np.arange(len(flat[0])) + before[1][group[0]]] = 2 * flat[0] + last[0]
        order[np.arange(len(flat[1])) + before[0][group[1] + 1]] = self.first_of_b + 3 * flat[1] + closing
        return [hashlib.sha256(x).hexdigest() if len(x) else "" for x in joined(self.written, order, starts[0] + starts[1])]


def aligned_tokens(docs: DataFrame, known: Vocabularies) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_a, n_b, n_groups, groups_sha256, and the overlapping token ``pairs``.

    A pair is the A id shifted left by 32 bits plus the B id; ``times`` says how often it overlaps.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            part = np.cumsum([len(t) for t in texts]) // TOGETHER
            bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
            for a, b in zip(bounds, bounds[1:]):
                if a < b:
                    columns = [batch.column("doc_id").slice(a, b - a), *aligner.align(texts[a:b])]
                    yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, fields)], schema=fields)

    types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())
    fields = pa.schema(zip(("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"), types))
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>, times array<int>"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): in how many texts each pair overlaps, and whether no other pair of its A id does in more."""

    def start():
        def compute(batch):
            pairs = pa.table({"pair": pc.list_flatten(batch.column("pairs"))})
            return pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).to_batches()[0].columns if len(pairs) else None

        return compute

    counts = stored(
        to_rows(aligned.select("pairs"), "pair bigint, n bigint", start).groupBy("pair").agg(F.sum("n").alias("n")), "pairs"
    )
    a = F.shiftright("pair", 32).alias("a")
    most = counts.groupBy(a).agg(F.max("n").alias("most"))
    return stored(counts.withColumn("a", a).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")


def align_vocabularies(docs: DataFrame, known: Vocabularies, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) how its tokens by vocabularies A and B fit together.

    Returns doc_id, n_a and n_b (tokens), n_groups (stretches between bounds that both
    share), n_links (overlapping tokens), n_best (links to the B token that the A token
    meets in most texts), count_sum (over links, the texts that have such a link) and
    groups_sha256. A text has no tokens if it is null or empty or if a vocabulary can't
    give back its bytes; then all numbers are 0 and the digest is empty. Every row counts
    as a text of its own, also where ids or whole rows repeat.
    """
    aligned = stored(aligned_tokens(docs, known).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = pair_counts(aligned)
    least = least_count(counts, broadcast_pairs)
    frequent = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])

    def start():
        known_pairs, n, best = shared.value

        def compute(batch):
            pairs, times = (batch.column(c) for c in ("pairs", "times"))
            offsets = np.concatenate(([0], np.cumsum(pc.list_value_length(pairs).to_numpy(False))))
            flat, often = pc.list_flatten(pairs).to_numpy(False), pc.list_flatten(times).to_numpy(False).astype(np.int64)
            at = np.minimum(np.searchsorted(known_pairs, flat), max(0, len(known_pairs) - 1))
            found = known_pairs[at] == flat if len(known_pairs) else np.zeros(len(flat), bool)

            def summed(values):
                run = np.concatenate(([0], np.cumsum(values)))
                return run[offsets[1:]] - run[offsets[:-1]]

            rare = np.concatenate(([0], np.cumsum(~found)))[offsets]
            hits = np.where(found, often, 0)
            sums = [summed(hits * x[at]) if len(x) else summed(hits) for x in (best, n)]
            lists = [pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(x[~found])) for x in (flat, often)]
            kept = [batch.column(c) for c in ("doc_id", "row", "n_a", "n_b", "n_groups", "groups_sha256")]
            return [*kept, summed(often), *sums, *lists]

        return compute

    scored = to_rows(
        aligned,
        "doc_id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string,"
        "n_links bigint, n_best bigint, count_sum bigint, rare_pairs array<bigint>, rare_times array<bigint>",
        start,
    )
    columns = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    if least == 1:
        return scored.select(*columns)
    scored = stored(scored, "scored")
    rare = scored.select("row", F.inline(F.arrays_zip("rare_pairs", "rare_times"))).withColumnRenamed("rare_pairs", "pair")
    added = rare.join(counts.where(F.col("n") < least), "pair").groupBy("row").agg(
        F.sum(F.col("rare_times") * F.col("best").cast("bigint")).alias("more_best"),
        F.sum(F.col("rare_times") * F.col("n")).alias("more_count"),
    )
    more = {to: F.col(to) + F.coalesce(c, F.lit(0)) for to, c in (("n_best", "more_best"), ("count_sum", "more_count"))}
    return scored.join(added, "row", "left").withColumns(more).select(*columns)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how its tokens by a byte-level and by a piece vocabulary fit together."""
    return align_vocabularies(read_table(spark, data_dir, "documents"), vocabularies())
