"""Fingerprints, the conversation tree and token alignment against plain versions, over rows made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailycast.llm import alignment, conversation_tree, fingerprints
from tests.llm import plain
from tests.llm.conftest import SCHEMA


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return rows.select("i", "text", fingerprints.fingerprint(F.col("text")).alias("print"))


def test_fingerprints_add_up(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{rng.randrange(300)}a, b{rng.randrange(9)}" for _ in range(rng.randrange(40))) for _ in range(30)]
    texts = ["\n".join(lines), "\n".join(lines[::-1]), "\n".join(lines[:12]), "\n".join(lines[12:]), "", None, "\n"]
    whole, turned, head, tail, empty, null, line_end = (
        r["print"] for r in prints(spark, texts).orderBy("i").collect()
    )
    assert whole == turned and empty == null != line_end and len({*map(tuple, (whole, head, tail, empty, line_end))}) == 5
    parts = spark.createDataFrame([(whole, head, tail)], "w array<bigint>, h array<bigint>, t array<bigint>")
    w, h, t = (F.col(c) for c in "wht")
    sums = parts.select(
        fingerprints.with_paragraphs(h, t), fingerprints.without_paragraphs(w, h), fingerprints.likeness(w, h),
        fingerprints.likeness(h, t), fingerprints.likeness(w, w),
    ).first()
    assert sums[0] == whole and sums[1] == tail
    assert 0.4 < sums[2] < 0.8 and sums[3] < 0.35 and sums[4] == 1


def test_edited_documents(spark, odd_docs):
    found = fingerprints.edited_fingerprints(odd_docs).collect()
    assert len(found) == odd_docs.count()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id > 4").collect()}
    edited = {r["doc_id"]: r for r in found}
    for i in sorted(texts):
        following = texts[i - 1] if i > 5 else None
        if following is not None:
            n = len(texts[i]) // 2
            assert edited[i]["edited_text"] == texts[i][: len(texts[i]) - n] + following[:n]
        assert edited[i]["n_chars"] == len(texts[i]) and 0 <= edited[i]["near_edited"] <= 1
    assert edited[13]["near_next"] == 1 and edited[13]["fingerprint"] == edited[12]["fingerprint"]
    last = edited[None]
    assert last["edited_text"] == "no " + texts[13][:2] if len("no id") // 2 == 2 else True


def test_a_single_document_and_none(spark, no_docs):
    assert fingerprints.edited_fingerprints(no_docs).count() == 0
    alone = spark.createDataFrame([(1, "abcde", None, None, None)] * 3, SCHEMA)
    assert [r["edited_text"] for r in fingerprints.edited_fingerprints(alone).collect()] == ["abcab"] * 3


def conversations(seed):
    """Made-up chat turns: shared openings, one very long conversation, odd numbers, nulls."""
    rng = random.Random(seed)
    rows = []
    for c in range(120):
        for turn in range(rng.choice([1, 2, 3, 3, 5, 8])):
            rows.append((c, turn, rng.choice(["user", "assistant", None]), rng.choice(["hi there", "a b c", "", None])))
    rows += [(40, turn, "user", f"again {turn % 2}") for turn in range(8, 150)]
    return rows + [(7, None, "system", "first of all"), (200, -3, "user", "alone in its family"), (1000, 5, None, None)]


@pytest.mark.parametrize("block", [4096, 8])
def test_conversation_tree(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(conversation_tree, "BLOCK", block)
    rows = conversations(block)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x")], "conv_id bigint, turn bigint, role string, text string")
    turns.withColumn("range", F.lit("a column of its own")).write.parquet(f"{tmp_path}/conversations.parquet")
    found = conversation_tree.conversation_prefix_tree(spark, str(tmp_path)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == plain.conversation_tree(rows)


def test_repeated_turns_count_each(spark):
    rows = [(1, 0, "user", "same")] * 3 + [(2, 0, "user", "same")]
    turns = conversation_tree.numbered_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert sorted((r["conv_id"], r["at"]) for r in turns.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    assert conversation_tree.conversation_prefix_tree(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("broadcast_pairs", [10**6, 40, 0])
def test_alignment(spark, odd_docs, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(alignment, "TOGETHER", 60_000)
    more = ["<|endoftext|> and <s> are plain text", " starts with a space", "naïve café — “quotes” 日本語 \U0001f642", "same text again"]
    docs = odd_docs.union(spark.createDataFrame([(50 + i, t, "", "", 0) for i, t in enumerate(more)], SCHEMA))
    known, folder = alignment.vocabularies(), os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    encode_a = lambda t: [(i, known.a_bytes[i]) for i in byte_level.encode(" " + t, add_special_tokens=False).ids]
    encode_b = lambda t: [(i, known.b_bytes[i]) for i in pieces.encode(t)]
    # Very long words take the plain version too long.
    rows = [r for r in docs.collect() if len(r["text"] or "") < 1000]
    found = alignment.align_vocabularies(spark.createDataFrame(rows, SCHEMA), known, broadcast_pairs).collect()
    assert sorted(map(str, (tuple(r)[1:7] + (r[7],) for r in found))) == sorted(
        map(str, plain.token_alignment([r["text"] for r in rows], encode_a, encode_b))
    )
    assert alignment.align_vocabularies(docs, known, broadcast_pairs).count() == docs.count()


def test_alignment_of_no_documents(spark, no_docs):
    assert alignment.align_vocabularies(no_docs, alignment.vocabularies()).count() == 0
