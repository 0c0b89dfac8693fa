"""Toxicity: a learned lexicon, matched with one misspelling allowed and weighed by context.

Words that stand far more often in texts labelled toxic make up the lexicon, kept as a
trie. A Levenshtein automaton of distance one walks the trie along each distinct word, so
that misspelled terms are found too. A context window around every hit tells whether the
term is quoted, or comes along with others. A logistic regression turns what was found
into a score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import LOWER_BYTES, read_table, search_words, stored, to_rows, with_text_columns

#: Labelled texts to learn from at most; with more, an even sample of the ids is taken.
TRAINING_TEXTS = 60_000
#: Toxic texts that a term must stand in, and how many times likelier they must have it than others.
LEAST_TEXTS, LEAST_RATIO = 5, 20
#: Shorter words must match exactly.
SHORTEST_MISSPELLED = 5
#: Words on either side of a hit that its context takes in, and bytes in which quotation marks are looked for.
CONTEXT_WORDS, CONTEXT_BYTES = 8, 60
REMEMBERED = 300_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Pairs of quotation marks.
QUOTES = [tuple(mark.encode() for mark in pair) for pair in ('""', "«»", "“”", "„“", "‹›")]


class Lexicon(dict):
    """Terms by word: (weight, misspelled), or None for a word that is no term; remembered for one task.

    The terms form a trie: each node is a dict of next characters, with a term's weight under ''.
    """

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.root: dict = {}
        for term, weight in weights.items():
            node = self.root
            for c in term:
                node = node.setdefault(c, {})
            node[""] = weight

    def __missing__(self, word: bytes) -> tuple[float, bool] | None:
        if len(self) >= REMEMBERED:
            self.clear()
        hit = self[word] = self.match(word.decode(errors="replace"))
        return hit

    @staticmethod
    def rest(node: dict | None, word: str, i: int) -> float:
        """The weight of the term reached from ``node`` by reading ``word`` from ``i`` on; 0 for none."""
        while node is not None and i < len(word):
            node = node.get(word[i])
            i += 1
        return 0.0 if node is None else node.get("", 0.0)

    def match(self, word: str) -> tuple[float, bool] | None:
        """The term that ``word`` is, or else the heaviest one that is one edit away.

        The automaton reads along the trie without errors; from each state on that way it
        spends its one error, and from there on only reads what is right.
        """
        exact = self.rest(self.root, word, 0)
        if exact or len(word) < SHORTEST_MISSPELLED:
            return (exact, False) if exact else None
        best, node = 0.0, self.root
        for i in range(len(word) + 1):
            here, after = word[i : i + 1], word[i + 1 : i + 2]
            if here:
                best = max(best, self.rest(node, word, i + 1))
            for c, child in node.items():
                if c:
                    if here in child:
                        best = max(best, self.rest(child, word, i))
                    if here and after in child:
                        best = max(best, self.rest(child, word, i + 1))
            node = node.get(here) if here else None
            if node is None:
                break
        return (best, True) if best else None


def signals(text: bytes | None, lexicon: Lexicon) -> list[float]:
    """What a text shows: weights of its terms by kind, terms close together, distinct terms, and their share.

    The kinds are spelled right, misspelled and quoted; quoted terms count for nothing else.
    """
    hits = {w: hit for w in set(search_words(text)) if (hit := lexicon[w])}
    if not hits:
        return [0.0] * 6
    lowered = text.translate(LOWER_BYTES)
    exact = misspelled = quoted = near = 0.0
    last, terms, n = -CONTEXT_WORDS - 1, set(), 0
    for n, m in enumerate(WORD.finditer(lowered), 1):
        hit = hits.get(m[0])
        if hit is None:
            continue
        weight, wrong = hit
        if is_quoted(lowered, m.start(), m.end()):
            quoted += weight
            continue
        terms.add(m[0])
        if wrong:
            misspelled += weight
        else:
            exact += weight
        near += n - last <= CONTEXT_WORDS
        last = n
    share = (exact + misspelled) / n
    return [*map(math.log1p, (exact, misspelled, quoted, near)), float(min(len(terms), 10)), math.log1p(100 * share)]


def is_quoted(text: bytes, start: int, end: int) -> bool:
    """Whether a quotation opens shortly before ``start`` and closes shortly after ``end``, on the same line."""
    before = text[max(0, start - CONTEXT_BYTES) : start].rpartition(b"\n")[2]
    after = text[end : end + CONTEXT_BYTES].partition(b"\n")[0]
    return any(
        before.count(opening) % 2 if opening == closing else before.rfind(opening) > before.rfind(closing)
        for opening, closing in QUOTES
        if closing in after
    )


@dataclass
class ToxicityModel:
    """Term weights, and the regression over ``signals``."""

    terms: dict[str, float]
    coefficients: list[float]
    intercept: float


def learn_terms(texts: DataFrame) -> dict[str, float]:
    """Weights of the words that mark toxic texts, from texts with their labels."""

    def start():
        def compute(batch):
            counts: dict[bytes, list[int]] = {}
            for text, toxic in zip(batch.column("text").cast("binary").to_pylist(), batch.column("toxic").to_pylist()):
                for word in set(search_words(text)):
                    counts.setdefault(word, [0, 0])[toxic] += 1
            words = [w.decode(errors="replace") for w in counts]
            return [words, *zip(*counts.values())] if counts else None

        return compute

    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 1) / (clean + 1))
    found = (
        to_rows(texts.select("text", "toxic"), "word string, clean bigint, toxic bigint", start)
        .groupBy("word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= LEAST_TEXTS)
        .select("word", ratio.alias("ratio"))
        .where(F.col("ratio") >= LEAST_RATIO)
    )
    return {r["word"]: math.log(r["ratio"]) for r in found.collect()}


def learn_toxicity(texts: DataFrame) -> ToxicityModel:
    """A model learned from ``texts`` (text, toxic 0 or 1), of which at most about TRAINING_TEXTS are read.

    Rows without a label are skipped. With labels of one kind only, every text gets that kind's score.
    """
    texts = texts.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    kinds = {r["toxic"] for r in texts.select("toxic").distinct().collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, [0.0] * 6, 30.0 if kinds == {1} else -30.0)
    terms = learn_terms(texts)
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def start():
        lexicon = Lexicon(shared.value)
        return lambda text: (signals(text, lexicon),)

    seen = stored(with_text_columns(texts, "signals array<double>", start, drop=("text",)), "toxicity-signals")
    rows = seen.select(array_to_vector("signals").alias("features"), F.col("toxic").cast("double").alias("label"))
    fitted = LogisticRegression(maxIter=40, regParam=0.002).fit(rows)
    return ToxicityModel(terms, [float(c) for c in fitted.coefficients], float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of their whole ``text``; null and empty texts show no signals."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        lexicon = Lexicon(model.terms)

        def compute(text):
            z = model.intercept + sum(c * s for c, s in zip(model.coefficients, signals(text, lexicon)))
            return (1 / (1 + math.exp(-max(-30.0, min(30.0, z)))),)

        return compute

    return with_text_columns(docs, "score double", start, drop=() if keep_text else ("text",))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of them, by their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity by a model learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = min(1.0, TRAINING_TEXTS / max(1, labels.count()))
    sampled = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = learn_toxicity(stored(docs.join(F.broadcast(sampled), "doc_id").select("text", "toxic"), "labelled-texts"))
    return score_toxicity(docs, model, keep_text=False).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
