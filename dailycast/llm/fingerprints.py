"""Document fingerprints: sums of vectors hashed from paragraphs, each part modulo a power of two.

A text's fingerprint is the sum of the vectors of its paragraphs, its lines. So their
order does not matter, and paragraphs are put in or taken out by adding or subtracting
their fingerprints. A vector has two parts. Exact sums tell whether two texts hold the
same paragraphs. Sums of random signs, drawn for each phrase, are the more alike the
more phrases two texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailycast.llm.texts import read_table, stored

#: A phrase ends at a line end, at punctuation, and after a word that ends in one of a few vowels.
PHRASE_END = r"\n|[.,;:!?]+ *|(?<=[aiouéà]) "
#: Exact sums, modulo 2**32.
EXACT_SUMS = 4
#: Hashes of a phrase that its signs are read from. Each fills 15 numbers, which hold four sums modulo 2**14 apiece.
SIGN_HASHES, NUMBERS, SUMS, SUM_BITS = 2, 15, 4, 14
#: A free bit follows each sum, so that no sum runs into the next one.
SPACING = SUM_BITS + 1
LOWEST_BITS = sum(1 << SPACING * i for i in range(SUMS))
ALL_BITS = LOWEST_BITS * ((1 << SUM_BITS) - 1)
FREE_BITS = LOWEST_BITS << SUM_BITS
LOW_HALF = (1 << 32) - 1


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed a single time although ``use`` may name it often."""
    return F.transform(F.array(value), use)[0]


def total(hashes: Column, part: Callable[[Column], Column], bits: int) -> Column:
    """The sum of one ``part`` of each hash, cut to ``bits`` after every step."""
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda s, h: (s + part(h)).bitwiseAND(F.lit(bits)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: its number of phrases, the exact sums and the sums of signs.

    Null counts as empty. The fingerprint of lines joined by line ends is the sum of theirs.
    """
    whole = F.coalesce(text, F.lit(""))

    def hashed(parts: Column, seed: int) -> Column:
        return F.transform(parts, lambda part: F.xxhash64(part, F.lit(seed)))

    def exact(lines: Column) -> Column:
        low = lambda h: h.bitwiseAND(F.lit(LOW_HALF))
        return F.array(*(total(hashed(lines, seed), low, LOW_HALF) for seed in range(EXACT_SUMS)))

    def signs(hashes: Column) -> Column:
        ones = [lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(LOWEST_BITS)) for k in range(NUMBERS)]
        return F.array(*(total(hashes, one, ALL_BITS) for one in ones))

    def vector(phrases: Column) -> Column:
        drawn = [once(hashed(phrases, seed), signs) for seed in range(SIGN_HASHES)]
        return F.concat(F.array(F.size(phrases).cast("bigint")), once(F.split(whole, "\n"), exact), *drawn)

    return once(F.filter(F.split(whole, PHRASE_END), lambda phrase: phrase != ""), vector)


def combined(a: Column, b: Column, exact: Callable, signs: Callable, count: Callable) -> Column:
    """Two fingerprints combined part by part."""
    n = SIGN_HASHES * NUMBERS
    part = lambda start, length, f: F.zip_with(F.slice(a, start, length), F.slice(b, start, length), f)
    return F.concat(part(1, 1, count), part(2, EXACT_SUMS, exact), part(2 + EXACT_SUMS, n, signs))


def with_paragraphs(a: Column, b: Column) -> Column:
    """The fingerprint of a text with fingerprint ``a`` after the paragraphs of ``b`` are put in, anywhere."""
    return combined(
        a,
        b,
        exact=lambda x, y: (x + y).bitwiseAND(F.lit(LOW_HALF)),
        signs=lambda x, y: (x + y).bitwiseAND(F.lit(ALL_BITS)),
        count=lambda x, y: x + y,
    )


def without_paragraphs(a: Column, b: Column) -> Column:
    """The fingerprint of a text with fingerprint ``a`` after the paragraphs of ``b``, which it holds, are taken out."""
    return combined(
        a,
        b,
        exact=lambda x, y: (x - y).bitwiseAND(F.lit(LOW_HALF)),
        signs=lambda x, y: (x.bitwiseOR(F.lit(FREE_BITS)) - y).bitwiseAND(F.lit(ALL_BITS)),
        count=lambda x, y: x - y,
    )


def sign_sums(a: Column) -> Column:
    """The sums of signs (+1 or -1) over all phrases, one for each place, from the counts of one kind."""
    span, shifts = 1 << SPACING, [SPACING * i for i in range(SUMS)]
    count = lambda x, k: F.shiftright(x, k).bitwiseAND(F.lit((1 << SUM_BITS) - 1))
    sign_sum = lambda x, k: (2 * count(x, k) - a[0] + span // 2).bitwiseAND(F.lit(span - 1)) - span // 2
    packed = F.slice(a, 2 + EXACT_SUMS, SIGN_HASHES * NUMBERS)
    return F.flatten(F.transform(packed, lambda x: F.array(*(sign_sum(x, k) for k in shifts))))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1: about the share of phrases that they have in common.

    Equal fingerprints give 1. Texts without common phrases give little more than 0, as this is an
    estimate from 120 sums. A text without phrases is like another one only if the fingerprints are equal.
    """
    zero = F.lit(0).cast("bigint")
    products = F.zip_with(sign_sums(a), sign_sums(b), lambda x, y: F.struct((x * y).alias("xy"), (x * x + y * y).alias("squares")))

    def share(pairs: Column) -> Column:
        common = F.aggregate(pairs, zero, lambda s, p: s + p["xy"])
        squares = F.aggregate(pairs, zero, lambda s, p: s + p["squares"])
        return F.greatest(F.lit(0.0), F.coalesce(F.try_divide(2.0 * common, squares.cast("double")), F.lit(0.0)))

    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.lit(1.0), once(products, share)))


def as_text(a: Column) -> Column:
    """A fingerprint as text: its numbers in hexadecimal digits, joined by dots."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.hex(x)), "."))


def following(keys: DataFrame) -> DataFrame:
    """Distinct ``keys`` (key, n_chars) with ``next_key``, the one after each in descending order; the first follows the last.

    Keys are sorted by ranges over all tasks. Only the first key of each range meets those of the others.
    """
    down = F.col("key.doc_id").desc_nulls_last(), F.col("key.text_hash")
    ranged = stored(keys.distinct().orderBy(*down).withColumn("range", F.spark_partition_id()), "document-order")
    in_range = Window.partitionBy("range").orderBy(*down)
    placed = ranged.select("*", F.lead("key").over(in_range).alias("next"), F.row_number().over(in_range).alias("at"))
    starts = placed.where("at = 1").select("range", "key")
    over_ranges = Window.orderBy("range")
    after = starts.select(
        "range", F.coalesce(F.lead("key").over(over_ranges), F.first("key").over(over_ranges)).alias("next_start")
    )
    return placed.join(after, "range").select("key", "n_chars", F.coalesce("next", "next_start").alias("next_key"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with their fingerprints before and after an edit, and how alike these are.

    The edit puts as many characters from the start of the next document, in descending
    order of ids, in place of the second half of the text; the next document after the
    last is the first. Returns doc_id, n_chars, edited_text, fingerprint,
    edited_fingerprint, near_edited and near_next (the likeness to the edited text and
    to the next document). Null texts are empty. Null ids come last. Documents with the
    same id are ordered by a hash of their texts, and rows equal in both are one
    document, returned as often as it is there. A single document is its own next one.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    order = following(texts.select("key", F.length("text").alias("n_chars")))
    printed = texts.withColumn("print", fingerprint(F.col("text")))
    # Both joins read the same exchange of texts with their fingerprints.
    taken = (
        order.withColumnRenamed("key", "taker")
        .join(printed, F.col("next_key") == F.col("key"))
        .select("taker", F.expr("substring(text, 1, n_chars div 2)").alias("insert"), F.col("print").alias("next_print"), "next_key")
        .dropDuplicates(["next_key"])
    )
    edited = printed.join(taken, F.col("key") == F.col("taker")).select(
        "key",
        F.length("text").cast("bigint").alias("n_chars"),
        F.concat(F.expr("substring(text, 1, length(text) - length(text) div 2)"), "insert").alias("edited_text"),
        "print",
        "next_print",
    )
    return edited.withColumn("edited_print", fingerprint(F.col("edited_text"))).select(
        F.col("key.doc_id").alias("doc_id"),
        "n_chars",
        "edited_text",
        F.col("print").alias("fingerprint"),
        F.col("edited_print").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how close the two are."""
    found = edited_fingerprints(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
