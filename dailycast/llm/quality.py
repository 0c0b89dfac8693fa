"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import read_table

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have in is it not of on or that the this to was what with you "
    "auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans de des du elle en est et il la le les pas pour que qui sur un une "
    "con del el es la las lo los no para por que se su un una y"
).split()
SPACES = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

#: Rules (name, numerator, denominator, least, most, from words): a text is kept if every ratio lies in its range.
#: A rule judges only texts of at least its last number of words; a few words say little about ratios.
RULES = [
    ("length", "n_words", None, 10, None, 0),
    ("word length", "word_chars", "n_words", 1.5, 25, 0),
    ("symbols a word", "n_symbols", "n_words", None, 0.2, 10),
    ("stop words", "n_stop_words", "n_words", 0.02, None, 40),
    ("repeated lines", "n_dup_lines", "n_lines", None, 0.5, 0),
    ("repeated words", "n_repeat_words", "n_words", None, 0.2, 0),
]


def bound(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``REPEAT_WINDOW`` words that occurs twice or more."""

    def windows(codes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(codes) - REPEAT_WINDOW),
            lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(REPEAT_WINDOW)]),
        )

    def covered(ordered: Column) -> Column:
        same = lambda p, j: F.coalesce(F.get(ordered, j)["code"] == p["code"], F.lit(False))
        starts = F.array_sort(
            F.transform(F.filter(ordered, lambda p, j: same(p, j - 1) | same(p, j + 1)), lambda p: p["at"])
        )
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        step = lambda s, at: F.struct(
            (at + REPEAT_WINDOW).alias("end"),
            (s["n"] + at + REPEAT_WINDOW - F.greatest(at, s["end"])).alias("n"),
        )
        return F.aggregate(starts, zero, step, lambda s: s["n"])

    def count(codes: Column) -> Column:
        placed = F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at")))
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), 0).otherwise(
            bound(F.sort_array(placed), covered)
        )

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < REPEAT_WINDOW, 0).otherwise(bound(codes, lambda c: bound(windows(c), count)))


def text_measures(text: Column) -> Column:
    """A struct of the counts that the rules compare, all bigint; zeros for null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    stop_words = sorted({*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)})

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n"),
            F.size(F.filter(w, lambda x: x.isin(stop_words))).alias("stop"),
            repeated_words(w).alias("repeat"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))

    def measures(w: Column, x: Column) -> Column:
        counts = {
            "n_words": w["n"],
            "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            "n_dup_lines": x["dup"],
            "n_repeat_words": w["repeat"],
            "n_stop_words": w["stop"],
            "n_lines": x["n"],
        }
        return F.struct(*[v.cast("bigint").alias(k) for k, v in counts.items()])

    return bound(bound(words, of_words), lambda w: bound(bound(lines, of_lines), lambda x: measures(w, x)))


def compiled_rules(m: Column, rules: list[tuple]) -> Column:
    """One condition over the measures ``m``: every ratio in its range. A ratio to nothing is out of none."""
    passed = F.lit(True)
    for _, above, below, least, most, from_words in rules:
        value = m[above] if below is None else m[above] / F.nullif(m[below], F.lit(0))
        in_range = F.lit(True)
        if least is not None:
            in_range &= value >= least
        if most is not None:
            in_range &= value <= most
        passed &= (m["n_words"] < from_words) | F.coalesce(in_range, F.lit(True))
    return passed


def quality_verdict(text: Column, rules: list[tuple] | None = None) -> Column:
    """A struct of the measures of ``text``, ``base_failed`` and ``kept``.

    ``base_failed`` holds for fewer than 10 words, or over 20 % of them in repeated
    windows; such a text, and so a null or empty one, is never kept. Everything runs
    in one expression of built-in functions.
    """
    rules = RULES if rules is None else rules

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        return F.struct(
            m.alias("measures"), failed.alias("base_failed"), (~failed & compiled_rules(m, rules)).alias("kept")
        )

    return bound(text_measures(text), judged)


def keep_good_texts(docs: DataFrame, rules: list[tuple] | None = None) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules, columns unchanged."""
    return docs.where(quality_verdict(F.col("text"), rules)["kept"])


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the measures of its text and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    judged = docs.select("doc_id", quality_verdict(F.col("text")).alias("q"))
    return judged.select("doc_id", "q.measures.*", "q.base_failed", "q.kept")
