"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their scores."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import read_table, with_text_columns

#: Kinds in the order in which spans with the same start are listed. The first four are kept whatever their score.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
ALWAYS_KEPT = KINDS[:4]
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Words that make a kind likelier or less likely when they stand within ``CONTEXT`` characters before a span.
CONTEXT = 40
FOR = {
    "email": r"mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|master|payment|credit",
    "phone": r"phone|tel|call|mobile|fax",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "ssn": r"ssn|social security",
}
AGAINST = r"version|example|order|invoice|isbn|serial|\btest"
START_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn checksum of the others."""
    ahead = sum(int(d) for d in digits[-1::-2])
    return (ahead + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an account number hold (ISO 7064, mod 97)."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ signs so that long words cost no rescans."""
    done, at = 0, text.find("@")
    backwards = text[::-1] if at >= 0 else ""
    while at >= 0:
        n = len(text) - at
        local = min(LOCAL_END.match(backwards, n).end() - n, at - done) if at > done else 0
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def account_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers whose checksum holds, without capitals that merely follow them."""
    for m in IBAN.finditer(text):
        ends = [m.end(), *(m.start() + g.start() for g in re.finditer(" ", m[0]))]
        for end in sorted(ends, reverse=True):
            bare = text[m.start() : end].replace(" ", "")
            if 15 <= len(bare) <= 34 and mod97(bare):
                yield m.start(), end
                break


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of every span that its pattern and checksum accept."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()
    for start, end in account_numbers(text):
        yield "iban", start, end
    for m in SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def score(text: str, kind: str, start: int) -> float:
    """How sure the span is, from 0 to 1: its kind's own score moved by the words before it."""
    before = text[max(0, start - CONTEXT) : start].lower()
    moved = 0.3 * bool(re.search(FOR[kind], before)) - 0.3 * bool(re.search(AGAINST, before))
    return round(min(1.0, max(0.0, START_SCORE[kind] + moved)), 2)


def find_personal_data(docs: DataFrame, least_score: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end, score) of its whole ``text``.

    Positions count code points, ends are exclusive, spans are ordered by start and
    kind. E-mail and IP addresses, card and phone numbers that pass their checks are
    always listed; account and social security numbers need ``least_score``. Spans of
    different kinds may overlap. Null or empty text has none.
    """

    def start():
        def compute(text):
            text = (text or b"").decode()
            spans = [(a, KINDS.index(kind), b, score(text, kind, a)) for kind, a, b in proposals(text)]
            return (
                [
                    {"kind": KINDS[k], "start": a, "end": b, "score": s}
                    for a, k, b, s in sorted(spans)
                    if s >= least_score or KINDS[k] in ALWAYS_KEPT
                ],
            )

        return compute

    outputs = "spans array<struct<kind:string,start:int,end:int,score:double>>"
    return with_text_columns(docs, outputs, start, drop=() if keep_text else ("text",))


def listed(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and positions of the personal data in its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, keep_text=False)
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in ALWAYS_KEPT]
    base = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS_KEPT))
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
