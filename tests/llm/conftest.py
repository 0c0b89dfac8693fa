"""Rows made up for the tests of the text operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Invented texts: empty, null, odd white space, very long words, repeats and ties.
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two words",
    "\x1c\x1d odd\x85separators\xa0and wide  spaces \n\n  x",
    "a b c d e a b c d e a b c d e f",
    "one line here\none line here\n\n\none line here\nanother Line\n",
    "# $ % & | < > ** code <b>",
    "x" * 50_000,
    "1" * 30_000 + "." + "2" * 30_000 + ".3.4",
    "don't WE'LL they're 'sTop 's  'S 12abc34 ²½ 中文 \U0001f600 é",
    "same text twice",
    "same text twice",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with the odd texts, two ids that repeat, a null id, and columns named like results."""
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "word", None, None, 1), (4, "another text under a used id", "de", "s1", 2), (None, "no id", "en", "s0", 3)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
