"""Column names derived from free-text indicator labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of these characters become one underscore.
_SEPARATORS = r"[ ._-]+"


def sanitize_label(label: str | Column) -> Column:
    """Lower-case the label and turn each run of spaces, dots, hyphens or underscores into '_'.

    Nothing is trimmed, so a trailing space gives a trailing underscore.
    """
    c = F.col(label) if isinstance(label, str) else label
    return F.regexp_replace(F.lower(c), _SEPARATORS, "_")


def sanitize_label_text(label: str) -> str:
    """The same rule for a plain string, used when naming pivot columns."""
    return re.sub(_SEPARATORS, "_", label.lower())
