"""String column expressions: splitting lines and ids into pieces.

All of these are built-in Spark expressions (JVM side, inside whole-stage
codegen); none calls back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_words(line: Column | str) -> Column:
    """Non-empty pieces of a line cut at the space character U+0020.

    Tabs, punctuation and every other character stay inside the words; case and
    Unicode form are left as they are.
    """
    return F.filter(F.split(_col(line), " ", -1), lambda w: w != "")


def comma_space_tokens(line: Column | str) -> Column:
    """Non-empty pieces of a line cut at every comma and every space."""
    return F.filter(F.split(_col(line), "[, ]", -1), lambda w: w != "")


def split_drop_trailing(value: Column | str, delimiter: str) -> Column:
    """Cut at every ``delimiter``, keep leading and inner empty pieces, drop trailing ones.

    This follows ``String.split`` of JVM languages (``"a__b_"`` gives
    ``["a", "", "b"]`` and ``"_"`` gives no piece), except that an empty string
    also gives no piece. The
    trailing delimiters are stripped with ``\\z`` (the absolute end of input), so
    a trailing carriage return still counts as a piece.
    """
    quoted = re.escape(delimiter)
    stripped = F.regexp_replace(_col(value), f"(?:{quoted})+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1))
