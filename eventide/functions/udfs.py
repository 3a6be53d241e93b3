"""User-function surface: a table function registered by name for SQL ``LATERAL`` use.

Jobs in this package use built-in generators (``posexplode``), which stay in
the JVM; the Python table function is the form a user extends with their own
logic, at the cost of calling Python once per input row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf


@udtf(returnType="pos int, word string")
class SplitPieces:
    """Cut a string at ``_`` (or a given delimiter): leading and inner empty pieces
    kept, trailing ones dropped; one row per piece with its 1-based position."""

    def eval(self, text: str | None, delimiter: str = "_"):
        if text is None:
            return
        pieces = text.split(delimiter)
        while pieces and pieces[-1] == "":
            pieces.pop()
        for i, piece in enumerate(pieces, start=1):
            yield i, piece


def register_split_pieces(spark: SparkSession, name: str = "split_pieces") -> None:
    """Register :class:`SplitPieces` so SQL can call ``LATERAL split_pieces(col)``."""
    spark.udtf.register(name, SplitPieces)
