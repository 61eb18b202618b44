"""Content keys: a repeatable identity for a row computed from its values alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NULL = "\u0000"
_SEP = "\u001f"


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Adding 0.0 turns -0.0 into 0.0, which compares equal to it.
        c = c + F.lit(0.0)
    return F.coalesce(c.cast("string"), F.lit(_NULL))


def content_key(fields: list[tuple[str, T.DataType]]) -> Column:
    """128-bit md5 (hex) of a NULL-safe text encoding of the given columns.

    Equal contents give equal keys on every run and any partitioning, with no
    global sort or sequence; 128 bits keep collisions negligible at billions
    of rows, where a 64-bit hash would not.
    """
    return F.md5(F.concat_ws(_SEP, *[_text(F.col(n), t) for n, t in fields]))
