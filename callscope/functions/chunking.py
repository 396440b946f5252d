"""Greedy chunking of a text into pieces of at most ``width`` code points.

The rule is the standard greedy wrap of Python's ``textwrap``: tabs expand to
8-column stops, each white-space character becomes a space, words break at
spaces and after hyphens inside words, a word longer than the width is split,
and white space at a break is dropped.  Blank and null texts have no chunks.

Most texts need none of the wrap's special rules: they hold no hyphen, no
tab, no Unicode or leading white space and no word longer than the width.  For those the
greedy wrap is one native regular expression (longest run that starts and
ends on a non-space, fits the width and is followed by spaces or the end), so
they never leave the JVM.  The other texts go through ``textwrap`` in an
Arrow-batched pandas UDF; simple rows reach the UDF as nulls, so their text is
not shipped to Python.  Either way chunking is a narrow map and never
shuffles.
"""

from __future__ import annotations

import textwrap

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def wrap_text(text: str | None, width: int) -> list[str]:
    """Chunks of one text (the plain-Python form of the rule)."""
    if text is None:
        return []
    return textwrap.wrap(text, width)


def _make_udf(width: int):
    if width < 1:
        raise ValueError(f"invalid width {width} (must be > 0)")

    @F.pandas_udf(ArrayType(StringType()))
    def chunk_udf(texts: pd.Series) -> pd.Series:
        wrapper = textwrap.TextWrapper(width=width)
        return pd.Series([wrapper.wrap(t) if isinstance(t, str) else [] for t in texts])

    return chunk_udf


_UDFS: dict[int, object] = {}

# The white space the wrap knows: tab, newline, vertical tab, form feed,
# carriage return and space.
_WS = "\\t\\n\\x0B\\f\\r "

# White space it does not break at, but drops where a line holds nothing else.
_OTHER_WS = "\\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"


def needs_full_wrap(text: Column, width: int) -> Column:
    """True where the native fast path may differ from the full wrap: a
    hyphen, a tab, Unicode or leading white space, or a word longer than ``width``."""
    return text.rlike(f"[-\\t{_OTHER_WS}]|^[{_WS}]|[^{_WS}]{{{width + 1}}}")


def native_chunks(text: Column, width: int) -> Column:
    """The greedy wrap as one regular expression; exact for texts where
    :func:`needs_full_wrap` is false."""
    spaced = F.regexp_replace(text, "[\\n\\x0B\\f\\r]", " ")
    inner = "" if width == 1 else f"(?:.{{0,{width - 2}}}\\S)?"
    wrapped = F.regexp_extract_all(spaced, F.lit(f"(?s)(\\S{inner})(?: +|\\z)"), 1)
    # A text that fits is one chunk without its trailing spaces; no regex needed.
    n = F.length(text)
    return (
        F.when(n == 0, F.array().cast("array<string>"))
        .when(n <= width, F.array(F.rtrim(spaced)))
        .otherwise(wrapped)
    )


def chunk_column(text: Column | str, width: int = 500, native: bool = True) -> Column:
    """``array<string>`` of the chunks of ``text``, in text order."""
    if width not in _UDFS:
        _UDFS[width] = _make_udf(width)
    col = F.col(text) if isinstance(text, str) else text
    if not native:
        return _UDFS[width](col)
    full = F.coalesce(needs_full_wrap(col, width), F.lit(True))
    wrapped = _UDFS[width](F.when(full, col))
    return F.when(col.isNull(), F.array().cast("array<string>")).when(full, wrapped).otherwise(native_chunks(col, width))
