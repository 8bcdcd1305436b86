"""Text helpers: null words, backslash escapes and leading white space."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmetrics.schemas import NULL_TOKENS

# One token per escape (a pair of \uNNNN that names one character beyond U+FFFF, \xNN, \uNNNN, a
# doubled backslash), a lone backslash, or a run of
# plain text. Scanning left to right makes "\\x41" a backslash followed by the text "x41".
_HIGH, _LOW = r"\\u[dD][89abAB][0-9a-fA-F]{2}", r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_ESCAPE_TOKENS = rf"({_HIGH}{_LOW}|" + r"\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\\\|\\|[^\\]+)"

# Leading white space as Python's str.isspace sees it: Unicode White_Space plus the
# information separators U+001C to U+001F.
_LEADING_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_escapes(c: Column | str) -> Column:
    """Expand ``\\xNN``, ``\\uNNNN`` and ``\\\\`` into the characters they name.

    Two ``\\uNNNN`` that are the halves of a surrogate pair name one character; a half without
    the other is kept as written, as is every other character, including a lone backslash. Runs entirely in the JVM:
    the text is split into escape and plain tokens, each escape is decoded from its hex code
    point, and the tokens are joined again.
    """
    c = _col(c)
    tokens = F.regexp_extract_all(c, F.lit(_ESCAPE_TOKENS), 1)

    def expand(t: Column) -> Column:
        return (
            F.when(t.startswith("\\x"),
                   F.decode(F.unhex(F.concat(F.lit("00"), F.substring(t, 3, 2))), "UTF-16BE"))
            .when(t.rlike(f"^{_HIGH}{_LOW}$"),
                  F.decode(F.unhex(F.concat(F.substring(t, 3, 4), F.substring(t, 9, 4))), "UTF-16BE"))
            .when(t.rlike(r"^\\u(?![dD][89a-fA-F])"), F.decode(F.unhex(F.substring(t, 3, 4)), "UTF-16BE"))
            .when(t == F.lit("\\\\"), F.lit("\\"))
            .otherwise(t)
        )

    decoded = F.array_join(F.transform(tokens, expand), "")
    # Text without a backslash needs no work; empty text stays empty rather than null.
    return F.when(F.instr(c, "\\") > 0, decoded).otherwise(c)


def has_escape(c: Column | str) -> Column:
    """True when the text holds at least one escape this module expands."""
    return _col(c).rlike(r"\\(x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|\\)")


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the text is one of the null words (the empty string included)."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_leading_whitespace(c: Column | str) -> Column:
    """Remove leading white space (spaces, tabs, no-break and other Unicode spaces)."""
    return F.regexp_replace(_col(c), _LEADING_WHITESPACE, "")
