"""Case-insensitive LIKE matching over the whole search text.

'%' matches any run of characters, '_' exactly one, and a backslash makes the
next character literal.  Letter case is ignored for every script (Cyrillic
included) while 'ё' and 'е' stay different letters.  A trailing lone backslash
is an error and a NULL pattern or text never matches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Backslash pairs, so that an escaped backslash is consumed before the next one.
_ESCAPED_SPECIAL = r"(\\[%_\\])|\\([^%_\\])"


class PatternError(ValueError):
    """A pattern that ends in a lone backslash."""


def ends_in_lone_backslash(pattern: str) -> bool:
    trailing = len(pattern) - len(pattern.rstrip("\\"))
    return trailing % 2 == 1


def normalize(pattern: str | None) -> str | None:
    """Drop backslashes before ordinary characters; Spark's LIKE rejects them."""
    if pattern is None:
        return None
    if ends_in_lone_backslash(pattern):
        raise PatternError(f"pattern ends in a lone backslash: {pattern!r}")
    return re.sub(r"\\(.)", lambda m: m.group(0) if m.group(1) in "%_\\" else m.group(1),
                  pattern, flags=re.S)


def lone_backslash(pattern: Column) -> Column:
    """True when a pattern column ends in an odd number of backslashes."""
    return pattern.rlike(r"(?s)(^|[^\\])(\\\\)*\\\z")


def normalized(pattern: Column) -> Column:
    """Column form of :func:`normalize` for patterns that are valid."""
    return F.regexp_replace(pattern, "(?s)" + _ESCAPED_SPECIAL, "$1$2")


def matches(text: Column, pattern: Column) -> Column:
    """Whole-text case-insensitive LIKE of a normalized pattern column."""
    return F.coalesce(F.ilike(text, pattern, F.lit("\\")), F.lit(False))


def matches_literal(text: Column, pattern: str | None) -> Column:
    """Match against one pattern given as text; NULL patterns match nothing."""
    norm = normalize(pattern)
    if norm is None:
        return F.lit(False)
    return F.coalesce(F.ilike(text, F.lit(norm), F.lit("\\")), F.lit(False))


def literal_runs(pattern: str) -> list[str]:
    """Lower-cased runs of literal characters of a normalized pattern."""
    runs, cur, i = [], [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            cur.append(pattern[i + 1])
            i += 2
            continue
        if ch in "%_":
            if cur:
                runs.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if cur:
        runs.append("".join(cur))
    return [r.lower() for r in runs]
