"""Column expressions for text: the word tokenizer and the watched-folder
name filter.  All are built-in Spark expressions, evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not ASCII letters, digits or underscore
# (the ASCII-only meaning of \W).
SEPARATORS = "[^A-Za-z0-9_]+"

# Name prefixes the folder watcher skips, compared case-sensitively.
EXCLUDED_PREFIXES = (".", "_", "GRP")


def tokens(line: Column) -> Column:
    """Lower-case with full Unicode rules, then split on separator runs.

    Empty tokens follow the classic line-splitter rules: a leading separator
    gives a leading ``''``; trailing empties are removed; an empty line gives
    one ``''``; a line of separators only gives none.
    """
    lowered = F.lower(line)
    trimmed = F.regexp_replace(lowered, SEPARATORS + "$", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATORS, -1))
    )


# Runs of ASCII letters, digits and underscore: the non-empty tokens.
WORD = "[A-Za-z0-9_]+"


def words(line: Column) -> Column:
    """The non-empty tokens of :func:`tokens`, in order.

    Matching the word runs directly is several times faster than splitting
    on the separators and dropping empty pieces.
    """
    return F.regexp_extract_all(F.lower(line), F.lit(WORD), 0)


def path_admitted(path: Column, excluded: Sequence[str] = EXCLUDED_PREFIXES) -> Column:
    """True when every ``/``-separated component of ``path`` is non-empty and
    starts with none of the excluded prefixes.  Applies to folders and files."""

    def ok(component: Column) -> Column:
        cond = component != ""
        for p in excluded:
            cond = cond & ~component.startswith(p)
        return cond

    return F.forall(F.split(path, "/"), ok)
