"""Case-insensitive substring predicates used by the pair searches.

Two modes:

* ``like``: the term is a SQL LIKE fragment.  ``_`` matches one character,
  ``%`` any run, everything else (quotes and backslashes included) is
  literal.  An empty term matches any non-NULL text.
* ``literal``: the term is a plain substring; ``%`` and ``_`` are ordinary.

NULL text or a NULL term never matches.  Case is ignored (both sides are
lower-cased by Spark), accents are not folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("like", "literal")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_fragment_pattern(term: Column) -> Column:
    """``%term%`` with the LIKE escape character (backslash) made literal."""
    escaped = F.regexp_replace(F.lower(term), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def contains_ignore_case(text: Column | str, term: Column | str, mode: str = "like") -> Column:
    """True when ``term`` occurs in ``text`` ignoring case (see module doc)."""
    text_c, term_c = _as_col(text), _as_col(term)
    lowered = F.lower(text_c)
    if mode == "like":
        hit = F.like(lowered, like_fragment_pattern(term_c))
    elif mode == "literal":
        hit = F.instr(lowered, F.lower(term_c)) > 0
    else:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return F.coalesce(hit & text_c.isNotNull() & term_c.isNotNull(), F.lit(False))


def sql_string_literal(value: str) -> str:
    """Quote a Python string as a SQL string literal (single quotes doubled)."""
    return "'" + value.replace("'", "''") + "'"


def quote_identifier(name: str) -> str:
    """Double-quote an identifier for ANSI SQL databases."""
    return '"' + name.replace('"', '""') + '"'
