"""Text clean-up expressions.

Two notions of trimming coexist in the source systems: the ERP extracts trim
ASCII spaces only (a tab survives), while the graph loads strip every kind of
Unicode white space from keys. Both are plain Column expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space range U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
ASCII_WHITE_SPACE = "\t\n\x0b\x0c\r "
WHITE_SPACE = ASCII_WHITE_SPACE + "\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL.

    One native ``btrim`` over the White_Space characters. It is cheaper than
    a regular expression per value and keeps the generated code small, which
    matters because key stripping appears in most projections and filters.
    ``btrim`` compares both edges with every character it may remove, so text
    that is all ASCII is compared with the six that can occur in it.
    """
    col = F.col(c) if isinstance(c, str) else c
    is_ascii = F.octet_length(col) == F.length(col)
    return F.btrim(col, F.when(is_ascii, F.lit(ASCII_WHITE_SPACE)).otherwise(F.lit(WHITE_SPACE)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only, as the ERP extracts do."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def empty_to_null(c: Column | str) -> Column:
    """Turn the empty string into NULL, leaving everything else unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces, then turn an empty result into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def non_empty(c: Column | str) -> Column:
    """True when the value is neither NULL nor the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != F.lit(""))


def is_padded(c: Column | str) -> Column:
    """True when the value differs from its stripped form (NULL gives false)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col != strip_ws(col), F.lit(False))
