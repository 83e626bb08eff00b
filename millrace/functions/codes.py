"""Business-code expressions: part-type decoding and work-order lifecycle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.parse import ZERO_DATETIME
from millrace.functions.text import trim_spaces

# Material-master part type codes and their names in the graph.
PART_TYPE_NAMES = {"P": "Buy", "M": "Make", "S": "OutSource", "X": "Virtual"}


def decode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map the trimmed, upper-cased code through ``mapping``.

    A blank code gives NULL; an unknown code passes through trimmed, in its
    original case; NULL stays NULL.
    """
    trimmed = trim_spaces(c)
    upper = F.upper(trimmed)
    out = F.when(trimmed == "", F.lit(None).cast("string"))
    for code, name in mapping.items():
        out = out.when(upper == code, F.lit(name))
    return out.otherwise(trimmed)


def lifecycle_status(start: Column | str, end: Column | str) -> Column:
    """'released' without a start, 'in_progress' without an end, else 'completed'.

    The all-zero datetime counts as missing.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (
        F.when(s.isNull() | (s == ZERO_DATETIME), F.lit("released"))
        .when(e.isNull() | (e == ZERO_DATETIME), F.lit("in_progress"))
        .otherwise(F.lit("completed"))
    )
