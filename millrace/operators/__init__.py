"""Generic operators: relational helpers, upserts, ordered chains, graph loops."""

from millrace.operators.chains import ordered_chain
from millrace.operators.graph import dependency_levels, reachable
from millrace.operators.relational import (
    distinct_rows,
    drop_columns,
    expand,
    expand_optional,
    first_per_key,
    flag_match,
    having_children,
    in_window,
    require_keys,
    resolve_aliases,
    restrict_to_keys,
    select_columns,
    sort_nulls_last,
    top_n,
    union_all,
    with_constants,
    with_endpoints,
    with_parent,
)
from millrace.operators.upsert import Supplied, insert_if_absent, last_row_wins, merge_maps, upsert_columns

__all__ = [
    "Supplied",
    "dependency_levels",
    "distinct_rows",
    "drop_columns",
    "expand",
    "expand_optional",
    "first_per_key",
    "flag_match",
    "having_children",
    "in_window",
    "insert_if_absent",
    "last_row_wins",
    "merge_maps",
    "ordered_chain",
    "reachable",
    "require_keys",
    "resolve_aliases",
    "restrict_to_keys",
    "select_columns",
    "sort_nulls_last",
    "top_n",
    "union_all",
    "upsert_columns",
    "with_constants",
    "with_endpoints",
    "with_parent",
]
