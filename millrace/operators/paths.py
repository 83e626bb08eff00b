"""Which nodes of a graph the paths of a pattern connect.

A pattern is written as a regular expression over edge types and read as operations on relations, sets
of (start, end) pairs: one type after another is a join, a choice a union, any number of repeats a
closure. Every step keeps distinct pairs only, so neither the number nor the length of paths adds rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.graph import led_on, shortest_paths

TOKEN = re.compile(r"\s*(\w+|[()*|^])")


class PatternError(ValueError):
    """Raised for a pattern that can't be read."""


def _turned(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("node").alias("root"), F.col("root").alias("node"))


@dataclass
class Relation:
    """Pairs ``root, node``; with ``empty`` also every node with itself. No ``pairs`` stands for none.

    ``loop`` stands for any number of its pairs in a row. It is not worked out by itself as long as it
    follows or precedes other pairs, which are far fewer than all pairs that a loop connects.
    """

    pairs: DataFrame | None = None
    empty: bool = False
    loop: DataFrame | None = None

    def whole(self) -> Relation:
        """The same relation without a loop."""
        if self.loop is None:
            return self
        return Relation(shortest_paths(self.loop, "root", "node").select("root", "node"), True)

    def then(self, other: Relation) -> Relation:
        """Paths of this relation followed by those of the other."""
        if self == Relation(empty=True):
            return other
        if other == Relation(empty=True):
            return self
        if other.loop is not None:
            first = self.whole()
            found = Relation(led_on(first.pairs, other.loop)) if first.pairs is not None else Relation()
            return found.either(other) if first.empty else found
        if self.loop is not None:
            found = Relation(_turned(led_on(_turned(other.pairs), _turned(self.loop)))) if other.pairs is not None else Relation()
            return found.either(self) if other.empty else found
        found = Relation(empty=self.empty and other.empty)
        if self.pairs is not None and other.pairs is not None:
            left = self.pairs.withColumnRenamed("node", "via")
            found.pairs = left.join(other.pairs.withColumnRenamed("root", "via"), "via").select("root", "node").distinct()
        if self.empty:
            found = found.either(Relation(other.pairs))
        return found.either(Relation(self.pairs)) if other.empty else found

    def either(self, other: Relation) -> Relation:
        """Paths of one relation or the other."""
        one, two = self.whole(), other.whole()
        pairs = two.pairs if one.pairs is None else one.pairs
        if one.pairs is not None and two.pairs is not None:
            pairs = one.pairs.unionByName(two.pairs).distinct()
        return Relation(pairs, one.empty or two.empty)

    def repeated(self) -> Relation:
        """Any number of paths of this relation in a row, none included."""
        if self.loop is not None or self.pairs is None:
            return self if self.loop is not None else Relation(empty=True)
        return Relation(empty=True, loop=self.pairs)


def match_paths(pattern: str, edges: Callable[[str], DataFrame]) -> Relation:
    """The relation of a pattern; ``edges`` gives a type's distinct pairs ``root, node``.

    Types follow each other in the order walked. ``*`` after a type or a parenthesised group means any number, ``|`` separates
    choices, ``^`` before a type walks it backwards. What follows in a row is joined from its end, so that
    starts that share a way share its join.
    """
    tokens, at = [], 0
    while pattern[at:].strip():
        found = TOKEN.match(pattern, at)
        if not found:
            raise PatternError(f"unexpected {pattern[at:].strip()[0]!r} in {pattern!r}")
        tokens.append(found[1])
        at = found.end()

    def take(expected: str | None = None) -> str:
        if not tokens or expected and tokens[0] != expected:
            raise PatternError(f"{expected or 'an edge type'} is missing in {pattern!r}")
        return tokens.pop(0)

    def choice() -> Relation:
        found = row()
        while tokens and tokens[0] == "|":
            take()
            found = found.either(row())
        return found

    def row() -> Relation:
        items = []
        while tokens and tokens[0] not in "|)":
            items.append(item())
        found = Relation(empty=True)
        for relation in reversed(items):
            found = relation.then(found)
        return found

    def item() -> Relation:
        token = take()
        if token == "(":
            found = choice()
            take(")")
        else:
            backwards = token == "^"
            name = take() if backwards else token
            if not name[0].isalpha():
                raise PatternError(f"unexpected {name!r} in {pattern!r}")
            pairs = edges(name)
            found = Relation(_turned(pairs) if backwards else pairs)
        while tokens and tokens[0] == "*":
            take()
            found = found.repeated()
        return found

    found = choice()
    if tokens:
        raise PatternError(f"unexpected {tokens[0]!r} in {pattern!r}")
    return found.whole()
