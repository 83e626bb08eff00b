"""The source mix against a plain computation of targets, sizes and limits."""

from __future__ import annotations

import collections
import re

from millrace.llm.mixing import mix_documents, mix_shares
from tests.llm.conftest import prose


def targets(sizes, weights, total, most=2):
    """Shares by weight; full sources are set aside and the rest is shared anew until none is above its limit."""
    full = set()
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in full)
        left = total - sum(most * sizes[s] for s in full)
        found = {s: most * sizes[s] if s in full else left * w / open_weight for s, w in weights.items()}
        above = {s for s in weights if s not in full and found[s] > most * sizes[s]}
        if not above:
            return found
        full |= above


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(i, 1 + i * i % 97), f"s{i % 4}", 0) for i in range(240)]
    rows += [(1000, prose(7, 5000), "s1", 0), (1001, None, "s1", 0), (1002, "", None, 0), (1003, "a b c", None, 0)]
    rows += [(1003, "a b c", None, 0), (None, prose(8, 30), "s2", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int").repartition(7)
    weights = {"s0": 3.0, "s1": 1.0, "s2": 2.0, "s3": 3.0, None: 1.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    found = mix_shares(documents, table, share=1.5).collect()

    words = collections.Counter()
    for _, text, source, _ in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = targets(words, weights, 1.5 * words.total())
    sources = {(key, source) for key, _, source, _ in rows}
    taken = collections.Counter()
    for r in found:
        assert r.taken == r.copies * r["size"] <= 2 * r["size"]
        source = next(s for s, total in words.items() if (r.doc_id, s) in sources)
        assert abs(r.target - expected[source]) < 1e-6 and r.source_size == words[source]
        taken[source] += r.taken
    assert len(found) == len(rows)
    assert all(abs(taken[s] - expected[s]) <= 30 for s in weights)

    again = mix_shares(documents.repartition(3), table, share=1.5)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    mixed = mix_documents(documents, table, share=1.5)
    assert mixed.schema == documents.schema
    copies = collections.Counter(r.doc_id for r in mixed.collect())
    assert copies == +collections.Counter({k: sum(r.copies for r in found if r.doc_id == k) for k, *_ in rows})


def test_mix_of_nothing_and_of_sources_without_weight(spark):
    documents = spark.createDataFrame([(1, "a b", "x"), (2, "c d", "y")], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert mix_shares(documents.limit(0), weights).count() == 0
    assert {r.doc_id: r.copies for r in mix_shares(documents, weights).collect()} == {1: 2, 2: 0}
