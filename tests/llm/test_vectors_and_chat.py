"""Vector search and chat formatting against brute force."""

from __future__ import annotations

import hashlib

import numpy as np

from millrace.llm.chat import conversation_digests, format_conversations
from millrace.llm.top_k import top_products, whole_vectors


def test_search_equals_brute_force_with_ties(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8)).round(2)
    vectors[50:120] = vectors[50]
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = top_products(table, table.where("id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    whole, expected = np.floor(vectors * 64), []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == expected
    assert top_products(table.limit(0), table.limit(0)).count() == 0


def test_shorter_vectors_count_as_filled_up_with_zeros(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, [0.0, 5.0, 9.0])]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), scale=1)
    found = top_products(table, table.where("id = 0"))
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(2, 10), (1, 3)]


def test_conversations_read_back_exactly(spark):
    # Invented turns that hold the template's own control strings and escapes.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<\\s> é <"),
        (1, 2, "assistant", "</s>\n<s>user\n"),
        (2, 0, None, None),
        (None, 5, "a\nb\\n<s>", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for key in (1, 2, None):
        own = [t for t in turns if t[0] == key]
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert found[key].turns_sha256 == digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (found[key].n_turns, found[key].loss_chars, found[key].loss_sha256) == (len(own), len(learned), digest(learned))
    assert conversation_digests(format_conversations(table.limit(0))).count() == 0


def test_stored_conversations_read_back_in_any_order(spark, tmp_path):
    # Made-up turns; one conversation holds nearly all of them and spans many parts.
    turns = [(i // 900, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(1000)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(9)
    formatted = format_conversations(table)
    formatted.repartition(11, "formatted").write.parquet(str(tmp_path / "parts"))
    stored = spark.read.parquet(str(tmp_path / "parts"))
    assert stored.where("conv_id = 0").count() > 1
    found = {r.conv_id: r for r in conversation_digests(stored).collect()}
    for key in (0, 1):
        own = "".join(f"{role}\n{text}\n" for conv, _, role, text in turns if conv == key)
        assert found[key].turns_sha256 == hashlib.sha256(own.encode()).hexdigest()
