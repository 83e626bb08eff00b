"""Small invented documents with odd rows, and the tokenizer folder from TOKENIZER_DIR."""

from __future__ import annotations

import os
import random

import pytest

SHAPE = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, key string"


def prose(seed: int, count: int) -> str:
    """Made-up sentences of made-up words."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(count)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words)) + "."


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120)
    near = [base.replace(base.split()[i], f"edit{i}", 1) for i in (3, 60, 110)]
    return [
        (1, base),
        (2, base.upper()),
        (3, base),
        *((4 + i, t) for i, t in enumerate(near)),
        (10, None),
        (11, ""),
        (12, "two words"),
        (13, "Two  words"),
        (14, " \n\t"),
        (15, "x" * 40_000),
        (16, prose(2, 6000)),
        (17, "İ ſ K 漢字 😀 it's we'll '' \x00"),
        (18, prose(3, 80)),
        (18, prose(3, 80)),
        (None, prose(4, 50)),
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table whose other columns bear names that operators use themselves."""
    rows = [(i, t, "en", "a" if (i or 0) % 2 else None, len(t or ""), 0, "k") for i, t in texts]
    return spark.createDataFrame(rows, SHAPE).repartition(5)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
