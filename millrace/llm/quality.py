"""Judge documents by their text and by the sites they come from.

A logistic regression on a text's statistics (kinds of characters, word lengths, repeats)
gives each document a probability of being good. Sites form two levels, host and path. A site's
rate is the mean probability of its documents, drawn toward its parent's rate: the fewer
documents it has, and the less sites differ beyond chance, the more. The final odds are
the text's odds times the ratio of the site's odds to the corpus's. Only grouped sums of all
documents are needed for the rates.

The regression is fitted to at most ``SAMPLE`` labelled documents, chosen by hash. Null and
empty texts are judged like any other. Null hosts and paths are sites of their own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from millrace.llm.text_arrays import mix64, slice_hashes, text_blocks, words
from millrace.sources.storage import materialize

SAMPLE = 20_000
FEATURES = 16


def _byte_classes() -> np.ndarray:
    """Letters, capitals, digits, prose punctuation, other symbols, white space, and the bytes of wide characters."""
    table = np.full(256, 4, np.int64)
    for number, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?")):
        table[list(members)] = number
    table[[*range(9, 14), 32]] = 5
    table[128:192], table[192:] = 7, 6
    return table


_CLASSES = _byte_classes()


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text."""
    count, sizes = len(offsets) - 1, np.diff(offsets)
    text = np.repeat(np.arange(count), sizes)
    kinds = np.bincount(text * 8 + _CLASSES[data], minlength=8 * count).reshape(count, 8).astype(np.float64)
    lines = np.bincount(text[data == 10], minlength=count)
    starts, ends, bounds = words(data, offsets)
    number = np.diff(bounds)
    whose = np.repeat(np.arange(count), number)
    hashes = slice_hashes(data, starts, ends)
    own = np.sort(mix64(hashes + mix64(whose.astype(np.uint64))) >> np.uint64(24) | whose.astype(np.uint64) << np.uint64(40))
    new = np.append(True, own[1:] != own[:-1])[: len(own)]
    distinct = np.bincount((own[new] >> np.uint64(40)).astype(np.int64), minlength=count)
    again = (hashes[1:] == hashes[:-1]) & (whose[1:] == whose[:-1])
    repeats = np.bincount(whose[1:][again], minlength=count)
    long = np.bincount(whose[ends - starts > 18], minlength=count)
    chars, total = np.maximum(kinds[:, :7].sum(1), 1), np.maximum(number, 1)
    return np.column_stack(
        [
            kinds[:, :7] / chars[:, None],
            np.sqrt(kinds[:, 4] / chars),
            np.sqrt(kinds[:, 1] / chars),
            np.log1p(number),
            distinct / total,
            np.log(np.maximum(distinct, 1)) / np.log(total + 1),
            repeats / total,
            long / total,
            chars / total / 10,
            lines / total,
        ]
    )


class TextModel(NamedTuple):
    """A fitted regression: log-odds of a good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _terms(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), x, np.minimum(x * x, 25)])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.clip(self._terms(x) @ self.weights, -12, 12)

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> TextModel:
        """Newton steps for the penalised likelihood; without labels every text has even odds."""
        mean, scale = (features.mean(0), features.std(0) + 1e-6) if len(features) else (np.zeros(FEATURES), np.ones(FEATURES))
        x = cls._terms(np.clip((features - mean) / scale, -8, 8))
        w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
        ridge[0] = 1e-3
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (good - p) - ridge * w)
            w = w + step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, w)


def fit_text_model(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> TextModel:
    """Fit the regression to a bounded sample of labelled documents."""
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("own"), F.col(label).cast("double").alias("good"))
    chosen = chosen.orderBy(F.xxhash64("own"), "own").limit(SAMPLE)
    rows = documents.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("own")).select(text, "good")

    def measure(batches):
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(0)):
                found = text_features(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(list(found)), batch.column(1)[first:end]], names=["x", "good"])

    found = rows.mapInArrow(measure, "x array<double>, good double").limit(2 * SAMPLE).toPandas()
    features = np.array(found["x"].tolist()).reshape(-1, FEATURES)
    return TextModel.fit(features, found["good"].to_numpy(np.float64))


def with_text_odds(documents: DataFrame, model: TextModel, name: str, text: str = "text") -> DataFrame:
    """The documents with a column ``name``: log-odds by text alone."""
    at = documents.columns.index(text)
    names = [*documents.columns, name]

    def judge(batches):
        for batch in batches:
            odds = [model.log_odds(text_features(data, offsets)) for _, _, data, offsets in text_blocks(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(odds or [np.empty(0)]))], names=names)

    return documents.mapInArrow(judge, StructType([*documents.schema.fields, StructField(name, DoubleType())]))


def site_rates(judged: DataFrame, odds: str, host: str, path: str) -> tuple[DataFrame, float]:
    """(``own_host``, ``own_path``, ``host_rate``, ``path_rate``) and the corpus's rate."""
    good = 1 / (1 + F.exp(-F.col(odds)))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("ss")]
    paths = judged.select(F.col(host).alias("own_host"), F.col(path).alias("own_path"), good.alias("p"))
    # written once: the rates below ask for these sums several times
    paths = materialize(paths.groupBy("own_host", "own_path").agg(*sums), job="sites")
    hosts = paths.groupBy("own_host").agg(*(F.sum(c).alias(f"host_{c}") for c in ("n", "s", "ss")))
    total = hosts.agg(F.sum("host_n"), F.sum("host_s")).first()
    rate = (total[1] or 0.0) / total[0] if total[0] else 0.5
    hosts = hosts.withColumn("host_rate", _shrunk(hosts, "host_n", "host_s", "host_ss", F.lit(rate)))
    hosts = hosts.select(F.col("own_host").alias("parent"), "host_rate")
    paths = paths.join(hosts, F.col("own_host").eqNullSafe(F.col("parent")))
    paths = paths.withColumn("path_rate", _shrunk(paths, "n", "s", "ss", F.col("host_rate")))
    return paths.select("own_host", "own_path", "host_rate", "path_rate"), rate


def _shrunk(sites: DataFrame, n: str, s: str, ss: str, parent: Column) -> Column:
    """Each site's mean drawn toward its parent's rate, by the variance within sites over that between them."""
    n, s, ss = F.col(n), F.col(s), F.col(ss)
    found = sites.agg(
        F.sum(ss - s * s / n), F.sum(n), F.count(F.lit(1)), F.sum(n * F.pow(s / n - parent, 2)), F.sum(n * n)
    ).first()
    spread, total, count, apart, squares = (float(x or 0) for x in found)
    within = spread / max(total - count, 1) + 1e-6
    between = max((apart - (count - 1) * within) / max(total - squares / max(total, 1), 1), 1e-6)
    weight = within / between
    return (s + weight * parent) / (n + weight)


def judge_documents(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang"
) -> tuple[DataFrame, list[str]]:
    """The documents with four more columns, and those columns' names: log-odds by text, rates of host and path, probability."""
    longest = max(documents.columns, key=len)
    names = [f"{name}_{longest}" for name in ("odds", "host_rate", "path_rate", "good")]  # no column has these
    model = fit_text_model(documents, labels, key, text)
    sites, rate = site_rates(with_text_odds(documents.select(text, host, path), model, names[0], text), names[0], host, path)
    sites = sites.select(*(F.col(c).alias(f"{c}_{longest}") for c in sites.columns))
    same = F.col(host).eqNullSafe(F.col(f"own_host_{longest}")) & F.col(path).eqNullSafe(F.col(f"own_path_{longest}"))
    found = with_text_odds(documents, model, names[0], text).join(sites, same, "left")

    def logit(p):
        return F.log(p / (1 - p))

    bounded = F.greatest(F.least(F.col(names[2]), F.lit(0.999)), F.lit(0.001))
    shift = logit(bounded) - logit(F.lit(min(max(rate, 0.001), 0.999)))
    found = found.withColumn(names[3], 1 / (1 + F.exp(-F.col(names[0]) - shift)))
    return found.select(*documents.columns, *names), names


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.5, **columns: str) -> DataFrame:
    """The documents whose probability of being good is at least ``least``, all columns as they were."""
    judged, names = judge_documents(documents, labels, **columns)
    return judged.where(F.col(names[3]) >= least).select(*documents.columns)
