"""Text quality by regularised quadratic discriminant analysis.

Each text is described by transformed statistics of its characters, words
and lines. Per class, Spark sums these and their products over all labelled
rows; the class covariances are shrunk towards their diagonals, factored
once, and texts are scored by the difference of the two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.text_arrays import PUNCTUATION, blocks

_LINE_FEED = np.arange(256) == 0x0A
_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".,;:!?'\"()-"])
_BYTE_GROUPS = (
    (np.arange(256) >= 0x30) & (np.arange(256) <= 0x39),
    (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A),
    _SENTENCE,
    PUNCTUATION & ~_SENTENCE & (np.arange(256) > 0x20),
    _LINE_FEED,
)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return np.diff(total[bounds])


def _repeated(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each text's items that occur earlier in the same text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((items, text))
    again = np.zeros(len(items), bool)
    again[1:] = (items[order][1:] == items[order][:-1]) & (text[order][1:] == text[order][:-1])
    return _per_text(again, bounds) / np.maximum(np.diff(bounds), 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has all zeros but for its size."""
    rows = [np.zeros((0, 11))]
    for block, lines in zip(blocks(texts), blocks(texts, _LINE_FEED)):
        size = np.maximum(np.diff(block.offsets), 1)
        n_words = np.diff(block.bounds)
        length = (block.ends - block.starts).astype(float)
        mean = _per_text(length, block.bounds) / np.maximum(n_words, 1)
        spread = np.sqrt(np.maximum(_per_text(length**2, block.bounds) / np.maximum(n_words, 1) - mean**2, 0))
        shares = [np.sqrt(_per_text(group[block.data], block.offsets) / size) for group in _BYTE_GROUPS]
        rows.append(
            np.column_stack(
                [
                    np.log1p(np.diff(block.offsets)), np.log1p(mean), np.log1p(spread), *shares,
                    _repeated(block.words, block.bounds), _repeated(lines.words, lines.bounds),
                    np.log1p(n_words / np.maximum(np.diff(lines.bounds), 1)),
                ]
            )
        )
    return np.concatenate(rows)


def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series(list(statistics(pa.array(texts, pa.large_string()))))


def text_statistics(text: Column) -> Column:
    """The statistics that the model sees; null counts as an empty text."""
    return F.pandas_udf(_statistics, "array<double>")(F.coalesce(text, F.lit("")))


class MissingClassError(ValueError):
    """Only one class, or none, has labelled rows."""


@dataclass(frozen=True)
class Discriminant:
    """Per class 0 and 1: mean, inverse Cholesky factor and log-density offset."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        log = [c - 0.5 * np.sum(((rows - m) @ w.T) ** 2, axis=1) for m, w, c in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all rows of ``labelled`` (columns ``statistics``, ``label`` 0 or 1).

    Raises MissingClassError unless both classes have rows.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label")["statistics"]:
                x = np.stack(rows)
                x = np.column_stack([np.ones(len(x)), x])
                yield pd.DataFrame({"label": label, "place": np.arange(x.shape[1] ** 2), "total": (x.T @ x).ravel()})

    sums = (
        labelled.where("label in (0, 1)").select(F.col("label").cast("int"), "statistics")
        .mapInPandas(moments, "label int, place int, total double")
        .groupBy("label", "place").agg(F.sum("total").alias("total")).toPandas()
    )
    if sums["label"].nunique() < 2:
        raise MissingClassError("both quality classes need labelled rows")
    means, whiten, offsets = [], [], []
    for label in (0, 1):
        total = sums[sums["label"] == label].sort_values("place")["total"].to_numpy()
        total = total.reshape(int(len(total) ** 0.5), -1)
        n, mean = total[0, 0], total[0, 1:] / total[0, 0]
        covariance = total[1:, 1:] / n - np.outer(mean, mean)
        spread = np.diag(np.diag(covariance).clip(0) + 1e-4)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(mean)))
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        offsets.append(np.log(n) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(offsets))


def quality_score(statistics_column: Column, model: Discriminant | None) -> Column:
    """Score from 0 to 1 for a column of ``text_statistics``; 0.5 for every
    text if there is no model, because a class had no labelled rows."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows)) if len(rows) else [], dtype=float)

    return score(statistics_column)
