"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank. A text is
ranked the same way and gets the language whose profile is nearest by
out-of-place distance: how far each of the text's n-grams is from its place
in the profile, or the greatest distance where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Texts whose n-grams are counted together, which bounds a task's memory.
TEXTS_AT_ONCE = 100
_SPACE = 32
_CODE_BITS = np.int64(21)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters and their counts.

    Case is ignored and everything between words counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    codes = np.where(letter, codes, _SPACE)[keep]
    if len(codes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = codes[:-1] << _CODE_BITS | codes[1:]
    triples = pairs[:-1] << _CODE_BITS | codes[2:]
    return np.unique(np.concatenate([codes[codes != _SPACE], pairs, triples]), return_counts=True)


@dataclass(frozen=True)
class Profiles:
    """``ranks[l, i]`` is the place of n-gram ``keys[i]`` in the profile of ``languages[l]``."""

    languages: list[str]
    keys: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing shared) to 1."""
        found, counts = grams(text or "")
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        if len(found) > self.size:
            top = np.argsort(-counts, kind="stable")[: self.size]
            found, counts = found[top], counts[top]
        ordered = np.sort(counts)
        # Equally frequent n-grams share the middle of the places they take up.
        place = len(counts) - (np.searchsorted(ordered, counts, "left") + np.searchsorted(ordered, counts, "right") + 1) / 2
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        known = self.keys[at] == found
        apart = np.where(known, np.minimum(np.abs(self.ranks[:, at] - place), self.size), self.size)
        distance = apart.mean(axis=1) / self.size
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best])


def learn_profiles(labelled: DataFrame, sample_per_language: int = 2000, size: int = 400) -> Profiles:
    """Learn profiles from ``labelled`` (columns ``id``, ``text``, ``lang``).

    About ``sample_per_language`` texts of each language are read, chosen by
    a hash of ``id``; rows without text or language are left out. Counting
    is distributed and the driver gets ``size`` n-grams per language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(sample_per_language)) / F.count("*")).alias("share"))
    # One row per language, of which the driver holds a whole profile later on.
    chosen = labelled.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), TEXTS_AT_ONCE):
                    keys, counts = grams(" ".join(texts.iloc[start : start + TEXTS_AT_ONCE]))
                    yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})

    totals = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("place", F.row_number().over(by_count) - 1).where(F.col("place") < size).drop("n").toPandas()
    languages = sorted(top["lang"].unique())
    keys = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(keys)), 2.0 * size)
    ranks[np.searchsorted(languages, top["lang"]) if len(top) else [], np.searchsorted(keys, top["gram"])] = top["place"]
    return Profiles(languages, keys, ranks, size)


def identify(text: Column, profiles: Profiles) -> Column:
    """Struct ``lang, score`` for every text; ``und`` and 0 where it is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang", "score"])

    return nearest(F.coalesce(text, F.lit("")))
