"""Digests of character spans found in texts.

A span is a struct ``kind, start, end`` in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of the spans of these kinds, by start, then kind in the order given."""
    order = F.array(*(F.lit(k) for k in kinds))
    chosen = F.filter(spans, lambda s: F.array_contains(order, s["kind"]))
    keyed = F.transform(
        chosen,
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")
        ),
    )
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
