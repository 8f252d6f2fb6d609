"""Find report lines that only add up lines after them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def totals_of(amounts: list[int], places: list[int]) -> list[tuple[int, int, int]]:
    """``(line, parts, last place beneath it)`` of every total among the lines of one column.

    Lines are taken from the last to the first. A line that equals the sum of
    two or more of the nearest open lines is their total, and takes their place.
    With running sums of the open lines one look-up finds where such a sum begins.
    """
    found = []
    ends, sums, depths = [], [0], {0: [0]}
    for line in range(len(amounts) - 1, -1, -1):
        last = places[line]
        # The nearest depth with this running sum, but for the depth that would leave one part.
        deeper = [d for d in depths.get(sums[-1] - amounts[line], ())[-2:] if d <= len(ends) - 2]
        if deeper:
            found.append((line, len(ends) - deeper[-1], ends[deeper[-1]]))
            last = ends[deeper[-1]]
            while len(ends) > deeper[-1]:
                ends.pop()
                depths[sums.pop()].pop()
        ends.append(last)
        sums.append(sums[-1] + amounts[line])
        depths.setdefault(sums[-1], []).append(len(ends))
    return found


def _cents(amounts: pa.ChunkedArray) -> list[int]:
    """Amounts (``decimal(38,2)``) as whole cents, which Python adds up much faster."""
    amounts = amounts.combine_chunks()
    low, high = np.frombuffer(amounts.buffers()[1], np.int64).reshape(-1, 2)[amounts.offset : amounts.offset + len(amounts)].T
    if (high == low >> 63).all():
        return low.tolist()
    return [(h << 64) + lo for h, lo in zip(high.tolist(), low.astype(np.uint64).tolist())]


def find_total_lines(lines: DataFrame) -> DataFrame:
    """Totals among ``lines`` (``request_id, item_pos, coluna, amount``), at every level.

    Each report and budget stage (null is one of its own) is looked at alone.
    Returns the totals with ``parts``, the number of lines they add up, and
    ``last_item_pos``, the last line beneath them at any depth.
    """

    def find(report: pa.Table) -> pa.Table:
        report = report.sort_by("item_pos")
        by_stage: dict[str | None, list[int]] = {}
        for row, stage in enumerate(report["coluna"].to_pylist()):
            by_stage.setdefault(stage, []).append(row)
        amounts, places = _cents(report["amount"]), report["item_pos"].to_pylist()
        rows = [
            (own[line], parts, last)
            for own in by_stage.values()
            for line, parts, last in totals_of([amounts[r] for r in own], [places[r] for r in own])
        ]
        chosen, parts, last = zip(*rows) if rows else ((), (), ())
        return report.take(pa.array(chosen, pa.int64())).append_column("parts", pa.array(parts, pa.int32())).append_column("last_item_pos", pa.array(last, pa.int32()))

    schema = "request_id bigint, item_pos int, coluna string, amount decimal(38,2), parts int, last_item_pos int"
    lines = lines.selectExpr("request_id", "item_pos", "coluna", "cast(amount as decimal(38,2)) as amount")
    return lines.groupBy("request_id").applyInArrow(find, schema)
