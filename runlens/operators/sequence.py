"""Running aggregates along each account's runs, safe for very large accounts.

A window over ``PARTITION BY account_id ORDER BY run`` puts all of one
account's runs into one task; with one account holding a large share of all
runs that task becomes the whole job.  Running sums and maxima are
associative, so they are computed in two levels instead:

1. within segments ``(key, segment)`` - for runs, the UTC day of the run -
   which bounds every window partition by what one account plays in a day;
2. a carry-in per segment: the aggregate of all earlier segments of the key,
   computed over per-segment summaries (at most one row per key and day).

The result equals the single-window computation.  ``segment`` must be
non-decreasing in the ordering (a day never precedes an earlier day).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out`` = ``kind`` (sum | max) of ``value``
    over earlier rows, and the current row too when ``inclusive``."""
    out: str
    kind: str
    value: str
    inclusive: bool = True


_FN = {"sum": F.sum, "max": F.max}


def running_aggregates(df: DataFrame, keys: Sequence[str], segment: str,
                       order: Sequence[str], specs: Sequence[Running]) -> DataFrame:
    """Add each spec's running aggregate as a column, per ``keys`` in ``order``."""
    keys, order = list(keys), list(order)
    inner = Window.partitionBy(*keys, segment).orderBy(*order)
    local_cols = []
    for s in specs:
        frame = inner.rowsBetween(Window.unboundedPreceding,
                                  Window.currentRow if s.inclusive else -1)
        local_cols.append(_FN[s.kind](s.value).over(frame).alias(f"_local_{s.out}"))
    local = df.select("*", *local_cols)

    # Per-segment totals, then the total of all earlier segments of the key.
    totals = local.groupBy(*keys, segment).agg(
        *[_FN[s.kind](s.value).alias(f"_seg_{s.out}") for s in specs])
    before = Window.partitionBy(*keys).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, segment, *[
        _FN[s.kind](f"_seg_{s.out}").over(before).alias(f"_carry_{s.out}") for s in specs])

    joined = local.join(carry, [*keys, segment], "left")
    out_cols = []
    for s in specs:
        loc, car = F.col(f"_local_{s.out}"), F.col(f"_carry_{s.out}")
        if s.kind == "sum":
            combined = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
        else:
            combined = F.greatest(loc, car)
        out_cols.append(combined.alias(s.out))
    return joined.select(*df.columns, *out_cols)
