"""Joins with a side whose size is checked before it is broadcast.

Adaptive execution can turn a sort-merge join into a broadcast join once the
small side has run, but by then the large side has usually been shuffled
too. For sides that are small by nature (repeated keys, listed files, fitted
encoder tables) the side is computed first, its bytes are measured, and only a
side under the limit is broadcast; a larger one goes through the ordinary
shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelane.session import cut_lineage

# Most bytes of values that a checked side may hold to be broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024


def value_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df`` in their text form, and eight for each field."""
    lengths = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8 for c in df.columns]
    return df.select(F.sum(reduce(lambda a, b: a + b, lengths).cast("long"))).first()[0] or 0


def bounded(side: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``side`` computed once for this run, and marked for broadcast if it is small enough.

    Each call writes its own copy to the shared checkpoint folder, so a later run never
    reads what an earlier one computed, and a lost executor loses none of it.
    """
    kept = cut_lineage(side)
    return F.broadcast(kept) if value_bytes(kept) <= max_bytes else kept
