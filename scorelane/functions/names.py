"""Column names that hold dots, spaces, '?' and apostrophes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """``F.col`` for a name that may hold dots or other special characters."""
    return F.col(quote(name))


def sql_name(name: str) -> str:
    """Name used by SQL sinks: every '.' and '-' becomes '_', all else is kept."""
    return re.sub(r"[.\-]", "_", name)


def sql_names(names: Sequence[str]) -> list[str]:
    """SQL sink names for a model's outputs; fails when two would collide."""
    shaped = [sql_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, shaped):
        if new in seen:
            raise ValueError(f"outputs {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return shaped


def relabel(names: Sequence[str], labels: str | Iterable[str]) -> list[str]:
    """New names by position from a comma-separated label list, after a length check."""
    parts = [p.strip() for p in labels.split(",")] if isinstance(labels, str) else list(labels)
    if len(parts) != len(names):
        raise ValueError(f"{len(parts)} labels given for {len(names)} outputs")
    return parts
