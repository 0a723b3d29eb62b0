"""Words of texts as UTF-8 bytes, and Python functions applied to the rows of a table.

Two definitions of a word are used:

* ``spaced_words``: runs of anything but ASCII white space, A-Z lower-cased;
* ``plain_words``: runs of ASCII letters and digits and of all characters beyond ASCII,
  A-Z lower-cased. ASCII punctuation separates words.

Both work on bytes: every byte of a character beyond ASCII is 0x80 or more, so the
ASCII rules hold unchanged and no text needs decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows whose values are held as Python objects at once.
ROWS = 500

PLAIN = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and characters beyond ASCII."""
    return text.translate(PLAIN).split()


def text_bytes(text: str = "text") -> Column:
    """The column's text as bytes; a null is an empty text."""
    return F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))


def per_row(make: Callable[[], Callable[..., tuple[Any, ...]]], schema: str) -> Callable[..., Column]:
    """A column function that returns a struct of ``schema`` for each row.

    ``make`` is called once per task and returns the function from the column values of
    one row to the tuple of results, so the tables that it builds serve all rows of the
    task. Rows pass through in Arrow batches beside the columns that are not asked for,
    which never leave the JVM.
    """
    kind = to_arrow_type(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = make()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                columns = [values.to_pylist() for values in batch.slice(start, ROWS).flatten()]
                yield pa.array([each(*row) for row in zip(*columns)], type=kind)
        # Spark keeps the process for later tasks; what Arrow held for this one can go.
        pa.default_memory_pool().release_unused()

    function = F.arrow_udf(run, T.StructType.fromDDL(schema)).asNondeterministic()
    return lambda *columns: function(F.struct(*columns))
