"""Parallel reads of a scorer's SELECT through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_ident(name: str) -> str:
    """A SQL identifier in double quotes, quotes inside doubled."""
    return '"' + name.replace('"', '""') + '"'


def key_range_predicates(key: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses that split a numeric key range into ``parts`` readers.

    Every row falls in exactly one clause: rows with a NULL key go to the
    first, keys below ``lower`` to the first and above ``upper`` to the last.
    """
    k = quote_ident(key)
    if parts <= 1 or upper <= lower:
        return ["1 = 1"]
    step = max(1, (upper - lower + 1) // parts)
    bounds = [lower + i * step for i in range(1, parts)]
    clauses = [f"{k} < {bounds[0]} OR {k} IS NULL"]
    clauses += [f"{k} >= {a} AND {k} < {b}" for a, b in zip(bounds, bounds[1:])]
    clauses.append(f"{k} >= {bounds[-1]}")
    return clauses


def read_select(spark: SparkSession, url: str, query: str, key: str, parts: int,
                properties: dict[str, str], fetchsize: int = 10_000) -> DataFrame:
    """The result of ``query`` read by ``parts`` parallel readers split on a numeric key.

    The key bounds come from one MIN/MAX query run in the database.
    """
    props = {**properties, "fetchsize": str(fetchsize)}
    k = quote_ident(key)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({k}) AS lo, MAX({k}) AS hi FROM ({query}) q) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, f"({query}) q", properties=props)
    predicates = key_range_predicates(key, int(bounds["lo"]), int(bounds["hi"]), parts)
    return spark.read.jdbc(url, f"({query}) q", predicates=predicates, properties=props)
