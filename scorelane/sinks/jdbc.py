"""Database writes through Spark's JDBC source: appends and keyed updates.

A keyed update is set-based: the scores are appended in parallel to a
staging table, then one ``MERGE`` statement updates the target from it,
inside the database. Appends use the JDBC writer's batches. Statements other
than the staging write run through the JVM's ``java.sql`` on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorelane.sources.jdbc import quote_ident


def append(df: DataFrame, url: str, table: str, properties: dict[str, str], batchsize: int = 10_000) -> None:
    """Append rows to a table with batched inserts (one connection per task)."""
    df.write.mode("append").option("batchsize", str(batchsize)).jdbc(url, table, properties=properties)


def _execute(spark: SparkSession, url: str, properties: dict[str, str], sql: str) -> int:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            return stmt.executeUpdate(sql)
        finally:
            stmt.close()
    finally:
        conn.close()


def merge_statement(target: str, staging: str, key: str, columns: Sequence[str]) -> str:
    """MERGE that sets ``columns`` of ``target`` from ``staging`` where the keys match."""
    sets = ", ".join(f"{quote_ident(c)} = s.{quote_ident(c)}" for c in columns)
    k = quote_ident(key)
    return f"MERGE INTO {target} t USING {staging} s ON t.{k} = s.{k} WHEN MATCHED THEN UPDATE SET {sets}"


def update_by_key(scores: DataFrame, url: str, table: str, key: str, columns: Sequence[str],
                  properties: dict[str, str], staging: str | None = None) -> int:
    """Update ``columns`` of ``table`` by ``key`` from ``scores``; returns the updated row count.

    ``scores`` must hold each key once (see ``operators.keys.accepted_rows``).
    A failed write raises, so the job fails rather than counting rows as done.
    """
    spark = scores.sparkSession
    staging = staging or f"{table}_staging"
    scores.select(key, *columns).write.mode("overwrite").option("truncate", "true").jdbc(
        url, staging, properties=properties)
    return _execute(spark, url, properties, merge_statement(table, staging, key, columns))
