"""Upsert of conformed screen rows into a relational result table over JDBC.

Spark's JDBC writer appends or overwrites but cannot merge, so the batch is
written in parallel to a staging table and then merged into the target by
one ``INSERT ... SELECT ... ON DUPLICATE KEY UPDATE`` statement in a single
transaction (MySQL syntax; the target's unique key decides what matches, so
``created_at``, which the batch does not supply, survives updates). An
empty batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from derivscreen.operators.history import TABLE_COLUMNS


def merge_statement(target: str, staging: str, columns: list[str]) -> str:
    """The merge of ``staging`` into ``target`` updating every supplied column."""
    names = ", ".join(columns)
    updates = ", ".join(f"{c} = VALUES({c})" for c in columns)
    return f"INSERT INTO {target} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"


def upsert_jdbc(
    conformed: DataFrame,
    url: str,
    target: str,
    properties: dict[str, str],
    staging: str | None = None,
    batch_size: int = 10_000,
    partitions: int = 8,
) -> int:
    """Merge ``conformed`` rows into ``target``; returns the number of batch rows.

    ``properties`` carries the JDBC driver, user and password. The staging
    table is replaced on every call; the merge and the staging cleanup run
    in one transaction on one connection.
    """
    columns = [c for c, _ in TABLE_COLUMNS]
    batch = conformed.select(*columns)
    n = batch.count()
    if n == 0:
        return 0
    staging = staging or f"{target}_staging"
    (
        batch.repartition(partitions)
        .write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .jdbc(url, staging, properties=properties)
    )
    jvm = conformed.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(merge_statement(target, staging, columns))
        statement.executeUpdate(f"DELETE FROM {staging}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()
    return n
