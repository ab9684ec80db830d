"""Tables that cut the lineage of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultsmith.session import fresh_folder

#: Spark then deletes a query's shuffle files when the query ends, not when the driver happens to collect garbage.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_made: dict[str, str] = {}  # folders written by this process, by their unique names


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    Later steps read the table instead of repeating the work, and a lost
    executor costs only the tasks that were running on it. Nothing reads the
    shuffles behind the table again, so they are deleted at once.
    """
    spark = df.sparkSession
    path, before = fresh_folder(spark, label), spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        # A new query, since a query keeps the setting under which it was first analysed.
        df.select("*").write.parquet(path)
        _made[path.rsplit("/", 1)[-1]] = path
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Deletes the folder of a table that ``stored`` has written in this process.

    For large steps between others: call it once every table that was made from
    this one is written. Other tables are left alone.
    """
    spark = table.sparkSession
    for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()}:
        if path := _made.pop(name, None):
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
