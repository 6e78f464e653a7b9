"""Sinks that publish results as catalog tables for SQL users."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import paths


def publish_table(df: DataFrame, name: str, warehouse_dir: str | None = None) -> None:
    """Write ``df`` as Parquet under ``warehouse_dir`` and register it, overwriting any existing table.

    ``warehouse_dir`` defaults to the session's warehouse directory. The table location is set explicitly
    because Spark refuses to create a managed table over a directory left by a previous session.
    """
    warehouse_dir = warehouse_dir or df.sparkSession.conf.get("spark.sql.warehouse.dir")
    table_path = paths.join(warehouse_dir, name)
    paths.check_no_input_overlap(df, table_path)
    location = paths.resolve_path(df.sparkSession, table_path)[1].toString()
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=location)


def register_partitioned_table(
    spark: SparkSession,
    table_path: str,
    schema_ddl: str,
    partition_by: str,
    name: str | None = None,
    bucketing: str = "",
) -> str:
    """Register a partitioned Parquet table at ``table_path`` if not in the catalog, and return its name.

    Partitions written by a previous session are recovered. Overwrites use static mode, replacing all
    partitions that match the insert's partition spec. The default name is unique to the table location.
    """
    location = paths.resolve_path(spark, table_path)[1].toString()
    name = name or f"tillbook_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(name):
        path_existed = paths.exists(spark, table_path)
        paths.make_folder(spark, table_path)
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({schema_ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({partition_by}) {bucketing} "
            "LOCATION :folder",
            {"table": name, "folder": location},
        )
        if path_existed:
            spark.catalog.recoverPartitions(name)
    return name
