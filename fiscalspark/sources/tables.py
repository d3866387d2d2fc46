"""Named layer tables stored as Parquet folders."""

from pyspark.sql import DataFrame, SparkSession

from fiscalspark.schemas import BRONZE_A, BRONZE_B, GOLD, SILVER, conform

LAYER_SCHEMAS = {"bronze": BRONZE_B, "bronze_a": BRONZE_A, "silver": SILVER, "gold": GOLD}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan one Parquet table; with a schema, conform its columns to it."""
    if schema is None:
        return spark.read.parquet(path)
    # With the schema given, a table without any row or file reads as empty.
    return conform(spark.read.schema(schema).parquet(path), schema)


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a named Bronze, Silver or Gold table below root."""
    return read_table(spark, table_path(root, name), LAYER_SCHEMAS.get(name))


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether path holds a finished write or, where a cluster leaves out the
    marker of finished writes, any data."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return any(n == "_SUCCESS" or not n.startswith(("_", ".")) for n in names)


def persist_compactly(df: DataFrame) -> DataFrame:
    """Cache df in as few partitions as its size needs.  Spark otherwise keeps
    every shuffle partition of a cached plan, so that small tables are read and
    written by hundreds of tiny tasks."""
    conf, name = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return df.persist()
    finally:
        conf.set(name, before)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None,
                dynamic: bool = False) -> None:
    """Write a table; with dynamic=True only the partitions present in df are
    replaced and every other partition is left as it was."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def publish(df: DataFrame, name: str, mode: str = "table", root: str | None = None) -> DataFrame:
    """Replace a report whole, as a Parquet table below root, or expose it as a
    temporary view for readers in the same session.  Returns what readers see."""
    spark = df.sparkSession
    if mode == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if mode != "table":
        raise ValueError(f"unknown publish mode {mode!r}")
    if root is None:
        raise ValueError("publishing a table needs a root folder")
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
