"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import files


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return files.create_temporary_folder(spark, checkpoint_dir)


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    Like a checkpoint, this truncates the lineage. Parquet also gives the planner size statistics
    and allows column pruning in downstream reads.
    """
    spark = df.sparkSession
    location = f"{create_scratch_folder(spark)}/rows"
    df.write.options(**write_options).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
