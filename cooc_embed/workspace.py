"""Where jobs keep the tables they write and the checkpoints that cut lineage.

Checkpoints go to the session's ``spark.checkpoint.dir`` (a shared folder on a
cluster).  When the session has none, a ``_checkpoints`` folder inside the
session's SQL warehouse directory is used, which is also the default root for
tables the jobs write.  Each job run writes below a fresh, uniquely named folder
so that runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    sc.setCheckpointDir(configured or f"{warehouse_dir(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job``."""
    base = (root or f"{warehouse_dir(spark)}/cooc_embed").rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


#: For tables whose rows hold megabytes each.  Parquet is written and read a row group at a
#: time, and by default looks at a group's size only after a hundred rows.
LARGE_ROWS = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def cut(df: DataFrame, compression: str = "snappy", large_rows: bool = False) -> DataFrame:
    """Materialise ``df`` as Parquet in the checkpoint folder and read it back.

    Used wherever a result is read more than once or a loop would otherwise grow
    its plan.  The table is computed once (an eager RDD checkpoint would compute
    it twice unless cached), lives on the shared checkpoint folder, and so
    survives the loss of executors.  For large tables "zstd" takes less room; with
    ``large_rows`` a task holds a few rows at a time, however many it writes or reads.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path, compression=compression)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
