"""Where jobs put the tables they write.

Jobs write into a folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), which every executor can reach and which survives executor loss.
A cluster session without one gets an error. In local mode, the warehouse directory is used and
registered as the checkpoint directory so that ``DataFrame.checkpoint()`` works as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_mentiongraph_checkpoints"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set from the warehouse if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/{_FALLBACK_SUBDIR}"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job``; nothing is created until a job writes there."""
    return f"{shared_root(spark)}/mentiongraph/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, with its lineage cut.

    For a result that is read more than once: its upstream work runs once, and a lost executor
    re-reads the written files instead of recomputing from the sources.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
