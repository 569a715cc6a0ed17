"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from txnlens.errors import ConfigurationError

SHARED_DIR_SETTING = "spark.checkpoint.dir"
LOCAL_DIR_VARIABLE = "TXNLENS_WORK_DIR"


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then works in the folder that the environment
    variable ``TXNLENS_WORK_DIR`` names, or else in its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
            )
        warehouse_work_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
        checkpoint_dir = os.environ.get(LOCAL_DIR_VARIABLE) or warehouse_work_dir
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_dir(spark)}/txnlens/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, for results that are read several times."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get
