"""Session settings and shared working folders.

All jobs compute calendar dates and zone-less output times in UTC, so they
pin the session time zone.  Jobs that must cut lineage or stage a batch
write below the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by every executor, unlike a machine-local temp folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Casting a zoned timestamp to ``TIMESTAMP_NTZ`` or to ``DATE`` uses the
    session zone, and every output time of this package is a UTC wall time.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when the session names none: a job must never fall back to a
    folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def checkpoint(df):
    """A reliable checkpoint of ``df`` in the session's shared checkpoint folder.

    The SparkContext is pointed at ``spark.checkpoint.dir`` first if only the
    session setting names it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/retailflow/{label}/{new_run_id()}"


def utc_now() -> datetime:
    """The current time as a zone-less UTC datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
