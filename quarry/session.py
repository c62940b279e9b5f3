"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution (runtime re-planning, skew
#: splitting, partition coalescing), UTC for any zoned conversion, and ANSI mode.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WORKSPACE_CONF = "spark.quarry.workspace.dir"


def build_session(app_name: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for staged tables, the warehouse and job state.

    Taken from ``spark.quarry.workspace.dir`` when set; otherwise a folder inside the
    session's SQL warehouse directory, which a cluster places on shared storage.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "quarry")
    return root


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage with ``DataFrame.checkpoint``.

    The cluster's ``spark.checkpoint.dir`` wins. Only when it is unset (a local
    session) is a folder under the workspace chosen and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or _join(workspace_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
