"""Session-level helpers: the shared work folder and stored-table bookkeeping.

Every job that stores a table or cuts lineage writes below the folder that the
cluster names in ``spark.checkpoint.dir``. The setting is read from the running
session; only a local session without it gets a fresh temporary folder, so a
cluster job never writes to machine-local disk.
"""

from __future__ import annotations

import sys
import tempfile
import threading
import time
import uuid

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCK = threading.Lock()
_WORKSPACES: dict[str, "Workspace"] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. A local-mode session without the setting
    gets a new temporary folder (as in tests); any other session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


class Workspace:
    """Per-session folder for stored tables, lineage cuts and stream state.

    Each stored table version goes to a new sub-folder, so writing never removes
    earlier data; the workspace remembers the newest version of every name and
    registers it as a temporary view of that name.

    With ``tables_dir``, or if the session sets ``spark.panelkit.tables.dir``,
    stored tables and the record of their versions go there instead, and later
    applications with the same folder go on from them.
    """

    def __init__(self, spark: SparkSession, root: str, tables_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.tables_dir = tables_dir
        self._current: dict[tuple[str, str], str] = {}

    def new_path(self, kind: str, name: str, root: str | None = None) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S")
        return f"{root or self.root}/{kind}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"

    def lasting_dir(self) -> str | None:
        """Folder of the tables that outlive the application, if there is one."""
        return self.tables_dir or self.spark.conf.get("spark.panelkit.tables.dir", None)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new folder and return its path; readers don't see it before it is published."""
        path = self.new_path("tables", name, self.lasting_dir())
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
        return path

    def publish(self, paths: dict[tuple[str, str], str], outdated: str | None = None) -> None:
        """Make ``paths`` the newest versions of their (name, scope), all at once.

        Every other table of the scope ``outdated`` is out of date from then on.
        One small file is the record, so readers find either all of the new
        versions or none.
        """
        if outdated is not None:
            for key in [k for k in self._current if k[1].split("|")[0] == outdated]:
                del self._current[key]
        self._current |= paths
        if self.lasting_dir():
            entries = [(scope, name, path) for (name, scope), path in paths.items()]
            entries += [] if outdated is None else [(outdated, None, None)]
            rows = [F.struct(*(F.lit(v).cast("string") for v in entry)) for entry in entries]
            record = self.spark.range(1).select(F.inline(F.array(*rows)).alias("scope", "name", "path"))
            record.coalesce(1).write.parquet(f"{self.lasting_dir()}/versions/at={time.time_ns()}")

    def current_paths(self, *tables: tuple[str, str]) -> list[str | None]:
        """Paths of the newest versions of several (name, scope), as of one moment; None where there is none."""
        if not self.lasting_dir():
            return [self._current.get(table) for table in tables]
        versions = self.spark.read.schema("scope string, name string, path string, at long")
        try:
            rows = versions.parquet(f"{self.lasting_dir()}/versions")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return [None] * len(tables)
            raise
        newest = []
        for name, scope in tables:
            version = (F.col("scope") == scope) & (F.col("name") == name)
            gone = (F.col("scope") == scope.split("|")[0]) & F.col("name").isNull()
            # Of one record, the new version counts and not the note that older ones are out of date.
            order = F.when(version | gone, F.struct("at", F.col("name").isNotNull()))
            newest.append(F.max_by("path", order))
        return list(rows.agg(*newest).first())

    def store(
        self, df: DataFrame, name: str, scope: str = "", partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write ``df`` as the newest version of table ``name`` and return it read back."""
        path = self.write(df, name, partition_by)
        self.publish({(name, scope): path})
        stored = self.spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        return stored

    def forget(self, scope: str) -> None:
        """Treat every table derived from ``scope`` as out of date; nothing is removed."""
        self.publish({}, outdated=scope)

    def current(self, name: str, scope: str = "") -> DataFrame | None:
        """Newest stored version of ``name``, or None."""
        path = self.current_paths((name, scope))[0]
        return None if path is None else self.spark.read.parquet(path)


def workspace(spark: SparkSession) -> Workspace:
    """The workspace of this Spark application (one per application id)."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        ws = _WORKSPACES.get(app)
        if ws is None or ws.spark is not spark:
            root = f"{shared_dir(spark)}/panelkit/{app}-{uuid.uuid4().hex[:8]}"
            ws = Workspace(spark, root)
            _WORKSPACES[app] = ws
        return ws


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used inside iterative graph jobs so that each round starts from stored data
    and a lost executor does not replay earlier rounds.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_step(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    For loops whose joins would otherwise inherit ever larger size estimates:
    a table read back is as large as its files.
    """
    path = workspace(df.sparkSession).new_path("steps", "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when they run in Python workers.

    Grouped-map and stateful functions are sent to executors with their
    closures. Registering the defining module by value lets them run even
    where the package is not installed on the executors; an installed package
    works the same way.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
