"""Session-level helpers: where jobs keep their intermediate and output data."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphloom import __version__

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Per local application, the temporary folder used when no checkpoint folder
# is configured.
_LOCAL_FOLDERS: dict[str, str] = {}


def _session_checkpoint_root(spark: SparkSession) -> str | None:
    """The configured checkpoint root, stable across sessions.

    ``spark.checkpoint.dir`` is used as given.  A folder set with
    ``SparkContext.setCheckpointDir`` gets a per-context subfolder from Spark,
    so its parent is the stable root.
    """
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions expose no SparkContext
        current = None
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage and stage rounds under it, and jobs that
    write results put their output there unless given a path.  On a cluster the
    setting must exist, because a machine-local folder would not survive the
    loss of an executor.  A local-mode session without the setting (tests,
    notebooks) gets a fresh temporary folder.
    """
    current = _session_checkpoint_root(spark)
    if current:
        return current
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a shared folder: iterative jobs stage "
            "their rounds there"
        )
    app = spark.conf.get("spark.app.id", "local")
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="graphloom-")
    return _LOCAL_FOLDERS[app]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's output under the shared folder."""
    return "/".join([shared_dir(spark), "graphloom", *parts])


def input_key(*parts: object) -> str:
    """A short stable name for a job's inputs and parameters.

    Resumable jobs keep their rounds under it, so a rerun on the same input
    continues and a run on other input starts afresh.
    """
    text = "\x1f".join([__version__, *(str(p).rstrip("/") for p in parts)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the shared folder."""
    return job_dir(spark, "scratch", f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    This is a reliable checkpoint: the files survive the loss of any
    executor, and the plan of an iterative job restarts from them instead of
    growing round after round.  Unlike ``DataFrame.checkpoint`` it evaluates
    the plan once (an eager checkpoint counts and then recomputes to write),
    and the read-back carries real file sizes, so the planner's size
    estimates do not compound from round to round.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return _read_scratch(df, path)


def _read_scratch(df: DataFrame, path: str) -> DataFrame:
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    result._scratch_path = path
    return result


def discard(stage: DataFrame) -> None:
    """Delete the files behind a frame that :func:`cut_lineage` returned.

    Iterative jobs call it once the next round is written, so that they leave
    only their last round behind.  Frames of any other origin are left alone.
    """
    path = getattr(stage, "_scratch_path", None)
    if path:
        spark = stage.sparkSession
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def cut_lineage_counting(df: DataFrame, flag: Column, name: str = "stage") -> tuple[DataFrame, int]:
    """:func:`cut_lineage`, also returning how many written rows satisfy ``flag``.

    The count is an observed metric of the write itself, so an iterative job
    learns whether anything changed without running a second job.
    """
    observation = Observation(f"{name}-{uuid.uuid4().hex}")
    measured = df.observe(observation, F.count_if(flag).alias("n"))
    path = fresh_dir(df.sparkSession, name)
    measured.write.parquet(path)
    n = observation.get["n"] or 0
    return _read_scratch(df, path), int(n)


def cut_lineage_hashed(df: DataFrame, name: str = "stage") -> tuple[DataFrame, tuple[int, int | None]]:
    """:func:`cut_lineage`, also returning the number of rows and their checksum.

    Both are observed during the write.  Two rounds with equal ones hold the
    same rows, in whatever order, so an iterative job knows when nothing
    changes any more.
    """
    observation = Observation(f"{name}-{uuid.uuid4().hex}")
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    measured = df.observe(observation, F.count(F.lit(1)).alias("n"), checksum.alias("sum"))
    path = fresh_dir(df.sparkSession, name)
    measured.write.parquet(path)
    seen = observation.get
    return _read_scratch(df, path), (seen["n"] or 0, seen["sum"])
