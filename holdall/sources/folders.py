"""Folders on whatever file system Spark is set up for, and the shared scratch area."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)
# The folders that this process made. Nothing outside them is ever removed.
_made: set[str] = set()


class Folder:
    """A location reached through Hadoop, so that HDFS and object stores work like local disks."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._path).toString()

    def create(self, child: str = ".") -> None:
        self._fs.mkdirs(self._child(child))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size_in_bytes(self, child: str = ".") -> int:
        return self._fs.getContentSummary(self._child(child)).getLength()

    def find(self, pattern: str) -> list[str]:
        """The paths below this folder that match a glob, relative to it."""
        depth = pattern.count("/") + 1
        found = self._fs.globStatus(self._child(pattern)) or []
        paths = [status.getPath().toString() for status in found]
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def new_child(self, prefix: str) -> str:
        """Make a subfolder under a name that nothing else can hold, and return that name."""
        name = f"{prefix}_{uuid.uuid4().hex}"
        self.create(name)
        _made.add(f"{self.path}/{name}")
        return name

    def owns(self, child: str) -> bool:
        """Whether this is a subfolder that this process made, or a part of one."""
        steps = child.split("/")
        return f"{self.path}/{steps[0]}" in _made and ".." not in steps

    def remove_if_own(self, child: str) -> None:
        if self.owns(child):
            self._fs.delete(self._child(child), True)
            _made.discard(f"{self.path}/{child}")

    def reveal(self, hidden: str) -> None:
        """Take the leading dot off the name of a new subfolder, so that it appears all at once."""
        name = hidden.removeprefix(".")
        if not (
            self.owns(hidden)
            and self._fs.rename(self._child(hidden), self._child(name))
        ):
            raise OSError(f"{self.path}/{hidden} could not be renamed")
        _made.discard(f"{self.path}/{hidden}")
        _made.add(f"{self.path}/{name}")

    def swap_own_file(self, draft: str, file: str) -> None:
        """Put `draft` in the place of `file` in one step, keeping that file's name and time."""
        if not (self.owns(draft) and self.owns(file)):
            raise PermissionError(f"{self.path}/{file} was not written by this process")
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        target = self._child(file)
        written_at = self._fs.getFileStatus(target).getModificationTime()
        self._fs.setTimes(self._child(draft), written_at, -1)
        overwrite = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        files = hadoop.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        files.rename(self._child(draft), target, overwrite)

    def _child(self, child: str):
        return self._as_path(self._path, child)


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, empty folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave that setting unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="holdall-"))
        root = context.getCheckpointDir()
    parent = Folder(spark, f"{root.rstrip('/')}/holdall-{context.applicationId}")
    name = parent.new_child(purpose)
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(parent.remove_if_own, name)
    return f"{parent.path}/{name}"


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Remove, when the block ends, the scratch folders that this thread made inside it."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(
    rows: DataFrame, purpose: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to shared scratch and read them back.

    This cuts the lineage in a way that outlives any executor. It also shows the planner the true
    size of the rows, so that it broadcasts them if they are small and shuffles them if not.
    """
    path = create_temp_dir(rows.sparkSession, purpose)
    rows.write.mode("append").partitionBy(*split_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def frees_scratch[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make an operator of many passes write out its result, then remove what led up to it."""

    @wraps(operator)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller = copy_context()
        with temporary_scratch():
            return caller.run(
                materialize, operator(*args, **kwargs), operator.__name__.strip("_")
            )

    return run
