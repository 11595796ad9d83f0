"""Shared infrastructure for streaming jobs: setup, checkpointing and idempotent batch writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime, timedelta
from typing import NamedTuple, Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdall.functions.times import (
    as_utc,
    epoch_micros,
    from_epoch_micros,
    to_interval_string,
)
from holdall.session import overriding
from holdall.sources.folders import temporary_scratch
from holdall.sources.streams import Source
from holdall.sources.tables import Table
from holdall.sources.topics import Topic

TRIGGER_INTERVAL = timedelta(seconds=10)

# Use RocksDB to keep state on disk rather than on the heap, unless the session sets a provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark disables AQE for stateful queries, but the work inside `foreachBatch` relies on it.
_AQE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Jobs on different threads may share a session, so serialize changes to its config.
_SPARK_CONF_LOCK = threading.Lock()

Outputs = Sequence[Table | Topic]
# Re-reads a table on each call, so a long-running job sees data published after it started.
TableReader = Callable[[], DataFrame]


class StreamJob(ABC):
    """Base class for a streaming query and its output tables or topics.

    The checkpoint is stored under `output`, next to the tables. Writes are idempotent by batch
    number, so a batch retried after a failure completes missing writes without adding duplicates.
    """

    name: str
    keeps_state = False

    def __init__(self, spark: SparkSession, source: Source, output: str):
        self.spark = spark
        self.source = source
        self.output = output
        self.checkpoint = f"{output}/_checkpoints/{self.name}"

    @abstractmethod
    def outputs(self) -> Outputs:
        """Return the tables and topics that `write` writes to."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame, which runs in update mode."""

    @abstractmethod
    def write(self, batch: DataFrame, number: int) -> None:
        """Write one micro-batch of `stream()`. Materialized scratch data is removed afterwards."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output."""

    def set_up(self) -> None:
        """Create any missing outputs, preserving existing data."""
        for output in self.outputs():
            output.create()

    def start(
        self,
        interval: timedelta | None = TRIGGER_INTERVAL,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the given trigger `interval`; if None, process available data and stop.

        `state_partitions` (default: the session's shuffle partitions) is fixed on the first start.
        """
        self.set_up()
        conf = {}
        if (
            self.keeps_state
            and self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        ):
            conf.update(_ROCKSDB_CONF)
        if self.keeps_state and state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": to_interval_string(interval)}
        )
        writer = (
            self.stream().writeStream.outputMode("update").foreachBatch(self._run_batch)
        )
        with _SPARK_CONF_LOCK, overriding(self.spark, conf):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def drain(self, state_partitions: int | None = None) -> Self:
        """Process all available data, blocking until it is written."""
        await_queries([self.start(None, state_partitions)])
        return self

    def run(
        self,
        interval: timedelta = TRIGGER_INTERVAL,
        state_partitions: int | None = None,
    ) -> None:
        """Run the query until it is stopped or fails."""
        await_queries([self.start(interval, state_partitions)])

    def scans(self, *columns: str) -> DataFrame:
        return self.source.scans(self.spark, self.checkpoint, columns)

    def _run_batch(self, batch: DataFrame, number: int) -> None:
        if self.keeps_state and any(output.has(number) for output in self.outputs()):
            # State is committed only when the batch is computed, so force it in case a write is skipped.
            batch.write.format("noop").mode("append").save()
        with overriding(batch.sparkSession, _AQE_CONF), temporary_scratch():
            self.write(batch, number)


class ClockedJob(StreamJob):
    """A job with time-based rules that must fire even when no scans arrive.

    The stream only keeps the state tables current; `evaluate` applies the rules as of a given time.
    """

    @abstractmethod
    def evaluate(self, as_of: datetime) -> Self:
        """Apply the rules at `as_of` and write the results idempotently."""

    def run(
        self,
        interval: timedelta = TRIGGER_INTERVAL,
        state_partitions: int | None = None,
    ) -> None:
        await_queries(
            [self.start(interval, state_partitions)], interval, self._evaluate_now
        )

    def _evaluate_now(self) -> None:
        with temporary_scratch():
            self.evaluate(datetime.now(UTC))


class JobGroup:
    """Runs independently checkpointed jobs together. Each tier reads the previous tier's output."""

    def __init__(
        self, spark: SparkSession, source: Source, *tiers: Sequence[StreamJob]
    ):
        self.spark = spark
        self.source = source
        self.tiers = tiers
        self.jobs = [job for tier in tiers for job in tier]

    def set_up(self) -> None:
        for job in self.jobs:
            job.set_up()

    def start(
        self,
        interval: timedelta = TRIGGER_INTERVAL,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        return self._start(self.jobs, interval, state_partitions)

    def run(
        self,
        interval: timedelta = TRIGGER_INTERVAL,
        state_partitions: int | None = None,
    ) -> None:
        """Run all jobs until they terminate. If one query fails, stop the rest."""
        await_queries(
            self.start(interval, state_partitions),
            interval / len(self.jobs),
            self._tick_now,
        )

    def drain(self, state_partitions: int | None = None) -> Self:
        """Process all available data through each tier in order, blocking until done."""
        for tier in self.tiers:
            await_queries(self._start(tier, None, state_partitions))
        return self

    def tick(self, as_of: datetime) -> None:
        """Hook for periodic tasks, called while the group is running."""

    def _tick_now(self) -> None:
        with temporary_scratch():
            self.tick(datetime.now(UTC))

    def _start(
        self,
        jobs: Sequence[StreamJob],
        interval: timedelta | None,
        state_partitions: int | None,
    ) -> list[StreamingQuery]:
        self.set_up()
        queries = []
        with ExitStack() as on_failure:
            for job in jobs:
                queries.append(job.start(interval, state_partitions))
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries


class Evaluation(NamedTuple):
    as_of: datetime
    scan_batch: int
    plan_digest: int = 0


class EvaluationLog(Table):
    """Stores the as-of time, scan batch number and plan digest of a job's latest evaluation."""

    def __init__(self, job: ClockedJob):
        schema = "as_of bigint, scan_batch bigint, plan_digest bigint"
        super().__init__(job.spark, f"{job.checkpoint}/evaluated", schema)

    def last(self, not_after: datetime | None = None) -> Evaluation | None:
        if not self.has(0):
            return None
        row = self.read().first()
        evaluation = Evaluation(
            from_epoch_micros(row.as_of), row.scan_batch, row.plan_digest
        )
        if not_after and evaluation.as_of > as_utc(not_after):
            raise ValueError(
                f"the clock cannot go back from {evaluation.as_of} to {not_after}"
            )
        return evaluation

    def record(self, evaluation: Evaluation) -> None:
        values = evaluation._asdict() | {"as_of": epoch_micros(evaluation.as_of)}
        single_row_df = self.spark.range(1, numPartitions=1)
        self.replace(
            single_row_df.withColumns(
                {name: F.lit(value) for name, value in values.items()}
            )
        )


@contextmanager
def persisted(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of the block so multiple writes compute it only once.

    The batch is cached on executor disks, not in memory. Lost partitions are recomputed.
    """
    try:
        yield batch.persist(StorageLevel.DISK_ONLY)
    finally:
        batch.unpersist()


def await_queries(
    queries: Sequence[StreamingQuery],
    poll_interval: timedelta = timedelta(seconds=1),
    on_poll: Callable[[], object] = lambda: None,
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                q
                for q in running
                if not q.awaitTermination(poll_interval.total_seconds())
            ]
            if running:
                on_poll()
    finally:
        for query in queries:
            query.stop()
