"""Run streaming queries that write to warehouse tables.

No stream uses a watermark: the publisher revises data months later, and late samples must never be
dropped. Spark replays the last batch after a restart, so every sink is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamPipeline:
    """A streaming DataFrame, its batch handler, and a ``result`` callable that reads the output."""

    rows: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    checkpoint: str
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(self.on_batch)
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, then return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
