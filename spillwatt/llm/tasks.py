"""Helpers for running this package's Arrow functions on the executors.

Invalid UTF-8 bytes in input texts are converted to replacement characters first.
"""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

import spillwatt
from spillwatt.llm.arrays import slice_by_weight, to_numpy
from spillwatt.session import create_scratch_dir
from spillwatt.sources.storage import Storage

BATCH_BYTES = 2 << 20
# Word counting uses little memory, and larger batches emit fewer rows overall.
COUNTING_BATCH_BYTES = 8 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_package_shipped_to = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source once per SparkContext, so executors do not need it installed."""
    if spark.sparkContext in _package_shipped_to:
        return
    package_dir = Path(spillwatt.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    scratch_dir = create_scratch_dir(spark, "code")
    path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    Storage(spark).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _package_shipped_to.add(spark.sparkContext)


def prepare_for_texts(spark: SparkSession) -> None:
    """Ship the package and set a small Arrow batch size, unless one is already configured.

    At Spark's default of 64 MB, every task holds several copies of a batch off-heap.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "512k")


def _release_memory() -> None:
    """Release unused memory to the OS; a reused worker would otherwise hold it until it exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``batch_bytes`` to bound task memory, without splitting texts."""
    _release_memory()
    pending = []
    for batch in batches:
        lengths = to_numpy(pc.binary_length(batch["text"]).fill_null(0))
        for row_slice in slice_by_weight(lengths, batch_bytes // 4):
            pending.append(batch[row_slice])
            if sum(chunk.nbytes for chunk in pending) >= batch_bytes:
                output_batch, pending = pa.concat_batches(pending), []
                yield output_batch
    if pending:
        yield pa.concat_batches(pending)
    _release_memory()


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map rows with a ``text`` column to rows of ``schema``, about ``batch_bytes`` at a time."""
    prepare_for_texts(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, batch_bytes):
            yield from function(batch)

    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        process_batches, schema
    )


def bind_group_function(
    function: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind the leading arguments of ``function``, since ``applyInArrow`` rejects a ``partial``."""

    def apply(group: pa.Table) -> pa.Table:
        result = function(*args, group)
        if group.nbytes >= BATCH_BYTES:
            _release_memory()
        return result

    return apply


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a vectorised function returning one ``return_type`` per text."""
    prepare_for_texts(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_size(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield function(batch["text"])

    # Marked nondeterministic so Spark does not evaluate it for a filter and again for the result.
    udf = F.arrow_udf(
        process_batches, DataType.fromDDL(return_type)
    ).asNondeterministic()
    return lambda text: udf(F.make_valid_utf8(text))
