"""Apply NumPy functions to a DataFrame's text column in size-limited blocks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scrimlake.llm.corpus import unique_column_name, sanitized_text
from scrimlake.llm.texts import Texts
from scrimlake.sources import storage

BLOCK_BYTES = 2 << 20

# Takes a block of texts and any extra input columns; returns the output columns in schema order.
Annotator = Callable[..., tuple]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    annotator: Annotator,
    extra_cols: Sequence[Column] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in `schema_ddl` by applying `annotator` to each row's text.

    Preserves all rows and does not shuffle. Null text is passed as an empty string. Output columns
    overwrite existing columns of the same name. Each task gets its own copy of the annotator.
    """
    ship_package_to_executors(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_text_blocks(*batch.flatten(), block_bytes=block_bytes):
                outputs = zip(annotator(*block), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()

    # Prevent the optimizer from evaluating the UDF again for a downstream filter on its output.
    annotate_udf = annotate_batches.asNondeterministic()
    result_col = unique_column_name(docs, "annotations")
    return (
        docs.withColumn(
            result_col, annotate_udf(F.struct(sanitized_text(), *extra_cols))
        )
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def iter_text_blocks(
    texts: pa.Array, *extra_cols: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple]:
    """Split columns at row boundaries into blocks of up to `block_bytes` of text.

    Yields each `Texts` block with the corresponding slices of `extra_cols`. An oversized text gets
    its own block. `texts` must not contain nulls.
    """
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    _, raw_offsets, data = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        content = data[offsets[start] : offsets[end]].to_pybytes()
        block = Texts(content, offsets[start : end + 1] - offsets[start])
        yield block, *(column[start:end] for column in extra_cols)
        start = end


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application.

    Also limits Arrow batches to a few blocks, unless the session already sets a limit. Spark's
    default 64 MB batches are copied several times, outside the heap that executors are sized by.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * BLOCK_BYTES)
    context = spark.sparkContext
    if context in _initialized_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_modules(archive, files("scrimlake"), "scrimlake")
    zip_path = f"{storage.new_work_path(spark, 'scrimlake')}.zip"
    storage.write_file(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
    _initialized_contexts.add(context)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
