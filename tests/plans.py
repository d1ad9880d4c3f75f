"""Helpers for capturing a job's physical plans, including those of intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from scrimlake.session import temporary_setting


@contextmanager
def executed_plans(spark: SparkSession, describe: Callable = str) -> Iterator[list]:
    """Capture the executed plan of every DataFrame written or checkpointed inside the block."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        df.toArrow()
        plans.append(describe(df._jdf.queryExecution().executedPlan()))
        return df

    metadata_length_override = temporary_setting(
        spark, "spark.sql.maxMetadataStringLength", 5000
    )
    with pytest.MonkeyPatch.context() as patch, metadata_length_override:
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        yield plans


def find_scans(plans: list[str], location: str) -> list[str]:
    """Return the FileScan plan lines for `location`, asserting that there is at least one."""
    lines = (line for plan in plans for line in plan.splitlines())
    scans = [line for line in lines if "FileScan" in line and location in line]
    assert scans, f"nothing reads {location}"
    return scans


class Exchange(NamedTuple):
    """Columns and metrics of a shuffle or broadcast exchange. `partitions` is 0 for a broadcast."""

    columns: set[str]
    rows: int
    partitions: int
    size_bytes: int


def capture_exchanges(spark: SparkSession, job: Callable, *args) -> list[Exchange]:
    """Run a job and return the shuffles and broadcasts for its writes, checkpoints and result."""
    with executed_plans(spark, lambda plan: list(_walk_exchanges(plan))) as plans:
        job(spark, *args).write.format("noop").mode("overwrite").save()
    return [exchange for plan in plans for exchange in plan]


def _walk_exchanges(node) -> Iterator[Exchange]:
    name = node.nodeName()
    if name in ("Exchange", "BroadcastExchange"):
        is_shuffle = name == "Exchange"
        rows_metric = node.metrics().apply(
            "shuffleRecordsWritten" if is_shuffle else "numOutputRows"
        )
        columns = set(node.schema().fieldNames())
        size_bytes = node.metrics().apply("dataSize").value()
        yield Exchange(
            columns,
            rows_metric.value(),
            node.numPartitions() if is_shuffle else 0,
            size_bytes,
        )
    if name == "AdaptiveSparkPlan":
        yield from _walk_exchanges(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_exchanges(node.plan())
    else:
        children = node.children()
        for i in range(children.size()):
            yield from _walk_exchanges(children.apply(i))
