"""Export the three main analyses as sorted CSV reports, ready for reading or charting."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.analyses.builds import best_build, best_build_vs
from scrimlake.analyses.farming import cs_per_min_over_time
from scrimlake.operators.sequences import number_rows
from scrimlake.session import run_concurrently
from scrimlake.sources import storage
from scrimlake.sources.inputs import DataDir

# Ascending sort columns for each report.
REPORT_SORT_KEYS = {
    "best_build": ("player_champ", "slot"),
    "best_build_vs": ("player_champ", "opposing_champ", "slot", "place"),
    "cs_per_min_over_time": ("player_champ", "point"),
}

# RFC 4180 CSV, preserving surrounding whitespace and microseconds. Nulls are written as empty
# fields and empty strings as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_DISPLAY_COLUMNS = (
    "player_champ",
    "opposing_champ",
    "slot",
    "item",
    "match_id",
    "username",
    "datetime",
)


def report_export(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    champion: str | None = None,
    opponent: str | None = None,
) -> DataFrame:
    """Export the best builds, matchup builds and creep score series as sorted CSV files.

    Each report overwrites its own directory and is globally sorted when its files are read in name
    order. Returns the records read back from disk, each with its `position` in its report.
    """
    root = storage.output_root(spark, output_dir)
    reports = {
        "best_build": best_build(spark, data_dir, champion),
        "best_build_vs": best_build_vs(spark, data_dir, champion, opponent),
        "cs_per_min_over_time": cs_per_min_over_time(spark, data_dir, champion),
    }
    written = run_concurrently(
        spark, [partial(_export_report, root, *report) for report in reports.items()]
    )
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), written
    ).select(
        "report",
        "file",
        "line",
        *_DISPLAY_COLUMNS,
        F.coalesce("win_rate", "cs_per_min").alias("value")
    )
    numbered = number_rows(
        records, ["report"], [F.length("file"), "file", "line"], "position"
    )
    return numbered.select("report", "position", *_DISPLAY_COLUMNS, "value")


def _export_report(root: str, name: str, report: DataFrame) -> DataFrame:
    """Write a report and read it back, adding `file` and a `line` ID that increases within a file."""
    spark = report.sparkSession
    path = storage.claim_output_path(spark, root, name)
    report.orderBy(*REPORT_SORT_KEYS[name]).write.mode("overwrite").options(
        **CSV_OPTIONS
    ).csv(path)
    # Use a unique `nullValue` sentinel so that the reader does not parse "" as null.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, report.schema).select(
        "*",
        F.lit(name).alias("report"),
        F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("line"),
    )
