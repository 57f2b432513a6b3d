"""Writers: comma-delimited catalog tables and text report folders.

Every writer replaces earlier output as a whole. Spark's commit protocol
makes task output visible only when the job commits, so a job stopped midway
leaves no partial result, and running it again leaves exactly one complete
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Comma-delimited tables: blanks around values are kept (tickers and names
# compare exactly), quotes inside a quoted field are doubled, and NULL is
# written as \N so that an empty text reads back as empty, not as NULL. The
# one value that cannot round-trip is the two-character text \N itself.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "escape": '"',
    "nullValue": "\\N",
}


def save_table(df: DataFrame, table: str, path: str | None = None, fmt: str = "csv") -> DataFrame:
    """Create or replace catalog table ``table`` from ``df`` and return its rows.

    The table's files live at ``path``, by default the table's folder in the
    session's warehouse. Giving the location explicitly keeps a rerun from a
    new session working: the new session's catalog may not know the table
    yet while its folder still holds the previous result, which Spark would
    refuse to overwrite for a table without a stated location. The returned
    DataFrame reads the stored table, so it shows exactly what was written.
    """
    location = path or f"{output_root(df.sparkSession)}/{table}"
    writer = df.write.format(fmt).mode("overwrite").option("path", location)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def stage_view(df: DataFrame, name: str) -> DataFrame:
    """Name an intermediate result for later SQL in the session and return it.

    The view is lazy: it stores the plan, not the rows.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_text(lines: DataFrame, path: str, single_file: bool = False, column: str = "line") -> None:
    """Write one text line per row to part files under ``path``, replacing them.

    ``single_file`` merges the output into one part file; it funnels every
    line through one task, so use it only for reports known to be small.
    Row order within and across part files follows the input's partitions,
    so a sorted input gives sorted part files.
    """
    out = lines.select(column)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read text part files back as one row per line."""
    return spark.read.text(path).withColumnRenamed("value", column)


def output_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where named reports are kept by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
