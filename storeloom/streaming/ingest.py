"""Stream order export files into the staged line table.

The stream follows the files that arrive in a folder (CSV export files, or Parquet
files of export rows). Each file must have the all-text export schema. Its rows are staged
exactly like the batch staging step; a file with other columns, or one that cannot be
read, goes to quarantine instead: it stays where it is, its path and the reason are
written beside the table, and the stream goes on. Once repaired, it is taken in when it
arrives under a new name.

What micro-batch ``n`` takes in or refuses goes to folders of its own, replaced whole if the
batch runs again after a stop, so no row is lost or doubled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storeloom.plans.staging import stg_order_items
from storeloom.sources.exports import (
    CSV_OPTIONS, column_to_header, export_columns, header_to_column, normalize_landed, raw_schema,
)

#: Files of one micro-batch, whose paths and schemas the driver handles.
FILES_PER_BATCH = 1000
#: Size of the files of one micro-batch of rows. Many small files then share a batch, whose fixed costs are high.
BYTES_PER_BATCH = 4 << 30
#: Columns of Spark's reader of whole files; only the path is read here.
FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"
#: What PySpark raises when a job fails; errors it has no class for keep the Java one's.
JOB_ERRORS = (PySparkException, Py4JJavaError)
REFUSED = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])


def order_export_stream(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Raw order export rows from files appearing in ``source_dir``, without quarantine.

    A micro-batch takes ``max_files_per_trigger`` files or, if that is not given, 4 GB of them.
    ``file_format`` is 'csv' for the shop's CSV export files (an empty field
    becomes NULL, as when landing) or 'parquet' for files of landed rows,
    whose values are kept exactly.
    """
    if max_files_per_trigger:
        reader = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", str(BYTES_PER_BATCH))
    if file_format == "csv":
        columns = export_columns("order_export")
        options = {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": "false"}
        return normalize_landed(reader.options(**options).schema(_headers()).csv(source_dir).toDF(*columns), "order_export")
    if file_format == "parquet":
        return reader.schema(raw_schema("order_export")).parquet(source_dir)
    raise ValueError(f"unsupported stream file format {file_format!r}")


def _headers() -> T.StructType:
    return T.StructType([T.StructField(column_to_header(c), T.StringType()) for c in export_columns("order_export")])


def read_export_files(spark: SparkSession, paths: list[str], file_format: str) -> DataFrame:
    """Export rows of files whose columns were checked."""
    if not paths:
        return spark.createDataFrame([], raw_schema("order_export"))
    if file_format == "parquet":
        return spark.read.schema(raw_schema("order_export")).parquet(*paths)
    rows = spark.read.options(**CSV_OPTIONS).schema(_headers()).csv(paths)
    return normalize_landed(rows.toDF(*export_columns("order_export")), "order_export")


def _first_line(error: Exception) -> str:
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        error = cause.toString()
    return str(error).split("\n")[0]


def schema_fault(spark: SparkSession, path: str, file_format: str) -> str | None:
    """Why a file cannot be taken for an order export, judging by its header or footer alone."""
    try:
        if file_format == "csv":
            found = [header_to_column(h) for h in spark.read.options(**CSV_OPTIONS).csv(path).columns]
            return None if found == list(export_columns("order_export")) else f"other header: {', '.join(found)}"
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    except JOB_ERRORS as error:
        return f"unreadable: {_first_line(error)}"
    wrong = [f.name for f in raw_schema("order_export") if found.get(f.name) != f.dataType]
    return f"missing or of another type: {', '.join(wrong)}" if wrong else None


def content_fault(spark: SparkSession, path: str, file_format: str) -> str | None:
    """Why the rows of a file cannot be read, found by reading all of them."""
    try:
        read_export_files(spark, [path], file_format).write.format("noop").mode("overwrite").save()
    except JOB_ERRORS as error:
        return f"unreadable: {_first_line(error)}"
    return None


def start_line_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start the ingest; ``available_now`` processes what has arrived and then stops.

    Read the table with :func:`staged_lines` and the refused files with :func:`refused_files`.
    """
    if file_format not in ("csv", "parquet"):
        raise ValueError(f"unsupported stream file format {file_format!r}")

    def faults(find, session: SparkSession, paths: list[str]) -> dict[str, str]:
        with ThreadPoolExecutor(8) as pool:
            found = pool.map(lambda path: find(session, path, file_format), paths)
            return {path: fault for path, fault in zip(paths, found) if fault}

    def take_in(files: DataFrame, batch_id: int) -> None:
        session = files.sparkSession
        paths = [row.path for row in files.select("path").collect()]
        refused = faults(schema_fault, session, paths)

        def write_lines() -> None:
            good = read_export_files(session, [p for p in paths if p not in refused], file_format)
            lines = stg_order_items(good, keep_exported_at=True)
            lines.write.mode("overwrite").parquet(f"{table_path}/lines/batch_id={batch_id}")

        try:
            write_lines()
        except JOB_ERRORS:
            broken = faults(content_fault, session, [p for p in paths if p not in refused])
            if not broken:
                raise
            refused |= broken
            write_lines()
        report = session.createDataFrame(list(refused.items()), REFUSED)
        report.write.mode("overwrite").parquet(f"{table_path}/refused/batch_id={batch_id}")

    arriving = spark.readStream.format("binaryFile").schema(FILE_COLUMNS)
    arriving = arriving.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH).load(source_dir)
    writer = arriving.select("path").writeStream.foreachBatch(take_in)
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """All lines that the ingest has taken in."""
    return spark.read.parquet(f"{table_path}/lines").drop("batch_id")


def refused_files(spark: SparkSession, table_path: str) -> DataFrame:
    """``path`` and ``reason`` of each file in quarantine."""
    return spark.read.schema(REFUSED).parquet(f"{table_path}/refused").select("path", "reason")


def ingest_order_lines(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest everything that has arrived, wait for it, and return the staged line table."""
    query = start_line_ingest(
        spark, source_dir, table_path, checkpoint_path, max_files_per_trigger, file_format=file_format
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return staged_lines(spark, table_path)
