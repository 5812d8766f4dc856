"""Spreadsheet files as Spark jobs: scan many uploaded workbooks, write one workbook per key.

A workbook cannot be split, so the work spreads over files: the binary file source
hands whole files to tasks, which decode them with the small xlsx codec.  A file that
cannot be decoded becomes a row carrying its error instead of failing the task.
"""

from __future__ import annotations

import csv
import io
import itertools
import posixpath
import re
import sys
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightaudit.functions import trim_ws
from nightaudit.functions.text import WHITE_SPACE_CHARS
from nightaudit.sources import xlsx

# The task functions below and the codec travel with the tasks by value, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID_SCHEMA = "file_id string, file_stem string, row_no bigint, cells array<string>, error string"
WRITTEN_SCHEMA = "file_name string, path string, sheets int, rows bigint"


# Rows handed on at once, so that memory does not grow with a sheet.
SLICE_ROWS = 2000
# Most tasks for one scan, unless the cluster has more cores; very many small files are read some hundreds to a task.
MAX_SCAN_TASKS = 1000


def _slice(path: str, rows: list[tuple[int | None, list | None]], header: list | None, error: str | None = None) -> pa.RecordBatch:
    stem = posixpath.splitext(posixpath.basename(path))[0]
    numbers, cells = zip(*rows)
    same = [[value] * len(rows) for value in (path, stem, error)]
    first = pa.array([0] * len(rows), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(same[0], pa.string()), pa.array(same[1], pa.string()), pa.array(numbers, pa.int64()),
         pa.array(cells, pa.list_(pa.string())), pa.array(same[2], pa.string()), pa.array([header], pa.list_(pa.string())).take(first)],
        ["file_id", "file_stem", "row_no", "cells", "error", "header"])


def _csv_rows(data: bytes):
    """Records of a CSV file in UTF-8 or, as spreadsheets save Chinese text, GB 18030."""
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = data.decode("gb18030")
    csv.field_size_limit(1 << 30)
    return enumerate(csv.reader(io.StringIO(text, newline=""), strict=True))


def _decoder(read_rows, with_header: bool):
    columns = ["file_id", "file_stem", "row_no", "cells", "error"] + ["header"] * with_header

    def slices(path, content):
        rows, found, header = [], False, None
        try:
            for row in read_rows(content):
                if with_header and row[0] == 0:
                    header = [name and name.strip(WHITE_SPACE_CHARS) for name in row[1]]
                rows.append(row)
                if len(rows) == SLICE_ROWS:
                    yield _slice(path, rows, header)
                    rows, found = [], True
        except Exception as exc:  # a broken upload is reported, not fatal
            yield _slice(path, [(None, None)], header, f"{type(exc).__name__}: {exc}")
            return
        if rows or not found:
            yield _slice(path, rows or [(None, None)], header)

    def decode(batches):
        waiting, rows = [], 0  # the rows of small files are handed on together
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for part in slices(path.as_py(), content.as_py()):
                    waiting.append(part.select(columns))
                    rows += part.num_rows
                    if rows >= SLICE_ROWS:
                        yield pa.concat_batches(waiting)
                        waiting, rows = [], 0
        if waiting:
            yield pa.concat_batches(waiting)
    return decode


def _scan(spark: SparkSession, path: str, pattern: str, read_rows, with_header: bool = False) -> DataFrame:
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    files = files.select("path", "content")
    tasks = max(MAX_SCAN_TASKS, spark.sparkContext.defaultParallelism)
    if files.rdd.getNumPartitions() > tasks:
        files = files.coalesce(tasks)
    return files.mapInArrow(
        _decoder(read_rows, with_header), GRID_SCHEMA + ", header array<string>" * with_header)


def scan_workbook_grid(spark: SparkSession, path: str, pattern: str = "*.xlsx", with_header: bool = False) -> DataFrame:
    """First sheet of every workbook under ``path`` as ordered text cells, one row per sheet row.

    An empty sheet gives one row with null row_no.  A file that cannot be read to its end gives one with
    null row_no and its ``error``, beside any rows read before.  ``with_header`` adds the trimmed cells of the
    file's first row to each of its rows, as ``header``.
    """
    return _scan(spark, path, pattern, xlsx.iter_first_sheet, with_header)


def scan_csv_grid(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Records of every CSV file under ``path``, in the columns of ``scan_workbook_grid``.

    Each file may have its own header and number of columns, so all are read at once; quoted values may hold
    commas, quotes and line breaks.
    """
    return _scan(spark, path, pattern, _csv_rows)


def bind_header(grid: DataFrame, schema: T.StructType, text_columns=()) -> DataFrame:
    """Rows of each workbook named by its first row (trimmed headers), cast leniently to ``schema``.

    Columns in ``text_columns`` are kept as the text read (ids must not turn numeric).
    Blank rows are not records.  A header missing from a file gives nulls; a value that
    does not cast gives null.  A grid scanned ``with_header`` is read once; any other is read twice, to find the
    headers first.
    """
    filled = F.exists("cells", lambda x: x.isNotNull() & (x != ""))
    rows = grid.filter((F.col("row_no") > 0) & filled)
    if "header" in grid.columns:
        rows = rows.filter("header is not null").withColumnRenamed("header", "_h")
    else:
        header = grid.filter(F.col("row_no") == 0).select("file_id", F.transform("cells", lambda x: trim_ws(x)).alias("_h"))
        rows = rows.join(header, "file_id", "inner")
    fields = []
    for f in schema.fields:
        pos = F.array_position("_h", F.lit(f.name))
        raw = F.when(pos > 0, F.get("cells", pos - 1))
        typed = raw if f.name in text_columns or isinstance(f.dataType, T.StringType) else raw.try_cast(f.dataType)
        fields.append(typed.alias(f.name))
    return rows.select("file_id", "row_no", *fields)


def _cell_lists(column: pa.ListArray) -> list[list]:
    """The lists of a column of texts, taken out of Arrow all at once."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False).tolist(), itertools.accumulate(
        column.value_lengths().fill_null(0).to_pylist(), initial=0)
    return [values[start:end] for start, end in itertools.pairwise(ends)]


class _CsvFile:
    """A CSV file, written row by row as a workbook of one sheet is."""

    def __init__(self, stream):
        self.names, self.text = [], io.TextIOWrapper(stream, "utf-8", newline="")
        self.rows = csv.writer(self.text, quoting=csv.QUOTE_ALL, lineterminator="\n")

    def start_sheet(self, name: str) -> None:
        self.names.append(name)

    def write_row(self, number: int, cells: list) -> None:
        self.rows.writerow(cells)

    def close(self) -> None:
        self.text.flush()
        self.text.detach()


def _writer(uri: str, out_dir: str, new_file=xlsx.WorkbookWriter):
    def write(batches):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(uri)
        name = writer = folder = None

        def finish() -> pa.RecordBatch:
            writer.close()
            stream.close()
            fs.move(attempt, f"{base}/{name}")
            return pa.RecordBatch.from_pylist(
                [{"file_name": name, "path": f"{out_dir}/{name}", "sheets": len(writer.names), "rows": rows}],
                pa.schema([("file_name", pa.string()), ("path", pa.string()), ("sheets", pa.int32()), ("rows", pa.int64())]))

        for batch in batches:
            for file_name, sheet_no, sheet, row_no, cells in zip(*(batch.column(k).to_pylist() for k in range(4)), _cell_lists(batch.column(4))):
                if file_name != name:
                    if writer:
                        yield finish()
                    name, current, rows = file_name, None, 0
                    if folder != (folder := posixpath.dirname(f"{base}/{name}")):
                        fs.create_dir(folder, recursive=True)
                    # Each attempt writes its own file and moves it into place, so a retried or
                    # speculative attempt never leaves a half-written workbook behind.
                    attempt = f"{base}/{name}.{uuid.uuid4().hex}.part"
                    stream = fs.open_output_stream(attempt)
                    writer = new_file(stream)
                if (sheet_no, sheet) != current:
                    current = sheet_no, sheet
                    writer.start_sheet(sheet)
                writer.write_row(row_no, cells)
                rows += 1
        if writer:
            yield finish()

    return write


def write_workbooks(sheet_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write one workbook per ``file_name`` from (file_name, sheet_no, sheet, row_no, cells) rows.

    Rows are sorted by file and place, and each workbook is written as they pass, so a task holds no sheet.
    Returns one row per file written.  ``out_dir`` is resolved as Spark resolves paths, and must be reachable
    from every executor (a shared file system or object store).
    """
    return _write_files(sheet_rows, out_dir, xlsx.WorkbookWriter)


def write_csv_files(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV file per ``file_name`` from (file_name, row_no, cells) rows, as ``write_workbooks`` does.

    Each task writes its files itself, so that very many small ones take little time.
    """
    return _write_files(rows.select("file_name", F.lit(1).alias("sheet_no"), F.lit("").alias("sheet"), "row_no", "cells"), out_dir, _CsvFile)


def _write_files(sheet_rows: DataFrame, out_dir: str, new_file) -> DataFrame:
    spark = sheet_rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    rows = sheet_rows.select("file_name", F.col("sheet_no").cast("int"), "sheet", F.col("row_no").cast("bigint"),
                             F.col("cells").cast("array<string>"))
    dealt = rows.repartition("file_name").sortWithinPartitions("file_name", "sheet_no", "sheet", "row_no")
    return dealt.mapInArrow(_writer(re.sub("^file:/+", "file:///", uri), out_dir, new_file), WRITTEN_SCHEMA)


def table_sheet_rows(df: DataFrame, file_name, sheet: str, sheet_no: int, order_by: list[str],
                     partition_by: list[str]) -> DataFrame:
    """A result set as sheet rows: a header row, then its rows as text, numbered within each file."""
    from pyspark.sql.window import Window

    values = F.array(*[F.col(c).cast("string") for c in df.columns])
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    body = df.select(*partition_by, file_name.alias("file_name"), F.row_number().over(w).alias("row_no"),
                     values.alias("cells"))
    head = (body.select(*partition_by, "file_name").distinct()
            .withColumn("row_no", F.lit(0)).withColumn("cells", F.array(*[F.lit(c) for c in df.columns])))
    both = body.unionByName(head)
    return both.select("file_name", F.lit(sheet_no).alias("sheet_no"), F.lit(sheet).alias("sheet"), "row_no", "cells")
