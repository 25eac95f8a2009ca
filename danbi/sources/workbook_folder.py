"""Folders of workbooks as a Spark data source: ``spark.read.format("workbook").load(folder)``.

Each task opens its own files where they lie, so their bytes never pass
through a shuffle or the driver, which only lists the names. The rows are
those of ``decode_cells``, with the file's path in place of an upload id.
"""

from __future__ import annotations

from fnmatch import fnmatchcase
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from danbi.session import ship_package
from danbi.sources.workbooks import CELL_SCHEMA, decoded


def _opened(folder: str):
    """The file system of a folder, given as a URI or an absolute path, and the folder's path in it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(quote(folder, safe=":/@?=&") if ":" in folder else folder)


class WorkbookFiles(InputPartition):
    def __init__(self, names: list[str]):
        self.names = names


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str, pattern: str, files_per_task: int):
        self.folder, self.pattern, self.files_per_task = folder.rstrip("/"), pattern, files_per_task

    def partitions(self):
        from pyarrow.fs import FileSelector, FileType

        files, path = _opened(self.folder)
        names = sorted(f.base_name for f in files.get_file_info(FileSelector(path))
                       if f.type == FileType.File and fnmatchcase(f.base_name, self.pattern) and f.base_name[0] not in "._")
        step = self.files_per_task
        return [WorkbookFiles(names[i:i + step]) for i in range(0, len(names), step)]

    def read(self, partition):
        # A folder without workbooks is read as one partition that is None.
        files, path = _opened(self.folder)
        for name in partition.names if partition else []:
            with files.open_input_stream(f"{path}/{name}") as file:
                yield decoded(name, file.read(), path=f"{self.folder}/{name}")


class WorkbookDataSource(DataSource):
    """Cells of the first sheet of each workbook in a folder.

    Options: ``pathGlobFilter`` chooses files by name (``*.xlsx``); files whose
    names start with a dot or an underscore are left out, as Spark does.
    ``filesPerTask`` (1) puts several small files into one task.
    """

    @classmethod
    def name(cls):
        return "workbook"

    def schema(self):
        return T.StructType([T.StructField("path", T.StringType()), *CELL_SCHEMA.fields[1:]])

    def reader(self, schema):
        files_per_task = int(self.options.get("filesPerTask", 1))
        if files_per_task < 1:
            raise ValueError("filesPerTask must be at least 1")
        return WorkbookReader(self.options["path"], self.options.get("pathGlobFilter", "*.xlsx"), files_per_task)


def register_workbook_source(spark: SparkSession) -> None:
    """Make the format ``workbook`` known to the session."""
    ship_package(spark)
    spark.dataSource.register(WorkbookDataSource)


def read_workbook_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx", files_per_task: int = 1) -> DataFrame:
    """One row per non-empty cell below the header row of each readable workbook in ``folder``.

    The columns are those of ``decode_workbooks``; ``upload_id`` is the same hash
    of the path as in ``read_workbook_files``. A folder without a scheme lies in
    the cluster's default file system.
    """
    register_workbook_source(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = spark.read.format("workbook").option("pathGlobFilter", pattern).option("filesPerTask", files_per_task)
    cells = source.load(files.makeQualified(path).toString())
    return cells.where(F.col("sheet_row") > 1).select(F.xxhash64("path").alias("upload_id"), "file_name", "sheet_row", "col", "header", "value")
