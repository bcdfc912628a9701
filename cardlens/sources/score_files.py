"""Read a folder of score files, whatever their names.

Spark's own readers skip files whose names begin with ``_`` or ``.``, so the folder is
listed here and tasks read the files through Arrow, in ranges of whole lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BufferedReader
from math import ceil

import pyarrow as pa
import pyarrow.csv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.blend import file_score

RANGE_BYTES = 64 << 20
_BLOCK_BYTES = 8 << 20
_TYPES = {"TransactionID": pa.int64(), "probability": pa.float64()}


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    # Spark writes local addresses with one slash, Arrow reads them with three.
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", folder))


def _lines(system: fs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """Blocks of the whole lines that begin after ``start`` and up to ``end``; the header begins at 0."""
    with BufferedReader(system.open_input_file(path)) as file:
        file.seek(start)
        file.readline()
        while file.tell() <= end:
            block = file.read(min(_BLOCK_BYTES, end - file.tell() + 1)) + file.readline()
            if not block:
                return
            yield block


def read_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, TransactionID, probability, score``: one row per line after the header of every file.

    ``score`` is the validation score at the end of the file's name (``_0.<digits>.csv``),
    NULL without one.  Empty fields are NULL.  Only the list of files passes through the
    driver.
    """
    system, root = open_folder(folder)
    files = [f for f in system.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File]
    ranges = [
        (f.base_name, n * RANGE_BYTES, min((n + 1) * RANGE_BYTES, f.size) - 1)
        for f in files
        for n in range(ceil(f.size / RANGE_BYTES))
    ]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        options = pa.csv.ReadOptions(column_names=list(_TYPES)), pa.csv.ConvertOptions(column_types=_TYPES)
        for batch in batches:
            for row in batch.to_pylist():
                for block in _lines(system, f"{root}/{row['file_name']}", row["start"], row["end"]):
                    table = pa.csv.read_csv(pa.BufferReader(block), options[0], convert_options=options[1])
                    names = pa.array([row["file_name"]] * len(table), pa.string())
                    yield from table.add_column(0, "file_name", names).to_batches()

    found = spark.createDataFrame(ranges, "file_name string, start long, end long")
    if ranges:
        found = found.repartition(len(ranges), "file_name", "start")
    rows = found.mapInArrow(read, "file_name string, TransactionID long, probability double")
    return rows.withColumn("score", file_score("file_name"))
