"""Burst one workbook per report group, built and written on the executors.

Rows are shuffled by workbook and block, a bounded range of its rows, and
each block reaches one Python worker over Arrow (``applyInArrow``), which
compresses it.  The compressed blocks of a workbook are then joined into
one sheet, so that many tasks share a large workbook and none ever holds
more than one block's Arrow rows or one compressed workbook, whatever the
skew of the groups.  The joining task writes the workbook as an .xlsx file
into its run's folder and passes on one row about it; names are
deterministic, so a retried task writes the same file again.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burst.functions.text import file_safe
from burst.operators.ordering import ordered_rank
from burst.operators.render import column_widths
from burst.schema import NUMBER_CELL_COLUMNS, SHEET_MAX_DATA_ROWS
from burst.session import qualified, ship_package
from burst.sinks.run_store import read_current
from burst.sources import xlsx

WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("group_key", T.StringType()),
        T.StructField("part", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)
# What is kept about a written workbook: the file's path instead of its content.
FILE_SCHEMA = T.StructType([*WORKBOOK_SCHEMA.fields[:-1], T.StructField("path", T.StringType())])
# Some rows of a workbook, compressed.
BLOCK_SCHEMA = """group_key string, part bigint, block bigint, file_name string, widths array<bigint>,
    rows bigint, deflated binary, size bigint, crc bigint"""
BLOCK_ROWS = 20_000  # every core holds a block at a time, and idle workers keep the memory they took for it
HELD_BYTES = 16 << 20  # of a workbook, before it goes to disk
MANIFEST_COLUMNS = ["group_key", "file_name", "row_count", "byte_size"]


def workbook_name(label: Column, key: Column) -> Column:
    """File-name-safe workbook name from a display label, distinct per group key.

    The key's own safe form plus a short digest of the exact key keep two
    groups apart even when they share a label or sanitise alike.
    """
    digest = F.substring(F.sha2(F.coalesce(key, F.lit("")), 256), 1, 8)
    return F.concat(file_safe(label), F.lit("_"), file_safe(key), F.lit("_"), digest, F.lit(".xlsx"))


def attachment_names(name: Column, rows: Column, max_rows: int = SHEET_MAX_DATA_ROWS) -> Column:
    """Names of the workbooks that a group's rows are stored in, joined by ``;``: one, or one for each part."""
    part = lambda k: F.concat(F.regexp_replace(name, r"\.xlsx$", ""), F.lit("_part"), k.cast("string"), F.lit(".xlsx"))
    parts = F.transform(F.sequence(F.lit(1), F.ceil(rows / max_rows).cast("int")), part)
    return F.when(rows <= max_rows, name).otherwise(F.array_join(parts, ";"))


def _compressor(columns: list[str], headers: list[str], block_rows: int):
    """Compresses one block of a workbook's rows."""
    number_cols = {i for i, c in enumerate(columns) if c in NUMBER_CELL_COLUMNS}

    def fitted_width(table: pa.Table, i: int) -> int:
        longest = None if i in number_cols else pc.max(pc.utf8_length(table[columns[i]].cast(pa.string()))).as_py()
        return 2 + max(len(headers[i]), longest or 0)

    def compress(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_id")
        facts = table.slice(0, 1).select(["group_key", "part", "block", "file_names", "widths"]).to_pylist()[0]
        facts["widths"] = facts["widths"] or [fitted_width(table, i) for i in range(len(columns))]
        facts["file_name"] = facts.pop("file_names")[facts["part"] - 1]
        batches = table.select(columns).to_batches(max_chunksize=xlsx.ROWS_AT_ONCE)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = xlsx.compress_rows(rows, len(columns), number_cols, first=2 + facts["block"] * block_rows)
        return pa.Table.from_pylist([facts | done._asdict()])

    return compress


def _joiner(headers: list[str], folder: str | None):
    """Makes one workbook of its compressed blocks, and writes it into the folder if one is given.

    The blocks are copied from Arrow's memory straight into the workbook; a large one is kept on disk until it is written.
    """

    def join(blocks: pa.Table) -> pa.Table:
        facts = blocks.drop_columns("deflated").to_pylist()
        order = sorted(range(len(facts)), key=lambda k: facts[k]["block"])
        parts = [xlsx.RowBlock(facts[k]["rows"], blocks["deflated"][k].as_buffer(), facts[k]["size"], facts[k]["crc"]) for k in order]
        book = {f: facts[0][f] for f in ("group_key", "part", "file_name")} | {"row_count": sum(p.rows for p in parts)}
        with tempfile.SpooledTemporaryFile(HELD_BYTES) as file:
            xlsx.write_joined(file, headers, parts, facts[order[0]]["widths"])
            digest = hashlib.sha256()

            def pieces() -> Iterator[bytes]:
                file.seek(0)
                while piece := file.read(1 << 22):
                    digest.update(piece)
                    yield piece

            if folder is None:
                content = b"".join(pieces())
                book |= {"byte_size": len(content), "sha256": digest.hexdigest(), "content": content}
            else:
                size = open_folder(folder)(book["file_name"], pieces())
                book |= {"byte_size": size, "sha256": digest.hexdigest(), "path": f"{folder}/{book['file_name']}"}
        return pa.Table.from_pylist([book])

    return join


def burst_workbooks(
    rows: DataFrame, layout: Sequence[tuple[str, str, str]], max_rows: int = SHEET_MAX_DATA_ROWS, block_rows: int = BLOCK_ROWS,
    folder: str | None = None,
) -> DataFrame:
    """One encoded workbook per (group_key, part); given a folder, it is written there and path takes the content's place.

    rows carry group_key, row_id, the layout's output columns, file_names
    (the names of their group's workbooks) and group_rows (its size).  Rows
    of a group of one block go straight to the task that compresses them,
    which fits the column widths to them (2 + the longest text cell or
    header; number cells never widen a column).  Only rows of larger groups
    are ranked in file order and cut into parts of at most max_rows rows,
    and these into blocks of block_rows, which are compressed by tasks of
    their own; the whole group's widths hold in each part.
    """
    ship_package(rows.sparkSession)
    columns, headers = [o for o, _, _ in layout], [h for _, _, h in layout]
    keep = ["group_key", "row_id", "file_names", *columns]
    long = F.col("group_rows") > min(block_rows, max_rows)
    place = lambda part, block: (part.cast("bigint").alias("part"), block.cast("bigint").alias("block"))
    short = rows.where(~long).select(*keep, *place(F.lit(1), F.lit(0)), F.lit(None).cast("array<bigint>").alias("widths"))
    large = rows.where(long).select(*keep)
    widths = column_widths(large, "group_key", layout).groupBy("group_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "width"))), lambda s: s["width"]).alias("widths")
    )
    before = F.col("rank") - 1
    blocks = ordered_rank(large, ["group_key"]).select(*keep, *place(F.floor(before / max_rows) + 1, F.floor(before % max_rows / block_rows)))
    # Compressing is Python work per block: spread the blocks over every core with an
    # explicit partition count, which adaptive execution never coalesces into a few
    # tasks; the grouping below reuses this partitioning without another shuffle.
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = short.unionByName(blocks.join(widths, "group_key")).repartition(tasks, "group_key", "part", "block")
    compressed = spread.groupBy("group_key", "part", "block").applyInArrow(_compressor(columns, headers, block_rows), BLOCK_SCHEMA)
    folder = folder and qualified(spark, folder)
    return compressed.groupBy("group_key", "part").applyInArrow(_joiner(headers, folder), FILE_SCHEMA if folder else WORKBOOK_SCHEMA)


def _file_system(path: str):
    """The Arrow file system of a qualified path, and the path within it."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def open_folder(folder: str) -> Callable[[str, Iterable[bytes]], int]:
    """A function that writes a file piece by piece and returns its size.

    The file is named relative to a qualified folder; the folders it lies in are made.
    """
    filesystem, base = _file_system(folder)

    def put(name: str, pieces: Iterable[bytes]) -> int:
        path, size = f"{base}/{name}", 0
        filesystem.create_dir(os.path.dirname(path), recursive=True)
        with filesystem.open_output_stream(path) as out:
            for piece in pieces:
                out.write(piece)
                size += len(piece)
        return size

    return put


def read_pieces(path: str, size: int = 1 << 22) -> Iterator[bytes]:
    """A file's content in pieces of at most ``size`` bytes."""
    filesystem, path = _file_system(path)
    with filesystem.open_input_stream(path) as source:
        while piece := source.read(size):
            yield piece


def read_file(path: str) -> bytes:
    return b"".join(read_pieces(path))


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's content as the file file_name in folder, from the executors; path takes the content's place.

    A folder without a scheme lies on Spark's default file system, as it
    does for Spark's own writers.
    """
    ship_package(files.sparkSession)
    folder = qualified(files.sparkSession, folder)
    kept = [f for f in files.schema.fields if f.name != "content"]

    def write(batches):
        put = open_folder(folder)
        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                put(name, [content])
            yield pdf.drop(columns="content").assign(path=[f"{folder}/{name}" for name in pdf["file_name"]])

    return files.mapInPandas(write, T.StructType([*kept, T.StructField("path", T.StringType())]))


def read_workbooks(spark: SparkSession, root: str, run_date=None, reports=None) -> DataFrame:
    """What the current runs' workbooks hold and where they lie."""
    return read_current(spark, root, "workbooks", FILE_SCHEMA, run_date, reports)


def manifest(spark: SparkSession, root: str, report: str, run_date) -> DataFrame:
    """One row per workbook of a report; the files lie beside one another in the run's folder."""
    return read_workbooks(spark, root, run_date, [report]).select(*MANIFEST_COLUMNS)


STYLING_SCHEMA = T.StructType(
    [
        T.StructField("group_key", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_ref", T.StringType()),
        T.StructField("table_style", T.StringType()),
        T.StructField("row_stripes", T.BooleanType()),
        T.StructField("column_stripes", T.BooleanType()),
        T.StructField("horizontal", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("widths", T.ArrayType(T.DoubleType())),
    ]
)


def workbook_styling(books: DataFrame) -> DataFrame:
    """Decode each stored workbook's styling (table, style, stripes, alignment, widths) on the executors."""
    ship_package(books.sparkSession)

    def inspect(batches):
        for pdf in batches:
            facts = [xlsx.describe_styling(read_file(path)) for path in pdf["path"]]
            out = pd.DataFrame(facts)
            out.insert(0, "file_name", pdf["file_name"].values)
            out.insert(0, "group_key", pdf["group_key"].values)
            yield out[[f.name for f in STYLING_SCHEMA.fields]]

    return books.select("group_key", "file_name", "path").mapInPandas(inspect, STYLING_SCHEMA)
