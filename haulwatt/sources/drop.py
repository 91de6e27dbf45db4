"""Readers for source files in a drop folder: line-delimited JSON facts and whole-file JSON lookups."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from posixpath import basename

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatt.operators.rows import broadcast_if_small, union_by_name
from haulwatt.sources.lookups import Lookups
from haulwatt.sources.paths import Location
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import run_concurrently, materialize, new_scratch_folder

_log = logging.getLogger(__name__)

LINE_POSITION_TYPE = (
    "struct<file_rank int, part string, split_start bigint, row bigint>"
)


def _place(file_rank: int, part: Column, split_start: Column, row: Column) -> Column:
    return F.struct(F.lit(file_rank), part, split_start, row).cast(LINE_POSITION_TYPE)


def _position_from_line_id(line_id: Column) -> Column:
    """Build a position struct from an explicit line number, which orders the line across all files."""
    return _place(0, F.lit(""), F.lit(0), line_id)


class DropFolder:
    """Reader for UTF-8 files under a root folder, addressed by relative path. Missing files are read as empty.

    A large line-delimited file may be a folder of part files, which are read in name order.
    If ``is_unpacked`` is set, the files were extracted from the warehouse: each line is prefixed with its line
    number and a tab, and each document has an extra trailing newline.
    """

    def __init__(self, root: Location, is_unpacked: bool = False):
        self.root = root
        self.is_unpacked = is_unpacked

    def _text(self, name: str, **options: str | bool) -> DataFrame:
        file = self.root / name
        paths = [file.literal] if file.exists() else []
        if not paths:
            _log.warning("%s is missing and is read as empty", file.path)
        return self.root.spark.read.text(paths, **options)

    def lines(self, *names: str, first_rank: int = 0) -> DataFrame:
        """Return ``file_name``, ``line_id`` and ``line_text`` for every line, including blank and malformed ones.

        ``line_id`` sorts by explicit line number if present, otherwise by file and position within it. Files are
        ranked in the given order, starting at ``first_rank``. The ID is a position struct because assigning
        sequential numbers would require a full pass over each file.
        """

        def read_with_positions(rank: int, name: str) -> DataFrame:
            if self.is_unpacked:
                line_number, text = (
                    F.split("value", "\t", 2)[index] for index in (0, 1)
                )
                position = _position_from_line_id(line_number.cast("long"))
            else:
                split = F.col("_metadata.file_name"), F.col(
                    "_metadata.file_block_start"
                )
                position = _place(rank, *split, F.monotonically_increasing_id())
                text = F.col("value")
            return self._text(name, lineSep="\n").select(
                F.lit(name).alias("file_name"),
                position.alias("line_id"),
                text.alias("line_text"),
            )

        return union_by_name(
            read_with_positions(rank, name)
            for rank, name in enumerate(names, first_rank)
        )

    def documents(self, *names: str) -> DataFrame:
        """Read each file as a single row of ``file_name`` and ``file_text``."""
        text = (
            F.regexp_replace("value", r"\n\z", "")
            if self.is_unpacked
            else F.col("value")
        )
        return union_by_name(
            self._text(name, wholetext=True).select(
                F.lit(name).alias("file_name"), text.alias("file_text")
            )
            for name in names
        )


def number_lines(lines: DataFrame) -> DataFrame:
    """Set ``line_id.row`` to a zero-based sequence number across files. Expects every line of each file.

    Row IDs are already consecutive within an input split, so the single-partition window sees one row per split.
    """
    split = F.col("line_id").dropFields("row").alias("_split")
    split_sizes = lines.groupBy(split).agg(
        F.min("line_id.row").alias("first"), F.count("*").alias("size")
    )
    offset = (
        F.sum("size").over(Window.orderBy("_split")) - F.col("size") - F.col("first")
    )
    offsets = broadcast_if_small(
        materialize(split_sizes.select("_split", offset.alias("_shift")))
    )
    position = _position_from_line_id(F.col("line_id.row") + F.col("_shift"))
    return (
        lines.select("*", split)
        .join(offsets, "_split")
        .withColumn("line_id", position)
        .select(*lines.columns)
    )


def _restore_files(
    archive: DataFrame, text: Column, root: Location, names: Sequence[str]
) -> None:
    requested = archive.filter(
        F.col("file_name").isin([basename(name) for name in names])
    )
    available_files = {
        row.file_name for row in requested.select("file_name").distinct().collect()
    }

    def write_file(name: str) -> None:
        archive.filter(F.col("file_name") == basename(name)).select(text).write.text(
            (root / name).path, lineSep="\n"
        )

    run_concurrently(
        root.spark,
        (
            partial(write_file, name)
            for name in names
            if basename(name) in available_files
        ),
    )


def unpack_lines(warehouse: Warehouse, root: Location, names: Sequence[str]) -> None:
    """Extract files from ``archive_lines`` into a drop folder, preserving line numbers."""
    _restore_files(
        warehouse.lines(), F.concat_ws("\t", "line_id", "line_text"), root, names
    )


def unpack_documents(
    warehouse: Warehouse, root: Location, names: Sequence[str]
) -> None:
    """Extract lookup files from ``mapping_files``. Each is written with an extra trailing newline."""
    _restore_files(warehouse["mapping_files"], F.col("file_text"), root, names)


def drop_folder(warehouse: Warehouse, drop_dir: str | None) -> Location:
    """Resolve ``drop_dir``, which must exist. If unset, return a new scratch folder to extract the archive into."""
    if not drop_dir:
        return new_scratch_folder(warehouse.location.spark)
    root = Location(warehouse.location.spark, str(drop_dir))
    if not root.exists():
        raise FileNotFoundError(f"there is no drop folder {root.path}")
    return root


def packed_lines(warehouse: Warehouse, *names: str) -> DataFrame:
    """Return the same rows as :func:`read_lines` for the warehouse archive, without extracting its files."""
    return warehouse.lines(*names).withColumn(
        "line_id", _position_from_line_id(F.col("line_id"))
    )


def read_lines(warehouse: Warehouse, drop_dir: str | None, *names: str) -> DataFrame:
    """Read the lines of the named files from ``drop_dir``, or from the warehouse archive if it is unset."""
    root = drop_folder(warehouse, drop_dir)
    if not drop_dir:
        unpack_lines(warehouse, root, names)
    return DropFolder(root, is_unpacked=not drop_dir).lines(*names)


def read_lookups(warehouse: Warehouse, drop_dir: str | None, *names: str) -> Lookups:
    """Read the named lookup files from ``drop_dir``, or from the warehouse archive if it is unset."""
    root = drop_folder(warehouse, drop_dir)
    if not drop_dir:
        unpack_documents(warehouse, root, names)
    return Lookups(DropFolder(root, is_unpacked=not drop_dir).documents(*names))
