"""Read NumPy `.npz` archives as a table, with one array per column and one archive per row block.

Archives are not splittable, so each is read by a single task. Shard large datasets across many.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankloom.functions import sql
from rankloom.functions.ragged import from_matrix
from rankloom.storage import Location
from rankloom.tasks import Columns, to_nullable_schema, to_arrow_table, ship_package

BATCH_ROWS = 10_000
# Exceptions that reading a corrupt archive can raise.
ARCHIVE_READ_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zipfile.BadZipFile,
    zlib.error,
)


class ArraySpec(NamedTuple):
    """A column's Spark type and, if known, the required number of values per row."""

    type: str
    width: int | None = None


class InvalidArchiveError(Exception):
    pass


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive, glob pattern or directory of archives as (file_path, content) rows."""
    pattern = path if path.endswith(".npz") else f"{path.rstrip('/')}/*.npz"
    if not Location(spark, pattern).has_matches():
        raise FileNotFoundError(f"no npz files at {path}")
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path AS file_path", "content")
    )


def read_npz(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns from the archives at `path`, adding `file_path` and `row_index`.

    A matrix becomes an array column. An invalid archive fails the read.
    """
    array_specs = {
        name: ArraySpec(data_type) for name, data_type in column_types.items()
    }
    df = unpack_archives(read_archive_files(spark, path), array_specs)
    assert_valid = "if(problem IS NULL, true, raise_error(file_path || ' ' || problem))"
    return df.where(assert_valid).drop("problem")


def unpack_archives(
    archives_df: DataFrame, array_specs: Mapping[str, ArraySpec]
) -> DataFrame:
    """Expand each archive's `content` into rows with a `row_index`, ignoring unlisted arrays.

    An archive that is unreadable, is missing an array, or has a length or width mismatch yields
    a single row with the error message in `problem` instead.
    """
    passthrough_fields = archives_df.drop("content").schema
    array_ddl = [f"{sql.quote(name)} {spec.type}" for name, spec in array_specs.items()]
    added_fields = to_nullable_schema(
        ", ".join(["row_index bigint", *array_ddl, "problem string"])
    )
    schema = to_nullable_schema(StructType([*passthrough_fields, *added_fields]))
    arrow_schema = to_arrow_schema(schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            try:
                columns = _unpack_archive(
                    archive.pop("content"), array_specs, arrow_schema
                )
            except InvalidArchiveError as error:
                columns = {name: [None] for name in added_fields.names} | {
                    "problem": [str(error)]
                }
            n_rows = len(columns["problem"])
            passthrough = {
                name: pa.repeat(value, n_rows) for name, value in archive.items()
            }
            yield from to_arrow_table(columns | passthrough, arrow_schema).to_batches(
                BATCH_ROWS
            )

    ship_package(archives_df.sparkSession)
    return archives_df.mapInArrow(unpack_batches, schema)


def _unpack_archive(
    content: bytes | None, array_specs: Mapping[str, ArraySpec], schema: pa.Schema
) -> Columns:
    try:
        with np.lib.npyio.NpzFile(io.BytesIO(content or b"")) as archive:
            if missing := [name for name in array_specs if name not in archive]:
                raise InvalidArchiveError(f"has no array {missing[0]}")
            arrays = {name: np.asarray(archive[name]) for name in array_specs}
    except ARCHIVE_READ_ERRORS as error:
        raise InvalidArchiveError(f"cannot be opened: {error}") from error
    lengths = {values.shape[:1] for values in arrays.values()}
    if len(lengths) > 1 or () in lengths:
        raise InvalidArchiveError("has arrays of different lengths")
    [(n_rows,)] = lengths
    columns = {"row_index": np.arange(n_rows), "problem": pa.nulls(n_rows)}
    for name, values in arrays.items():
        arrow_type = schema.field(name).type
        width = int(np.prod(values.shape[1:]))
        is_list = pa.types.is_list(arrow_type)
        if width != ((array_specs[name].width or width) if is_list else 1):
            raise InvalidArchiveError(f"has {width} values per row in {name}")
        matrix = values.reshape(n_rows, width).astype(
            values.dtype.newbyteorder("="), copy=False
        )
        columns[name] = (
            from_matrix(matrix) if is_list else pa.array(matrix[:, 0])
        ).cast(arrow_type, False)
    return columns
