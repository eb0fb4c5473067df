"""Schema-aware CSV reader that parses line by line so malformed records can be quarantined.

Spark's CSV reader pads or drops records it can't parse and doesn't track line numbers. This module
loads files as a table of (file_name, line_no, line) and validates each line with a single regex.
Line 1 of each file is the header. A field that starts with a double quote extends to the closing
quote, and embedded quotes are escaped by doubling. Multiline fields are not supported.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankloom.functions import sql
from rankloom.functions.ragged import ArrowColumn, table_to_columns
from rankloom.operators.lookup import SideTable
from rankloom.operators.ordering import top_k_per_group
from rankloom.storage import Location, materialize
from rankloom.tasks import (
    Columns,
    to_nullable_schema,
    map_batches,
    repartition_small_scan,
)

# Regex for a non-empty field of each numeric type.
NUMBER_PATTERNS = {
    "bigint": r"[+-]?[0-9]{1,19}",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, glob pattern or folder of CSV files as (file_name, _piece, _serial, line).

    Large files are read as parallel input splits (`_piece`). `_serial` is consecutive within each.
    """
    pattern = (
        path if re.search(r"\.csv(\.\w+)?$", path) else f"{path.rstrip('/')}/*.csv*"
    )
    if not Location(spark, pattern).has_matches():
        raise FileNotFoundError(f"no csv files at {path}")
    return spark.read.text(pattern).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _piece",
        "monotonically_increasing_id() AS _serial",
        "value AS line",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the same files as `scan_lines`, returning (file_name, line_no, line)."""
    numbered_df = _add_line_numbers(materialize(scan_lines(spark, path)), ["file_name"])
    return numbered_df.select("file_name", "line_no", "line")


def _add_line_numbers(
    materialized_df: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Add a per-file `line_no`, offsetting each input split by the lines in the preceding splits."""
    split_stats = sql.aggregate(
        materialized_df, [*file_keys, "_piece"], "max(_serial) AS last", "count(*) AS n"
    )
    running_total = f"sum(n) OVER (PARTITION BY {', '.join(file_keys)} ORDER BY _piece)"
    offsets_df = materialize(
        split_stats.selectExpr(
            *file_keys, "_piece", f"{running_total} - last AS _shift"
        )
    )
    joined_df = SideTable(offsets_df, [*file_keys, "_piece"]).join(materialized_df)
    return joined_df.selectExpr(
        "_serial + _shift AS line_no", "* EXCEPT (_piece, _serial, _shift)"
    )


def filter_lines_by_folder(
    lines: DataFrame, folders: Mapping[str, str], key_col: str
) -> DataFrame:
    """Filter a table of numbered lines to the files under `folders`.

    Adds `key_col` with each line's folder key. Raises `FileNotFoundError` if a folder has no files.
    """
    prefixes = {
        key: sql.literal(f"{folder.rstrip('/')}/") for key, folder in folders.items()
    }
    key_exprs = [
        f"if(startswith(file_name, {p}), {sql.literal(k)}, NULL)"
        for k, p in prefixes.items()
    ]
    tagged_df = lines.selectExpr("*", f"explode({sql.array(key_exprs)}) AS {key_col}")
    tagged_df = tagged_df.where(f"{key_col} IS NOT NULL")
    found_keys = {key for (key,) in tagged_df.select(key_col).distinct().collect()}
    if empty_folders := [
        folder for key, folder in folders.items() if key not in found_keys
    ]:
        raise FileNotFoundError(f"no csv files in {empty_folders}")
    return tagged_df


def parse_header(lines: DataFrame, sep: str = ",") -> list[str]:
    """Return the field names from numbered or scanned lines. All files must share one header."""
    if "line_no" in lines.columns:
        header_df = lines.where("line_no = 1")
    else:
        header_df = top_k_per_group(
            lines.where("_piece = 0"), ["file_name"], ["_serial"], 1, "_place"
        )
    headers = header_df.select("line").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"the files need one common header, but have {headers}")
    return next(csv.reader([headers[0].line], delimiter=sep))


@dataclass(frozen=True)
class ParsedLines:
    """One row per input line. Valid rows have typed fields; rejected rows keep the raw `line`."""

    rows: DataFrame
    fields: Sequence[str]

    def stored(self) -> ParsedLines:
        """Return a materialized copy, so downstream actions don't parse the lines again."""
        return ParsedLines(materialize(self.rows), self.fields)

    @property
    def good(self) -> DataFrame:
        return self.rows.where("line IS NULL").drop("line")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where("line IS NOT NULL").drop(*self.fields)


@dataclass(frozen=True)
class CsvLayout:
    """A CSV schema: ordered field names and their types (string, bigint or double)."""

    fields: Mapping[str, str]
    sep: str = ","

    def __post_init__(self) -> None:
        if len(self.sep.encode()) != 1 or self.sep == '"':
            raise ValueError(
                f"the separator must be one ASCII character, not {self.sep!r}"
            )
        if reserved := {"file_name", "line_no", "line"} & set(self.fields):
            raise ValueError(
                f"rename the reserved fields {sorted(reserved)} with csv_columns"
            )

    @classmethod
    def of(
        cls, names: Sequence[str], types: Mapping[str, str], sep: str = ","
    ) -> CsvLayout:
        """Build a layout from ordered field names. Fields not declared as numeric are strings."""
        numeric_types = {
            name: dtype for name, dtype in types.items() if dtype in NUMBER_PATTERNS
        }
        return cls({name: numeric_types.get(name, "string") for name in names}, sep)

    def parse(self, lines: DataFrame, n_rows: int | None = None) -> ParsedLines:
        """Parse all non-header lines, preserving their other columns. Empty fields become null.

        If `n_rows` is set, parse only that many lines after each file's header, valid or not.
        """
        data_lines = lines.where("line_no != 1")
        if n_rows is None:
            data_lines = repartition_small_scan(data_lines)
        else:
            data_lines = top_k_per_group(
                data_lines, ["file_name"], ["line_no"], n_rows, "_place"
            ).drop("_place")
        return ParsedLines(self._typed(data_lines), list(self.fields))

    def parse_scanned(self, lines: DataFrame, n_rows: int | None = None) -> ParsedLines:
        """Like `parse`, for `scan_lines` output. Parses during the scan and materializes once."""
        file_keys = [
            name for name in lines.columns if name not in ("_piece", "_serial", "line")
        ]
        if n_rows is not None:
            lines = top_k_per_group(
                lines, file_keys, ["_piece", "_serial"], n_rows + 1, "_place"
            )
        numbered_df = _add_line_numbers(
            materialize(self._typed(lines.drop("_place"))), file_keys
        )
        return ParsedLines(numbered_df.where("line_no > 1"), list(self.fields))

    def _typed(self, lines: DataFrame) -> DataFrame:
        def parse_batch(batch: pa.Table) -> Columns:
            is_valid, parsed = self._read(batch["line"])
            aligned = parsed.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
            rejected_lines = pc.if_else(is_valid, None, batch["line"].fill_null(""))
            return (
                table_to_columns(batch)
                | table_to_columns(aligned)
                | {"line": rejected_lines}
            )

        fields_ddl = ", ".join(
            f"{sql.quote(name)} {dtype}" for name, dtype in self.fields.items()
        )
        schema = StructType([*lines.schema, *to_nullable_schema(fields_ddl)])
        return map_batches(lines, parse_batch, schema)

    @property
    def _line_pattern(self) -> str:
        sep = f"\\x{{{ord(self.sep):x}}}"
        unquoted = f'(?:[^"{sep}\\r\\n][^{sep}\\r\\n]*)?'
        patterns = {
            dtype: f'(?:{regex}|"(?:{regex})?")?'
            for dtype, regex in NUMBER_PATTERNS.items()
        }
        patterns["string"] = f'(?:"(?:[^"\\r\\n]|"")*")?{unquoted}'
        return rf"\A{sep.join(patterns[dtype] for dtype in self.fields.values())}\z"

    def _read(self, lines: ArrowColumn) -> tuple[np.ndarray, pa.Table]:
        """Return a boolean mask of the valid lines and a table of their parsed fields."""
        is_valid = (
            pc.match_substring_regex(lines, self._line_pattern)
            .fill_null(False)
            .to_numpy()
        )
        csv_bytes = "\n".join(
            ["skipped", *lines.filter(is_valid).to_pylist(), ""]
        ).encode()
        read_types = {
            name: dtype.replace("bigint", "string")
            for name, dtype in self.fields.items()
        }
        parsed = pa_csv.read_csv(
            pa.py_buffer(csv_bytes),
            pa_csv.ReadOptions(
                column_names=list(read_types),
                skip_rows=1,
                use_threads=False,
                block_size=len(csv_bytes) + 1,
            ),
            pa_csv.ParseOptions(delimiter=self.sep, ignore_empty_lines=False),
            pa_csv.ConvertOptions(
                column_types=read_types, null_values=[""], strings_can_be_null=True
            ),
        )
        # A well-formed number can still overflow its type.
        columns = table_to_columns(parsed)
        in_range = np.ones(parsed.num_rows, bool)
        for name, dtype in self.fields.items():
            if dtype == "double":
                in_range &= pc.is_finite(parsed[name]).fill_null(True).to_numpy()
            elif dtype == "bigint":
                decimals = parsed[name].cast(pa.decimal128(38, 0))
                columns[name] = decimals.cast(pa.int64(), safe=False)
                fits_int64 = pc.equal(columns[name].cast(decimals.type), decimals)
                in_range &= fits_int64.fill_null(True).to_numpy()
        is_valid[is_valid] = in_range
        return is_valid, pa.table(columns).filter(in_range)
