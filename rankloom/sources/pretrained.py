"""Load and validate pretrained embedding vectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions import lists, sql
from rankloom.operators.ordering import top_k_per_group, with_row_number
from rankloom.sources.npz import read_npz
from rankloom.sources.parquet import read_parquet, with_row_position
from rankloom.storage import Location, report

SCHEMA = "row_no bigint, token string, vector array<float>"


@dataclass(frozen=True)
class PretrainedVectors:
    """Unvalidated (row_no, token, vector) rows and the expected vector dimension."""

    rows: DataFrame
    dim: int

    @classmethod
    def read(
        cls, spark: SparkSession, source: str | Mapping[str, str], dim: int | None
    ) -> PretrainedVectors:
        """Read a Parquet or `.npz` path with columns `key` and `value`.

        `source` may also be a mapping with a `path` and, optionally, `key` and `value` column
        names, a `where` filter, and an `order` column that overrides the file row order.
        """
        if not dim:
            raise ValueError(f"pretrained vectors need a pretrain_dim: {source}")
        options = {"key": "key", "value": "value", "where": "true"}
        options |= {"path": source} if isinstance(source, str) else source
        path = options["path"]
        key_col = options["key"]
        value_col = options["value"]
        if path.endswith(".npz"):
            df = read_npz(spark, path, {key_col: "string", value_col: "array<float>"})
        else:
            df = with_row_position(read_parquet(spark, path))
        select_exprs = (
            f"cast({sql.quote(key_col)} AS string) AS token",
            f"cast({sql.quote(value_col)} AS array<float>) AS vector",
        )
        df = df.where(options["where"])
        if "order" in options:
            df = df.selectExpr(
                f"bigint({sql.quote(options['order'])}) AS row_no", *select_exprs
            )
        else:
            projected_df = df.selectExpr("file_path", "row_index", *select_exprs)
            df = with_row_number(projected_df, [], ["file_path", "row_index"], "row_no")
        return cls(df.select("row_no", "token", "vector"), dim)

    @property
    def _problem(self) -> str:
        return f"""CASE WHEN coalesce(token, '') = '' THEN 'missing key'
                        WHEN {lists.length("vector")} != {self.dim} THEN 'wrong dimension' END"""

    @property
    def zeros(self) -> str:
        return f"array_repeat(0.0F, {self.dim})"

    def usable(self) -> DataFrame:
        return self.rows.where(f"{self._problem} IS NULL")

    def rejected(self) -> DataFrame:
        validated_df = self.rows.selectExpr(
            "row_no", "token", f"{self._problem} AS problem"
        )
        return validated_df.where("problem IS NOT NULL")

    def keys(self) -> DataFrame:
        """Return (token, first_row) for each key that has a valid vector."""
        return sql.aggregate(self.usable(), ["token"], "min(row_no) AS first_row")

    def latest(self) -> DataFrame:
        """Return (token, vector), deduplicated to the last valid vector for each key."""
        latest_df = top_k_per_group(self.usable(), ["token"], ["-row_no"], 1, "recency")
        return latest_df.select("token", "vector")

    def matrix(self, vocab_df: DataFrame) -> DataFrame:
        """Build the frozen embedding table for one vocabulary, zero-filling ids with no vector."""
        keyed_df = vocab_df.selectExpr(
            "idx", "token", "if(origin = 'reserved', NULL, token) AS key"
        )
        joined_df = keyed_df.join(
            self.latest().withColumnRenamed("token", "key"), "key", "left"
        )
        return joined_df.selectExpr(
            "idx",
            "token",
            f"coalesce(vector, {self.zeros}) AS embedding",
            "vector IS NOT NULL AS has_vector",
        )

    def trainable(self, vector_expr: str, idx_expr: str, unknown_id: int) -> str:
        """Return a SQL expression that zeroes the vectors of ids unseen in training, since
        fine-tuning would not update them along with the others."""
        return f"if({idx_expr} <= {unknown_id}, {vector_expr}, {self.zeros})"

    def save(self, output_dir: Location) -> None:
        """Write the valid rows and report the rejected ones."""
        self.usable().write.parquet(str(output_dir / "vectors"))
        report(
            self.rejected(),
            output_dir / "rejected",
            "pretrained rows lack a key or a whole vector",
        )

    @classmethod
    def load(cls, input_dir: Location, dim: int) -> PretrainedVectors:
        return cls(
            input_dir.spark.read.schema(SCHEMA).parquet(str(input_dir / "vectors")), dim
        )
