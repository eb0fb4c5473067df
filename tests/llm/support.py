"""Synthetic corpora and helpers for the corpus operator tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rankloom.tasks import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo ro".split(),
    "sch": "sch ein ung ber ach lich ö ü ver heit".split(),
    "vo": "во ра ни ст ко ли да ме пу жи".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
    )
