"""Quality filtering using fixed base rules and a decision list learned from labelled documents.

All logic is written as Spark SQL expressions. Text statistics are computed once during the scan,
and the text itself is never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from rankloom.llm.decision_lists import Condition, RuleLearningConfig, Rule, first_match
from rankloom.llm.support import (
    WORD_PATTERN,
    Workspace,
    broadcast_if_small,
    with_columns_evaluated_once,
    or_empty,
    store,
    split_words,
)

log = logging.getLogger(__name__)

# Maps each count column to a regex matching the characters to exclude from it.
CHARACTER_COUNTS = {
    "n_symbols": r"[^#*$%&|<>]+",
    "n_capitals": r"\P{Lu}+",
    "n_digits": r"\P{Nd}+",
    "n_punctuation": r"\P{P}+",
}
# Ratio features that rules can use in addition to the word count, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *RATIOS)

BASE_RULES = (
    Rule((Condition("n_words", above=False, threshold=50),)),
    Rule((Condition("repeat_word_share", above=True, threshold=0.5),)),
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, text_hash, the counts and `RATIOS` per row, treating null text as empty.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by a trigram that occurs more than once. Zero denominators are replaced
    with 1, so 0 / 0 is 0.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = with_columns_evaluated_once(
        docs.select("doc_id", or_empty("text").alias("text")),
        words=split_words(text),
        lines=split(text, "\n"),
    )
    df = with_columns_evaluated_once(df, windows=_sorted_trigrams(words))
    lines_with_words = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_lines": size(lines_with_words),
        "n_dup_lines": size(lines_with_words) - size(array_distinct(lines_with_words)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    for name, exclude_pattern in CHARACTER_COUNTS.items():
        counts[name] = length(regexp_replace(text, exclude_pattern, ""))
    df = with_columns_evaluated_once(
        df, **{name: count.cast("long") for name, count in counts.items()}
    )
    ratios = [
        (col(numerator) / greatest(denominator, lit(1))).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    ]
    return df.select("doc_id", xxhash64(text).alias("text_hash"), *counts, *ratios)


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, shift + 1, n).alias(name) for shift, name in enumerate("abc")
    ]
    return sort_array(
        arrays_zip(*shifted, F.slice(sequence(lit(0), n), 1, n).alias("at"))
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(i: Column) -> Column:
        left = get(trigrams, i)
        right = get(trigrams, i + 1)
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def get_word_positions(i: Column) -> Column:
        return array(
            *(
                trigrams[i + side]["at"] + offset
                for side in (0, 1)
                for offset in (0, 1, 2)
            )
        )

    duplicate_indices = F.filter(sequence(lit(0), size(trigrams)), equals_next)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    config: RuleLearningConfig = RuleLearningConfig(),
) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but are labelled with quality 0.

    Labelled documents are not subsampled. If an ID has several labels, the highest is used. Null
    labels are ignored, and no rules are returned if there are no usable labels.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    base_passed_df = statistics.where(first_match(BASE_RULES).isNull())
    with Workspace(statistics.sparkSession, "quality") as workspace:
        training_df = workspace.store(
            base_passed_df.join(doc_labels, "doc_id").select(*FEATURES, "quality")
        )
        rules = config.learn(training_df, FEATURES, col("quality") == 0)
    log.info("learned quality rules: %s", "; ".join(map(str, rules)) or "none")
    return rules


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed`, `kept` and `rejected_by` (the first matching rule, base rules first)."""
    rejection_reason = first_match([*BASE_RULES, *rules])
    return statistics.withColumns(
        {
            "base_failed": first_match(BASE_RULES).isNotNull(),
            "kept": rejection_reason.isNull(),
            "rejected_by": rejection_reason,
        }
    )


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute text statistics, learn rules from the labelled documents, and apply them to all rows.

    A row's result depends only on its text, so duplicate rows and rows with a null ID are evaluated
    like any other. Null and empty texts fail the base rules. Extra input columns are ignored.
    """
    statistics = store(text_statistics(docs), "text-statistics")
    return apply_rules(statistics, learn_rules(statistics, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    quality_df = evaluate_quality(docs, labels)
    rejected = broadcast_if_small(
        quality_df.where("NOT kept").select("doc_id", "text_hash")
    )
    hash_matches = xxhash64(coalesce(docs["text"], lit(""))) == rejected["text_hash"]
    return docs.join(
        rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]) & hash_matches, "anti"
    )
