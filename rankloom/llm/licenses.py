"""Sentence-based license detection (German, Manabe and Inoue, 2010).

Each text is split into sentences. Sentences containing legal keywords are normalised and matched
to known sentence IDs, then ordered rules map sequences of IDs to licenses. The whole scan is a
single projection of Spark SQL expressions and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from rankloom.llm import license_catalogue as catalogue
from rankloom.llm.license_catalogue import CATEGORIES, LicenseRule, SentencePattern
from rankloom.llm.support import with_columns_evaluated_once, let, or_empty

# Notices are hard-wrapped, so a single newline does not end a sentence. A line with no words does.
SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)\s|\n[^\p{L}\p{N}\n]*\n"

NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?<=gpl)(?=v?\d)", " "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)
VERSION_PATTERN = r"(?: (?:\S+ ){0,12}?version| v)? ?(\d(?:\.\d)?)\b"
OR_LATER_PATTERN = r"\bor (?:at your option )?(?:any )?later\b"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Sequence[SentencePattern] = catalogue.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = catalogue.RULES,
    keywords: str = catalogue.KEYWORDS,
) -> DataFrame:
    """Detect the licenses in each row of `docs`, including duplicate rows and rows with a null ID.

    - `licenses`: all detected licenses, in order of first mention.
    - `license`, `category`: the most restrictive license, with ties broken by the name that sorts
      last. These are null and `none` if the text is null, empty or has no license.
    - `sentence_ids`: the IDs of the matched sentences, in text order.

    Extra input columns are ignored.
    """

    def has_legal_keyword(text: Column) -> Column:
        return text.rlike(f"(?i)(?:{keywords})")

    def to_sentence_ids(sentence: Column) -> Column:
        return let(
            _normalise_sentence(sentence),
            lambda normalised: _match_sentence_ids(normalised, sentence_patterns),
        )

    legal_sentences = F.filter(
        split(or_empty("text"), SENTENCE_END_PATTERN), has_legal_keyword
    )
    df = with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        sentence_ids=flatten(transform(legal_sentences, to_sentence_ids)),
    )
    df = with_columns_evaluated_once(df, found=_apply_rules(col("sentence_ids"), rules))
    most_restrictive = array_max("found")
    category = when(size("found") > 0, lit(list(CATEGORIES))[most_restrictive["level"]])
    return df.select(
        "doc_id",
        most_restrictive["license"].alias("license"),
        category.otherwise("none").alias("category"),
        array_distinct("found.license").alias("licenses"),
        "sentence_ids",
    )


def _normalise_sentence(sentence: Column) -> Column:
    normalised = lower(sentence)
    for pattern, replacement in NORMALISATION_RULES:
        normalised = regexp_replace(normalised, pattern, replacement)
    return trim(normalised)


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Sequence[SentencePattern]
) -> Column:
    def match_pattern(candidate: SentencePattern) -> Column:
        if not candidate.versioned:
            return when(sentence.rlike(candidate.pattern), candidate.name)
        raw_version = regexp_extract(sentence, candidate.pattern + VERSION_PATTERN, 1)
        version = raw_version.try_cast("decimal(2, 1)").cast("string")
        or_later_suffix = when(sentence.rlike(OR_LATER_PATTERN), "+").otherwise("")
        versioned_id = concat_ws(
            ":", lit(candidate.name), concat(version, or_later_suffix)
        )
        return when(sentence.rlike(candidate.pattern), versioned_id)

    def match_patterns(candidates: Sequence[SentencePattern]) -> Column:
        return array_compact(array(*map(match_pattern, candidates)))

    def fall_back_to_unknown(matches: Column) -> Column:
        return when(size(matches) > 0, matches).otherwise(
            match_patterns([catalogue.UNKNOWN_GRANT])
        )

    denial_match = when(
        sentence.rlike(catalogue.DENIAL.pattern), lit([catalogue.DENIAL.name])
    )
    return denial_match.otherwise(
        let(match_patterns(sentence_patterns), fall_back_to_unknown)
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's matches with a tag, in order, and parse the tags as (level, license)."""
    patterns = lit([_rule_to_regex(rule) for rule in rules])
    tags = lit(
        [
            f"<{CATEGORIES.index(rule.category)}{rule.license.format(v='$1')}> "
            for rule in rules
        ]
    )
    rewritten = aggregate(
        arrays_zip(patterns.alias("pattern"), tags.alias("mark")),
        concat(array_join(sentence_ids, " "), lit(" ")),
        lambda acc, rule: regexp_replace(acc, rule["pattern"], rule["mark"]),
    )
    tagged = when(size(sentence_ids) > 0, rewritten).otherwise("")
    return transform(
        regexp_extract_all(tagged, lit("<([^>]+)>"), 1),
        lambda tag: struct(
            left(tag, lit(1)).cast("int").alias("level"),
            substr(tag, lit(2)).alias("license"),
        ),
    )


def _rule_to_regex(rule: LicenseRule) -> str:
    """Convert a rule's sequence to a regex that also consumes an optional leading RightsReserved."""
    parts = []
    for token in ["RightsReserved?", *rule.sequence.split()]:
        id_pattern = r"(\d\.\d)".join(
            map(re.escape, token.removesuffix("?").split("{v}"))
        )
        parts.append(f"(?:{id_pattern} )?" if token.endswith("?") else f"{id_pattern} ")
    return r"(?<!\S)" + "".join(parts)
