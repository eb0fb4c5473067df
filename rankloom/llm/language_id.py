"""Language identification by lowest cross-entropy under Kneser-Ney character models.

N-grams are counted over all labelled texts in a single pass. A 10% holdout set, scored by models
trained on the rest, calibrates the confidence implied by a cross-entropy margin and the rejection
threshold for unknown languages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    map_from_arrays,
    median,
    percentile,
    pmod,
    sqrt,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from rankloom.llm.char_models import Models, count_ngrams, estimate_models, score_texts
from rankloom.llm.support import Workspace, let, store

UNDETERMINED = "und"
LETTER = r"\p{L}"
SHARPNESS_GRID = [2.0**power for power in range(-5, 4)]
# Text length at which sampling noise and topic contribute equally to cross-entropy variance.
SHORT_TEXT_CHARS = 200


@dataclass(frozen=True)
class Calibration:
    """Parameters for confidence scoring and rejection.

    `sharpness` scales cross-entropy margins to log odds. A text is rejected if its cross-entropy
    exceeds the `typical` value for its closest language by more than `max_excess`.
    """

    sharpness: float = 1.0
    typical: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf


@dataclass(frozen=True)
class LanguageIdentifier:
    models: Models
    order: int
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        order: int = 4,
        false_rejections: float = 0.01,
    ) -> LanguageIdentifier:
        """Train on all (text, lang) rows that have a non-null language and at least one letter.

        `false_rejections` is the target rejection rate for texts in known languages. If there are
        too few texts to estimate a threshold, none are rejected. Duplicate rows are each counted
        and fall on the same side of the calibration split. The models retain every n-gram: in
        memory if they are small enough to broadcast, otherwise as a table in the shared directory.
        """
        is_holdout = pmod(xxhash64("text"), 10) == 0
        valid_rows = labelled.where(col("lang").isNotNull() & col("text").rlike(LETTER))
        texts = valid_rows.select("lang", is_holdout.alias("fold"), "text")
        with Workspace(labelled.sparkSession, "language-id") as workspace:
            counts = workspace.store(count_ngrams(texts, order))
            calibration_models = estimate_models(
                counts.where("NOT fold"), order, workspace, workspace.store
            )
            holdout = texts.where(
                col("fold") & col("lang").isin(*calibration_models)
            ).drop("fold")
            scored = workspace.store(
                score_texts(holdout, "lang string", calibration_models, order)
            )
            calibration = _calibrate(scored, list(calibration_models), false_rejections)
            models = estimate_models(
                counts, order, workspace, lambda table: store(table, "language-models")
            )
            return cls(models, order, calibration)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each (doc_id, text) row, using only its full text.

        - `closest`, `cross_entropy`: the language with the lowest cross-entropy, with ties broken
          by name, and that cross-entropy in bits per character.
        - `score`: the calibrated probability of that language among the known languages.
        - `rejected`: whether the text exceeds the rejection threshold for that language.
        - `lang`: the closest language, or `und` if the text is rejected.

        Texts that are null or contain no letters are rejected, with `und` as the closest language
        and a score of 0. The same applies to every text if no languages were learned.
        """
        valid_text = when(col("text").rlike(LETTER), col("text")).otherwise("")
        texts = docs.select("doc_id", valid_text.alias("text"))
        min_entropy = when(col("length") > 0, array_min("entropies"))
        lang_names = lit(list(self.models)).cast("array<string>")
        closest = get(
            lang_names, array_position("entropies", min_entropy).cast("int") - 1
        )
        scored = score_texts(texts, "doc_id long", self.models, self.order).withColumns(
            {
                "closest": coalesce(closest, lit(UNDETERMINED)),
                "cross_entropy": min_entropy,
            }
        )
        entropy = col("cross_entropy")
        calibration = self.calibration
        excess = _excess_entropy(entropy, col("closest"), calibration.typical)
        is_rejected = entropy.isNull() | coalesce(
            excess > calibration.max_excess, lit(False)
        )
        return scored.select(
            "doc_id",
            when(is_rejected, UNDETERMINED).otherwise(col("closest")).alias("lang"),
            "closest",
            zeroifnull(
                exp(-_negative_log_posterior(entropy, calibration.sharpness))
            ).alias("score"),
            "cross_entropy",
            is_rejected.alias("rejected"),
        )


def _negative_log_posterior(entropy: Column, sharpness: float) -> Column:
    """Return the negative log posterior of the language with the given cross-entropy.

    Neighbouring characters are not independent, so evidence scales with the square root of the
    text length.
    """
    scale = sharpness * sqrt("length")

    def compute_loss(min_entropy: Column) -> Column:
        sum_exp = aggregate(
            "entropies", lit(0.0), lambda acc, x: acc + exp(scale * (min_entropy - x))
        )
        return scale * (entropy - min_entropy) + log(sum_exp)

    return let(array_min("entropies"), compute_loss)


def _excess_entropy(entropy: Column, lang: Column, typical: dict[str, float]) -> Column:
    typical_by_lang = map_from_arrays(
        lit(list(typical)).cast("array<string>"),
        lit(list(typical.values())).cast("array<double>"),
    )
    relative_std = sqrt(1 + SHORT_TEXT_CHARS / greatest("length", lit(1)))
    return (entropy - try_element_at(typical_by_lang, lang)) / relative_std


def _calibrate(
    scored: DataFrame, languages: list[str], false_rejections: float
) -> Calibration:
    lang_names = lit(languages).cast("array<string>")
    label_entropy = get(
        "entropies", array_position(lang_names, col("lang")).cast("int") - 1
    )
    best_other_entropy = coalesce(
        array_min(array_remove("entropies", label_entropy)), label_entropy
    )
    n_texts = scored.count()
    if not n_texts:
        return Calibration()
    # Platt's label smoothing keeps the sharpness finite when every text is classified correctly.
    smoothing = 1 / (n_texts + 2)
    expected_entropy = (1 - smoothing) * label_entropy + smoothing * best_other_entropy
    losses = array(
        *(
            F.sum(_negative_log_posterior(expected_entropy, sharpness))
            for sharpness in SHARPNESS_GRID
        )
    )
    median_entropy = median(F.round(label_entropy, 3))
    lang_stats = (
        scored.groupBy("lang")
        .agg(median_entropy.alias("usual"), losses.alias("losses"))
        .collect()
    )
    sharpness = SHARPNESS_GRID[
        np.sum([row.losses for row in lang_stats], axis=0).argmin()
    ]
    typical = {row.lang: row.usual for row in lang_stats}
    quantile = (1 - false_rejections) * (n_texts + 1) / n_texts
    if quantile > 1:
        return Calibration(sharpness, typical)
    # Round to bound the number of distinct values that the exact percentile has to track.
    excess = F.round(_excess_entropy(label_entropy, col("lang"), typical), 3)
    return Calibration(
        sharpness, typical, scored.agg(percentile(excess, quantile)).first()[0]
    )
