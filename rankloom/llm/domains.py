"""A naive Bayes classifier over hashed words that assigns domain probabilities to documents.

Training and prediction use only joins and aggregations, and the model is stored as a DataFrame.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    btrim,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
)

from rankloom.llm.support import (
    Workspace,
    broadcast_if_small,
    let,
    or_empty,
    store,
    split_words,
)

UNKNOWN = "unknown"
MAX_DOMAINS = 256


def _explode_word_buckets(
    docs: DataFrame, keep_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    """Explode each text into one row per `word`, with its hash `bucket`.

    A text with no words yields one row with a null `word`. Punctuation-only words have a null
    `bucket`.
    """
    word = explode_outer(split_words(lower(or_empty("text"))))
    words = docs.select(*keep_cols, word.alias("word"))
    stripped_word = btrim("word", lit(string.punctuation))
    bucket = when(stripped_word != "", pmod(xxhash64(stripped_word), n_buckets))
    return words.select("*", bucket.alias("bucket"))


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted naive Bayes domain classifier.

    `priors` maps each domain to its share of the labels. `weights` has the columns
    (bucket, log_likelihoods).
    """

    priors: dict[str, float]
    weights: DataFrame
    n_buckets: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelled: DataFrame,
        examples_per_domain: int = 1000,
        n_buckets: int = 2**16,
        smoothing: float = 0.1,
    ) -> DomainClassifier:
        """Train on the documents that have a label in `labelled` (doc_id, domain).

        Words are counted on a stratified sample drawn by hashing `doc_id`: `examples_per_domain`
        documents per domain on average, or all documents of a smaller domain. Label rows that
        contain a null are dropped. If there are no labels, the only domain is `unknown`.
        """
        with Workspace(docs.sparkSession, "domains") as workspace:
            labels = workspace.store(
                labelled.select("doc_id", col("domain").cast("string")).dropna()
            )
            sizes = dict(
                labels.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
            )
            if len(sizes) > MAX_DOMAINS:
                raise ValueError(f"there are more than {MAX_DOMAINS} domains")
            sizes = dict(sorted(sizes.items())) or {UNKNOWN: 1}
            domain_size = map_from_arrays(lit(list(sizes)), lit([*sizes.values()]))[
                col("domain")
            ]
            sample_bucket = pmod(xxhash64("doc_id"), domain_size)
            sampled_labels = workspace.lookup(
                labels.where(sample_bucket < examples_per_domain)
            )
            examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
            domain_counts = array(*(count_if(col("domain") == name) for name in sizes))
            words = _explode_word_buckets(examples, ["domain"], n_buckets).dropna()
            counts = workspace.store(
                words.groupBy("bucket").agg(domain_counts.alias("counts"))
            )
            smoothed = [col("counts")[i] + smoothing for i in range(len(sizes))]
            totals = counts.agg(*map(F.sum, smoothed)).first()
            log_probs = array(
                *(log(count / (total or 1)) for count, total in zip(smoothed, totals))
            )
            weights = store(
                counts.select("bucket", log_probs.alias("log_likelihoods")),
                "domain-model",
            )
        n_labels = sum(sizes.values())
        return cls(
            {name: size / n_labels for name, size in sizes.items()}, weights, n_buckets
        )

    def predict(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keys`, `n_tokens` (word count) and `posteriors` (domain-to-probability map).

        Rows with the same keys are treated as one document. If a document has no known words, its
        posteriors equal the priors. Words are not independent, so the summed log-likelihood is
        divided by the square root of the number of known words.
        """
        weights = broadcast_if_small(self.weights, 64 + 8 * len(self.priors))
        words = _explode_word_buckets(docs, keys, self.n_buckets).join(
            weights, "bucket", "left"
        )
        damping = sqrt(greatest(F.count("log_likelihoods"), lit(1)))
        logits = [
            math.log(prior)
            + coalesce(F.sum(col("log_likelihoods")[i]), lit(0.0)) / damping
            for i, prior in enumerate(self.priors.values())
        ]
        scored = words.groupBy(*keys).agg(
            F.count("word").alias("n_tokens"), array(*logits).alias("logits")
        )
        posteriors = map_from_arrays(lit(list(self.priors)), _softmax(col("logits")))
        return scored.select(*keys, "n_tokens", posteriors.alias("posteriors"))


def _softmax(logits: Column) -> Column:
    def normalise(exps: Column) -> Column:
        total = aggregate(exps, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(exps, lambda x: x / denominator)
        )

    exps = let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )
    return let(exps, normalise)
