"""Score text toxicity from the clauses matched by a weighted grammar, and fit the scoring model to labels.

The grammar in `toxic_grammar` assigns each clause a weight. Labels are used to learn two things: insults specific to
the corpus's languages and jargon, and how much matched weight makes a document toxic.
"""

from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log1p, xxhash64

from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.insults import SHORT_TEXT_WORDS, learn_insults
from tillhouse.llm.toxic_grammar import ClauseScorer
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import Scratch

_RESULT_SCHEMA = "clauses array<struct<start: int, end: int, kind: string, weight: double>>, evidence double, density double"
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Insults that extend the built-in lexicon, and the logistic regression coefficients used to score a text.

    The coefficients are the intercept and the weights of log(1 + evidence) and log(1 + density). With the defaults,
    one targeted insult makes a short text toxic, but an untargeted one does not.
    """

    insults: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-4.0, 1.2, 2.0)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.3
) -> DataFrame:
    """Add the matched `clauses`, their total weight (`evidence`), weight per 100 words (`density`) and a prediction.

    `score` is between 0 and 1 and depends only on the text; `predicted` is 1 if `score` is at least `threshold`. Null
    and empty texts score the same as any text with no matches, and long texts are not truncated. All rows are kept,
    including duplicates and rows with a null id. Existing columns with the output names are overwritten.
    """

    def match_clauses(batch: pa.RecordBatch) -> Columns:
        texts = batch[0].to_pylist()
        clauses = [
            list(_get_scorer(model.insults).matched_clauses(text)) for text in texts
        ]
        evidence = np.array(
            [sum(weight for *_, weight in matches) for matches in clauses], float
        )
        word_counts = [
            len(text.split()) if matches else 0 for text, matches in zip(texts, clauses)
        ]
        density = 100 * evidence / np.maximum(word_counts, SHORT_TEXT_WORDS)
        return {"clauses": clauses, "evidence": evidence, "density": density}

    matched = with_computed_columns(
        documents, [text_or_empty().alias("text")], match_clauses, _RESULT_SCHEMA
    )
    log_odds = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _feature_columns())
    )
    scored = matched.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `toxic`), using a hash-based sample of at most `max_labels` labels.

    Labels with a null field or no matching document are ignored, and an id with conflicting labels is treated as
    toxic. Identical texts are deduplicated. Returns the default model unless the sample contains both classes.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    with Scratch() as scratch:
        sampled_labels = scratch.store(
            doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
        )
        sample = scratch.store(
            join_lookup(
                documents.select("doc_id", text_or_empty().alias("text")),
                sampled_labels,
                "doc_id",
            )
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        if sample.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        model = ToxicityModel(learn_insults(sample))
        rows = np.array(
            score_toxicity(sample, model)
            .select(col("toxic").cast("double"), *_feature_columns())
            .collect()
        )
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            rows[:, 1:], rows[:, 0], np.array(model.coefficients)
        ),
    )


def _feature_columns() -> list[Column]:
    return [lit(1.0), log1p("evidence"), log1p("density")]


@cache
def _get_scorer(insults: tuple[str, ...]) -> ClauseScorer:
    return ClauseScorer(insults)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards `prior`, using Newton's method with step halving."""

    def loss(coefficients: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)).sum()
        return log_loss + _PRIOR_STRENGTH / 2 * ((coefficients - prior) ** 2).sum()

    weights = prior
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() < 1e-6:
            return tuple(np.round(weights, 4).tolist())
        weights = weights - step
