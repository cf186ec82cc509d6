"""Classifiers for review sentiment and search intent. Both use the full text as their only input."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from viewmere.functions.sql import literal
from viewmere.functions.text import words
from viewmere.workspace import materialize

SENTIMENTS = ("neutral", "negative", "positive")
INTENTS = ("title", "genre", "person", "help")
NUM_HASH_FEATURES = 2**18

# Bigrams capture negation ("never dull"); boundary markers identify the first and last words.
_BIGRAMS_SQL = "zip_with(concat(array('^'), words), concat(words, array('$')), (a, b) -> a || ' ' || b)"
# Prefixes and suffixes add robustness to typos; the word count helps identify queries that are just a name.
_AFFIXES_SQL = "flatten(transform(words, word -> array(left(word, 3) || '-', '-' || right(word, 3))))"
_WORD_COUNT_SQL = "array('#' || size(words))"


def _with_terms(df: DataFrame, text_col: str, *extra_term_exprs: str) -> DataFrame:
    tokenised = df.withColumn("words", words(f"coalesce({text_col}, '')"))
    return tokenised.selectExpr(
        "* EXCEPT (words)", f"concat(words, {', '.join(extra_term_exprs)}) AS terms"
    )


@dataclass(frozen=True)
class TermClassifier:
    """Multinomial naive Bayes over an array of ``terms``.

    Training only counts terms, so it takes one pass regardless of input size. Terms are hashed into
    :data:`NUM_HASH_FEATURES` buckets, which bounds the model size without vocabulary pruning. MLlib smooths over all
    buckets, including empty ones, which would favour the largest class. ``refunds`` holds each class's per-term
    log-likelihood correction for this bias.
    """

    classes: Sequence[str]
    model: PipelineModel | None
    refunds: Sequence[float] = ()

    @classmethod
    def fit(
        cls, training: DataFrame, label_col: str, classes: Sequence[str]
    ) -> "TermClassifier":
        """Fit on rows whose ``label_col`` is in ``classes``. If there are none, always predict the first class."""
        examples = materialize(
            training.filter(f"array_contains({literal(classes)}, {label_col})").select(
                label_col, "terms"
            )
        )
        observed_classes = sorted(
            row[0] for row in examples.select(label_col).distinct().collect()
        )
        if len(observed_classes) < 2:
            return cls(observed_classes or classes[:1], None)
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        indexed = examples.selectExpr(
            "terms",
            f"array_position({literal(observed_classes)}, {label_col}) - 1 AS label",
        )
        count_exprs = (
            f"count_if(label = {index})" for index in range(len(observed_classes))
        )
        occurrences = indexed.selectExpr("label", "explode(terms) AS term")
        vocab_size, *totals = occurrences.selectExpr(
            f"least(approx_count_distinct(term), {NUM_HASH_FEATURES})", *count_exprs
        ).first()
        corrections = [
            math.log((total + NUM_HASH_FEATURES) / (total + vocab_size))
            for total in totals
        ]
        return cls(
            observed_classes,
            Pipeline(stages=[hashing_tf, NaiveBayes()]).fit(indexed),
            corrections,
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class and ``chances``, a map from each learned class to its probability."""
        if self.model is None:
            scored = df.selectExpr("*", "array(1D) AS shares")
        else:
            log_scores_sql = f"zip_with(raw, {literal(self.refunds)}, (score, refund) -> score + size(terms) * refund)"
            softmax_sql = "transform(evidence, own -> 1 / aggregate(evidence, 0D, (odds, other) -> odds + exp(other - own)))"
            scored = self.model.transform(df).withColumn(
                "raw", vector_to_array("rawPrediction")
            )
            scored = scored.selectExpr("*", f"{log_scores_sql} AS evidence").selectExpr(
                "*", f"{softmax_sql} AS shares"
            )
        classes = literal(self.classes)
        return scored.selectExpr(
            *df.columns,
            f"element_at({classes}, CAST(array_position(shares, array_max(shares)) AS INT)) AS predicted",
            f"map_from_arrays({classes}, shares) AS chances",
        )


def score_sentiment(reviews: DataFrame, train_filter: str = "true") -> DataFrame:
    """Add ``predicted_sentiment`` and ``sentiment_score``, defined as P(positive) - P(negative).

    The model is trained on the labelled reviews that match the SQL condition ``train_filter``.
    """
    review_terms = _with_terms(reviews, "review_text", _BIGRAMS_SQL)
    classifier = TermClassifier.fit(
        review_terms.filter(train_filter), "sentiment", SENTIMENTS
    )
    return classifier.classify(review_terms).selectExpr(
        *reviews.columns,
        "predicted AS predicted_sentiment",
        "coalesce(chances['positive'], 0D) - coalesce(chances['negative'], 0D) AS sentiment_score",
    )


def classify_intent(searches: DataFrame, train_filter: str = "true") -> DataFrame:
    """Add ``predicted_intent`` from the normalised ``query_text``.

    The model is trained on the labelled searches that match the SQL condition ``train_filter``.
    """
    search_terms = _with_terms(
        searches, "query_text", _BIGRAMS_SQL, _AFFIXES_SQL, _WORD_COUNT_SQL
    )
    classifier = TermClassifier.fit(
        search_terms.filter(train_filter), "intent", INTENTS
    )
    return classifier.classify(search_terms).selectExpr(
        *searches.columns, "predicted AS predicted_intent"
    )
