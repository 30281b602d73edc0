"""Quality scores from learned word and character n-gram vectors, averaged per document.

Symbols belong to the words they touch, so markup and symbol noise have vectors of their
own.  A word that repeats the one before adds a feature, whichever word it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.embedding_bag import Recipe, fit, keep_scored, score

RECIPE = Recipe(ngrams=(3,), words=True, repeats=True)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = 0.3, max_rows: int = 8000) -> DataFrame:
    """Return (id, score, predicted) for every row of ``docs``.

    ``labels`` (id, 0/1 label) gives the rows to learn from, at most ``max_rows`` of them.
    ``score`` is the probability of label 1 for the whole text; an empty or NULL text gets the
    share of good labels, and every text 0.5 if there are no labels.
    """
    model = fit(docs, labels, label_col, RECIPE, id_col, text_col, max_rows)
    return score(docs, model, id_col, text_col).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", threshold: float = 0.3, max_rows: int = 8000) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with all their columns.

    The scan that scores a row also keeps or drops it, so nothing is shuffled.
    """
    return keep_scored(docs, fit(docs, labels, label_col, RECIPE, id_col, text_col, max_rows), threshold, text_col)
