"""Toxicity scores from averaged subword vectors.

Only character n-grams are features, so a misspelt insult shares most of its vectors with
the spelling that the labels contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.embedding_bag import Recipe, fit, score

RECIPE = Recipe(ngrams=(4, 5), dimensions=4, rate=2.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", threshold: float = 0.3, max_rows: int = 8000) -> DataFrame:
    """Return (id, score, predicted) for every row of ``docs``.

    ``labels`` (id, 0/1 label) gives the rows to learn from, at most ``max_rows`` of them.
    ``score`` is the probability of label 1 for the whole text; an empty or NULL text gets the
    share of toxic labels, and every text 0.5 if there are no labels.
    """
    model = fit(docs, labels, label_col, RECIPE, id_col, text_col, max_rows)
    return score(docs, model, id_col, text_col).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
