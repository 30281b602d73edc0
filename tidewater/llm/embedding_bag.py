"""Text classification by averaged subword embeddings and a linear softmax.

A text is a bag of hashed features, each with a learned vector.  The vectors' mean goes
through a linear softmax; vectors and softmax are trained jointly by stochastic gradient
descent in NumPy.  Because everything after the mean is linear, a trained model needs just
one number per feature and class, so scoring is a table lookup and a mean per text.

Training rows are a bounded sample of the labelled rows.  Tasks turn them into feature
counts, so that the size of a training row is bounded too, and one process fits the model.
Scoring covers every row and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text_arrays import LOWER, blocks, byte_class, map_texts, row_sums, span_hashes, spans
from tidewater.session import shared_folder

#: features of many rows: their hash buckets, and where each row's features start
Features = tuple[np.ndarray, np.ndarray]
WHITE = byte_class((0x00, 0x20))
BATCH = 16


@dataclass(frozen=True)
class Recipe:
    """Which features a text has, and how a model is trained on them."""

    ngrams: tuple[int, ...] = (3, 4, 5)
    words: bool = False
    repeats: bool = False
    bits: int = 18
    dimensions: int = 8
    steps: int = 2000
    rate: float = 0.3
    seed: int = 1


def _features(data: np.ndarray, starts: np.ndarray, recipe: Recipe) -> Iterator[Features]:
    """Hashed features of a block, kind by kind.

    N-grams are taken from the bytes of each lower-cased word with a space at either end.
    ``words`` adds whole words, ``repeats`` one feature for each word equal to the last one.
    """
    shift = np.uint32(32 - recipe.bits)
    data = LOWER[data]
    white = WHITE[data]
    data = np.where(white, np.uint8(0x20), data).astype(np.uint32)
    gram, inner, factor = data.copy(), np.zeros(len(data), dtype=bool), 1
    for size in range(2, max(recipe.ngrams, default=1) + 1):
        if len(data) < size:
            break
        factor = factor * 0x01000193 & 0xFFFFFFFF
        gram = gram[:-1] + data[size - 1:] * np.uint32(factor)
        inner = inner[:-1] | white[size - 2:-1] if size > 2 else inner[:-1]
        if size in recipe.ngrams:
            whole = ~inner
            count = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum(whole, out=count[1:len(whole) + 1])
            count[len(whole) + 1:] = count[len(whole)]
            yield ((gram[whole] + np.uint32(size)) * np.uint32(0x9E3779B1)) >> shift, count[starts]
    if recipe.words or recipe.repeats:
        first, end = spans(~white)
        hashes = span_hashes(data, first, end)
        bounds = np.searchsorted(first, starts)
        if recipe.words:
            yield (hashes >> np.uint64(64 - recipe.bits)).astype(np.uint32), bounds
        if recipe.repeats:
            same = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.cumsum(hashes[1:] == hashes[:-1], out=same[2:]) if len(hashes) > 1 else None
            yield np.zeros(same[-1], dtype=np.uint32), same[bounds]


@dataclass
class BagModel:
    """A trained model: for each feature and each class but the first, its share of the logit."""

    recipe: Recipe
    table: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text and one column per class; a text without features gets the bias alone."""
        out = np.zeros((len(texts), len(self.bias) + 1))
        for row, data, starts in blocks(texts):
            sums = np.zeros((len(starts) - 1, len(self.bias)))
            count = np.zeros(len(starts) - 1)
            for buckets, bounds in _features(data, starts, self.recipe):
                count += np.diff(bounds)
                for k in range(len(self.bias)):
                    sums[:, k] += row_sums(self.table[k][buckets], bounds)
            out[row:row + len(count), 1:] = sums / np.maximum(count, 1)[:, None] + self.bias
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def bags(texts: pa.Array, recipe: Recipe) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text in random order, and the share of each in the text's features."""
    for _, data, starts in blocks(texts):
        kinds = list(_features(data, starts, recipe))
        for i in range(len(starts) - 1):
            own = np.concatenate([b[at[i]:at[i + 1]] for b, at in kinds])
            buckets, count = np.unique(own, return_counts=True)
            order = np.random.default_rng(len(own)).permutation(len(buckets))
            yield buckets[order].astype(np.int32), (count[order] / max(1, len(own))).astype(np.float32)


def features_per_row(sizes: np.ndarray, most: int) -> int:
    """The largest number of features a row may keep so that all rows keep ``most`` at most."""
    sizes = np.sort(sizes)
    left = np.arange(len(sizes), 0, -1)
    before = np.cumsum(sizes) - sizes
    cut = np.flatnonzero(before + sizes * left > most)  # rows from here on can't keep all
    return int((most - before[cut[0]]) // left[cut[0]]) if len(cut) else int(sizes[-1:].sum())


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, recipe: Recipe, classes: int = 2) -> BagModel:
    """Fit vectors and softmax jointly; each feature's steps shrink with its past gradients."""
    rng = np.random.default_rng(recipe.seed)
    vectors = rng.normal(0, 0.1, (1 << recipe.bits, recipe.dimensions)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (recipe.dimensions, classes)).astype(np.float32)
    share = np.bincount(labels, minlength=classes) + 0.5
    bias = np.log(share / share.sum()).astype(np.float32)
    past, past_softmax = np.full(len(vectors), 1e-8, dtype=np.float32), np.full(softmax.shape, 1e-2, dtype=np.float32)
    usable = np.array([i for i, (b, _) in enumerate(rows) if len(b)], dtype=np.int64)
    passes = max(1, recipe.steps * BATCH // max(1, len(usable)))
    for done in range(passes):
        rate = recipe.rate * (1 - done / passes)
        order = rng.permutation(usable)
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            sizes = np.array([len(rows[i][0]) for i in batch])
            buckets = np.concatenate([rows[i][0] for i in batch])
            weights = np.concatenate([rows[i][1] for i in batch])[:, None]
            mean = np.add.reduceat(vectors[buckets] * weights, np.cumsum(sizes) - sizes)
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            step = np.repeat(error @ softmax.T, sizes, axis=0) * weights
            np.add.at(past, buckets, (step * step).mean(axis=1))
            np.add.at(vectors, buckets, -rate * step / np.sqrt(past[buckets])[:, None])
            turn = mean.T @ error / len(batch)
            past_softmax += turn * turn
            softmax -= 0.1 * rate * turn / np.sqrt(past_softmax)
            bias -= 0.02 * rate * error.mean(axis=0)
    logits = (vectors @ softmax).T
    return BagModel(recipe, np.ascontiguousarray(logits[1:] - logits[0]), bias[1:] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, label_col: str, recipe: Recipe, id_col: str = "doc_id",
        text_col: str = "text", max_rows: int = 8000, max_features: int = 20_000_000) -> BagModel:
    """Train a 0/1 classifier on at most ``max_rows`` of the labelled rows.

    Their texts have at most ``max_features`` distinct features together, of 8 bytes each, however
    long they are.  Beyond that, those with most features keep a random choice of them.

    The sample is drawn by a hash of the id; it is small enough to be broadcast to the scan
    of ``docs``.  Labels of NULL or other than 0 and 1 are left out.  Without any labelled
    row the model scores every text 0.5.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")) \
        .where("_label in (0, 1)").orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    shared_folder(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")

    def each(texts: pa.Array) -> dict[str, object]:
        found = list(bags(texts, recipe))
        return {"buckets": pa.array([b for b, _ in found], pa.list_(pa.int32())),
                "shares": pa.array([s for _, s in found], pa.list_(pa.float32()))}

    counted = map_texts(texts.select(F.struct("_id", "_label").alias("_row"), "_text"), "_row", "_text",
                        "buckets array<int>, shares array<float>", each).checkpoint()
    most = features_per_row(np.array([r[0] for r in counted.select(F.size("buckets")).collect()], dtype=np.int64), max_features)
    made = counted.select("_row.*", *[F.slice(c, 1, most).alias(c) for c in ("buckets", "shares")]).toArrow()
    if not made.num_rows:
        return BagModel(recipe, np.zeros((1, 1 << recipe.bits), np.float32), np.zeros(1, np.float32))
    rows = []  # views into the table, which is large
    for batch in made.to_batches():
        ends = batch.column("buckets").offsets.to_numpy()
        buckets, shares = (batch.column(c).values.to_numpy() for c in ("buckets", "shares"))
        rows += [(buckets[a:b], shares[a:b] / max(shares[a:b].sum(), 1e-9)) for a, b in zip(ends[:-1], ends[1:])]
    order = np.argsort(made.column("_id").to_numpy(), kind="stable")
    model = train([rows[i] for i in order], made.column("_label").to_numpy()[order], recipe)
    del made, batch, buckets, shares, rows
    pa.default_memory_pool().release_unused()
    return model


def score(docs: DataFrame, model: BagModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, score) for every row: the probability of label 1, NULL texts counting as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(texts: pa.Array) -> dict[str, object]:
        return {"score": shared.value.probabilities(texts)[:, 1]}

    return map_texts(docs, id_col, text_col, "score double", each)


def keep_scored(docs: DataFrame, model: BagModel, threshold: float, text_col: str = "text") -> DataFrame:
    """Keep the rows whose text has a probability of label 1 of at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(shared.value.probabilities(batch.column(place))[:, 1] >= threshold))

    return docs.mapInArrow(run, docs.schema)
