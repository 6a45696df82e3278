"""A convolutional text classifier for toxic documents, trained in numpy.

Words are hashed to embeddings. Filters over one, two and three words slide over the whole text, each
filter keeps its highest value, and a logistic layer turns these into a score. The model is fitted on a
bounded sample of labelled documents; part of it is set aside to scale scores to probabilities and to
choose a threshold for each language. Spark tasks then score all documents: the product of embeddings and
filters is worked out once for each hash, so that a text costs a few table look-ups per word.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import materialize
from .arrow import text_udf
from .words import hashed_words, mix

#: Places that words are hashed to, and embeddings: the commonest places that several training texts share have
#: one each, all others are hashed to shared ones.
BUCKETS = 1 << 22
MOST_EMBEDDINGS = 30_000
SHARED_EMBEDDINGS = 2_048
LEAST_TEXTS = 3
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PAD = max(WIDTHS) - 1

#: Labelled documents to fit on, at most, and how many words they may have together.
SAMPLE_ROWS, SAMPLE_WORDS = 12_000, 50_000_000
EPOCHS = 6
#: Toxic and other documents of a language that a threshold of its own needs.
LEAST_LABELS = 30
#: Score from which a document is predicted toxic, whatever its language.
TOXIC_FROM = 0.3


def lay_out(buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of several texts in one row with empty places before each text, and where each text begins.

    No window of up to three words then sees two texts.
    """
    texts = len(bounds) - 1
    row = np.zeros(len(buckets) + PAD * (texts + 1), dtype=np.int64)
    row[np.arange(len(buckets)) + PAD * (1 + np.repeat(np.arange(texts), np.diff(bounds)))] = buckets
    return row, bounds[:-1] + PAD * np.arange(texts)


def buckets_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class TextCnn:
    #: The embedding of each bucket; 0, which stays zero, is for empty places.
    rows: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    #: Slope and shift that turn the model's output into a probability.
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def tables(self) -> dict[int, list[np.ndarray]]:
        """What each hash adds to the filters at each of their places."""
        return {w: [(self.embeddings @ f).astype(np.float32) for f in self.filters[w]] for w in WIDTHS}

    def pooled(self, row: np.ndarray, begins: np.ndarray, tables=None) -> np.ndarray:
        """The highest value of each filter in each text."""
        tables = tables or self.tables()
        out = []
        for w in WIDTHS:
            n = len(row) - PAD
            values = tables[w][0][row[:n]]
            for k in range(1, w):
                values += tables[w][k][row[k : n + k]]
            out.append(np.maximum(np.maximum.reduceat(values, begins) + self.biases[w], 0))
        return np.hstack(out)

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * (pooled @ self.weights + self.bias) + b, -30, 30)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, languages: list[str | None], seed: int = 7) -> TextCnn:
    """Train on the buckets of each text's words and its labels, 0 or 1."""
    rng = np.random.default_rng(seed)
    rows = _known_buckets(texts)
    texts = [rows[t].astype(np.int64) for t in texts]
    model = _start(rows, texts, toxic, rng)
    aside = rng.random(len(texts)) < 0.2 if len(texts) >= 50 else np.zeros(len(texts), dtype=bool)
    steps = _Adagrad()
    own = np.flatnonzero(~aside)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(own), max(1, len(own) // 64)):
            if len(batch):
                _train(model, [texts[i] for i in batch], toxic[batch], steps)
    held = np.flatnonzero(aside) if aside.any() else own
    if len(held):
        _calibrate(model, _pool_all(model, [texts[i] for i in held]), toxic[held], [languages[i] for i in held])
    return model


def _known_buckets(texts: list[np.ndarray]) -> np.ndarray:
    """A number for each bucket: its own if several texts have it, the most frequent first, else a shared one."""
    counts = np.zeros(BUCKETS, dtype=np.int32)
    for text in texts:
        counts[np.unique(text)] += 1
    known = np.argsort(-counts, kind="stable")[:MOST_EMBEDDINGS]
    known = known[counts[known] >= LEAST_TEXTS]
    # the buckets are hashes, so their last bits deal the rare ones out evenly
    rows = (len(known) + 1 + np.arange(BUCKETS) % SHARED_EMBEDDINGS).astype(np.int16)
    rows[known] = np.arange(1, len(known) + 1)
    return rows


def _distinct(texts: list[np.ndarray]) -> list[int]:
    """Numbers of texts without most of their copies: of those with the same least hash of three words, the first."""
    seen: dict[int, int] = {}
    for i, text in enumerate(texts):
        t = text.astype(np.uint64)
        key = mix(t[:-2] * np.uint64(3) + t[1:-1] * np.uint64(5) + t[2:] * np.uint64(7)).min() if len(t) > 2 else i
        seen.setdefault(int(key), i)
    return [*seen.values()]


def _start(rows: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> TextCnn:
    """Small random weights; the first dimension begins as how much more often toxic texts have a word."""
    n_rows = int(rows.max()) + 1
    counts = np.zeros((2, n_rows))
    for text, label in zip(texts, toxic, strict=True):
        counts[int(label), np.unique(text)] += 1
    n = np.maximum([(toxic == 0).sum(), (toxic == 1).sum()], 1)
    share = (counts.sum(axis=0) + 0.5) / (n.sum() + 1)
    rise = (counts[1] / n[1] - counts[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n).sum())
    embeddings = rng.normal(0, 0.02, (n_rows, DIMENSIONS))
    embeddings[:, 0] += np.clip(rise - 3, 0, 6) / 3
    embeddings[0] = 0
    filters = {w: rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0] = np.abs(filters[w][:, 0]) + 0.2
    weights = np.full(FILTERS * len(WIDTHS), 0.3)
    return TextCnn(rows, embeddings, filters, {w: np.full(FILTERS, 0.01) for w in WIDTHS}, weights, -2.0)


class _Adagrad:
    """Steps that shrink with the squares of the gradients so far."""

    def __init__(self, rate: float = 0.05) -> None:
        self.rate, self.sums = rate, {}

    def __call__(self, name, array: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        total = self.sums.setdefault(name, np.full(array.shape, 1e-3))
        total[rows] += gradient**2
        array[rows] -= self.rate * gradient / np.sqrt(total[rows])


def _train(model: TextCnn, texts: list[np.ndarray], toxic: np.ndarray, step: _Adagrad) -> None:
    bounds = np.cumsum([0, *map(len, texts)])
    row, begins = lay_out(np.concatenate(texts), bounds)
    n, stops = len(row) - PAD, [*begins[1:], len(row) - PAD]
    words = model.embeddings[row]
    pooled, at = [], []
    for w in WIDTHS:
        values = sum(words[k : n + k] @ model.filters[w][k] for k in range(w)) + model.biases[w]
        best = np.array([b + values[b:s].argmax(axis=0) for b, s in zip(begins, stops, strict=True)])
        at.append(best)
        pooled.append(np.maximum(values[best, np.arange(FILTERS)], 0))
    features = np.hstack(pooled)
    error = (1 / (1 + np.exp(-np.clip(features @ model.weights + model.bias, -30, 30))) - toxic) / len(texts)
    back = error[:, None] * model.weights * (features > 0)
    changed: list[np.ndarray] = []
    amounts: list[np.ndarray] = []
    for i, w in enumerate(WIDTHS):
        own = back[:, i * FILTERS : (i + 1) * FILTERS]
        gradient = np.empty_like(model.filters[w])
        for k in range(w):
            seen = row[at[i] + k]
            gradient[k] = np.einsum("tf,tfd->df", own, model.embeddings[seen])
            changed.append(seen.ravel())
            amounts.append((own[:, :, None] * model.filters[w][k].T[None]).reshape(-1, DIMENSIONS))
        step(("filters", w), model.filters[w], gradient)
        step(("biases", w), model.biases[w], own.sum(axis=0))
    rows, inverse = np.unique(np.concatenate(changed), return_inverse=True)
    gradient = np.zeros((len(rows), DIMENSIONS))
    np.add.at(gradient, inverse, np.concatenate(amounts))
    gradient[rows == 0] = 0
    step("embeddings", model.embeddings, gradient, rows)
    step("weights", model.weights, features.T @ error + 1e-4 * model.weights)
    model.bias -= 0.5 * error.sum()


def _pool_all(model: TextCnn, texts: list[np.ndarray]) -> np.ndarray:
    tables = model.tables()
    return np.vstack([model.pooled(*lay_out(t, np.array([0, len(t)])), tables) for t in texts])


def _calibrate(model: TextCnn, pooled: np.ndarray, toxic: np.ndarray, languages: list[str | None]) -> None:
    """Scale outputs to probabilities, then choose the threshold with the best F1 score for each language."""
    x = pooled @ model.weights + model.bias
    a, b = 1.0, 0.0
    # labels are drawn a little to the middle, so that the scale stays finite
    target = np.where(toxic == 1, 1 - 1 / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        v = p * (1 - p) + 1e-9
        hessian = np.array([[(v * x * x).sum() + 1e-3, (v * x).sum()], [(v * x).sum(), v.sum() + 1e-3]])
        move = np.linalg.solve(hessian, [((p - target) * x).sum() + 1e-3 * (a - 1), (p - target).sum()])
        a, b = a - np.clip(move[0], -1, 1), b - np.clip(move[1], -1, 1)
    model.scale = (max(float(a), 0.05), float(b))
    scores = model.scores(pooled)
    for language in sorted({*languages} - {None}):
        own = np.array([x == language for x in languages])
        y, s = toxic[own], scores[own]
        if min(y.sum(), (1 - y).sum()) >= LEAST_LABELS:
            f1 = lambda t, y=y, s=s: 2 * (y * (s >= t)).sum() / (y.sum() + (s >= t).sum())
            model.thresholds[language] = float(max(np.arange(0.1, 0.91, 0.05), key=lambda t: (round(f1(t), 3), -abs(t - TOXIC_FROM))))


def in_training(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a quarter of them are kept for tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def learn_from_labels(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> TextCnn:
    """A model fitted on at most ``sample_rows`` documents with a ``toxic`` label, chosen by a hash of their id.

    The model sees the whole text of each. Should they have more than ``SAMPLE_WORDS`` words together, the longest
    are passed over.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & in_training(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    @text_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        out = []
        for hashes, bounds in hashed_words(texts):
            buckets = buckets_of(hashes).astype("<u4")
            out += [buckets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.binary())

    # the sample has a fixed bound, so it can be sent to every task and its words to the driver
    sample = documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    rows = materialize(sample.select("doc_id", "lang", "toxic", words("text").alias("words")).withColumn("size", F.octet_length("words") / 4))
    sizes = np.sort([r["size"] for r in rows.select("size").collect()])
    fitting = sizes[np.cumsum(sizes) <= SAMPLE_WORDS]
    longest = float(fitting[-1]) if len(fitting) else 0.0
    rows = sorted(rows.where(F.col("size") <= longest).collect(), key=lambda r: (r.doc_id, r.words))
    texts = [np.frombuffer(r.words, "<u4") for r in rows]
    own = _distinct(texts)
    rows, texts = [rows[i] for i in own], [texts[i] for i in own]
    return fit(texts, np.array([r.toxic for r in rows], dtype=np.int64), [r.lang for r in rows])


def score(text: Column, model: TextCnn) -> Column:
    """Probability that each text is toxic; null and empty texts get that of a text without words."""
    tables = model.tables()
    head = TextCnn(model.rows, np.empty(0), {}, model.biases, model.weights, model.bias, model.scale)

    @text_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for hashes, bounds in hashed_words(texts):
            out.append(head.scores(head.pooled(*lay_out(head.rows[buckets_of(hashes)], bounds), tables)))
        return pa.array(np.concatenate(out))

    return scores(text)


def threshold(language: Column, model: TextCnn) -> Column:
    """The score from which a document of ``language`` is taken as toxic."""
    chosen = F.lit(TOXIC_FROM)
    for name, value in model.thresholds.items():
        chosen = F.when(language == name, value).otherwise(chosen)
    return chosen


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from the labels, and mark those that it was not shown."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_from_labels(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", "lang", score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        (F.col("score") >= threshold(F.col("lang"), model)).alias("toxic"),
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents below their language's threshold, with their own columns."""
    model = learn_from_labels(documents, read_table(spark, data_dir, "labels"))
    return documents.where(score(F.col("text"), model) < threshold(F.col("lang"), model))
