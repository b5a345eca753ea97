"""Quality classifier: how likely a person would call a text good.

Each word gets a random-indexing vector: its own sparse random vector plus those of the
words near it in the labelled sample.  A document is the mean of its words' vectors, and a
small two-layer network turns that mean into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from floodlake.session import prepare, read_table

# At most this many labelled rows are used to fit a model; they are chosen by a hash of their id.
SAMPLE_ROWS = 4000
VOCABULARY = 2000
WIDTH, NONZERO, HIDDEN = 96, 6, 32
CACHED_WORDS = 200_000

# ASCII small letters to a, capitals to A, digits to 9; other bytes stay, those of other letters are left out.
KINDS = bytes(97 if 97 <= c <= 122 else 65 if 65 <= c <= 90 else 57 if 48 <= c <= 57 else c for c in range(256))
OTHER_LETTERS = bytes(range(128, 256))
REPEATED = re.compile(rb"(.)\1+", re.S)


def shape(word: str) -> str:
    """The kinds of the word's characters, each run once: ``Word!!`` gives ``Aa!``."""
    kinds = word.encode("utf-8", "replace").translate(KINDS, OTHER_LETTERS)
    return REPEATED.sub(rb"\1", kinds).decode("ascii")


def index_vector(unit: str) -> np.ndarray:
    """A sparse vector of +1 and -1 that depends on the unit alone."""
    rng = np.random.default_rng(zlib.crc32(unit.encode("utf-8", "replace")))
    vector = np.zeros(WIDTH, np.float32)
    vector[rng.choice(WIDTH, NONZERO, replace=False)] = rng.choice([-1.0, 1.0], NONZERO)
    return vector


@dataclass
class QualityModel:
    """``units`` maps frequent words and shapes to rows of ``vectors``; the last row is for all others."""

    units: dict[str, int]
    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float
    prior: float | None = None

    def unit(self, word: str) -> int:
        return self.units.get(word) or self.units.get("shape " + shape(word), len(self.vectors) - 1)

    def pooled(self, text: str, known: dict[str, int]) -> np.ndarray:
        """The mean vector of the text's words, with marks for words that repeat."""
        words = text.split()
        counts = Counter(words)
        rows = []
        for word in counts:
            row = known.get(word)
            if row is None:
                row = known[word] = self.unit(word)
            rows.append(row)
        weights = np.bincount(rows, np.fromiter(counts.values(), float, len(counts)), len(self.vectors))
        weights[self.units["mark adjacent"]] += sum(map(eq, words, words[1:]))
        weights[self.units["mark repeated"]] += len(words) - len(counts)
        return weights.astype(np.float32) @ self.vectors / np.float32(max(1, len(words)))

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        if self.prior is not None:
            return np.full(len(pooled), self.prior)
        return sigmoid(logits(self.layers, pooled) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def logits(layers: tuple, x: np.ndarray) -> np.ndarray:
    first, bias, second, shift = layers
    return np.tanh(x @ first + bias) @ second + shift


def word_vectors(texts: list[str], reach: int = 2) -> tuple[dict[str, int], np.ndarray]:
    """Random-indexing vectors of the sample's frequent words and shapes."""
    counts: Counter[str] = Counter()
    for text in texts:
        counts.update(text.split())
    shapes = {w: "shape " + shape(w) for w in counts}
    shape_counts: Counter[str] = Counter()
    for word, n in counts.items():
        shape_counts[shapes[word]] += n
    frequent = [u for u, _ in (counts + shape_counts).most_common(VOCABULARY)]
    # Row 0 stays unused, so that a row number is never false.
    units = {u: i for i, u in enumerate(["mark adjacent", "mark repeated", *sorted(frequent)], 1)}
    own = np.stack([np.zeros(WIDTH, np.float32), *map(index_vector, units), np.zeros(WIDTH, np.float32)])
    other, n = len(own) - 1, len(own)
    place = {w: units.get(w) or units.get(shapes[w], other) for w in counts}
    together = np.zeros(n * n)
    for text in texts:
        rows = np.array([place[w] for w in text.split()], int)
        for step in range(1, reach + 1):
            np.add.at(together, rows[step:] * n + rows[:-step], 1.0)
    together = together.reshape(n, n)
    near = (together + together.T).astype(np.float32) @ own
    near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-6)
    return units, own + near


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.01) -> tuple:
    """Two layers fitted with Adam on the log loss; both labels weigh the same in total."""
    rng = np.random.default_rng(0)
    params = [rng.normal(0, 1 / np.sqrt(WIDTH), (WIDTH, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)]
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ params[0] + params[1])
        error = (sigmoid(hidden @ params[2] + params[3]) - y) * weight
        back = np.outer(error, params[2]) * (1 - hidden**2)
        slopes = [x.T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]
        for p, slope, (mean, square) in zip(params, slopes, moments, strict=True):
            slope = slope + 1e-5 * p
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[0], params[1], params[2], float(params[3][0])


def fit_temperature(raw: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss on rows that the network has not seen."""
    options = np.geomspace(0.25, 8, 41)
    loss = [np.mean(np.logaddexp(0, np.where(y == 1, -raw, raw) / t)) for t in options]
    return float(options[int(np.argmin(loss))])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """A model fitted on at most ``sample_rows`` labelled documents.

    Rows without an id or a 0/1 label are left out, and an id's repeated labels count
    once.  If only one label (or none) is left, every text scores its smoothed share.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = (
        usable.groupBy(F.col(id_col).alias("id"))
        .agg(F.min(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # The chosen ids are at most sample_rows, so they always fit in a broadcast.
    rows = text.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    sample = sorted(rows.collect(), key=lambda r: (zlib.crc32(str(r["id"]).encode()), r["id"]))
    texts, y = [r["text"] for r in sample], np.array([r["label"] for r in sample], float)
    units, vectors = word_vectors(texts)
    layers = (np.zeros((WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0)
    if len(set(y)) < 2:
        return QualityModel(units, vectors, layers, 1.0, prior=float((y.sum() + 1) / (len(y) + 2)))
    model = QualityModel(units, vectors, layers, 1.0)
    known: dict[str, int] = {}
    x = np.stack([model.pooled(t, known) for t in texts])
    apart = np.arange(len(y)) % 5 == 4
    model.layers = fit_network(x[~apart], y[~apart])
    if apart.any():
        model.temperature = fit_temperature(logits(model.layers, x[apart]), y[apart])
    return model


def with_scores(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``score``, of the text in their last column; no other column is an input."""
    shared = prepare(rows.sparkSession).sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            pooled = np.stack([model.pooled(t or "", known) for t in texts]) if texts else np.zeros((0, WIDTH))
            if len(known) > CACHED_WORDS:
                known = {}
            scores = pa.array(model.scores(pooled), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``score``, from 0 to 1, of its whole text.

    A null text counts as empty and scores like a text without words; repeated rows each
    get their own result; other columns are not read.
    """
    return with_scores(docs.select(id_col, F.col(text_col).alias("text")), model).select(id_col, "score")


def keep_scored(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The input rows, all columns as they are, whose text scores ``least`` or more."""
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return with_scores(row, model).where(F.col("score") >= least).select("row.*")


def held_out(id_col: str = "doc_id") -> Column:
    """Rows whose labels are kept for testing: a quarter, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each document, from a model that has not seen the held-out labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
