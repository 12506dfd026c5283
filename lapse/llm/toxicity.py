"""Toxicity: a convolutional text classifier with thresholds for each language.

A word is the sum of two learned vectors, found by hashing the word and its
first bytes, so unseen forms of a known stem are recognised.  Filters of
several widths run over the words, each keeps its largest response in the
text, and a logistic unit weighs these maxima.  Insults are thus found
wherever they stand in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.language_id import LanguageModel, fit_language_model, letter_words
from lapse.llm.samples import labelled_sample, remainder
from lapse.llm.tables import read_table
from lapse.llm.text_arrays import SpanHasher, Spans, Texts, slices

WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
BUCKETS = 1 << 16
STEM_BYTES = 5
EPOCHS = 6
TEXTS_PER_STEP = 64
# Few texts are gone through more often, until so many steps are done.
LEAST_STEPS = 500
# Labelled texts learned from: at most so many toxic and so many other ones.
TEXTS_PER_LABEL = 4000
# One in CALIBRATED of all labelled texts sets the thresholds instead of the weights.
CALIBRATED = 5
# A language needs so many texts of either label among them for its own threshold.
LEAST_CALIBRATED = 10
# Logits are counted in steps this wide, up to so many steps on either side of zero.
STEP = 0.125
STEPS = 400


def word_buckets(words: Spans, hasher: SpanHasher) -> np.ndarray:
    """Two table rows per word: one by the whole word, one by its first bytes."""
    whole = hasher(words.starts, words.ends) % np.uint64(BUCKETS)
    stem = hasher(words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)) % np.uint64(BUCKETS)
    return np.stack([whole, stem + np.uint64(BUCKETS)], axis=1).astype(np.int32)


def _segments(text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each text's words when texts are set apart by gaps, and the texts' first positions."""
    gap = max(WIDTHS)
    return np.arange(len(text)) + gap * text, np.searchsorted(text, np.arange(texts)) + gap * np.arange(texts)


@dataclass
class ToxicityModel:
    """Weights of the classifier, and the logit from which a language's texts count as toxic."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    languages: LanguageModel
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def responses(self, buckets: np.ndarray, text: np.ndarray, texts: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Filter responses at every position, the words' vectors, and where texts begin."""
        at, begins = _segments(text, texts)
        vectors = np.zeros((len(text) + max(WIDTHS) * (texts + 1), SIZE), np.float32)
        vectors[at] = self.vectors[buckets[:, 0]] + self.vectors[buckets[:, 1]]
        found = []
        for width, kernel in zip(WIDTHS, self.filters):
            out = vectors @ kernel[0]
            for j in range(1, width):
                out[:-j] += vectors[j:] @ kernel[j]
            found.append(out)
        return found, vectors, begins

    def logits(self, buckets: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """One value per text; a text without words has only gaps, which respond with 0."""
        found, _, begins = self.responses(buckets, text, texts)
        maxima = np.concatenate([np.maximum.reduceat(out, begins) for out in found], axis=1)
        return np.maximum(maxima, 0) @ self.weights + self.bias

    def scores(self, texts: Texts, words: Spans, hasher: SpanHasher) -> np.ndarray:
        """Probabilities, shifted so that each language's threshold lies at 0.5."""
        logits = self.logits(word_buckets(words, hasher), words.text, len(texts)).astype(float)
        if self.languages.languages:
            logits -= self.thresholds[self.languages.text_scores(texts, words, hasher).argmax(axis=1)]
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


class _Adagrad:
    """Steps that shrink with the squared gradients each weight has seen."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.seen = weights, rate, np.full(weights.shape, 1e-6, np.float32)

    def step(self, gradient: np.ndarray, rows=slice(None)) -> None:
        self.seen[rows] += gradient**2
        self.weights[rows] -= self.rate * gradient / np.sqrt(self.seen[rows])


def _train(buckets: list[np.ndarray], toxic: np.ndarray, languages: LanguageModel) -> ToxicityModel:
    """Fit the weights by logistic loss; each text passes gradients only to its strongest windows."""
    rng = np.random.default_rng(11)
    model = ToxicityModel(
        rng.normal(0, 0.1, (2 * BUCKETS, SIZE)).astype(np.float32),
        [rng.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS],
        rng.normal(0.3, 0.1, FILTERS * len(WIDTHS)).astype(np.float32),
        -1.0,
        languages,
    )
    vectors, weights = _Adagrad(model.vectors, 0.1), _Adagrad(model.weights, 0.05)
    filters = [_Adagrad(kernel, 0.05) for kernel in model.filters]
    steps = -(-len(buckets) // TEXTS_PER_STEP)
    for _ in range(max(EPOCHS, -(-LEAST_STEPS // steps))):
        order = rng.permutation(len(buckets))
        for step in range(0, len(order), TEXTS_PER_STEP):
            chosen = order[step : step + TEXTS_PER_STEP]
            ids = np.concatenate([buckets[i] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(buckets[i]) for i in chosen])
            found, words, begins = model.responses(ids, text, len(chosen))
            at, _ = _segments(text, len(chosen))
            ends = np.append(begins[1:], len(words))
            best = [np.stack([out[a:b].argmax(axis=0) + a for a, b in zip(begins, ends)]) for out in found]
            maxima = np.concatenate([np.take_along_axis(out, p, axis=0) for out, p in zip(found, best)], axis=1)
            active = np.maximum(maxima, 0)
            error = 1 / (1 + np.exp(-(active @ model.weights + model.bias))) - toxic[chosen]
            error = (error / len(chosen)).astype(np.float32)
            back = error[:, None] * model.weights * (maxima > 0)
            to_words = np.zeros_like(words)
            for k, (width, kernel, positions) in enumerate(zip(WIDTHS, model.filters, best)):
                share = back[:, k * FILTERS : (k + 1) * FILTERS]
                slope = np.zeros_like(kernel)
                for j in range(width):
                    there = np.minimum(positions + j, len(words) - 1)
                    slope[j] = np.einsum("tf,tfs->sf", share, words[there])
                    np.add.at(to_words, there, share[:, :, None] * kernel[j].T[None])
                filters[k].step(slope)
            weights.step(active.T @ error)
            model.bias -= 0.5 * float(error.sum())
            touched = np.flatnonzero(to_words[at].any(axis=1))
            rows, inverse = np.unique(ids[touched].ravel(), return_inverse=True)
            slope = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(slope, inverse, np.repeat(to_words[at[touched]], 2, axis=0))
            vectors.step(slope, rows)
    return model


def _threshold(counts: np.ndarray) -> float:
    """The middle of the widest range of thresholds with the fewest errors.

    ``counts`` holds the texts with label 0 and those with label 1 at each step of logits.
    """
    errors = np.append(0, np.cumsum(counts[1])) + np.append(np.cumsum(counts[0][::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min())
    ranges = np.split(best, np.flatnonzero(np.diff(best) > 1) + 1)
    widest = max(ranges, key=len)
    return (float(widest[0] + widest[-1]) / 2 - STEPS) * STEP


def _calibrate(model: ToxicityModel, texts: DataFrame, labels: DataFrame) -> bool:
    """Set the model's thresholds from all these labelled texts; False if one of the labels is missing.

    Spark counts the texts by language, label and step of the logit, so what
    comes back is bounded however many texts there are.
    """
    languages = max(1, len(model.languages.languages))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                read, words, hasher = letter_words(batch.column("text"))
                logits = model.logits(word_buckets(words, hasher), words.text, len(read))
                language = np.zeros(len(read), np.int32)
                if model.languages.languages:
                    language = model.languages.text_scores(read, words, hasher).argmax(axis=1).astype(np.int32)
                steps = np.clip(np.floor(logits / STEP) + STEPS, 0, 2 * STEPS - 1).astype(np.int32)
                columns = [pa.array(language), batch.column("toxic"), pa.array(steps)]
                yield pa.RecordBatch.from_arrays(columns, ["language", "toxic", "step"])

    labelled = labels.select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic")).dropna()
    rows = texts.select("doc_id", "text").dropna().join(labelled, "doc_id").select("text", "toxic")
    found = rows.mapInArrow(place, "language int, toxic int, step int").groupBy("language", "toxic", "step").count()
    counts = np.zeros((languages, 2, 2 * STEPS), np.int64)
    for language, toxic, step, n in found.collect():
        counts[language, toxic, step] = n
    together = counts.sum(axis=0)
    if not together.any(axis=1).all():
        return False
    enough = counts.sum(axis=2).min(axis=1) >= LEAST_CALIBRATED
    model.thresholds = np.array([_threshold(own if e else together) for own, e in zip(counts, enough)])
    return True


def fit_toxicity_model(
    texts: DataFrame, labels: DataFrame, languages: LanguageModel, per_label: int = TEXTS_PER_LABEL
) -> ToxicityModel:
    """Learn from up to ``per_label`` texts with label 1 and as many with label 0.

    ``labels`` has doc_id and toxic.  That sample, which fits the weights, is
    drawn from four fifths of the labelled texts.  All texts of the last fifth
    set the threshold of each language that has enough with both labels there.
    Other languages take the threshold of all languages together.  If one of
    the labels is missing, every text scores low alike.
    """
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATED)) == 0

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                read, words, hasher = letter_words(batch.column("text"))
                buckets = word_buckets(words, hasher)
                cuts = np.searchsorted(words.text, np.arange(len(read) + 1))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").cast(pa.string()),
                        "toxic": batch.column("label").cast(pa.int32()),
                        "buckets": pa.array([buckets[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    }
                )

    sample = labelled_sample(texts, labels.where(~calibrates), "toxic", per_label)
    rows = sample.mapInArrow(prepare, "doc_id string, toxic int, buckets binary").toPandas()
    rows = rows.sort_values("doc_id").reset_index(drop=True)
    toxic = (rows["toxic"] == 1).to_numpy(np.float32)
    if len(set(toxic)) < 2:
        return ToxicityModel(
            np.zeros((2 * BUCKETS, SIZE), np.float32),
            [np.zeros((width, SIZE, FILTERS), np.float32) for width in WIDTHS],
            np.zeros(FILTERS * len(WIDTHS), np.float32),
            -5.0,
            LanguageModel([], {}),
        )
    buckets = [np.frombuffer(b, np.int32).reshape(-1, 2) for b in rows["buckets"]]
    model = _train(buckets, toxic, languages)
    # Where the last fifth lacks a label, the few texts learned from have to do.
    if not _calibrate(model, texts, labels.where(calibrates)):
        _calibrate(model, texts, labels)
    return model


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every text: doc_id, score (0 to 1) and predicted (1 from 0.5 on).

    A text that is null, empty or without letters gets the score of a text
    without words.  Repeated rows and null ids are kept as they are; other
    columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                scores = model.scores(*letter_words(batch.column("text")))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"),
                        "score": pa.array(scores),
                        "predicted": pa.array((scores >= 0.5).astype(np.int32)),
                    }
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score that ``score_toxicity`` gives a text, as a column expression."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_pydict({"text": column})
        found = [model.scores(*letter_words(part.column("text"))) for part in slices(batch)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels.

    Documents whose id has CRC-32 remainder 0 by 5 are held out of learning.
    The language model reads the same four fifths.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 5) == 0
    known = documents.where(~held_out)
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = fit_toxicity_model(known, labels, fit_language_model(known))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
