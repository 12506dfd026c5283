"""Language-model scores: a log-bilinear model trained by noise-contrastive estimation.

The model predicts a token from the two before it: each of them adds a learned
vector by its place, and the sum meets the vectors of all possible outputs.
Outputs are the most frequent words and, for all other words, classes by their
last bytes; within its class, a word is as likely as its corpus count says.  So
every word of any text gets a normalised probability, however many distinct
words the corpus has.

Counts and vectors come from all texts.  The vectors start from a few texts; then
each task goes on from there with its own texts, and the results are averaged.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.samples import labelled_sample, remainder
from lapse.llm.tables import read_table
from lapse.llm.text_arrays import SpanHasher, Texts, find_words, hash_text, mix, slices, texts_of

# The end of a text is a token of its own, hashed as a text that no word can equal.
END = np.uint64(hash_text("\n"))
SHORTLIST = 512
CLASSES = 128
SUFFIX_BYTES = 2
OUTPUTS = SHORTLIST + CLASSES
SIZE = 32
# Texts that learning starts with.  It goes on with all texts, and counts come from all.
TEXTS_FIRST = 4000
EPOCHS = 3
# Step size while learning from all texts.
RATE = 0.05
# Tasks that sum up what the others have learned.
SUMS = 16
BATCH = 4096
NOISE = 64
# Words with at least this share of all tokens are sent to every task: 4 million at most,
# whatever the size of the corpus.  The counts of the others are joined.
LEAST_SHARE = 1 / (1 << 22)
# Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 1 << 20


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and text of every token; each text's words are followed by its end."""
    texts = texts.lowered()
    words = find_words(texts)
    hasher = SpanHasher(texts)
    many = np.bincount(words.text, minlength=len(texts))
    hashes = np.full(len(words) + len(texts), END)
    classes = np.zeros(len(hashes), np.int32)
    at = np.arange(len(words)) + words.text
    hashes[at] = hasher(words.starts, words.ends)
    classes[at] = hasher(np.maximum(words.starts, words.ends - SUFFIX_BYTES), words.ends) % np.uint64(CLASSES)
    return hashes, classes, np.repeat(np.arange(len(texts)), many + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all of ``texts``: word (its hash), class and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            hashes, classes, n = (np.concatenate(x) for x in zip(*held))
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            total = np.bincount(which, weights=n).astype(np.int64)
            return pa.RecordBatch.from_pydict({"word": distinct.view(np.int64), "class": classes[first], "n": total})

        for whole in batches:
            for batch in slices(whole):
                hashes, classes, _ = _tokens(texts_of(batch.column("text")))
                distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
                held.append((distinct, classes[first], n))
                size += len(distinct)
                if size > 4 * HELD_WORDS:
                    merged = summed()
                    if merged.num_rows > HELD_WORDS:
                        yield merged
                        held, size = [], 0
                    else:
                        word, kind, n = (merged.column(k).to_numpy() for k in range(3))
                        held, size = [(word.view(np.uint64), kind, n)], len(word)
        if held:
            yield summed()

    return (
        texts.select("text")
        .mapInArrow(count, "word bigint, class int, n bigint")
        .groupBy("word", "class")
        .agg(F.sum("n").alias("n"))
    )


@dataclass
class Vocabulary:
    """Counts that every task needs: of the frequent words, and the sums over all."""

    hashes: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    tokens: int
    distinct: int
    class_mass: np.ndarray

    def shares(self) -> np.ndarray:
        """How much of all tokens each output makes up."""
        short = np.full(SHORTLIST, 0.5)
        on = self.outputs >= 0
        short[self.outputs[on]] += self.counts[on]
        both = np.concatenate([short, self.class_mass])
        return both / both.sum()

    def outputs_of(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's output for each token, and its count, or -1 where it is not a frequent word."""
        outputs, counts = classes + SHORTLIST, np.full(len(hashes), -1, np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = self.hashes[at] == hashes
            counts[found] = self.counts[at[found]]
            short = found & (self.outputs[at] >= 0)
            outputs[short] = self.outputs[at[short]]
        return outputs, counts


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the sums and the frequent words off the table of counts."""
    sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    tokens, distinct = int(sums["n"].sum()), int(sums["distinct"].sum())
    frequent = counts.where(F.col("n") >= max(2.0, tokens * LEAST_SHARE)).toPandas().sort_values("word")
    order = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    frequent = frequent.iloc[order]
    n = frequent["n"].to_numpy()
    outputs = np.full(len(n), -1, np.int32)
    top = np.argsort(-n, kind="stable")[:SHORTLIST]
    outputs[top] = np.arange(len(top))
    # Each class holds its words that are not on the shortlist, and one place for unseen words.
    mass = np.full(CLASSES, 0.5)
    np.add.at(mass, sums["class"].to_numpy(), (sums["n"] + 0.5 * sums["distinct"]).to_numpy(float))
    np.subtract.at(mass, frequent["class"].to_numpy()[top], n[top] + 0.5)
    return Vocabulary(frequent["word"].to_numpy().view(np.uint64), n, outputs, tokens, distinct, np.maximum(mass, 0.5))


@dataclass
class LogBilinearModel:
    """Natural log scores: ``near[a, w] + far[b, w] + bias[w] - norm[b, a]`` for w after b, a."""

    near: np.ndarray
    far: np.ndarray
    bias: np.ndarray
    norm: np.ndarray

    def log_probabilities(self, outputs: np.ndarray, text: np.ndarray, end: int) -> np.ndarray:
        """Of every token after the two before it."""
        near, far = _contexts(outputs, text, end)
        return self.near[near, outputs] + self.far[far, outputs] + self.bias[outputs] - self.norm[far, near]


def _contexts(outputs: np.ndarray, text: np.ndarray, end: int) -> np.ndarray:
    """The token before each one, and the token before that; before a text's first word stand two ends."""
    before = np.full((2, len(outputs)), end)
    before[0, 1:] = np.where(text[1:] == text[:-1], outputs[:-1], end)
    before[1, 2:] = np.where(text[2:] == text[:-2], outputs[:-2], end)
    return before


def _sums(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the values of each output."""
    total = np.zeros((OUTPUTS, values.shape[1]), np.float32)
    order = np.argsort(rows, kind="stable")
    used, first = np.unique(rows[order], return_index=True)
    total[used] = np.add.reduceat(values[order], first, axis=0)
    return total


class Learner:
    """Vectors in training: they learn to tell each token from noise words drawn by frequency."""

    def __init__(self, shares: np.ndarray):
        self.rng = np.random.default_rng(5)
        start = lambda: self.rng.normal(0, 0.05, (OUTPUTS, SIZE)).astype(np.float32)
        self.weights = {"near": start(), "far": start(), "out": start(), "bias": np.log(shares).astype(np.float32)}
        # Steps shrink with the squared gradients that each weight has seen.
        self.seen = {name: np.full(w.shape, 1e-4, np.float32) for name, w in self.weights.items()}
        self.shares = shares
        self.offset = np.log(NOISE * shares).astype(np.float32)

    def step(self, near: np.ndarray, far: np.ndarray, word: np.ndarray, rate: float) -> None:
        """Learn from a batch of tokens and the two tokens before each."""
        weights, offset = self.weights, self.offset
        noise = self.rng.choice(OUTPUTS, NOISE, p=self.shares)
        context = weights["near"][near] + weights["far"][far]
        own = np.einsum("bd,bd->b", context, weights["out"][word]) + weights["bias"][word] - offset[word]
        other = context @ weights["out"][noise].T + weights["bias"][noise] - offset[noise]
        miss = (1 / (1 + np.exp(-own)) - 1) / len(word)
        fooled = 1 / (1 + np.exp(-other)) / len(word)
        back = miss[:, None] * weights["out"][word] + fooled @ weights["out"][noise]
        slopes = {
            "near": _sums(near, back),
            "far": _sums(far, back),
            "out": _sums(np.concatenate([word, noise]), np.concatenate([miss[:, None] * context, fooled.T @ context])),
            "bias": np.bincount(word, miss, OUTPUTS) + np.bincount(noise, fooled.sum(axis=0), OUTPUTS),
        }
        for name, slope in slopes.items():
            self.seen[name] += slope**2
            weights[name] -= rate * slope / np.sqrt(self.seen[name])

    def packed(self) -> np.ndarray:
        """All weights in one array."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, packed: np.ndarray) -> None:
        """Take over weights in the form of ``packed``."""
        cuts = np.cumsum([w.size for w in self.weights.values()])[:-1]
        parts = np.split(packed.astype(np.float32), cuts)
        self.weights = {name: x.reshape(w.shape) for (name, w), x in zip(self.weights.items(), parts)}

    def model(self) -> LogBilinearModel:
        """The model of these vectors, normalised exactly."""
        near = self.weights["near"] @ self.weights["out"].T
        far = self.weights["far"] @ self.weights["out"].T + self.weights["bias"]
        # Sums over all outputs for every pair of context tokens, as one matrix product.
        tops = near.max(axis=1), far.max(axis=1)
        norm = np.log(np.exp(far - tops[1][:, None]) @ np.exp(near - tops[0][:, None]).T + 1e-30)
        bias = self.weights["bias"]
        return LogBilinearModel(near, far - bias, bias, norm + tops[1][:, None] + tops[0][None])


def _start(outputs: np.ndarray, text: np.ndarray, end: int, shares: np.ndarray) -> Learner:
    """Vectors learned from a few texts, gone through several times."""
    learner = Learner(shares)
    before = _contexts(outputs, text, end)
    steps = EPOCHS * -(-len(outputs) // BATCH)
    for step in range(steps):
        batch = learner.rng.integers(0, len(outputs), BATCH)
        learner.step(before[0, batch], before[1, batch], outputs[batch], 0.2 * (1 - step / steps) + 0.01)
    return learner


def _learn_from_all(texts: DataFrame, vocabulary: Vocabulary, learner: Learner, end: int) -> LogBilinearModel:
    """Go on learning from every text: each task from its own, after which the tasks' weights are averaged.

    A task counts by its tokens.  The averages are made in a fixed number of sums,
    so the driver reads as many rows however many tasks there are.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, tokens = copy.deepcopy(learner), 0
        for whole in batches:
            for batch in slices(whole):
                hashes, classes, text = _tokens(texts_of(batch.column("text")))
                outputs, _ = vocabulary.outputs_of(hashes, classes)
                before = _contexts(outputs, text, end)
                order = mine.rng.permutation(len(outputs))
                for at in np.array_split(order, -(-len(order) // BATCH)):
                    mine.step(before[0, at], before[1, at], outputs[at], RATE)
                tokens += len(outputs)
        if tokens:
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict(
                {"task": [task], "tokens": [float(tokens)], "weights": [(mine.packed().astype(float) * tokens).tobytes()]}
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0.0, np.zeros(learner.packed().size)
        for batch in batches:
            for n, weights in zip(batch.column("tokens").to_pylist(), batch.column("weights")):
                tokens += n
                total += np.frombuffer(weights.as_buffer())
        if tokens:
            yield pa.RecordBatch.from_pydict({"tokens": [tokens], "weights": [total.tobytes()]})

    learned = texts.select("text").mapInArrow(learn, "task bigint, tokens double, weights binary")
    sums = learned.repartition(SUMS, "task").mapInArrow(add, "tokens double, weights binary").toPandas()
    if len(sums):
        learner.unpack(sum(np.frombuffer(w) for w in sums["weights"]) / sums["tokens"].sum())
    return learner.model()


def score_texts(texts: DataFrame, learned: DataFrame, texts_first: int = TEXTS_FIRST) -> DataFrame:
    """Score every text by a model of the texts in ``learned`` (both: doc_id, text).

    Returns doc_id; n_tokens, its words and its end; n_known, those that
    ``learned`` has; train_tokens, all tokens there; base_score, the log10
    probability of the text by token counts alone; and score, that by the
    model.  A null text is an empty one and has only its end.  Repeated rows and
    null ids are kept as they are; other columns are not read.  If ``learned``
    is empty, all words are unseen.
    """
    counts = count_words(learned).checkpoint()
    vocabulary = _vocabulary(counts)
    end = int(vocabulary.outputs_of(np.array([END]), np.zeros(1, np.int32))[0][0])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                hashes, classes, text = _tokens(texts_of(batch.column("text")))
                outputs, _ = vocabulary.outputs_of(hashes, classes)
                cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
                parts = [outputs[a:b].astype(np.int16).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.string()), "outputs": pa.array(parts, pa.binary())})

    sample = labelled_sample(learned, learned.select("doc_id", F.lit(1).alias("one")), "one", texts_first)
    rows = sample.mapInArrow(prepare, "doc_id string, outputs binary").toPandas().sort_values("doc_id")
    parts = [np.frombuffer(x, np.int16).astype(np.int64) for x in rows["outputs"]] or [np.array([end])]
    text = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    model = _learn_from_all(learned, vocabulary, _start(np.concatenate(parts), text, end, vocabulary.shares()), end)

    kind = texts.schema["doc_id"].dataType.simpleString()
    log_all = np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    log_mass = np.log10(vocabulary.class_mass)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums of each text, and a row for each rarer word, whose count is yet to be joined."""
        # Rows are told apart by task and position, as ids may be null or repeated.
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for batch in slices(whole):
                n = batch.num_rows
                hashes, classes, text = _tokens(texts_of(batch.column("text")))
                outputs, count = vocabulary.outputs_of(hashes, classes)
                known = count >= 0
                logs = np.log10(np.where(known, count, 0) + 0.5) * known
                model_logs = model.log_probabilities(outputs, text, end).astype(float) / np.log(10)
                model_logs += np.where(outputs >= SHORTLIST, logs - log_mass[np.maximum(outputs - SHORTLIST, 0)], 0)
                sums = lambda values: np.bincount(text, weights=values, minlength=n)
                tokens = np.bincount(text, minlength=n)
                rows = row + np.arange(n)
                yield _rows(
                    batch.column("doc_id"), rows, mix(rows.astype(np.uint64)), np.zeros(n), tokens,
                    sums(known), sums(logs) - tokens * log_all, sums(model_logs),
                )
                order = np.flatnonzero(~known)
                rare = len(order)
                ids = pa.nulls(rare, batch.schema.field("doc_id").type)
                yield _rows(ids, rows[text[order]], hashes[order], np.ones(rare), *np.zeros((4, rare)))
                row += n

    def _rows(ids, rows, words, n, tokens, known, base, score) -> pa.RecordBatch:
        whole = lambda values: pa.array(np.asarray(values).astype(np.int64))
        return pa.RecordBatch.from_pydict(
            {"doc_id": ids, "row": whole(rows), "word": pa.array(words.view(np.int64)), "n": pa.array(n.astype(np.int32)),
             "n_tokens": whole(tokens), "n_known": whole(known), "base": pa.array(base), "score": pa.array(score)}
        )

    parts = texts.select("doc_id", "text").mapInArrow(
        score,
        f"doc_id {kind}, row bigint, word bigint, n int, n_tokens bigint, n_known bigint, base double, score double",
    )
    seen = F.coalesce("seen", F.lit(0))
    rare = F.when(F.col("n") > 0, F.log10(seen + 0.5)).otherwise(0.0)
    return (
        parts.join(counts.select("word", F.col("n").alias("seen")), "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when((F.col("n") > 0) & (seen > 0), 1).otherwise(0)).alias("n_known"),
            F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            F.sum(F.col("base") + rare).alias("base_score"),
            F.sum(F.col("score") + rare).alias("score"),
        )
        .drop("row")
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores of every document, by a model of four fifths of them.

    Documents whose id has CRC-32 remainder 1 by 5 are held out of learning.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 5) == 1
    scores = score_texts(documents, documents.where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
