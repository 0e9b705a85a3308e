"""Toxicity scores of whole texts from a small recurrent network.

Every word enters with vectors for the word itself and for its letters, in groups of four
bytes. The network learns both along with its weights. Next to them stand the log-odds of toxic
against other labelled texts, counted for the same words and groups, which also speak for
words too rare to learn a vector for. A gated
recurrent network reads windows of words in both directions, attention pools its states,
and a text's score comes from its most suspicious window. Windows overlap by half and cover
the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.text import keyed
from arledger.llm.words import NO_LETTER, Words, pieces, ranges

#: About as many labelled texts of each class are learned from, at most.
TRAINING_ROWS = 4_000
WINDOW, STRIDE, HIDDEN = 32, 16, 8
WORD_BITS, GROUP_BITS = 18, 16
STEPS, BATCH, RATE = 500, 256, 0.01
#: Numbers in the vector of a word and of a letter group, and how fast they are learned. Faster
#: learning fits them to the texts at hand: fewer toxic texts are found among held-out ones.
WORD_SIZE, GROUP_SIZE, VECTOR_RATE = 4, 2, 0.0003
#: Words and groups in fewer labelled texts keep the vector 0, as do those never seen.
SEEN = 3
EVIDENCE = 4
WIDTH = EVIDENCE + WORD_SIZE + GROUP_SIZE
#: Windows that are scored at once.
SCORED = 1024
#: Texts' worth of evidence that a word says nothing, before it is counted.
DOUBT = 10.0


def buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word, and of the four bytes that begin at each byte."""
    data = np.concatenate([np.where(NO_LETTER[words.data], 32, words.data), [32, 32, 32]]).astype(np.uint32)
    group = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    return (words.keys >> np.uint64(64 - WORD_BITS)).astype(np.int64), (group * np.uint32(0x9E3779B1) >> np.uint32(32 - GROUP_BITS)).astype(np.int64)


@dataclass
class Spelling:
    """word: the bucket of each word; group: the buckets of all words' letter groups end to
    end; size: the number of each word's groups."""

    word: np.ndarray
    group: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Spelling:
        word, group = buckets(words)
        size = words.end - words.start
        return cls(word, group[ranges(words.start, size)], size)

    def take(self, some: np.ndarray) -> Spelling:
        first = np.cumsum(self.size) - self.size
        return Spelling(self.word[some], self.group[ranges(first[some], self.size[some])], self.size[some])

    @classmethod
    def joined(cls, parts: list[Spelling]) -> Spelling:
        return cls(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("word", "group", "size")))


class Vectors:
    """What is learned about each bucket of words and of letter groups."""

    def __init__(self):
        self.words = np.zeros((1 << WORD_BITS, WORD_SIZE), np.float32)
        self.groups = np.zeros((1 << GROUP_BITS, GROUP_SIZE), np.float32)

    def of(self, words: Spelling) -> np.ndarray:
        """Each word's vector and the mean vector of its letter groups."""
        if not len(words.word):
            return np.zeros((0, WORD_SIZE + GROUP_SIZE), np.float32)
        letters = np.add.reduceat(self.groups[words.group], np.cumsum(words.size) - words.size, axis=0)
        return np.hstack([self.words[words.word], letters / words.size[:, None].astype(np.float32)])


class VectorSteps:
    """Gradient steps on vectors, smaller the more a bucket has moved. `seen` says which
    buckets of words and of groups may move."""

    def __init__(self, vectors: Vectors, seen: tuple[np.ndarray, np.ndarray]):
        self.tables = [(table, np.zeros_like(table), may) for table, may in zip((vectors.words, vectors.groups), seen)]

    def step(self, words: Spelling, gradient: np.ndarray) -> None:
        of_letters = np.repeat(gradient[:, WORD_SIZE:] / words.size[:, None], words.size, axis=0)
        for (table, moved, may), bucket, own in zip(self.tables, (words.word, words.group), (gradient[:, :WORD_SIZE], of_letters)):
            distinct, at = np.unique(bucket, return_inverse=True)
            total = np.stack([np.bincount(at, column, len(distinct)) for column in own.T], 1) * may[distinct, None]
            moved[distinct] += total**2
            table[distinct] -= VECTOR_RATE * total / np.sqrt(moved[distinct] + 1e-12)


def evidence(words: Words, odds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """What counts say of each word: its own log-odds, the largest and the mean
    of its letter groups, and how the largest stands out."""
    if not len(words.start):
        return np.zeros((0, EVIDENCE), np.float32)
    word, group = buckets(words)
    of_groups = np.append(odds[1][group], np.float32(0))
    bounds = np.stack([words.start, words.end], 1).ravel()
    size = (words.end - words.start).astype(np.float32)
    most, total = np.maximum.reduceat(of_groups, bounds)[::2], np.add.reduceat(of_groups, bounds)[::2]
    own = odds[0][word]
    return np.stack([own, most, total / size, np.maximum(own, 0) * np.maximum(most, 0)], 1).astype(np.float32) / 4


def windows(count: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first word and length of each window. The last one ends with its text."""
    number = np.where(count > 0, 1 + -(-np.maximum(count - WINDOW, 0) // STRIDE), 0)
    text = np.repeat(np.arange(len(count)), number)
    at = np.minimum(ranges(np.zeros_like(number), number) * STRIDE, np.maximum(count - WINDOW, 0)[text])
    return text, first[text] + at, np.minimum(count[text], WINDOW)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Weights by name. `f` and `b` mark the forward and the backward reader; their three
    groups of columns are the update gate, the reset gate and the candidate state."""

    def __init__(self, width: int, hidden: int = HIDDEN, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.hidden = hidden
        self.weights = {f"in_{d}": draw(0, 0.5, (width, 3 * hidden)) for d in "fb"}
        self.weights |= {f"state_{d}": draw(0, 0.3, (hidden, 3 * hidden)) for d in "fb"} | {f"bias_{d}": np.zeros(3 * hidden) for d in "fb"}
        self.weights |= {"attention": draw(0, 0.3, 2 * hidden), "out": draw(0, 0.3, 2 * hidden), "base": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def read(self, x: np.ndarray, real: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each word of each window. x: inputs times weights, by step."""
        n, state = self.hidden, self.weights[f"state_{way}"]
        h, states, kept = np.zeros((x.shape[1], n), x.dtype), np.zeros((*x.shape[:2], n), x.dtype), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            g = h @ state
            gates = sigmoid(x[t, :, : 2 * n] + g[:, : 2 * n])
            z, r = gates[:, :n] * real[t], gates[:, n:]
            c = np.tanh(x[t, :, 2 * n :] + r * g[:, 2 * n :])
            kept.append((t, h, g, gates, c))
            states[t] = h = h + z * (c - h)
        return states, kept

    def forward(self, x: np.ndarray, real: np.ndarray, index: np.ndarray | None = None) -> tuple[np.ndarray, dict]:
        """Logits of windows. x has inputs by step and window, or, with `index`, by word;
        real (by step and window) is 0 where a window is shorter."""
        w, real = self.weights, real[:, :, None].astype(np.float32)
        kept, states = {}, []
        for way in "fb":
            put = x @ w[f"in_{way}"] + w[f"bias_{way}"]
            out, kept[way] = self.read(put if index is None else put[index], real, way)
            states.append(out)
        both = np.concatenate(states, 2)
        weight = np.exp(np.clip(both @ w["attention"], -30, 30)) * real[:, :, 0]
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        return pooled @ w["out"] + w["base"], kept | {"both": both, "weight": weight, "pooled": pooled, "real": real}

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean cross entropy, by the chain rule back through attention and time: for
        each weight, and for the inputs."""
        w, n = self.weights, self.hidden
        logit, k = self.forward(x, real)
        error = (sigmoid(logit) - label)[:, None] / len(label)
        grad = {"out": (k["pooled"] * error).sum(0), "base": error.sum(0)}
        pooled = error * w["out"]
        toward = np.einsum("tnh,nh->tn", k["both"], pooled)
        focus = k["weight"] * (toward - (k["weight"] * toward).sum(0))
        grad["attention"] = np.einsum("tn,tnh->h", focus, k["both"])
        of_x = np.zeros_like(x)
        states = k["weight"][:, :, None] * pooled + focus[:, :, None] * w["attention"]
        for i, way in enumerate("fb"):
            state, back = w[f"state_{way}"], np.zeros((x.shape[1], n), x.dtype)
            of_input, of_state = np.zeros((*x.shape[:2], 3 * n), x.dtype), np.zeros_like(state)
            for t, h, g, gates, c in reversed(k[way]):
                back = back + states[t, :, i * n : (i + 1) * n]
                real_t, z, r = k["real"][t], gates[:, :n], gates[:, n:]
                step = back * real_t
                of_c = step * z * (1 - c * c)
                of_gates = np.concatenate([step * (c - h), of_c * g[:, 2 * n :]], 1) * gates * (1 - gates)
                of_input[t] = np.concatenate([of_gates, of_c], 1)
                of_g = np.concatenate([of_gates, of_c * r], 1)
                of_state += h.T @ of_g
                back = back - step * z + of_g @ state.T
            grad[f"state_{way}"], grad[f"bias_{way}"] = of_state, of_input.sum((0, 1))
            grad[f"in_{way}"] = np.einsum("tnd,tnh->dh", x, of_input)
            of_x += of_input @ w[f"in_{way}"].T
        return grad, of_x

    def fit(self, x: np.ndarray, real: np.ndarray, label: np.ndarray, words: Spelling, at: np.ndarray, vectors: Vectors, seen: tuple[np.ndarray, np.ndarray], steps: int = STEPS) -> None:
        """Adam over random batches, half of each from either class. x has the evidence by step and
        window, and `at` which of `words` stands there. Their vectors learn too."""
        learning = VectorSteps(vectors, seen)
        draw, classes = np.random.default_rng(2).choice, [np.flatnonzero(label == y) for y in (0, 1)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = np.concatenate([draw(c, BATCH // 2) for c in classes])
            distinct, place = np.unique(at[:, some], return_inverse=True)
            own = words.take(distinct)
            gradients, of_x = self.gradients(np.concatenate([x[:, some], vectors.of(own)[place.reshape(len(at), -1)]], 2), real[:, some], label[some])
            toward = of_x[:, :, EVIDENCE:].reshape(-1, WORD_SIZE + GROUP_SIZE)
            learning.step(own, np.stack([np.bincount(place.ravel(), column, len(distinct)) for column in toward.T], 1))
            for k, g in gradients.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                change = RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - change).astype(np.float32)


@dataclass
class ToxicityModel:
    odds: tuple[np.ndarray, np.ndarray]
    vectors: Vectors
    network: Network
    slope: float = 1.0
    base: float = 0.0

    def most_suspicious(self, words: Words, known: np.ndarray) -> np.ndarray:
        """The largest window logit of each text, given the evidence on each word; minus infinity
        without words."""
        x = np.hstack([known, self.vectors.of(Spelling.of(words))])
        text, first, size = windows(words.counts, words.row[:-1])
        out = np.full(len(words.counts), -np.inf)
        for at in range(0, len(text), SCORED):
            some = slice(at, at + SCORED)
            step = np.arange(size[some].max())[:, None]
            index = np.minimum(first[some] + step, len(x) - 1)
            low = int(first[some].min())  # windows are in order, so this is a short stretch of words
            logit, _ = self.network.forward(x[low : int(index.max()) + 1], step < size[some], index - low)
            np.maximum.at(out, text[some], logit)
        return out

    def score(self, words: Words) -> np.ndarray:
        most = self.most_suspicious(words, evidence(words, self.odds))
        return np.where(np.isfinite(most), sigmoid(self.slope * np.where(np.isfinite(most), most, 0) + self.base), 0.0)


def _log_odds(toxic: np.ndarray, other: np.ndarray, n: tuple[int, int]) -> np.ndarray:
    """0 without evidence, whatever the classes' sizes."""
    prior = [DOUBT * c / sum(n) for c in n]
    return (np.log((toxic + prior[0]) / (other + prior[1])) - np.log(n[0] / n[1])).astype(np.float32)


def _row_counts(words: Words, toxic: np.ndarray) -> list[np.ndarray]:
    """How many toxic and other texts have each word bucket and each letter group bucket."""
    word, group = buckets(words)
    row, size, out = np.repeat(np.arange(len(toxic)), words.counts), words.end - words.start, []
    for where, what, bits in ((row, word, WORD_BITS), (np.repeat(row, size), group[ranges(words.start, size)], GROUP_BITS)):
        once = np.unique(where << bits | what)  # a text counts once
        out += [np.bincount((once & (1 << bits) - 1)[toxic[once >> bits] == y], minlength=1 << bits) for y in (True, False)]
    return out


def constant(toxic: bool) -> ToxicityModel:
    """A model that gives all texts with words 1, or 0."""
    nothing = tuple(np.zeros(1 << bits, np.float32) for bits in (WORD_BITS, GROUP_BITS))
    return ToxicityModel(nothing, Vectors(), Network(WIDTH), 0.0, 30.0 if toxic else -30.0)


def train(texts: pa.Table) -> ToxicityModel:
    """Fit a model to a table of text and toxic. Without words in the texts of both classes, all
    texts get the label that most have (0 on a tie).

    Vectors and weights are learned together. The log-odds that the network sees in training leave out the text at hand, as they will for texts it
    has never seen. It learns from each text's window with the largest log-odds and, of
    texts that aren't toxic, another one. The last step fits how a text's highest window
    logit becomes its score. Texts are worked through in pieces, so little is in memory.
    """
    label = texts.column("toxic").to_numpy().astype(bool)
    n, draw = (int(label.sum()), int((~label).sum())), np.random.default_rng(3)

    def parts() -> Iterator[tuple[Words, np.ndarray]]:
        for piece in pieces(iter(texts.to_batches()), "text", 1 << 20):
            yield Words.of(piece.column("text"), NO_LETTER), piece.column("toxic").to_numpy().astype(bool)

    counts = [np.zeros(1)] * 4
    for words, toxic in parts():
        counts = [old + new for old, new in zip(counts, _row_counts(words, toxic))]
    tables = _log_odds(counts[0], counts[1], n), _log_odds(counts[2], counts[3], n)
    without = [np.maximum(c - 1, 0) for c in counts]
    unseen = {
        True: (_log_odds(without[0], counts[1], n), _log_odds(without[2], counts[3], n)),
        False: (_log_odds(counts[0], without[1], n), _log_odds(counts[2], without[3], n)),
    }

    def seen_in_training(words: Words, toxic: np.ndarray) -> np.ndarray:
        return np.where(np.repeat(toxic, words.counts)[:, None], evidence(words, unseen[True]), evidence(words, unseen[False]))

    step, chosen, spelled, before = np.arange(WINDOW)[:, None], [], [], 0
    for words, toxic in parts():
        x = seen_in_training(words, toxic)
        text, first, size = windows(words.counts, words.row[:-1])
        if not len(text):
            continue
        sums = np.concatenate([[0], np.cumsum(np.maximum(x[:, :3], 0).sum(1), dtype=np.float64)])
        order = np.lexsort((-(sums[first + size] - sums[first]), text))
        top = order[np.r_[True, np.diff(text[order]) > 0]]
        others = draw.permutation(np.setdiff1d(np.arange(len(text))[~toxic[text]], top))[: len(top)]
        some = np.concatenate([top, others])
        at = np.minimum(first[some] + step, len(x) - 1)
        distinct, place = np.unique(at, return_inverse=True)
        spelled.append(Spelling.of(words).take(distinct))
        chosen.append((x[at], step < size[some], before + place.reshape(at.shape), toxic[text[some]]))
        before += len(distinct)
    if len({label for *_, toxic in chosen for label in np.unique(toxic).tolist()}) < 2:
        return constant(2 * n[0] > len(label))
    network, vectors = Network(WIDTH), Vectors()
    x, real, at, toxic = (np.concatenate(c, axis=-2 if i == 0 else -1) for i, c in enumerate(zip(*chosen)))
    seen = counts[0] + counts[1] >= SEEN, counts[2] + counts[3] >= SEEN
    network.fit(x, real, toxic.astype(np.float32), Spelling.joined(spelled), at, vectors, seen)
    model = ToxicityModel(tables, vectors, network)
    most = np.concatenate([model.most_suspicious(words, seen_in_training(words, toxic)) for words, toxic in parts()])
    toxic = label
    seen, weight = np.isfinite(most), np.where(toxic, 0.5 / n[0], 0.5 / n[1])
    a = b = 0.0
    for _ in range(50):  # Newton's method for two numbers
        p = sigmoid(a * most[seen] + b)
        design = np.stack([most[seen], np.ones(seen.sum())], 1)
        slope = design.T @ (weight[seen] * (p - toxic[seen])) + 1e-4 * np.array([a - 1, b])
        curve = (design * (weight[seen] * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        a, b = np.array([a, b]) - np.linalg.solve(curve, slope)
    model.slope, model.base = float(max(a, 1e-3)), float(b)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on about `rows` labelled texts of each class at most, chosen by a hash of the
    key, on the driver. Only their keys are sent to the tasks and only their texts come back.
    Where one class has no texts, the model knows no better than that class: it gives all texts
    0, or 1 if all labelled ones are toxic. Null and unknown labels are left out."""
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{toxic}`").cast("int").alias("toxic")).where("key is not null and toxic in (0, 1)").distinct()
    count = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1_000_000))
    share = F.when(F.col("toxic") == 1, min(1.0, rows / count.get(1, 1))).otherwise(min(1.0, rows / count.get(0, 1)))
    chosen = F.broadcast(known.where(place < share * 1_000_000))  # about 2 * rows
    table = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).dropna().join(chosen, "key").select("text", "toxic").toArrow()
    label = table.column("toxic").to_numpy()
    if label.all() or not label.any():
        return constant(len(label) > 0 and bool(label.all()))
    return train(table)


def toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and score (0 to 1) of every row of `docs`. Texts without letters, and null, have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            score = model.score(Words.of(batch.column("text"), NO_LETTER))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score.astype(np.float64))], names=["key", "score"])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, keyed(rows, "score double")).withColumnRenamed("key", key)
