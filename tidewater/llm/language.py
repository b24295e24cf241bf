"""Language identification by averaged hashed subword embeddings.

A text's features are its byte n-grams within and at the edges of words, hashed
into buckets.  Each bucket has a vector; a text is the average of its vectors,
and a linear softmax turns that into a probability for each language.  The
model is trained by stochastic gradient descent on a bounded sample of
labelled rows and then reads every whole text on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import arrays

NO_LANGUAGE = "und"
BUCKETS = 1 << 16
NGRAMS = (3, 4)
#: Letters and characters beyond ASCII stay, all else counts as the edge of a word.
_FOLDED = np.array([b | 32 if chr(b).isalpha() and b < 0x80 else b if b >= 0x80 else 0x20 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Languages, the score of each bucket for each of them, and what a sure answer is."""

    languages: list[str]
    scores: np.ndarray      # buckets x languages: vectors times softmax weights
    bias: np.ndarray
    temperature: float
    threshold: float        # answers with less confidence are rejected

    def probabilities(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros((0, len(self.languages)))]
        for _, _, data, offsets in arrays.slices(column):
            sums = np.zeros((len(offsets) - 1, len(self.languages)))
            counts = np.zeros(len(offsets) - 1)
            for buckets, first in _features(data, offsets):
                found = np.diff(first)
                some = found > 0
                if some.any():
                    sums[some] += np.add.reduceat(self.scores[buckets], first[:-1][some], axis=0)
                counts += found
            out.append(_softmax((sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature))
        return np.concatenate(out)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _features(data: np.ndarray, offsets: np.ndarray):
    """For each n-gram length: the buckets of all rows, and where each row's begin."""
    folded = _FOLDED[data]
    edge = folded == 0x20
    for n in NGRAMS:
        size = max(0, len(folded) - n + 1)
        value = np.full(size, n, np.uint32)
        for k in range(n):
            value = (value ^ folded[k:size + k]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        keep = ~(edge[:size] & edge[1:size + 1])     # one blank at the edge is enough
        for k in range(1, n):                          # no n-gram reaches into the next row
            cut = offsets[1:-1] - k
            keep[cut[(cut >= 0) & (cut < size)]] = False
        at = np.flatnonzero(keep)
        yield (value[at] % np.uint32(BUCKETS)).astype(np.int64), np.searchsorted(at, offsets)


def _snippets(texts: list[str], labels: list[int], rng) -> tuple[list[str], list[int]]:
    """Each text, and two short runs of its words, so that short texts are learned too."""
    out, of = [], []
    for text, label in zip(texts, labels):
        words = text.split()
        out.append(text)
        of.append(label)
        for _ in range(2):
            at, n = rng.integers(0, max(1, len(words))), rng.integers(3, 30)
            out.append(" ".join(words[at:at + n]))
            of.append(label)
    return out, of


def train(texts: list[str], labels: list[str], size: int = 16, epochs: int = 6, rate: float = 0.5,
          lost: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit a model; a fifth of the texts sets the temperature and the threshold.

    ``lost`` is the share of right answers that the threshold may reject.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    own = [languages.index(x) for x in labels]
    order = rng.permutation(len(texts))
    held = set(order[:len(texts) // 5].tolist())
    vectors = rng.normal(0, 0.1, (BUCKETS, size))
    weights, bias = rng.normal(0, 0.1, (size, len(languages))), np.zeros(len(languages))
    learn, learn_of = _snippets([texts[i] for i in order if i not in held], [own[i] for i in order if i not in held], rng)
    bags = []
    for text in learn:
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        buckets = np.concatenate([b for b, _ in _features(data, np.array([0, len(data)]))])
        unique, counts = np.unique(buckets, return_counts=True)
        bags.append((unique, (counts / max(1, counts.sum()))[:, None]))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            buckets, share = bags[i]
            if not len(buckets):
                continue
            hidden = (vectors[buckets] * share).sum(axis=0)
            error = _softmax(hidden @ weights + bias)
            error[learn_of[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            vectors[buckets] -= step * 20 * share * back
    model = LanguageModel(languages, (vectors @ weights).astype(np.float32), bias, 1.0, 0.0)
    tests, truth = _snippets([texts[i] for i in sorted(held)], [own[i] for i in sorted(held)], rng)
    if tests:
        truth = np.array(truth)
        logits = np.log(np.maximum(model.probabilities(pa.array(tests)), 1e-30))
        loss = {t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-30)).mean()
                for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0)}
        model.temperature = min(loss, key=loss.get)
        sure = _softmax(logits / model.temperature)
        right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
        if len(right):
            model.threshold = float(min(0.5, np.quantile(right, lost)))
    return model


def train_on(labelled: DataFrame, id_column: str, text_column: str, label_column: str,
             rows_per_language: int = 400, max_chars: int = 20_000) -> LanguageModel | None:
    """Fit a model on at most ``rows_per_language`` labelled rows of each language.

    The rows with the smallest hash of their id are taken, and of a longer text
    the first ``max_chars`` characters, so the sample is bounded and the same on
    each run.  None if no row has both a text and a label.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.substring(text_column, 1, max_chars).alias("text"),
                           F.col(label_column).alias("label")).where("id is not null and label is not null and text != ''")
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "label").withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= rows_per_language).select("id").distinct()
    sample = rows.join(F.broadcast(chosen), "id", "left_semi").orderBy(F.xxhash64("id"), "id", "text").toPandas()
    return train(sample["text"].tolist(), sample["label"].tolist()) if len(sample) else None


def identify(text: Column, model: LanguageModel | None) -> Column:
    """A struct (language, confidence, rejected) for each whole text.

    A text that is NULL or has no letter, and every text if there is no model,
    is ``und`` with confidence 0 and rejected.  Otherwise ``language`` is the
    likeliest one and ``rejected`` tells that its confidence is below the
    model's threshold.
    """
    kind = "language string, confidence double, rejected boolean"
    nothing = F.struct(F.lit(NO_LANGUAGE).alias("language"), F.lit(0.0).alias("confidence"), F.lit(True).alias("rejected"))
    if model is None:
        return nothing

    @F.arrow_udf(f"struct<{kind.replace(' ', ':').replace(',:', ', ')}>")
    def best(texts: pa.Array) -> pa.Array:
        sure = model.probabilities(texts)
        top = sure.max(axis=1) if len(sure) else np.zeros(0)
        names = pa.array(np.array(model.languages, object)[sure.argmax(axis=1)], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(top), pa.array(top < model.threshold)],
                                          ["language", "confidence", "rejected"])

    letters = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    return F.when(letters, best(text)).otherwise(nothing)
