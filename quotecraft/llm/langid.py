"""Language identification: averaged hashed subword embeddings under a linear softmax.

Subwords are the 3- and 4-byte strings of the lower-cased text, hashed into a
fixed table. A text's embedding is their average, so texts of any length cost
one pass and no text is cut. The model is trained by stochastic gradient
descent in numpy and its confidence is calibrated on texts it did not see.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 15
DIMENSIONS = 8
BLOCK = 1 << 20
BATCH = 32
UNKNOWN = "und"
# Labelled texts that the model is fitted on, shared evenly among the languages.
TRAINING_ROWS = 4000
# With many languages the sample grows, so that each still has this many texts, or all it has.
LEAST_ROWS = 50
# A language with few texts is learned from more snippets of each, up to this many times as many.
REPEATS = 20
# Share of well-labelled texts that rejection may cost, as measured in calibration.
FALSE_REJECTS = 0.001


def subwords(text: str) -> np.ndarray:
    """Hashed subwords of a text with a blank at either end."""
    b = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    three = b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B) ^ b[2:] * np.uint32(0xC2B2AE35)
    four = three[:-1] * np.uint32(5) ^ b[3:] * np.uint32(0x27D4EB2F)
    return np.concatenate([three, four]) >> np.uint32(17)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class Model:
    """Learned languages with each subword's share in their scores."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), BLOCK):
            ids = subwords(text[at:at + BLOCK])
            total += self.scores[ids].sum(0, dtype="float64")
            n += len(ids)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) * self.sharpness)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _snippet(text: str, rng: np.random.Generator) -> str:
    """A few neighbouring words, since short texts are the hard ones."""
    words = text.split()
    n = int(rng.integers(1, 12))
    at = int(rng.integers(0, max(1, len(words) - n + 1)))
    return " ".join(words[at:at + n])


def train(texts: Sequence[str], labels: Sequence[str], steps: int = 800, rate: float = 40.0, seed: int = 0) -> Model:
    """Fit a model on labelled texts, a tenth of which only calibrate it.

    Texts without letters and null labels are left out. With no labelled text
    the model knows no language and answers ``und``.
    """
    pairs = [(t, y) for t, y in zip(texts, labels, strict=True) if y is not None and has_letter(t)]
    languages = sorted({y for _, y in pairs})
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), "float32"), np.zeros(0))
    rng = np.random.default_rng(seed)
    own: dict[str, list[tuple[str, str]]] = {y: [] for y in languages}
    for i in rng.permutation(len(pairs)):
        own[pairs[i][1]].append(pairs[i])
    # A tenth of each language, so that none is held back as a whole.
    held = [x for group in own.values() for x in group[:len(group) // 10]]
    seen = [x for group in own.values() for x in group[len(group) // 10:]]
    typical = len(pairs) / len(languages)
    snippets = {y: 2 * int(np.clip(typical / len(group) / 2, 1, REPEATS)) for y, group in own.items()}
    examples = [(np.unique(subwords(x), return_counts=True), languages.index(y))
                for t, y in seen for x in (t, *(_snippet(t, rng) for _ in range(snippets[y]))) if has_letter(x)]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    # Few texts are seen more often, so that small sets are learned as well.
    epochs = max(3, -(-steps * BATCH // len(examples)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in np.array_split(rng.permutation(len(examples)), max(1, len(examples) // BATCH)):
            ids = np.concatenate([examples[i][0][0] for i in at])
            share = np.concatenate([examples[i][0][1] / examples[i][0][1].sum() for i in at])
            starts = np.cumsum([0] + [len(examples[i][0][0]) for i in at])[:-1]
            row = np.repeat(np.arange(len(at)), np.diff(np.append(starts, len(ids))))
            hidden = np.add.reduceat(embeddings[ids] * share[:, None], starts)
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(at)), [examples[i][1] for i in at]] -= 1
            error /= len(at)
            back = error @ weights.T
            weights -= step / 40 * hidden.T @ error
            bias -= step / 40 * error.sum(0)
            for d in range(DIMENSIONS):
                embeddings[:, d] -= step * np.bincount(ids, share * back[row, d], BUCKETS)
    model = Model(languages, (embeddings @ weights).astype("float32"), bias)
    return _calibrated(model, held, rng)


def _calibrated(model: Model, held: list[tuple[str, str]], rng: np.random.Generator) -> Model:
    """Choose the sharpness that makes held-back texts likeliest, then the rejection threshold."""
    if not held:
        return model
    logits = np.array([model.logits(x) for t, _ in held for x in (t, _snippet(t, rng))])
    truth = np.repeat([model.languages.index(y) for _, y in held], 2)
    rows = np.arange(len(truth))
    loss = {s: -np.log(_softmax(logits * s)[rows, truth] + 1e-12).mean() for s in np.geomspace(0.1, 20, 40)}
    model.sharpness = float(min(loss, key=loss.get))
    whole = _softmax(logits[::2] * model.sharpness).max(1)
    # Never reject what is likelier right than wrong.
    model.threshold = float(min(0.5, np.quantile(whole, FALSE_REJECTS)))
    return model


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> Model:
    """Train on about ``rows`` labelled texts, drawn by a hash of the text and so the same on each run.

    Every language has its own share of the sample, however rare it is among
    all texts: what is learned does not depend on the size of the table.
    """
    known = (labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
             .select(F.xxhash64(text).alias("hash"), F.col(text).alias("text"), F.col(lang).alias("lang")))
    found = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()
    each = max(LEAST_ROWS, rows // max(1, len(found)))
    # The cut on the hash is made in the tasks: only the sample itself reaches the driver.
    cuts = [(r.lang, min(int(-(1 << 63) + min(1.0, each / r.n) * ((1 << 64) - 1)), (1 << 63) - 1)) for r in found]
    limits = labelled.sparkSession.createDataFrame(cuts, "lang string, cut long")
    sample = known.join(F.broadcast(limits), "lang").where("hash <= cut").select("hash", "text", "lang").distinct().toPandas()
    sample = sample.sort_values(["hash", "lang"])
    return train(sample["text"].tolist(), sample["lang"].tolist())


PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])


def identify(docs: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """Add each whole text's language, calibrated score and rejection.

    A null text or one without letters is ``und`` with score 0 and rejected.
    """

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])
        found["rejected"] = (found["lang_pred"] == UNKNOWN) | (found["score"] < model.threshold)
        return found

    return docs.withColumn(into, predict(F.col(text)))
