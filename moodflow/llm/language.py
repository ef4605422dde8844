"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its subwords (runs of three and four bytes inside a word,
its ends included), which are found by hash. A linear softmax over that average gives a probability
for each language. As both steps are linear, a trained model folds into one score for each subword
and language, and a whole text costs one look-up for each of its subwords.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZES = (3, 4)
DIMENSIONS = 16
#: Bytes of a text looked at together.
SLICE = 1 << 18

_SPACE = 32
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8)


def subwords(text: bytes):
    """Yield the buckets of a lower-cased text's subwords, a slice of the text at a time."""
    letters = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    for start in range(0, len(letters), SLICE):
        piece = letters[start:start + SLICE + max(SIZES) - 1]
        inside = piece != _SPACE
        for size in SIZES:
            count = min(SLICE, len(piece) - size + 1)
            if count <= 0:
                continue
            code, whole = piece[:count].astype(np.uint32), np.ones(count, bool)
            for k in range(1, size):
                code |= piece[k:k + count].astype(np.uint32) << np.uint32(8 * k)
                if k < size - 1:
                    whole &= inside[k:k + count]
            yield (code[whole] * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Scores of each subword for each language; ``least`` is the probability below which a text is rejected."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    least: float

    def probabilities(self, text: bytes) -> np.ndarray:
        """The probability of each language for a lower-cased text."""
        total, count = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.scores.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return _softmax(total / max(count, 1) + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _counted(batches):
    """The distinct subwords of each text, so that a row stays small however long its text is."""
    for batch in batches:
        found = [np.unique(np.concatenate([*subwords(t.as_py()), np.zeros(0, np.uint32)]), return_counts=True)
                 for t in batch["text"].cast(pa.binary())]
        yield pa.record_batch({"lang": batch["lang"],
                               "buckets": pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                               "counts": pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))})


def fit_languages(docs: DataFrame, per_language: int = 600, epochs: int = 8, reject: float = 0.001) -> LanguageModel:
    """Learn the languages of ``docs`` (doc_id, text, lang).

    Trains on a sample of about ``per_language`` texts of each language, chosen by a hash of the
    doc_id. A fifth of it is held back: on that part the probabilities are calibrated with one
    temperature, and the rejection threshold is set so that a share of ``reject`` of the texts fall
    below it, but never above a half. Rows that lack a doc_id, a text or a language are left out.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"), "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    part = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = docs.where(place < part[F.col("lang")])
    rows = sample.mapInArrow(_counted, "lang string, buckets array<int>, counts array<int>").toArrow()

    languages = sorted(sizes)
    texts = [(b.values.to_numpy(), (c.values.to_numpy() / c.values.to_numpy().sum()).astype(np.float32), languages.index(lang))
             for b, c, lang in zip(rows["buckets"], rows["counts"], rows["lang"].to_pylist()) if len(b)]
    rng = np.random.default_rng(5)
    texts = [texts[k] for k in rng.permutation(len(texts))]
    held, texts = texts[: len(texts) // 5], texts[len(texts) // 5:]

    embeddings = rng.normal(0, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for k in rng.permutation(len(texts)):
            buckets, shares, language = texts[k]
            average = shares @ embeddings[buckets]
            error = _softmax(average @ weights + bias)
            error[language] -= 1
            back = weights @ error
            weights -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            embeddings[buckets] -= rate * np.outer(shares, back)
    scores = embeddings @ weights

    least = 0.0
    if held:
        logits = np.array([shares @ scores[buckets] + bias for buckets, shares, _ in held])
        truth = (np.arange(len(held)), np.array([language for *_, language in held]))
        warmth = min(np.geomspace(0.25, 8, 21), key=lambda t: -np.log(_softmax(logits * t)[truth] + 1e-12).sum())
        scores, bias = scores * warmth, bias * warmth
        least = min(0.5, float(np.quantile(_softmax(logits * warmth).max(axis=1), reject)))
    return LanguageModel(languages, scores.astype(np.float32), bias, least)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each text: (doc_id, lang_pred, score, accepted).

    ``score`` is the calibrated probability of the language. A text is not ``accepted`` if that is
    below the model's threshold. A text that is null or has no letter is ``und``, with score 0, and
    not accepted; so is every text if the model has no languages. Each row gives one row.
    """
    def predict(batches):
        for batch in batches:
            names, scores = [], []
            for text in batch["text"].cast(pa.binary()):
                found = model.probabilities(text.as_py()) if text.is_valid and model.languages else np.zeros(0)
                names.append(model.languages[found.argmax()] if len(found) else "und")
                scores.append(float(found.max()) if len(found) else 0.0)
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(scores, pa.float64()),
                                   "accepted": pa.array([n != "und" and s >= model.least for n, s in zip(names, scores)], pa.bool_())})

    text = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is accepted by ``predict_language``, with all their columns."""
    def keep(batches):
        for batch in batches:
            kept = [t.is_valid and bool(model.languages) and model.probabilities(t.as_py()).max() >= model.least
                    for t in batch["text"].cast(pa.binary())]
            yield batch.select(["row"]).filter(pa.array(kept, pa.bool_()))

    rows = docs.select(F.struct("*").alias("row"), F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).alias("text"))
    return rows.mapInArrow(keep, rows.select("row").schema).select("row.*")
