"""Predicts the language of texts.

The model averages the embeddings of a text's hashed subwords and puts a linear softmax on
top, trained by stochastic gradient descent. Since both parts are linear, their product is
one row of scores per subword bucket, so that a prediction is a sum of table rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.repeats import _steps

UNKNOWN = "und"
#: Subwords are stretches of so many bytes of the text in lower case; each is hashed.
LENGTHS = (3, 4)
BUCKETS = 1 << 16
_PAD = b"\0" * max(LENGTHS)
_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class LanguageModel:
    """``scores[k]``: each bucket's share in language k. A text's confidence is that of the
    softmax at ``temperature``; below ``min_confidence`` the text is rejected."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.5
    info: dict = field(default_factory=dict)

    def logits(self, texts: list[bytes]) -> np.ndarray:
        grams, begin, n = _subwords(texts)
        found = np.stack([np.add.reduceat(s[grams], begin) for s in self.scores], axis=1)
        return found / n[:, None] + self.bias

    def confidence(self, logits: np.ndarray) -> np.ndarray:
        z = np.exp((logits - logits.max(axis=1, keepdims=True)) / self.temperature)
        return z / z.sum(axis=1, keepdims=True)


def _subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all subwords, where those of each text begin, and how many they are."""
    texts = [t.lower() or b" " for t in texts]
    data = np.frombuffer(_PAD.join(texts) + _PAD, np.uint8).astype(np.uint32)
    size = np.array([len(t) for t in texts])
    begin = np.append(0, np.cumsum(size + len(_PAD)))[:-1]
    value, grams = np.zeros(len(data) - len(_PAD), np.uint32), []
    for k in range(max(LENGTHS)):
        value = value * np.uint32(0x01000193) + data[k:len(data) - len(_PAD) + k] + np.uint32(1)
        if k + 1 in LENGTHS:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            grams.append((mixed >> np.uint32(16)).astype(np.uint16))
    # Each text's subwords of all lengths stand together; so do the few in the padding.
    return np.stack(grams, axis=1).ravel(), begin * len(LENGTHS), (size + len(_PAD)) * len(LENGTHS)


def _has_letter(text: bytes) -> bool:
    return bool(_LETTER.search(text)) or (not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace"))))


def _trained(rows: list, dims: int, epochs: int, seed: int) -> LanguageModel:
    rng = np.random.default_rng(seed)
    languages = sorted({r.lang for r in rows})
    data = [(np.frombuffer(r.buckets, np.uint16), np.frombuffer(r.weights, np.float32), languages.index(r.lang)) for r in rows]
    rng.shuffle(data)
    apart = len(data) // 5  # for the calibration
    held, data = data[:apart], data[apart:]
    embedding = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    weights, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for k in rng.permutation(len(data)):
            at, share, lang = data[k]
            mean = share @ embedding[at]
            z = mean @ weights + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[lang] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            embedding[at] -= 20 * rate * np.outer(share, back)
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ weights).T), bias)
    if held:
        logits = np.array([share @ model.scores[:, at].T + bias for at, share, _ in held])
        truth = np.array([lang for *_, lang in held])
        loss = {}
        for t in 2.0 ** np.arange(-3, 6, 0.5):
            model.temperature = float(t)
            loss[float(t)] = -np.log(np.maximum(model.confidence(logits)[np.arange(len(truth)), truth], 1e-9)).mean()
        model.temperature = min(loss, key=loss.get)
        model.info = {"accuracy": float((logits.argmax(axis=1) == truth).mean()), "texts": len(rows)}
    return model


def train(labelled: DataFrame, per_language: int = 500, dims: int = 16, epochs: int = 6, seed: int = 7) -> LanguageModel | None:
    """Fit a model to ``labelled`` (doc_id, text, lang); rows with a null are left out. It
    learns from a sample of about ``per_language`` texts of each language, drawn by a hash
    of doc_id, of which the driver gets the bucket shares. None if there is no such row."""
    rows = labelled.select("doc_id", "text", "lang").na.drop()
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], per_language / r["count"])])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)

    def features(batches):
        for batch in batches:
            out = []
            for _, texts in _steps(batch):
                grams, begin, n = _subwords(texts)
                for a, k in zip(begin, n):
                    at, count = np.unique(grams[a:a + k], return_counts=True)
                    out.append((at.tobytes(), (count / k).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), *(pa.array([x[k] for x in out], pa.binary()) for k in (0, 1))],
                                             ["lang", "buckets", "weights"])

    sample = rows.where(drawn < share[F.col("lang")]).select("text", "lang").mapInArrow(features, "lang string, buckets binary, weights binary")
    sample = sorted(sample.limit(2 * per_language * len(sizes)).collect(), key=lambda r: (r.lang, r.buckets, r.weights))
    return _trained(sample, dims, epochs, seed) if sample else None


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` with lang_pred, score (the confidence, 0 to 1) and rejected.
    A null text and one without a letter of any script are ``und``, with score 0, and
    rejected; so is every text if there is no model."""
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names, schema = docs.columns, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")).schema

    def run(batches):
        m = shared.value
        for batch in batches:
            best, sure, letters = [], [], []
            for _, texts in _steps(batch):
                logits = m.logits(texts)
                best.append(logits.argmax(axis=1))
                sure.append(m.confidence(logits).max(axis=1))
                letters += map(_has_letter, texts)
            best, sure = (np.concatenate(x) if x else np.empty(0) for x in (best, sure))
            known = np.array(letters, bool)
            langs = [m.languages[int(k)] if ok else UNKNOWN for k, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(np.where(known, sure, 0.0), pa.float64()),
                 pa.array(~known | (sure < m.min_confidence), pa.bool_())], [*names, "lang_pred", "score", "rejected"])
    return docs.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
