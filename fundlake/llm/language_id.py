"""Language identification with error-correcting output codes.

Every language gets a codeword of plus and minus ones. One linear classifier
per bit, over hashed byte n-grams of the folded text, predicts that bit for a
text. Decoding compares the margins with each codeword: a bit that disagrees
costs an exponential loss, weighted by how reliable its classifier was in
cross-validation, and the cheapest codeword names the language. When the
runner-up is almost as cheap, the text is flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled rows
(``SAMPLE_ROWS``); each row counts with its whole text. Prediction sums
one weight per n-gram, so time is linear and memory small for texts of any length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.common import unused_name, whole_text

# Rows to fit on, shared evenly by the languages, but at least so many of each.
SAMPLE_ROWS = 800
LEAST_ROWS = 20
BUCKETS = 1 << 14
GRAMS = (2, 3, 4)
RIDGE = 0.05
FOLDS = 5
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"
PIECE_BYTES = 1 << 20


def code_matrix(n: int) -> np.ndarray:
    """Codewords (n x bits) of +1 and -1, all different, no bit constant.

    Up to 6 languages: every way to split them in two. More: random words of
    about 10 log2(n) bits, the draw with the largest smallest distance of 20.
    """
    if n <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, np.float64).reshape(-1, n).T
    random, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(n)))
    draws = (np.where(random.random((n, bits)) < 0.5, -1.0, 1.0) for _ in range(20))
    return max(draws, key=lambda m: np.min(bits - (m @ m.T) + 2 * bits * np.eye(n)))


def _gram_counts(text: bytes) -> np.ndarray:
    """How many n-grams of the text, with a space at both ends, fall in each bucket."""
    data, counts = np.frombuffer(b" " + text + b" ", np.uint8), np.zeros(BUCKETS)
    for at in range(0, len(data), PIECE_BYTES):
        # A piece holds the n-grams that start in it, and so runs on into the next one.
        piece = data[at : at + PIECE_BYTES + max(GRAMS) - 1]
        value = np.zeros(min(PIECE_BYTES, len(data) - at), np.uint32)
        for k in range(max(GRAMS)):
            value = value[: len(piece) - k]
            value = (value ^ piece[k : k + len(value)]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            if k + 1 in GRAMS:
                counts += np.bincount(value & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


def profile(text: bytes) -> np.ndarray:
    """Shares of the n-gram buckets in a text."""
    counts = _gram_counts(text)
    return counts / max(1.0, counts.sum())


@dataclass(frozen=True)
class LanguageModel:
    """Weights per n-gram bucket and bit, offsets and reliabilities per bit, and the codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    reliability: np.ndarray

    def margins(self, text: bytes) -> np.ndarray:
        """The bit classifiers' outputs for a folded text."""
        return profile(text) @ self.weights + self.offset

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """The language with the nearest codeword, and its share of the belief (0 to 1)."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        loss = np.exp(-np.clip(margins, -3, 3) * self.codes) @ self.reliability
        belief = np.exp(-6 * (loss - loss.min()) / self.reliability.sum())
        best = int(np.argmin(loss))
        return self.languages[best], float(belief[best] / belief.sum())


def fit(texts: list[np.ndarray], labels: list[str]) -> LanguageModel:
    """Fit from text profiles. Each bit is a ridge regression on its +1 / -1 targets."""
    languages = sorted(set(labels))
    codes = code_matrix(len(languages))
    x, y = np.stack(texts).astype(np.float32), codes[[languages.index(label) for label in labels]]
    mean = x.mean(axis=0)
    scale = 1 / np.sqrt(mean + np.float32(1e-6))  # rare n-grams tell as much as frequent ones
    x -= mean
    x *= scale
    gram = (x @ x.T).astype(np.float64)

    def solve(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients of the rows, and the offset."""
        own, middle = gram[np.ix_(rows, rows)], y[rows].mean(axis=0)
        ridge = max(RIDGE * np.trace(own) / len(rows), 1e-9)
        return np.linalg.solve(own + ridge * np.eye(len(rows)), y[rows] - middle), middle

    fold = np.arange(len(x)) % FOLDS
    right = np.zeros(codes.shape[1])
    if len(x) >= 2 * FOLDS:
        for k in range(FOLDS):
            rows, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            parts, middle = solve(rows)
            right += ((gram[np.ix_(held, rows)] @ parts + middle) * y[held] > 0).sum(axis=0)
    reliability = np.log((right + 1) / (len(x) - right + 1)) if right.any() else np.ones(codes.shape[1])
    parts, middle = solve(np.arange(len(x)))
    weights = (x.T @ parts) * scale[:, None]
    return LanguageModel(languages, codes, weights, middle - mean @ weights, np.maximum(reliability, 0.01))


def _folded(text: Column) -> Column:
    return F.lower(whole_text(text))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on about ``sample_rows`` rows, chosen by a hash of their key and text, as many of each language.

    Rows with a null language or without letters are left out; without any row
    there is no model (None). The texts become fixed-size profiles on the
    executors, so what reaches the driver is bounded too.
    """
    usable = labelled.select(F.col(lang).alias("lang"), F.xxhash64(F.col(key), F.col(text)).alias("h"), F.col(text).alias("text"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    per_language = max(LEAST_ROWS, sample_rows // len(counts))
    # Thin out before ranking: about twice as many rows as needed are left of each language.
    shares = F.create_map(*[F.lit(v) for lang_, n in counts.items() for v in (lang_, min(1.0, 2.0 * per_language / n + 20.0 / n))])
    thinned = usable.where(F.pmod("h", F.lit(1 << 20)) < F.element_at(shares, F.col("lang")) * (1 << 20))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    sample = thinned.withColumn("rank", rank).where(F.col("rank") <= per_language).select("lang", _folded(F.col("text")).alias("text"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = profile(batch.column(1)[at].as_py().encode()).astype(np.float32).tobytes()
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 1), pa.array([row], pa.binary())], names=["lang", "profile"])

    rows = sorted((r["lang"], bytes(r["profile"])) for r in sample.mapInArrow(profiles, "lang string, profile binary").collect())
    # Deal the languages evenly to the folds of the cross-validation.
    return fit([np.frombuffer(p, np.float32) for _, p in rows], [label for label, _ in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` without the text, with a struct ``language``: lang_pred, score and ambiguous.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if there is no model. A column already called ``language`` is replaced.
    """
    kept = [c for c in docs.columns if c != text and c.lower() != "language"]
    body = unused_name(docs, "body_")
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.when(F.col(text).rlike(r"\p{L}"), _folded(F.col(text))).alias(body))
    schema = source.drop(body).withColumn("language", F.lit(None).cast("struct<lang_pred:string,score:double,ambiguous:boolean>")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            names, scores = [], []
            for value in batch.column(len(kept)):
                known = own is not None and value.is_valid
                name, score = own.decode(own.margins(value.as_py().encode())) if known else (UNKNOWN, 0.0)
                names.append(name)
                scores.append(score)
            unsure = pa.array([s < AMBIGUOUS_BELOW for s in scores], pa.bool_())
            language = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), unsure], names=["lang_pred", "score", "ambiguous"])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], language], names=[*kept, "language"])

    return source.mapInArrow(run, schema)
