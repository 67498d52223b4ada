"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Longest n-gram, number of hashed features, and characters hashed together.
ORDERS, FEATURES, PART = 3, 1 << 15, 1 << 18
#: Rows that learn weights together, and those of them held in memory at once.
PART_ROWS, TOGETHER = 5000, 500
#: Rows that a language needs before some are held back from learning.
LEAST_ROWS = 20
#: Weights are added up in steps of 1 / UNIT.
UNIT = 1 << 24

_NOT_LETTERS = regex.compile(r"\P{L}+")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of the whole text, and how often each occurs.

    Only letters count, in lower case, with one space between words. Nothing is
    returned for null and for texts without letters."""
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not letters:
        return np.zeros(0, np.int64), np.zeros(0)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(codes), PART):
        part = codes[start : start + PART + ORDERS - 1].astype(np.uint64)
        value = np.zeros(len(part), np.uint64)
        for n in range(ORDERS):
            value = (value[: len(part) - n] + part[n:] + np.uint64(1)) * _FACTORS[n]
            value ^= value >> np.uint64(29)
            counts += np.bincount((value[:PART] % np.uint64(FEATURES)).view(np.int64), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """TF-IDF features of unit length."""
        found, counts = ngram_counts(text)
        values = (1 + np.log(counts)) * self.rarity[found] if len(found) else counts
        return found, values / (np.linalg.norm(values) or 1.0)

    def probabilities(self, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(self.weights[:, found] @ values / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def inverse_frequency(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature, over all rows of `texts`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found, _ = ngram_counts(text.as_py())
                seen[found] += 1
                rows += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1)), pa.array(np.append(seen[found], rows))], ["feature", "n"]
        )

    totals = texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    frequency = dict(zip(totals["feature"], totals["n"]))
    rows = frequency.pop(-1, 0)
    seen = np.zeros(FEATURES)
    seen[list(frequency)] = list(frequency.values())
    return np.log((1 + rows) / (1 + seen)) + 1


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          passes: int = 5, l1: float = 1e-4, l2: float = 1e-4, rate: float = 0.5) -> LanguageModel:
    """Fit on all rows of `labelled` with a text and a language.

    A hash deals the rows into parts of about PART_ROWS. Each part learns
    weights of its own, and the model has their mean, so that only weights
    reach the Spark driver. A fifth of the rows sets the temperature instead."""
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(key), F.col(text), F.lit("language")).alias("draw")
    )
    held_back = F.pmod("draw", F.lit(5)) == 0
    counts = {(r.lang, r.held_back): r["count"] for r in usable.groupBy("lang", held_back.alias("held_back")).count().collect()}
    languages = sorted({name for name, _ in counts})
    model = LanguageModel(languages, inverse_frequency(usable.select("text")), np.zeros((len(languages), FEATURES)))
    if len(languages) < 2:
        return model
    # A language with few rows can't spare any.
    scarce = [name for name in languages if counts.get((name, False), 0) < LEAST_ROWS]
    learned = usable.where(~held_back | F.col("lang").isin(scarce))
    parts = -(-sum(counts.values()) // PART_ROWS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, rows = Learner(len(languages), l1, l2, rate), 0
        for examples in _examples(batches, model):
            rows += len(examples)
            for _ in range(passes):
                learner.learn(examples)
        # Whole numbers, so that the order of addition doesn't matter.
        units = np.round(learner.weights().ravel() * rows * UNIT).astype(np.int64)
        found = np.flatnonzero(units)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(units[found], rows))], ["place", "n"])

    dealt = learned.repartition(parts, "draw").sortWithinPartitions("draw", "lang").select("text", "lang")
    totals = dealt.mapInArrow(learn, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    places, sums = totals["place"].to_numpy(), totals["n"].to_numpy()
    weights = np.zeros(len(languages) * FEATURES)
    weights[places[places >= 0]] = sums[places >= 0] / UNIT / max(1, sums[places < 0].sum())
    fitted = replace(model, weights=weights.reshape(len(languages), FEATURES))
    return replace(fitted, temperature=calibrate(fitted, usable.where(held_back).select("text", "lang")))


def _examples(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[list]:
    """(features, values, language's place) of the rows with letters, some at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            rows = [(*model.features(t.as_py()), model.languages.index(n.as_py())) for t, n in zip(part.column("text"), part.column("lang"))]
            yield [row for row in rows if len(row[0])]


class Learner:
    """Multinomial logistic regression that follows the regularized leader: it
    learns one example at a time, with a step size for each weight. The
    elastic-net penalties keep the weights of uninformative features at zero."""

    def __init__(self, classes: int, l1: float, l2: float, rate: float):
        self.l1, self.l2, self.rate = l1, l2, rate
        self.pull, self.squares = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def _leader(self, pull: np.ndarray, roots: np.ndarray) -> np.ndarray:
        shrunk = pull - np.clip(pull, -self.l1, self.l1)
        return -shrunk / ((1.0 + roots) / self.rate + self.l2)

    def weights(self) -> np.ndarray:
        return self._leader(self.pull, np.sqrt(self.squares))

    def learn(self, examples: list) -> None:
        for found, values, label in examples:
            pull, squares = self.pull[:, found], self.squares[:, found]
            roots = np.sqrt(squares)
            weights = self._leader(pull, roots)
            error = softmax(weights @ values)
            error[label] -= 1
            gradient = error[:, None] * values
            grown = squares + gradient**2
            self.pull[:, found] = pull + gradient - (np.sqrt(grown) - roots) / self.rate * weights
            self.squares[:, found] = grown


def calibrate(model: LanguageModel, held_back: DataFrame) -> float:
    """The temperature at which the held-back rows' languages are likeliest."""
    temperatures = np.geomspace(0.02, 20, 200)

    def lose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(temperatures))
        for examples in _examples(batches, model):
            for found, values, label in examples:
                scores = model.weights[:, found] @ values
                losses -= np.log(softmax(scores / temperatures[:, None])[:, label] + 1e-12)
        yield pa.RecordBatch.from_arrays([pa.array([losses], pa.list_(pa.float64()))], ["losses"])

    losses = np.sum([r.losses for r in held_back.mapInArrow(lose, "losses array<double>").collect()], axis=0)
    return float(temperatures[int(np.argmin(losses))]) if np.any(losses) else 1.0


def has_letters(text: Column | str) -> Column:
    """Whether a text has letters, as the n-grams count them; false for null."""

    @F.arrow_udf("boolean")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([bool(_NOT_LETTERS.sub("", t.as_py() or "")) for t in texts], pa.bool_())

    return of(text)


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct (lang, score): the likeliest language and its probability; `und`
    and 0 for a null text, one without letters, or a model without languages."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for value in texts:
            found, values = model.features(value.as_py())
            if len(found) and model.languages:
                chances = model.probabilities(found, values)
                names.append(model.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            else:
                names.append(UNDETERMINED)
                scores.append(0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return of(text)
