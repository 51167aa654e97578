"""Text quality scores from naive Bayes support vectors over words and n-grams of word forms.

A word's form keeps its punctuation and folds runs of capitals, small letters
and digits into one sign each; a word equal to the one before it has a form of
its own.  N-grams of forms show shouting, symbol noise, tables and stuttering in
any language; the words themselves, ignoring case, show what a text is about.
Each feature present counts as the log of its rate in good texts over its rate
in bad ones, and a linear hinge-loss model is fitted on these by dual coordinate
descent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.words import SpanHasher, Texts, mix, sliced, split_texts

# The upper half of the features are words, the lower half n-grams of forms.
FEATURE_BITS = 19
MAX_NGRAM = 3
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7

# Byte classes: capitals, small letters (with all non-ASCII letters), digits; other signs stay themselves.
_FORM = np.arange(256, dtype=np.uint8)
_FORM[ord("A") : ord("Z") + 1] = ord("A")
_FORM[ord("a") : ord("z") + 1] = ord("a")
_FORM[0x80:] = ord("a")
_FORM[ord("0") : ord("9") + 1] = ord("0")
_SAME_AS_BEFORE = np.uint64(0x5851F42D4C957F2D)


def form_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of words and n-grams as two arrays, ordered by text; features are FEATURE_BITS wide."""
    forms = _FORM[texts.data]
    keep = np.ones(len(forms), dtype=bool)
    keep[1:] = forms[1:] != forms[:-1]
    keep[texts.starts] = True
    place = np.zeros(len(forms) + 1, dtype=np.int64)
    np.cumsum(keep, out=place[1:])
    units = SpanHasher(forms[keep])(place[texts.starts], place[texts.ends])
    owner = texts.owner
    words = texts.hasher(lower=True)(texts.starts, texts.ends)
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    units[same] = _SAME_AS_BEFORE
    shift = np.uint64(65 - FEATURE_BITS)
    pair = lambda owner, features: owner.astype(np.uint64) << np.uint64(FEATURE_BITS) | features
    found, grams = [pair(owner, mix(words) >> shift | np.uint64(2 ** (FEATURE_BITS - 1)))], units
    for size in range(1, MAX_NGRAM + 1):
        if size > 1:
            grams = mix(grams[:-1] * np.uint64(3) + units[size - 1 :])
        inside = owner[: len(grams)] == owner[size - 1 :]
        found.append(pair(owner[: len(grams)][inside], grams[inside] >> shift))
        if len(grams) < 2:
            break
    pairs = np.unique(np.concatenate(found)).astype(np.int64)
    return pairs >> FEATURE_BITS, pairs & (2**FEATURE_BITS - 1)


@dataclass
class QualityModel:
    """Weights by n-gram, and the scale that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margins + self.bias) + self.shift, -30, 30)))


def _log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = np.full((2, 2**FEATURE_BITS), smoothing)
    for features, label in zip(rows, good):
        counts[int(label), features] += 1
    rates = counts / counts.sum(axis=1, keepdims=True)
    return np.log(rates[1] / rates[0])


def _fit_hinge(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: float, rounds: int):
    """Dual coordinate descent for the L2-regularised squared hinge loss; returns weights and bias."""
    weights, bias = np.zeros(len(values)), 0.0
    dual, diagonal = np.zeros(len(rows)), 0.5 / cost
    norms = np.array([values[r] @ values[r] + 1 for r in rows]) + diagonal
    random = np.random.default_rng(7)
    for _ in range(rounds):
        largest = 0.0
        for i in random.permutation(len(rows)):
            own, label = rows[i], labels[i]
            gradient = label * (weights[own] @ values[own] + bias) - 1 + diagonal * dual[i]
            changed = max(dual[i] - gradient / norms[i], 0.0)
            step = (changed - dual[i]) * label
            if step:
                weights[own] += step * values[own]
                bias += step
                largest = max(largest, abs(changed - dual[i]) * norms[i])
                dual[i] = changed
        if largest < 1e-3:
            break
    return weights, bias


def _fit_scale(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, by a few damped Newton steps."""
    # Targets just inside 0 and 1 keep the slope finite when the classes part cleanly.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    design, at = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(at @ design, -30, 30)))
        hessian = (design * (chance * (1 - chance))) @ design.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design @ (chance - target))
        at = at - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_rows(rows: list[np.ndarray], good: np.ndarray, cost: float = 0.1, rounds: int = 20) -> QualityModel:
    """Fit on rows of distinct n-grams.  With one class only, every text scores that class's share."""
    if not len(rows) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(rows) + 2)
        return QualityModel(np.zeros(2**FEATURE_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    labels = np.where(good, 1.0, -1.0)
    # Every fifth row sets the probability scale only, so that it is read off rows the model has not seen.
    aside = np.arange(len(rows)) % 5 == 4
    fitted = [r for r, out in zip(rows, aside) if not out]
    ratios = _log_count_ratios(fitted, good[~aside])
    weights, bias = _fit_hinge(fitted, ratios, labels[~aside], cost, rounds)
    weights *= ratios
    margins = np.array([weights[r].sum() for r in rows]) + bias
    scale = aside if good[aside].any() and not good[aside].all() else ~aside
    return QualityModel(weights, bias, *_fit_scale(margins[scale], good[scale]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    At most ``max_rows`` labelled rows take part, chosen by a hash of their id.
    Rows with a null id or label are left out.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            owner, features = form_ngrams(split_texts(batch.column("text")))
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            packed = features.astype("<i4")
            rows = [packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "grams"])

    # The chosen labels are bounded by max_rows, so they fit on every executor.
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = marked.mapInArrow(extract, "quality int, grams binary").toArrow()
    good = rows["quality"].to_numpy() == 1
    return fit_rows([np.frombuffer(g, dtype="<i4") for g in rows["grams"].to_pylist()], good)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) appended.

    Whole texts are scored; a null or empty one gets the model's base score.
    Columns of ``docs`` with these two names are replaced.  Nothing is shuffled.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("score", "predicted")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double", "predicted int"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in sliced(batches):
            owner, features = form_ngrams(split_texts(batch.column("text")))
            margins = np.bincount(owner, weights=fitted.weights[features], minlength=batch.num_rows)
            scores = fitted.score(margins)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"],
            )

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(score, schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the ids, by checksum, kept out of training to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2
