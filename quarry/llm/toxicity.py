"""Severity of toxic text by cumulative-link ordinal regression.

Grades are ordered, so one set of weights serves all thresholds: a text's score is the
sum of its features' weights, and the chance that its grade lies above k falls with the
distance of the score below threshold k.  The sum of those chances is the expected severity.
Features are whole words and, marked as such, the beginnings of longer ones, which inflected and compound forms
share.  Scripts written without spaces give all sequences of two to four characters, and in very long runs of other
letters the known words are looked for at every place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Labelled texts that a model is fitted on, at most.
MAX_LABELLED = 20_000
#: A feature enters the fit if it stands in this many labelled texts, and if chance alone would tie it to the grade as
#: closely as it is in one case of a hundred (chi-squared, one degree of freedom).  The penalty chooses among these.
MIN_TEXTS, MIN_SURPRISE = 3, 6.63
#: Features counted in a task before they are handed on.
COUNTED = 200_000
#: Price of a weight's size in the fit.
PENALTY = 2e-4
#: Texts turned into Python strings at once.
ROWS = 500
#: Expected severity from which a text is rejected, in grades.
REJECT = 0.5

#: Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_RUN = re.compile(f"[{_SPACELESS}]+")
_WORD = re.compile(f"[^\\W{_SPACELESS}]+")
BEGINNINGS = (5, 6, 7)
#: Longer words are taken for several written as one.
LONG_WORD = 24
#: Lengths of the words looked for in them.
INNER = range(5, 13)


def text_features(text: str | None, known: Container[str] | None = None) -> set[str]:
    """The features of the whole text, lower-cased; only those in ``known`` if it is given.

    A word gives itself and, with a hyphen after them, its first five, six and seven letters.  Shorter words
    therefore share nothing with longer ones that begin like them.  Words inside very long ones are found only
    if ``known``.
    """
    lowered = (text or "").lower()
    words = set(_WORD.findall(lowered))
    found = words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in BEGINNINGS))
    if known is not None:
        found = {f for f in found if f in known}
        for word in words:
            if len(word) > LONG_WORD:
                inner = {w for n in INNER for i in range(len(word) - n + 1) if (w := word[i : i + n]) in known}
                found |= inner
                found.update(f for w in inner for n in BEGINNINGS if len(w) >= n and (f := w[:n] + "-") in known)
    for run in set(_RUN.findall(lowered)):
        for n in (2, 3, 4):
            grams = (run[i : i + n] for i in range(len(run) - n + 1))
            found.update(grams if known is None else (g for g in grams if g in known))
    return found


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature and ascending thresholds; grades run from 0 to the number of thresholds."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """Expected grade of ``text``; 0 for a text without words."""
        if not text or not re.search(r"\w", text):
            return 0.0
        score = sum(sorted(self.weights[f] for f in text_features(text, self.weights)))
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -500, 500))) for t in self.thresholds))


def fit_ordinal(
    starts: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int, penalty: float = PENALTY, steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the proportional-odds model, with an L1 penalty on weights.

    Row i has the columns ``columns[starts[i]:starts[i + 1]]``.  Full-batch Adam steps, each followed
    by soft thresholding, so weights that do not pay for themselves are exactly 0.
    """
    rows = np.repeat(np.arange(len(grades)), np.diff(starts))
    levels = int(grades.max(initial=0))
    above = np.array([np.clip((grades > k).mean(), 1e-3, 1 - 1e-3) for k in range(levels)])
    thresholds = np.log((1 - above) / above)
    # Thresholds stay in order: the first is free, the others are positive gaps.
    free = np.concatenate([thresholds[:1], np.log(np.maximum(np.diff(thresholds), 1e-3))])
    state = np.concatenate([np.zeros(n_columns), free])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        gaps = np.exp(state[n_columns + 1 :])
        cuts = state[n_columns] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, state[columns], len(grades))
        over = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -30, 30)))  # P(grade > k)
        edge = np.hstack([np.ones((len(grades), 1)), over, np.zeros((len(grades), 1))])
        at = np.arange(len(grades))
        upper, lower = edge[at, grades], edge[at, grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        pull_up, pull_down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = -(pull_up - pull_down) / len(grades)  # of the loss, by score
        by_cut = np.zeros((len(grades), levels + 2))
        by_cut[at, grades] = pull_up
        by_cut[at, grades + 1] -= pull_down
        cut_slope = by_cut[:, 1:-1].sum(0) / len(grades)
        later = np.cumsum(cut_slope[::-1])[::-1]
        gradient = np.concatenate(
            [np.bincount(columns, slope[rows], n_columns), later[:1], later[1:] * gaps]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        rate = 0.1 / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        state = state - rate * mean / (1 - 0.9**step)
        limit = np.minimum(rate[:n_columns] * penalty, 0.5)
        state[:n_columns] = np.sign(state[:n_columns]) * np.maximum(np.abs(state[:n_columns]) - limit, 0)
    return state[:n_columns], state[n_columns] + np.concatenate([[0.0], np.cumsum(np.exp(state[n_columns + 1 :]))])


def labelled_texts(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """doc_id, text and grade of those labelled documents that :func:`fit_toxicity` takes.

    ``labels`` has doc_id and grade.  The rows are chosen by their ids alone, so no text is shuffled; the
    broadcast side has at most ``max_labelled`` rows.
    """
    graded = labels.where("grade IS NOT NULL").select("doc_id", "grade")
    known = documents.select("doc_id").join(graded, "doc_id").distinct()
    chosen = written(known.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_labelled), "labelled-ids")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_toxicity(labelled: DataFrame, max_labelled: int = MAX_LABELLED, penalty: float = PENALTY) -> OrdinalModel:
    """Fits a model on ``labelled`` (doc_id, text, grade from 0).

    With more than ``max_labelled`` rows, those with the smallest hashes of doc_id are used.  All features that
    stand in ``MIN_TEXTS`` of these texts and are tied to the grade enter the fit.  Rows with a null grade are
    left out.  Without two different grades the model gives the one grade to all.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("grade IS NOT NULL").select("doc_id", "text", F.col("grade").cast("int").alias("grade"))
    sample = written(
        known.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(max_labelled).repartition(16, "doc_id"), "labelled"
    )
    total = sample.agg(F.count(F.lit(1)).alias("n"), F.avg("grade").alias("mean"), F.var_pop("grade").alias("var")).first()
    if not total["n"] or not total["var"]:
        return OrdinalModel({}, (-500.0,) * int(total["mean"] or 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        graded: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            names = list(seen)
            columns = [pa.array([counts[f] for f in names], pa.int64()) for counts in (seen, graded)]
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *columns], ["feature", "n", "grades"])

        for batch in batches:
            for text, grade in zip(batch.column("text").to_pylist(), batch.column("grade").to_pylist(), strict=True):
                found = text_features(text)
                seen.update(found)
                if grade:
                    graded.update(dict.fromkeys(found, grade))
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
                    graded.clear()
        yield counted()

    n = F.col("n")
    surprise = F.pow(F.col("grades") - n * total["mean"], 2) / (n * (1 - n / (total["n"] + 1)) * total["var"])
    chosen = (
        sample.mapInArrow(count, "feature string, n bigint, grades bigint")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("grades").alias("grades"))
        .where((n >= MIN_TEXTS) & (surprise >= MIN_SURPRISE))
        .orderBy("feature")
        .collect()
    )
    index = {row["feature"]: i for i, row in enumerate(chosen)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(index[f] for f in text_features(t, index)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.list_(pa.int32()))], ["grade", "features"])

    rows = sample.orderBy("doc_id", F.xxhash64("text")).mapInArrow(number, "grade int, features array<int>").toArrow()
    features = rows.column("features").combine_chunks()
    starts = np.concatenate([[0], np.cumsum(features.value_lengths().to_numpy())]).astype(np.int64)
    weights, thresholds = fit_ordinal(
        starts, features.flatten().to_numpy(), rows.column("grade").to_numpy(), len(index), penalty
    )
    return OrdinalModel({f: float(weights[i]) for f, i in index.items() if weights[i]}, tuple(map(float, thresholds)))


def score_toxicity(documents: DataFrame, model: OrdinalModel, output: str = "severity") -> DataFrame:
    """``documents`` plus the expected severity of ``text`` in ``output``; a null text counts as empty.

    A column already called ``output`` is replaced.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c != output]
    frame = documents.select(*(f"`{c}`" for c in kept))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, whole.num_rows, ROWS)):
            severity = [model.severity(text) for text in batch.column(kept.index("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(severity, pa.float64())], [*kept, output])

    return frame.mapInArrow(score, f"{schema}, `{output}` double")


def labelled_toxicity(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """The model for the labelled documents of ``data_dir``, whose grades are 0 and 1."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return fit_toxicity(labelled_texts(read_table(spark, data_dir, "documents"), labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected severity, and whether it is rejected as toxic."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, labelled_toxicity(spark, data_dir))
    return scored.select("doc_id", "severity", (F.col("severity") >= REJECT).alias("toxic"))
