"""Text quality by Bradley-Terry ranking: scores learned from pairs of better and worse texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.llm.text_hashes import text_bytes, word_hashes
from vertexloom.session import read_table, stash

# Texts whose worth lies in one of so many steps of a unit are compared with others as a group.
STEPS = 16
# Learning ends once no weight changes by more.
LEAST_STEP = 1e-3
# The threshold's rank among n texts is right to n / RANKS_APART.
RANKS_APART = 100_000
# Scores from here on predict a good text.
THRESHOLD = 0.3

# Shares of the text's bytes that the score sees.
BYTE_CLASSES = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "stops": b".,;",
    "shouts": b"!?",
    "bars": b"|",
    "signs": b"#$%&*+=@^_~\\/<>[]{}",
    "spaces": b" \t\n\r",
    "foreign": range(128, 256),
}


def features(texts: pa.StringArray) -> np.ndarray:
    """One row for each whole text: shares of byte classes, repeated words, length.

    Shares enter as square roots, which tell small ones apart.  The empty text
    and null have zeros.
    """
    data, borders = text_bytes(texts)
    classes = np.zeros((256, len(BYTE_CLASSES)), bool)
    for i, members in enumerate(BYTE_CLASSES.values()):
        classes[list(members), i] = True
    found = np.zeros((len(texts), len(BYTE_CLASSES) + 4))
    for i, (start, end) in enumerate(zip(borders, borders[1:])):
        text = data[start:end]
        words = word_hashes(text)
        if len(words):
            shares = np.bincount(text, minlength=256) @ classes / len(text)
            repeats = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0
            found[i] = [*np.sqrt(shares), np.sqrt(repeats), len(np.unique(words)) / len(words), np.log(len(words)) / 10, 1]
    return found


def _moments(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the products of any two features, for texts of one kind and nearly one worth."""
    upper = np.triu_indices(len(weights) + 1)
    for batch in batches:
        rows = np.array(batch.column("features").to_pylist()).reshape(-1, len(weights))
        step = np.floor(rows @ weights * STEPS).clip(-1 << 20, 1 << 20).astype(np.int64)
        groups, own = np.unique(step * 2 + batch.column("quality").to_numpy(), return_inverse=True)
        rows = np.column_stack([np.ones(len(rows)), rows])
        sums = np.array([(rows[own == i].T @ rows[own == i])[upper] for i in range(len(groups))]).reshape(len(groups), -1)
        yield pa.RecordBatch.from_arrays([pa.array(groups), *map(pa.array, sums.T)], names=["group", *[f"m{i}" for i in range(sums.shape[1])]])


def learn_ranking(rows: DataFrame) -> tuple[np.ndarray, float]:
    """Weights of the features and the worth from which a text counts as good.

    ``rows`` has features and quality (1 good, 0 bad) of every labelled text and is read many times.
    In the Bradley-Terry model the chance that text a beats text b is
    1 / (1 + exp(worth(b) - worth(a))).  With worth linear in the features, that is
    logistic regression on feature differences, solved here by Newton's method over all pairs of a
    good and a bad text.  Texts whose worth differs by less than 1 / ``STEPS`` enter as a group with
    their mean worth, so a step takes one pass over the texts and not over their pairs.
    The threshold is the quantile of worth that cuts off as large a share as
    the labels call bad.
    """
    width = len(BYTE_CLASSES) + 4
    weights, penalty = np.zeros(width), 1e-4 * np.eye(width)
    upper = np.triu_indices(width + 1)
    names = [f"m{i}" for i in range(len(upper[0]))]
    schema = "group long, " + ", ".join(f"{name} double" for name in names)
    for _ in range(25):
        now = weights
        found = rows.mapInArrow(lambda batches: _moments(batches, now), schema).groupBy("group").agg(*[F.sum(m).alias(m) for m in names])
        found = found.orderBy("group").toArrow()
        sums = np.zeros((found.num_rows, width + 1, width + 1))
        sums[:, *upper] = np.column_stack([found.column(m).to_numpy() for m in names])
        sums[:, upper[1], upper[0]] = sums[:, *upper]
        is_good = found.column("group").to_numpy() % 2 == 1
        (good, good_sums, good_squares), (bad, bad_sums, bad_squares) = (
            (part[:, 0, 0], part[:, 0, 1:], part[:, 1:, 1:]) for part in (sums[is_good], sums[~is_good])
        )
        if not len(good) or not len(bad):
            return np.zeros(width), np.inf if len(bad) else -np.inf
        pairs = good.sum() * bad.sum()
        worth, bad_worth = good_sums @ weights / good, bad_sums @ weights / bad
        lost = 1 / (1 + np.exp(np.clip(worth[:, None] - bad_worth, -30, 30)))
        gradient = ((lost @ bad) @ good_sums - (good @ lost) @ bad_sums) / pairs - penalty @ weights
        bend = lost * (1 - lost)
        across = good_sums.T @ bend @ bad_sums
        curve = np.tensordot(bend @ bad, good_squares, 1) + np.tensordot(good @ bend, bad_squares, 1) - across - across.T
        step = np.linalg.solve(curve / pairs + penalty, gradient)
        weights = weights + step
        if np.abs(step).max() < LEAST_STEP:
            break
    worths = F.aggregate(
        F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, weight: x * weight), F.lit(0.0), lambda total, x: total + x
    )
    # The rank after the last text that counts as bad.
    share = float((bad.sum() + 0.5) / (good.sum() + bad.sum()))
    least = rows.select(F.percentile_approx(worths, share, RANKS_APART)).first()[0]
    return weights, least


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Learn from all labelled documents; returns the score, from 0 to 1, of a column ``text``.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad; rows with
    null are skipped).  A score of ``THRESHOLD`` or more predicts a good
    text.  Without labels of both kinds every text gets the one kind there is,
    good if there are none.
    """
    usable = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()

    def measured(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(features(batch.column("text")).tolist(), pa.list_(pa.float64()))], names=["doc_id", "features"]
            )

    # The texts are measured where they are; only their few features meet the labels.
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, features array<double>")
    rows = rows.join(usable, "doc_id").select("features", (F.col("quality") == 1).cast("long").alias("quality"))
    weights, least = learn_ranking(stash(rows, "labelled-texts"))
    level = np.log(THRESHOLD / (1 - THRESHOLD))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        worth = np.clip(features(text) @ weights - least + level, -30, 30)
        return pa.array(1 / (1 + np.exp(-worth)))

    return score(F.coalesce("text", F.lit("")))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    score = quality_score(docs, read_table(spark, folder, "labels").where(~held_out(5, 0)))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0)
    )
