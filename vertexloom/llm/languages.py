"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.llm.quality import held_out
from vertexloom.llm.ranking import unit_hash
from vertexloom.llm.text_hashes import text_bytes
from vertexloom.session import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Texts to learn from, for each language.
LEARNED_TEXTS = 1500
UNDETERMINED = "und"


class ByteNetwork:
    """Filters of several widths over a window of bytes, their largest responses, and a softmax.

    A filter has a weight for each byte value at each of its places, so its
    response is a sum of table entries.  For prediction the tables of two
    neighbouring places are added up beforehand for all pairs of bytes.
    """

    def __init__(self, classes: int, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.tables = [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, classes)).astype(np.float32)

    def pairs(self) -> list[list[np.ndarray]]:
        """For each width, the tables of byte pairs and, if the width is odd, of the last byte."""
        return [
            [(t[i][:, None] + t[i + 1][None]).reshape(-1, FILTERS) if i + 1 < len(t) else t[i] for i in range(0, len(t), 2)]
            for t in self.tables
        ]

    @staticmethod
    def responses(windows: np.ndarray, pairs: list[list[np.ndarray]]) -> list[np.ndarray]:
        """For each width, all filters' responses at all places: windows x places x filters."""
        joint = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        found = []
        for width, tables in zip(WIDTHS, pairs):
            places = windows.shape[1] - width + 1
            total = None
            for i, table in enumerate(tables):
                source = joint if len(table) > 256 else windows
                part = np.take(table, source[:, 2 * i : 2 * i + places], axis=0)
                total = part if total is None else np.add(total, part, out=total)
            found.append(total)
        return found

    def log_chances(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.out[:-1] + self.out[-1]
        scores = scores - scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def learn(self, windows: np.ndarray, labels: np.ndarray, passes: int = 12, rate: float = 0.01, seed: int = 4) -> None:
        """Adam on the cross-entropy; only the place of a filter's largest response has a gradient."""
        draw, batch = np.random.default_rng(seed), 128
        weights = [*self.tables, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(passes):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                x, step = windows[rows], step + 1
                found = self.responses(x, self.pairs())
                tops = [r.argmax(1) for r in found]
                pooled = np.concatenate([r.max(1) for r in found], 1)
                error = np.exp(self.log_chances(pooled))
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                active = np.maximum(pooled, 0)
                slopes = [np.zeros_like(w) for w in self.tables]
                slopes.append(np.vstack([active.T @ error, error.sum(0)]).astype(np.float32))
                back = (error @ self.out[:-1].T) * (pooled > 0)
                for k, (width, top) in enumerate(zip(WIDTHS, tops)):
                    own = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for place in range(width):
                        seen = np.take_along_axis(x, top + place, 1)
                        np.add.at(slopes[k][place], (seen, np.arange(FILTERS)[None]), own)
                for w, slope, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def chances(self, texts: pa.StringArray) -> np.ndarray:
        """For each whole text, the chance of each class: windows vote by their mean log chances."""
        pairs, (data, borders) = self.pairs(), text_bytes(texts)
        counts = np.maximum(1, -(-np.diff(borders) // WINDOW))
        total = np.zeros((len(texts), self.out.shape[1]))
        owner = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = borders[owner] + nth * WINDOW
        for at in range(0, len(owner), 256):
            own, start = owner[at : at + 256], starts[at : at + 256]
            places = start[:, None] + np.arange(WINDOW)
            inside = places < borders[own + 1][:, None]
            windows = np.where(inside, data[np.where(inside, places, 0)] if len(data) else 0, 0).astype(np.uint8)
            pooled = np.concatenate([r.max(1) for r in self.responses(windows, pairs)], 1)
            # A short last window counts by its length.
            np.add.at(total, own, self.log_chances(pooled) * inside.mean(1, keepdims=True))
        total /= np.maximum(np.diff(borders) / WINDOW, 1e-9)[:, None]
        chances = np.exp(total - total.max(1, keepdims=True))
        return chances / chances.sum(1, keepdims=True)


def learned_windows(docs: DataFrame, learned_texts: int) -> DataFrame:
    """One window of about ``learned_texts`` different texts of each language: ``lang, part``.

    A hash of the text chooses the texts and the place of the window.  However often a text is repeated, it
    counts once.  Rows with a null text or lang are skipped.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    if not counts:
        return labelled.select("lang", F.col("text").alias("part"))
    share = F.element_at(F.create_map(*[F.lit(x) for k in sorted(counts) for x in (k, learned_texts / counts[k])]), F.col("lang"))
    chance = unit_hash(F.col("text"), seed=21)
    start = 1 + F.floor(unit_hash(F.col("text"), seed=22) * F.greatest(F.length("text") - WINDOW, F.lit(0)))
    return labelled.where(chance < share).select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("part")).distinct()


def language_of(docs: DataFrame, learned_texts: int = LEARNED_TEXTS) -> Column:
    """Learn from ``docs`` (text, lang); returns a struct (lang, score) for a column ``text``.

    It learns from the :func:`learned_windows` of about ``learned_texts`` texts of each language.
    Null texts and texts without a letter are ``und`` with score 0, and so are all texts if
    there is nothing to learn from.
    """
    sample = learned_windows(docs, learned_texts)
    rows = sample.orderBy("lang", "part").collect()
    names = sorted({row["lang"] for row in rows})
    if not names:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for i, row in enumerate(rows):
        part = row["part"].encode()[:WINDOW]
        windows[i, : len(part)] = np.frombuffer(part, np.uint8)
    network = ByteNetwork(len(names))
    network.learn(windows, np.array([names.index(row["lang"]) for row in rows]))

    @F.arrow_udf("lang string, score double")
    def predict(text: pa.Array) -> pa.Array:
        lettered = pc.match_substring_regex(pc.fill_null(text, ""), r"\p{L}").to_numpy(zero_copy_only=False)
        chances = network.chances(text)
        best = chances.argmax(1)
        langs = [names[b] if l else UNDETERMINED for b, l in zip(best, lettered)]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.where(lettered, chances.max(1), 0.0))], names=["lang", "score"]
        )

    return predict("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_of(docs.where(~held_out(3, 1)))
    return docs.select("doc_id", held_out(3, 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
