"""Score texts for toxicity with class-conditional Kneser-Ney models.

Two word models, one of toxic and one of ordinary documents, share their
backoff: an absolute discount is taken from each class's counts of whole words and
handed to the words' stems, whose counts are discounted in turn in favour of
continuation counts (after how many different words an expression stands) of both
classes together. Rare expressions therefore count alike for both, and only words
or stems that one class clearly prefers tell them apart.

Words are runs of letters and digits of any script, so punctuation doesn't hide what
it is joined to. Scripts that put no spaces between words are read as pairs of
neighbouring characters.

A document's log-likelihood ratio is compared at three lengths, each divided by
its number of words: the whole text, its single most telling word and its three
most telling words, because an insult fills little of a long text. A logistic
calibration on labelled documents that neither model has seen turns the three
into a probability and picks the discount.

The models learn from a bounded sample of labelled documents (TRAINING per
class, CALIBRATION in all); every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripyard.llm.words import ALPHANUMERIC, PLACES, blocks, row_and_text, text_bytes, words

#: Labelled documents from which each class's model learns, at most, and those that calibrate.
TRAINING = 6000
CALIBRATION = 10_000
#: A word's stem is its first bytes, so that inflected forms of a rare word count together.
STEM = 5
#: Marks and punctuation beyond ASCII.
_MARKS = r"[\u0080-\u00A9\u00AB-\u00B4\u00B6-\u00B9\u00BB-\u00BF\u2000-\u206F\u3000-\u3004\u3008-\u3020\u3030\uFF00-\uFF0F\uFF1A-\uFF20]+"
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
DISCOUNTS = (2.0, 5.0, 10.0, 20.0, 40.0)
#: Labelled documents are dealt into so many folds by id: 0 is held out, 1 calibrates.
FOLDS = 5
_START = PLACES[0]


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def separated(text: Column) -> Column:
    """The text in lower case, with spaces for punctuation beyond ASCII and between pairs of neighbouring unspaced characters."""
    text = F.regexp_replace(F.lower(text), _MARKS, " ")
    return F.regexp_replace(text, f"({_UNSPACED})(?=({_UNSPACED}))", "$1$2 ")


def expressions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all words and of their stems, and for each text where its words start."""
    prints, bounds = words(data, offsets, ALPHANUMERIC)
    return prints, words(data, offsets, ALPHANUMERIC, STEM)[0], bounds


def _looked_up(prints: np.ndarray, table: np.ndarray, values: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """The value of each print in a sorted table, or else what ``otherwise`` has for it."""
    if not table.size:
        return otherwise
    at = np.minimum(np.searchsorted(table, prints), table.size - 1)
    return np.where(table[at] == prints, values[at], otherwise)


class Model(NamedTuple):
    """Log-likelihood ratio of each telling word, of each telling stem and of all others, and the calibration."""

    prints: np.ndarray
    ratios: np.ndarray
    stems: np.ndarray
    stem_ratios: np.ndarray
    other: float
    weights: np.ndarray

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean ratio of each text's words, of its most telling word, and of its three most telling ones."""
        prints, stems, bounds = expressions(data, offsets)
        ratio = _looked_up(stems, self.stems, self.stem_ratios, np.full(stems.size, self.other))
        ratio = _looked_up(prints, self.prints, self.ratios, ratio)
        counts = np.diff(bounds)
        sums = np.diff(np.r_[0, np.cumsum(ratio)][bounds])
        telling = np.flatnonzero(ratio > 0)
        owner = np.searchsorted(bounds, telling, "right") - 1
        order = np.lexsort((-ratio[telling], owner))
        owner, best = owner[order], ratio[telling][order]
        nth = np.arange(owner.size) - np.searchsorted(owner, owner)
        top = np.bincount(owner[nth < 1], best[nth < 1], minlength=counts.size)
        three = np.bincount(owner[nth < 3], best[nth < 3], minlength=counts.size) / 3
        return np.stack([sums / np.maximum(counts, 1), top, three], axis=1)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _logistic(self.features(data, offsets), self.weights)


def _logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))


def _calibrated(features: np.ndarray, toxic: np.ndarray) -> tuple[float, np.ndarray]:
    """Log loss and weights of a logistic regression with a slight ridge, by Newton's steps."""
    columns = np.c_[np.ones(len(features)), features]
    weights = np.zeros(columns.shape[1])
    for _ in range(40):
        likely = _logistic(features, weights)
        curve = (columns.T * (likely * (1 - likely) + 1e-9)) @ columns + 0.01 * np.eye(weights.size)
        weights = weights + np.linalg.solve(curve, columns.T @ (toxic - likely) - 0.01 * weights)
    likely = np.clip(_logistic(features, weights), 1e-9, 1 - 1e-9)
    return -float(np.mean(toxic * np.log(likely) + (1 - toxic) * np.log(1 - likely))), weights


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, stem, before, toxic, n): how often each word stands after another in a block, per class."""
    for batch in blocks(batches):
        prints, stems, bounds = expressions(*text_bytes(batch.column("text")))
        before = np.r_[_START, prints[:-1]][: prints.size]
        before[bounds[:-1][np.diff(bounds) > 0]] = _START
        toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), np.diff(bounds))
        rows = pa.table([prints.view(np.int64), stems.view(np.int64), before.view(np.int64), toxic], names=["word", "stem", "before", "toxic"])
        yield from rows.group_by(rows.column_names).aggregate([([], "count_all")]).rename_columns([*rows.column_names, "n"]).to_batches()


def _kept(counts: np.ndarray, total: float, discount: float) -> tuple[np.ndarray, float]:
    """Share of a class's words that each count keeps after its discount, and the share that is handed on."""
    kept = np.maximum(counts - discount, 0) / total
    return kept, max(1 - kept.sum(), 1e-9)


def class_models(found: pd.DataFrame, totals: Row, discount: float) -> Model:
    """The ratios of both classes' models for one discount, not yet calibrated.

    ``found`` has a row for each frequent word and, where whole is false, for each frequent stem."""
    stem_rows = found[~found["whole"]].sort_values("stem")
    stem_rows = stem_rows.set_index(stem_rows["stem"].to_numpy(np.int64))
    word_rows = found[found["whole"]]
    of_stem = stem_rows.index.get_indexer(word_rows["stem"].to_numpy(np.int64))
    word_logs, stem_logs, others = [], [], []
    for name in ("toxic", "ordinary"):
        kept, left = _kept(stem_rows[name].to_numpy(np.float64), totals[name], discount)
        stems = kept + left * stem_rows["after"].to_numpy(np.float64) / totals["after"]
        kept, passed = _kept(word_rows[name].to_numpy(np.float64), totals[name], discount)
        share = word_rows["after"].to_numpy(np.float64) / stem_rows["after"].to_numpy(np.float64)[of_stem]
        word_logs.append(np.log(kept + passed * stems[of_stem] * share))
        stem_logs.append(np.log(passed * stems))
        others.append(np.log(passed * left))
    tables = []
    for names, logs in ((word_rows["word"], word_logs), (stem_rows["stem"], stem_logs)):
        prints = names.to_numpy(np.int64).view(np.uint64)
        order = np.argsort(prints)
        tables += [prints[order], (logs[0] - logs[1])[order]]
    return Model(*tables, others[0] - others[1], np.zeros(4))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text, toxic and fold of a bounded sample of labelled documents that are not held out."""
    known = labels.filter("toxic IN (0, 1)").groupBy("doc_id").agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
    known = known.withColumn("fold", fold(F.col("doc_id"))).filter("fold > 0").withColumn("order", F.xxhash64("doc_id"))
    chosen = known.filter("fold = 1").orderBy("order", "doc_id").limit(CALIBRATION)
    for label in (0, 1):
        chosen = chosen.unionByName(known.filter(f"fold > 1 AND toxic = {label}").orderBy("order", "doc_id").limit(TRAINING))
    # at most CALIBRATION + 2 * TRAINING rows of three numbers
    return docs.select("doc_id", "text").join(F.broadcast(chosen.drop("order")), "doc_id").select(separated(F.col("text").cast("string")).alias("text"), "toxic", "fold")


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit both class models and their calibration to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Held-out documents, and those without a label, teach nothing. A document with both
    labels counts as toxic. Where one class
    or all calibrating documents are missing, the score is the share of toxic labels."""
    sample = _sample(docs, labels)
    pairs = sample.filter("fold > 1").mapInArrow(_word_rows, "word bigint, stem bigint, before bigint, toxic bigint, n bigint")
    sums = [F.sum(F.expr("n * toxic")).alias("toxic"), F.sum(F.expr("n * (1 - toxic)")).alias("ordinary")]
    pairs = pairs.groupBy("word", "stem", "before").agg(*sums)
    sums = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")]
    each = pairs.groupBy("word", "stem").agg(*sums, F.count(F.lit(1)).alias("after")).persist()
    sums.append(F.sum("after").alias("after"))
    totals = each.agg(*sums).first()
    stems = each.groupBy("stem").agg(*sums).withColumn("word", F.col("stem")).withColumn("whole", F.lit(False))
    # a word is no more frequent than its stem, so the stems of all words found are found too
    found = each.withColumn("whole", F.lit(True)).unionByName(stems).filter(F.greatest("toxic", "ordinary") > min(DISCOUNTS)).toPandas()
    each.unpersist()
    candidates = [class_models(found, totals, d) for d in DISCOUNTS if totals["toxic"] and totals["ordinary"]]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data = text_bytes(batch.column("text"))
            values = np.concatenate([m.features(*data) for m in candidates] or [np.zeros((batch.num_rows, 0))], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(values), pa.list_(pa.float64()))], names=["toxic", "features"])

    measured = sample.filter("fold = 1").mapInArrow(measure, "toxic bigint, features array<double>").toPandas()
    toxic = measured["toxic"].to_numpy(np.float64)
    if not candidates or not toxic.size:
        known = (totals["toxic"] or 0) + (totals["ordinary"] or 0)
        share = np.clip((totals["toxic"] or 0) / known if known else 0.0, 1e-6, 1 - 1e-6)
        nothing = np.zeros(0, np.uint64), np.zeros(0)
        return Model(*nothing, *nothing, 0.0, np.array([np.log(share / (1 - share)), 0, 0, 0]))
    features = np.stack(measured["features"].to_list())
    fits = [_calibrated(features[:, 3 * k : 3 * k + 3], toxic) for k in range(len(candidates))]
    best = int(np.argmin([loss for loss, _ in fits]))
    return candidates[best]._replace(weights=fits[best][1])


def score(docs: DataFrame, model: Model, carried: list[str]) -> DataFrame:
    """row (a struct of the ``carried`` columns) and score, from 0 to 1, of every document; null counts as empty."""
    docs = row_and_text(docs, carried).withColumn("text", separated(F.col("text")))
    schema = docs.select("row", F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            scores = pa.array(model.scores(*text_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("row"), scores], names=["row", "score"])

    return docs.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, that are less likely toxic than not."""
    return score(docs, train(docs, labels), docs.columns).filter("score < 0.5").select("row.*")
