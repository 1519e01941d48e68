"""A quality classifier that asks which of two dictionaries compresses a text better.

One Zstandard dictionary is built from good texts and one from bad ones. A text's *margin* is the
number of bytes that the good dictionary saves over the bad one, per byte of text. A logistic curve,
fitted to the margins of texts that the dictionaries had not seen, turns that into a probability.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, octet_length, when, xxhash64

from citymetrics.llm.batches import map_column, utf8
from citymetrics.llm.joins import store

GOOD, BAD = 1, 0
THRESHOLD = 0.7

_COMPRESSION_LEVEL = 3
_WINDOW_BYTES = 1024
_FOLDS = 4
# A few bytes compress alike under any dictionary. Each text is therefore taken to hold this many
# more bytes of ordinary good text, so that being short is not held against it.
_PRIOR_BYTES = 64


def _split_windows(text: bytes) -> list[bytes]:
    """The whole text in even pieces. A long text would otherwise become its own dictionary."""
    if not text:
        return []
    step = math.ceil(len(text) / math.ceil(len(text) / _WINDOW_BYTES))
    return [text[start : start + step] for start in range(0, len(text), step)]


@dataclass(frozen=True)
class Dictionaries:
    good: bytes
    bad: bytes

    @classmethod
    def train(
        cls, good: Sequence[bytes], bad: Sequence[bytes], size: int
    ) -> "Dictionaries":
        """Two dictionaries of one size, so that neither wins by being larger."""
        size = min(size, sum(map(len, good)) // 2, sum(map(len, bad)) // 2)

        def trained(texts: Sequence[bytes]) -> bytes:
            windows = [window for text in texts for window in _split_windows(text)]
            return zstandard.train_dictionary(
                size, windows, k=256, d=8, level=_COMPRESSION_LEVEL
            ).as_bytes()

        try:
            return cls(trained(good), trained(bad))
        except zstandard.ZstdError:
            # The trainer refuses very little text, which then serves as a dictionary as it is.
            return cls(b"".join(good)[: 2 * size], b"".join(bad)[: 2 * size])

    def saving_function(self) -> Callable[[bytes], int]:
        """A function from a text to the bytes that the good dictionary saves over the bad one."""
        good, bad = (
            zstandard.ZstdCompressor(
                level=_COMPRESSION_LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.good, self.bad)
        )
        return lambda text: sum(
            len(bad(window)) - len(good(window)) for window in _split_windows(text)
        )


def _savings_per_byte(saved, size, usual_margin: float):
    """The bytes saved per byte of text, for arrays or columns."""
    return (saved + _PRIOR_BYTES * usual_margin) / (size + _PRIOR_BYTES)


@dataclass(frozen=True)
class QualityModel:
    dictionaries: Dictionaries
    usual_margin: float
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """The probability that a whole text is good. A null or empty text scores 0."""
        saved = map_column(utf8(text), pa.int64(), self.dictionaries.saving_function)
        margin = _savings_per_byte(saved, octet_length(text), self.usual_margin)
        probability = 1 / (1 + exp(-(self.slope * margin + self.intercept)))
        return when(octet_length(text) > 0, probability).otherwise(0.0)


def _sample_texts_by_label(
    docs: DataFrame, labelled: DataFrame, max_rows: int, max_bytes: int
) -> dict[int, list[bytes]]:
    """For each label, the distinct whole texts of lowest hash that fit within both bounds."""
    chosen = []
    for label in (GOOD, BAD):
        room = max_bytes
        for row in (
            labelled.filter(col("label") == label).orderBy("hash").take(max_rows)
        ):
            if row.bytes <= room:
                room -= row.bytes
                chosen.append((label, row.hash))

    chosen = pa.table(
        list(np.array(chosen, np.int64).reshape(-1, 2).T), ["label", "hash"]
    )
    wanted = broadcast(docs.sparkSession.createDataFrame(chosen))
    texts = docs.select(utf8("text").alias("text"), xxhash64("text").alias("hash"))
    rows = sorted(texts.join(wanted, "hash").distinct().collect())
    return {
        label: [bytes(row.text) for row in rows if row.label == label]
        for label in (GOOD, BAD)
    }


def _out_of_fold_savings(sample: dict[int, list[bytes]], size: int) -> np.ndarray:
    """Each text's label, size, and saving under dictionaries that were built without its fold."""
    rows = []
    for fold in range(_FOLDS):
        good, bad = (
            [
                text
                for number, text in enumerate(sample[label])
                if number % _FOLDS != fold
            ]
            for label in (GOOD, BAD)
        )
        saving = Dictionaries.train(good, bad, size).saving_function()
        for label, texts in sample.items():
            rows += [(label, len(text), saving(text)) for text in texts[fold::_FOLDS]]
    return np.array(rows).T


def _calibrate(
    values: np.ndarray, targets: np.ndarray, good_share: float
) -> tuple[float, float]:
    """Slope and intercept of a logistic fit, weighted back to the labels' share before sampling."""
    sampled = targets.mean()
    weights = np.where(
        targets == GOOD, good_share / sampled, (1 - good_share) / (1 - sampled)
    )
    scale = values.std() or 1.0
    design = np.column_stack([values / scale, np.ones(len(values))])

    # A slight ridge keeps the slope finite where the margins separate the labels perfectly.
    ridge = 0.01 * np.eye(2)
    fit = np.zeros(2)
    for _ in range(200):
        predicted = (1 + np.tanh(design @ fit / 2)) / 2
        gradient = design.T @ (weights * (predicted - targets)) + ridge @ fit
        curvature = (
            design.T * (weights * predicted * (1 - predicted))
        ) @ design + ridge
        step = np.linalg.solve(curvature, gradient)
        fit -= step / max(1.0, np.abs(step).max())
    return float(fit[0] / scale), float(fit[1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 12 << 20,
    dictionary_bytes: int = 512 << 10,
) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 1 or 0).

    At most ``sample_rows`` distinct texts and ``sample_bytes`` bytes per label are collected. They
    are picked by the hash of the text, so row order does not matter and copies count once. Rows
    with a null id, a null or empty text, or another label teach nothing. A text with both labels
    is an example of both. Without examples of both labels, every text scores the smoothed share of
    good ones, which is 0.5 for empty tables.
    """
    marks = labels.select("doc_id", col("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    texts = docs.select(
        "doc_id", xxhash64("text").alias("hash"), octet_length("text").alias("bytes")
    )
    examples = (
        texts.filter("bytes > 0")
        .join(marks.distinct(), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    labelled = store(examples, "labelled-texts")
    good_share = (labelled.rows.filter(col("label") == GOOD).count() + 1) / (
        labelled.count + 2
    )

    sample = _sample_texts_by_label(docs, labelled.rows, sample_rows, sample_bytes)
    if not all(sample.values()):
        odds = good_share / (1 - good_share)
        return QualityModel(Dictionaries(b"", b""), 0.0, 0.0, math.log(odds))
    targets, sizes, saved = _out_of_fold_savings(sample, dictionary_bytes)
    usual_margin = float(np.median((saved / sizes)[targets == GOOD]))
    slope, intercept = _calibrate(
        _savings_per_byte(saved, sizes, usual_margin), targets, good_share
    )
    dictionaries = Dictionaries.train(sample[GOOD], sample[BAD], dictionary_bytes)
    return QualityModel(dictionaries, usual_margin, slope, intercept)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 from ``threshold`` up and else 0.

    Every row is scored by its ``text`` alone, without a shuffle. Columns of those two names are
    replaced.
    """
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows that score ``threshold`` or more, with their columns unchanged."""
    return docs.filter(model.score(col("text")) >= threshold)
