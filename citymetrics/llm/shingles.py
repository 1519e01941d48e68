"""Shingle sets and blocking keys for exact set similarity joins.

The shingle space is hash-partitioned, and each set has one key per partition: a hash of its
shingles in that partition. Two similar sets differ in at most *d* shingles, so in at most *d* keys.
Under any fixed key ordering, they therefore share one of their first *d* + 1 keys. Each key covers
several shingles, so unrelated texts rarely collide. See Deng, Li, Wen and Feng, "An Efficient
Partition Based Method for Exact Set Similarity Joins" (2015).

Keys made of rare shingles sort first, so texts that quote a common passage do not all land in the
same block. Rarity is estimated with a fixed number of counters over the whole corpus. It affects
the cost of a join, never its result.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from citymetrics.llm.batches import iter_list_slices, utf8

_COUNTER_BITS = 20
_BANDS = 1024
_MIN_PARTS = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _COUNTER_BITS)).view(np.int64)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold is 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        The text is lowercased and split on whitespace (both ASCII only). A text shorter than the
        shingle size yields one shingle, and a text with no words yields none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        num_shingles = max(len(words) - self.words + 1, 1)
        hashes = word_hashes[:num_shingles]
        for offset in range(1, min(self.words, len(words))):
            hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
                offset : offset + num_shingles
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def holds(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the threshold. Accepts scalars or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _most_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def blocking_keys(self, shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """Return blocking keys such that any two similar sets share at least one.

        The partition count doubles with each size class. A pair is matched in the class of its
        smaller set, so each set emits keys for every class that could hold such a match.
        """
        size = len(shingles)
        if not size:
            return np.empty(0, np.int64)
        weights = rarity[_counter_index(shingles)]
        min_match_size = -(-size * self.percent // 100)
        prefix_keys = []
        for size_class in range(min_match_size.bit_length(), size.bit_length() + 1):
            max_size = (1 << size_class) - 1
            num_partitions = max(2 * (self._most_differences(max_size) + 1), _MIN_PARTS)
            partition_ids = (shingles % np.uint64(num_partitions)).view(np.int64)
            keys = (
                np.arange(num_partitions, dtype=np.uint64) * 64 + size_class
            ) * _HASH_MULTIPLIER
            np.add.at(keys, partition_ids, shingles)
            order = np.lexsort(
                (keys, -np.bincount(partition_ids, weights, num_partitions))
            )
            prefix_keys.append(
                keys[order[: self._most_differences(min(size, max_size)) + 1]]
            )
        return np.concatenate(prefix_keys).view(np.int64)


def _bands_to_batch(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "band": pa.array(list(counts), pa.int32()),
            "counts": pa.array(
                [band.tobytes() for band in counts.values()], pa.binary()
            ),
        }
    )


def _sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for band, counts in zip(batch["band"].to_pylist(), batch["counts"]):
            totals[band] += np.frombuffer(counts.as_buffer(), np.float32).astype(
                np.float64
            )
    yield _bands_to_batch(totals)


def shingle_rarity(docs: DataFrame, similarity: Similarity) -> np.ndarray:
    """Compute a rarity weight per counter, which decreases as its count rises above the median.

    Each task computes partial counts, which are then summed by band. At most 8 MB is collected to
    the driver, regardless of corpus size.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_list_slices(batch["text"])
        ):
            shingles = np.concatenate([similarity.shingles(text) for text in texts])
            np.add.at(counts, _counter_index(shingles), 1)
        bands = enumerate(counts.astype(np.float32).reshape(_BANDS, -1))
        yield _bands_to_batch({band_id: band for band_id, band in bands if band.any()})

    schema = "band int, counts binary"
    partial_counts = docs.select(utf8("text").alias("text")).mapInArrow(
        count_shingles, schema
    )
    counts = np.zeros((_BANDS, (1 << _COUNTER_BITS) // _BANDS))
    for row in (
        partial_counts.repartition("band").mapInArrow(_sum_bands, schema).collect()
    ):
        counts[row.band] = np.frombuffer(row.counts, np.float64)

    q1, median, q3 = np.percentile(counts, [25, 50, 75])
    excess = np.maximum(counts.ravel() - median, 0) / (q3 - q1 + 1)
    return np.ceil(np.iinfo(np.uint16).max / (1 + excess**2)).astype(np.uint16)
