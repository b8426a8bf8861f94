"""Quality classification by importance resampling.

Two generative models of hashed word n-grams are counted: one of all raw text, and one of
target text, documents labelled as good.  A document's importance is the ratio of the
probabilities that the models give its n-grams.  Gumbel top-k then draws a sample in which
documents appear in proportion to a power of their importance, without replacement.

* The models hold, for each bucket of n-grams, the share of documents that have one; a document
  counts each of its buckets once.
* Words vary in their endings, so repeated word beginnings count as n-grams too: one that a document
  has three times is an n-gram for "at least twice" and one for "at least three times".  Beginnings of
  different lengths overlap; only the most telling one of a document enters its importance.
* Only n-grams that are clearly rarer in target text count, both by their ratio and against
  chance.  The others say little about a document, but in long ones their small errors would
  outweigh the telling ones.
* Every n-gram has a bucket in each of two tables and counts only if both speak against it, so an
  n-gram that shares one bucket with a telling one does no harm.
* The size of the sample is the number of documents that would survive rejection sampling:
  the sum of all weights, which are one at most.
* The models have a fixed number of buckets; every task counts its share of the corpus
  in arrays of that size, and the arrays are added up in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from streamtally.llm.frames import land, read_table, row_key, unused
from streamtally.llm.words import WordSlice, beginning_hashes, mix, window_hashes, word_slices

BUCKETS = 1 << 20  # of each table
TARGET_DOCUMENTS = 50_000  # labelled good documents that form the target model, at most
MOST_RATIO = 0.35  # n-grams count if target text surely has them at most this often, relative to raw text
LEAST_DEVIATIONS = 3.0  # ... and by this many standard deviations of the expected count too rarely
EXCUSED = 1.5  # evidence against a document that chance alone may bring, as a log ratio
SHARPNESS = 3.0  # power of the importance by which documents are sampled; one samples in proportion
BEGINNING_BYTES = (4, 5, 6, 7)  # lengths of word beginnings
MOST_REPEATS = 4  # more occurrences of a beginning say no more
_PART = 1 << 14
_SEED = 17


def _features(words: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every word and pair of words; the number names a bucket in both tables."""
    rows = words.rows()
    first, pairs = window_hashes(words, 2)
    numbers = (np.concatenate((words.hashes, pairs)) % np.uint64(BUCKETS * BUCKETS)).astype(np.int64)
    return np.concatenate((rows, rows[first])), numbers


def _repeated_beginnings(words: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every word beginning found at least twice, three times and so on in a row."""
    all_rows, rows, numbers = words.rows(), [], []
    for size in BEGINNING_BYTES:
        index, hashes = beginning_hashes(words, size)
        places = np.sort(all_rows[index] * (BUCKETS * BUCKETS) + (hashes % np.uint64(BUCKETS * BUCKETS)).astype(np.int64))
        for times in range(2, MOST_REPEATS + 1):
            # equal beginnings of a row stand together
            row, start = np.divmod(places[: 1 - times][places[times - 1 :] == places[: 1 - times]], BUCKETS * BUCKETS)
            rows.append(row)
            numbers.append(mix(start.astype(np.uint64) + np.uint64((8 * size + times) << 40)) % np.uint64(BUCKETS * BUCKETS))
    return np.concatenate(rows), np.concatenate(numbers).astype(np.int64)


def _once(rows: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same rows and numbers, but each number of a row only once."""
    return np.divmod(np.unique(rows * (BUCKETS * BUCKETS) + numbers), BUCKETS * BUCKETS)


def _buckets(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of n-grams in the first and in the second table, which follows the first."""
    return numbers % BUCKETS, BUCKETS + numbers // BUCKETS


def ngram_counts(docs: DataFrame, text_col: str, target_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Documents that have each bucket, of all and of those whose ``target_col`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * BUCKETS), dtype=np.int64)
        for batch in batches:
            chosen = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for words in word_slices(batch.column(0), fold_case=False):
                rows, numbers = _once(*map(np.concatenate, zip(_features(words), _repeated_beginnings(words), strict=True)))
                target = chosen[words.first_row + rows]
                for buckets in _buckets(numbers):
                    counts[0] += np.bincount(buckets, minlength=2 * BUCKETS)
                    counts[1] += np.bincount(buckets[target], minlength=2 * BUCKETS)
        parts = range(0, 2 * BUCKETS, _PART)
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int64())] + [pa.array([row[p : p + _PART].tobytes() for p in parts], pa.binary()) for row in counts],
            names=["part", "raw", "target"],
        )

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _PART), dtype=np.int64)
        for batch in batches:
            for row, name in enumerate(("raw", "target")):
                for counts in batch.column(name):
                    total[row] += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        values = [pa.array([row.tobytes()], pa.binary()) for row in total]
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), *values], names=["part", "raw", "target"])

    schema = "part long, raw binary, target binary"
    source = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(target_col).alias("target"))
    parts = source.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()  # two arrays of 2 * BUCKETS counts
    raw, target = np.zeros(2 * BUCKETS, dtype=np.int64), np.zeros(2 * BUCKETS, dtype=np.int64)
    for row in parts:
        raw[row["part"] : row["part"] + _PART] = np.frombuffer(row["raw"], dtype=np.int64)
        target[row["part"] : row["part"] + _PART] = np.frombuffer(row["target"], dtype=np.int64)
    return raw, target


def log_ratios(raw: np.ndarray, target: np.ndarray, target_share: float) -> np.ndarray:
    """Logarithm of target over raw probability of the buckets that count, and zero for others.

    ``target_share`` is the share of target documents.  The target's count enters with its upper
    confidence bound, so an n-gram that few documents have says little.  Without target
    documents all ratios are zero: nothing is known, and all documents are alike.
    """
    expected = raw * target_share
    ratio = (target + 2 * np.sqrt(target) + 3) / np.maximum(expected, 1e-9)
    telling = (ratio <= MOST_RATIO) & (expected - target >= LEAST_DEVIATIONS * np.sqrt(expected))
    return np.where(telling, np.log(ratio), 0).astype(np.float32)


def importance_weights(docs: DataFrame, targets: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds the column ``name``, the logarithm of each document's sampling weight, to ``docs``.

    ``targets`` holds ids of good documents in its only column; of more than ``TARGET_DOCUMENTS``
    distinct ones, a hashed sample is used.  Null and empty texts have weight one (logarithm 0).
    """
    ids = targets.toDF("target").dropna().distinct().orderBy(F.xxhash64("target"), "target").limit(TARGET_DOCUMENTS)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    marked = texts.join(F.broadcast(ids), F.col("id") == F.col("target"), "left").select("text", F.col("target").isNotNull().alias("good"))
    share = marked.agg(F.avg(F.col("good").cast("int"))).first()[0] or 0.0
    ratios = log_ratios(*ngram_counts(marked, "text", "good"), share)
    model = docs.sparkSession.sparkContext.broadcast(ratios)  # 2 * BUCKETS numbers of four bytes
    at = docs.columns.index(text_col)

    def evidence(rows: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and log ratios of the n-grams that count, each once for a row."""
        telling = model.value[numbers % BUCKETS] < 0
        rows, numbers = _once(rows[telling], numbers[telling])
        one, other = _buckets(numbers)
        return rows, np.maximum(model.value[one], model.value[other])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [np.empty(0)]
            for words in word_slices(batch.column(at)):
                rows, against = evidence(*_features(words))
                weight = np.bincount(rows, weights=against, minlength=words.n_rows)
                rows, against = evidence(*_repeated_beginnings(words))
                strongest = np.zeros(words.n_rows)
                np.minimum.at(strongest, rows, against)
                weights.append(weight + strongest)
            weight = np.minimum(np.concatenate(weights) + EXCUSED, 0) * SHARPNESS
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weight)], names=[*batch.schema.names, name])

    return docs.mapInArrow(weigh, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def nth_largest(values: DataFrame, column: str, n: int) -> float:
    """The n-th largest of a column of finite numbers, by counting ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0  # values over the range searched
    while low < high:
        step = (high - low) / 1000
        inside = values.where(F.col(column).between(low, high))
        slot = F.least(F.floor((F.col(column) - low) / step), F.lit(999)) if step > 0 else F.lit(0)
        found = inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(found, key=lambda r: -r["slot"]):
            if above + row["n"] >= n:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resample(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh every document and draw the Gumbel top-k sample.

    Adds ``log_weight double`` and ``kept boolean`` to the columns of ``docs``; names it has already get
    underscores.  The random part comes from a hash of id and text, so that repeated runs draw
    the same sample and repeated rows are kept or dropped together.
    """
    log_weight, kept = unused(docs, "log_weight", "kept")
    weighted = importance_weights(docs, targets, log_weight, id_col, text_col)
    uniform = (F.pmod(F.xxhash64(row_key(id_col, text_col), F.lit(_SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = F.col(log_weight) - F.log(-F.log(uniform))
    draws = land(weighted.select(drawn.alias("drawn"), F.exp(log_weight).alias("weight")), "draws")
    size = draws.agg(F.sum("weight")).first()[0]
    if size is None:
        return weighted.withColumn(kept, F.lit(True))
    return weighted.withColumn(kept, drawn >= nth_largest(draws, "drawn", max(1, round(size))))


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as of good quality and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def classified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling weight and verdict of every document: doc_id, log_weight, kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = resample(docs, good_documents(read_table(spark, base_dir, "labels")))
    return found.select("doc_id", "log_weight", "kept")
