"""Benchmark passages in documents: SimHash windows, Hamming blocks, exact check.

A passage counts as leaked where some window of a document, as many words
long as the benchmark item, has a weighted similarity of at least
`similarity` with it: shared five-word shingles over all shingles, repeats
counted. Such a window shares a shingle with the item, so windows are only
cut where a document and an item share one. Each window is then reduced to a
SimHash fingerprint and met with the item's under equal blocks of bits: with
one block more than the radius, every fingerprint within the radius agrees on
a whole block. Survivors are verified exactly.

Everything is DataFrame expressions; only the item shingles are broadcast,
and only after a count shows that they are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.session import materialize

SHINGLE = 5
#: Differing bits allowed between a window and its item: at a similarity of
#: 0.8 about ten are expected, with a standard deviation of three.
RADIUS = 20
#: Shingle rows (48 bytes each) of a benchmark that is small enough to broadcast.
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingle_at(words: Column, place: Column) -> Column:
    return F.xxhash64(*[F.get(words, place + i) for i in range(SHINGLE)])


def _places(words: Column) -> Column:
    """The word positions at which a shingle starts, one row each."""
    last = F.size(words) - SHINGLE
    return F.explode(F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))))


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """The SimHash of the `hash` values of each group, with their number.

    Two bits are counted in each sum, one in its lower and one in its upper half.
    """
    pair = (1 << 32) + 1
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(pair))).alias(f"ones{i}") for i in range(32)]
    counted = shingles.groupBy(*keys).agg(F.count("*").alias("shingles"), *sums)
    bits = []
    for i in range(32):
        for ones, bit in ((F.col(f"ones{i}").bitwiseAND(F.lit((1 << 32) - 1)), i), (F.shiftrightunsigned(f"ones{i}", 32), i + 32)):
            bits.append(F.when(2 * ones > F.col("shingles"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, "shingles", reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _blocks(fingerprint: Column) -> Column:
    """RADIUS + 1 blocks of neighbouring bits, one row each."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]))


def leaked_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, key: str = "doc_id",
                    text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: the key, `item_id`, `start_word` and `similarity` of the best
    window. Items of fewer than five words have no shingle and match nothing;
    null texts are empty; a document shorter than an item is one window. Of
    items that share an id, each text is searched, and the best window counts.
    Documents need keys of their own: texts under the same key count as one.
    """
    named = F.struct(F.col(item).alias("id"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text")).alias("item_id")
    items = benchmark.where(F.col(item).isNotNull()).select(named, _words(F.col(text)).alias("words")).dropDuplicates(["item_id"])
    cut = materialize(items.select("item_id", "words", _places(F.col("words")).alias("item_place")).select(
        "item_id", "item_place", F.size("words").alias("item_words"), _shingle_at(F.col("words"), F.col("item_place")).alias("hash"),
        F.when(F.col("item_place") > 0, _shingle_at(F.col("words"), F.col("item_place") - 1)).alias("hash_before")))
    small = cut.count() <= BROADCAST_ROWS
    # The first shared shingle of each run of them fixes where the window starts.
    texts = documents.select(F.col(key).alias("key"), _words(F.col(text)).alias("words"))
    places = texts.select("key", "words", _places(F.col("words")).alias("place")) \
        .withColumn("hash", _shingle_at(F.col("words"), F.col("place")))
    before = F.when(F.col("place") > 0, _shingle_at(F.col("words"), F.col("place") - 1))
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("item_place"), F.size("words") - F.col("item_words")))
    windows = materialize(
        places.join(F.broadcast(cut) if small else cut, "hash").where(~before.eqNullSafe(F.col("hash_before")) | before.isNull())
        .select("key", "item_id", start.alias("start_word"), F.slice("words", start + 1, F.col("item_words")).alias("words"))
        .dropDuplicates(["key", "item_id", "start_word"]))
    keys = ["key", "item_id", "start_word"]
    shingles = windows.select(*keys, "words", _places(F.col("words")).alias("place")) \
        .select(*keys, _shingle_at(F.col("words"), F.col("place")).alias("hash"))
    of_windows = _fingerprints(shingles, keys)
    of_items = _fingerprints(cut.select("item_id", "hash"), ["item_id"])
    met = of_windows.select(*keys, "shingles", "fingerprint", _blocks(F.col("fingerprint")).alias("met")).join(
        of_items.select("item_id", F.col("shingles").alias("item_shingles"), F.col("fingerprint").alias("item_fingerprint"),
                        _blocks(F.col("fingerprint")).alias("met")), ["item_id", "met"]) \
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS) \
        .select(*keys, "shingles", "item_shingles").distinct()
    shared = shingles.groupBy(*keys, "hash").agg(F.count("*").alias("times")) \
        .join(cut.groupBy("item_id", "hash").agg(F.count("*").alias("item_times")), ["item_id", "hash"]) \
        .groupBy(*keys).agg(F.sum(F.least("times", "item_times")).alias("shared"))
    score = F.col("shared") / (F.col("shingles") + F.col("item_shingles") - F.col("shared"))
    return met.join(shared, keys).withColumn("similarity", score).where(F.col("similarity") >= similarity) \
        .groupBy("key", F.col("item_id.id").alias("item_id")).agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("back"))).alias("best")) \
        .select(F.col("key").alias(key), "item_id", (-F.col("best.back")).alias("start_word"), "best.similarity")


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return leaked_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
