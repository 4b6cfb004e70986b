"""Near duplicates by SimHash, searched with tables of pivot distances.

A fingerprint takes the majority of each bit over the hashes of all word
shingles of a text. Equal fingerprints are one class, so copies cost nothing
beyond their class. Each class carries its Hamming distances to a set of
reference fingerprints, the pivots: by the triangle inequality, two
fingerprints within `distance` bits differ by at most `distance` in each of
these, so most pairs that share some bits are discarded by comparing the
largest difference, and only survivors are compared bit by bit.

Pairs are met, without comparing all with all, under equal parts: cut into
`distance` + 3 parts, two fingerprints within `distance` bits agree on at
least three whole parts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.llm.components import connected_components
from vaultlens.llm.hashing import SPACES, batch_bytes, mix, text_groups, words_of
from vaultlens.session import materialize

PIVOTS = 16
#: Shingles are hashed and counted in pieces of this many.
PIECE = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _joined_words(data: np.ndarray, offsets: np.ndarray):
    """All words of a batch joined by one space, with each word's place and text."""
    starts, ends = words_of(data, offsets)
    joined = np.full(int((ends - starts).sum()) + len(starts), 32, dtype=np.uint8)
    new_ends = np.cumsum(ends - starts + 1) - 1
    inside = np.ones(len(joined), dtype=bool)
    inside[new_ends] = False
    joined[inside] = _LOWER[data[~SPACES[data]]]
    return joined.tobytes(), new_ends - (ends - starts), new_ends, np.searchsorted(offsets, starts, side="right") - 1


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text of a batch; 0 for a text without words."""
    words, starts, ends, text = _joined_words(data, offsets)
    texts = len(offsets) - 1
    counts = np.bincount(text, minlength=texts)
    first_word = np.cumsum(counts) - counts
    shingles = np.where(counts, np.maximum(counts - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(texts), shingles)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first_word[owner]
    last = np.minimum(begin + shingle, first_word[owner] + counts[owner]) - 1
    ones = np.zeros((texts, 64), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(owner), PIECE):
        piece = slice(at, at + PIECE)
        hashes = np.fromiter([digest(words[a:b], 42) for a, b in zip(starts[begin[piece]].tolist(), ends[last[piece]].tolist(), strict=True)],
                             dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        owners, where = np.unique(owner[piece], return_index=True)
        ones[owners] += np.add.reduceat(bits, where, axis=0, dtype=np.int64)
    majority = (2 * ones > shingles[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed long.

    Words are runs without white space, A-Z lower-cased; a text of fewer than
    `shingle` words is one shingle. Null and blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [fingerprints(*batch_bytes(group), shingle) for group in text_groups(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))

    return of_texts(text)


def _part_masks(parts: int, kept: int) -> list[int]:
    """Signed 64-bit masks of every choice of `kept` of `parts` equal runs of bits."""
    edges = [64 * i // parts for i in range(parts + 1)]
    runs = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(parts)]
    return [int(np.array(sum(choice), dtype=np.uint64).view(np.int64)) for choice in combinations(runs, kept)]


def close_fingerprints(classes: DataFrame, distance: int) -> DataFrame:
    """Pairs of different fingerprints within `distance` bits: `left`, `right`.

    `classes` has one row per distinct `fingerprint`. Nothing is capped: all
    pairs within the distance are returned, some more than once.
    """
    pivots = mix(np.arange(1, PIVOTS + 1, dtype=np.uint64)).view(np.int64)
    table = classes.select("fingerprint", *[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(p)))).cast("byte").alias(f"pivot{i}")
                                           for i, p in enumerate(pivots)])
    keys = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(_part_masks(distance + 3, 3))]
    keyed = table.select("*", F.explode(F.array(*keys)).alias("key")).select("*", "key.choice", "key.bits").drop("key")
    left, right = keyed.alias("l"), keyed.alias("r")
    apart = F.greatest(*[F.abs(F.col(f"l.pivot{i}") - F.col(f"r.pivot{i}")) for i in range(PIVOTS)])
    return left.join(right, (F.col("l.choice") == F.col("r.choice")) & (F.col("l.bits") == F.col("r.bits"))
                     & (F.col("l.fingerprint") < F.col("r.fingerprint")) & (apart <= distance)) \
        .where(F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= distance) \
        .select(F.col("l.fingerprint").alias("left"), F.col("r.fingerprint").alias("right"))


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's `fingerprint` (long) and `component_id`, beside its key.

    Documents whose fingerprints differ in at most `distance` bits are
    linked; `component_id` is the smallest key reachable over links, a
    document's own if it has none. Other columns are not looked at.
    """
    marked = materialize(documents.select(F.col(key), simhash(F.col(text), shingle).alias("fingerprint")))
    classes = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("first")))
    pairs = close_fingerprints(classes, distance)
    links = pairs.join(classes.select(F.col("fingerprint").alias("left"), F.col("first").alias("a")), "left") \
        .join(classes.select(F.col("fingerprint").alias("right"), F.col("first").alias("b")), "right")
    components = connected_components(links.select(F.col("a").alias("left"), F.col("b").alias("right")))
    named = classes.join(components.withColumnRenamed("node", "first"), "first", "left") \
        .select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and group of near copies of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
