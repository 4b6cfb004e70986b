"""Removal of repeated word passages through a compacted de Bruijn graph.

A window of `WINDOW` words is an edge of the graph, from the node of its
first `WINDOW` - 1 words to that of its last. Between two branching nodes
(nodes entered or left by different words, or at the end of a text) every
edge occurs exactly where the first one does, so the whole path is one unit:
it is named by its first edge. Spark joins the paths' occurrences to the
path's source, the occurrence that starts earliest, and the coordinates of
both must span equally many words. All but the source are removed.

Only stretches that hold a shared seed (`repeats`) enter the graph. Within a
task, later occurrences of an edge are removed at once and the first alone
goes on, which bounds what a very common passage sends to one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultlens.llm.hashing import (batch_bytes, joined_words, mix, sliding_minimum, text_groups, window_hashes, window_minima,
                                   word_hashes, words_of)
from vaultlens.llm.repeats import FLUSH, bucket_rows, buckets_of, marked, packed, packed_table, shared_seeds, unpacked
from vaultlens.session import materialize

WINDOW = 20
NODE = WINDOW - 1
SEED = 9
SPREAD = NODE - SEED + 1


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the text of each, and where each text's words begin."""
    starts, ends = words_of(data, offsets)
    return word_hashes(data, starts, ends), np.searchsorted(offsets, starts, side="right") - 1, np.searchsorted(starts, offsets[:-1])


def _seeds(data: np.ndarray, offsets: np.ndarray):
    words, text, firsts = _words(data, offsets)
    hashes = window_hashes(words, SEED)
    chosen = np.flatnonzero(window_minima(hashes, SPREAD))
    chosen = chosen[text[chosen] == text[chosen + SEED - 1]]
    return text[chosen], chosen - firsts[text[chosen]], hashes[chosen]


def _nodes(data: np.ndarray, offsets: np.ndarray, places: pa.Array):
    """The nodes that may occur elsewhere: text, place, hash, and the words before and after (0: none)."""
    words, text, firsts = _words(data, offsets)
    hashes = window_hashes(words, SEED)
    if len(hashes) < SPREAD:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 3
    shared = marked(places, firsts, len(words))[: len(hashes)]
    least = sliding_minimum(np.where(shared, hashes, ~np.uint64(0)), SPREAD)
    at = np.flatnonzero((least == sliding_minimum(hashes, SPREAD)) & (text[: len(least)] == text[NODE - 1 :]))
    around = np.concatenate([[np.uint64(0)], words, [np.uint64(0)]])
    owner = np.concatenate([[-1], text, [-1]])
    before = np.where(owner[at] == text[at], around[at], np.uint64(0))
    after = np.where(owner[at + NODE + 1] == text[at], around[at + NODE + 1], np.uint64(0))
    return text[at], at - firsts[text[at]], window_hashes(words, NODE)[at], before, after


def _differs(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row of sorted groups, whether the group has more than one value, or a 0."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, dtype=np.int64)
    least, most = (np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)) if len(group) else (values, values)
    return np.repeat((least != most) | (least == 0), np.diff(np.append(first, len(group))))


def _path_ends(texts: DataFrame) -> DataFrame:
    """Branching nodes as `key`, `start`, `edge`, and runs removed within a task with their `stop`.

    `edge` is null where the edge after the node isn't the task's first of its kind.
    """
    buckets = buckets_of(texts)
    columns = ["nodes", "keys", "places", "before", "after", "flags"]

    def flush(parts: list) -> Iterator[pa.RecordBatch]:
        keys, places, nodes, before, after = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((places, keys, after, nodes))
        keys, places, nodes, before, after = (c[order] for c in (keys, places, nodes, before, after))
        split = _differs(nodes, before) | _differs(nodes, after)
        first = np.append(True, (nodes[1:] != nodes[:-1]) | (after[1:] != after[:-1])) & (after != 0)
        later = ~first & (after != 0)
        order = np.lexsort((places, keys))
        keys, places, nodes, before, after, split, first, later = (c[order] for c in (keys, places, nodes, before, after, split, first, later))
        follows = np.append(False, (keys[1:] == keys[:-1]) & (places[1:] == places[:-1] + 1))
        sent = first | (follows & np.append(False, first[:-1]))
        flags = (split + 2 * first).astype(np.uint8)
        rows = list(bucket_rows(buckets, nodes[sent], nodes[sent], keys[sent], places[sent].astype(np.int32), before[sent], after[sent], flags[sent]))
        opens = later & ~(follows & np.append(False, later[:-1]))
        closes = later & ~np.append(follows[1:] & later[1:], False)
        if opens.any():
            rows.append((int(keys[0] % buckets), b"", packed(keys[opens]), packed(places[opens].astype(np.int32)),
                         packed((places[closes] + WINDOW).astype(np.int32)), b"", b""))
        yield from packed_table(rows, ["bucket", *columns]).to_batches()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            done = 0
            for group in text_groups(batch["text"]):
                text, *rest = _nodes(*batch_bytes(group), batch["places"].slice(done, len(group)))
                keys = batch["key"].slice(done, len(group)).to_numpy(zero_copy_only=False)
                done += len(group)
                if len(text):
                    parts.append((keys[text].astype(np.int64), *rest))
                    size += len(text)
                if size >= FLUSH // 2:
                    yield from flush(parts)
                    parts, size = [], 0
        if parts:
            yield from flush(parts)

    def branching(table: pa.Table) -> pa.Table:
        settled = np.array([not x for x in table["nodes"].to_pylist()])
        known, sent = table.filter(pa.array(settled)), table.filter(pa.array(~settled))
        kinds = (np.uint64, np.int64, np.int32, np.uint64, np.uint64, np.uint8)
        nodes, keys, places, before, after, flags = (unpacked(sent, c, k) for c, k in zip(columns, kinds, strict=True))
        order = np.argsort(nodes, kind="stable")
        nodes, keys, places, before, after, flags = (c[order] for c in (nodes, keys, places, before, after, flags))
        ends = _differs(nodes, before) | _differs(nodes, after) | _differs(nodes, 2 - (flags & 1))
        ends |= (flags & 1) == 1
        edge = mix(nodes ^ mix(after)).view(np.int64)[ends]
        local, starts, stops = unpacked(known, "keys", np.int64), unpacked(known, "places", np.int32), unpacked(known, "before", np.int32)
        return pa.table({
            "key": pa.array(np.concatenate([keys[ends], local])), "start": pa.array(np.concatenate([places[ends], starts])),
            "stop": pa.concat_arrays([pa.nulls(int(ends.sum()), pa.int32()), pa.array(stops)]),
            "edge": pa.concat_arrays([pa.array(edge, mask=(flags[ends] & 2) == 0), pa.nulls(len(local), pa.int64())])})

    return texts.mapInArrow(gather, "bucket int, " + ", ".join(f"{c} binary" for c in columns)) \
        .groupBy("bucket").applyInArrow(branching, "key long, start int, stop int, edge long")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """`key`, `starts` and `stops` of the word spans that also start earlier.

    `documents` has a long `key` and `text`.
    """
    texts = documents.join(shared_seeds(documents, _seeds), "key")
    ends = materialize(_path_ends(texts))
    following = F.lead("start").over(Window.partitionBy("key").orderBy("start"))
    paths = ends.where("stop IS NULL").withColumn("next", following).where("edge IS NOT NULL AND next IS NOT NULL") \
        .select("edge", "key", "start", (F.col("next") - F.col("start")).alias("length"))
    sources = paths.groupBy("edge", "length").agg(F.min(F.struct("key", "start")).alias("source"), F.count("*").alias("times")).where("times > 1")
    copies = paths.join(sources, ["edge", "length"]).where(F.struct("key", "start") != F.col("source")) \
        .select("key", "start", (F.col("start") + F.col("length") + NODE).alias("stop"))
    spans = copies.union(ends.where("stop IS NOT NULL").select("key", "start", "stop"))
    return spans.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))


def _covered(size: int, firsts: np.ndarray, starts: pa.Array, stops: pa.Array) -> np.ndarray:
    """A flag per unit of a batch: true inside the listed spans of each text."""
    steps = np.zeros(size + 1, dtype=np.int64)
    shift = np.repeat(firsts, np.diff(starts.offsets.to_numpy()))
    np.add.at(steps, starts.flatten().to_numpy() + shift, 1)
    np.subtract.at(steps, stops.flatten().to_numpy() + shift, 1)
    return np.cumsum(steps)[:size] > 0


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words of passages that start earlier in the table.

    A window of 20 words is removed where the same words also start in a
    document with a smaller key, or earlier in the same one. Returns the key,
    `n_words`, `n_removed` and `kept` (the other words, joined by one space).
    Null texts have no words. Keys are distinct whole numbers; documents without
    a key have no place in the order, so they stay whole and no other loses
    words to them.
    """
    every = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    texts = every.where("key IS NOT NULL")
    spans = repeated_spans(texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in text_groups(batch["text"]):
                rows = batch.slice(done, len(group))
                done += len(group)
                data, offsets = batch_bytes(group)
                starts, ends = words_of(data, offsets)
                firsts = np.searchsorted(starts, offsets)
                removed = _covered(len(starts), firsts[:-1], rows["starts"], rows["stops"])
                joined, begins = joined_words(data, starts[~removed], ends[~removed])
                kept = np.append(0, np.cumsum(~removed))[firsts]
                edges = np.append(begins, len(joined))[kept]
                yield pa.RecordBatch.from_arrays([
                    rows["key"], pa.array(np.diff(firsts)), pa.array(np.diff(firsts) - np.diff(kept)),
                    pa.array([joined[a : max(a, b - 1)].decode() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())],
                    ["key", "n_words", "n_removed", "kept"])

    none = F.array().cast("array<int>")
    return texts.join(spans, "key", "left").unionByName(every.where("key IS NULL"), allowMissingColumns=True).select("key", "text", F.coalesce("starts", none).alias("starts"), F.coalesce("stops", none).alias("stops")) \
        .mapInArrow(cut, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of the rest."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
