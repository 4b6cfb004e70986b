"""Removal of byte strings that documents share, by a bounded suffix array.

Any shared string of `LENGTH` bytes holds a shared seed (`repeats`), so only
the surroundings of shared seeds are compared: the fragment of a text within
which every such string with this seed must lie. Fragments meet in the bucket
of their seed. Equal ones are merged first; where a seed has several
different surroundings, their Burrows-Wheeler transform is refined breadth
first: putting the transform's letter before every common prefix gives the
prefixes one byte longer, so common-prefix lengths appear in increasing order
and the expansion stops at `LENGTH`. What then still shares an interval is an
equal string, and belongs to the smallest document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.llm.hashing import batch_bytes, mix, text_groups, window_hashes, window_minima
from vaultlens.llm.repeats import bucket_rows, buckets_of, by_address, lists_per_key, packed, packed_table, shared_seeds, unpacked

LENGTH = 50
SEED = 20
SPREAD = LENGTH - SEED + 1
WIDTH = 2 * LENGTH - SEED
#: A task sends its fragments (of WIDTH bytes each) after this many.
FLUSH = 400_000
#: Fragments in one transform, more only if one seed has more.
TOGETHER = 1_000
NOBODY = np.iinfo(np.int64).max


def _seeds(data: np.ndarray, offsets: np.ndarray):
    hashes = window_hashes(data, SEED)
    chosen = np.flatnonzero(window_minima(hashes, SPREAD))
    text = np.searchsorted(offsets, chosen, side="right") - 1
    inside = chosen + SEED <= offsets[text + 1]
    chosen, text = chosen[inside], text[inside]
    return text, chosen - offsets[text], hashes[chosen]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places sorted by the `depth` or more bytes that follow, by prefix doubling."""
    ranks = np.zeros(len(data), dtype=np.uint64)
    padded = np.append(data.astype(np.uint64), np.zeros(7, dtype=np.uint64))
    for place in range(8):
        ranks = ranks << np.uint64(8) | padded[place : place + len(data)]
    order, size = np.argsort(ranks), 8
    while size < depth:
        sorted_ranks = ranks[order]
        number = np.empty(len(data), dtype=np.uint64)
        number[order] = np.cumsum(np.append(True, sorted_ranks[1:] != sorted_ranks[:-1]))
        ranks = number << np.uint64(32)
        ranks[: len(data) - size] |= number[size:]
        order, size = np.argsort(ranks), 2 * size
    return order


def equal_strings(data: np.ndarray, length: int) -> np.ndarray:
    """A number per place, equal where the same `length` bytes follow.

    Strings that would run over the end count as continued from the start.
    """
    order = suffix_order(np.append(data, data[:length]), length)
    order = order[order < len(data)]
    letters = data[order - 1]
    # Row k holds the string that has the letter of row backward[k] before it.
    backward = np.argsort(letters, kind="stable").astype(np.int32)
    first = letters[backward]
    border = np.append(True, first[1:] != first[:-1])
    opened = border.copy()
    for _ in range(length - 1):
        interval = np.cumsum(border, dtype=np.int32)[backward]
        border = opened | np.append(True, interval[1:] != interval[:-1])
    numbers = np.empty(len(data), dtype=np.int64)
    numbers[order] = np.cumsum(border)
    return numbers


def _holders(fragments: np.ndarray, valid: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The smallest key that holds the string at each of the SPREAD places of each fragment."""
    own = np.where(valid, keys[:, None], NOBODY)
    seeds = window_hashes(fragments[:, SPREAD - 1 : SPREAD - 1 + SEED].ravel(), SEED)[::SEED]
    _, group, size = np.unique(seeds, return_inverse=True, return_counts=True)
    several = np.flatnonzero(size[group] > 1)
    several = several[np.argsort(group[several])]
    # Equal strings have the same seed, so whole groups of a seed can be taken a few at a time.
    borders = np.flatnonzero(np.append(True, np.diff(group[several]) != 0)) if len(several) else several
    cuts = borders[np.unique(np.searchsorted(borders, np.arange(0, len(several), TOGETHER)).clip(max=max(0, len(borders) - 1)))]
    for some in np.split(several, cuts[cuts > 0]) if len(several) else []:
        strings = equal_strings(fragments[some].ravel(), LENGTH).reshape(-1, WIDTH)[:, :SPREAD]
        least = np.full(int(strings.max()) + 1, NOBODY)
        np.minimum.at(least, strings.ravel(), own[some].ravel())
        own[some] = least[strings]
    return own


def _runs(keys: np.ndarray, places: np.ndarray, removed: np.ndarray):
    """Key, start and stop of the bytes under each run of removed strings."""
    edge = np.zeros((len(removed), 1), dtype=np.int8)
    steps = np.diff(np.hstack([edge, removed.astype(np.int8), edge]), axis=1)
    row, start = np.nonzero(steps == 1)
    _, stop = np.nonzero(steps == -1)
    begin = places[row] - (SPREAD - 1)
    return keys[row], begin + start, begin + stop - 1 + LENGTH


def shared_spans(texts: DataFrame) -> DataFrame:
    """`key`, `starts` and `stops` of the byte spans that a smaller key also holds.

    `texts` has a long `key` and `text`.
    """
    buckets = buckets_of(texts)
    columns = ["fragments", "keys", "places", "sizes"]

    def flush(parts: list) -> Iterator[pa.RecordBatch]:
        fragments, keys, places, sizes = (np.concatenate(c) for c in zip(*parts, strict=True))
        alike = _fragment_hashes(fragments, places, sizes)
        _, group = np.unique(alike, return_inverse=True)
        least = np.full(int(group.max()) + 1, NOBODY)
        np.minimum.at(least, group, keys)
        # A fragment that a smaller key of this task also has is settled here.
        later = keys > least[group]
        seeds = window_hashes(np.ascontiguousarray(fragments[:, SPREAD - 1 : SPREAD - 1 + SEED]).ravel(), SEED)[::SEED]
        whole = fragments.view(f"V{WIDTH}").ravel()
        rows = list(bucket_rows(buckets, seeds[~later], whole[~later], keys[~later], places[~later], sizes[~later]))
        if later.any():
            spans = _runs(keys[later], places[later], _valid(places[later], sizes[later]))
            rows.append((int(keys[0] % buckets), b"", *[packed(np.asarray(s, dtype=np.int64)) for s in spans]))
        yield from packed_table(rows, ["bucket", *columns]).to_batches()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count = [], 0
        around = np.arange(WIDTH) - (SPREAD - 1)
        margin = np.zeros(WIDTH, dtype=np.uint8)
        for batch in batches:
            done = 0
            for group in text_groups(batch["text"]):
                rows = batch.slice(done, len(group))
                done += len(group)
                data, offsets = batch_bytes(group)
                text = np.repeat(np.arange(len(group)), np.diff(rows["places"].offsets.to_numpy()))
                places = rows["places"].flatten().to_numpy()
                sizes = np.diff(offsets)[text].astype(np.int32)
                surroundings = np.lib.stride_tricks.sliding_window_view(np.concatenate([margin, data, margin]), WIDTH)
                for at in range(0, len(places), FLUSH):
                    piece = slice(at, at + FLUSH)
                    fragments = surroundings[places[piece] + offsets[text[piece]] + WIDTH - (SPREAD - 1)]
                    rim = np.flatnonzero((places[piece] < SPREAD - 1) | (places[piece] + LENGTH > sizes[piece]))
                    inside = places[piece][rim, None] + around
                    fragments[rim] *= (inside >= 0) & (inside < sizes[piece][rim, None])
                    parts.append((fragments, rows["key"].to_numpy()[text[piece]], places[piece], sizes[piece]))
                    count += len(fragments)
                    if count >= FLUSH:
                        yield from flush(parts)
                        parts, count = [], 0
        if parts:
            yield from flush(parts)

    def settle(table: pa.Table) -> pa.Table:
        known = np.array([not x for x in table["fragments"].to_pylist()])
        sent, table = table.filter(pa.array(~known)), table.filter(pa.array(known))
        keys, places, sizes = unpacked(sent, "keys", np.int64), unpacked(sent, "places", np.int32), unpacked(sent, "sizes", np.int32)
        fragments = unpacked(sent, "fragments", f"V{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
        _, first, group = np.unique(_fragment_hashes(fragments, places, sizes), return_index=True, return_inverse=True)
        least = np.full(len(first), NOBODY)
        np.minimum.at(least, group, keys)
        holders = _holders(fragments[first], _valid(places[first], sizes[first]), least) if len(first) else np.zeros((0, SPREAD), np.int64)
        spans = [np.zeros(0, np.int64)] * 3
        for at in range(0, len(keys), FLUSH):
            piece = slice(at, at + FLUSH)
            found = _runs(keys[piece], places[piece], _valid(places[piece], sizes[piece]) & (holders[group[piece]] < keys[piece, None]))
            spans = [np.append(a, b) for a, b in zip(spans, found, strict=True)]
        spans = [np.append(a, unpacked(table, c, np.int64)) for a, c in zip(spans, columns[1:], strict=True)]
        return by_address(buckets, spans[0], starts=spans[1].astype(np.int32), stops=spans[2].astype(np.int32))

    fragments = texts.mapInArrow(gather, "bucket int, " + ", ".join(f"{c} binary" for c in columns))
    return lists_per_key(fragments.groupBy("bucket").applyInArrow(settle, "bucket int, keys binary, starts binary, stops binary"), "starts", "stops")


def _valid(places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of a fragment's SPREAD strings lie wholly within the text."""
    start = places[:, None] - (SPREAD - 1) + np.arange(SPREAD)
    return (start >= 0) & (start + LENGTH <= sizes[:, None])


def _fragment_hashes(fragments: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each fragment and of how much of it lies within the text."""
    hashes = np.minimum(places, SPREAD).astype(np.uint64) * np.uint64(256) + np.minimum(sizes - places, LENGTH).astype(np.uint64)
    for column in np.ascontiguousarray(fragments).view(np.uint64).T:
        hashes = mix(hashes ^ column) + np.uint64(1)
    return hashes


def remove_shared_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the byte strings that a document with a smaller key also holds.

    Every byte covered by such a string of 50 bytes is removed. Returns the
    key, `n_bytes`, `n_removed`, `n_spans` (runs of removed bytes) and `kept`,
    the other bytes. Null texts are empty. Keys are distinct whole numbers;
    documents without a key stay whole, and no other loses bytes to them.
    """
    every = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    texts = every.where("key IS NOT NULL")
    seeds = shared_seeds(texts, _seeds)
    # Dealt out by key once; both joins below read the same exchange.
    texts = texts.repartition(buckets_of(documents), "key")
    spans = shared_spans(texts.join(seeds, "key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in text_groups(batch["text"]):
                rows = batch.slice(done, len(group))
                done += len(group)
                data, offsets = batch_bytes(group)
                steps = np.zeros(len(data) + 1, dtype=np.int32)
                shift = np.repeat(offsets[:-1], np.diff(rows["starts"].offsets.to_numpy()))
                np.add.at(steps, rows["starts"].flatten().to_numpy() + shift, 1)
                np.subtract.at(steps, rows["stops"].flatten().to_numpy() + shift, 1)
                removed = np.cumsum(steps)[:-1] > 0
                opens = removed & ~np.append(False, removed[:-1])
                borders = offsets[:-1][offsets[:-1] < len(data)]
                opens[borders] = removed[borders]
                gone, runs = (np.append(0, np.cumsum(flags))[offsets] for flags in (removed, opens))
                kept, ends = data[~removed].tobytes(), offsets - gone
                yield pa.RecordBatch.from_arrays([
                    rows["key"], pa.array(np.diff(offsets)), pa.array(np.diff(gone)), pa.array(np.diff(runs)),
                    pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                    ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    def without(rows: DataFrame) -> DataFrame:
        none = F.array().cast("array<int>")
        return rows.select("key", "text", F.coalesce("starts", none).alias("starts"), F.coalesce("stops", none).alias("stops")) \
            .mapInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")

    # The texts themselves must not meet in the union: it would rename them, and the two joins would then not share their exchange.
    unkeyed = every.where("key IS NULL").withColumns(dict.fromkeys(("starts", "stops"), F.lit(None).cast("array<int>")))
    return without(texts.join(spans, "key", "left")).union(without(unkeyed)).withColumnRenamed("key", key)


def document_shared_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as shared, and a digest of the rest."""
    found = remove_shared_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
