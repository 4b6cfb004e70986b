"""Where texts share content: sampled seeds, exchanged in packed form.

Of the runs of `length` units in a text (bytes or words), those with the
smallest hash among `width` neighbours are its seeds. Equal stretches of
`length + width - 1` units choose the same seed, so a stretch can only occur
elsewhere if its seed does. About 2 / (width + 1) of the units start a seed.

Seeds travel as arrays, a few rows per task and bucket, instead of a row
each. A task settles by itself what repeats within its own texts and sends
one witness of it, so a seed that a third of all texts hold reaches its
bucket once per task and not once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultlens.llm.hashing import batch_bytes, mix, text_groups

PACKED = "bucket int, hashes binary, keys binary, places binary"
#: A task sends what it has gathered after this many entries.
FLUSH = 2_000_000
NO_PLACE = -1


def buckets_of(frame: DataFrame) -> int:
    """One bucket per shuffle partition, which are sized to the data."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes, whole numbers by byte planes."""
    planes = values.view(np.uint8).reshape(len(values), -1).T if values.dtype.kind in "iu" else values
    raw = planes.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True) if raw else b""


def bucket_rows(buckets: int, hashes: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The entries of each bucket: its number and their packed values. Hashes choose the bucket."""
    number = (hashes >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[order], np.arange(buckets + 1))
    for bucket in np.flatnonzero(np.diff(cuts)):
        chosen = order[cuts[bucket] : cuts[bucket + 1]]
        yield (int(bucket), *[packed(column[chosen]) for column in columns])


def packed_table(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of a bucket number and packed columns."""
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], names)


def unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """All entries of a packed column, one after the other."""
    parts = [np.zeros(0, dtype=kind)]
    for cell in table[column].to_pylist():
        if cell:
            size = int.from_bytes(cell[:8], "little")
            raw = np.frombuffer(pa.decompress(cell[8:], decompressed_size=size, codec="zstd"), dtype=np.uint8)
            planes = np.dtype(kind).itemsize if np.dtype(kind).kind in "iu" else 0
            parts.append((np.ascontiguousarray(raw.reshape(planes, -1).T).ravel() if planes else raw).view(kind))
    return np.concatenate(parts)


def by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Distinct keys, and each column as one list per key."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    offsets = pa.array(np.append(first, len(keys)).astype(np.int32))
    return distinct, [pa.ListArray.from_arrays(offsets, pa.array(c[order].astype(np.int32))) for c in columns]


def shared_seeds(documents: DataFrame, seeds: Callable) -> DataFrame:
    """`key` and `places` of the seeds that also occur elsewhere, in any text.

    `documents` has a long `key` and `text`. `seeds` takes the bytes and
    offsets of a batch and returns each seed's text number, place and hash.
    """
    buckets = buckets_of(documents)

    def flush(parts: list) -> Iterator[pa.RecordBatch]:
        hashes, keys, places = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(hashes)
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        sent, again = np.zeros((2, len(hashes)), dtype=bool)
        sent[order], again[order] = new, ~new | np.append(~new[1:], False)
        told = np.where(again, NO_PLACE, places)[sent].astype(np.int32)
        # Within a bucket the lower half of a hash is enough to find candidates.
        rows = list(bucket_rows(buckets, hashes[sent], hashes[sent].astype(np.uint32), keys[sent], told))
        if again.any():
            rows.append((int(keys[again][0] % buckets), b"", packed(keys[again]), packed(places[again].astype(np.int32))))
        yield from packed_table(rows, ["bucket", "hashes", "keys", "places"]).to_batches()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            done = 0
            for group in text_groups(batch["text"]):
                text, place, hashes = seeds(*batch_bytes(group))
                keys = batch["key"].slice(done, len(group)).to_numpy(zero_copy_only=False)
                done += len(group)
                if len(hashes):
                    parts.append((hashes, keys[text].astype(np.int64), place))
                    size += len(hashes)
                if size >= FLUSH:
                    yield from flush(parts)
                    parts, size = [], 0
        if parts:
            yield from flush(parts)

    def match(table: pa.Table) -> pa.Table:
        settled = np.array([not x for x in table["hashes"].to_pylist()])
        known, sent = table.filter(pa.array(settled)), table.filter(pa.array(~settled))
        hashes, keys, places = unpacked(sent, "hashes", np.uint32), unpacked(sent, "keys", np.int64), unpacked(sent, "places", np.int32)
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(hashes), dtype=bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        again &= places != NO_PLACE
        keys = np.concatenate([keys[again], unpacked(known, "keys", np.int64)])
        places = np.concatenate([places[again], unpacked(known, "places", np.int32)])
        return by_address(buckets, keys, places=places)

    return lists_per_key(documents.select("key", "text").mapInArrow(gather, PACKED)
                         .groupBy("bucket").applyInArrow(match, "bucket int, keys binary, places binary"), "places")


def by_address(buckets: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Entries for `lists_per_key`, packed by the bucket of their key."""
    return packed_table(list(bucket_rows(buckets, mix(keys.astype(np.uint64)), keys, *columns.values())), ["bucket", "keys", *columns])


def lists_per_key(entries: DataFrame, *names: str) -> DataFrame:
    """One row per `key`, with each named column as a list of whole numbers."""

    def deliver(table: pa.Table) -> pa.Table:
        found, lists = by_key(unpacked(table, "keys", np.int64), *[unpacked(table, name, np.int32) for name in names])
        return pa.table({"key": pa.array(found, pa.int64()), **dict(zip(names, lists, strict=True))})

    return entries.groupBy("bucket").applyInArrow(deliver, "key long, " + ", ".join(f"{name} array<int>" for name in names))


def marked(places: pa.Array, firsts: np.ndarray, size: int) -> np.ndarray:
    """A flag per unit of a batch: true at the listed places of each text.

    `firsts` is where each text's units begin.
    """
    flags = np.zeros(size, dtype=bool)
    counts = np.diff(places.offsets.to_numpy())
    flags[places.flatten().to_numpy() + np.repeat(firsts, counts)] = True
    return flags
