"""The prefix tree of a set of conversations, with what sharing prefixes saves.

Conversations that start with the same turns share nodes. Each one becomes the
list of its turns' digests; sorted by these lists, conversations lie in the
order in which a walk through the tree meets them. Spark sorts them by ranges,
and each task cuts its range into shards of bounded size. A shard writes its
part of the tree as balanced parentheses: a node opens, its subtree follows, it
closes. The running excess of open parentheses, with minima per block, finds
where a node closes and so where its subtree ends; leaves are counted by
ranking the pairs "()", and savings come from cumulative sums.

Only nodes on the way to a shard's first or last conversation, its spine, can
go on in another shard. Spines are merged in order, shard by shard, in one
pass that holds one path of the tree. Their size depends on the number of
shards and the length of conversations, not on the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.session import materialize

#: Conversations and turns after which a shard is closed.
SHARD_ROWS, SHARD_TURNS = 1 << 16, 1 << 19
#: Parentheses per block of the excess, and nodes looked up at a time.
BLOCK, LOOKUPS = 64, 1 << 15

COUNTS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODE = f"{COUNTS}, parent_conv_id long, ends_sha256 string"
#: What a shard knows of a spine node: its own members, and the sums over children outside the spine.
SPINE = "depth: long, turn: binary, length: long, conv_id: long, n_convs: long, n_children: long, n_leaves: long, saved_tokens: long, ends: string"
SHARDS = f"{NODE}, shard long, hangs_on long, spine array<struct<{SPINE}>>"


def _columns(schema: str) -> list[str]:
    return [part.split()[0].rstrip(":") for part in schema.split(", ")]


def closing_places(parens: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parenthesis that opens at each of `opens` closes.

    `parens` is True for opening ones. The excess first falls below its value
    at `opens` there: looked for in the same block, then by the minima of
    ever larger runs of blocks, then inside the block found.
    """
    excess = np.cumsum(np.where(parens, 1, -1)).astype(np.int32)
    blocks = np.append(excess, np.full(-len(excess) % BLOCK, np.iinfo(np.int32).max, dtype=np.int32)).reshape(-1, BLOCK)
    tree = [blocks.min(axis=1)]
    while len(tree[-1]) > 1:
        if len(tree[-1]) % 2:
            tree[-1] = np.append(tree[-1], np.int32(np.iinfo(np.int32).max))
        tree.append(tree[-1].reshape(-1, 2).min(axis=1))
    closes, columns = np.empty(len(opens), dtype=np.int64), np.arange(BLOCK)
    for at in range(0, len(opens), LOOKUPS):
        places = opens[at : at + LOOKUPS]
        below, block = excess[places] - 1, places // BLOCK
        fits = (blocks[block] <= below[:, None]) & (columns > (places % BLOCK)[:, None])
        far = np.flatnonzero(~fits.any(axis=1))
        run, level, found = block[far] + 1, np.full(len(far), -1), below[far]
        for height, least in enumerate(tree):
            here = (level < 0) & (run % 2 == 1)
            here[here] = least[run[here]] <= found[here]
            level[here] = height
            run = np.where(level < 0, (run + 1) >> 1, run)
        for height in range(len(tree) - 1, 0, -1):
            here = level == height
            left = run[here] * 2
            run[here] = left + (tree[height - 1][left] > found[here])
            level[here] = height - 1
        block = block.copy()
        block[far] = run
        fits[far] = blocks[run] <= found[:, None]
        closes[at : at + LOOKUPS] = block * BLOCK + fits.argmax(axis=1)
    return closes


def _shared_turns(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """With how many equal turns each conversation and the one before it start (-1 for the first)."""
    shared = np.append(-1, np.minimum(sizes[1:], sizes[:-1]))
    rows = np.flatnonzero(shared > 0)
    if len(rows):
        counts = shared[rows]
        firsts = np.cumsum(counts) - counts
        place = np.arange(int(counts.sum())) - np.repeat(firsts, counts)
        same = (turns[np.repeat(starts[rows], counts) + place] == turns[np.repeat(starts[rows - 1], counts) + place]).all(axis=1)
        shared[rows] = np.minimum.reduceat(np.where(same, np.repeat(counts, counts), place), firsts)
    return shared


def _hash_of(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


NO_ENDS = hashlib.sha256(b"").hexdigest()


def shard_nodes(convs: np.ndarray, turns: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, shard: int) -> pa.RecordBatch:
    """The nodes of one shard: complete ones, and one row that holds its spine.

    `convs` are sorted by their turns; `turns` (digests, as two numbers
    each) and `lengths` hold the turns of all of them in a row, `sizes` how many each one has.
    """
    starts, rows = np.cumsum(sizes) - sizes, len(convs)
    shared = _shared_turns(turns, starts, sizes)
    new = sizes - np.maximum(shared, 0)
    # Nodes in the order of the walk: the root, then what each conversation adds.
    source = np.repeat(starts + sizes - np.cumsum(new), new) + np.arange(int(new.sum()))
    depth = np.append(0, source - np.repeat(starts, new) + 1)
    length, nodes = np.append(0, lengths[source]), len(source) + 1
    turn = np.concatenate([np.zeros((1, 2), dtype=np.uint64), turns[source]])
    ends_at = np.cumsum(new)
    # Each conversation's new nodes open, then all close that the next one doesn't share.
    closed = sizes - np.append(shared[1:], -1)
    runs = np.column_stack([new, closed]).ravel()
    runs[0] += 1
    parens = np.repeat(np.tile([True, False], rows), runs)
    opens = np.flatnonzero(parens)
    closes = closing_places(parens, opens)
    after = np.arange(nodes) + (closes - opens + 1) // 2
    leaves = np.cumsum(parens & ~np.append(parens[1:], False))
    n_leaves = leaves[closes] - leaves[opens] + ~parens[opens + 1]
    low, high = np.searchsorted(ends_at, np.arange(nodes)), np.searchsorted(ends_at, after)
    members = high - low
    smallest = np.minimum.reduceat(np.append(convs, np.iinfo(np.int64).max), np.column_stack([low, high]).ravel())[::2]
    saved = np.append(0, np.cumsum((members - 1) * length))
    saved = saved[after] - saved[:-1]
    # The parent is the last node before this one that lies one level higher.
    order = np.lexsort((np.arange(nodes), depth))
    keys = depth[order] * nodes + order
    parent = order[np.maximum(np.searchsorted(keys, (depth - 1) * nodes + np.arange(nodes)) - 1, 0)]
    spine = (low == 0) | (high == rows)
    inner = np.flatnonzero(~spine)
    place_in_spine = np.cumsum(spine) - 1
    first_end, last_end = np.searchsorted(ends_at, np.arange(nodes)), np.searchsorted(ends_at, np.arange(nodes), side="right")
    children = np.bincount(parent[1:], minlength=nodes)
    over = lambda values: np.bincount(parent[inner], weights=None if values is None else values[inner], minlength=nodes).astype(np.int64)[spine]
    # Weights are summed as doubles, which is exact below 2**53.
    spine_values = {
        "depth": depth[spine], "turn": [t.tobytes() for t in turn[spine]], "length": length[spine], "conv_id": smallest[spine], "n_convs": members[spine],
        "n_children": over(None), "n_leaves": over(n_leaves), "saved_tokens": over(saved),
        "ends": [",".join(map(str, convs[first_end[v] : last_end[v]].tolist())) for v in np.flatnonzero(spine)]}
    entries = pa.StructArray.from_arrays([pa.array(v) for v in spine_values.values()], list(spine_values))
    hangs = spine[parent[inner]]
    hashes = [_hash_of(convs[a:b]) if b > a else NO_ENDS for a, b in zip(first_end[inner].tolist(), last_end[inner].tolist(), strict=True)]
    columns = {
        "conv_id": pa.array(smallest[inner]), "depth": pa.array(depth[inner]), "n_convs": pa.array(members[inner]), "n_children": pa.array(children[inner]),
        "n_leaves": pa.array(n_leaves[inner]), "saved_tokens": pa.array(saved[inner]), "parent_conv_id": pa.array(smallest[parent[inner]], mask=hangs),
        "ends_sha256": pa.array(hashes, pa.string()), "shard": pa.array(np.full(len(inner), shard)),
        "hangs_on": pa.array(place_in_spine[parent[inner]], mask=~hangs)}
    # The last row holds the spine.
    columns = {n: pa.concat_arrays([a, pa.array([shard if n == "shard" else None], a.type)]) for n, a in columns.items()}
    offsets = pa.array(np.append(np.zeros(len(inner) + 1), len(entries)).astype(np.int32))
    columns["spine"] = pa.ListArray.from_arrays(offsets, entries, mask=pa.array(np.arange(len(inner) + 1) < len(inner)))
    return pa.RecordBatch.from_pydict(columns)


def _shards(rows: int, turns: int):
    """Cuts a task's sorted conversations into shards and gives their nodes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, rows_held, turns_held = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            sizes = np.diff(batch["lengths"].offsets.to_numpy()).astype(np.int64)
            before, at = np.append(0, np.cumsum(sizes)), 0
            while at < len(batch):
                end = int(np.searchsorted(before, before[at] + turns - turns_held, side="right")) - 1
                end = max(at + 1, min(end, at + rows - rows_held, len(batch)))
                part = batch.slice(at, end - at)
                digests = np.frombuffer(b"".join(part["path"].to_pylist()), dtype=np.uint64).reshape(-1, 2)
                held.append((part["conv_id"].to_numpy(), digests, part["lengths"].flatten().to_numpy(), sizes[at:end]))
                rows_held, turns_held, at = rows_held + end - at, turns_held + len(digests), end
                if rows_held >= rows or turns_held >= turns:
                    yield shard_nodes(*map(np.concatenate, zip(*held, strict=True)), shard)
                    shard, held, rows_held, turns_held = shard + 1, [], 0, 0
        if held:
            yield shard_nodes(*map(np.concatenate, zip(*held, strict=True)), shard)

    return cut


class _Open:
    """A spine node whose subtree may go on in the next shard."""

    def __init__(self, number: int, parent: int | None, part: dict):
        self.number, self.parent, self.turn, self.length = number, parent, part["turn"], part["length"]
        self.conv_id, self.convs, self.children, self.leaves, self.saved = part["conv_id"], 0, 0, 0, 0
        self.ends, self.some = hashlib.sha256(), False

    def add(self, part: dict) -> None:
        self.conv_id = min(self.conv_id, part["conv_id"])
        self.convs += part["n_convs"]
        self.children += part["n_children"]
        self.leaves += part["n_leaves"]
        self.saved += part["saved_tokens"]
        if part["ends"]:
            self.ends.update((("," if self.some else "") + part["ends"]).encode())
            self.some = True


MERGED = f"{COUNTS}, ends_sha256 string, node long, parent long, shard long, place long"


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spines in order -> one row per merged node, and which node each shard's spine entries are.

    Holds the path of open nodes only.
    """
    path: list[_Open] = []
    count = 0
    rows: list[dict] = []

    def close_down_to(depth: int) -> None:
        while len(path) > depth:
            done = path.pop()
            leaves, saved = done.leaves or 1, done.saved + (done.convs - 1) * done.length
            if path:
                path[-1].children += 1
                path[-1].leaves += leaves
                path[-1].saved += saved
            rows.append({"conv_id": done.conv_id, "depth": len(path), "n_convs": done.convs, "n_children": done.children, "n_leaves": leaves,
                         "saved_tokens": saved, "ends_sha256": done.ends.hexdigest(), "node": done.number, "parent": done.parent})

    schema = pa.schema([(n, pa.string() if n == "ends_sha256" else pa.int64()) for n in _columns(MERGED)])
    for batch in batches:
        for shard, spine in zip(batch["shard"].to_pylist(), batch["spine"], strict=True):
            for place, part in enumerate(spine.as_py()):
                depth = part["depth"]
                if len(path) <= depth or path[depth].turn != part["turn"]:
                    close_down_to(depth)
                    path.append(_Open(count, path[-1].number if path else None, part))
                    count += 1
                path[depth].add(part)
                rows.append({"node": path[depth].number, "shard": shard, "place": place})
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows.clear()
    close_down_to(0)
    yield pa.RecordBatch.from_pylist(rows, schema)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """`conv_id`, `path` (16 bytes per turn) and `lengths` (code points per turn) of each conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The role's length keeps ("a", "bc") and ("ab", "c") apart.
    digest = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        "turn", digest.alias("digest"), F.length(text).cast("long").alias("length")).alias("entry"))
    if conversations is not None:
        rows = rows.union(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["entry"].dataType)))
    # collect_list leaves out the null entries of conversations without turns.
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries")).select(
        "conv_id", F.unhex(F.array_join(F.col("entries.digest"), "")).alias("path"), F.col("entries.length").alias("lengths"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      shard_rows: int = SHARD_ROWS, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node: a sequence of (role, text) that conversations start with.

    `turns` holds `conv_id`, `turn`, `role` and `text`; other columns are
    ignored. A conversation's turns go by `turn`, null first, equal ones in a
    fixed order; a null role or text counts as empty, and rows without
    `conv_id` are left out. `conversations` may name (in `conv_id`) some that
    have no turns: they end at the root. Without any conversation there is no node.

    Columns: `conv_id`, the smallest of the conversations that start with the
    sequence, and `n_convs`, how many these are; `depth`, its number of turns;
    `parent_conv_id`, the parent's `conv_id` (null for the root); `n_children`;
    `n_leaves` of its subtree; `saved_tokens`, the characters of text that
    sharing saves in its subtree; `ends_sha256`, the hash of the ascending ids
    of the conversations that end there, joined by commas.
    """
    paths = materialize(conversation_paths(turns, conversations))
    shards = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                         .mapInArrow(_shards(shard_rows, shard_turns), SHARDS))
    merged = materialize(shards.where("spine IS NOT NULL").select("shard", "spine").repartition(1).sortWithinPartitions("shard")
                         .mapInArrow(_merge_spines, MERGED))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    known = merged.where("conv_id IS NOT NULL")
    above = known.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    spines = known.join(above, "parent", "left").select(*columns)
    places = merged.where("shard IS NOT NULL").select("node", "shard", F.col("place").alias("hangs_on")) \
        .join(known.select("node", F.col("conv_id").alias("parent_conv_id")), "node").drop("node")
    nodes = shards.where("spine IS NULL").drop("spine")
    hanging = nodes.where("hangs_on IS NOT NULL").drop("parent_conv_id").join(places, ["shard", "hangs_on"]).select(*columns)
    return nodes.where("hangs_on IS NULL").select(*columns).union(hanging).union(spines)
