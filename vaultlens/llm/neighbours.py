"""Approximate nearest neighbours by inner product over an NN-descent graph.

The index is a graph that links every vector to its best known neighbours.
It starts from vectors that fall next to each other when sorted by the signs
of random projections, and improves by rounds of Spark joins: each vector
brings its neighbours (and those that name it) together, and these learn of
each other, since a neighbour's neighbour is likely a neighbour. Queries walk
the graph greedily: they expand the best vectors seen until none of these is
left, and the best are ranked again on the original vectors.

Vectors travel as one signed byte per component, each with a scale of its own,
so one very large vector costs the others no precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultlens.session import materialize

#: Neighbours kept per vector, and vectors that may name one in a round.
DEGREE = 32
#: What a vector tells each neighbour at most, per meeting.
NEWS = 8
#: Vectors compared with each other at the start.
BLOCK = 256
ORDERINGS = 4
#: Rounds end once fewer than this share of all list entries are new.
SETTLED = 0.01
LISTS = "id long, ids array<long>, scores array<float>"


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """`id` and `vector` (doubles) of rows that can be compared.

    Vectors that are null, zero, hold a null or non-finite component, or have
    another length than most are left out.
    """
    rows = table.where(F.col(key).isNotNull() & F.col(vector).isNotNull()) \
        .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    return rows.where(F.size("vector") == (length or 0))


def _encoded(vectors: DataFrame) -> DataFrame:
    """`id` and `code`: a scale as a 4-byte float, then each component as a signed byte.

    Scales are relative to that of a typical vector and kept within what
    products of floats can hold.
    """
    typical = vectors.agg(F.percentile_approx(F.array_max(F.transform("vector", F.abs)), 0.5)).first()[0] or 1.0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                largest = np.abs(matrix).max(axis=1)
                codes = np.rint(matrix / largest[:, None] * 127).astype(np.int8)
                with np.errstate(over="ignore"):
                    scales = np.clip(largest / typical, 1e-30, 1e30).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array([s.tobytes() + c.tobytes() for s, c in zip(scales, codes, strict=True)], pa.binary())], ["id", "code"])

    return vectors.mapInArrow(encode, "id long, code binary")


def _matrix(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The components of each code, up to 127, and its scale.

    A vector ranks others by their components times their scale; its own
    scale changes no order and is left out.
    """
    rows = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.int8).reshape(len(codes), -1)
    return rows[:, 4:].astype(np.float32), np.ascontiguousarray(rows[:, :4]).view(np.float32)[:, 0]


def _lists(ids: np.ndarray, others: np.ndarray, scores: np.ndarray, good: np.ndarray) -> pa.RecordBatch:
    """One row per id with the `good` entries of its row of `others` and `scores`."""
    some = good.any(axis=1)
    offsets = pa.array(np.append(0, np.cumsum(good[some].sum(axis=1))).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(ids[some]), pa.ListArray.from_arrays(offsets, pa.array(others[some][good[some]])),
        pa.ListArray.from_arrays(offsets, pa.array(scores[some][good[some]].astype(np.float32)))], ["id", "ids", "scores"])


def _first_lists(codes: DataFrame, seed: int) -> DataFrame:
    """Neighbours within blocks of vectors whose projections have like signs."""

    def sign_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix, _ = _matrix(batch["code"])
                planes = np.random.default_rng(seed).normal(size=(matrix.shape[1], 30))
                signs = (matrix @ planes > 0) @ (1 << np.arange(30))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["code"], pa.array(signs.astype(np.int64))], ["id", "code", "signs"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (matrix, scales) = batch["id"].to_numpy(), _matrix(batch["code"]) if len(batch) else (None, None)
            for at in range(0, len(ids), BLOCK):
                own, block = ids[at : at + BLOCK], matrix[at : at + BLOCK]
                scores = block @ block.T * scales[at : at + BLOCK]
                np.fill_diagonal(scores, -np.inf)
                best = np.argsort(-scores, axis=1)[:, : DEGREE // ORDERINGS]
                scores = np.take_along_axis(scores, best, axis=1)
                yield _lists(own, own[best], scores, np.isfinite(scores))

    return codes.mapInArrow(sign_key, "id long, code binary, signs long").sort("signs", "id").mapInArrow(compare, LISTS)


def _best(lists: DataFrame, most: int, own: dict[str, str]) -> DataFrame:
    """The `most` best distinct neighbours of each vector from all its lists.

    Columns in `own` (names and types) come from the one row of a vector that has them.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["ids"].offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), sizes)
            ids, scores = batch["ids"].flatten().to_numpy(), batch["scores"].flatten().to_numpy()
            order = np.lexsort((ids, -scores, row))
            row, ids, scores = row[order], ids[order], scores[order]
            new = np.append(True, (row[1:] != row[:-1]) | (ids[1:] != ids[:-1]))[: len(row)]
            row, ids, scores = row[new], ids[new], scores[new]
            counts = np.bincount(row, minlength=len(batch))
            kept = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) < most
            offsets = pa.array(np.append(0, np.cumsum(np.minimum(counts, most))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(offsets, pa.array(ids[kept])),
                                              pa.ListArray.from_arrays(offsets, pa.array(scores[kept])), *[batch[c] for c in own]], ["id", "ids", "scores", *own])

    return lists.groupBy("id").agg(F.flatten(F.collect_list("ids")).alias("ids"), F.flatten(F.collect_list("scores")).alias("scores"),
                                   *[F.first(c, ignorenulls=True).alias(c) for c in own]) \
        .mapInArrow(merge, ", ".join([LISTS, *[f"{c} {kind}" for c, kind in own.items()]]))


def _guests(graph: DataFrame, turn: int) -> DataFrame:
    """Who meets at each `host`: its neighbours and those that name it, with their codes and worst scores.

    A host that very many name meets a changing sample of them; they are cut
    before they are sent.
    """
    worst = F.when(F.size("scores") >= DEGREE, F.array_min("scores")).otherwise(F.lit(float("-inf")).cast("float")).alias("worst")
    neighbours = graph.select(F.col("id").alias("host"), F.explode("ids").alias("id")).join(graph.select("id", worst, "code"), "id")
    draw = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("id", F.lit(turn)), "id"))
    naming = graph.select(F.explode("ids").alias("host"), "id", worst, "code").withColumn("draw", draw).where(F.col("draw") <= DEGREE)
    return neighbours.select("host", "id", "worst", "code").union(naming.drop("draw"))


def _introductions(graph: DataFrame, turn: int) -> DataFrame:
    """What each vector's neighbours learn of each other when they meet there."""
    tables = _guests(graph, turn).groupBy("host").agg(F.collect_list(F.struct("id", "worst", "code")).alias("guests"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                lists = batch["guests"].slice(at, 128)
                flat, table_of = lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                # A guest that the host names and that names the host came twice.
                _, once = np.unique(np.stack([table_of, flat.field("id").to_numpy()]), axis=1, return_index=True)
                flat, sizes = flat.take(pa.array(once)), np.bincount(table_of[once], minlength=len(lists))
                seat = np.arange(sizes.max()) < sizes[:, None]
                ids, worst = np.zeros(seat.shape, dtype=np.int64), np.full(seat.shape, np.inf)
                codes, scales = _matrix(flat.field("code"))
                table, scale = np.zeros((*seat.shape, codes.shape[1]), dtype=np.float32), np.zeros(seat.shape, dtype=np.float32)
                ids[seat], worst[seat], table[seat], scale[seat] = flat.field("id").to_numpy(), flat.field("worst").to_numpy(), codes, scales
                scores = table @ table.transpose(0, 2, 1) * scale[:, None, :]
                scores[np.broadcast_to(~seat[:, None, :], scores.shape)] = -np.inf
                scores[:, np.arange(seat.shape[1]), np.arange(seat.shape[1])] = -np.inf
                news = min(NEWS, seat.shape[1])
                best = np.argpartition(-scores, news - 1, axis=2)[:, :, :news]
                scores = np.take_along_axis(scores, best, axis=2)
                others = np.take_along_axis(np.broadcast_to(ids[:, None, :], (*seat.shape, seat.shape[1])), best, axis=2)
                good = (scores > worst[:, :, None]) & np.isfinite(scores)
                yield _lists(ids.ravel(), others.reshape(-1, news), scores.reshape(-1, news), good.reshape(-1, news))

    return tables.mapInArrow(meet, LISTS)


def neighbour_graph(codes: DataFrame, rounds: int = 8) -> DataFrame:
    """`id`, `ids`, `scores` and `code`: each vector's best neighbours after up to `rounds` rounds.

    Rounds end early once few list entries are new (`SETTLED`); unlike a sum
    of scores, that doesn't depend on the largest vectors. A vector's row
    carries its code and comes through the merge of its lists, so a round
    needs no joins but the one that brings neighbours together.
    """
    nothing = [F.array().cast("array<long>").alias("ids"), F.array().cast("array<float>").alias("scores")]
    missing = F.lit(None).cast("binary").alias("code")
    lists = codes.select("id", *nothing, "code")
    for seed in range(ORDERINGS):
        lists = lists.union(_first_lists(codes, seed).select("*", missing))
    graph = materialize(_best(lists, DEGREE, {"code": "binary"}))
    for turn in range(rounds):
        told = _introductions(graph, turn).select("*", missing, F.lit(None).cast("array<long>").alias("known"))
        merged = _best(graph.select("id", "ids", "scores", "code", F.col("ids").alias("known")).union(told), DEGREE, {"code": "binary", "known": "array<long>"})
        state = materialize(merged.withColumn("new", F.size(F.array_except("ids", "known"))).drop("known"))
        graph = state.drop("new")
        news, entries = state.agg(F.sum("new"), F.sum(F.size("ids"))).first()
        if (news or 0) <= SETTLED * (entries or 0):
            break
    return graph


def _walk(graph: DataFrame, queries: DataFrame, breadth: int, step: int) -> DataFrame:
    """The `breadth` best vectors that each query meets on the graph.

    Each turn expands up to `step` of a query's best; it ends when all are.
    """
    view = materialize(_guests(graph, -1).groupBy("host").agg(F.collect_list(F.struct(F.col("id").alias("other"), "code")).alias("near")))
    own = {"query_code": "binary", "done": "array<long>"}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = batch["near"].flatten()
                sizes = np.diff(batch["near"].offsets.to_numpy())
                codes, scales = _matrix(near.field("code"))
                scores = np.einsum("ij,ij->i", codes, np.repeat(_matrix(batch["query_code"])[0], sizes, axis=0)) * scales
                query, other = np.repeat(batch["query"].to_numpy(), sizes), near.field("other").to_numpy()
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                scores[query == other] = -np.inf
                yield pa.RecordBatch.from_arrays([batch["query"], pa.ListArray.from_arrays(offsets, pa.array(other)),
                                                  pa.ListArray.from_arrays(offsets, pa.array(scores.astype(np.float32)))], ["id", "ids", "scores"])

    state = materialize(graph.join(queries, "id", "left_semi").select("id", "ids", "scores", F.col("code").alias("query_code"), F.array().cast("array<long>").alias("done")))
    while True:
        ahead = F.slice(F.array_except("ids", "done"), 1, step)
        if state.where(F.size(ahead) > 0).isEmpty():
            return state.select("id", "ids")
        front = state.select(F.col("id").alias("query"), "query_code", F.explode(ahead).alias("host")).join(view, "host")
        met = front.select("query", "query_code", "near").mapInArrow(score, LISTS).select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in own.items()])
        state = materialize(_best(state.withColumn("done", F.concat("done", ahead)).union(met), breadth, own))


def _distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """One row per different vector: `vector`, its smallest `id` and the `most` smallest `members`.

    Ids are cut before they are shuffled, so a vector that very many rows
    hold is never gathered.
    """
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return vectors.withColumn("place", place).where(F.col("place") <= most) \
        .groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_set("id")).alias("members"))


def nearest(table: DataFrame, queries: DataFrame, most: int = 20, breadth: int = 200, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `most` nearest vectors found for each query, by largest inner product.

    `queries` holds keys of `table` in a column of the same name; a query is
    not its own neighbour. Returns `query_id`, `rank` from 1, the key and
    `score`, the inner product of the original vectors in double precision;
    equal scores go by smaller key. See `usable_vectors` for what takes part.

    The graph links different vectors; rows with equal vectors share a place
    in it, and a search, and are told apart only in the result.
    """
    vectors = materialize(usable_vectors(table, key, vector))
    # One more than asked for, as a query itself may be among them.
    places = materialize(_distinct_vectors(vectors, most + 1))
    asked = queries.select(F.col(key).cast("long").alias("query_id")).distinct()
    asked = materialize(asked.join(vectors.withColumnRenamed("id", "query_id"), "query_id")
                        .join(places.select("vector", F.col("id").alias("query")), "vector").select("query_id", "query"))
    codes = materialize(_encoded(places.select("id", "vector")))
    starts = asked.select(F.col("query").alias("id")).distinct()
    found = _walk(neighbour_graph(codes), starts, max(breadth, 2 * most), 100)
    # A vector without neighbours in the graph still has its own copies.
    pairs = found.select(F.col("id").alias("query"), F.explode("ids").alias("id")).where("query != id") \
        .union(starts.select(F.col("id").alias("query"), "id")) \
        .join(places, "id").join(places.select(F.col("id").alias("query"), F.col("vector").alias("query_vector")), "query")

    def rank(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        left, right = (np.stack(rows[c].to_numpy()) for c in ("vector", "query_vector"))
        members = rows["members"].to_numpy()
        scores, ids = np.repeat(np.einsum("ij,ij->i", left, right), [len(m) for m in members]), np.concatenate(members)
        order = np.lexsort((ids, -scores))[: most + 1]
        near = pa.StructArray.from_arrays([pa.array(ids[order]), pa.array(scores[order])], ["id", "score"])
        return pa.table({"query": rows["query"][:1], "near": pa.ListArray.from_arrays(pa.array([0, len(near)], pa.int32()), near)})

    best = pairs.groupBy("query").applyInArrow(rank, "query long, near array<struct<id: long, score: double>>")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, most)
    return asked.join(best, "query").select("query_id", F.posexplode(others).alias("place", "near")) \
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("near.id").alias(key), "near.score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(table, table.where("vec_id % 20 = 0").select("vec_id"))
