"""Language identification with averaged subword embeddings.

Every run of three and of four bytes of a text (A-Z lower-cased) is hashed to
a row of an embedding table; the mean of the rows goes through a linear
softmax. Both are trained by stochastic gradient descent in numpy on a
bounded, per-language sample of the labelled documents. A temperature fitted
on a part of the sample that training leaves out turns the softmax into a
calibrated probability; predictions below a stated probability are rejected.

Since the softmax is linear in the mean, table and output weights multiply
into one small table of scores per subword, so a text costs one lookup per
subword whatever the embedding's width.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.llm.hashing import batch_bytes
from vaultlens.llm.names import free_name

UNDETERMINED = "und"
#: A text is rejected if its likeliest language gets less than this share of what chance leaves.
ABOVE_CHANCE = 1 / 15
BUCKETS = 1 << 16
DIMENSIONS = 16
SUBWORD_LENGTHS = (3, 4)
#: A text is scanned in pieces of this many bytes, which bounds a task's memory.
PIECE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each subword bucket per language; the last row is zero."""

    languages: tuple[str, ...]
    scores: np.ndarray
    temperature: float


def subword_ids(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket of each run of `length` (at most 4) bytes."""
    codes = _LOWER[data]
    count = max(0, len(data) - length + 1)
    packed = np.zeros(count, dtype=np.uint32)
    for place in range(length):
        packed |= codes[place : place + count] << np.uint32(8 * place)
    return (packed * np.uint32(2654435761) + np.uint32(length)) >> np.uint32(16)


def _sampled_subwords(size: int):
    """A UDF: up to `size` subword buckets, drawn evenly from the whole text."""

    @F.arrow_udf("array<int>")
    def sampled(texts: pa.Array) -> pa.Array:
        rows = []
        data, offsets = batch_bytes(texts)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            ids = []
            for length in SUBWORD_LENGTHS:
                count = max(0, end - start - length + 1)
                places = start + np.unique(np.linspace(0, count - 1, size // 2).astype(np.int64)) if count else []
                ids += [subword_ids(data[p : p + length], length) for p in places]
            rows.append(np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32))
        return pa.array(rows, type=pa.list_(pa.int32()))

    return sampled


def _train(rows: list[np.ndarray], labels: np.ndarray, classes: int, steps: int, seed: int):
    """Embeddings and output weights after `steps` mini-batches of 32 texts."""
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, classes), dtype=np.float32)
    for step in range(steps if rows else 0):
        rate = 5.0 * (1 - step / steps)
        batch = random.integers(0, len(rows), 32)
        sizes = np.array([len(rows[i]) for i in batch])
        ids = np.concatenate([rows[i] for i in batch])
        means = np.add.reduceat(table[ids], np.cumsum(sizes) - sizes) / sizes[:, None]
        error = _softmax(means @ weights)
        error[np.arange(len(batch)), labels[batch]] -= 1
        back = (error @ weights.T) / sizes[:, None]
        weights -= rate / len(batch) * (means.T @ error)
        np.subtract.at(table, ids, np.repeat(rate * back, sizes, axis=0).astype(np.float32))
    return table, weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def train_language_model(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                         per_language: int = 1000, subwords: int = 256, steps: int = 2500,
                         seed: int = 7) -> LanguageModel:
    """Fit a model on about `per_language` rows of each label.

    Rows without a label or text are skipped. The sample is drawn by a hash
    of `key`, and each sampled text sends at most `subwords` numbers to the
    driver, so what is gathered is bounded by labels x rows x subwords. With
    no usable row the model knows no language and rejects everything.
    """
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")) \
        .where("label IS NOT NULL AND text IS NOT NULL")
    counts = {r["label"]: r["count"] for r in labelled.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS + 1, 0), np.float32), 1.0)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, int(min(1.0, per_language / counts[k]) * 1_000_000))])
    sample = usable.where(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_000)) < share[F.col("label")]) \
        .select("key", "label", _sampled_subwords(subwords)("text").alias("ids")).toPandas().sort_values("key")
    sample = sample[sample["ids"].map(len) > 0]
    if sample.empty:
        return LanguageModel((), np.zeros((BUCKETS + 1, 0), np.float32), 1.0)
    rows = [np.asarray(x) for x in sample["ids"]]
    labels = np.searchsorted(np.array(languages), sample["label"].to_numpy(dtype=str))
    held = np.arange(len(rows)) % 5 == 4
    table, weights = _train([r for r, h in zip(rows, held, strict=True) if not h], labels[~held], len(languages), steps, seed)
    scores = np.vstack([table @ weights, np.zeros((1, len(languages)), np.float32)]).astype(np.float32)
    return LanguageModel(languages, scores, _temperature(scores, [r for r, h in zip(rows, held, strict=True) if h], labels[held]))


def _temperature(scores: np.ndarray, rows: list[np.ndarray], labels: np.ndarray) -> float:
    """The factor on the logits under which the left-out labels are likeliest."""
    if not rows:
        return 1.0
    logits = np.array([scores[r].mean(axis=0) for r in rows])
    choices = np.geomspace(0.1, 10, 41)
    losses = [-np.log(_softmax(logits * c)[np.arange(len(rows)), labels] + 1e-9).mean() for c in choices]
    return float(choices[int(np.argmin(losses))])


def mean_scores(data: np.ndarray, offsets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The mean subword score per text and language, over whole texts."""
    total = np.zeros((len(offsets) - 1, scores.shape[1]))
    for length in SUBWORD_LENGTHS:
        for start in range(0, max(0, len(data) - length + 1), PIECE):
            end = min(len(data) - length + 1, start + PIECE)
            ids = subword_ids(data[start : end + length - 1], length)
            for back in range(1, length):  # a subword may not cross into the next text
                crossing = offsets[1:-1] - back - start
                ids[crossing[(crossing >= 0) & (crossing < len(ids))]] = BUCKETS
            first = np.searchsorted(offsets, start, side="right") - 1
            last = np.searchsorted(offsets, end, side="left")
            texts = np.arange(first, last)
            texts = texts[offsets[texts + 1] > offsets[texts]]
            total[texts] += np.add.reduceat(scores[ids], np.maximum(offsets[texts] - start, 0))
    lengths = np.diff(offsets)
    counts = sum(np.maximum(lengths - length + 1, 0) for length in SUBWORD_LENGTHS)
    return total / np.maximum(counts, 1)[:, None]


def predict_language(text: Column, model: LanguageModel, reject_below: float | None = None) -> Column:
    """A struct of `lang`, calibrated `score` and `rejected` for each text.

    Null texts and texts without a letter get `und`, score 0 and are
    rejected. Others get the likeliest language, and are rejected where its
    probability is below `reject_below`. By default that is little above pure
    chance (1 / languages), which keeps texts that mix some of many languages.
    """
    if reject_below is None:
        chance = 1 / max(1, len(model.languages))
        reject_below = chance + ABOVE_CHANCE * (1 - chance)
    kind = "struct<lang:string,score:double>"

    @F.arrow_udf(kind)
    def likeliest(texts: pa.Array) -> pa.Array:
        if not model.languages:
            names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        else:
            chance = _softmax(mean_scores(*batch_bytes(texts), model.scores) * model.temperature)
            names, best = np.array(model.languages, dtype=object)[chance.argmax(axis=1)], chance.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best, pa.float64())], ["lang", "score"])

    found = likeliest(text)
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    lang = F.when(known, found["lang"]).otherwise(UNDETERMINED)
    score = F.when(known, found["score"]).otherwise(0.0)
    return F.struct(lang.alias("lang"), score.alias("score"), (score < reject_below).alias("rejected"))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`documents` with `lang_pred`, `score` and `rejected` (replacing columns of these names)."""
    kept = [documents[f"`{c}`"] for c in documents.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    found = free_name(documents, "_found")
    return documents.select(*kept, predict_language(F.col(text), model).alias(found)) \
        .withColumns({"lang_pred": F.col(found)["lang"], "score": F.col(found)["score"], "rejected": F.col(found)["rejected"]}) \
        .drop(found)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned on three quarters of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "rejected")
