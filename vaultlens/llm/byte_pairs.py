"""Byte-pair encoding and decoding of whole texts with a stored vocabulary.

The vocabulary is a byte-level BPE file of the `tokenizers` library. A text is
cut into pieces by that library's byte-level pattern, and each piece is
encoded by backtracking: at every place the longest matching token (found by
an Aho-Corasick automaton) is tried first, and stands if merging would leave
it and the token before it apart. Whether two tokens are compatible that way
depends on them alone and is kept in a table, so a piece of any length takes
linear time and gives exactly the tokens that merging gives.

Decoding looks up where each token's bytes lie in one long table of bytes.

Null texts are treated as empty; an empty text has no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The pieces of a text: words, numbers, contractions, marks and white space, which is named by its Unicode property.
PIECES = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]++|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A place inside a text where one piece surely ends: before a single space between two words.
SURE_END = regex.compile(r"\P{White_Space}(?= \P{White_Space})")
#: Characters of a text that are cut into pieces at a time.
SLICE = 1 << 20
#: Pieces of up to this many bytes are remembered, at most so many of them in a task.
SHORT, REMEMBERED = 64, 1 << 19
VOCABULARY_FILE = "byte_bpe_50k.json"


def _byte_letters() -> dict[str, str]:
    """The letter that stands for each byte in the vocabulary file -> that byte, as a character below 256.

    Printable bytes stand for themselves, the others for letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class BytePairCoder:
    """Encodes and decodes with the vocabulary in the JSON text `spec`.

    Inside, bytes are characters below 256. `made` has the rank of the merge
    that makes a token (-1 for single bytes), `parts` the two tokens it joins.
    """

    def __init__(self, spec: str):
        content = json.loads(spec)
        model, letters = content["model"], _byte_letters()
        if model["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel" or content["normalizer"] \
                or model.get("ignore_merges") or content["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        raw = lambda token: "".join(letters[c] for c in token)
        ids = {raw(token): number for token, number in model["vocab"].items()}
        self.texts = {number: token for token, number in ids.items()}
        self.made, self.parts, self.merges = dict.fromkeys(self.texts, -1), {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (ids[raw(t)] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = ids[self.texts[left] + self.texts[right]]
            if whole in self.parts:
                raise ValueError("vocabularies in which two merges make the same token are not supported")
            self.merges[left, right], self.parts[whole], self.made[whole] = rank, (left, right), rank
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._index()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known = _Pieces(self)

    def _index(self) -> None:
        """The automaton of all tokens that merging can end with, each one's next shorter prefix, and the offset table."""
        self.longest, self.shorter, whole = ahocorasick.Automaton(), {}, set()
        self.lengths = {token: len(text) for token, text in self.texts.items()}
        for token in sorted(self.texts, key=self.made.get):
            parts = self.parts.get(token)
            if parts is None and len(self.texts[token]) == 1 or parts and whole.issuperset(parts) and self._apart(*parts, self.made[token]):
                whole.add(token)
                self.longest.add_word(self.texts[token], (len(self.texts[token]) - 1, token))
        self.longest.make_automaton()
        ids = {self.texts[token]: token for token in whole}
        for text, token in ids.items():
            self.shorter[token] = next((ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None)
        table = {n: t.encode("latin-1") for n, t in self.texts.items()} | {n: t.encode() for t, n in self.special.items()}
        sizes = np.array([len(table.get(n, b"")) for n in range(max(table) + 1)])
        self.bytes = np.frombuffer(b"".join(table[n] for n in sorted(table)), dtype=np.uint8)
        self.starts, self.sizes = np.cumsum(sizes) - sizes, sizes

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge of a rank below `until` joins the end of `left` with the start of `right`.

        Goes back in time: the later merge of the two neighbours is undone, and
        what they were before must not have merged any earlier. Of merges with
        the same rank, the one further left comes first.
        """
        while self.merges.get((left, right), until) >= until:
            if self.made[left] > self.made[right]:
                until, left = self.made[left], self.parts[left][1]
            elif right in self.parts:
                until, right = self.made[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def _learn(self, left: int, right: int) -> bool:
        """Adds a pair to the table of compatible ones."""
        if len(self.compatible) >= REMEMBERED:
            self.compatible.clear()
        fits = self.compatible[left, right] = self._apart(left, right)
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece, whose characters stand for bytes."""
        size, first = len(piece), [None] * (len(piece) + 1)
        # Matches come by their ends, so the longest one from a place comes last.
        for end, (reach, token) in self.longest.iter(piece):
            first[end - reach] = token
        lengths, shorter, compatible = self.lengths, self.shorter, self.compatible
        open_end, tokens, at, token, last = bytearray(b"\1") * (size + 1), [], 0, first[0], None
        while at < size:
            while token is not None:
                if open_end[at + lengths[token]]:
                    if last is None:
                        break
                    fits = compatible.get((last, token))
                    if self._learn(last, token) if fits is None else fits:
                        break
                token = shorter[token]
            if token is None:
                # Nothing fits from here: the token before must end elsewhere.
                open_end[at] = 0
                token = tokens.pop()
                at -= lengths[token]
            else:
                tokens.append(token)
                at += lengths[token]
                token = first[at]
            last = tokens[-1] if tokens else None
        return tokens

    def _runs(self, text: str) -> Iterator[Iterable[int]]:
        """The tokens of a text, in runs."""
        for number, part in enumerate(self.special_split.split(text) if self.special_split else [text]):
            if number % 2:
                yield (self.special[part],)
                continue
            at = 0
            while at < len(part):
                cut = SURE_END.search(part, at + SLICE) if len(part) - at > SLICE else None
                end = cut.end() if cut else len(part)
                yield chain.from_iterable(map(self.known.__getitem__, PIECES.findall(part, at, end)))
                at = end

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text; the vocabulary's special tokens in it count as such."""
        return np.fromiter(chain.from_iterable(self._runs(text)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(self._bytes_of(ids[at : at + SLICE]) for at in range(0, len(ids), SLICE)).decode("utf-8", errors="replace")

    def _bytes_of(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.arange(int(sizes.sum())) + np.repeat(self.starts[ids] - (ends - sizes), sizes)].tobytes()


class _Pieces(dict):
    """The tokens of each piece: of short ones remembered, of others found anew."""

    def __init__(self, coder: BytePairCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, piece: str) -> tuple[int, ...]:
        tokens = tuple(self.coder.encode_piece(piece.encode().decode("latin-1")))
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = tokens
        return tokens


@lru_cache(maxsize=2)
def _coder(spec: str) -> BytePairCoder:
    """One coder per Python worker, kept from task to task."""
    return BytePairCoder(spec)


def _with_column(docs: DataFrame, source: str, name: str, kind: str, vocabulary: str, convert) -> DataFrame:
    """`docs` with column `name`: `convert(coder, value)` of each value of `source`."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    arrow = pa.list_(pa.int32()) if kind == "array<int>" else pa.string()

    @F.arrow_udf(kind)
    def column(values: pa.Array) -> pa.Array:
        coder = _coder(spec.value)
        return pa.array((convert(coder, value) for value in values), arrow)

    return docs.withColumn(name, column(F.col(source)))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "ids") -> DataFrame:
    """`docs` with `name`, the token ids of each `text` as an array of int.

    `vocabulary` is the path of the vocabulary file on the driver's side; its
    content, a few megabytes, is broadcast. A column called `name` is replaced.
    """
    return _with_column(docs, text, name, "array<int>", vocabulary, lambda coder, value: coder.encode(value.as_py() or ""))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """`docs` with `name`, the text of each array of token `ids` (null: empty)."""
    return _with_column(docs, ids, name, "string", vocabulary,
                        lambda coder, value: coder.decode(value.values.to_numpy() if value.is_valid else np.zeros(0, dtype=np.int32)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, path).drop("text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
