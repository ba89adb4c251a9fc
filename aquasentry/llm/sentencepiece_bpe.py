"""Exact SentencePiece BPE encoding by backtracking, and decoding.

A BPE encoding is right exactly when every two neighbouring tokens, merged
afresh from their characters, come out as the same two tokens.  So the encoder
walks over the text taking the longest vocabulary match (Aho-Corasick) that
fits the token before it, steps back to a shorter one where nothing fits, and
marks the positions from which no way leads on, so that none is tried twice.

No piece joins letters with other characters or has a space after either, so
each run of spaces with the letters or the other characters behind it is
encoded on its own, and frequent ones are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquasentry.llm.batches import slices
from aquasentry.sources.tables import read_table

SPACE = "▁"
#: Encoded chunks and checked token pairs that a worker keeps before it lets go of older ones.
REMEMBERED = 1 << 18
#: Spaces with the letters or the other characters behind them; no piece reaches over the end of such a chunk.
_CHUNKS = re.compile(r"▁*(?:[^\W\d_²]+|(?:[^\w▁]|[\d_²])+)|▁+")


class Vocabulary(NamedTuple):
    """Pieces by id (None for control and byte tokens), their scores, and the id of each byte token."""

    pieces: tuple[str | None, ...]
    scores: tuple[float, ...]
    bytes: tuple[int, ...]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece BPE model with byte fallback, a leading space and no text normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = tuple(None if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) else model.id_to_piece(i) for i in ids)
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    if not all(map(model.is_byte, byte_ids)) or model.normalize(" ﬁ  A\n") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}A\n":
        raise ValueError(f"{path}: only models with byte fallback and without text normalization are supported")
    if not all(_CHUNKS.fullmatch(p) for p in pieces if p):
        raise ValueError(f"{path}: a piece joins letters with other characters, or holds a space after them")
    return Vocabulary(pieces, tuple(model.get_score(i) for i in ids), byte_ids)


class Encoder:
    """Encodes a text chunk by chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces, self.byte_ids = vocabulary.pieces, vocabulary.bytes
        self.score = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores) if p}
        self.id = {p: i for i, p in enumerate(vocabulary.pieces) if p}
        self.letters = {p for p in self.id if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            if self.merged(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, array] = {}
        self.older: dict[str, array] = {}  # what was known before; chunks seen again move back

    def merged(self, text: str) -> list[str]:
        """Plain BPE: merge the best-scored neighbours, the leftmost first, until none can be merged."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the two tokens' characters afresh gives the same two tokens."""
        fits = self.fits.get((a, b))
        if fits is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            left, right = self.pieces[a], self.pieces[b]
            fits = self.fits[a, b] = self.merged(left + right) == [left, right]
        return fits

    def backtrack(self, text: str) -> list[int]:
        """The encoding of a text all of whose characters are in the vocabulary."""
        compatible = self.compatible
        path = [token for _, (_, token) in self.automaton.iter_long(text)]  # each the longest match behind the last
        if all(map(compatible, path, path[1:])):
            return path
        options: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            options[end - match[0] + 1].append(match)  # the longest comes last
        failed = bytearray(len(text) + 1)
        path, lengths, at = [], [], 0
        while at < len(text):
            while options[at]:
                length, token = options[at].pop()
                if not failed[at + length] and (not path or compatible(path[-1], token)):
                    path.append(token)
                    lengths.append(length)
                    at += length
                    break
            else:
                failed[at] = 1
                path.pop()
                at -= lengths.pop()
        return path

    def chunk(self, text: str) -> array:
        """The ids of one chunk; characters outside the vocabulary become their UTF-8 bytes."""
        ids = self.older.get(text)
        if ids is None:
            ids = array("i")
            if self.letters.issuperset(text):
                ids.extend(self.backtrack(text))
            else:
                for known, run in groupby(text, self.letters.__contains__):
                    run = "".join(run)
                    ids.extend(self.backtrack(run) if known else (self.byte_ids[b] for b in run.encode()))
        if len(text) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[text] = ids
        return ids

    def encode(self, text: str) -> array:
        ids = array("i")
        if text:
            known, chunk = self.known, self.chunk
            for part in _CHUNKS.findall(SPACE + text.replace(" ", SPACE)):
                ids += known.get(part) or chunk(part)
        return ids


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    """A worker keeps its encoder, and the words it remembers, from task to task."""
    return Encoder(vocabulary)


def encode(df: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the tokens of each whole text as the model's own library gives them, without begin or end ids.

    A null or empty text has no tokens.  ``ids`` replaces a column of that
    name.  The model file is read where the job is started; its vocabulary
    (a few MB at most) goes out with the tasks.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(model))
    kept = [c for c in df.columns if c != ids]
    schema = T.StructType([*df.select(*map(_named, kept)).schema, T.StructField(ids, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in slices(batches, text):
            found, ends = array("i"), [0]
            for x in batch.column(text).to_pylist():
                found += encoder.encode(x or "")
                ends.append(len(found))
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, np.int32) if found else [], pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], [*kept, ids])

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, model: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the text that the ids of each row stand for.

    Ids of control tokens stand for nothing; bytes that are not UTF-8 become
    U+FFFD; null ids give an empty text.  ``decoded`` replaces a column of
    that name.
    """
    vocabulary = read_vocabulary(model)
    table = [(p or "").replace(SPACE, " ").encode() for p in vocabulary.pieces]
    for value, token in enumerate(vocabulary.bytes):
        table[token] = bytes([value])
    pieces = df.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in df.columns if c != decoded]
    schema = T.StructType([*df.select(*map(_named, kept)).schema, T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces.value, pa.large_binary())
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                tokens = batch.column(ids)
                counts = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
                parts = table.take(pc.list_flatten(tokens))
                ends = np.frombuffer(parts.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(counts)])]
                joined = memoryview(parts.buffers()[2] or b"")
                texts = [str(joined[i:j], "utf-8", "replace").removeprefix(" ") for i, j in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, decoded])

    return df.mapInArrow(run, schema)


def _named(column: str) -> Column:
    return F.col(f"`{column}`")


def run_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode(encode(docs, model).drop("text"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
