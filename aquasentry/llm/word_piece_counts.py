"""Word-piece token counts in one pass over each word.

Word-piece splitting takes the longest vocabulary piece at the start of a
word, then the longest continuation piece, and so on.  The automaton is a trie
of all pieces; a node's failure link leads to the node that stands for what is
left after the pieces that can be taken for certain, and the node stores how
many those are.  Reading a word then only adds up stored numbers: no piece is
looked up or built, and the time is linear in the word's length.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquasentry.llm.batches import slices
from aquasentry.sources.tables import read_table

#: Words whose counts a worker remembers before it lets go of older ones.
REMEMBERED = 1 << 18
#: The count of a word that the vocabulary cannot spell: it becomes one unknown token.
UNKNOWN = 0
_BLANKS = str.maketrans("\t\n\v\f\r", "     ")


class PieceCounter:
    """Counts the pieces of words under a vocabulary of word-initial and continuation pieces.

    An empty word-initial piece is a start of its own: a word for which no
    longer one fits takes it as one token and goes on with continuation pieces.
    """

    def __init__(self, initial: Iterable[str], continuing: Iterable[str]):
        initial = set(initial)
        # Node 0 starts words, node 1 starts continuations.
        self.next: list[dict[str, int]] = [{}, {}]
        self.fail: list[int] = [-1, -1]
        self.taken: list[int] = [0, 0]
        ends = {self._add(0, p) for p in initial if p} | {self._add(1, p) for p in continuing if p}
        if "" in initial:
            self.fail[0], self.taken[0] = 1, 1
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for letter, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    self.fail[child], self.taken[child] = 1, 1
                    continue
                at, taken = self.fail[node], self.taken[node]
                while at >= 0 and letter not in self.next[at]:
                    taken += self.taken[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[child], self.taken[child] = self.next[at][letter], taken
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def _add(self, node: int, piece: str) -> int:
        for letter in piece:
            if letter not in self.next[node]:
                self.next[node][letter] = len(self.next)
                self.next.append({})
                self.fail.append(-1)
                self.taken.append(0)
            node = self.next[node][letter]
        return node

    def scan(self, word: str) -> int:
        """The number of pieces of a word, or UNKNOWN."""
        node = count = 0
        for letter in word:
            while letter not in self.next[node]:
                count += self.taken[node]
                node = self.fail[node]
                if node < 0:
                    return UNKNOWN
            node = self.next[node][letter]
        while node != 1:
            count += self.taken[node]
            node = self.fail[node]
            if node < 0:
                return UNKNOWN
        return count

    def count(self, word: str) -> int:
        n = self.known.get(word)
        if n is None:
            n = self.older.get(word)
            if n is None:
                n = self.scan(word)
            if len(word) <= 64:
                if len(self.known) >= REMEMBERED:
                    self.known, self.older = {}, self.known
                self.known[word] = n
        return n


def read_pieces(path: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Word-initial and continuation pieces of a SentencePiece vocabulary file, by their leading space mark.

    The bare mark is the empty word-initial piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    initial = tuple(p[1:] for p in pieces if p[0] == "▁" and p[1:2] != "▁")
    return initial, tuple(p for p in pieces if p[0] != "▁")


@lru_cache(maxsize=1)
def _counter(initial: tuple[str, ...], continuing: tuple[str, ...]) -> PieceCounter:
    """A worker keeps its automaton from task to task."""
    return PieceCounter(initial, continuing)


def count_pieces(df: DataFrame, initial: tuple[str, ...], continuing: tuple[str, ...], text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` of each whole text.

    Words are runs of characters other than ASCII white space.  A word that
    the vocabulary cannot spell to its end is one unknown token.  A null or
    blank text has no words.  The added columns replace others of their names.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast((tuple(initial), tuple(continuing)))
    added = ["n_words", "n_tokens", "n_unknown"]
    kept = [c for c in df.columns if c not in added]
    schema = T.StructType([*df.select(*(F.col(f"`{c}`") for c in kept)).schema, *(T.StructField(c, T.LongType()) for c in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*vocabulary.value)
        for batch in slices(batches, text):
            rows = []
            for x in batch.column(text).to_pylist():
                counts = [counter.count(w) for w in (x or "").translate(_BLANKS).split(" ") if w]
                unknown = counts.count(UNKNOWN)
                rows.append((len(counts), sum(counts) + unknown, unknown))
            new = (pa.array(column, pa.int64()) for column in zip(*rows))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], [*kept, *added])

    return df.mapInArrow(run, schema)


def run_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, word-piece tokens and unknown words of every document, for sizing batches and budgets before tokenizing."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_pieces(docs, *pieces).drop("text")
