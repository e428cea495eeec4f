"""Counts the word pieces of greedy longest-match tokenization, without building them.

The vocabulary is a trie with failure links. When the next byte has no way on from a
node, the greedy tokenizer would emit some pieces and go on inside what is left of the word. Both
are known beforehand: the link leads to the node of what is left, and the node stores how many
pieces are popped on the way. Each byte is thus read once.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose counts a task remembers at a time.
REMEMBERED = 200_000


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file, one base64 piece and its rank a line; read where the session starts."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Greedy longest-match piece counts over a vocabulary of byte strings.

    Pieces that start with a space begin a word; all others go on inside one.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.popped = [-1], [0]
        ends = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            ends.add(node)
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    self.link[child], self.popped[child] = 0, 1
                    continue
                at, count = self.link[node], self.popped[node]
                while at >= 0 and byte not in self.next[at]:
                    at, count = self.link[at], count + self.popped[at]
                if at >= 0:
                    self.link[child], self.popped[child] = self.next[at][byte], count

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1 for a word that the pieces can't make up."""
        node = total = 0
        for byte in b" " + word:
            while byte not in self.next[node]:
                total += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][byte]
        while node:
            total += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return total


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``docs`` with ``n_tokens``: the word pieces of each whole ``text``.

    Words are runs of anything but ASCII white space, each as if a space stood before it. Null and empty texts have 0.
    A column of ``docs`` that is called n_tokens is replaced. The vocabulary goes to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast([*pieces])

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, known = PieceCounter(shared.value), {}
        for batch in texts:
            totals = []
            for text in batch:
                total = 0
                for word in (text.as_py() or b"").split():
                    if word not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[word] = counter.count(word)
                    total += known[word]
                totals.append(total)
            yield pa.array(totals, pa.int64())

    return docs.withColumn("n_tokens", F.arrow_udf(count, "long")(F.col("text").cast("binary")))


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
