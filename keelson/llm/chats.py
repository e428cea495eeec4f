"""Turns conversations into token sequences for training, with a mask of what the model learns to say.

A turn reads ``<turn>role<says>text</turn>``. The three marks are ids of their own, which no text can
produce: role and text are encoded for themselves and put between the marks. The mask follows from prefix sums over
where trained texts start and end.

Where a text holds one of the marks as characters, a backslash in front keeps it apart from a real one, so the
sequence can also be read as plain text. Backslashes are doubled only where they stand before a mark or at
the end of a text, so nothing else of a text changes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = TURN, SAYS, END = "<turn>", "<says>", "</turn>"
#: The split pattern that the vocabulary's merges were learned with.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Turn numbers in one block, and tokens after which a sequence goes on in the next row.
BLOCK_TURNS, ROW_TOKENS = 64, 1 << 20
#: White space that is encoded in one go at most; the split pattern can't take a million characters of it.
_SPACE = re.compile(r"\s{10000}")
_ESCAPED = re.compile(r"(?<!\\)(\\*)(" + "|".join(MARKS) + r"|\Z)")


def escape(text: str) -> str:
    """The text with a backslash before each mark in it; ``unescape`` brings it back."""
    if "<" not in text and not text.endswith("\\"):
        return text
    return _ESCAPED.sub(lambda m: m[1] * 2 + ("\\" if m[2] else "") + m[2], text)


def unescape(text: str) -> str:
    if "\\" not in text:
        return text
    return _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


class Template:
    """Writes turns as token ids and reads them back. The marks have the first ids after the vocabulary's."""

    def __init__(self, pieces: Iterable[bytes]):
        ranks = {piece: i for i, piece in enumerate(pieces)}
        self.marks = {mark: len(ranks) + i for i, mark in enumerate(MARKS)}
        self.encoding = tiktoken.Encoding("chats", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.marks)

    def encode(self, text: str) -> list[int]:
        """Ids of an escaped text; never those of a mark."""
        text, ids, at = escape(text), [], 0
        for space in _SPACE.finditer(text):
            ids += self.encoding.encode_ordinary(text[at:space.end()])
            at = space.end()
        return ids + self.encoding.encode_ordinary(text[at:])

    def write(self, turns: Iterable[tuple[str, list[int]]], trained: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of (role, encoded text) turns one after another, and which of them are texts of the ``trained`` role."""
        parts, change = [], []
        for role, text in turns:
            parts += [[self.marks[TURN]], self.encode(role), [self.marks[SAYS]], text, [self.marks[END]]]
            learn = int(role == trained)
            change += [0, 0, 0, learn, -learn]
        starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        steps = np.zeros(starts[-1] + 1, np.int64)
        np.add.at(steps, starts[:-1], change)
        return np.concatenate([np.array(p, np.int32) for p in parts]), np.cumsum(steps)[:-1] > 0

    def read(self, tokens: np.ndarray) -> list[tuple[str, str]]:
        """(role, text) of every turn in a sequence."""
        starts, middles, ends = (np.flatnonzero(tokens == self.marks[m]).tolist() for m in MARKS)
        return [(self.text(tokens[a + 1:b]), self.text(tokens[b + 1:c])) for a, b, c in zip(starts, middles, ends)]

    def learned(self, tokens: np.ndarray, loss: np.ndarray) -> list[str]:
        """The texts under the mask."""
        edges = np.flatnonzero(np.diff(np.concatenate(([False], loss, [False])).astype(np.int8))).tolist()
        return [self.text(tokens[a:b]) for a, b in zip(edges[::2], edges[1::2])]

    def text(self, tokens: np.ndarray) -> str:
        return unescape(self.encoding.decode_bytes(tokens.tolist()).decode())


@lru_cache(1)
def _template(pieces: tuple[bytes, ...]) -> Template:
    return Template(pieces)


def format_chats(chats: DataFrame, pieces: Iterable[bytes], trained: str = "assistant",
                 row_tokens: int = ROW_TOKENS) -> DataFrame:
    """(conv_id, block, part, tokens, loss): the conversations of ``chats`` (conv_id, turn, role, text) as sequences.

    Turns follow by their number, nulls first; those of one number by role and text. A null role or text counts as empty,
    repeated rows are turns of their own, and rows without a conv_id form one conversation. Other columns are ignored.
    ``loss`` is true for the tokens of texts by the ``trained`` role, and for no mark.

    A conversation of up to 64 turns and ``row_tokens`` is one row. Longer ones go on in further rows, in order
    of ``block`` and ``part``, which always end with a turn. So a conversation of any length is spread over many tasks.
    """
    shared = chats.sparkSession.sparkContext.broadcast(tuple(pieces))
    rows = chats.select(F.col("conv_id").cast("long"), F.floor(F.col("turn") / BLOCK_TURNS).cast("long").alias("block"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("part", pa.int32()),
                        ("tokens", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(shared.value)
        last, part, turns, size = None, 0, [], 0

        def written() -> pa.RecordBatch:
            tokens, loss = template.write(turns, trained)
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*last, part, tokens, loss), schema.types)],
                                              schema=schema)

        for batch in batches:
            for key, role, text in zip(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block"))),
                                       batch.column("role").to_pylist(), batch.column("text")):
                if turns and (key != last or size >= row_tokens):
                    yield written()
                    part, turns, size = part + 1 if key == last else 0, [], 0
                last = key
                turns.append((role, template.encode(text.as_py())))
                size += len(turns[-1][1])
        if turns:
            yield written()

    return (rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
            .mapInArrow(assemble, "conv_id long, block long, part int, tokens array<int>, loss array<boolean>"))


def chat_digests(formatted: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """What the sequences of ``format_chats`` say, read back from the tokens, to compare with the source.

    One row per conversation: conv_id, n_turns, turns_sha256 (of role, newline, text and newline of each turn), loss_chars and
    loss_sha256 (of all texts under the mask, joined) and formatted_chars (of the sequence as plain text, marks included).

    Rows are read back where they are. A digest runs over a whole conversation in order, so its texts then pass through one
    task as a stream, of which only the digest's state is kept.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(tuple(pieces))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(shared.value)
        for batch in batches:
            said, learned, n_turns, n_loss, n_all = [], [], [], [], []
            for tokens, loss in zip(batch.column("tokens"), batch.column("loss")):
                tokens, loss = tokens.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                turns, under = template.read(tokens), "".join(template.learned(tokens, loss))
                said.append("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                learned.append(under.encode())
                n_turns.append(len(turns))
                n_loss.append(len(under))
                n_all.append(len(template.encoding.decode(tokens.tolist())))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "block", "part")), pa.array(said, pa.binary()), pa.array(learned, pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (n_turns, n_loss, n_all))],
                ["conv_id", "block", "part", "said", "learned", "n_turns", "n_loss", "n_all"])

    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list = []
        for batch in batches:
            done = []
            for conv_id, said, learned, *counts in zip(*(batch.column(c) if c in ("said", "learned") else batch.column(c).to_pylist()
                                                         for c in ("conv_id", "said", "learned", "n_turns", "n_loss", "n_all"))):
                if not now or now[0] != conv_id:
                    done += [now] if now else []
                    now = [conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]]
                now[1].update(said.as_buffer())
                now[2].update(learned.as_buffer())
                now[3] = [a + b for a, b in zip(now[3], counts)]
            yield totals(done)
        yield totals([now] if now else [])

    def totals(done: list) -> pa.RecordBatch:
        columns = zip(*((c, n[0], a.hexdigest(), n[1], b.hexdigest(), n[2]) for c, a, b, n in done)) if done else [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

    texts = formatted.mapInArrow(read, "conv_id long, block long, part int, said binary, learned binary, "
                                       "n_turns long, n_loss long, n_all long")
    return texts.repartition("conv_id").sortWithinPartitions("conv_id", "block", "part").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
