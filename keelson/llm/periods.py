"""Finds stretches of a text where the same words come round again and again.

A run is a stretch of words that repeats with a period: each word equals the one a period
earlier, and neither neighbour of the stretch goes on like that. Broken generators and scraped
menus leave such runs, and one round of each is all that a reader needs.

The search asks one question very often: how many words do the suffixes at two places have in
common? An index answers it. Only suffixes at places of a difference cover are sorted. Of any two places,
some few words further on, both are in the cover; so those few words are compared one by
one, and the rest is the least common prefix between two sorted suffixes, which a sparse table tells.

For each period q, places 0, q, 2q ... form a grid. A run of three rounds holds a grid place whose next
round is equal, so asking at the grid alone finds every run; over all periods the grids have n log n places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_ROUNDS = 24, 3
#: Remainders modulo MODULUS of which any two places have a pair at some common distance.
MODULUS, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Words that are indexed together, unless one text has more, and pairs of places compared at once.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 1 << 17, 1 << 20


def _meeting() -> np.ndarray:
    """For two remainders, the fewest steps after which both places are in the cover."""
    inside = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    steps = np.zeros((MODULUS, MODULUS), np.int64)
    for a in range(MODULUS):
        for b in range(MODULUS):
            steps[a, b] = next(t for t in range(MODULUS) if inside[a + t] and inside[b + t])
    return steps


_STEPS = _meeting()


class CommonPrefixes:
    """Longest common prefixes of the suffixes of ``symbols``, positive numbers below 2**32."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        # Zeros follow the end, so every suffix has a first block, and suffixes end at different places.
        self.symbols = np.concatenate((symbols, np.zeros(2 * MODULUS, symbols.dtype))).astype(np.uint32)
        places = np.flatnonzero(np.isin(np.arange(self.n + MODULUS) % MODULUS, COVER))
        number = np.full(self.n + 2 * MODULUS, -1)
        number[places] = np.arange(len(places))
        blocks = np.lib.stride_tricks.sliding_window_view(self.symbols, MODULUS)[places].astype(">u4")
        _, ranks = np.unique(np.ascontiguousarray(blocks).view(f"V{4 * MODULUS}")[:, 0], return_inverse=True)
        # A place plus the modulus is in the cover as well, so prefixes double within the sample.
        levels, span = [ranks], MODULUS
        while ranks.max() + 1 < len(ranks) and span < self.n:
            after = np.where(places + span < len(number), number[np.minimum(places + span, len(number) - 1)], -1)
            second = np.where(after >= 0, ranks[after], -1) + 1
            _, ranks = np.unique(ranks * (len(ranks) + 1) + second, return_inverse=True)
            levels.append(ranks)
            span *= 2
        order = np.argsort(ranks, kind="stable")
        self.rank = np.zeros(len(number), np.int64)
        self.rank[places[order]] = np.arange(len(order))
        self.least = [self._neighbours(places[order], number, levels)]
        while 2 << (len(self.least) - 1) <= len(order):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, places: np.ndarray, number: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """The prefix that each sorted suffix has in common with the one before it."""
        a, b = places[:-1].copy(), places[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in reversed(range(len(levels))):
            left, right = number[np.minimum(a, len(number) - 1)], number[np.minimum(b, len(number) - 1)]
            same = (left >= 0) & (right >= 0) & (levels[level][left] == levels[level][right])
            for x in (a, b, common):
                x[same] += MODULUS << level
        return np.concatenate(([0], common + self._compare(a, b, np.full(len(a), MODULUS))))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal symbols from a and b on, up to ``most``, counted one by one."""
        same, alive = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(int(most.max(initial=0))):
            alive = alive[most[alive] > step]
            left, right = a[alive] + step, b[alive] + step
            inside = np.maximum(left, right) < self.n
            alive = alive[inside][self.symbols[left[inside]] == self.symbols[right[inside]]]
            if not len(alive):
                break
            same[alive] += 1
        return same

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at the different places ``a`` and ``b`` share at their start."""
        steps = _STEPS[a % MODULUS, b % MODULUS]
        same = self._compare(a, b, steps)
        on = np.flatnonzero((same == steps) & (np.maximum(a, b) + steps < self.n))
        ranks = np.sort(np.stack((self.rank[a[on] + steps[on]], self.rank[b[on] + steps[on]])), axis=0)
        low, high = ranks[0] + 1, ranks[1]
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            same[on[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k) + 1])
        return same


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    Each text is an array of word numbers from 1. A run has ``min_words`` words and
    ``min_rounds`` (2 or more) times its period at least, and its period is the smallest.
    """
    sizes = np.array([len(x) for x in texts], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    if not len(texts) or sizes.max() < min_words:
        return np.empty((0, 4), np.int64)
    # A number of its own ends each text, so nothing in common reaches into the next.
    most = max(int(x.max(initial=0)) for x in texts)
    symbols = np.concatenate([np.append(x, most + 1 + i) for i, x in enumerate(texts)])
    index = CommonPrefixes(symbols)
    found, held, n_held = [], [], 0
    longest = int(sizes.max()) // min_rounds
    for period in range(1, longest + 1):
        grid = np.arange(0, len(symbols) - period, period)
        grid = grid[symbols[grid] == symbols[grid + period]]
        if len(grid):
            held.append((grid, np.full(len(grid), period)))
            n_held += len(grid)
        if held and (n_held >= PAIRS_AT_ONCE or period == longest):
            found.append(_grid_runs(index, *map(np.concatenate, zip(*held)), min_words, min_rounds))
            held, n_held = [], 0
    if held:
        found.append(_grid_runs(index, *map(np.concatenate, zip(*held)), min_words, min_rounds))
    runs = np.concatenate([*found, np.empty((0, 3), np.int64)])
    # A run also repeats with multiples of its period; the smallest stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    return np.column_stack((text, runs[:, 0] - starts[text], runs[:, 1], runs[:, 2]))


def _grid_runs(index: CommonPrefixes, grid: np.ndarray, period: np.ndarray, min_words: int, min_rounds: int) -> np.ndarray:
    """(start, length, period) of the runs that hold a grid place whose next round is equal."""
    same = index.common(grid, grid + period)
    whole = same >= period
    grid, period, end = grid[whole], period[whole], (grid + same)[whole]
    # Grid places of one run have the same end; the first of them is less than a round after the run's start.
    order = np.lexsort((grid, end, period))
    grid, period, end = grid[order], period[order], end[order]
    first = np.ones(len(grid), bool)
    first[1:] = (end[1:] != end[:-1]) | (period[1:] != period[:-1])
    grid, period, end = grid[first], period[first], end[first]
    # The start is the earliest place from which everything up to the end is equal a round later.
    low, high = np.maximum(grid - period + 1, 0), grid.copy()
    while (low < high).any():
        middle = (low + high) // 2
        reaches = middle + index.common(middle, middle + period) >= end
        high, low = np.where(reaches, middle, high), np.where(reaches, low, np.minimum(middle + 1, high))
    length = end + period - low
    long = length >= np.maximum(min_words, min_rounds * period)
    return np.column_stack((low, length, period))[long]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, of each run (start, length, period) only the first round."""
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> DataFrame:
    """``docs`` with ``runs``, an array of {start, length, period} in words, and the ``collapsed`` text.

    Words are runs of anything but ASCII white space, numbered from 0. runs are in order of start, then period.
    collapsed joins the words by single spaces and leaves out all rounds of a run but its first. Texts without runs
    have an empty array; a null or empty text also has an empty collapsed text. Columns of ``docs`` with these names are
    replaced, and repeated rows each get their result.

    Each text is searched as a whole, in one task; short ones share an index.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())])

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list = [None] * len(batch)
            # Texts of similar length come together, as the longest sets the number of periods to try.
            size = pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False)
            group, n_group = [], 0
            for i in np.argsort(size, kind="stable").tolist():
                group.append((i, (batch[i].as_py() or b"").split()))
                n_group += len(group[-1][1])
                if n_group >= WORDS_AT_ONCE:
                    _judge(group, out, min_words, min_rounds)
                    group, n_group = [], 0
            _judge(group, out, min_words, min_rounds)
            yield pa.array(out, kind)

    found = F.arrow_udf(search, "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(F.struct(*kept).alias("row"), found.asNondeterministic()(F.col("text").cast("binary")).alias("found")).select(
        "row.*", "found.runs", "found.collapsed")


def _judge(group: list[tuple[int, list[bytes]]], out: list, min_words: int, min_rounds: int) -> None:
    """Puts the runs and the collapsed text of each (place, words) of the group into ``out``."""
    numbers: dict[bytes, int] = {}
    texts = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64) for _, words in group]
    runs = find_runs(texts, min_words, min_rounds)
    cuts = np.searchsorted(runs[:, 0], np.arange(len(group) + 1))
    for (place, words), low, high in zip(group, cuts, cuts[1:]):
        own = runs[low:high, 1:]
        out[place] = {"runs": [dict(zip(("start", "length", "period"), r)) for r in own.tolist()],
                      "collapsed": (collapse(words, own) if len(own) else b" ".join(words)).decode()}
