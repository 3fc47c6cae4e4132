"""Periodic runs of words in texts, found in a grammar of the texts.

A run is a stretch of words that repeats with a period: at least twice, and no neighbouring
word goes on with it.  Re-Pair replaces word pairs that occur again by new symbols, over
many texts at once, until no pair is left that does.  A run then lies across the border between the two parts of some symbol,
or between two symbols that stay.  Each border is searched once, however often its symbol occurs, and what is found
is carried to all places that the symbol was put in.  Of equal periods, only the widest stretches stay.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 12
# Words whose texts share a grammar.
BLOCK_WORDS = 1 << 19
RUNS_SCHEMA = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
# Primes and bases of the two hashes that compare stretches of words.
PRIMES, BASES = (2_147_483_647, 2_147_483_629), (1_103_515_245, 1_400_305_337)
MIX = 0x9E37_79B9_7F4A_7C15


def _ranges(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i the numbers ``first[i], first[i] + 1, ...``, ``size[i]`` of them, and i beside each."""
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size - first, size), owner


class Grammar:
    """Re-Pair symbols over a row of words; pairs never reach over the end of a text.

    ``made`` lists every place that a new symbol was put in: its number and its first word.  ``middle`` and
    ``end`` say, for a symbol's first place, where its second part starts and where it ends.  ``starts`` holds the first
    words of the symbols that stay.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        symbol, places = words.astype(np.int64), len(words)
        # A symbol stands at its first word; these name the neighbours' first words.
        after, before = np.arange(1, places + 1), np.arange(-1, places)
        names = int(words.max(initial=0)) + 1
        made, first, middle, end = [], [], [], []
        # Symbols whose pair with the next one may occur again; a pair that has become rare stays so.
        open_pairs = np.flatnonzero(text[:-1] == text[1:])
        while len(open_pairs):
            chosen, pair, open_pairs = self._repeated(symbol, after, open_pairs, names)
            if not len(chosen):
                break
            _, once, name = np.unique(pair, return_index=True, return_inverse=True)
            made.append((name + sum(map(len, first)), chosen))
            second = after[chosen]
            next_one = after[second]
            first.append(chosen[once])
            middle.append(second[once])
            end.append(next_one[once])
            symbol[chosen] = names + name
            symbol[second] = -1
            after[chosen] = next_one
            before[next_one] = chosen
            names += len(once)
            new = np.concatenate([open_pairs, chosen, before[chosen]])
            new = np.sort(new[new >= 0])
            new = new[np.append(True, new[1:] != new[:-1]) & (symbol[new] >= 0)]
            there = after[new] < places
            new = new[there]
            open_pairs = new[text[new] == text[after[new]]]
        none = [np.zeros(0, np.int64)]
        self.made = tuple(np.concatenate([m[i] for m in made] or none) for i in (0, 1))
        self.first, self.middle, self.end = (np.concatenate(x or none) for x in (first, middle, end))
        self.starts = np.flatnonzero(symbol >= 0)

    @staticmethod
    def _repeated(symbol: np.ndarray, after: np.ndarray, places: np.ndarray, names: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of pairs to replace now, these pairs, and the places of all that occur again.

        A pair is replaced where it occurs more often than the pairs that overlap it.
        """
        pair = symbol[places] * names + symbol[after[places]]
        # In a row of one symbol, every second pair counts.
        meets = after[places[:-1]] == places[1:]
        change = np.flatnonzero(np.append(True, ~(meets & (pair[1:] == pair[:-1]))))
        size = np.diff(np.append(change, len(pair)))
        kinds, kind = np.unique(pair[change], return_inverse=True)
        uses = np.bincount(kind, (size + 1) // 2).astype(np.int64)
        rank = np.where(uses > 1, uses * len(kinds) + np.arange(len(kinds)), 0)[kind]
        meets = np.concatenate([[False], meets[change[1:] - 1], [False]])
        around = np.concatenate([[0], rank, [0]])
        best = np.flatnonzero((rank > around[:-2] * meets[:-1]) & (rank > around[2:] * meets[1:]))
        # A pair that keeps a single place would save nothing.
        kept = np.bincount(kind[best], (size[best] + 1) // 2, len(kinds))
        best = best[kept[kind[best]] > 1]
        step, owner = _ranges(np.zeros(len(best), np.int64), (size[best] + 1) // 2)
        chosen = change[best][owner] + 2 * step
        return places[chosen], pair[chosen], places[np.repeat(rank > 0, size)]


class Stretches:
    """Compares stretches of words by hashes modulo two primes; unlike stretches look equal with a chance under 1e-15."""

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        # Names only pick what to compare, so a plain sum that wraps around does for them.
        self.text = text.astype(np.uint64) * np.uint64(MIX)
        self.unshift = np.cumprod(np.full(len(words) + 1, pow(MIX, -1, 1 << 64), np.uint64))
        codes = (words + 1).astype(np.uint64) * np.uint64(MIX)
        codes ^= codes >> np.uint64(31)
        power = np.cumprod(np.full(len(words), MIX, np.uint64))
        self.sums = np.cumsum(np.append(np.uint64(0), codes * power))
        self.tables = []
        for prime, base in zip(PRIMES, BASES, strict=True):
            power = np.ones(1, np.int64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * (int(power[-1]) * base % prime) % prime])
            code = (words + 1) * 2_654_435_761 % prime
            sums = np.cumsum(np.append(0, code * power[: len(words)] % prime)) % prime
            self.tables.append((prime, power, sums))

    def names(self, at: np.ndarray, size: int) -> np.ndarray:
        """A number for the stretch of ``size`` words at each place; equal stretches of a text share it."""
        return (self.sums[at + size] - self.sums[at]) * self.unshift[at] + self.text[at]

    def equal(self, at: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        same = np.ones(len(at), bool)
        for prime, power, sums in self.tables:
            here = (sums[at + size] - sums[at]) % prime * power[shift] % prime
            same &= here == (sums[at + shift + size] - sums[at + shift]) % prime
        return same

    def common(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, ``most`` at most, agree with those ``shift`` later: from ``at`` on, or back from before it."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at - middle if back else at, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _partners(place: np.ndarray, group: np.ndarray, size: int, asked: np.ndarray, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``asked index, distance`` to equal stretches (of one group), ``near`` to ``far - 1`` words later or earlier.

    Where stretches follow each other at equal steps without a gap, all but the nearest are left out: they are
    multiples of its period.
    """
    span = int(place[-1]) + 2 * far + 1
    line = np.sort(group * span + place)
    at = np.minimum(np.searchsorted(place, asked), len(place) - 1)
    known = np.flatnonzero(place[at] == asked)
    line_at = np.searchsorted(line, group[at[known]] * span + asked[known])
    step = np.diff(line)
    turn = np.flatnonzero(step[1:] != step[:-1]) + 1
    starts, ends = np.append(0, turn), np.append(turn, len(step))
    found = []
    for side in (1, -1):
        low, high = (near, far) if side > 0 else (1 - far, 1 - near)
        first, last = np.searchsorted(line, line[line_at] + low), np.searchsorted(line, line[line_at] + high)
        own = line_at if side > 0 else line_at - 1
        row = np.searchsorted(turn, np.clip(own, 0, max(0, len(step) - 1)), "right")
        close = step[np.clip(own, 0, len(step) - 1)] <= size
        if side > 0:
            skipped = line_at + 2, np.where(close, ends[row] + 1, line_at + 2)
        else:
            skipped = np.where(close, starts[row], line_at - 1), line_at - 1
        for a, b in ((first, np.minimum(last, skipped[0])), (np.maximum(first, skipped[1]), last)):
            which, owner = _ranges(a, np.maximum(b - a, 0))
            found.append((known[owner], line[which] - line[line_at[owner]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _drop_multiples(runs: np.ndarray) -> np.ndarray:
    """Of rows ``owner, start, end, period`` that differ in the period alone, the one with the least."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(axis=0))] if runs.size else runs


def crossing_runs(
    words: np.ndarray, text: np.ndarray, border: np.ndarray, low: np.ndarray, high: np.ndarray, least: int
) -> np.ndarray:
    """Rows ``border index, start, end, period`` of the runs at each border, within ``low`` to ``high`` around it.

    On one side of the border, a run agrees with itself a period later over at least half its period, and over a quarter of
    the least length.  So borders are compared only where a stretch of that size occurs again nearby.
    """
    stretches, found = Stretches(words, text), []
    size, near = -(-least // 4), 1
    place, text_end = np.arange(len(words)), np.searchsorted(text, text, "right")
    while True:
        place = place[place + size <= text_end[place]]
        name = stretches.names(place, size)
        # Most stretches occur once; counts by a part of the name tell most of them.
        part = (name >> np.uint64(42)).astype(np.int64)
        again = np.bincount(part, minlength=1)[part] > 1
        place, name = place[again], name[again]
        _, group, uses = np.unique(name, return_inverse=True, return_counts=True)
        again = uses[group] > 1
        place, group = place[again], group[again]
        if not len(place):
            break
        for asked in (border, border - size):
            owner, distance = _partners(place, group, size, asked, near, 4 * size)
            period = np.abs(distance)
            at = border[owner] + np.minimum(distance, 0)
            inside = (at >= low[owner]) & (at + period <= high[owner])
            owner, period, at = owner[inside], period[inside], at[inside]
            # Half of what must agree does so on one side of the border.
            half = np.maximum(period, least - period) // 2
            ahead = stretches.equal(at, period, np.minimum(half, high[owner] - at - period)) & (at + period + half <= high[owner])
            back = np.minimum(half, at - low[owner])
            likely = ahead | stretches.equal(at - back, period, back) & (back == half)
            owner, period, at = owner[likely], period[likely], at[likely]
            start = at - stretches.common(at, period, at - low[owner], back=True)
            end = at + period + stretches.common(at, period, high[owner] - at - period)
            run = end - start >= np.maximum(2 * period, least)
            found.append(np.array([owner, start, end, period])[:, run])
        size, near = 2 * size, 4 * size
    return _drop_multiples(np.concatenate(found, axis=1)) if found else np.zeros((4, 0), np.int64)


def find_runs(words: np.ndarray, text: np.ndarray, least: int = LEAST_LENGTH) -> np.ndarray:
    """Rows ``start, end, period`` of all runs, by start and period, for numbered words and the ascending number of each one's text."""
    if not len(words):
        return np.zeros((3, 0), np.int64)
    grammar = Grammar(words, text)
    text_start, text_end = (np.searchsorted(text, text, side) for side in ("left", "right"))
    stay = grammar.starts[grammar.starts > text_start[grammar.starts]]
    border = np.concatenate([grammar.middle, stay])
    low = np.concatenate([grammar.first, text_start[stay]])
    high = np.concatenate([grammar.end, text_end[stay]])
    symbol, start, end, period = crossing_runs(words, text, border, low, high, least)
    # Carry the runs inside symbols to every place that the symbol was put in.
    inner = symbol < len(grammar.first)
    name, put = grammar.made
    order = np.argsort(name, kind="stable")
    first, last = (np.searchsorted(name[order], symbol[inner], side) for side in ("left", "right"))
    which, run = _ranges(first, last - first)
    shift = put[order][which] - grammar.first[symbol[inner]][run]
    start = np.concatenate([start[~inner], start[inner][run] + shift])
    end = np.concatenate([end[~inner], end[inner][run] + shift])
    period = np.concatenate([period[~inner], period[inner][run]])
    # Of one period, a stretch within another is a part of the same run.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (len(words) + 1) + end
    widest = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[: len(reach)]
    runs = _drop_multiples(np.array([np.zeros_like(start), start, end, period])[:, widest])[1:]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _runs_of_texts(texts: list[list[bytes]], least: int) -> Iterator[tuple[list[dict], bytes]]:
    """Each text's runs, and its words without the repeats."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts])
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    start, end, period = find_runs(words, np.repeat(np.arange(len(texts)), sizes), least)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, end, -1)
    kept = np.cumsum(cover) == 0
    first = np.cumsum(sizes) - sizes
    own = np.searchsorted(start, np.append(first, len(words)))
    for i, text in enumerate(texts):
        a, b = own[i], own[i + 1]
        if a == b:
            yield [], b" ".join(text)
        else:
            runs = zip((start[a:b] - first[i]).tolist(), (end - start)[a:b].tolist(), period[a:b].tolist(), strict=True)
            left = np.flatnonzero(kept[first[i] : first[i] + len(text)]).tolist()
            yield [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], b" ".join([text[j] for j in left])


def find_repetitions(docs: DataFrame, least: int = LEAST_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every row.

    ``runs`` lists each run of ``least`` words or more with its first word's number, its length and its smallest period, by
    start and period.  ``collapsed`` is the text without the repeats: of every run only the first period stays, and
    single spaces part the words.  Words are parted by ASCII white space.  Null, empty and blank texts have no
    runs and collapse to the empty text.  Repeated rows are treated alike, and other columns are left out.
    """
    kinds = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def batch(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs, collapsed = zip(*_runs_of_texts(texts, least), strict=True)
        columns = [pa.array(ids, pa.int64()), pa.array(runs, pa.list_(kinds)), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows[0].to_pylist(), rows[1], strict=True):
                words = (text.as_py() or "").encode().split()
                ids.append(doc_id)
                texts.append(words)
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield batch(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield batch(ids, texts)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(search, RUNS_SCHEMA)


def repetition_digests(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    found = find_repetitions(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("longest", longest)
    length, start, period = (F.col(f"longest.{name}") for name in ("length", "col2", "col3"))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
