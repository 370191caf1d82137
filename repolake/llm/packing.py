"""Best-fit packing of tokenized documents into training sequences, by bin completion.

How documents are best packed depends only on how many pieces there are of each length, and
there are at most as many lengths as a sequence has tokens. So the driver gathers one count per
length, plans there, and the plan is dealt out to the pieces as a join; its size does not grow
with the corpus.

The plan starts from best-fit decreasing. If that needs more sequences than the pieces require,
a branch-and-bound search completes one sequence at a time around the largest piece left: it
enumerates every filling that no other filling dominates, nearly full ones first, and gives up a
branch whose waste leaves no room for a better plan. The best plan found so far is kept
throughout. The search ends with a plan that can't be better, or after ``MAX_STEPS`` steps.
"""

from __future__ import annotations

import bisect
import re
import string
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.tables import stored
from repolake.llm.text import text_or_empty
from repolake.operators.lookup import bounded_lookup

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Words, and parts of words, whose tokens a Python worker remembers.
MAX_REMEMBERED = 200_000
# Steps of the search for a better plan: choices of a piece, and of a filling.
MAX_STEPS = 200_000
# Most pieces of one length that are numbered in one task.
PIECES_PER_TASK = 1_000_000

# A plan: groups of sequences filled alike, as (piece lengths, number of sequences).
Plan = list[tuple[tuple[int, ...], int]]


class _WordTokens(dict):
    """Token ids of each white-space-separated word as little-endian bytes, worked out when first
    asked for.

    Nearly all words are Latin letters followed by punctuation, which the tokenizer splits there
    after lower-casing. For those, letters and punctuation are remembered apart, and letters go
    to the merges without the search for word boundaries. All others take the usual way.
    """

    PUNCTUATION = string.punctuation.replace("'", "")
    LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.parts = {"": b""}
        # Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on.
        hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self.visible = {byte: 0x100 + i for i, byte in enumerate(hidden)}

    def _encoded(self, part: str) -> bytes:
        if part not in self.parts:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            self.parts[part] = b"".join([self.packed[i] for i in ids])
        return self.parts[part]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(self.PUNCTUATION)
        ascii_only = letters.isascii()
        if not (letters.isalpha() if ascii_only else self.LATIN.fullmatch(letters)):
            found = self._encoded(word)
        else:
            lower = letters.lower()
            found = self.parts.get(lower)
            if found is None:
                symbols = lower if ascii_only else lower.encode().decode("latin-1").translate(self.visible)
                found = self.parts[lower] = b"".join([self.packed[t.id] for t in self.merge(symbols)])
            if len(letters) < len(word):
                found += self._encoded(word[len(letters):])
        self[word] = found
        return found

    def forget(self) -> None:
        """Bound the memory held, between documents."""
        for held in (self, self.parts):
            if len(held) > MAX_REMEMBERED:
                held.clear()
                held[""] = b""


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> _WordTokens:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return _WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_of_document: int = END_OF_DOCUMENT) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's tokens and the end mark, cut into
    pieces of at most ``sequence_tokens``; ``ids`` holds little-endian 32-bit integers.

    The tokenizer must lower-case, and split letters from punctuation and at white space, which it
    drops: each word then gives the same tokens wherever it stands. A null text counts as empty and gives the end mark alone. Repeated
    rows give their pieces again.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_of_document], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_tokens(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 100):  # only so many texts are copied out of Arrow at once
                part, rows = batch.slice(at, 100), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    known.forget()
                    words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for piece, start in enumerate(range(0, len(ids) // 4, sequence_tokens)):
                        own = ids[4 * start:4 * (start + sequence_tokens)]
                        rows.append({"doc_id": doc_id, "piece": piece, "start": start, "length": len(own) // 4, "ids": own})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                        "ids": pa.binary()})
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: each piece, longest first, goes to the fullest sequence it fits."""
    open_bins: dict[int, Counter] = {capacity: Counter()}  # by room left
    rooms: list[int] = []

    def put(room: int, filling: tuple[int, ...], n: int) -> None:
        if room not in open_bins or not open_bins[room]:
            open_bins[room] = Counter()
            bisect.insort(rooms, room)
        open_bins[room][filling] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            if at < len(rooms):
                filling, n = open_bins[room].popitem()
                if not open_bins[room]:
                    rooms.pop(at)
            else:
                filling, n = (), left
            each = min(room // length, left)
            full = min(n, left // each)
            put(room - each * length, filling + (length,) * each, full)
            left -= each * full
            if filling and n > full:
                put(room, filling, n - full)
    return [(filling, n) for groups in open_bins.values() for filling, n in groups.items()]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below.

    Pieces over half a sequence need one each. Next to those that leave room for ``small``, pieces
    from ``small`` up to a half can only use what these leave.
    """
    half = [x for x in counts if 2 * x <= capacity]
    large = sorted(x for x in counts if 2 * x > capacity)
    needed = sum(counts[x] for x in large)
    best = max(needed, -(-sum(x * n for x, n in counts.items()) // capacity))
    room = tokens = 0
    for small in sorted(half, reverse=True):
        while large and large[0] + small <= capacity:
            length = large.pop(0)
            room += (capacity - length) * counts[length]
        tokens += small * counts[small]
        best = max(best, needed + max(0, -(-(tokens - room) // capacity)))
    return best


def _sums(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """For each length, the totals up to ``capacity`` that pieces of at most this length can have, as
    the bits of a number."""
    found, totals = {}, 1
    for length in sorted(counts):
        left, size = min(counts[length], capacity // length), 1
        while left:
            totals |= totals << length * min(size, left)
            left, size = left - min(size, left), 2 * size
        totals &= (2 << capacity) - 1
        found[length] = totals
    return found


def _dominated(filling: tuple[int, ...], waste: int, others: int) -> bool:
    """Whether some pieces of ``filling``, or none, could make way for one longer piece, or two or more
    for one of their total length. ``others`` has a bit for the length of each piece left over.

    Any plan with such a filling stays one, with no more waste here, after the exchange.
    """
    one, more = 0, 0
    for length in filling:
        more |= (one | more) << length
        one |= 1 << length
    longer, width = (1 | one | more) << 1 if waste else 0, 1
    while width < waste:
        step = min(width, waste - width)
        longer, width = longer | longer << step, width + step
    return bool(others & (longer | more))


def _fillings(left: dict[int, int], longest: int, sums: dict[int, int], room: int, spare: int,
              steps: Iterator[int]) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every undominated filling of ``room`` beside one piece of length ``longest`` that wastes at
    most ``spare``, with its waste.

    ``left`` is read as it goes, not copied, as a search holds thousands of these iterators. It must
    be as it was at first whenever the next filling is asked for.
    """
    count = lambda x: left[x] - (x == longest)
    lengths = array("l", sorted(x for x in left if x <= room and count(x)))
    others = sum(1 << x for x in lengths)

    def extend(filling: tuple[int, ...], room: int, upto: int) -> Iterator[tuple[tuple[int, ...], int]]:
        if next(steps, None) is None:
            return
        for at in range(bisect.bisect_right(lengths, room, 0, upto) - 1, -1, -1):
            length = lengths[at]
            if not sums[length] >> max(room - most, 0) & (2 << min(most, room) - least) - 1:
                break
            for n in range(min(count(length), room // length), 0, -1):
                yield from extend(filling + (length,) * n, room - n * length, at)
        if least <= room <= most:
            used_up = sum(1 << x for x, n in Counter(filling).items() if n == count(x))
            if not _dominated(filling, room, others & ~used_up):
                yield filling, room

    least = most = 0
    while least <= min(spare, room):
        yield from extend((), room, len(lengths))
        least, most = most + 1, min(4 * most + 3, spare)


def _plan_within(counts: dict[int, int], capacity: int, sequences: int, steps: Iterator[int]) -> Plan | None:
    """A plan of at most so many sequences, or None if there is none or ``steps`` run out."""
    left, sums = dict(sorted(counts.items())), _sums(counts, capacity)
    spare = sequences * capacity - sum(length * n for length, n in counts.items())

    def choices() -> Iterator[tuple[tuple[int, ...], int, int]]:
        longest = max(x for x, n in left.items() if n)
        for rest, waste in _fillings(left, longest, sums, capacity - longest, spare, steps):
            filling = (longest, *rest)
            times = min(left[x] // n for x, n in Counter(filling).items())
            times = min(times, spare // waste) if waste else times
            while times:  # fewer at once, too: what is left may go better with another filling
                yield filling, times, waste * times
                times //= 2

    def take(filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            left[length] -= times

    path, open_choices, tried = [], [choices()], set()
    while open_choices:
        chosen = next(open_choices[-1], None) if next(steps, None) is not None else None
        if chosen:
            filling, times, waste = chosen
            take(filling, times)
            spare -= waste
            path.append(chosen)
            if not any(left.values()):
                return [(filling, times) for filling, times, _ in path]
            state = hash((spare, *left.values()))
            open_choices.append(iter(()) if state in tried else choices())
            tried.add(state)
        else:
            open_choices.pop()
            if path:
                filling, times, waste = path.pop()
                take(filling, -times)
                spare += waste
    return None


def complete_bins(counts: dict[int, int], capacity: int, incumbent: Plan, max_steps: int = MAX_STEPS) -> Plan:
    """The best plan found by bin completion, or ``incumbent`` when none is better."""
    steps, least = iter(range(max_steps)), least_sequences(counts, capacity)
    while (best := sum(n for _, n in incumbent)) > least:
        better = _plan_within(counts, capacity, best - 1, steps)
        if better is None:
            break
        incumbent = better
    return incumbent


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """How to fill sequences with ``counts`` pieces of each length, in as few as the search finds."""
    return complete_bins(counts, capacity, best_fit(counts, capacity))


def _slots(plan: Plan) -> tuple[np.ndarray, ...]:
    """Runs of equal places ordered by piece length: length, rank of the first piece, first
    sequence, offset."""
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            rows.append((length, times, sequence, offset))
            offset += length
        sequence += times
    length, times, sequence, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    before = np.cumsum(times) - times
    starts = np.searchsorted(length, length)
    return length, before - before[starts] if len(before) else before, sequence, offset


def _ranked(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """``pieces`` with ``rank``: 0, 1, ... among those of equal length, whichever the order."""
    parts = n_pieces // PIECES_PER_TASK + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    return (pieces.withColumn("own", own).join(bounded_lookup(before), ["length", "part"])
                  .withColumn("rank", F.col("before") + F.col("own") - 1).drop("part", "own", "before"))


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    ``pieces`` has doc_id, piece and length (1 to ``sequence_tokens``); other columns stay. An
    empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(counts, sequence_tokens)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = slots.value
        shift = first.max(initial=0) + 1  # orders runs by length, then rank
        for batch in batches:
            wanted, rank = batch["length"].to_numpy() * shift, batch["rank"].to_numpy()
            at = np.searchsorted(length * shift + first, wanted + np.minimum(rank, shift - 1), "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    ranked = _ranked(pieces, sum(counts.values()))
    return ranked.select(*pieces.columns, F.col("rank").cast("long")).mapInArrow(run, schema)
