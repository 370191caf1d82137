"""Byte-pair encoding of texts, and decoding, with a byte-level vocabulary of the tokenizers library.

A text is cut at special tokens and then into pieces (words with their leading space, numbers,
punctuation, white space). Pieces recur, so each batch of texts merges only the distinct pieces that
its worker has not met before, and merges them together: an index maps every adjacent pair of
symbols to all its positions in the batch, and the merge rules that occur are applied in ascending
rank, each to all its positions at once. A merge changes only its neighbours, so only their lists
grow; positions whose symbols have changed since are passed over.

That order is right where no rule makes a symbol that an earlier rule already uses, which holds
when every rule makes a symbol of its own; :class:`Vocabulary` checks it.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repolake.llm.text import text_groups, text_or_empty

# The pieces that byte-level vocabularies are trained on.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for ASCII texts, which the standard library cuts in less than half the time.
ASCII_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
# Distinct pieces whose ids a worker remembers.
MAX_REMEMBERED = 300_000
# Characters of text whose new pieces are merged together.
MERGED_CHARACTERS = 4_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge rules and token bytes of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec["pre_tokenizer"]
        if (model["type"], cut["type"], spec["normalizer"]) != ("BPE", "ByteLevel", None) or cut["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids, as_byte = model["vocab"], byte_characters()
        self.pairs: list[tuple[int, int, int]] = []  # by rank: left, right and merged id
        for rule in model["merges"]:
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            self.pairs.append((ids[left], ids[right], ids[left + right]))
        if len({merged for *_, merged in self.pairs}) != len(self.pairs):
            raise ValueError(f"{path}: several merge rules make the same token")
        self.first = np.zeros(256, np.int64)  # id of each single byte
        self.no_symbol = 1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])])
        self.bytes = [b""] * self.no_symbol
        # The rules' pairs as single numbers in ascending order, with an end mark, and their ranks.
        pairs = np.array([left * (self.no_symbol + 1) + right for left, right, _ in self.pairs], np.int64)
        self.ranks = np.append(np.argsort(pairs), -1)
        self.rules = np.append(np.sort(pairs), -1)
        for token, number in ids.items():
            self.bytes[number] = bytes(as_byte[c] for c in token)
            if len(token) == 1:
                self.first[as_byte[token]] = number
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path}: special tokens that take in their surroundings are not supported")
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.at_special = (regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                         + ")") if self.special else None)
        self.cutter = Tokenizer.from_file(path).pre_tokenizer
        self.known_characters: dict[str, bool] = {}

    def _same_class(self, character: str) -> bool:
        """Whether the library cuts around a character as :data:`PIECES` does; their Unicode
        versions differ."""
        if character not in self.known_characters:
            probe = f"a{character}1{character}!{character}{character}a"
            self.known_characters[character] = (
                [span for _, span in self.cutter.pre_tokenize_str(probe)] == [m.span() for m in PIECES.finditer(probe)])
        return self.known_characters[character]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, special tokens among them."""
        found = []
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                found.append(part)
            elif part.isascii():
                found += ASCII_PIECES.findall(part)
            elif all(map(self._same_class, set(part))):
                found += PIECES.findall(part)
            else:
                found += [part[lo:hi] for _, (lo, hi) in self.cutter.pre_tokenize_str(part)]
        return found

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the rule that merges each pair of symbols, or -1."""
        pairs = left * (self.no_symbol + 1) + right
        at = self.rules[:-1].searchsorted(pairs)
        return np.where(self.rules[at] == pairs, self.ranks[at], -1)

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece as little-endian unsigned 32-bit integers."""
        encoded = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        ends = np.cumsum([len(piece) for piece in encoded])
        starts, end = np.concatenate([[0], ends[:-1]]), ends[-1]
        # A piece's first symbol follows, and its last one precedes, an end mark that no rule knows.
        symbols = np.append(self.first[np.frombuffer(b"".join(encoded), np.uint8)], self.no_symbol)
        following, previous = np.minimum(np.arange(1, end + 2), end), np.arange(-1, end)
        following[ends - 1] = previous[starts] = end
        positions: dict[int, list[np.ndarray]] = {}  # rank of a pair -> where it occurs
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            """Add the pairs at ``places`` that a rule merges to the index."""
            ranks = self._ranks(symbols[places], symbols[following[places]])
            known = ranks >= 0
            if not known.any():
                return
            ranks, places = ranks[known], places[known]
            order = ranks.argsort()
            ranks, places = ranks[order], places[order]
            bounds = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
            for lo, hi, rank in zip(bounds, bounds[1:], ranks[bounds[:-1]].tolist()):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(places[lo:hi])

        note(np.arange(end))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.pairs[rank]
            at = np.concatenate(positions.pop(rank))
            at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
            if left == right and len(at):  # of overlapping pairs, the first one is merged
                at, order = np.sort(at), np.arange(len(at))
                first = np.append(True, following[at[:-1]] != at[1:])
                at = at[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
            after = following[at]
            beyond = following[after]
            symbols[at], symbols[after], following[at], previous[beyond] = merged, self.no_symbol, beyond, at
            before = previous[at]
            before = before[symbols[before] != merged]  # else the pair is noted as what follows there
            note(np.concatenate([before, at]))
        kept = symbols[:-1] != self.no_symbol
        bounds = np.append(0, 4 * np.cumsum(kept)[ends - 1]).tolist()
        ids = symbols[:-1][kept].astype("<u4").tobytes()
        return [ids[lo:hi] for lo, hi in zip(bounds, bounds[1:])]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        remembered = {token: np.uint32(number).tobytes() for token, number in self.special.items()}
        for group in text_groups(texts, MERGED_CHARACTERS):
            cut = [self.pieces(text) for text in group]
            new = list(set().union(*cut).difference(remembered))
            remembered.update(zip(new, self.merge(new) if new else []))
            yield from (b"".join(map(remembered.__getitem__, pieces)) for pieces in cut)
            if len(remembered) > MAX_REMEMBERED:  # those met last stay, as most of them come again
                recent = set().union(*cut)
                kept = recent.union(self.special) if len(recent) <= MAX_REMEMBERED else self.special
                remembered = {piece: remembered[piece] for piece in kept}

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per Python worker."""
    return Vocabulary(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: its text's token ids as little-endian unsigned
    32-bit integers.

    ``tokenizer`` is a vocabulary file that every executor can open. The ids are those that the
    tokenizers library gives without adding special tokens; special tokens written out in a text
    become their id. A null or empty text has no ids; repeated rows and null doc_ids stay; an
    empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, keys = [], []

        def texts() -> Iterator[str]:
            for batch in batches:
                keys.append(batch.column("doc_id"))
                sizes.append(batch.num_rows)
                yield from (t.as_py() for t in batch.column("text"))

        done: list[bytes] = []
        for ids in vocabulary(tokenizer).encode(texts()):
            done.append(ids)
            while sizes and len(done) >= sizes[0]:
                n = sizes.pop(0)
                yield pa.RecordBatch.from_arrays([keys.pop(0), pa.array(done[:n], pa.binary())], ["doc_id", "ids"])
                done = done[n:]

    return (docs.select("doc_id", text_or_empty().alias("text"))
                .mapInArrow(run, _with(docs, "ids binary")))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Every row of ``encoded`` (columns doc_id and ids, as :func:`encode` returns them) with the
    ``text`` of its ids; null ids give the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [vocabulary(tokenizer).decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(run, _with(encoded, "ids binary, text string"))


def _with(df: DataFrame, columns: str) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {columns}"
