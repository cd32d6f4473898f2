"""Byte-level BPE: documents to token ids and back, with a public vocabulary.

All distinct pieces of a batch are merged together.  An index maps each pair
of neighbouring tokens that has a merge rule to all its positions.  The rules
that occur are applied by ascending rank; each merge only touches the lists
of the pairs next to it.  A merge can only create pairs of a higher rank, so
this gives what merging each piece on its own gives.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from feedlens.llm.words import text_batches

#: How byte-level vocabularies split text before merging.
PIECES = regex.compile(r" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
#: Distinct pieces whose tokens a task remembers; beyond, it starts anew.
REMEMBERED = 300_000
#: Documents decoded together.
TOGETHER = 500


def byte_characters() -> dict[int, str]:
    """The printable character by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class Vocabulary:
    """Tokens, merge rules and special tokens of a vocabulary file in JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids: dict[str, int] = content["model"]["vocab"]
        written = byte_characters()
        byte_of = {c: b for b, c in written.items()}
        self.specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = [b""] * (1 + max([*ids.values(), *self.specials.values()]))
        for token, number in ids.items():
            self.bytes[number] = bytes(byte_of[c] for c in token)
        for token, number in self.specials.items():
            self.bytes[number] = token.encode()
        self.first = np.array([ids[written[b]] for b in range(256)])
        #: For rank r: the two tokens and the one that they become.
        self.rules = [(ids[a], ids[b], ids[a + b]) for a, b in content["model"]["merges"]]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(self.rules)}
        #: The rank of each two bytes' rule, or -1.
        self.byte_ranks = np.array([[self.ranks.get(a << 32 | b, -1) for b in self.first.tolist()] for a in self.first.tolist()])
        #: All tokens' bytes in one array, and where each token's begin.
        self.joined = np.frombuffer(b"".join(self.bytes), dtype=np.uint8)
        self.starts = np.cumsum([0, *map(len, self.bytes)])
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True)))) if self.specials else None

    def merge(self, pieces: Sequence[str]) -> list[tuple[int, ...]]:
        """The tokens of each piece."""
        raw = [p.encode() for p in pieces]
        data = np.frombuffer(b"\0".join([b"", *raw, b""]), dtype=np.uint8)
        tokens = self.first[data]
        bounds = np.cumsum([0, *(len(r) + 1 for r in raw)])
        tokens[bounds] = -1
        token = tokens.tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        ranks, rules = self.ranks, self.rules
        pairs = self.byte_ranks[data[:-1], data[1:]]
        pairs[bounds[:-1]] = pairs[bounds[1:] - 1] = -1
        found = np.flatnonzero(pairs >= 0)
        found = found[np.argsort(pairs[found], kind="stable")]
        active, starts = np.unique(pairs[found], return_index=True)
        where = {rank: at.tolist() for rank, at in zip(active.tolist(), np.split(found, starts[1:]))} if len(found) else {}
        active, rank_of = list(where), ranks.get
        while active:
            rank = heapq.heappop(active)
            left, right, merged = rules[rank]
            places, high = where.pop(rank), merged << 32
            for at in sorted(places) if left == right else places:
                gone = after[at]
                if token[at] != left or token[gone] != right:
                    continue  # a neighbour's merge took one of them
                token[at], token[gone] = merged, -2
                last = after[at] = after[gone]
                before[last] = at
                first = before[at]
                # The end of a piece is token -1, which no pair has.
                new = rank_of(token[first] << 32 | merged)
                if new is not None:
                    if new in where:
                        where[new].append(first)
                    else:
                        where[new] = [first]
                        heapq.heappush(active, new)
                new = rank_of(high | token[last])
                if new is not None:
                    if new in where:
                        where[new].append(at)
                    else:
                        where[new] = [at]
                        heapq.heappush(active, new)
        out, own = [], []
        for t in token[1:]:
            if t >= 0:
                own.append(t)
            elif t == -1:
                out.append(tuple(own))
                own = []
        return out


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once by each Python worker."""
    return Vocabulary(path)


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Slices of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def _pieces(text: str, vocabulary: Vocabulary) -> list[str]:
    """The text's pieces; a special token is a piece of its own."""
    if not vocabulary.split:
        return PIECES.findall(text)
    pieces, done = [], 0
    for special in vocabulary.split.finditer(text):
        pieces += PIECES.findall(text, done, special.start())
        pieces.append(special[0])
        done = special.end()
    return pieces + PIECES.findall(text, done)


def _path(vocabulary_file: str | None) -> str:
    return vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", vocabulary_file: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in place of the text.

    Null and empty texts have no ids (an empty list).  Repeated rows stay.
    All other columns stay as they are, but for one already named ``ids``,
    which is replaced.  ``vocabulary_file`` is a byte-level
    BPE vocabulary in JSON, by default the one in ``TOKENIZER_DIR``;
    executors read it too.
    """
    path = _path(vocabulary_file)
    kept = [c for c in docs.columns if c not in (text, ids)]

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(path)
        special = [(token, (number,)) for token, number in vocabulary.specials.items()]
        place, tokens, sizes = {}, [], []  # of each known piece

        def learn(pieces: list[tuple[str, tuple[int, ...]]]) -> None:
            place.update(zip((p for p, _ in pieces), range(len(place), len(place) + len(pieces))))
            tokens.append(np.fromiter(chain.from_iterable(own for _, own in pieces), dtype=np.int32))
            sizes.append(np.array([len(own) for _, own in pieces], dtype=np.int32))

        learn(special)
        for batch, texts in text_batches(batches, text):
            split = [_pieces(t.decode(), vocabulary) for t in texts]
            every = set(chain.from_iterable(split))
            new = list(every - place.keys())
            if len(place) + len(new) > REMEMBERED:
                place, tokens, sizes = {}, [], []
                learn(special)
                new = list(every - place.keys())
            learn(list(zip(new, vocabulary.merge(new))))
            tokens, sizes = [np.concatenate(tokens)], [np.concatenate(sizes)]
            at = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), dtype=np.int64)
            lengths = sizes[0][at]
            ends = np.r_[0, np.cumsum(lengths)][np.cumsum([0, *map(len, split)])]
            found = gathered(tokens[0], (np.cumsum(sizes[0]) - sizes[0])[at], lengths)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), lists], [*kept, ids])

    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add(ids, ArrayType(IntegerType()))
    return docs.mapInArrow(to_ids, schema)


def decode(encoded: DataFrame, ids: str = "ids", text: str = "text", vocabulary_file: str | None = None) -> DataFrame:
    """``encoded`` with one more column, the text of the ids; null ids give an empty text.

    A column that already has the name ``text`` is replaced.
    """
    path, kept = _path(vocabulary_file), [c for c in encoded.columns if c != text]

    def to_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(path)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                lists = part.column(part.schema.get_field_index(ids))
                offsets, numbers = lists.offsets.to_numpy(), lists.values.to_numpy()
                numbers = numbers[offsets[0] : offsets[-1]]
                lengths = np.diff(vocabulary.starts)[numbers]
                joined = gathered(vocabulary.joined, vocabulary.starts[numbers], lengths).tobytes()
                ends = np.r_[0, np.cumsum(lengths)][offsets - offsets[0]].tolist()
                texts = [joined[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
                columns = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*kept, text])

    fields = [field for field in encoded.schema.fields if field.name != text]
    return encoded.mapInArrow(to_text, StructType([*fields, StructField(text, StringType())]))
