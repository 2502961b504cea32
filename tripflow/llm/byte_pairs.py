"""Byte-level BPE encoding and decoding by replaying merges over a word list.

A task numbers the distinct words of its texts, lays them out as one row of
byte tokens and indexes which token pairs stand where. Merges are then applied
to the whole list, lowest rank first: the index gives all places of a merge,
they change together, and only the pairs beside them are looked up again.
Texts are put together from the encoded words.

Defined cases: a NULL text is empty and has no tokens; ids that the vocabulary
lacks are an error when decoding; strings that look like special tokens are
ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import blocks as B

#: How text is split before merging, published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that a task gathers words from before it replays the merges, and words that it remembers.
GATHERED_BYTES, REMEMBERED = 16 << 20, 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token of each byte, and for each pair of tokens that merges its key, rising, and the merged token."""
    pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    keys, merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
    return np.array([ranks.get(bytes([b]), -1) for b in range(256)]), keys, merged


def replay(words: list[bytes], table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words end to end, and how many each word has."""
    single, keys, merged = table
    size = np.fromiter(map(len, words), np.int64, len(words))
    # One row of tokens with a gap of -1 after each word; a merged place keeps its left token.
    word = np.repeat(np.arange(len(words)), size + 1)
    token = np.full(len(word) + 1, -1)
    inside = np.ones(len(word), bool)
    inside[np.cumsum(size + 1) - 1] = False
    token[:-1][inside] = single[np.frombuffer(b"".join(words), np.uint8)]
    after, before = np.arange(1, len(token) + 1) % len(token), np.arange(-1, len(token) - 1)

    def rank_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What pairs of tokens merge into; -1 for nothing."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((keys[at] == key) & (left >= 0), merged[at], -1)

    if not len(words) or not len(keys):
        return token[token >= 0], size
    rank = rank_of(token[:-1], token[1:])
    order = np.argsort(rank, kind="stable")[np.count_nonzero(rank < 0) :]
    found, first = np.unique(rank[order], return_index=True)
    #: Where each merge may apply.
    places: dict[int, list[np.ndarray]] = {r: [p] for r, p in zip(found.tolist(), np.split(order, first[1:]))}
    queue = found.tolist()
    while queue:
        rank = heapq.heappop(queue)
        here = places.pop(rank)
        here = here[0] if len(here) == 1 else np.unique(np.concatenate(here))
        # Neighbours may have changed since a place was noted.
        here = here[(token[here] >= 0) & (rank_of(token[here], token[after[here]]) == rank)]
        if not len(here):
            continue
        # One place in each word at a time: the next may overlap, or a lower merge come up first.
        whose = word[here]
        next_ = np.zeros(len(here), bool)
        next_[1:] = whose[1:] == whose[:-1]
        waiting, here = here[next_], here[~next_]
        gone = after[here]
        token[here], token[gone] = rank, -2
        after[here] = end = after[gone]
        before[end] = here
        left = np.concatenate([before[here], here])
        new = rank_of(token[left], token[after[left]])
        if len(waiting):
            new, left = np.r_[new, np.full(len(waiting), rank)], np.r_[left, waiting]
        left, new = left[new >= 0], new[new >= 0]
        by = np.argsort(new, kind="stable")
        left, new = left[by], new[by]
        start = np.flatnonzero(np.r_[True, new[1:] != new[:-1]]) if len(new) else new
        for r, places_of_r in zip(new[start].tolist(), np.split(left, start[1:])):
            if r in places:
                places[r].append(places_of_r)
            else:
                places[r] = [places_of_r]
                heapq.heappush(queue, r)
    held = token[:-1] >= 0
    return token[:-1][held], np.bincount(word[held], minlength=len(words))


def _spread(values: np.ndarray, first: np.ndarray, size: np.ndarray, pick: np.ndarray) -> np.ndarray:
    """The runs ``values[first:first + size]`` of the picked items, end to end."""
    n = size[pick]
    ends = np.cumsum(n)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[pick] - ends + n, n)]


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` but the text, and the text's token ids as ``ids_col``."""
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    table = docs.sparkSession.sparkContext.broadcast(merge_table(ranks))
    source = docs.select(*[F.col(f"`{c}`") for c in others], F.col(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT).findall
        numbers = defaultdict(lambda: len(numbers))
        tokens, size, held, gathered = np.zeros(0, np.int32), np.zeros(0, np.int64), [], 0

        def encoded() -> Iterator[pa.RecordBatch]:
            nonlocal tokens, size
            new, n = replay([w.encode() for w in islice(numbers, len(size), None)], table.value)
            tokens, size = np.r_[tokens, new.astype(np.int32)], np.r_[size, n]
            first = np.cumsum(size) - size
            for columns, words, ends in held:
                after = np.r_[0, np.cumsum(size[words])][ends]
                column = pa.ListArray.from_arrays(pa.array(after.astype(np.int32)), pa.array(_spread(tokens, first, size, words)))
                yield pa.RecordBatch.from_arrays([*columns, column], names=[*others, ids_col])

        for block in B.blocks(batches, text_col):
            texts = [split(t or "") for t in block.rows.column(text_col).to_pylist()]
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int32)
            held.append((block.rows.columns[: len(others)], words, np.cumsum([0, *map(len, texts)])))
            gathered += len(block.buf)
            if gathered > GATHERED_BYTES:
                yield from encoded()
                held, gathered = [], 0
                if len(numbers) > REMEMBERED:
                    numbers.clear()
                    tokens, size = tokens[:0], size[:0]
        yield from encoded()

    schema = docs.select(*[F.col(f"`{c}`") for c in others], F.lit(None).cast("array<int>").alias(ids_col)).schema
    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """All columns of ``encoded`` and the bytes that its token ids stand for."""
    table = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = part.column(ids_col)
                texts = [b"".join(map(token, i.values.to_numpy().tolist())) if i.is_valid else b"" for i in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, bytes_col])

    schema = encoded.select("*", F.lit(None).cast("binary").alias(bytes_col)).schema
    return encoded.mapInArrow(run, schema)
