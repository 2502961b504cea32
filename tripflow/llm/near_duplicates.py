"""Group near-duplicate documents by a chosen-path set similarity join.

Two documents are linked when their word-shingle sets have a Jaccard
similarity of at least a threshold; a component is everything reachable over
links. The work goes in four steps.

1. Each text becomes a fingerprint of its whole shingle set and a sketch of
   minwise values, a byte each. Documents with equal sets are one class from here on, so any number
   of copies costs one row.
2. Chosen paths: a tree starts with all classes at its root. A node picks one
   or two sketch positions by its own random bits and sends every class down
   the branch of its value there, so a similar pair tends to stay together and
   others part. Small nodes are compared exhaustively by sketch. In a large one
   a search goes from row to row; rows that have met all others there stop, so
   a crowd of near copies ends in its first node, and what is left branches
   again. Independent trees repeat this until a pair at the threshold meets
   with the wanted probability (``recall_of``).
3. The sketch links, loose on purpose, join classes into candidate groups.
4. Each group is resolved on full shingle sets, read from whole texts, so
   every link that counts is confirmed exactly. A group too large for one task
   is cut into blocks, each resolved in a task of its own; only texts that are
   still apart from most of their group are then compared with all blocks.

Defined cases: a NULL or empty text has no shingles and is linked with
nothing; a text with fewer words than a shingle counts as one shingle; a row
without an id gets a NULL component and is kept; rows that repeat an id are
one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm import blocks as B
from tripflow.llm.components import connected_components

SKETCH = 64
TREES = 12
FIRST_LEVELS, MORE_LEVELS, ROUNDS = 3, 3, 3
#: Largest node that is compared exhaustively.
NODE_LIMIT = 24
#: Largest node that is searched, and comparisons there for each of its rows; beyond them rows branch on.
SEARCHED, COMPARED = 250_000, 256
#: Shingles that one task resolves exactly.
GROUP_SHINGLES = 1_500_000

_SLOPES = B.mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)
_SHIFTS = B.mix(_SLOPES)


def recall_of(similarity: float, trees: int = TREES, levels: int = ROUNDS * FIRST_LEVELS) -> float:
    """The chance that a pair shares a node at ``levels`` in one of the trees.

    All trees branch by the same sketch, so this is the mean over how many of
    its places agree."""
    total = 0.0
    for agree in range(SKETCH + 1):
        share, meet = agree / SKETCH, 1.0
        for _ in range(levels):
            down = share * meet
            meet = 0.75 * down + 0.25 * (1 - (1 - down) ** 2)
        total += comb(SKETCH, agree) * similarity**agree * (1 - similarity) ** (SKETCH - agree) * (1 - (1 - meet) ** trees)
    return total


def shingle_sets(block: B.Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of the distinct shingles of each text, by owner."""
    buf = B.lower_ascii(block.buf)
    starts, ends = B.spans(buf, B.SPACE_SEPARATED)
    owner, words = block.owner(starts), B.span_hashes(buf, starts, ends)
    count = block.count(owner)
    first = np.cumsum(count) - count
    full = np.flatnonzero(owner[: max(len(words) - width + 1, 0)] == owner[width - 1 :])
    owners, hashes = [owner[full]], [B.rolling(words, width)[full]]
    for short in range(1, width):
        texts = np.flatnonzero(count == short)
        owners.append(texts)
        hashes.append(B.rolling(words, short)[first[texts]])
    owners, hashes = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    return owners[new], hashes[new]


def _fingerprint(block: B.Block, width: int) -> list[pa.Array]:
    owner, hashes = shingle_sets(block, width)
    n = block.count(owner)
    some = np.flatnonzero(n)
    first = (np.cumsum(n) - n)[some]
    sums, sketch = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), SKETCH), np.uint8)
    if len(some):
        sums[0, some] = np.add.reduceat(B.mix(hashes), first)
        sums[1, some] = np.add.reduceat(B.mix(hashes ^ np.uint64(B._BASE)), first)
        for k in range(SKETCH):
            least = np.minimum.reduceat(hashes * _SLOPES[k] + _SHIFTS[k], first)
            sketch[some, k] = B.mix(least) >> np.uint64(56)
    return [pa.array(n), *(pa.array(s.view(np.int64)) for s in sums), _binary(sketch)]


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), SKETCH)


def branch(node: np.ndarray, sketch: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Send rows ``levels`` further down their trees; a row can take two branches.

    Returns the row number and the node of each path.
    """
    row = np.arange(len(node))
    for _ in range(levels):
        bits = B.mix(node)
        position = (bits & np.uint64(SKETCH - 1)).astype(np.int64)
        other = (position + 1 + ((bits >> np.uint64(8)) % np.uint64(SKETCH - 1)).astype(np.int64)) % SKETCH
        twice = np.flatnonzero(bits >> np.uint64(62) == 0)
        row, position = np.concatenate([row, row[twice]]), np.concatenate([position, other[twice]])
        node = np.concatenate([node, node[twice]])
        node = B.mix(node * np.uint64(B._BASE) + (position * 256 + sketch[row, position] + 1).astype(np.uint64))
    return row, node


def _compare(node: np.ndarray, ids: np.ndarray, sketch: np.ndarray, matches: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all rows of each node; link each row to the first it is reached from."""
    left, right = [], []
    step, here = 1, np.arange(len(node) - 1)
    while len(here := here[here + step < len(node)]) and len(here := here[node[here] == node[here + step]]):
        close = here[(sketch[here] == sketch[here + step]).sum(1) >= matches]
        left.append(close)
        right.append(close + step)
        step += 1
    if not left:
        return ids[:0], ids[:0]
    left, right = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(node))
    while True:
        old = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        if (old == label).all():
            break
    linked = np.flatnonzero(label != np.arange(len(node)))
    return ids[linked], ids[label[linked]]


def search_node(sketch: np.ndarray, matches: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the rows of one large node; returns for each the first row that it is
    connected to, and whether it has met every row not connected to it."""
    label, met = np.arange(len(sketch)), np.zeros(len(sketch), bool)
    apart, budget = np.arange(len(sketch)), COMPARED * len(sketch)
    while len(apart) and budget > 0:
        seed, queue, apart = apart[0], apart[:1], apart[1:]
        while len(queue) and len(apart) and budget > 0:
            some = max(1, 4096 // len(apart))
            now, queue = queue[:some], queue[some:]
            near = ((sketch[apart, None] == sketch[now]).sum(2) >= matches).any(1)
            budget -= len(now) * len(apart)
            met[now] = True
            label[apart[near]] = seed
            queue, apart = np.r_[queue, apart[near]], apart[~near]
        if not len(apart):
            met[queue] = True
    return label, met


def _visit_nodes(batches: Iterator[pa.RecordBatch], matches: int, limit: int, last: bool, searched: int = SEARCHED) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by node. Nodes give links ``(a, b)``; rows of large ones
    that have not met all others go on as they are, or in the last round are
    linked in a row. So do all rows of nodes too large to search."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("node", pa.int64()), ("sketch", pa.binary())])

    def links(a, b):
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.binary())], schema=schema)

    def onward(node, ids, sketch):
        if last:
            same = np.flatnonzero(node[1:] == node[:-1])
            return links(ids[same], ids[same + 1])
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(node), _binary(sketch)], schema=schema)

    def whole(node, ids, sketch):
        """Complete nodes: small ones together, others one by one."""
        new = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        size = np.diff(np.r_[new, len(node)])
        small = np.repeat(size <= limit, size)
        if small.any():
            yield links(*_compare(node[small], ids[small], sketch[small], matches))
        for start, n in zip(new[size > limit], size[size > limit]):
            here = slice(start, start + n)
            label, met = search_node(sketch[here], matches)
            linked = np.flatnonzero(label != np.arange(n))
            yield links(ids[here][linked], ids[here][label[linked]])
            if not met.all():
                yield onward(node[here][~met], ids[here][~met], sketch[here][~met])

    kept = None
    flowing = None  # a node too large to search, of which some rows have gone on already
    for batch in batches:
        if not batch.num_rows:
            continue
        now = batch.column("node").to_numpy(), batch.column("id").to_numpy(), _matrix(batch.column("sketch"))
        node, ids, sketch = now if kept is None else (np.concatenate(x) for x in zip(kept, now))
        new = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        size = np.diff(np.r_[new, len(node)])
        huge = (size > searched) | (node[new] == flowing if flowing is not None else False)
        many = np.repeat(huge, size)
        if many.any():
            yield onward(node[many], ids[many], sketch[many])
        flowing = node[-1] if huge[-1] else None
        # The last node may go on in the next batch. In the last round one row of a huge one stays to be linked to it.
        keep = slice(new[-1], None) if not huge[-1] else slice(len(node) - 1, None) if last else slice(len(node), None)
        kept = node[keep], ids[keep], sketch[keep]
        ended = ~many
        ended[new[-1] :] = False
        yield from whole(node[ended], ids[ended], sketch[ended])
    if kept is not None:
        yield from whole(*kept)


def _candidate_links(classes: DataFrame, trees: int, matches: int) -> DataFrame:
    """Pairs ``(a, b)`` of classes whose sketches agree in ``matches`` places or more."""
    roots = B.mix(np.arange(1, trees + 1, dtype=np.uint64))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                sketch = _matrix(part.column("sketch"))
                for root in roots:
                    row, node = branch(np.full(len(sketch), root), sketch, FIRST_LEVELS)
                    yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), part.column("id").take(pa.array(row)), _binary(sketch[row])], names=["node", "id", "sketch"])

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketch = _matrix(batch.column("sketch"))
                row, node = branch(batch.column("node").to_numpy().view(np.uint64), sketch, MORE_LEVELS)
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column("id").take(pa.array(row)), _binary(sketch[row])], names=["node", "id", "sketch"])

    rows = classes.select("id", "sketch").mapInArrow(plant, "node long, id long, sketch binary")
    links = None
    for n in range(1, ROUNDS + 1):
        visit = lambda batches, last=n == ROUNDS: _visit_nodes(batches, matches, NODE_LIMIT, last)
        seen = rows.repartition("node").sortWithinPartitions("node", "id").mapInArrow(visit, "a long, b long, node long, sketch binary").checkpoint()
        found = seen.where("b is not null").select("a", "b")
        links = found if links is None else links.union(found)
        rows = seen.where("b is null").select("node", F.col("a").alias("id"), "sketch").mapInArrow(go_on, "node long, id long, sketch binary")
        if n < ROUNDS and seen.where("b is null").isEmpty():
            break
    return links


def link_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each shingle set the number of the first set it is connected to.

    A search from each set in turn compares it with the sets not reached yet
    and goes on from those it finds, so sets already connected are never
    compared with each other.
    """
    size = np.array([len(s) for s in sets])
    terms = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) else np.zeros(0, int)
    mine = np.split(terms, np.cumsum(size)[:-1])
    owner = np.repeat(np.arange(len(sets)), size)
    label, mark = np.full(len(sets), -1), np.zeros(len(terms) + 1, bool)
    for seed in range(len(sets)):
        if label[seed] >= 0:
            continue
        label[seed], queue = seed, [seed]
        while queue:
            k = queue.pop()
            open_ = label[owner] < 0
            terms, owner = terms[open_], owner[open_]
            if not len(terms):
                break
            mark[mine[k]] = True
            shared = np.bincount(owner[mark[terms]], minlength=len(sets))
            mark[mine[k]] = False
            near = np.flatnonzero((label < 0) & (shared > 0) & (100 * shared >= percent * (size[k] + size - shared)))
            label[near] = seed
            queue.extend(near.tolist())
    return label


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80, trees: int = TREES,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    it is that document)."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.rows.column("id"), *_fingerprint(block, shingle_words)], names=["id", "n", "s1", "s2", "sketch"])

    prints = texts.mapInArrow(measure, "id long, n long, s1 long, s2 long, sketch binary").checkpoint()
    same = ["n", "s1", "s2"]
    classes = prints.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("id"), F.min("sketch").alias("sketch")).checkpoint()

    # A pair at the threshold agrees in fewer places than this once in some ten thousand times.
    share = percent / 100
    matches = int(SKETCH * share - 3.7 * (SKETCH * share * (1 - share)) ** 0.5)
    groups = connected_components(_candidate_links(classes, trees, matches), "a", "b")
    links = connected_components(_confirmed(texts, classes, groups, shingle_words, percent), "a", "b")

    named = classes.select(*same, F.col("id").alias("node")).join(links, "node").select(*same, "component")
    # Classes of several documents without a link to another class still have copies.
    own = classes.select(*same, F.col("id").alias("own"))
    root = own.join(named, same, "left").select(*same, F.coalesce("component", "own").alias("root"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return prints.drop("sketch").join(root, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _confirmed(texts: DataFrame, classes: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within candidate groups, confirmed on full shingle sets."""
    members = groups.join(classes.select(F.col("id").alias("node"), "n"), "node")
    parts = members.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("parts"))
    every, own = F.expr("sequence(0, parts - 1)"), F.array(F.pmod(F.xxhash64("node"), "parts").cast("int"))
    members = members.join(parts, "component").select(F.col("node").alias("id"), "component", "parts", every.alias("every"), own.alias("own")).checkpoint()

    def resolved(members: DataFrame, meets_all: Column) -> DataFrame:
        """Links within each block; rows that meet all are in every block of their group."""
        blocks = members.select("id", "component", F.explode(F.when(meets_all, F.col("every")).otherwise(F.col("own"))).alias("block"))
        whole = texts.join(blocks, "id").repartition("component", "block").sortWithinPartitions("component", "block", "id")
        return whole.mapInArrow(lambda batches: _resolve(batches, width, percent), "a long, b long")

    # A group's first text goes to all blocks, so the blocks of a group that hangs together are linked by it.
    links = resolved(members, F.col("id") == F.col("component")).checkpoint()
    several = members.where("parts > 1")
    if several.isEmpty():
        return links
    joined = several.join(connected_components(links, "a", "b").withColumnsRenamed({"node": "id", "component": "joined"}), "id", "left")
    joined = joined.withColumn("joined", F.coalesce("joined", "id")).checkpoint()
    sizes = joined.groupBy("component", "joined").count()
    largest = sizes.groupBy("component").agg(F.max_by("joined", "count").alias("largest"), F.count("*").alias("pieces")).where("pieces > 1")
    apart = joined.join(largest, "component")
    return links.union(resolved(apart, F.col("joined") != F.col("largest")))


def _resolve(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Exact links within each block; rows come sorted by group and block."""
    key, ids, sets = None, [], []

    def links():
        label = link_group(sets, percent)
        at = np.array(ids)
        far = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(at[far]), pa.array(at[label[far]])], names=["a", "b"])

    for block in B.blocks(batches, "text"):
        owner, hashes = shingle_sets(block, width)
        own = np.split(hashes, np.searchsorted(owner, np.arange(1, len(block.first))))
        for i, row in enumerate(zip(*(block.rows.column(c).to_pylist() for c in ("component", "block", "id")))):
            if row[:2] != key:
                if len(ids) > 1:
                    yield links()
                key, ids, sets = row[:2], [], []
            if not ids or ids[-1] != row[2]:
                ids.append(row[2])
                sets.append(own[i])
    if len(ids) > 1:
        yield links()
