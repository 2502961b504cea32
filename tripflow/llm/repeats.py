"""Find and remove passages that repeat anywhere in a corpus.

A byte goes when it lies in a string of at least ``length`` bytes that also
starts at another place, in the same or another document. The strings are
found with a Burrows-Wheeler transform: from the interval of the empty string
each interval is extended backwards by a byte, breadth first, so common-prefix
lengths between neighbouring suffixes appear in increasing order; the
expansion stops at ``length``, and suffixes without a boundary between them
are then the repeats (``common_prefixes``).

To spread this over tasks, every start position belongs to an *anchor*: the
smallest hash among the short substrings of its ``length``-byte string. Equal
strings have equal anchors at equal distance, so starts can be dealt out by
anchor and no repeat is torn apart:

1. anchors are counted, and those that occur once in the corpus dropped;
2. the text around each remaining anchor is cut out, equal cuts becoming one
   with a count, so a passage in very many documents costs one row;
3. each task transforms its anchors' cuts, a few megabytes at a time;
4. the repeated starts go back to their documents.

The distinct cuts of an anchor that occurs very often are split further by the
distance from the anchor and the bytes that all starts of a distance range
share, down to single starts, which bounds what one task holds.

Defined cases: a NULL text is empty; texts shorter than ``length`` bytes keep
everything; a document that repeats as a row counts as another place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import blocks as B
from tripflow.llm.staging import looked_up, staged

#: Bytes of the substrings that anchors are chosen from.
ANCHOR_BYTES = 24
#: Start positions hashed at a time.
PIECE = 1 << 17
#: Occurrences above which an anchor's starts are dealt out more finely.
FREQUENT = 2_000
#: The share of all anchors' occurrences from which an anchor is sent to every task.
SHARE = 1e-5
#: Bytes that are transformed together; the arrays of so short a text fit in a core's cache.
TRANSFORM_BYTES = 1 << 18
#: Cuts that a task remembers having sent.
REMEMBERED = 200_000


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of the text in the order of their first ``depth`` bytes or more."""
    n = len(text)
    place, place_bits = np.arange(n, dtype=np.uint64), n.bit_length()
    rank = text.astype(np.uint64)
    rank, bits, done = rank << np.uint64(8) | np.roll(rank, -1), 16, 2
    while True:
        key = rank << np.uint64(bits) | np.roll(rank, -done)
        done *= 2
        if 2 * bits + place_bits <= 64:  # sorting values is much faster than sorting their places
            key = key << np.uint64(place_bits) | place
            key.sort()
            order, ordered = (key & np.uint64((1 << place_bits) - 1)).astype(np.int64), key >> np.uint64(place_bits)
        else:
            order = np.argsort(key)
            ordered = key[order]
        fresh = np.r_[False, ordered[1:] != ordered[:-1]]
        if done >= depth or fresh.sum() == n - 1:
            return order
        rank[order] = np.cumsum(fresh)
        bits = place_bits


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Common-prefix length of each suffix with the one before it in ``order``,
    where that is below ``length``; elsewhere ``length``. The text is cyclic.

    Entry ``i`` belongs to suffixes ``i - 1`` and ``i``; both ends read 0.
    """
    n = len(text)
    head, transform = np.sort(text), text[order - 1]
    back = np.empty(n, np.int32)
    back[np.argsort(transform, kind="stable")] = np.arange(n)
    common = np.full(n + 1, length, np.int32)
    common[[0, n]] = 0
    # Runs of one byte in the transform: neighbours in a run stay neighbours when extended.
    change = np.r_[True, transform[1:] != transform[:-1]]
    run = np.cumsum(change, dtype=np.int32) - np.int32(1)
    run_first = np.flatnonzero(change).astype(np.int32)
    run_last = np.r_[run_first[1:], np.int32(n)] - np.int32(1)
    source = np.empty(n, np.int32)
    low, high = np.array([0], np.int32), np.array([n], np.int32)
    for value in range(length):
        runs = run[low], run[high - 1]
        mixed = np.flatnonzero(runs[0] != runs[1])
        start = back[low]
        stop = start + (high - low)
        if len(mixed):
            # One extension for each byte that comes before the interval, in pieces of a run each.
            size = runs[1][mixed] - runs[0][mixed] + 1
            owner = np.repeat(mixed, size)
            piece = np.arange(len(owner)) + np.repeat(runs[0][mixed] - np.cumsum(size) + size, size)
            first = back[np.maximum(run_first[piece], low[owner])]
            last = back[np.minimum(run_last[piece], high[owner] - 1)]
            source[first] = np.arange(len(first))
            first.sort()
            piece = source[first]
            owner, last = owner[piece], last[piece]
            byte = head[first]
            new = np.flatnonzero(np.r_[True, (first[1:] != last[:-1] + 1) | (owner[1:] != owner[:-1]) | (byte[1:] != byte[:-1])])
            single = runs[0] == runs[1]
            start = np.r_[start[single], first[new]]
            stop = np.r_[stop[single], last[np.r_[new[1:], len(last)] - 1] + 1]
        unseen = common[stop] == length
        low, high = start[unseen], stop[unseen]
        common[high] = value
        if not len(low):
            break
    return common


def repeated_starts(cuts: list[bytes], starts: np.ndarray, times: np.ndarray, length: int) -> np.ndarray:
    """Which starts of which cuts begin a string that occurs twice or more.

    Cut ``i`` stands for ``times[i]`` places and owns its first ``starts[i]``
    start positions. Returns one truth value per owned start, cut by cut.
    """
    text = np.frombuffer(b"\n".join(cuts) + b"\n", np.uint8)
    size = np.array([len(c) + 1 for c in cuts])
    first = np.repeat(np.cumsum(size) - size - np.cumsum(starts) + starts, starts) + np.arange(starts.sum())
    order = suffix_order(text, length)
    group = np.cumsum(common_prefixes(text, order, length)[:-1] < length)
    of = np.empty(len(text), np.int64)
    of[order] = group
    weight = np.bincount(of[first], np.repeat(times, starts))
    return weight[of[first]] >= 2


def anchors(buf: np.ndarray, length: int, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of start positions with the same anchor.

    Returns the anchor's hash, the first start, how far the anchor lies behind
    it, and the number of starts. A run also ends at each of ``breaks``.
    """
    out = []
    window = length - ANCHOR_BYTES + 1
    for at in range(0, len(buf) - length + 1, PIECE):
        piece = buf[at : at + PIECE + length - 1]
        h, width = B._BYTE_VALUE[piece], 1
        while width < ANCHOR_BYTES:
            step = min(width, ANCHOR_BYTES - width)
            h = h[: len(h) - step] * np.uint64(pow(B._BASE, step, 2**64)) + h[step:]
            width += step
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        places = np.arange(len(h), dtype=np.uint64)
        # Of equal hashes the last place wins; 21 bits hold a place in the piece.
        least = (h & ~np.uint64((1 << 21) - 1)) | (np.uint64((1 << 21) - 1) - places)
        width = 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[: len(least) - step], least[step:])
            width += step
        place = (1 << 21) - 1 - (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        new = np.r_[True, place[1:] != place[:-1]]
        new[breaks[np.searchsorted(breaks, at) : np.searchsorted(breaks, at + len(new))] - at] = True
        first = np.flatnonzero(new)
        out.append((h[place[first]], at + first, place[first] - first, np.diff(np.r_[first, len(place)])))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def _pack(start: np.ndarray, distance: np.ndarray, count: np.ndarray) -> np.ndarray:
    return start << 32 | distance << 16 | count


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 32, (place >> 16) & 0xFFFF, place & 0xFFFF


def _split(start, distance, count, frequency, length, frequent=FREQUENT):
    """Cut runs of frequent anchors at fixed distances from the anchor."""
    window = length - ANCHOR_BYTES + 1
    parts = np.minimum(2 ** np.ceil(np.log2(np.maximum(frequency / frequent, 1))), window).astype(np.int64)
    step = -(-window // parts)
    low, high = (distance - count + 1) // step, distance // step
    n = high - low + 1
    row = np.repeat(np.arange(len(start)), n)
    k = np.repeat(high, n) - (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
    top = np.minimum(distance[row], (k + 1) * step[row] - 1)
    bottom = np.maximum((distance - count + 1)[row], k * step[row])
    place = start[row] + distance[row]  # of the anchor
    # What all starts of the range have in common, whether or not this run has them all.
    core = place - k * step[row], place - np.minimum((k + 1) * step[row], window) + 1 + length
    return row, place - top, top, top - bottom + 1, k, core, parts[row] > 1


def _take(raw: memoryview, key: list[int], low: np.ndarray, high: np.ndarray, seen: set) -> tuple[pa.Array, pa.Array]:
    """Digest and bytes of each cut; one whose key and digest are in ``seen`` comes without its bytes."""
    kind, cuts = np.empty(len(key), np.uint64), []
    for i, (k, a, b) in enumerate(zip(key, low.tolist(), high.tolist())):
        kind[i] = digest = xxhash.xxh3_64_intdigest(raw[a:b])
        cuts.append(None if (k, digest) in seen else bytes(raw[a:b]))
        seen.add((k, digest))
    if len(seen) > REMEMBERED:
        seen.clear()
    return pa.array(kind.view(np.int64)), pa.array(cuts, pa.binary())


def _cut(block: B.Block, length: int, seen: set) -> pa.RecordBatch:
    """The text around each listed anchor."""
    lists = [block.rows.column(c) for c in ("anchor", "place", "frequency")]
    of = np.repeat(np.arange(len(block.first)), np.diff(lists[0].offsets.to_numpy()))
    anchor, place, frequency = (x.flatten() for x in lists)
    start, _, count = _unpack(place.to_numpy())
    low = block.first[of] + start
    kind, cuts = _take(memoryview(block.buf), anchor.to_pylist(), low, low + count + length - 1, seen)
    return pa.RecordBatch.from_arrays(
        [block.rows.column("row").take(pa.array(of)), anchor, frequency, kind, place, cuts],
        names=["row", "anchor", "frequency", "kind", "place", "cut"],
    )


def _pieces(rows: pa.RecordBatch, length: int, frequent: int, seen: set) -> pa.RecordBatch:
    """The cuts of frequent anchors in pieces, each under a key that equal strings share."""
    texts = rows.column("cut").to_pylist()
    base = np.cumsum([0, *map(len, texts)])[:-1]
    raw = memoryview(b"".join(texts))
    _, distance, count = _unpack(rows.column("run").to_numpy())
    row, start, distance, count, part, core, _ = _split(np.zeros_like(count), distance, count, rows.column("frequency").to_numpy(), length, frequent)
    low, high = base[row] + core[0], base[row] + core[1]
    shared = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(low.tolist(), high.tolist())], np.uint64)
    key = B.mix(rows.column("anchor").to_numpy()[row].view(np.uint64) + B.mix(shared + part.astype(np.uint64))).view(np.int64)
    low = base[row] + start
    kind, cuts = _take(raw, key.tolist(), low, low + count + length - 1, seen)
    whole = rows.select(["anchor", "kind", "times"]).take(pa.array(row))
    return pa.RecordBatch.from_arrays(
        [*whole.columns, pa.array(key), kind, pa.array(start), pa.array(_pack(np.zeros_like(start), distance, count)), cuts],
        names=["anchor", "kind", "times", "part", "piece", "ahead", "run", "cut"],
    )


def _may_repeat(cuts: list[bytes], ahead: np.ndarray, times: np.ndarray, length: int) -> np.ndarray:
    """Which cuts can hold a repeat at all, so that the rest need no transform.

    A string of ``length`` bytes reaches at least ``half`` bytes beyond its
    anchor on one side. So a cut that comes once and agrees with no other one
    that far on either side has no string in common with any.
    """
    half = (length - ANCHOR_BYTES) // 2
    places = ahead.tolist()
    before = [c[a - half : a + ANCHOR_BYTES] if a >= half else None for c, a in zip(cuts, places)]
    after = [c[a : a + ANCHOR_BYTES + half] for c, a in zip(cuts, places)]
    seen_before, seen_after = Counter(before), Counter(after)
    shared = [(b is not None and seen_before[b] > 1) or seen_after[a] > 1 for b, a in zip(before, after)]
    return np.array(shared, bool) | (times > 1)


def _mark(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor; all cuts of an anchor are transformed together."""
    held: list[pa.RecordBatch] = []
    size = 0

    def flags(rows: pa.Table) -> pa.Table:
        may = _may_repeat(rows["cut"].to_pylist(), rows["run"].to_numpy() >> 16, rows["times"].to_numpy(), length)
        rows = rows.filter(pa.array(may))
        if not rows.num_rows:
            return rows.select(["anchor", "kind", "times"]).append_column("hits", pa.array([], pa.binary()))
        starts = rows["run"].to_numpy() & 0xFFFF
        hit = repeated_starts(rows["cut"].to_pylist(), starts, rows["times"].to_numpy(), length)
        ends = np.cumsum(starts)
        bits = [np.packbits(hit[e - s : e]).tobytes() for s, e in zip(starts, ends)]
        some = pa.array(np.add.reduceat(hit, ends - starts) > 0)
        return rows.select(["anchor", "kind", "times"]).append_column("hits", pa.array(bits, pa.binary())).filter(some)

    for batch in batches:
        for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
            held.append(part)
            size += part.column("cut").nbytes
            if size >= TRANSFORM_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                anchor = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if whole:
                    yield from flags(rows.slice(0, whole)).to_batches()
                    held = rows.slice(whole).to_batches()
                    size = sum(b.column("cut").nbytes for b in held)
    if held:
        yield from flags(pa.Table.from_batches(held).combine_chunks()).to_batches()


def _hit_places(lists: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """Byte positions, in the block, of the starts that are marked in each row's ``hits``."""
    runs = lists.flatten()
    if not len(runs):
        return np.zeros(0, np.int64)
    each = lambda x: pc.fill_null(pc.list_value_length(x), 0).to_numpy(zero_copy_only=False)
    start, pieces = runs.flatten()
    base = np.repeat(first, each(lists)) + start.to_numpy()
    ahead, hits = pieces.flatten().flatten()
    base = np.repeat(base, each(pieces)) + ahead.to_numpy()
    bits = 8 * pc.binary_length(hits).to_numpy().astype(np.int64)
    marked = np.flatnonzero(np.unpackbits(np.frombuffer(b"".join(hits.to_pylist()), np.uint8)))
    ends = np.cumsum(bits)
    return marked + (base - ends + bits)[np.searchsorted(ends, marked, side="right")]


def _remove(block: B.Block, length: int) -> list[pa.Array]:
    """Removed bytes, removed runs and remaining bytes of each text."""
    size = len(block.buf)
    edge = np.zeros(size + 1, np.int8)
    edge[_hit_places(block.rows.column("hits"), block.first)] = 1
    begun = np.cumsum(edge, dtype=np.int64)
    gone = begun[:size].copy()
    gone[length:] -= begun[: max(size - length, 0)]
    gone = gone > 0  # never the line feed between texts
    opens = gone & ~np.r_[False, gone[:-1]][:size]
    within = lambda flags: (lambda total: total[block.last] - total[block.first])(np.r_[0, np.cumsum(flags)])
    removed, stay = within(gone), ~gone
    stay[block.last[:-1]] = False
    offsets = np.r_[0, np.cumsum(block.last - block.first - removed)].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(offsets), pa.py_buffer(block.buf[stay])])
    return [pa.array(removed, pa.int64()), pa.array(within(opens), pa.int64()), kept]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``id_col`` (of any type), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the bytes that are left. Anchors with more than
    ``frequent`` occurrences are split, which changes no result."""
    # Id and text together tell rows apart that share an id.
    texts = docs.select(
        F.col(id_col).alias("original"), F.xxhash64(id_col, text_col).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "text"):
            key, start, distance, count = anchors(block.buf, length, block.first)
            # Only starts whose whole string lies in the text count.
            owner = block.owner(start)
            count = np.minimum(count, block.last[owner] - length + 1 - start)
            good = np.flatnonzero(count > 0)
            rows = pa.array(owner[good])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[good].view(np.int64)), block.rows.column("row").take(rows),
                 pa.array(_pack(start[good] - block.first[owner[good]], distance[good], count[good]))],
                names=["anchor", "row", "place"],
            )

    found = staged(texts.select("row", "text").mapInArrow(find, "anchor long, row long, place long"))
    many = SHARE * found.count()
    common = staged(found.groupBy("anchor").agg(F.count("*").alias("frequency")).where("frequency > 1"))
    wanted = (
        looked_up(found, "anchor", common, F.col("frequency") > many)
        .groupBy("row").agg(F.collect_set(F.struct("anchor", "place", "frequency")).alias("a"))
        .select("row", "a.anchor", "a.place", "a.frequency")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for block in B.blocks(batches, "text"):
            yield _cut(block, length, seen)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                yield _pieces(batch.slice(i, 1024), length, frequent, seen)

    cuts = staged(
        texts.select("row", "text").join(wanted, "row")
        .mapInArrow(cut, "row long, anchor long, frequency long, kind long, place long, cut binary")
    )
    columns = F.max("cut").alias("cut"), F.max("run").alias("run")
    often = F.col("frequency") > frequent
    runs = cuts.withColumn("run", F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)))  # the same for equal cuts
    pieces = staged(
        runs.where(often).groupBy("anchor", "kind", "frequency").agg(*columns, F.count("*").alias("times"))
        .mapInArrow(split, "anchor long, kind long, times long, part long, piece long, ahead long, run long, cut binary")
    )
    parts = pieces.groupBy(F.col("part").alias("anchor"), F.col("piece").alias("kind")).agg(*columns, F.sum("times").alias("times"))
    # Other anchors have few cuts, so these go to the anchor's task at once and are counted there.
    kinds = runs.where(~often).repartition("anchor").groupBy("anchor", "kind").agg(*columns, F.count("*").alias("times"))
    marked = staged(
        kinds.unionByName(parts.repartition("anchor")).sortWithinPartitions("anchor")
        .mapInArrow(lambda b: _mark(b, length), "anchor long, kind long, times long, hits binary")
    )
    # One row per distinct cut, so that the join below returns at most one row per cut.
    of_pieces = pieces.select("anchor", "kind", "times", "part", "piece", "ahead").join(
        marked.select(F.col("anchor").alias("part"), F.col("kind").alias("piece"), "hits"), ["part", "piece"])
    of_cuts = marked.withColumn("ahead", F.lit(0).cast("long")).unionByName(of_pieces.drop("part", "piece"))
    of_cuts = staged(of_cuts.groupBy("anchor", "kind").agg(F.max("times").alias("times"), F.collect_list(F.struct("ahead", "hits")).alias("hits")))
    places = cuts.select("row", "anchor", "kind", F.shiftright("place", 32).alias("start"))
    hits = looked_up(places, ["anchor", "kind"], of_cuts, F.col("times") > many)
    hits = hits.groupBy("row").agg(F.collect_set(F.struct("start", "hits")).alias("hits"))

    source = texts.join(hits, "row", "left").select("original", "text", "hits")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("original"), pa.array(block.last - block.first), *_remove(block, length)],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = source.schema["original"].dataType.simpleString()
    return source.mapInArrow(remove, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
