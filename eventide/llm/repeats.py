"""Passages that repeat anywhere in a corpus, found without comparing documents pair by pair.

A text is a sequence of units (bytes or words), and a passage repeats if some
window of ``window`` consecutive units does. Which windows are equal is settled
in four steps, each of which deals its work out by content or by document. Whole
copies of an earlier document are known beforehand and take no part in them.

1. Every window is represented by its smallest gram hash, its anchor. Equal
   windows have equal anchors, and neighbouring windows mostly share one, so a
   text has few. Anchors that occur only once in the corpus rule their windows out.
2. For the other anchors, the document sends the stretch of text that its
   windows span to the task in charge of the anchor. Around a few anchors, such
   as a common phrase, the text differs so often that one task could not hold it
   all; their windows travel one by one, each to the task in charge of its hash.
3. There a matcher finds, for every window of every distinct stretch, the first
   holder in the corpus.
4. The windows that are not first go back to their documents, which are cut.

Documents are handled in parts of bounded size. Common anchors and stretches are
merged within a part before they travel, so a passage that a third of all
documents share arrives once per part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import saved

#: Text bytes that one task holds at a time.
PART_BYTES = 8 << 20
#: Different stretches around one anchor that one task gets; the windows of more crowded anchors are dealt out.
CROWDED = 50_000
_NO_ANCHOR = np.uint64(0xFFFFFFFFFFFFFFFF)


@dataclass(frozen=True)
class Units:
    """How a text is cut into units, and which windows count as repeated.

    ``split`` gives a sequence, ``codes`` a 64-bit number for each unit and
    ``join`` the bytes of several slices in a row. ``gram`` is a power of two. With ``inside``
    a window also repeats an earlier one of its own document, otherwise only
    one of a document with a smaller id.
    """

    window: int
    gram: int
    inside: bool
    split: Callable[[bytes], Sequence]
    codes: Callable[[Sequence], np.ndarray]
    join: Callable[[list[Sequence]], bytes]


#: (stretches, counts, holders) -> for every window the smallest holder of an equal window.
#: counts has the windows of each stretch; holders and the result have one number per window, in order.
Matcher = Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of every ``gram`` consecutive codes."""
    h, width = codes * np.uint64(0x9E3779B97F4A7C15), 1
    while width < gram:
        h = (h[:-width] ^ (h[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[width:]
        width *= 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def anchors(codes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, count): runs of neighbouring windows whose smallest gram hash is in the same place.

    Windows of one run differ, as the common gram lies further left in each next one.
    """
    if len(codes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, width, grams = gram_hashes(codes, gram), 1, window - gram + 1
    least = hashes
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < grams:
        least = np.minimum(least[:width - grams], least[grams - width:])
    first = np.concatenate([[0], np.flatnonzero(
        (least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1])) + 1])
    return least[first], first, np.diff(np.append(first, len(least)))


def _lists(table: pa.Table, name: str) -> np.ndarray:
    """All entries of a list column, one after the other."""
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _packed(columns: dict[str, np.ndarray], to: np.ndarray, to_name: str, schema: pa.Schema) -> pa.Table:
    """One row for each value of ``to``, holding its entries of every column as a list."""
    order = np.argsort(to, kind="stable")
    starts = np.concatenate([[0], np.flatnonzero(np.diff(to[order])) + 1]) if len(to) else np.empty(0, np.int64)
    ends = pa.array(np.append(starts, len(to)), pa.int32())
    made = [pa.array(to[order][starts], pa.int32())]
    for name, values in columns.items():
        kind = schema.field(name).type.value_type
        made.append(pa.ListArray.from_arrays(ends, pa.array(values, kind).take(pa.array(order))))
    return pa.Table.from_arrays(made, [to_name, *columns])


_SEEN = pa.schema([("bucket", pa.int32()), ("anchor", pa.list_(pa.int64())), ("ref", pa.list_(pa.int64())),
                   ("first", pa.list_(pa.int32())), ("kinds", pa.list_(pa.int32()))])
_SHARED = pa.schema([("part", pa.int32()), ("ref", pa.list_(pa.int64())), ("first", pa.list_(pa.int32())),
                     ("crowded", pa.list_(pa.int64()))])
_STRETCHES = pa.schema([("bucket", pa.int32()), ("id", pa.list_(pa.int64())), ("ref", pa.list_(pa.int64())),
                        ("first", pa.list_(pa.int32())), ("count", pa.list_(pa.int32())),
                        ("anchor", pa.list_(pa.int32())), ("stretch", pa.list_(pa.binary()))])
#: As they travel: the stretches of a row are one compressed value.
_SENT = pa.schema([*list(_STRETCHES)[:-1], ("length", pa.list_(pa.int32())), ("stretches", pa.binary())])
_REPEATED = pa.schema([("part", pa.int32()), ("id", pa.list_(pa.int64())), ("ref", pa.list_(pa.int64())),
                       ("first", pa.list_(pa.int32())), ("count", pa.list_(pa.int32()))])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{f.name} array<{kinds[f.type.value_type]}>" if pa.types.is_list(f.type)
                     else f"{f.name} {kinds[f.type]}" for f in schema)


def _seen_twice(anchor: np.ndarray, ref: np.ndarray, inside: bool) -> np.ndarray:
    """Whether another document, or with ``inside`` any other entry, has the same anchor."""
    _, lead, group, times = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
    if inside:
        return times[group] > 1
    other = np.zeros(len(lead), bool)
    other[group[ref != ref[lead][group]]] = True
    return other[group]


def _anchors_seen(units: Units, parts: int):
    """Step 1, by documents: each anchor once per part; those shared within the part are known at once.

    kinds counts the different stretches of the part around an anchor; 0 marks the known entries.
    """
    def run(docs: pa.Table, copies: pa.Table) -> pa.Table:
        copied = set(_lists(copies, "ref").tolist())
        found = []
        for doc_id, ref, text in zip(*[docs.column(c).to_pylist() for c in ("id", "ref", "text")]):
            if doc_id is not None and ref not in copied:
                codes = units.codes(units.split(text))
                anchor, first, count = anchors(codes, units.window, units.gram)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * codes * codes)])
                around = sums[first + count + units.window - 1] - sums[first] if len(first) else anchor
                found.append((anchor, first, around, np.full(len(first), ref, np.int64)))
        anchor, first, around, ref = (np.concatenate([np.empty(0, kind), *[f[k] for f in found]]) for k, kind in
                                      enumerate((np.uint64, np.int64, np.uint64, np.int64)))
        shared = _seen_twice(anchor, ref, units.inside)
        open_, sure = np.flatnonzero(~shared), np.flatnonzero(shared)
        distinct = sure[np.unique(anchor[sure] ^ around[sure] * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]]
        _, lead, kinds = np.unique(anchor[distinct], return_index=True, return_counts=True)
        entry = np.concatenate([distinct[lead], open_, sure])
        kinds = np.concatenate([kinds, np.ones(len(open_), np.int64), np.zeros(len(sure), np.int64)])
        known = kinds == 0
        bucket = np.where(known, ref[entry] % parts, (anchor[entry] % np.uint64(parts)).astype(np.int64))
        return _packed({"anchor": anchor[entry].view(np.int64), "ref": ref[entry], "first": first[entry],
                        "kinds": kinds}, bucket, "bucket", _SEEN)
    return run


def _anchors_shared(parts: int, most: int):
    """Step 1, by anchors: keep those that several batches saw, and tell their documents.

    Each part that has an anchor with more than ``most`` different stretches is told so.
    """
    def run(table: pa.Table) -> pa.Table:
        anchor, ref, first = (_lists(table, n) for n in ("anchor", "ref", "first"))
        kinds = _lists(table, "kinds")
        open_ = np.flatnonzero(kinds)
        _, group = np.unique(anchor[open_], return_inverse=True)
        full = open_[(np.bincount(group, kinds[open_]) > most)[group]]
        crowded = np.full(len(anchor), _NO_ANCHOR).view(np.int64)
        crowded[full] = anchor[full]
        keep = np.concatenate([np.flatnonzero(kinds == 0), open_[_seen_twice(anchor[open_], ref[open_], False)]])
        return _packed({"ref": ref[keep], "first": first[keep], "crowded": crowded[keep]}, ref[keep] % parts, "part",
                       _SHARED)
    return run


def _compressed(table: pa.Table) -> pa.Table:
    lists = table.column("stretch").combine_chunks()
    length = pa.ListArray.from_arrays(lists.offsets, pc.binary_length(lists.values))
    joined = [pa.compress(b"".join(row), "zstd", asbytes=True) for row in lists.to_pylist()]
    return table.drop_columns("stretch").append_column("length", length).append_column(
        "stretches", pa.array(joined, pa.binary()))


def _decompressed(table: pa.Table) -> pa.Array:
    """All stretches, one after the other."""
    sizes = [sum(row) for row in table.column("length").to_pylist()]
    whole = b"".join(pa.decompress(data, size, "zstd", asbytes=True) if size else b""
                     for data, size in zip(table.column("stretches").to_pylist(), sizes))
    offsets = np.concatenate([[0], np.cumsum(_lists(table, "length"))]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(whole)])


def _stretches(units: Units, parts: int):
    """Step 2: the text around shared anchors. A stretch that an earlier document here has needs no further look."""
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        wanted = _by_ref(_lists(shared, "ref"), _lists(shared, "first"))
        crowded = np.unique(_lists(shared, "crowded").astype(np.int64)).view(np.uint64)
        seen: dict[bytes, tuple[int, int]] = {}
        rows: list[tuple] = []
        for doc_id, ref, text in sorted(zip(*[docs.column(c).to_pylist() for c in ("id", "ref", "text")]),
                                        key=lambda doc: (doc[0] is None, doc[0])):
            if doc_id is None or ref not in wanted:
                continue
            pieces = units.split(text)
            anchor, first, count = anchors(units.codes(pieces), units.window, units.gram)
            chosen = np.isin(first, wanted[ref])
            anchor = anchor[chosen]
            for key, start, n, full in zip(anchor.tolist(), first[chosen].tolist(), count[chosen].tolist(),
                                           np.isin(anchor, crowded).tolist()):
                stretch = units.join([pieces[start:start + n + units.window - 1]])
                holder, place = seen.setdefault(stretch, (doc_id, start))
                if holder < doc_id or units.inside and place < start:
                    rows.append((ref % parts, doc_id, ref, start, n, key >> 33, b""))
                elif full:
                    for at in range(start, start + n):
                        window = units.join([pieces[at:at + units.window]])
                        key = xxhash.xxh64_intdigest(window)
                        rows.append((key % parts, doc_id, ref, at, 1, key >> 33, window))
                else:
                    rows.append((key % parts, doc_id, ref, start, n, key >> 33, stretch))
        bucket, *columns = zip(*rows) if rows else [()] * 7
        stretch = np.array([*columns[-1], None], object)[:-1]
        return _compressed(_packed(dict(zip(_STRETCHES.names[1:], [*map(np.array, columns[:-1]), stretch])),
                                   np.array(bucket, np.int64), "bucket", _STRETCHES))
    return run


def _by_ref(ref: np.ndarray, *values: np.ndarray) -> dict[int, np.ndarray]:
    """The values of each reference; several columns become a matrix."""
    order = np.argsort(ref, kind="stable")
    cuts = np.flatnonzero(np.diff(ref[order])) + 1
    matrix = values[0][order] if len(values) == 1 else np.column_stack(values)[order]
    return dict(zip(ref[order][np.concatenate([[0], cuts])].tolist(), np.split(matrix, cuts))) if len(ref) else {}


def ramps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _repeated(units: Units, parts: int, match: Matcher):
    """Step 3: the runs of windows that have an earlier holder.

    Equal stretches are matched once. An anchor with one distinct stretch needs
    no matching at all: its first owner comes first for every window.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, ref, first, count, anchor = (
            _lists(table, n).astype(np.int64) for n in ("id", "ref", "first", "count", "anchor"))
        codes = _decompressed(table).dictionary_encode()
        text_of, texts = codes.indices.to_numpy(zero_copy_only=False), codes.dictionary.to_pylist()
        # A holder is a number: the document's rank first, then the place within it.
        rank = (np.unique(ids, return_inverse=True)[1] << 32) + (first if units.inside else 0)

        order = np.argsort(rank, kind="stable")
        lead = order[np.unique(text_of[order], return_index=True)[1]]  # first owner of each distinct stretch
        _, group, times = np.unique(anchor[lead], return_inverse=True, return_counts=True)
        sizes = count[lead]
        earliest = np.repeat(rank[lead], sizes) + (ramps(sizes) if units.inside else 0)
        open_ = np.array([bool(t) for t in texts], bool) & (times[group] > 1)
        windows = np.repeat(open_, sizes)
        earliest[windows] = match([t for t, o in zip(texts, open_) if o], sizes[open_], earliest[windows])

        starts = np.cumsum(sizes) - sizes
        sure = np.array([not t for t in texts], bool)[text_of]  # settled in step 2
        place = ramps(count)
        own = np.repeat(rank, count) + (place if units.inside else 0)
        found = np.repeat(np.where(sure, 0, starts[text_of]), count) + np.where(np.repeat(sure, count), 0, place)
        late = np.repeat(sure, count) | (earliest[found] < own)
        row = np.repeat(np.arange(len(ids)), count)
        opens = late & np.concatenate([[True], ~late[:-1] | (row[1:] != row[:-1])])[:len(late)]
        at = np.flatnonzero(opens)
        length = np.add.reduceat(late, at, dtype=np.int64) if len(at) else at
        columns = (ids[row[at]], ref[row[at]], first[row[at]] + place[at], length)
        return _packed(dict(zip(_REPEATED.names[1:], columns)), columns[1] % parts, "part", _REPEATED)
    return run


def _cut(units: Units):
    """Step 4: documents without the units that repeated windows cover; a count of 0 stands for a whole copy."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        runs = _by_ref(_lists(repeated, "ref"), *[_lists(repeated, n) for n in ("id", "first", "count")])
        sizes, spans, kept = [], [], []
        for doc_id, ref, text in zip(*[docs.column(c).to_pylist() for c in ("id", "ref", "text")]):
            pieces, cuts, left, at = units.split(text), [], [], 0
            found = runs.get(ref, np.empty((0, 3), np.int64))
            for _, start, n in sorted(found[found[:, 0] == doc_id].tolist()) if doc_id is not None else []:
                end = start + n + units.window - 1 if n else len(pieces)
                if end - start < units.window:
                    continue
                if cuts and start <= cuts[-1][1]:
                    cuts[-1][1] = max(end, cuts[-1][1])
                else:
                    cuts.append([start, end])
            for start, end in cuts:
                left.append(pieces[at:start])
                at = end
            left.append(pieces[at:])
            sizes.append(len(pieces))
            spans.append([{"start": a, "end": b} for a, b in cuts])
            kept.append(units.join(left))
        return pa.table({"doc_id": docs.column("id"), "n_units": pa.array(sizes, pa.int64()),
                         "removed": pa.array(spans, pa.list_(span)), "kept": pa.array(kept, pa.binary())})
    return run


def remove_repeats(docs: DataFrame, units: Units, match: Matcher, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, n_units, removed, kept) for every row.

    removed lists the cut (start, end) ranges in units, kept is what remains.
    Windows are judged on the input, not on what is left. A null text counts as
    empty. A row with a null doc_id keeps its text and takes nothing from
    others. Rows that share a doc_id count as one document for the order.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(whole))).first()[0] or 0
    parts = total // PART_BYTES + 1
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(doc_id, whole).alias("ref"),
                       whole.cast("binary").alias("text")).withColumn("part", F.pmod("ref", F.lit(parts)).cast("int"))
    slim = saved(rows.filter("id is not null").select(
        "id", "ref", "part", F.struct(F.xxhash64("text").alias("a"), F.crc32("text").alias("b")).alias("same")))
    firsts = slim.groupBy("same").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    copies = slim.join(firsts, "same").filter("id > first_id").select(
        "part", F.array("id").alias("id"), F.array("ref").alias("ref"),
        *[F.array(F.lit(0)).alias(c) for c in ("first", "count")])

    dealt = rows.groupBy("part")
    shared = (dealt.cogroup(copies.groupBy("part")).applyInArrow(_anchors_seen(units, parts), _ddl(_SEEN))
              .groupBy("bucket").applyInArrow(_anchors_shared(parts, CROWDED), _ddl(_SHARED)))
    repeated = (dealt.cogroup(shared.groupBy("part")).applyInArrow(_stretches(units, parts), _ddl(_SENT))
                .groupBy("bucket").applyInArrow(_repeated(units, parts, match), _ddl(_REPEATED)))
    return dealt.cogroup(repeated.union(copies).groupBy("part")).applyInArrow(
        _cut(units), "doc_id long, n_units long, removed array<struct<start: long, end: long>>, kept binary")
