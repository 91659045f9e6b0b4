"""Joining documents whose sets of word n-grams are alike, by a grouped prefix join.

Order all shingles from rare to common. Two sets with a Jaccard similarity of t can only
be so alike if their first few shingles, about a share 1 - t of each set, have one in common.
The join runs on these prefixes:

1. Documents with equal sets form one class. Every shingle is counted over the classes.
   A class in which too many shingles occur nowhere else has no partner and leaves.
2. Classes of equal size and prefix form one group. Size and position of a common
   shingle rule pairs out for whole groups at once.
3. In each list of groups that share a shingle, all are first compared with the one that has the
   fewest shingles of its own. That links nearly all of a large family of copies. Then only pairs that
   are still in different components are expanded and compared, so no link is lost,
   and a family of n copies costs about n comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevkit.llm import textbuf
from sevkit.llm.graph import connected_components
from sevkit.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
PERCENT = 80

#: Shingles that one task sorts at a time.
TASK_SHINGLES = 3_000_000

#: Shingles that are packed into one set of rows, one row for each part.
_PACKED_SHINGLES = 1_500_000

_ROWS = 1 << 12
_TOKEN_BITS = 52
_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (index of the text, 52-bit hash), sorted. At most 4096 texts.

    A text of fewer than ``k`` words has one shingle, all its words; a text without words has none.
    """
    data = textbuf.LOWER[data]
    starts, ends, heads = textbuf.word_bounds(data, offsets, textbuf.NOT_SPACE)
    words, n_words = textbuf.span_hashes(textbuf.prefix_sums(data), starts, ends), np.diff(heads)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    texts, hashes = [], []
    last = len(words) - k + 1
    if last > 0:
        whole = text_of[:last] == text_of[k - 1 :]
        total = sum((words[j : last + j] * _MULTIPLIERS[j] for j in range(k)), np.zeros(last, np.uint64))
        texts.append(text_of[:last][whole])
        hashes.append(total[whole])
    for n in range(1, k):
        short = np.flatnonzero(n_words == n)
        texts.append(short)
        hashes.append(sum((words[heads[short] + j] * _MULTIPLIERS[j] for j in range(n)), np.full(len(short), n, np.uint64)))
    keys = textbuf.mix(np.concatenate(hashes)) >> np.uint64(64 - _TOKEN_BITS)
    keys |= np.concatenate(texts).astype(np.uint64) << np.uint64(_TOKEN_BITS)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(_TOKEN_BITS)).astype(np.int64), keys & np.uint64((1 << _TOKEN_BITS) - 1)


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, last row, text index and hash of each shingle, set sizes, fingerprints of the sets)."""
    data, offsets = textbuf.buffers(batch.column("text"))
    for a, b in textbuf.slices(offsets):
        for first in range(a, b, _ROWS):
            last = min(b, first + _ROWS)
            text_of, tokens = shingle_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], k)
            sizes = np.bincount(text_of, minlength=last - first)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(textbuf.mix(tokens + np.uint64(1)))])
            ends = np.cumsum(sizes)
            prints = textbuf.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
            yield first, last, text_of, tokens, sizes, prints


def _shingle_classes(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, n, class): size and 64-bit fingerprint of each row's set."""

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(sizes, prints) for *_, sizes, prints in _sets(batch, k)]
            n, prints = (np.concatenate(x) if parts else np.zeros(0, np.int64) for x in (list(zip(*parts)) or [(), ()]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int64()), "class": pa.array(prints, pa.int64())})

    return docs.mapInArrow(classes, "doc_id bigint, n bigint, class bigint")


def _by_part(parts: np.ndarray, n_parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with that part's slice of every column as bytes."""
    order = np.argsort(parts, kind="stable")
    ends = np.cumsum(np.bincount(parts, minlength=n_parts))
    used = np.flatnonzero(np.diff(ends, prepend=0))
    begins = np.concatenate([[0], ends])[used]
    out = {"part": pa.array(used, pa.int64())}
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(begins, ends[used])], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shared_shingles(docs: DataFrame, k: int, percent: int, bits: int) -> DataFrame:
    """(class, n, own, tokens) of the classes that may have a partner: ``own`` shingles occur in no
    other class; ``tokens`` are the others, from rare to common.

    Shingles travel as packed arrays, first by hash to be counted, then, if shared, back to their class.
    """
    parts, low = 1 << bits, np.uint64(_TOKEN_BITS - bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            held: list[tuple[np.ndarray, ...]] = []
            for _, last, text_of, found, n, prints in _sets(batch, k):
                new = np.zeros(len(n), bool)
                for i, p in enumerate(prints.tolist()):  # equal sets of a batch travel once
                    if p not in seen:
                        seen.add(p)
                        new[i] = True
                pick = new[text_of]
                held.append((prints[text_of[pick]], n[text_of[pick]], found[pick]))
                if last == len(batch) or sum(len(x[0]) for x in held) > _PACKED_SHINGLES:
                    owner, size, token = map(np.concatenate, zip(*held))
                    held = []
                    if len(owner):
                        yield pack(owner, size, token)

    def pack(owner: np.ndarray, size: np.ndarray, token: np.ndarray) -> pa.RecordBatch:
        part = (token >> low).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, owner, size, token = part[order], owner[order], size[order], token[order]
        # Texts follow one another, so each part holds runs of one owner.
        head = np.concatenate([[True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])])
        runs = np.diff(np.append(np.flatnonzero(head), len(owner)))
        lists = _by_part(part[head], parts, {"owner": owner[head], "size": size[head].astype(np.int32), "run": runs.astype(np.int32)})
        words = _by_part(part, parts, {"token": ((token << (np.uint64(64) - low)) >> np.uint64(32)).astype(np.uint32)})
        return pa.RecordBatch.from_arrays([*lists.columns, words.column("token")], [*lists.schema.names, "token"])

    def count(table: pa.Table) -> pa.Table:
        part, runs = table.column("part")[0].as_py(), _column(table, "run", np.int32)
        owners, first, owner = np.unique(_column(table, "owner", np.int64), return_index=True, return_inverse=True)
        sizes = _column(table, "size", np.int32)[first]
        keys = (_column(table, "token", np.uint32).astype(np.uint64) << np.uint64(32)) | np.repeat(owner, runs).astype(np.uint64)
        keys.sort()
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        token, owner = keys >> np.uint64(32), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        heads = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        count = np.repeat(n := np.diff(np.append(heads, len(token))), n)
        shared = count > 1
        token, owner, count = token[shared] | np.uint64(part << 32), owner[shared], count[shared]
        home = (textbuf.mix(owners.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)[owner]
        return pa.Table.from_batches([_by_part(home, parts, {"owner": owners[owner], "size": sizes[owner], "token": token, "count": count.astype(np.int64)})])

    def gather(table: pa.Table) -> pa.Table:
        owner, size, token, count = (_column(table, c, t) for c, t in (("owner", np.int64), ("size", np.int32), ("token", np.int64), ("count", np.int64)))
        order = np.lexsort((token, count, owner))
        owner, size, token = owner[order], size[order].astype(np.int64), token[order]
        heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, np.int64)
        ends = np.append(heads[1:], len(owner)).astype(np.int64)
        full = 100 * (ends - heads) >= percent * size[heads]
        return pa.table({
            "class": pa.array(owner[heads][full]), "n": pa.array(size[heads][full]), "own": pa.array((size[heads] - ends + heads)[full]),
            "tokens": pa.array([token[a:b] for a, b in zip(heads[full], ends[full])], pa.list_(pa.int64())),
        })

    packed = docs.select("text").mapInArrow(deal, "part bigint, owner binary, size binary, run binary, token binary")
    shared = packed.groupBy("part").applyInArrow(count, "part bigint, owner binary, size binary, token binary, count binary")
    return shared.groupBy("part").applyInArrow(gather, "class bigint, n bigint, own bigint, tokens array<bigint>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of classes that are alike enough."""
    side = lambda s: sets.select(F.col("class").alias(s), F.col("n").alias(f"n_{s}"), F.col("tokens").alias(f"t_{s}"))
    both = F.size(F.array_intersect("t_a", "t_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where((100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b")
    )


def _possible(percent: int) -> Column:
    """Whether the sizes of two sets and the positions of a common shingle leave room for enough others."""
    n1, n2 = F.col("x.n"), F.col("y.n")
    room = F.least(n1 - F.col("x.pos"), n2 - F.col("y.pos"))
    return (100 * F.least(n1, n2) >= percent * F.greatest(n1, n2)) & ((100 + percent) * room >= percent * (n1 + n2))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of alike classes that connect all classes which any chain of alike pairs connects."""
    in_prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("own")
    prefix = F.slice("tokens", 1, F.greatest(in_prefix, F.lit(0)).cast("int"))
    members = sets.select("class", "n", "own", prefix.alias("prefix")).where("size(prefix) > 0")
    alike = ["n", "own", "prefix"]
    members = cut_lineage(members.join(members.groupBy(*alike).agg(F.min("class").alias("group")), alike))
    groups = members.where("class = group").select("group", "n", (F.posexplode("prefix")).alias("i", "token"), "own")
    lists = cut_lineage(groups.select("token", "group", "n", (F.col("own") + F.col("i")).alias("pos")))
    pivots = lists.groupBy("token").agg(F.min(F.struct("pos", "group", "n")).alias("p"), F.count("*").alias("size")).where("size > 1")
    pivots = cut_lineage(pivots.select("token", "p.*"))

    with_pivot = lists.alias("x").join(pivots.alias("y"), "token").where(_possible(percent) & (F.col("x.group") != F.col("y.group")))
    star = with_pivot.select(F.col("x.group").alias("a"), F.col("y.group").alias("b"))
    star = star.union(members.where("class <> group").select(F.col("class").alias("a"), F.col("group").alias("b")))
    first = cut_lineage(_verified(star.distinct(), sets, percent))

    parts = connected_components(first).select(F.col("node").alias("class"), "component")
    members = cut_lineage(members.select("class", "group", "n").join(parts, "class", "left").withColumn("component", F.coalesce("component", "class")))
    spread = members.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    of_pivot = pivots.select("token", "group").join(spread, "group").select("token", F.col("least").alias("main"))
    placed = cut_lineage(lists.join(spread, "group").join(of_pivot, "token"))
    apart = placed.where("least <> main or most <> main")
    open_pairs = apart.alias("x").join(placed.alias("y"), "token").where(
        _possible(percent) & ((F.col("x.group") != F.col("y.group")) & ((F.col("x.least") != F.col("y.least")) | (F.col("x.most") != F.col("y.most")) | (F.col("x.least") != F.col("x.most"))))
    )
    open_pairs = open_pairs.select(F.least("x.group", "y.group").alias("g"), F.greatest("x.group", "y.group").alias("h"))
    open_pairs = open_pairs.union(spread.where("least <> most").select(F.col("group").alias("g"), F.col("group").alias("h"))).distinct()
    side = lambda group, name: members.select(F.col("group").alias(group), F.col("class").alias(name), F.col("component").alias(f"c_{name}"))
    rest = open_pairs.join(side("g", "a"), "g").join(side("h", "b"), "h").where("c_a <> c_b and (g <> h or a < b)")
    return first.union(_verified(rest.select("a", "b"), sets, percent))


def join_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest id that links reach.

    Words stand between white space, A-Z in lower case. Two rows link if at least ``percent`` of the shingles
    of both are common to both. Null texts and texts without words have no shingles and no links; a null
    id takes part, but names a component only if all its ids are null. Repeated rows have equal sets, so they link.
    Sets are compared by hashes of their shingles, of 52 bits for sizes and 38 or more for common shingles.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    rows = cut_lineage(_shingle_classes(docs, k))
    total = rows.agg(F.sum("n")).first()[0] or 0
    bits = max(6, int(np.ceil(np.log2(max(1, total / TASK_SHINGLES)))))
    sets = cut_lineage(_shared_shingles(docs, k, percent, bits))
    parts = connected_components(_links(sets, percent)).select(F.col("node").alias("class"), "component")
    classes = rows.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("least")).join(parts, "class", "left")
    classes = cut_lineage(classes.withColumn("component", F.coalesce("component", "class")))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    of_class = classes.join(smallest, "component").select(F.col("class").alias("c"), "component_id")
    return rows.join(of_class, (F.col("class") == F.col("c")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
