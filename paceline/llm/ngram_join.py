"""Documents that share most of their word n-grams, joined exactly through prefix trees.

A document is the set of its distinct n-grams in one global order, rare ones first.
Two sets that are similar enough share an n-gram among the first few of both, so
documents meet on these alone. Those that meet are gathered around the least of them,
and a task stores the sets of such a gathering in a prefix tree: a search adds up the
overlap along the path, shares it among all sets below, and leaves a subtree whose
remaining lengths cannot reach the threshold.

Those whose sketches show that they differ too much leave before any set is moved.
Documents with equal sets are one node throughout. A gathering of any size is split
into tiles that all hold its first member; only members that did not link to it in
the first pass meet the other tiles in a second one, so a large group of near copies
neither gathers in one task nor forms all its pairs, and no link is lost.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.components import components
from paceline.llm.postings import POSTINGS, bucket_count, flat, lists, packed, starts_of_runs, unpacked
from paceline.llm.rolling import Rolling, Words, chunks, mixed, remaining
from paceline.llm.tables import id_key, own_id, read_corpus_table, staged
from paceline.llm.workers import lean

#: Counters for how common an n-gram is; they only set the order, so a shared counter is harmless.
COUNTERS = 1 << 21
MOST = (1 << 31) - 1
#: Rows that carry the counters of one input partition.
COUNTER_SLICES = 64
#: Most sets of a gathering in one prefix tree.
TILE = 256
#: Most ids that are broadcast to pick texts before they are shuffled; each takes some 16 bytes.
FEW_IDS = 1 << 22
#: 64-bit words in the sketch of a set.
SKETCH_WORDS = 32


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and fingerprints of all n-grams; a text of fewer words has all of them as one."""
    words = Words(texts, lower=True)
    rolling, first = Rolling(words.hashes), words.first
    grams = rolling.grams(n)
    whole = np.flatnonzero(remaining(first)[: len(grams)] >= n)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < n))
    return (
        np.concatenate([words.rows[whole], short]),
        np.concatenate([grams[whole], rolling.stretch(first[short], first[short + 1])]),
    )


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(COUNTERS)).astype(np.int64)


@lean
def _counted(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in chunks(batches):
        counts += np.bincount(_counter(ngram_sets(batch["text"], n)[1]), minlength=COUNTERS)
    size = COUNTERS // COUNTER_SLICES
    for k in range(COUNTER_SLICES) if counts.any() else ():
        part = counts[k * size : (k + 1) * size].clip(max=MOST).astype(np.int32)
        yield pa.record_batch([pa.array([k], pa.int32()), lists(part, np.array([0]))], names=["slice", "counts"])


def _summed(table: pa.Table) -> pa.Table:
    counts = flat(table, "counts").reshape(table.num_rows, -1).sum(0)
    steps = np.round(8 * np.log2(counts + 1)).clip(0, 255).astype(np.uint8)
    return pa.table({"slice": table["slice"][:1], "steps": pa.array([steps.tobytes()])})


def commonness(texts: DataFrame, n: int) -> np.ndarray:
    """How common the n-grams of each counter are, in steps of an eighth of a doubling: COUNTERS bytes."""
    counted = texts.mapInArrow(partial(_counted, n=n), "slice int, counts array<int>")
    slices = counted.groupBy("slice").applyInArrow(_summed, "slice int, steps binary").collect()
    return np.frombuffer(b"".join(bytes(r.steps) for r in sorted(slices, key=lambda r: r.slice)) or bytes(COUNTERS), np.uint8)


class OrderedSets:
    """The n-gram sets of a column of texts in the global order.

    values: all sets one after the other, rare n-grams first, each as a number that
    holds how common it is above its fingerprint; first: where each row's set begins.
    """

    def __init__(self, texts: pa.Array, n: int, common: np.ndarray):
        rows, grams = ngram_sets(texts, n)
        values = common[_counter(grams)].astype(np.uint64) << np.uint64(56) | grams >> np.uint64(8)
        order = np.lexsort((values, rows))
        rows, values = rows[order], values[order]
        new = starts_of_runs(rows, values)
        self.rows, self.values = rows[new], values[new]
        self.first = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit fingerprints of each set; together they tell sets apart."""
        total = lambda salt: np.diff(np.append(np.uint64(0), np.cumsum(mixed(self.values ^ np.uint64(salt))))[self.first])
        return total(0x5851F42D4C957F2D).view(np.int64), total(0x14057B7EF767814F).view(np.int64)


    def sketches(self) -> np.ndarray:
        """For each set, SKETCH_WORDS * 64 bits: whether an odd number of n-grams falls on each.

        Sets whose sketches differ in k bits differ in k n-grams at least.
        """
        place = mixed(self.values) % np.uint64(64 * SKETCH_WORDS)
        out = np.zeros(len(self.sizes) * SKETCH_WORDS, np.uint64)
        np.bitwise_xor.at(out, self.rows * SKETCH_WORDS + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        return out.reshape(-1, SKETCH_WORDS)


@lean
def _marked(batches: Iterator[pa.RecordBatch], n: int, common) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = OrderedSets(batch["text"], n, common.value)
        sketches = pa.array([row.tobytes() for row in sets.sketches()], pa.binary())
        yield pa.record_batch([batch["id"], batch["text_hash"], pa.array(sets.sizes), *map(pa.array, sets.marks()), sketches], names=["id", "text_hash", "n", "mark", "mark2", "sketch"])


@lean
def _prefixes(batches: Iterator[pa.RecordBatch], n: int, common, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = OrderedSets(batch["text"], n, common.value)
        mark = sets.marks()[0]
        once = np.zeros(len(mark), bool)
        once[np.unique(mark, return_index=True)[1]] = True
        early = np.arange(len(sets.rows)) - sets.first[sets.rows] <= (sets.sizes - (percent * sets.sizes + 99) // 100)[sets.rows]
        at = np.flatnonzero(early & once[sets.rows])
        # Buckets go by the upper bits, which hold how common an n-gram is; a bijection spreads them.
        yield packed(mark, sets.rows[at], mixed(sets.values[at]), buckets, sizes=sets.sizes.astype(np.int32))


def _gathered(bucket: pa.Table, percent: int) -> pa.Table:
    """Link each document of a key to the first of those whose sizes allow a link."""
    ids, keys, sizes = unpacked(bucket, "sizes")
    order = np.lexsort((sizes, keys))
    ids, keys, sizes = ids[order], keys[order], sizes[order]
    apart = np.cumsum(np.append(False, 100 * sizes[:-1] < percent * sizes[1:])) if len(ids) else ids
    starts = starts_of_runs(keys, apart)
    heads = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids))))
    found = np.unique(np.stack([heads[heads != ids], ids[heads != ids]]), axis=1)
    return pa.table({"head": found[0], "member": found[1]})


def _possible(gathering: pa.Table, percent: int, tile: int) -> pa.Table:
    """Members whose sketch allows a link with another member; a gathering of several tiles keeps all."""
    sizes = gathering["n"].to_numpy()
    if gathering["size"][0].as_py() <= tile:
        sketches = np.frombuffer(b"".join(gathering["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
        keep = []
        for k, sketch in enumerate(sketches):
            both = sizes + sizes[k]
            most = (both - np.bitwise_count(sketches ^ sketch).sum(1, dtype=np.int64)) // 2
            keep.append(np.count_nonzero((100 + percent) * most >= percent * both) > 1)
        gathering = gathering.filter(pa.array(keep))
    return gathering.select(["head", "tile", "size", "class", "mark", "mark2", "id", "text_hash"])


class PrefixTree:
    """Ordered sets in a compressed trie.

    A node is [items, depth, least, most, members, children]: the items on its edge, how
    many lead to its end, the smallest and largest size of a set below, the members whose
    set ends there, and its children by their first item.
    """

    def __init__(self, percent: int):
        self.percent, self.root = percent, [[], 0, 1 << 62, 0, [], {}]

    def insert(self, member: int, items: list[int]) -> None:
        node, at = self.root, 0
        while True:
            node[2], node[3] = min(node[2], len(items)), max(node[3], len(items))
            if at == len(items):
                node[4].append(member)
                return
            child = node[5].get(items[at])
            if child is None:
                node[5][items[at]] = [items[at:], len(items), len(items), len(items), [member], {}]
                return
            edge = child[0]
            same = next((k for k, (x, y) in enumerate(zip(edge, items[at:])) if x != y), min(len(edge), len(items) - at))
            if same < len(edge):
                upper = [edge[:same], at + same, child[2], child[3], [], {edge[same]: child}]
                child[0] = edge[same:]
                node[5][items[at]] = child = upper
            node, at = child, at + same

    def similar(self, items: list[int]) -> Iterator[int]:
        """Members whose set has an intersection of at least percent % of the union with this one."""
        own, size, share = set(items), len(items), 100 + self.percent
        todo = [(child, 0) for child in self.root[5].values()]
        while todo:
            (edge, depth, least, most, members, children), overlap = todo.pop()
            overlap += len(own.intersection(edge))
            left = min(most - depth, size - bisect_right(items, edge[-1]))
            if share * (overlap + left) < self.percent * (size + max(least, depth)):
                continue
            if members and share * overlap >= self.percent * (size + depth):
                yield from members
            todo += [(child, overlap) for child in children.values()]


def _linked(gathering: pa.Table, percent: int) -> pa.Table:
    """Links that join all similar members of a gathering; members with one root need none."""
    rows = {}
    for member, root, items in zip(*(gathering[c].to_pylist() for c in ("class", "root", "items"))):
        rows[member] = root, items
    roots = {root: root for root, _ in rows.values()}

    def find(x: int) -> int:
        while roots[x] != x:
            roots[x] = x = roots[roots[x]]
        return x

    tree, links = PrefixTree(percent), []
    for member, (root, items) in rows.items():
        for other in tree.similar(items):
            a, b = find(root), find(rows[other][0])
            if a != b:
                roots[a] = b
                links.append((member, other))
        tree.insert(member, items)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


@lean
def _members(batches: Iterator[pa.RecordBatch], n: int, common) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = OrderedSets(batch["text"], n, common.value)
        own = np.logical_and(*(mark == batch[name].to_numpy() for mark, name in zip(sets.marks(), ("mark", "mark2"))))
        found = pa.record_batch([batch["head"], batch["tile"], batch["class"], batch["root"], lists(sets.values.view(np.int64) ^ np.int64(-(1 << 63)), sets.first[:-1])], names=["head", "tile", "class", "root", "items"])
        yield found.filter(pa.array(own))


def similar_documents(
    docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text", tile: int = TILE
) -> DataFrame:
    """Group documents whose sets of word n-grams overlap by at least percent % of their union.

    Words are runs of characters other than the space and U+0009 to U+000D, with A to Z
    in lower case. A text of fewer than n words has one n-gram, all its words; a null or
    empty text has none and links with nothing.

    Returns one row per input row: the id column, n_shingles (the size of its set),
    component_id, the smallest id that links reach from it, its own included, and
    text_hash (xxhash64 of the text), which tells rows apart that repeat an id. Rows with
    equal texts are linked. A row without an id counts as the last; a group of such rows
    alone has a null component_id. Other columns are not read. tile is the most sets that
    one prefix tree holds; it does not change the result.
    """
    spark = docs.sparkSession
    texts = docs.select(id_key(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    common = spark.sparkContext.broadcast(commonness(texts.select("text"), n))
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    marks = staged(hashed.mapInArrow(partial(_marked, n=n, common=common), "id long, text_hash long, n long, mark long, mark2 long, sketch binary"), "set-marks")
    # A text of each class stands for its set; the hash tells it from others with its id, or without one.
    classes = marks.where("n > 0").groupBy("mark", "mark2").agg(F.min(F.struct("id", "text_hash")).alias("text"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    classes = staged(classes.select("mark", "mark2", "text.*", "n", "sketch", F.monotonically_increasing_id().alias("class")), "set-classes")

    prefixes = partial(_prefixes, n=n, common=common, percent=percent, buckets=bucket_count(spark))
    postings = texts.mapInArrow(prefixes, POSTINGS + ", sizes array<int>")
    met = staged(postings.groupBy("bucket").applyInArrow(lambda bucket: _gathered(bucket, percent), "head long, member long").distinct(), "gatherings")
    sizes = met.groupBy("head").agg(F.count("*").alias("size"))
    tiles = F.ceil(F.col("size") / tile)
    members = met.join(sizes, "head").select("head", F.col("member").alias("mark"), F.pmod(F.xxhash64("member"), tiles).alias("tile"), "size")
    heads = sizes.select("head", F.col("head").alias("mark"), F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("tile"), "size")
    members = members.unionByName(heads).join(classes, "mark").groupBy("head", "tile").applyInArrow(
        lambda gathering: _possible(gathering, percent, tile), "head long, tile long, size long, class long, mark long, mark2 long, id long, text_hash long"
    )
    members = staged(members, "gathering-members")

    def links(rows: DataFrame) -> DataFrame:
        """Compare the members of each tile; root is what a member is known to belong to."""
        wanted = rows.select("head", "tile", "class", "root", "mark", "mark2", "id", "text_hash")
        ids = wanted.select("id").distinct()
        # Most texts are in no gathering and need not be shuffled.
        some = hashed.join(F.broadcast(ids), "id", "left_semi") if ids.count() <= FEW_IDS else hashed
        sets = some.join(wanted.hint("merge"), ["id", "text_hash"]).mapInArrow(partial(_members, n=n, common=common), "head long, tile long, class long, root long, items array<long>")
        return sets.groupBy("head", "tile").applyInArrow(lambda gathering: _linked(gathering, percent), "a long, b long")

    found = staged(links(members.withColumn("root", F.col("class"))), "similar-pairs")
    roots = components(found)
    large = members.where(F.col("size") > tile)
    if not large.isEmpty():
        large = large.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
        main = large.where("mark = head").groupBy("head").agg(F.min("root").alias("main"))
        member = ["class", "root", "mark", "mark2", "id", "text_hash"]
        loose = large.join(main, "head").where("root != main").select("head", *member).distinct()
        width = loose.groupBy("head").agg(F.ceil(F.count("*") / tile).alias("width"))
        loose = loose.join(width, "head").withColumn("column", F.pmod(F.xxhash64("class"), "width")).drop("width")
        grid = large.select("head", "tile").distinct().join(width, "head").withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("width") - 1)))
        grid = grid.select("head", "column", F.col("tile").alias("of"), (F.col("tile") * F.col("width") + F.col("column")).alias("tile"))
        again = large.withColumnRenamed("tile", "of").join(grid, ["head", "of"]).select("head", "tile", *member)
        again = again.unionByName(loose.join(grid, ["head", "column"]).select("head", "tile", *member))
        roots = components(found.unionByName(links(again.distinct())))

    named = classes.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = named.select("mark", "mark2", "root", "id")
    first = named.groupBy("root").agg(F.min("id").alias("component"))
    named = named.drop("id").join(first, "root")
    own = marks.join(named, ["mark", "mark2"], "left").withColumn("component", F.coalesce("component", "id"))
    return own.select(own_id("id").alias(id_col), F.col("n").alias("n_shingles"), own_id("component").alias("component_id"), "text_hash")


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: five-word shingles, three quarters of them shared."""
    return similar_documents(read_corpus_table(spark, data_dir, "documents"))
