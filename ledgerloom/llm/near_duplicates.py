"""Groups of near-duplicate texts: an exact Jaccard join of shingle sets, heavy and light apart.

Texts with the same set are one class from the start. Two classes with a similarity of 3/4 or more
meet in one of two ways:

- Light sets, which have few subsets of the size that a link needs, meet on a common subset; that is
  a link already.
- Heavy sets meet in the inverted list of one of their first shingles. In an order that all sets
  share, the first quarter of a set and one more always hold a shingle of every similar set. The
  shingles that most texts have come last in that order, which keeps the lists short.

Each list's classes are compared with one of them first, and with other leaders as long as that links
many. Most lists are then one component, and a leader, which has met its whole list, leaves it. Of the
other pairs, only those leave the lists whose sketches, parities of the parts of a set, differ in no
more places than similar sets can. The sets of these pairs
are worked out from the texts again, so that no table ever holds all sets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import per_slice, remove_saved, saved, shuffles_removed, texts
from ledgerloom.llm.components import components
from ledgerloom.llm.exact_dedup import known_to
from ledgerloom.llm.shingles import SPREAD, mix, shingle_sets

FREQUENT = 1 << 17  # entries of the table of frequent shingles: 1 MB, whatever the corpus
FILTER_WORDS = 1 << 18  # of 64 bits: 2 MB, whatever the corpus
SKETCH = [f"sketch_{i}" for i in range(8)]  # columns of 64 parities each
COARSE = 256  # shingles up to which these columns tell sets apart well
PASSES = 2  # over the texts for the inverted lists, each for its share of the keys, so that less is shuffled at once
LIST_COST = 8  # subsets that cost as much as one entry of an inverted list and its comparison


def needed(a: int, b: int) -> int:
    """Common shingles with which sets of these sizes are similar."""
    return ceil(3 * (a + b) / 7)


def partners(size: int) -> range:
    """Sizes that a similar set can have."""
    return range(ceil(3 * size / 4), 4 * size // 3 + 1)


def light_bound() -> int:
    """The largest size at which listing subsets costs less than inverted lists."""
    size = 1
    while sum(comb(size + 1, needed(size + 1, t)) for t in partners(size + 1)) <= LIST_COST * ((size + 1) // 4 + 1):
        size += 1
    # Up to 8, a smaller set is wholly inside a larger similar one, on which ``list_entries`` relies.
    return min(size, 8)


LIGHT = light_bound()


def class_ids(code: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set that equal sets share; 0 for empty ones."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(code + SPREAD))])
    ends = np.cumsum(sizes)
    ids = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
    return np.where(sizes > 0, ids, 0)


def subset_keys(own: np.ndarray) -> list[tuple[int, int]]:
    """A key for each subset on which a light set can meet another light set. Sets of one size that
    meet on a key for that size are similar; on another key, they are only if one is the smaller."""
    found = []
    for t in partners(len(own)):
        if t <= LIGHT:
            sizes = np.uint64(min(t, len(own)) << 8 | max(t, len(own)))
            some = mix(np.array(list(combinations(own, needed(t, len(own)))), np.uint64))
            found += [(k, t != len(own)) for k in mix(some.sum(axis=1, dtype=np.uint64) + sizes).tolist()]
    return found


def sketches(code: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each set, whether the number of its shingles in each of 512 parts of all shingles is odd.

    A shingle that only one of two sets has changes one parity, so two sketches differ in at most as
    many places as the sets have shingles of their own.
    """
    if not len(starts):
        return [np.zeros(0, np.int64) for _ in SKETCH]
    part, bit = code >> np.uint64(61), np.uint64(1) << (code >> np.uint64(55) & np.uint64(63))
    return [np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), starts).view(np.int64) for i in range(len(SKETCH))]


def fine_sketch(own: np.ndarray) -> bytes:
    """Parities like those of ``sketches``, of at least twice as many parts as the set has shingles.

    Sets for which the columns of ``sketches`` are enough have none.
    """
    if len(own) <= COARSE:
        return b""
    parts = 1 << (2 * len(own) - 1).bit_length()
    return np.packbits(np.bincount((own & np.uint64(parts - 1)).view(np.int64), minlength=parts) & 1 == 1).tobytes()


def fine_distance(x: bytes, y: bytes) -> int:
    """In how many places two fine sketches differ; the longer one is folded to the size of the other."""
    p, q = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(q) > len(p):
        q = q[: len(q) // 2] ^ q[len(q) // 2 :]
    return int(np.bitwise_count(p ^ q).sum())


def classify(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class, repeats) and the sketches of one text of each class per slice.

    repeats has, once per slice, the shingles that several of its classes share, with their number.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        code, sizes = shingle_sets(batch.column("text").to_pylist())
        ids = class_ids(code, sizes)
        once = np.zeros(len(ids), bool)
        once[np.unique(ids, return_index=True)[1]] = True
        once &= sizes > 0
        code, own = code[np.repeat(once, sizes)], sizes[once]
        starts = np.cumsum(own) - own
        # Rows without a sketch take that of the next row, which the mask then hides.
        at, hidden = np.minimum(np.cumsum(once) - once, max(len(own) - 1, 0)), ~once
        parities = [pa.array(x[at] if len(x) else np.zeros(len(ids), np.int64), mask=hidden) for x in sketches(code, starts)]
        fine = iter([fine_sketch(code[i : i + n]) for i, n in zip(starts.tolist(), own.tolist(), strict=True)])
        common, n = np.unique(code, return_counts=True)
        pairs = [{"key": int(k), "n": int(c)} for k, c in zip(common[n > 1].view(np.int64), n[n > 1], strict=True)]
        kind = pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))
        repeats = pa.array([pairs] + [None] * (len(ids) - 1), kind)
        fine = pa.array([next(fine) if o else None for o in once.tolist()], pa.binary())
        return pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids), repeats, *parities, fine],
            ["doc_id", "n_shingles", "class", "repeats", *SKETCH, "fine"],
        )

    longs = ", ".join(f"{c} long" for c in SKETCH)
    return per_slice(
        docs, work, f"doc_id long, n_shingles long, class long, repeats array<struct<key: long, n: long>>, {longs}, fine binary"
    )


def list_entries(docs: DataFrame, frequent: np.ndarray, turn: int) -> DataFrame:
    """(key, class, size, rare, place, sure, uneven): where each class can meet similar ones. ``sure``
    keys are subsets, ``uneven`` ones for sets of two sizes; others have their place in the set's order.
    ``rare`` is how many shingles of the set are not frequent. Each of the PASSES turns has other keys."""
    table = docs.sparkSession.sparkContext.broadcast(np.sort(frequent))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        code, sizes = shingle_sets(batch.column("text").to_pylist())
        ids = class_ids(code, sizes)
        once = np.zeros(len(ids), bool)
        once[np.unique(ids, return_index=True)[1]] = True
        once &= sizes > 0
        code, sizes, ids = code[np.repeat(once, sizes)], sizes[once], ids[once]
        owner = np.repeat(np.arange(len(ids)), sizes)
        late = np.isin(code, table.value)
        rare = np.bincount(owner[~late], minlength=len(ids))
        order = np.lexsort((code, late, owner))
        place = np.arange(len(code)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = place < (sizes // 4 + 1)[owner]
        first &= (4 * sizes // 3 > LIGHT)[owner]
        keys, at, uneven = [code[order][first]], [owner[first]], [np.zeros(int(first.sum()), bool)]
        ends = np.cumsum(sizes)
        for i in np.flatnonzero(sizes <= LIGHT).tolist():
            found = subset_keys(code[ends[i] - sizes[i] : ends[i]])
            keys.append(np.array([k for k, _ in found], np.uint64))
            uneven.append(np.array([u for _, u in found], bool))
            at.append(np.full(len(found), i))
        sure = np.arange(sum(map(len, keys))) >= len(keys[0])
        places = np.zeros(len(sure), np.int64)
        places[: len(keys[0])] = place[first]
        keys, at = np.concatenate(keys), np.concatenate(at)
        now = mix(keys) % np.uint64(PASSES) == turn
        at = at[now]
        return pa.record_batch(
            {
                "key": keys[now].view(np.int64),
                "class": ids[at],
                "size": sizes[at],
                "rare": rare[at],
                "place": places[now],
                "sure": sure[now],
                "uneven": np.concatenate(uneven)[now],
            }
        )

    return per_slice(docs, work, "key long, class long, size long, rare long, place long, sure boolean, uneven boolean")


# Where a document stands in a filter of FILTER_WORDS words.
PLACE = "xxhash64(doc_id)"
WORD = f"pmod(shiftright({PLACE}, 6), {FILTER_WORDS})"
BIT = f"shiftleft(1L, cast({PLACE} & 63 as int))"


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(class, shingles) of the documents whose ids ``wanted`` has, and of some others.

    A filter of fixed size, built from these ids, keeps most other texts from being worked on.
    """
    with shuffles_removed(docs.sparkSession):
        filled = wanted.groupBy(F.expr(WORD).alias("word")).agg(F.bit_or(F.expr(BIT)).alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    asked = docs.sparkSession.sparkContext.broadcast(bits)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        place = batch.column("place").to_numpy()
        hit = asked.value[(place >> 6) % FILTER_WORDS] >> (place & 63) & 1 == 1
        if not hit.any():
            return None
        code, sizes = shingle_sets(batch.column("text").filter(pa.array(hit)).to_pylist())
        ids = class_ids(code, sizes)
        ends = np.cumsum(sizes)
        some = np.unique(ids, return_index=True)[1]
        rows = [code[ends[i] - sizes[i] : ends[i]].tobytes() for i in some.tolist()]
        return pa.record_batch([pa.array(ids[some]), pa.array(rows, pa.binary())], ["class", "shingles"])

    return per_slice(docs.select("text", F.expr(PLACE).alias("place")), work, "class long, shingles binary")


def side_by_side(pairs: DataFrame, held: DataFrame, column: str) -> DataFrame:
    """(a, b, total, x, y): the pairs of classes with what ``held`` has in ``column`` for both, in any order."""
    ends = pairs.select("a", "b", "total", F.explode(F.array("a", "b")).alias("class"))
    return ends.join(held.select("class", column), "class").groupBy("a", "b", "total").agg(
        F.min(column).alias("x"), F.max(column).alias("y")
    )


# Similar sets have at most a seventh of their shingles for themselves.
CLOSE = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in SKETCH) + " <= (x.size + y.size) / 7"


def similar(pairs: DataFrame, sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of classes (a, b) whose sets are similar.

    Only sets of pairs with close sketches are sent, as far as a filter of fixed size can tell.
    """
    x, y = (sketched.select("class", "size", *SKETCH).alias(name) for name in "xy")
    close = pairs.join(x, F.col("a") == F.col("x.class")).join(y, F.col("b") == F.col("y.class")).where(CLOSE)
    close = saved(close.select("a", "b", F.expr("x.size + y.size").alias("total")), "near-duplicates")

    def chosen(test: Callable[[bytes, bytes, int], bool]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = zip(*(batch.column(c).to_pylist() for c in ("x", "y", "total")), strict=True)
            return batch.select(["a", "b", "total"]).filter(pa.array([test(*row) for row in rows], pa.bool_()))

        return work

    def near(x: bytes, y: bytes, total: int) -> bool:
        return not x or not y or 7 * fine_distance(x, y) <= total

    def linked(x: bytes, y: bytes, total: int) -> bool:
        both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]), kind="stable")
        return 7 * np.count_nonzero(both[1:] == both[:-1]) >= 3 * total

    kind = "a long, b long, total long"
    close = saved(per_slice(side_by_side(close, sketched, "fine"), chosen(near), kind, "x"), "near-duplicates")
    ends = close.select(F.explode(F.array("a", "b")).alias("class"))
    sets = sets_of(docs, sketched.join(ends, "class", "left_semi").select("doc_id"))
    return per_slice(side_by_side(close, sets, "shingles"), chosen(linked), kind, "x").select("a", "b")


# Similar sets share a shingle that stands this early in both, as each lacks few of the other's.
EARLY = "x.place <= x.size - ceil(3 * (x.size + y.size) / 7) AND y.place <= y.size - ceil(3 * (x.size + y.size) / 7)"
MEET = f"x.key = y.key AND x.label < y.label AND {EARLY} AND {CLOSE}"
PLACED = ["class", "size", "place", "label"]


def still_apart(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The lists whose classes are of several components, with the label of each class and a leader.

    The leader has the fewest rare shingles: among edited copies of one text it is one of the least
    edited, to which most others are similar. Many lists have the same leader.
    """
    whole = lists.select("key", "rare", "class", "size", "place").join(labels, F.col("class") == F.col("node"), "left")
    whole = whole.select("key", "rare", *PLACED[:-1], F.coalesce("label", "class").alias("label"))
    leader = F.min(F.struct("rare", "size", "class", "place", "label"))
    found = {"low": F.min("label"), "high": F.max("label"), "leader": leader}
    whole = whole.withColumns({k: v.over(Window.partitionBy("key")) for k, v in found.items()})
    # A class comes once from each slice that has it.
    return whole.where("low < high").drop("low", "high").distinct()


def with_leader(lists: DataFrame) -> DataFrame:
    """Pairs (x, y) of each list's leader and its classes of other components."""
    pairs = lists.select(F.col("leader").alias("x"), F.struct(*PLACED).alias("y"))
    return pairs.where(f"x.label <> y.label AND {EARLY}")


def inverted_lists(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The entries of all lists with more than one class; ``low`` is the smallest of the list."""
    counts = marked.select(F.explode("repeats").alias("r")).groupBy("r.key").agg(F.sum("r.n").alias("n"))
    with shuffles_removed(docs.sparkSession):
        frequent = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).select("key").toArrow()["key"].to_numpy()
    same = Window.partitionBy("key", "sure")
    ends = {"low": F.min(F.struct("size", "class")), "last": F.max("class"), "least": F.min("class")}
    parts = []
    for turn in range(PASSES):
        entries = list_entries(docs, frequent.view(np.uint64), turn).withColumns({k: v.over(same) for k, v in ends.items()})
        parts.append(saved(entries.where("least < last").drop("last", "least"), "near-duplicates"))
    return reduce(DataFrame.union, parts)


def linked_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, n_shingles, label) for every row, and (label, first, n) for each label of several rows.

    Rows without words have no label.
    """
    docs = texts(docs)
    marked = saved(classify(docs), "near-duplicates")
    entries = inverted_lists(docs, marked)
    light = entries.where("sure AND class <> low.class AND (NOT uneven OR low.size < size)")
    links = saved(light.select(F.col("low.class").alias("a"), F.col("class").alias("b")).distinct(), "near-duplicates")
    lists = entries.where("NOT sure").select("key", "class", "size", "rare", "place")
    sketched = marked.where("fine IS NOT NULL").select("class", F.col("n_shingles").alias("size"), "doc_id", *SKETCH, "fine")
    sketched = sketched.join(lists.select("class").distinct(), "class", "left_semi").dropDuplicates(["class"])
    sketched = saved(sketched, "near-duplicates")
    labels = components(links)

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
        return saved(similar(pairs, sketched, docs), "near-duplicates")

    def narrowed(lists: DataFrame) -> DataFrame:
        left = saved(still_apart(lists, labels), "near-duplicates")
        remove_saved(lists)
        return left

    found = 0
    while True:
        lists = narrowed(lists)
        more = linked(with_leader(lists))
        lists = lists.where("class <> leader.class").select("key", "class", "size", "rare", "place")
        new = more.count()
        found += new
        if new:
            labels = components(more.union(labels))
        if 10 * new <= found:  # large groups are whole by now
            break
    lists = narrowed(lists)
    met = lists.drop("leader").join(sketched.select("class", *SKETCH), "class")
    more = linked(met.alias("x").join(met.alias("y"), F.expr(MEET)))
    remove_saved(lists)
    remove_saved(sketched)
    if not more.isEmpty():
        labels = components(more.union(labels))

    whole = marked.join(labels, F.col("class") == F.col("node"), "left")
    whole = whole.withColumn("label", F.when(F.col("n_shingles") > 0, F.coalesce("label", "class")))
    whole = saved(whole.select("doc_id", "n_shingles", "label"), "near-duplicates")
    remove_saved(marked)
    lowest = whole.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    return whole, saved(lowest.where("n > 1"), "near-duplicates")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Texts are linked when their sets of shingles of five words have a Jaccard similarity of 3/4 or
    more; component_id is the smallest doc_id that links reach. Rows without words are linked with
    nothing. Equality of shingles and of sets is that of 64-bit hashes.
    """
    whole, lowest = linked_groups(docs)
    return whole.join(lowest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    A NULL id counts as larger than all others; of rows with equal ids, one stays. Rows without words
    all stay. ``docs`` is read several times: pass a saved table rather than one that is still to be
    computed.
    """
    # Ids may repeat or be missing, so a hash of id and text stands for a row; the texts stay where they are.
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(own).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    whole, several = linked_groups(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    members = whole.join(several, "label").select(F.col("doc_id").alias("key"), "label").distinct()
    members = saved(members.join(rows.select("key", "row.doc_id").distinct(), "key"), "near-duplicates")
    first = members.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    first = saved(first.select("label", F.col("first.key").alias("best")), "near-duplicates")
    judged = saved(members.join(first, "label").select("key", F.expr("key = best").alias("stays")), "near-duplicates")

    # Most rows are in no group of several; a filter of fixed size spares them the shuffle.
    rows = rows.withColumn("shared", known_to(judged.select("key"))(F.col("key")))
    again = F.row_number().over(Window.partitionBy("key").orderBy("stays"))
    shared = rows.where("shared").join(judged, "key", "left").withColumn("again", again)
    shared = shared.where("stays IS NULL OR stays AND again = 1")
    return rows.where("NOT shared").select("row.*").unionByName(shared.select("row.*"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """For every document, the group of near duplicates to which it belongs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
