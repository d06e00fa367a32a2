"""Near-duplicate documents by SuperMinHash signatures.

Each text becomes the set of its word shingles. One pass computes a SuperMinHash
signature of every set and cuts it into bands. Texts with equal sets count as one
class from then on; classes that agree on a band are candidates, gathered around
the most central class of that band. Full sets confirm every link, and a union-find
inside the gathered groups, then label propagation between them, gives components.

Groups are dealt out in chunks of bounded size, each compared with the central
class; texts of a chunked group that do not link to it are compared with the
other chunks as well, so that no link between two chunks is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import text as tx
from roadlens.workspace import checkpoint_root, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
#: Shingles of a group that one task compares at a time.
CHUNK_SHINGLES = 2_000_000

_SKETCH = "struct<size:bigint,name:string,bands:array<bigint>>"


def shingle_sets(part: tx.Slice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle names of each row, row after row, and their number by row.

    A text of fewer than ``length`` words has one shingle, all its words.
    """
    found = tx.words(part, tx.NOT_SPACE)
    count = np.diff(found.first)
    rows, names = found.rows(), tx.phrase_names(found.names, length)
    full = np.flatnonzero(rows[: len(names)] == rows[length - 1 :][: len(names)])
    owner, name = [rows[full]], [names[full]]
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        if len(short):
            owner.append(short)
            name.append(tx.phrase_names(found.names, n)[found.first[short]])
    owner, name = np.concatenate(owner), np.concatenate(name)
    order = np.lexsort((name, owner))
    owner, name = owner[order], name[order]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])
    return name[new], np.bincount(owner[new], minlength=part.rows)


def super_minhash(names: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """SuperMinHash signatures, a row of ``length`` values for each non-empty set.

    Every element visits the places of the signature in a random order of its own,
    offering j plus a random fraction to the place that it visits at step j. A set
    is finished once all its places hold less than j, after a few steps if it is large.
    """
    sizes = sizes[sizes > 0]
    best = np.full((len(sizes), length), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.tile(np.arange(length, dtype=np.uint8), (len(names), 1))
    at = np.arange(len(names))
    for step in range(length):
        drawn = tx.mix(names + np.uint64(0x9E3779B97F4A7C15 * (2 * step + 1) % 2**64))
        swap = step + ((drawn & np.uint64(0xFFFFFF)) * np.uint64(length - step) >> np.uint64(24)).astype(np.int64)
        place = order[at, swap]
        order[at, swap] = order[:, step]
        offer = (np.uint64(step) << np.uint64(56)) | (drawn >> np.uint64(8))
        np.minimum.at(best.reshape(-1), owner * length + place, offer)
        open_sets = best.max(axis=1) >= np.uint64(step + 1) << np.uint64(56)
        keep = open_sets[owner]
        if not keep.any():
            break
        if not keep.all():
            names, owner, order = names[keep], owner[keep], order[keep]
            at = np.arange(len(names))
    return best


def sketch(length: int, bands: int = BANDS, band_rows: int = BAND_ROWS):
    """A column function: set size, a name of the whole set, and the bands of its signature.

    The name is a 128-bit sum over the elements; texts without words have no name.
    """

    def compute(texts: pa.Array) -> pa.Array:
        size, name, band = [], [], []
        for part in tx.slices(texts, 500_000):
            names, sizes = shingle_sets(part, length)
            signature = super_minhash(names, sizes, bands * band_rows)
            filled = np.flatnonzero(sizes)
            begin = (np.cumsum(sizes) - sizes)[filled]
            own = [None] * part.rows
            if len(filled):
                a = np.add.reduceat(tx.mix(names ^ np.uint64(1)), begin)
                b = np.add.reduceat(tx.mix(names ^ np.uint64(2)), begin)
                for row, x, y in zip(filled.tolist(), a.tolist(), b.tolist()):
                    own[row] = f"{x:016x}{y:016x}"
            keys = np.stack(
                [
                    tx.phrase_names(signature[:, i * band_rows : (i + 1) * band_rows].reshape(-1), band_rows)[::band_rows]
                    ^ np.uint64(i)
                    for i in range(bands)
                ],
                axis=1,
            ) if len(filled) else np.empty(0, np.uint64)
            size.append(pa.array(sizes.astype(np.int64)))
            name.append(pa.array(own, pa.string()))
            band.append(tx.lists(keys.reshape(-1).view(np.int64), np.where(sizes > 0, bands, 0)))
        if not size:
            return pa.array([], pa.struct([("size", pa.int64()), ("name", pa.string()), ("bands", pa.list_(pa.int64()))]))
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(size), pa.concat_arrays(name), pa.concat_arrays(band)],
            ["size", "name", "bands"],
        )

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, _SKETCH).asNondeterministic()


class _Forest:
    """Union-find whose roots are the smallest members."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def _gather(group: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A group's ids in ascending order, set sizes, and all its shingles sorted by name with their owners."""
    group = group.sort_by("id")
    names, owners, sizes, row = [], [], [], 0
    for texts in group["text"].chunks:
        for part in tx.slices(texts):
            found, count = shingle_sets(part, length)
            names.append(found)
            owners.append(np.repeat(np.arange(row, row + part.rows), count))
            sizes.append(count)
            row += part.rows
    names, owners = np.concatenate(names), np.concatenate(owners)
    order = np.argsort(names, kind="stable")
    return group["id"].to_numpy(), np.concatenate(sizes), names[order], owners[order]


def _linked(one: np.ndarray, names: np.ndarray, owners: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """The members whose sets are similar enough to the set ``one``."""
    low, high = np.searchsorted(names, one, "left"), np.searchsorted(names, one, "right")
    count = high - low
    at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
    shared = np.bincount(owners[at], minlength=len(sizes))
    return np.flatnonzero((shared > 0) & (100 * shared >= percent * (len(one) + sizes - shared)))


def _compare(length: int, percent: int):
    """Links inside a chunk that holds its group's central text: each text's smallest relative.

    The central text is compared first. What links to it is settled; the others
    are compared with the whole chunk. ``alone`` marks those not joined to the centre.
    """

    def run(key: tuple, group: pa.Table) -> pa.Table:
        centre = key[0].as_py()
        ids, sizes, names, owners = _gather(group, length)
        by_owner = names[np.argsort(owners, kind="stable")]
        end = np.cumsum(sizes)
        forest, hub = _Forest(len(ids)), int(np.searchsorted(ids, centre))
        done = np.zeros(len(ids), bool)
        for i in _linked(by_owner[end[hub] - sizes[hub] : end[hub]], names, owners, sizes, percent).tolist():
            forest.join(hub, i)
            done[i] = True
        done[hub] = True
        for i in np.flatnonzero(~done).tolist():
            for j in _linked(by_owner[end[i] - sizes[i] : end[i]], names, owners, sizes, percent).tolist():
                forest.join(i, j)
        roots = np.array([forest.root(i) for i in range(len(ids))])
        return pa.table({"id": ids, "root": ids[roots], "alone": roots != roots[hub]})

    return run


def _compare_across(length: int, percent: int):
    """Links from the open texts of one chunk to the texts of another.

    Each linked text names the smallest text that it is joined to, so there are never
    more links than texts.
    """

    def run(texts: pa.Table) -> pa.Table:
        opened, others = texts.filter(texts["open"]), texts.filter(pc.invert(texts["open"]))
        linked, roots = np.empty(0, np.int64), np.empty(0, np.int64)
        if opened.num_rows and others.num_rows:
            mine, my_sizes, my_names, my_owners = _gather(opened, length)
            ids, sizes, names, owners = _gather(others, length)
            own = my_names[np.argsort(my_owners, kind="stable")]
            end = np.cumsum(my_sizes)
            every = np.unique(np.concatenate([mine, ids]))
            at_mine, at_ids = np.searchsorted(every, mine).tolist(), np.searchsorted(every, ids)
            forest = _Forest(len(every))
            for i, at in enumerate(at_mine):
                for j in at_ids[_linked(own[end[i] - my_sizes[i] : end[i]], names, owners, sizes, percent)].tolist():
                    forest.join(at, j)
            root = np.array([forest.root(i) for i in range(len(every))])
            joined = np.flatnonzero(root != np.arange(len(every)))
            linked, roots = every[joined], every[root[joined]]
        return pa.table({"id": pa.array(linked, pa.int64()), "root": pa.array(roots, pa.int64())})

    return run


def _look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``table`` has for their ``key``, or nulls.

    A third of all rows may share one key. They are dealt out by their ids as well, and
    the key's row in ``table`` goes once to each part that asks for it. ``rows`` are
    read twice, so pass a stored table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    asked = dealt.select(key, "_part").distinct().join(table, key)
    return dealt.join(asked, [key, "_part"], "left").drop("_part")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id in ``links`` (id, root).

    Each round gives every id the smallest label next to it, then that label's own
    label, so that long chains shrink geometrically. Rounds are stored tables.
    """
    both = links.where("id <> root").select("id", F.col("root").alias("other"))
    both = stored(both.unionByName(both.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct(), "links")
    labels = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        near = _look_up(both, labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        step = stored(labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next")), "labels")
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = stored(
            _look_up(step, jump, "next").select("id", "component", F.least("next", F.coalesce("far", "next")).alias("next")),
            "labels",
        )
        labels = moved.select("id", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return labels


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """One row for each id: ``n_shingles``, ``component_id`` and ``kept``.

    Texts link when their shingle sets have a Jaccard similarity of at least
    ``min_similarity`` (in whole per cent); ``component_id`` is the smallest id
    reachable over links and ``kept`` marks it. Ids are whole numbers. Texts without words (null, empty,
    white space) have 0 shingles and link with nothing. Rows that repeat an id
    become one, linked by what any of its texts links to; rows whose id is null are left out. Other
    columns are ignored. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    percent = round(100 * min_similarity)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketched = stored(rows.select("id", sketch(shingle_words)("text").alias("s")).select("id", "s.*"), "sketches")
    named = sketched.where("name is not null").select("id", "name")
    classes = sketched.where("name is not null").groupBy("name").agg(
        F.min("id").alias("first"), F.min_by(F.struct("size", "bands"), "id").alias("s")
    )
    banded = classes.select("first", "s.size", F.explode("s.bands").alias("band"))
    # The centre of a band is the class that shares the most bands with the most others.
    crowd = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = banded.join(crowd, "band").checkpoint()
    weight = shared.groupBy("first").agg(F.sum("n").alias("weight"))
    centre = (
        shared.join(weight, "first")
        .groupBy("band")
        .agg(F.max(F.struct("weight", (-F.col("first")).alias("id"))).alias("c"))
        .select("band", (-F.col("c.id")).alias("centre"))
    )
    members = shared.join(centre, "band").select("centre", "first", "size").distinct()
    volume = members.groupBy("centre").agg(F.sum("size").alias("shingles"))
    chunks = F.ceil(F.col("shingles") / chunk_shingles).cast("int")
    placed = (
        members.join(volume.select("centre", chunks.alias("chunks")), "centre")
        .select(
            "centre",
            "chunks",
            F.col("first").alias("id"),
            # the centre itself goes to every chunk
            F.explode(
                F.when(F.col("first") == F.col("centre"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(
                    F.array(F.pmod(F.xxhash64("first"), "chunks").cast("int"))
                )
            ).alias("chunk"),
        )
        .checkpoint()
    )
    grouped = placed.join(rows, "id")
    compared = (
        grouped.select("centre", "chunk", "id", "text")
        .groupBy("centre", "chunk")
        .applyInArrow(_compare(shingle_words, percent), "id long, root long, alone boolean")
        .checkpoint()
    )
    links = compared.select("id", "root")
    if not placed.where("chunks > 1").isEmpty():
        links = links.unionByName(_across(grouped, compared, shingle_words, percent))
    # Rows that repeat an id with other words join the classes of all these rows.
    repeated = named.groupBy("id").agg(F.min("name").alias("one"), F.max("name").alias("other")).where("one <> other")
    firsts = classes.select("name", "first")
    several = named.join(repeated.select("id"), "id").join(firsts, "name").select("id", F.col("first").alias("root"))
    labels = components(links.unionByName(several))
    found = firsts.join(labels.withColumnRenamed("id", "first"), "first", "left")
    found = found.select("name", F.coalesce("component", "first").alias("component"))
    labelled = _look_up(sketched.select("id", "size", "name"), found, "name")
    result = labelled.groupBy("id").agg(F.max("size").alias("n_shingles"), F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _across(grouped: DataFrame, compared: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between the chunks of large groups, for texts that their centre does not reach."""
    many = grouped.where("chunks > 1")
    alone = many.join(compared.where("alone").select("id").distinct(), "id", "left_semi")
    opened = alone.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).where("with <> chunk")
    needed = alone.select("centre", F.col("chunk").alias("from")).distinct()
    others = many.join(needed, "centre").where("chunk <> from")
    keys = ["centre", "from", "chunk"]
    opened = opened.select("centre", F.col("chunk").alias("from"), F.col("with").alias("chunk"), "id", "text", F.lit(True).alias("open"))
    return (
        opened.unionByName(others.select(*keys, "id", "text", F.lit(False).alias("open")))
        .groupBy(*keys)
        .applyInArrow(_compare_across(length, percent), "id long, root long")
    )
