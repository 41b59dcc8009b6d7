"""Exact similarity links inside one region of sets, and their spread over Spark tasks.

Jaccard distance is a metric, so two sets within ``1 - similarity`` of each other
lie at nearly the same distance from any third set, a pivot. Regions use this twice:
in one task, pivots cut a region into cells that are joined recursively; a region too
large for one task is measured against its pivot first, and only sets that the pivot
does not already connect go on.

Those form smaller regions around further pivots, found by the rarest elements of their
whole sets. A passage that very many sets hold is not among these, so such sets part.
What still is too large for one task is compared ring by ring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Similarity from which sets link, in hundredths.
SIMILAR = 80
#: Elements of sets that one task compares at a time.
REGION_ELEMENTS = 2_000_000
#: Turns a column of texts into sorted arrays of distinct hashes.
SetsOf = Callable[[pa.Array], Iterator[np.ndarray]]
_FEW = 3
_LEAF = 48
_PIVOTS = 8
_BATCH = 100_000


class Region:
    """Sets with an inverted index, and the component that each belongs to so far."""

    def __init__(self, sets: list[np.ndarray], similar: int = SIMILAR):
        self.similar = similar
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, self.elements = np.unique(np.concatenate(sets), return_inverse=True)
        self.holders = owner[np.argsort(self.elements, kind="stable")]
        self.counts = np.bincount(self.elements)
        self.first = np.cumsum(self.counts) - self.counts
        self.component = np.arange(len(sets))

    def shared(self, one: int) -> np.ndarray:
        """How many elements each set shares with set ``one``."""
        own = self.elements[self.starts[one] : self.starts[one + 1]]
        many = self.counts[own]
        at = np.repeat(self.first[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.bincount(self.holders[at], minlength=len(self.sizes))

    def measure(self, one: int) -> np.ndarray:
        """Distances of all sets from set ``one``; similar ones join its component."""
        common = self.shared(one)
        either = self.sizes + self.sizes[one] - common
        met = np.unique(self.component[100 * common >= self.similar * either])
        if len(met) > 1:
            self.component[np.isin(self.component, met)] = met[0]
        return 1 - common / np.maximum(either, 1)

    def settle(self, members: np.ndarray) -> None:
        """Connect every similar pair of ``members``.

        A similar pair's distances from a pivot differ by the allowed distance at
        most. So each cell holds the members nearest to its pivot, and all others
        whose distance from it exceeds that from their own pivot by twice the
        allowed distance at most.
        """
        if self.connected(members):
            return
        if len(members) <= _LEAF:
            self.compare(members, members)
            return
        pivots = members[np.linspace(0, len(members) - 1, _PIVOTS).astype(int)]
        far = np.stack([self.measure(p)[members] for p in pivots])
        home, nearest = far.argmin(axis=0), far.min(axis=0)
        reach = nearest + 2 * (1 - self.similar / 100) + 1e-9
        for cell in range(_PIVOTS):
            near = members[far[cell] <= reach]
            if 2 * len(near) <= len(members):
                self.settle(near)
            else:
                self.compare(members[home == cell], near)

    def connected(self, members: np.ndarray) -> bool:
        return len(members) < 2 or bool((self.component[members] == self.component[members[0]]).all())

    def compare(self, some: np.ndarray, others: np.ndarray) -> None:
        for one in some:
            if self.connected(others) and self.connected(np.array([one, others[0]])):
                return
            self.measure(one)


LINK_SCHEMA = "region long, id long, linked long, ring int, elements long"


def _rows(**columns) -> pa.Table:
    size = max(len(c) for c in columns.values())
    kinds = {"region": pa.int64(), "id": pa.int64(), "linked": pa.int64(), "ring": pa.int32(), "elements": pa.int64()}
    return pa.table({n: pa.array(columns[n], kind) if n in columns else pa.nulls(size, kind) for n, kind in kinds.items()})


def _component_links(region: Region, ids: np.ndarray) -> pa.Table:
    other = region.component != np.arange(len(ids))
    return _rows(id=ids[other], linked=ids[region.component[other]])


def _similar_pairs(ids: list[int], sets: list[np.ndarray], similar: int) -> Iterator[tuple[int, int]]:
    """Links of a region of two or three sets, without an index."""
    for one in range(len(sets)):
        for other in range(one):
            small, large = sorted((len(sets[one]), len(sets[other])))
            if 100 * small < similar * large:
                continue
            both = np.sort(np.concatenate([sets[one], sets[other]]))
            common = np.count_nonzero(both[1:] == both[:-1])
            if 100 * common >= similar * (small + large - common):
                yield ids[one], ids[other]


def _join_region(table: pa.Table, sets: list[np.ndarray], similar: int) -> pa.Table:
    """Links of one region; of a region dealt over tasks, each member's ring around the pivot."""
    ids = table["id"].to_numpy()
    whole = table["parts"][0].as_py() == 1
    region = Region(sets, similar)
    if whole:
        region.settle(np.arange(len(ids)))
        return _component_links(region, ids)
    pivot = table["region"][0].as_py()
    at = int(np.flatnonzero(ids == pivot)[0])
    common = region.shared(at)
    either = region.sizes + region.sizes[at] - common
    rings = 100 * (either - common) // ((100 - similar) * either)
    linked = [pivot if x else None for x in (100 * common >= similar * either).tolist()]
    return _rows(region=[pivot] * len(ids), id=ids, linked=linked, ring=rings.astype(np.int32), elements=region.sizes)


def _join_rings(table: pa.Table, sets: list[np.ndarray], similar: int) -> pa.Table:
    """Links between the sets asked about and all others of one part of a ring."""
    ids = table["id"].to_numpy()
    region = Region(sets, similar)
    region.compare(np.flatnonzero(table["asked"].to_numpy()), np.arange(len(ids)))
    return _component_links(region, ids)


def _each_group(
    rows: DataFrame, keys: list[str], sets_of: SetsOf, join: Callable[[pa.Table, list[np.ndarray], int], pa.Table], similar: int
) -> DataFrame:
    """Apply ``join`` to the rows of each key. Groups stream through a sorted partition, as most are tiny.

    Whole regions of two or three sets, which are most, are compared here and their links given together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group = None
        for batch in chain((b for b in batches if b.num_rows), [None]):
            parts = [t for t in (open_group, batch and pa.Table.from_batches([batch])) if t is not None]
            if not parts:
                return
            table = pa.concat_tables(parts).combine_chunks()
            edges = np.ones(table.num_rows + 1, dtype=bool)
            edges[1:-1] = np.any([x[1:] != x[:-1] for x in (table[k].to_numpy() for k in keys)], axis=0)
            starts = np.flatnonzero(edges)
            done = starts[-1] if batch is None else starts[-2]
            open_group = table.slice(done)
            sets = sets_of(table.slice(0, done)["text"].combine_chunks()) if done else iter(())
            ids, pairs = table["id"].to_numpy(), []
            whole = table["parts"].to_numpy() == 1 if "parts" in table.column_names else np.zeros(len(ids), dtype=bool)
            for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if high > done:
                    break
                held = list(islice(sets, high - low))
                if whole[low] and high - low <= _FEW:
                    pairs.extend(_similar_pairs(ids[low:high], held, similar))
                else:
                    yield from join(table.slice(low, high - low), held, similar).to_batches()
            if pairs:
                yield from _rows(id=[a for a, _ in pairs], linked=[b for _, b in pairs]).to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(run, LINK_SCHEMA)


def elements_of(texts: DataFrame, sets_of: SetsOf) -> DataFrame:
    """One row (id, element) for each element that ``sets_of`` gives for ``texts`` (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch["id"].to_numpy(), sets_of(batch["text"]), strict=True)
            ids, held, size = [], [], 0
            for key, elements in chain(sets, [(0, None)]):
                if elements is not None:
                    ids.append(np.full(len(elements), key))
                    held.append(elements.view(np.int64))
                    size += len(elements)
                if size and (size >= _BATCH or elements is None):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(held))], ["id", "element"])
                    ids, held, size = [], [], 0

    return texts.select("id", "text").mapInArrow(run, "id long, element long")


def regions_by_rare_elements(texts: DataFrame, looked_at: DataFrame, spare: Column) -> DataFrame:
    """Regions (region, id) of ``texts`` (id, elements) in which every similar pair meets.

    ``looked_at`` (id, element) has elements of each set, of which it surely shares
    ``spare`` (computed from ``elements``) with any similar one. Of those found in other
    sets too, the ``spare - 1`` most frequent are left out. For each other element, the
    set that shares most of its own is the pivot, and all sets with the element enter its region.
    """
    common = looked_at.groupBy("element").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = looked_at.join(common.hint("shuffle_hash"), "element").join(texts.select("id", "elements"), "id")
    found = held.groupBy("id").agg(
        F.first("elements").alias("elements"), F.sort_array(F.collect_set(F.struct("holders", "element"))).alias("found")
    )
    rare = F.greatest(F.lit(0), F.size("found") - spare + 1).cast("int")
    central = F.struct((-F.size("found") / F.col("elements")).alias("own"), "id")
    met = found.select("id", central.alias("place"), F.explode(F.slice("found", 1, rare)).alias("met"))
    met = met.select("id", "place", F.col("met.element").alias("element"))
    pivots = met.groupBy("element").agg(F.min("place").alias("pivot"), F.count(F.lit(1)).alias("holders"))
    pivots = pivots.where("holders > 1").select("element", F.col("pivot.id").alias("region"))
    return met.select("id", "element").join(pivots, "element").select("region", "id").distinct()


def _smaller_regions(rings: DataFrame, near: DataFrame, sets_of: SetsOf, similar: int) -> DataFrame:
    """Regions of the sets ``near`` (id, elements, text) without those whose members one pivot already connects."""
    spare = F.ceil(F.col("elements") * similar / 100)
    regions = regions_by_rare_elements(near, elements_of(near, sets_of), spare)
    pivot = rings.groupBy("id").agg(F.coalesce(F.min("linked"), F.col("id")).alias("pivot"))
    apart = regions.join(pivot, "id").groupBy("region").agg(F.min("pivot").alias("one"), F.max("pivot").alias("other"))
    return regions.join(apart.where("one != other").select("region"), "region").checkpoint()


def links_in_regions(
    regions: DataFrame,
    texts: DataFrame,
    sets_of: SetsOf,
    similar: int = SIMILAR,
    most: int = REGION_ELEMENTS,
    divide: bool = True,
) -> DataFrame:
    """Links (id, linked) that connect exactly what similar pairs within regions connect.

    ``regions`` has ``region`` (the id of its pivot, a member) and ``id``, each pair
    once; ``texts`` has ``id``, ``elements`` (the size of its set) and ``text``.
    ``sets_of`` turns a column of texts into sorted arrays of distinct hashes.
    Regions of more than ``most`` elements are divided once by further pivots if
    ``divide`` is set; the links are the same either way.
    """
    spark = regions.sparkSession
    weights = texts.select("id", "elements")
    members = regions.join(weights, "id")
    sizes = members.groupBy("region").agg(F.sum("elements").alias("all"), F.count(F.lit(1)).alias("members"))
    sizes = sizes.where("members > 1").select("region", F.ceil(F.col("all") / most).cast("int").alias("parts"))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    one = F.array(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = regions.join(sizes, "region").select(
        "region", "id", "parts", F.explode(F.when(F.col("id") == F.col("region"), everywhere).otherwise(one)).alias("part")
    )

    held = dealt.join(texts.select("id", "text"), "id")
    found = _each_group(held, ["region", "part"], sets_of, _join_region, similar).checkpoint()
    links = found.where("linked is not null and linked != id").select("id", "linked")
    if found.where("ring is not null and linked is null").isEmpty():
        return links
    rings = found.where("ring is not null").dropDuplicates(["region", "id"])
    asked = rings.where("linked is null").select("region", "id", "ring", "elements")
    around = F.explode(F.array(F.col("ring") - 1, F.col("ring"), F.col("ring") + 1))
    others = rings.select("region", "id", around.alias("ring"), "elements")
    others = others.join(asked.select("region", "ring").distinct(), ["region", "ring"], "left_semi")
    if divide:
        near = texts.join(others.select("id").distinct(), "id", "left_semi").checkpoint()
        smaller = _smaller_regions(rings, near, sets_of, similar)
        return links.unionByName(links_in_regions(smaller, near, sets_of, similar, most, divide=False))
    parts = others.groupBy("region", "ring").agg(F.ceil(F.sum("elements") / most).cast("int").alias("parts"))
    place = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    rows = asked.join(parts, ["region", "ring"]).select(
        "region", "ring", "id", place.alias("row"), F.explode(everywhere).alias("column"), F.lit(1).alias("asked")
    )
    columns = others.join(parts, ["region", "ring"]).select(
        "region", "ring", "id", F.explode(everywhere).alias("row"), place.alias("column"), F.lit(0).alias("asked")
    )
    square = ["region", "ring", "row", "column"]
    squares = rows.unionByName(columns).groupBy(*square, "id").agg(F.max("asked").alias("asked"))
    squares = squares.join(texts.select("id", "text"), "id")
    more = _each_group(squares, square, sets_of, _join_rings, similar).checkpoint()
    return links.unionByName(more.select("id", "linked"))
