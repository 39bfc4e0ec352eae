"""Local outlier factor with exact k nearest neighbours, distributed.

No row pairs are enumerated. The steps are:

1. Identical vectors are collapsed into one weighted vector (a hot duplicate
   group becomes one row); a vector with weight w has w - 1 copies of itself
   at distance 0 among its neighbours. LOF only depends on the vector, so the
   result per row is exact.
2. Space is cut into regions of about ``cell_size`` vectors at medians of a
   bounded sample. The sample only balances the regions.
3. Each region is one group. There a vector's k nearest neighbours within the
   region give an upper bound of its k-distance. Small boxes of near vectors
   keep this search far from comparing all pairs.
4. A vector visits another region only where the box around that region's
   vectors is nearer than its bound, and brings back only the neighbours
   within the bound. Most vectors visit few regions or none.
5. Each region merges what its vectors brought back with their neighbours at
   home. Neighbours are kept as one row per vector and region they lie in, so
   their densities (and, unless they lie at home, their k-distances) are looked
   up region by region, and only sums return to the vector.

Definitions: reach(a, b) = max(k_dist(b), d(a, b)); lrd(a) = 1 / (mean reach
over a's k neighbours + 1e-10); lof(a) = mean lrd of a's neighbours / lrd(a).
Ties at the k-th distance are broken arbitrarily. Vectors with missing or
infinite values have no neighbours and get the factor 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.sources.sinks import spread, write_parquet

#: Most vectors of a region, which one task holds at a time.
REGION_VECTORS = 100_000
#: Vectors per box within a region.
BOX_VECTORS = 256
#: Vectors of the sample that places the cuts, per region and in all.
SAMPLE_PER_REGION, SAMPLE_VECTORS = 500, 50_000


def _cuts(x: np.ndarray, size: int, leaves: Iterator[int]):
    """Halve the vectors until at most ``size`` are left: (dimension, value, lower part, upper part) or a number."""
    if len(x) > size:
        middle = np.median(x, axis=0)
        dim = int(np.argmax(np.abs(x - middle).mean(axis=0)))
        column = x[:, dim]
        value = np.partition(column, len(x) // 2)[len(x) // 2]
        if value == column.min() and value < column.max():
            value = column[column > value].min()
        low = column < value
        if low.any():
            return dim, value, _cuts(x[low], size, leaves), _cuts(x[~low], size, leaves)
    return next(leaves)


def _places(x: np.ndarray, cuts) -> np.ndarray:
    """The number of the part that each vector falls in."""
    out = np.empty(len(x), dtype=np.int32)
    todo = [(cuts, np.arange(len(x)))]
    while todo:
        part, rows = todo.pop()
        if isinstance(part, int):
            out[rows] = part
        else:
            dim, value, lower, upper = part
            low = x[rows, dim] < value
            todo += [(lower, rows[low]), (upper, rows[~low])]
    return out


def _box_gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distances between each box (or point, where low is high) and each of the other boxes."""
    out = np.zeros((len(low), len(lows)))
    for j in range(low.shape[1]):
        gap = np.maximum(lows[:, j] - high[:, j, None], low[:, j, None] - highs[:, j])
        out += np.square(np.maximum(gap, 0.0))
    return out


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2.0 * (a @ b.T)


def _rough(a: np.ndarray, b: np.ndarray, starts: np.ndarray, limit: np.ndarray):
    """Two single-precision matrices whose product has the squared distances, and limits that no pair within ``limit`` exceeds.

    ``starts`` are the first rows of the boxes of b; there is one limit per row of a and box.
    """
    centre = a.mean(axis=0)
    a, b = a - centre, b - centre
    scale = max(np.abs(a).max(), np.abs(b).max()) or 1.0
    a, b = a / scale, b / scale
    a2, b2 = np.square(a).sum(axis=1), np.square(b).sum(axis=1)
    left = np.column_stack([-2.0 * a, a2, np.ones(len(a))]).astype(np.float32)
    right = np.vstack([b.T, np.ones(len(b)), b2]).astype(np.float32)
    error = 4 * (a.shape[1] + 4) * np.finfo(np.float32).eps * (a2[:, None] + np.maximum.reduceat(b2, starts))
    return left, right, ((limit / scale / scale)[:, None] + error).astype(np.float32)


class _Region:
    """The vectors of one region, sorted into boxes."""

    def __init__(self, x: np.ndarray, box_vectors: int = BOX_VECTORS):
        self.cuts = _cuts(x, box_vectors, iter(range(len(x) + 1)))
        box = _places(x, self.cuts)
        self.order = np.argsort(box, kind="stable")
        self.x = x[self.order]
        self.starts = np.flatnonzero(np.diff(box[self.order], prepend=-1))
        self.ends = np.append(self.starts[1:], len(x))
        self.low = np.minimum.reduceat(self.x, self.starts, axis=0)
        self.high = np.maximum.reduceat(self.x, self.starts, axis=0)

    def bounds(self, k: int, boxes: int = 8) -> np.ndarray:
        """An upper bound of each vector's distance to its k-th other vector, from the boxes around it."""
        out = np.full(len(self.x), np.inf)
        centres = (self.low + self.high) / 2
        for s, e in zip(self.starts, self.ends):
            own = self.x[s:e]
            apart = _squared(own.mean(axis=0)[None, :], centres)[0]
            near = np.argsort(apart)[:boxes]
            around = np.concatenate([own, *[self.x[self.starts[b]:self.ends[b]] for b in near if self.starts[b] != s]])
            if len(around) > k:
                found = np.partition(_squared(own, around), k, axis=1)[:, k]
                slack = 1e-12 * np.square(around).sum(1).max()
                out[s:e] = np.sqrt(np.maximum(found, 0.0) + slack)
        result = np.empty_like(out)
        result[self.order] = out
        return result

    def within(self, q: np.ndarray, bound: np.ndarray):
        """(row of q, row of the region, distance) of all pairs no further apart than the former's bound."""
        place = _places(q, self.cuts)
        order = np.argsort(place, kind="stable")
        starts = np.flatnonzero(np.diff(place[order], prepend=-1))
        for group in np.split(order, starts[1:]) if len(q) else ():
            for s in range(0, len(group), 2 * BOX_VECTORS):
                yield self._group_within(group[s:s + 2 * BOX_VECTORS], q, bound)

    def _group_within(self, rows: np.ndarray, q: np.ndarray, bound: np.ndarray):
        a, limit = q[rows], np.square(bound[rows]) * (1 + 1e-9)
        around = _box_gaps(a.min(axis=0)[None, :], a.max(axis=0)[None, :], self.low, self.high)[0]
        boxes = np.flatnonzero(around <= limit.max())
        reached = _box_gaps(a, a, self.low[boxes], self.high[boxes]) <= limit[:, None]
        used = reached.any(axis=0)
        boxes, reached = boxes[used], reached[:, used]
        if not len(boxes):
            return rows[:0], self.order[:0], limit[:0]
        sizes = self.ends[boxes] - self.starts[boxes]
        ends = np.cumsum(sizes)
        near = np.arange(ends[-1]) + np.repeat(self.starts[boxes] - ends + sizes, sizes)
        left, right, limits = _rough(a, self.x[near], ends - sizes, limit)
        from_rows, to_rows = [], []
        for i, (size, e) in enumerate(zip(sizes, ends)):
            some = np.flatnonzero(reached[:, i])
            r, c = np.divmod(np.flatnonzero(left[some] @ right[:, e - size:e] <= limits[some, i, None]), size)
            from_rows.append(some[r])
            to_rows.append(c + (e - size))
        r, c = np.concatenate(from_rows), near[np.concatenate(to_rows)]
        distance = np.sqrt(np.square(a[r] - self.x[c]).sum(axis=1))
        keep = distance <= bound[rows][r] * (1 + 1e-9)
        return rows[r[keep]], self.order[c[keep]], distance[keep]


def _nearest(k: int, row: np.ndarray, distance: np.ndarray, weight: np.ndarray):
    """Positions of each row's nearest neighbours, in order, and how much of their weights makes up ``k``."""
    order = np.lexsort((distance, row))
    order = order[weight[order] > 0]
    r, w = row[order], weight[order]
    before = np.cumsum(w) - w
    first = np.flatnonzero(np.diff(r, prepend=-1))
    before -= np.repeat(before[first], np.diff(np.append(first, len(r))))
    take = np.clip(k - before, 0, w)
    return order[take > 0], take[take > 0]


def _matrix(table: pa.Table, column: str = "z") -> np.ndarray:
    values = pa.concat_arrays(table[column].chunks)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _home_pairs(region: _Region, x: np.ndarray, bound: np.ndarray, w: np.ndarray):
    """Neighbours within the region; a vector's own copies are neighbours too, itself is not."""
    for row, other, distance in region.within(x, bound):
        yield row, other, distance, w[other] - (row == other)


def lof_factors(df: DataFrame, id_col: str, vec_col: str, work_dir: str, k: int = 20,
                cell_size: int | None = None, seed: int = 42) -> DataFrame:
    """LOF factor per row of ``df`` (columns ``id_col``, ``lof_factor``).

    ``work_dir`` is a folder under the shared checkpoint folder where the
    weighted vectors and the neighbour table are staged. ``cell_size`` (vectors
    per region) defaults to a few regions per core, at most REGION_VECTORS.
    """
    spark: SparkSession = df.sparkSession

    def staged(name: str, part: DataFrame) -> DataFrame:
        write_parquet(part, f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    finite = F.forall(vec_col, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    vectors = spread(staged("vectors", df.where(finite).groupBy(F.col(vec_col).alias("z"))
                            .agg(F.count(F.lit(1)).alias("w"))))
    n_vec = vectors.count()
    if cell_size is None:
        cell_size = min(REGION_VECTORS, max(2048, n_vec // (3 * spark.sparkContext.defaultParallelism)))
    wanted = min(SAMPLE_VECTORS, SAMPLE_PER_REGION * (n_vec // cell_size + 1))
    share = min(1.0, wanted / max(n_vec, 1))
    chosen = F.pmod(F.xxhash64("z", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = np.array([r["z"] for r in vectors.where(chosen).select("z").collect()], dtype=float)
    cuts = _cuts(sample, max(1, int(cell_size * share)), iter(range(len(sample) + 1)))

    def place(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if len(table):
                yield from table.append_column("region", pa.array(_places(_matrix(table), cuts))).to_batches()

    placed = vectors.mapInArrow(place, "z array<double>, w long, region int")
    n_parts = max(1, n_vec // cell_size)

    def bound(table: pa.Table) -> pa.Table:
        x, w = _matrix(table), table["w"].to_numpy()
        region, u, got = _Region(x), np.full(len(x), np.inf), np.zeros(len(x))
        for row, _, distance, weight in _home_pairs(region, x, region.bounds(k), w):
            at, take = _nearest(k, row, distance, weight)
            u[row[at]] = distance[at]  # The farthest comes last.
            np.add.at(got, row[at], take)
        # Within its region, a vector is known by its position.
        return table.append_column("pos", pa.array(np.arange(len(x), dtype=np.int32))).append_column("u", pa.array(np.where(got < k, np.inf, u)))

    members = staged("members", placed.repartition(n_parts, "region").groupBy("region").applyInArrow(
        bound, "z array<double>, w long, region int, pos int, u double"))
    dims = range(sample.shape[1] if len(sample) else 0)
    boxes = members.groupBy("region").agg(*[F.min(F.col("z")[j]) for j in dims], *[F.max(F.col("z")[j]) for j in dims]).collect()
    numbers = np.array([b[0] for b in boxes], dtype=np.int32)
    corners = np.array([b[1:] for b in boxes], dtype=float).reshape(len(boxes), 2, -1)

    def travel(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if len(table):
                x, u = _matrix(table), table["u"].to_numpy()
                reached = _box_gaps(x, x, corners[:, 0], corners[:, 1]) <= np.square(u)[:, None]
                row, target = np.nonzero(reached & (table["region"].to_numpy()[:, None] != numbers))
                yield from table.take(pa.array(row)).append_column("at", pa.array(numbers[target])).to_batches()

    travellers = members.select("z", "region", "pos", "u").mapInArrow(
        travel, "z array<double>, region int, pos int, u double, at int")

    def visit(visitors: pa.Table, hosts: pa.Table) -> pa.Table:
        parts = []
        if len(visitors) and len(hosts):
            q, u, x = _matrix(visitors), visitors["u"].to_numpy(), _matrix(hosts)
            ids, regions = visitors["pos"].to_numpy(), visitors["region"].to_numpy()
            others, w, at = hosts["pos"].to_numpy(), hosts["w"].to_numpy(), hosts["region"][0].as_py()
            for row, other, distance in _Region(x).within(q, u):
                near, take = _nearest(k, row, distance, w[other])
                row, other = row[near], other[near]
                parts.append(pa.table({"region": regions[row], "pos": ids[row], "at": np.full(len(row), at, np.int32),
                                       "nb": others[other], "dist": distance[near], "wt": take}))
        return pa.concat_tables(parts) if parts else found_type.empty_table()

    found_type = pa.schema([("region", pa.int32()), ("pos", pa.int32()), ("at", pa.int32()),
                            ("nb", pa.int32()), ("dist", pa.float64()), ("wt", pa.int64())])
    # The visits and the merge below take the same columns, so that Spark reads and shuffles the members once for both.
    by_region = members.repartition(n_parts, "region").groupBy("region")
    found = travellers.repartition(n_parts, "at").groupBy("at").cogroup(by_region).applyInArrow(
        visit, "region int, pos int, at int, nb int, dist double, wt long")

    def merge(home: pa.Table, away: pa.Table) -> pa.Table:
        home = home.sort_by("pos")
        x, w, here = _matrix(home), home["w"].to_numpy(), home["region"][0].as_py()
        pairs = []
        for row, other, distance, weight in _home_pairs(_Region(x), x, home["u"].to_numpy(), w):
            near, take = _nearest(k, row, distance, weight)
            pairs.append((row[near], other[near].astype(np.int32), distance[near], take, np.full(len(near), here, np.int32)))
        pairs.append(tuple(away[c].to_numpy() for c in ("pos", "nb", "dist", "wt", "at")))
        row, nb, distance, weight, at = (np.concatenate(part) for part in zip(*pairs))
        near, take = _nearest(k, row, distance, weight)
        row, nb, distance, at = row[near], nb[near], distance[near], at[near]
        farthest = np.zeros(len(x))
        np.maximum.at(farthest, row, distance)
        # The region knows the k-distances of its own vectors; only neighbours elsewhere are looked up later.
        own = at == here
        reach = np.maximum(farthest[nb[own]], distance[own])
        total = np.bincount(row[own], weights=reach * take[own], minlength=len(x))
        n = np.bincount(row[own], weights=take[own], minlength=len(x))
        # One row per vector and region of its neighbours, and always one for its own region.
        key = row.astype(np.int64) << 32 | at
        order = np.argsort(key, kind="stable")
        keys = np.union1d(key, np.arange(len(x), dtype=np.int64) << 32 | here)
        apart = order[~own[order]]
        lists = {}
        for name, values, rows in (("nb", nb, order), ("dist", distance, apart), ("wt", take.astype(np.int32), order)):
            offsets = np.append(np.searchsorted(key[rows], keys), len(rows)).astype(np.int32)
            lists[name] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[rows]))
        owner = keys >> 32
        return pa.table({"region": np.full(len(keys), here, np.int32), "pos": owner.astype(np.int32), "kdist": farthest[owner],
                         "total": total[owner], "n": n[owner], "at": (keys & 0xFFFFFFFF).astype(np.int32), **lists})

    neighbours = staged("neighbours", by_region.cogroup(
        found.repartition(n_parts, "region").groupBy("region")).applyInArrow(
        merge, "region int, pos int, kdist double, total double, n double, at int, nb array<int>, dist array<double>, wt array<int>"))

    sums_type = pa.schema([("region", pa.int32()), ("pos", pa.int32()), ("total", pa.float64()), ("n", pa.float64()),
                           ("own", pa.float64())])

    def sums(lists: pa.Table, known: pa.Table) -> pa.Table:
        parts = [sums_type.empty_table()]
        if len(lists) and len(known):
            values = np.zeros(pc.max(known["pos"]).as_py() + 1)
            values[known["pos"].to_numpy()] = known["value"].to_numpy()
            nb, wt = (pa.concat_arrays(lists[c].chunks) for c in ("nb", "wt"))
            row = np.repeat(np.arange(len(nb)), nb.value_lengths().to_numpy())
            value = values[nb.flatten().to_numpy()]
            if "dist" in lists.column_names:
                value = np.maximum(value, pa.concat_arrays(lists["dist"].chunks).flatten().to_numpy())
            weight, away = wt.flatten().to_numpy(), pc.not_equal(lists["region"], lists["at"]).to_numpy()
            own = values[np.where(away, 0, lists["pos"].to_numpy())]
            parts.append(pa.table({"region": lists["region"], "pos": lists["pos"],
                                   "total": np.bincount(row, weights=value * weight, minlength=len(nb)),
                                   "n": np.bincount(row, weights=weight, minlength=len(nb)),
                                   "own": pa.array(own, mask=away)}))
        if "total" in known.column_names:
            at_home = known.filter(pc.greater(known["n"], 0)).select(["region", "pos", "total", "n"])
            parts.append(at_home.append_column("own", pa.nulls(len(at_home), pa.float64())))
        return pa.concat_tables(parts)

    def sums_of_neighbours(lists: DataFrame, known: DataFrame, *more: str) -> DataFrame:
        """Sums of the neighbours' values (at least their distance, if given) per vector and region of neighbours.

        Sums that ``known`` has already are added as rows. With "own" in ``more``, the row of a vector's own region has its own value.
        """
        columns = ["region", "pos", "total", "n", *more]
        return lists.repartition(n_parts, "at").groupBy("at").cogroup(
            known.repartition(n_parts, "region").groupBy("region")).applyInArrow(
            lambda some, values: sums(some, values).select(columns),
            ", ".join(f"{c} int" if c in ("region", "pos") else f"{c} double" for c in columns))

    mean = F.sum("total") / F.sum("n")
    reach = sums_of_neighbours(neighbours.where("at <> region").select("region", "pos", "at", "nb", "dist", "wt"),
                               neighbours.where("at = region").select("region", "pos", F.col("kdist").alias("value"), "total", "n"))
    density = staged("density", reach.groupBy("region", "pos").agg((1.0 / (mean + 1e-10)).alias("value")))
    factor = sums_of_neighbours(neighbours.select("region", "pos", "at", "nb", "wt"), density, "own") \
        .groupBy("region", "pos").agg((mean / F.max("own")).alias("lof_factor"))
    by_vec = members.select("z", "region", "pos").join(factor, ["region", "pos"]).select("z", "lof_factor")
    return (df.select(id_col, F.col(vec_col).alias("z")).join(by_vec, "z", "left")
            .select(id_col, F.coalesce(F.col("lof_factor"), F.lit(1.0)).alias("lof_factor")))
