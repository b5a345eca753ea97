"""Model-versus-benchmark evaluation over pixel tables.

Definitions:

* A cell is wet when its value is 1 or 2, dry when 0; −9999, a missing cell or an
  invalid value is no data.  Repeated rows of a cell count once.
* The target grid of a run lies in the target system (``target_crs``, else the
  benchmark's), has cell size ``target_res`` (else the larger of the two raster
  resolutions) and its origin at the benchmark's top-left corner.
* A source coarser than the target is sampled at target cell centres (nearest cell);
  a source as fine or finer votes: the majority of valid source cells whose centres
  fall in the target cell, ties wet.
* CSI = TP / (TP + FP + FN), POD = TP / (TP + FN), FAR = FP / (TP + FP); a zero
  denominator gives null.

Plan shape: runs are few and pixels many.  Pixels are deduplicated by an aggregate on
the full cell key, then meet the per-run parameters through a join on ``raster_id``
whose small side adaptive execution broadcasts; votes aggregate on
``(run, tx, ty)``, which spreads a large mosaic evenly.  Target cells are generated
row by row and re-spread before the columns are generated, so one big domain never
lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlake.functions import crs as K
from floodlake.functions import geometry as G
from floodlake.functions.spans import spans
from floodlake.operators import rasters
from floodlake.session import cut_lineage, spread

METHODS = {"aoi": "AOI", "smallest_extent": "smallest_extent", "convex_hull": "convex_hull"}
NODATA = rasters.NODATA
ROLES = ["benchmark", "model"]


def _grid(grids: DataFrame, prefix: str) -> DataFrame:
    return grids.select(
        *[F.col(c).alias(f"{prefix}_{c}") for c in ("raster_id", "crs", "x0", "y0", "res", "width", "height")]
    )


def _normalized_method(method: Column) -> Column:
    m = F.lower(F.regexp_replace(method, r"(?U)^\s+|\s+$", ""))
    m = F.coalesce(m, F.lit("aoi"))
    lookup = F.create_map(*[F.lit(x) for kv in METHODS.items() for x in kv])
    return F.try_element_at(lookup, m)


def aoi_parts(text: Column) -> Column:
    """Polygon parts of a GeoJSON Polygon/MultiPolygon with a ring of 4+ positions, else null."""
    parts = G.polygon_parts(text)
    usable = F.exists(parts, lambda p: F.exists(p, lambda r: F.size(r) >= 4))
    return F.when(usable, parts)


def validate_runs(runs: DataFrame, grids: DataFrame) -> DataFrame:
    """Every run with ``status``, ``reason``, ``normalized_method`` and both grids' columns."""
    j = runs.join(_grid(grids, "b"), F.col("benchmark_raster_id") == F.col("b_raster_id"), "left").join(
        _grid(grids, "m"), F.col("model_raster_id") == F.col("m_raster_id"), "left"
    )
    method = _normalized_method(F.col("method"))
    bad_crs = (
        ~K.is_supported(F.col("b_crs"))
        | ~K.is_supported(F.col("m_crs"))
        | (F.col("target_crs").isNotNull() & ~K.is_supported(F.col("target_crs")))
    )
    reason = (
        F.when(F.col("b_raster_id").isNull() | F.col("m_raster_id").isNull(), F.lit("missing_raster"))
        .when(bad_crs, F.lit("unsupported_crs"))
        .when(method.isNull(), F.lit("unknown_method"))
        .when((method == "AOI") & aoi_parts(F.col("aoi_geojson")).isNull(), F.lit("missing_aoi"))
    )
    return j.select(
        "*",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        method.alias("normalized_method"),
    )


# ---------------------------------------------------------------- domains

def _convex_hull(points: pd.Series) -> pd.Series:
    """Closed convex hull ring (counter-clockwise) of each list of ``[x, y]`` points."""
    out = []
    for pts in points:
        p = sorted({(float(a[0]), float(a[1])) for a in pts})
        if len(p) < 3:
            out.append(None)
            continue

        def cross(o, a, b):
            return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

        lower, upper = [], []
        for q in p:
            while len(lower) >= 2 and cross(lower[-2], lower[-1], q) <= 0:
                lower.pop()
            lower.append(q)
        for q in reversed(p):
            while len(upper) >= 2 and cross(upper[-2], upper[-1], q) <= 0:
                upper.pop()
            upper.append(q)
        hull = lower[:-1] + upper[:-1]
        out.append(np.array([list(h) for h in hull + hull[:1]]) if len(hull) >= 3 else None)
    return pd.Series(out)


_hull_udf = F.pandas_udf(_convex_hull, T.ArrayType(T.ArrayType(T.DoubleType())))


def _rect_corners(prefix: str, target: Column) -> Column:
    """The raster's four corners moved to the target system, as an array of struct(a, b)."""
    x0, y0 = F.col(f"{prefix}_x0"), F.col(f"{prefix}_y0")
    x1 = x0 + F.col(f"{prefix}_width") * F.col(f"{prefix}_res")
    y1 = y0 - F.col(f"{prefix}_height") * F.col(f"{prefix}_res")
    src = F.col(f"{prefix}_crs")
    return F.array(*[K.place_in(target, K.places(src, x, y)) for x, y in ((x0, y0), (x1, y0), (x0, y1), (x1, y1))])


def _convert_parts(parts: Column, src: Column, dst: Column) -> Column:
    def vertex(q):
        return G.let(K.convert_struct(src, dst, q[0], q[1]), lambda v: F.array(v["a"], v["b"]))

    return F.when(src == dst, parts).otherwise(
        F.transform(parts, lambda p: F.transform(p, lambda r: F.transform(r, vertex)))
    )


def _rectangle(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    ring = F.array(
        F.array(xmin, ymin), F.array(xmax, ymin), F.array(xmax, ymax), F.array(xmin, ymax), F.array(xmin, ymin)
    )
    return F.array(F.array(ring))


def domains(checked: DataFrame) -> DataFrame:
    """Per 'ok' run: the domain polygon in the target system, its area and bounds.

    Adds ``target_crs_eff``, ``dom`` (parts), ``domain_area``, the bounds, and ``origin``,
    the benchmark grid's upper left corner in the target system.
    """
    ok = checked.filter(F.col("status") == "ok")
    target = F.coalesce(F.col("target_crs"), F.col("b_crs"))
    ok = ok.withColumn("target_crs_eff", target)
    t = F.col("target_crs_eff")
    # Each stage is its own projection, so corner conversions run once per corner.
    ok = ok.withColumn("_bc", _rect_corners("b", t)).withColumn("_mc", _rect_corners("m", t))

    def box(cs):
        xs = F.transform(F.col(cs), lambda p: p["a"])
        ys = F.transform(F.col(cs), lambda p: p["b"])
        return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)

    bx = box("_bc")
    mx = box("_mc")
    ok = ok.select(
        "*",
        F.greatest(bx[0], mx[0]).alias("_ix0"),
        F.greatest(bx[1], mx[1]).alias("_iy0"),
        F.least(bx[2], mx[2]).alias("_ix1"),
        F.least(bx[3], mx[3]).alias("_iy1"),
        F.concat(
            F.transform(F.col("_bc"), lambda p: F.array(p["a"], p["b"])),
            F.transform(F.col("_mc"), lambda p: F.array(p["a"], p["b"])),
        ).alias("_c8"),
    )
    ok = ok.withColumn("_hull", _hull_udf(F.col("_c8")))
    ix0, iy0, ix1, iy1 = (F.col(c) for c in ("_ix0", "_iy0", "_ix1", "_iy1"))
    inter = F.when((ix0 < ix1) & (iy0 < iy1), _rectangle(ix0, iy0, ix1, iy1)).otherwise(
        F.array().cast(G.PARTS)
    )
    hull = F.array(F.array(F.col("_hull")))
    aoi = _convert_parts(aoi_parts(F.col("aoi_geojson")), F.col("b_crs"), t)
    method = F.col("normalized_method")
    dom = (
        F.when(method == "AOI", aoi)
        .when(method == "smallest_extent", inter)
        .when(method == "convex_hull", hull)
    )
    staged = ok.withColumn("dom", dom).withColumn("origin", F.col("_bc")[0]).drop("_bc", "_mc", "_ix0", "_iy0", "_ix1", "_iy1", "_c8", "_hull")
    geom = F.struct(F.lit("MultiPolygon").alias("type"), F.col("dom").alias("parts"))
    measured = staged.withColumn("_area", G.planar_measure(geom)["area"]).withColumn("_b", G.bounds(geom))
    b = F.col("_b")
    empty = F.size(F.flatten(F.flatten(F.col("dom")))) == 0
    return measured.select(
        *staged.columns,
        F.when(empty, F.lit(0.0)).otherwise(F.col("_area")).alias("domain_area"),
        F.when(~empty, b[0]).alias("xmin"),
        F.when(~empty, b[1]).alias("ymin"),
        F.when(~empty, b[2]).alias("xmax"),
        F.when(~empty, b[3]).alias("ymax"),
    )


# ---------------------------------------------------------------- alignment

def target_grids(doms: DataFrame) -> DataFrame:
    """Target grid parameters per run: system, cell size and origin."""
    return doms.select(
        "*",
        F.coalesce(F.col("target_res"), F.greatest(F.col("b_res"), F.col("m_res"))).alias("t_res"),
        F.col("origin.a").alias("t_x0"),
        F.col("origin.b").alias("t_y0"),
    )


def _domain_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            run, parts, *grid = (batch.column(c)[i].as_py() for c in range(5))
            row, first, last = spans(parts, *grid)
            columns = [pa.array([run] * len(row), pa.int64()), *(pa.array(c, pa.int32()) for c in (row, first, last))]
            yield pa.RecordBatch.from_arrays(columns, ["run_id", "ty", "first", "last"])


def target_cells(grids_t: DataFrame) -> DataFrame:
    """Target cells whose centre lies in the run's domain: ``run_id, tx, ty, cx, cy``.

    Per row (``ty``) only the ends of its runs inside the domain are computed.  These are
    spread over the cluster before the cells between them are listed, so a large domain is
    produced by many tasks.
    """
    domain = grids_t.filter(F.col("xmin").isNotNull()).select("run_id", "dom", "t_x0", "t_y0", "t_res")
    runs = spread(spread(domain, "run_id").mapInArrow(_domain_runs, "run_id long, ty int, first int, last int"), "run_id", "ty")
    cells = runs.select("run_id", "ty", F.explode(F.sequence("first", "last")).alias("tx"))
    grid = grids_t.select("run_id", "t_x0", "t_y0", "t_res")
    cx = F.col("t_x0") + (F.col("tx") + 0.5) * F.col("t_res")
    cy = F.col("t_y0") - (F.col("ty") + 0.5) * F.col("t_res")
    return cells.join(grid, "run_id").select("run_id", "tx", "ty", cx.alias("cx"), cy.alias("cy"))


def _wet_dry(value: Column) -> Column:
    return F.when(value.isin(1, 2), F.lit(1)).when(value == 0, F.lit(0)).otherwise(F.lit(NODATA))


def _role_params(grids_t: DataFrame, role: str, prefix: str) -> DataFrame:
    return grids_t.select(
        "run_id",
        F.lit(role).alias("role"),
        F.col(f"{prefix}_raster_id").alias("raster_id"),
        F.col(f"{prefix}_crs").alias("s_crs"),
        F.col(f"{prefix}_x0").alias("s_x0"),
        F.col(f"{prefix}_y0").alias("s_y0"),
        F.col(f"{prefix}_res").alias("s_res"),
        "target_crs_eff", "t_res", "t_x0", "t_y0",
        (F.col(f"{prefix}_res") <= F.col("t_res")).alias("coarsen"),
    )


def voting_cells(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Valid cells of sources at least as fine as the target, each with the target cell it votes for."""
    joined = cells.filter(F.col("value").isin(0, 1, 2)).join(params.filter("coarsen"), "raster_id")
    sx = F.col("s_x0") + (F.col("px") + 0.5) * F.col("s_res")
    sy = F.col("s_y0") - (F.col("py") + 0.5) * F.col("s_res")
    x, y = K.convert(F.col("s_crs"), F.col("target_crs_eff"), sx, sy)
    tx = F.floor((x - F.col("t_x0")) / F.col("t_res")).cast("int")
    ty = F.floor((F.col("t_y0") - y) / F.col("t_res")).cast("int")
    return joined.select("run_id", "role", tx.alias("tx"), ty.alias("ty"), "raster_id", "px", "py", "value")


def _votes(cells: DataFrame, params: DataFrame) -> DataFrame:
    """``run_id, tx, ty, benchmark, model``: majority per target cell from sources at least as fine as the target."""
    wet = F.col("value").isin(1, 2)
    counts = voting_cells(cells, params).select("run_id", "tx", "ty", "role", wet.alias("_wet")).groupBy("run_id", "tx", "ty").agg(
        *[F.count_if((F.col("role") == r) & F.col("_wet")).alias(f"_{r}_w") for r in ROLES],
        *[F.count_if((F.col("role") == r) & ~F.col("_wet")).alias(f"_{r}_d") for r in ROLES],
    )

    def majority(role: str) -> Column:
        w, d = F.col(f"_{role}_w"), F.col(f"_{role}_d")
        return F.when(w + d > 0, F.when(w >= d, F.lit(1)).otherwise(F.lit(0)))

    return counts.select("run_id", "tx", "ty", *[majority(r).alias(r) for r in ROLES])


def _samples(cells: DataFrame, params: DataFrame, targets: DataFrame) -> DataFrame:
    """``run_id, tx, ty, _benchmark, _model``: the cell at each target's centre, from sources coarser than the target."""
    t = targets.join(params.filter(~F.col("coarsen")), "run_id")
    sx, sy = K.convert(F.col("target_crs_eff"), F.col("s_crs"), F.col("cx"), F.col("cy"))
    keys = t.select(
        "run_id", "role", "tx", "ty", "raster_id",
        F.floor((sx - F.col("s_x0")) / F.col("s_res")).cast("int").alias("px"),
        F.floor((F.col("s_y0") - sy) / F.col("s_res")).cast("int").alias("py"),
    )
    found = keys.join(cells, ["raster_id", "px", "py"])
    value = _wet_dry(F.col("value"))
    return found.groupBy("run_id", "tx", "ty").agg(*[F.max(F.when(F.col("role") == r, value)).alias(f"_{r}") for r in ROLES])


def aligned(cells: DataFrame, grids_t: DataFrame, targets: DataFrame) -> DataFrame:
    """``run_id, role, tx, ty, value`` (1 wet, 0 dry, −9999 no data) for both rasters.

    Every step is keyed by the target cell alone, and the rasters part into rows at the end.
    So a target cell moves once for both of them, and what is grouped by target cell
    afterwards need not move again.
    """
    params = _role_params(grids_t, "benchmark", "b").unionByName(_role_params(grids_t, "model", "m"))
    keys = ["run_id", "tx", "ty"]
    both = targets.select(*keys).join(_votes(cells, params), keys, "left").join(_samples(cells, params, targets), keys, "left")
    rows = [F.struct(F.lit(r).alias("role"), F.coalesce(r, f"_{r}", F.lit(NODATA)).alias("value")) for r in ROLES]
    return both.select(*keys, F.explode(F.array(*rows)).alias("_row")).select("run_id", "_row.role", "tx", "ty", "_row.value")


def contingency(aligned_cells: DataFrame, grids_t: DataFrame, water: DataFrame) -> DataFrame:
    """``run_id, tx, ty, label`` for comparable cells off permanent water."""
    pair = aligned_cells.groupBy("run_id", "tx", "ty").agg(
        F.max(F.when(F.col("role") == "benchmark", F.col("value"))).alias("b"),
        F.max(F.when(F.col("role") == "model", F.col("value"))).alias("m"),
    )
    usable = pair.filter((F.col("b") != NODATA) & (F.col("m") != NODATA))
    g = grids_t.select("run_id", "b_raster_id", "b_crs", "b_x0", "b_y0", "b_res", "target_crs_eff", "t_x0", "t_y0", "t_res")
    u = usable.join(g, "run_id")
    cx = F.col("t_x0") + (F.col("tx") + 0.5) * F.col("t_res")
    cy = F.col("t_y0") - (F.col("ty") + 0.5) * F.col("t_res")
    bx, by = K.convert(F.col("target_crs_eff"), F.col("b_crs"), cx, cy)
    u = u.select(
        "run_id", "tx", "ty", "b", "m",
        F.col("b_raster_id").alias("raster_id"),
        F.floor((bx - F.col("b_x0")) / F.col("b_res")).cast("int").alias("px"),
        F.floor((F.col("b_y0") - by) / F.col("b_res")).cast("int").alias("py"),
    )
    dry_land = u.join(water.select("raster_id", "px", "py").distinct(), ["raster_id", "px", "py"], "left_anti")
    label = (
        F.when((F.col("b") == 1) & (F.col("m") == 1), F.lit("TP"))
        .when((F.col("b") == 0) & (F.col("m") == 1), F.lit("FP"))
        .when((F.col("b") == 1) & (F.col("m") == 0), F.lit("FN"))
        .otherwise(F.lit("TN"))
    )
    return dry_land.select("run_id", "tx", "ty", label.alias("label"))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def metric_columns(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        _safe_ratio(tp, tp + fp + fn).alias("csi"),
        _safe_ratio(tp, tp + fn).alias("pod"),
        _safe_ratio(fp, tp + fp).alias("far"),
    ]


def metrics(labels: DataFrame, ok_runs: DataFrame) -> DataFrame:
    """Confusion counts and scores per 'ok' run (zero counts when no cell remains)."""
    counts = labels.groupBy("run_id").agg(
        *[F.count_if(F.col("label") == k).alias(k.lower()) for k in ("TP", "FP", "FN", "TN")]
    )
    j = ok_runs.select("run_id", "case_id", "model_name").join(counts, "run_id", "left")
    tp, fp, fn, tn = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("tp", "fp", "fn", "tn"))
    return j.select(
        "run_id", "case_id", "model_name",
        tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        *metric_columns(tp, fp, fn),
    )


def rank_models(scored: DataFrame) -> DataFrame:
    """Rank runs within each case by CSI (nulls last), then run id."""
    w = Window.partitionBy("case_id").orderBy(F.col("csi").desc_nulls_last(), F.col("run_id").asc())
    return scored.select("case_id", F.row_number().over(w).cast("int").alias("rank"), "run_id", "model_name", "csi")


def pooled(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Confusion counts pooled per model name, each resubmitted run counted once.

    The kept run per (case, benchmark, model raster, model name) is the greatest
    ``(submitted_at, run_id)``, taken with ``max`` over a struct in one aggregate.
    """
    j = scored.join(
        runs.select("run_id", "benchmark_raster_id", "model_raster_id", "submitted_at"), "run_id"
    )
    latest = j.groupBy("case_id", "benchmark_raster_id", "model_raster_id", "model_name").agg(
        F.max(F.struct("submitted_at", "run_id", "tp", "fp", "fn", "tn")).alias("k")
    )
    sums = latest.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.sum(f"k.{c}").cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return sums.select("model_name", "runs", "tp", "fp", "fn", "tn", *metric_columns(tp, fp, fn))


# ---------------------------------------------------------------- buildings

BUILDING_CELL_DEG = 0.05


def building_centroids(buildings: DataFrame) -> DataFrame:
    """Valid footprints with their planar centroid in every supported system, as ``places``.

    Conversions are costly and there are few systems, so each centroid is converted once
    here and not once per run.  Footprints are spread first, as they can arrive in one partition.
    Both steps are written, as the optimizer would else copy their long expressions into the
    filters that later joins push down.
    """
    parts = G.polygon_parts(F.col("geojson"))
    head_type = G.geometry_type(F.col("geojson"))
    usable = (head_type == "Polygon") & F.exists(parts, lambda p: F.exists(p, lambda r: F.size(r) >= 4))
    b = spread(buildings.filter(K.is_supported(F.col("crs"))), "building_id").withColumn("_parts", F.when(usable, parts)).filter(
        F.col("_parts").isNotNull()
    )
    m = G.planar_measure(F.struct(F.lit("Polygon").alias("type"), F.col("_parts").alias("parts")))
    b = cut_lineage(b.select("building_id", "crs", m.alias("_m")), "centroids").filter(F.col("_m.cx").isNotNull())
    placed = b.select("building_id", K.places("crs", "_m.cx", "_m.cy").alias("places"))
    return cut_lineage(placed, "building-places")


def building_scores(labels: DataFrame, grids_t: DataFrame, buildings: DataFrame, ok_runs: DataFrame) -> DataFrame:
    """Scores counted over buildings: each takes the label of the cell under its centroid.

    Buildings meet runs through an equi-join on a coarse lon/lat cell (the run's
    target-grid bounds cover a few cells each), never a cross product.
    """
    cell = BUILDING_CELL_DEG
    bc = building_centroids(buildings).select(
        "*",
        F.floor(F.col("places.`EPSG:4326`.a") / cell).cast("long").alias("gx"),
        F.floor(F.col("places.`EPSG:4326`.b") / cell).cast("long").alias("gy"),
    )
    g = grids_t.filter(F.col("xmin").isNotNull())
    t = F.col("target_crs_eff")
    corners = [K.places(t, x, y)["EPSG:4326"] for x in ("xmin", "xmax") for y in ("ymin", "ymax")]
    g = g.withColumn("_corners", F.array(*corners))
    lons, lats = F.col("_corners.a"), F.col("_corners.b")
    # Pad by one cell so that conversions between systems never lose an edge building.
    span = g.select(
        "run_id", "target_crs_eff", "t_x0", "t_y0", "t_res",
        (F.floor(F.array_min(lons) / cell) - 1).cast("long").alias("gx0"),
        (F.floor(F.array_max(lons) / cell) + 1).cast("long").alias("gx1"),
        (F.floor(F.array_min(lats) / cell) - 1).cast("long").alias("gy0"),
        (F.floor(F.array_max(lats) / cell) + 1).cast("long").alias("gy1"),
    )
    run_cells = span.select("*", F.explode(F.sequence("gx0", "gx1")).alias("gx")).select(
        "*", F.explode(F.sequence("gy0", "gy1")).alias("gy")
    )
    pairs = bc.join(run_cells, ["gx", "gy"])
    at = K.place_in(F.col("target_crs_eff"), F.col("places"))
    located = pairs.select("run_id", "building_id", "t_x0", "t_y0", "t_res", at.alias("at")).select(
        "run_id", "building_id",
        F.floor((F.col("at.a") - F.col("t_x0")) / F.col("t_res")).cast("int").alias("tx"),
        F.floor((F.col("t_y0") - F.col("at.b")) / F.col("t_res")).cast("int").alias("ty"),
    )
    hit = located.join(labels, ["run_id", "tx", "ty"])
    counts = hit.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("buildings"),
        *[F.count_if(F.col("label") == k).alias(k.lower()) for k in ("TP", "FP", "FN", "TN")],
    )
    j = ok_runs.select("run_id").join(counts, "run_id", "left")
    n, tp, fp, fn, tn = (
        F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("buildings", "tp", "fp", "fn", "tn")
    )
    return j.select(
        "run_id", n.alias("buildings"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        *metric_columns(tp, fp, fn),
    )


# ---------------------------------------------------------------- what evaluations compared

def coverage(labels: DataFrame, cells: DataFrame, grids_t: DataFrame, grids: DataFrame) -> DataFrame:
    """Per benchmark raster, how many of its cells any run compared: ``cells, compared_cells, share``.

    A labelled target cell is traced back to the benchmark cells that voted for it, or to
    the one that holds its centre.  Each source cell counts once, however many runs used it.
    """
    params = _role_params(grids_t, "benchmark", "b")
    keys = ["run_id", "tx", "ty"]
    voted = voting_cells(cells, params).join(labels.select(keys), keys, "left_semi").select("raster_id", "px", "py")
    sampled = labels.select(keys).join(params.filter(~F.col("coarsen")), "run_id")
    cx = F.col("t_x0") + (F.col("tx") + 0.5) * F.col("t_res")
    cy = F.col("t_y0") - (F.col("ty") + 0.5) * F.col("t_res")
    sx, sy = K.convert(F.col("target_crs_eff"), F.col("s_crs"), cx, cy)
    nearest = sampled.select(
        "raster_id",
        F.floor((sx - F.col("s_x0")) / F.col("s_res")).cast("int").alias("px"),
        F.floor((F.col("s_y0") - sy) / F.col("s_res")).cast("int").alias("py"),
    )
    compared = voted.unionByName(nearest).distinct().groupBy("raster_id").agg(F.count(F.lit(1)).alias("compared_cells"))
    size = F.col("width").cast("bigint") * F.col("height")
    found = F.coalesce("compared_cells", F.lit(0).cast("bigint"))
    return grids.filter("role = 'benchmark'").join(compared, "raster_id", "left").select(
        "raster_id", size.alias("cells"), found.alias("compared_cells"), _safe_ratio(found, size).alias("share")
    )


def consensus(labels: DataFrame, grids_t: DataFrame) -> DataFrame:
    """Scores of the majority vote of all models that were run against one benchmark.

    Runs with the same benchmark, target system and cell size are a group.  Several runs of
    one model count as one.  Only cells labelled for every model of the group are counted,
    and a tie is wet.  Groups of one model give no row.
    """
    group = ["benchmark_raster_id", "target_crs", "target_res"]
    runs = grids_t.select(
        "run_id", F.col("b_raster_id").alias("benchmark_raster_id"), F.col("target_crs_eff").alias("target_crs"),
        F.col("t_res").alias("target_res"), "m_raster_id",
    )
    # A group goes by its least run, which is shorter to carry along with every cell.
    runs = runs.withColumn("grid", F.min("run_id").over(Window.partitionBy(*group)))
    groups = runs.groupBy("grid", *group).agg(F.count_distinct("m_raster_id").alias("models")).where("models > 1")
    members = runs.select("run_id", "grid", "m_raster_id").join(groups.select("grid", "models"), "grid")
    cell = ["grid", "tx", "ty"]
    # Dealt out by cell once, for both the models and their vote.
    dealt = spread(labels.join(members, "run_id").select(*cell, "models", "m_raster_id", "label"), *cell)
    by_model = dealt.groupBy(*cell, "models", "m_raster_id").agg(
        F.max(F.col("label").isin("TP", "FP")).alias("wet"), F.max(F.col("label").isin("TP", "FN")).alias("truth")
    )
    votes = by_model.groupBy(*cell, "models").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if("wet").alias("wet"), F.max("truth").alias("truth")
    ).where("labelled = models")
    vote = 2 * F.col("wet") >= F.col("models")
    truth = F.col("truth")
    counts = votes.groupBy("grid").agg(
        F.count_if(vote & truth).alias("tp"), F.count_if(vote & ~truth).alias("fp"),
        F.count_if(~vote & truth).alias("fn"), F.count_if(~vote & ~truth).alias("tn"),
    )
    named = ["tp", "fp", "fn", "tn"]
    scored = groups.join(counts, "grid", "left").fillna(0, named)
    return scored.select(*group, "models", *named, *metric_columns(F.col("tp"), F.col("fp"), F.col("fn")))
