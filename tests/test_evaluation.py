"""Model evaluation on small made-up rasters, checked against a direct numpy count."""

import datetime as dt
import json
import math

import numpy as np
from floodlake.operators import evaluation as E

GRID = "raster_id string, tif_key string, role string, crs string, x0 double, y0 double, res double, width int, height int, nodata int"
RUN = (
    "run_id bigint, case_id string, benchmark_raster_id string, model_raster_id string, model_name string, "
    "method string, target_crs string, target_res double, aoi_geojson string, submitted_at timestamp"
)


def raster(rng, w, h):
    v = rng.choice([0, 1, 2, -9999], size=(h, w), p=[0.45, 0.35, 0.1, 0.1])
    return v


def scenario(spark):
    rng = np.random.default_rng(7)
    x0, y0 = 1000.0, 5000.0
    bench = raster(rng, 20, 16)
    fine = raster(rng, 40, 32)       # half the benchmark's cell size
    coarse = raster(rng, 10, 8)      # twice the benchmark's cell size
    grids = [
        ("b", "b.tif", "benchmark", "EPSG:5070", x0, y0, 10.0, 20, 16, -9999),
        ("mf", "mf.tif", "model", "EPSG:5070", x0, y0, 5.0, 40, 32, -9999),
        ("mc", "mc.tif", "model", "EPSG:5070", x0, y0, 20.0, 10, 8, -9999),
        ("bad", "bad.tif", "model", "EPSG:32615", x0, y0, 10.0, 20, 16, -9999),
    ]
    pixels = []
    for rid, arr in (("b", bench), ("mf", fine), ("mc", coarse)):
        for py, px in np.ndindex(arr.shape):
            if (px + py) % 11 == 0:
                continue  # a missing cell is no data
            pixels.append((rid, px, py, int(arr[py, px])))
    pixels += [("b", 0, 1, int(bench[1, 0])), ("mf", 99, 0, 1), ("zz", 0, 0, 1), ("b", 3, 3, 255)]
    aoi = {"type": "Polygon", "coordinates": [[[1012.0, 4868.0], [1183.0, 4868.0], [1183.0, 4993.0], [1012.0, 4993.0], [1012.0, 4868.0]]]}
    t = dt.datetime(2024, 1, 1)
    runs = [
        (1, "C1", "b", "mf", "fine", " aoi ", None, None, json.dumps(aoi), t),
        (2, "C1", "b", "mc", "coarse", "smallest_extent", None, None, None, t),
        (3, "C1", "b", "mf", "fine", None, None, 20.0, json.dumps(aoi), t + dt.timedelta(days=1)),
        (4, "C1", "b", "bad", "x", "aoi", None, None, json.dumps(aoi), t),
        (5, "C1", "b", "nope", "x", "aoi", None, None, json.dumps(aoi), t),
        (6, "C1", "b", "mf", "x", "weird", None, None, None, t),
        (7, "C1", "b", "mf", "x", "AOI", None, None, None, t),
    ]
    water = [("b", 5, 5), ("b", 6, 5)]
    return (
        spark.createDataFrame(grids, GRID),
        spark.createDataFrame(pixels, "raster_id string, px int, py int, value int"),
        spark.createDataFrame(runs, RUN),
        spark.createDataFrame(water, "raster_id string, px int, py int"),
        {"b": bench, "mf": fine, "mc": coarse},
    )


def cell_value(arr, px, py):
    if px < 0 or py < 0 or py >= arr.shape[0] or px >= arr.shape[1] or (px + py) % 11 == 0:
        return -9999
    return int(arr[py, px])


def brute(arrays, model, res_m, res_t, cells, x0=1000.0, y0=5000.0):
    """Counts for benchmark 'b' (10 m) vs a model, over target cells ``cells``."""

    def value(rid, res_s, tx, ty):
        arr = arrays[rid]
        cx, cy = x0 + (tx + 0.5) * res_t, y0 - (ty + 0.5) * res_t
        if res_s <= res_t:
            wet = dry = 0
            k = int(round(res_t / res_s))
            for px in range(int(math.floor((x0 + tx * res_t - x0) / res_s)), int(math.floor((x0 + tx * res_t - x0) / res_s)) + k):
                for py in range(int(math.floor((y0 - y0 + ty * res_t) / res_s)), int(math.floor(ty * res_t / res_s)) + k):
                    v = cell_value(arr, px, py)
                    wet += v in (1, 2)
                    dry += v == 0
            return -9999 if wet + dry == 0 else (1 if wet >= dry else 0)
        v = cell_value(arr, int(math.floor((cx - x0) / res_s)), int(math.floor((y0 - cy) / res_s)))
        return 1 if v in (1, 2) else (0 if v == 0 else -9999)

    counts = {"TP": 0, "FP": 0, "FN": 0, "TN": 0}
    for tx, ty in cells:
        b, m = value("b", 10.0, tx, ty), value(model, res_m, tx, ty)
        cx, cy = x0 + (tx + 0.5) * res_t, y0 - (ty + 0.5) * res_t
        if b == -9999 or m == -9999:
            continue
        if (int(math.floor((cx - x0) / 10.0)), int(math.floor((y0 - cy) / 10.0))) in {(5, 5), (6, 5)}:
            continue
        counts["TP" if b and m else "FP" if m else "FN" if b else "TN"] += 1
    return counts


def aoi_cells(res_t):
    out = []
    for tx in range(-1, 30):
        for ty in range(-1, 30):
            cx, cy = 1000.0 + (tx + 0.5) * res_t, 5000.0 - (ty + 0.5) * res_t
            if 1012.0 < cx < 1183.0 and 4868.0 < cy < 4993.0:
                out.append((tx, ty))
    return out


def test_validation_reasons(spark):
    grids, _, runs, _, _ = scenario(spark)
    got = {r.run_id: (r.status, r.reason, r.normalized_method) for r in E.validate_runs(runs, grids).collect()}
    assert got[1] == ("ok", None, "AOI")
    assert got[3] == ("ok", None, "AOI")
    assert got[4][1] == "unsupported_crs"
    assert got[5][1] == "missing_raster"
    assert got[6][1] == "unknown_method"
    assert got[7][1] == "missing_aoi"


def test_metric_formulas_and_zero_denominators(spark):
    labels = spark.createDataFrame(
        [(1, i, 0, lab) for i, lab in enumerate(["TP"] * 3 + ["FP"] + ["FN"] * 2)] + [(2, 0, 0, "TN")],
        "run_id bigint, tx int, ty int, label string",
    )
    runs = spark.createDataFrame([(1, "C", "m"), (2, "C", "m"), (3, "C", "m")], "run_id bigint, case_id string, model_name string")
    m = {r.run_id: r for r in E.metrics(labels, runs).collect()}
    assert (m[1].csi, m[1].pod, m[1].far) == (0.5, 0.6, 0.25)
    assert (m[2].csi, m[2].pod, m[2].far, m[2].tn) == (None, None, None, 1)
    assert (m[3].tp, m[3].csi) == (0, None)
