"""Derived catalog fields on made-up documents with odd values."""

import datetime as dt
import json

from conftest import listing

from floodlake.operators import catalog as C


def build(spark, docs):
    df = listing(spark, docs)
    return {r.s3_key: r for r in C.catalog_records(df).collect()}


def doc(**fields):
    return json.dumps(fields)


def test_identity_tiers_sites_and_ids(spark):
    rows = build(
        spark,
        [
            ("FIM_Database/tier 2/S/a_metadata.json", doc(File_Name="one_BM.tif")),
            ("FIM_Database/TIER-3/S/b_metadata.json", doc(File_Name="two.tif")),
            ("FIM_Database/Tier_10/S/c_metadata.json", doc(File_Name="three.tif")),
            ("FIM_Database/Tier_4_BLE/S/d_metadata.json", doc(File_Name="four.tif")),
            ("FIM_Database/HWM_FIM/S/e_metadata.json", doc(File_Name="")),
            ("top_metadata.json", doc()),
        ],
    )
    r = {k.split("/")[-1]: v for k, v in rows.items()}
    assert (r["a_metadata.json"].tier, r["a_metadata.json"].id) == ("Tier_2", "Tier_2/S/one_BM")
    assert r["b_metadata.json"].tier == "Tier_3"
    assert r["c_metadata.json"].tier == "Tier_10"
    assert r["d_metadata.json"].tier == "Tier_4_BLE"
    assert r["e_metadata.json"].id == "Unknown_Tier/S/e_metadata"
    assert (r["top_metadata.json"].site, r["top_metadata.json"].id) == ("Unknown_Site", "Unknown_Tier/Unknown_Site/top_metadata")


def test_duplicate_base_ids_are_numbered_in_key_order(spark):
    same = doc(File_Name="dup_BM.tif")
    rows = build(spark, [(f"FIM_Database/Tier_1/S/{c}_metadata.json", same) for c in ("b", "a", "c")])
    ids = {k.split("/")[-1]: (v.id, v.rank) for k, v in rows.items()}
    assert ids == {
        "a_metadata.json": ("Tier_1/S/dup_BM", 1),
        "b_metadata.json": ("Tier_1/S/dup_BM__2", 2),
        "c_metadata.json": ("Tier_1/S/dup_BM__3", 3),
    }


def test_event_dates(spark):
    cases = {
        "a": ("20190527T002655", dt.date(2019, 5, 27)),
        "b": (20190527, dt.date(2019, 5, 27)),
        "c": ("2019-05-27", None),
        "d": ("20190527002655", None),
        "e": ("20190230 20190301", None),
        "f": ("00000101", None),
    }
    rows = build(
        spark, [(f"FIM_Database/Tier_1/S/{k}_metadata.json", json.dumps({"Date of Flood": v})) for k, (v, _) in cases.items()]
    )
    for k, (_, want) in cases.items():
        r = rows[f"FIM_Database/Tier_1/S/{k}_metadata.json"]
        assert r.date_ymd == want, k
        assert r.event_ts == (int(want.strftime("%Y%m%d")) if want else None)
    tier4 = build(spark, [("FIM_Database/Tier_4/S/z_metadata.json", doc(**{"Date of Flood": "20190527"}))])
    assert next(iter(tier4.values())).date_ymd is None


def test_return_periods(spark):
    cases = {
        "a": ({"Return Period": "100-year"}, 100),
        "b": ({"RP": "75"}, 75),
        "c": ({"Return Period": "1,000"}, 0),
        "d": ({"Return Period": 5, "File_Name": "x.tif"}, None),
        "e": ({"File_Name": "BLE_2_5m_500_x.tif"}, 2),
        "f": ({"Return Period": "20190527"}, None),
        "g": ({"Date of Flood /Synthetic Flooding Event (return period (years))": "100"}, None),
    }
    docs = [(f"FIM_Database/Tier_4/S/{k}_metadata.json", json.dumps(v)) for k, (v, _) in cases.items()]
    docs.append(("FIM_Database/Tier_4/S/BLE_500_site/h_metadata.json", doc()))
    rows = build(spark, docs)
    for k, (_, want) in cases.items():
        assert rows[f"FIM_Database/Tier_4/S/{k}_metadata.json"].return_period == want, k
    assert rows["FIM_Database/Tier_4/S/BLE_500_site/h_metadata.json"].return_period == 500


def test_links(spark):
    rows = build(
        spark,
        [
            ("FIM_Database/Tier_1/S/a_metadata.json", doc(File_Name="a_BM.tif")),
            ("FIM_Database/Tier_1/S/b_metadata.json", doc(File_Name="b_mask.tif")),
            ("FIM_Database/Tier_1/S/c_metadata.json", doc(File_Name="c.tif")),
            ("FIM_Database/Tier_1/S/d_metadata.json", doc()),
        ],
    )
    u = "https://flood-maps-demo.s3.amazonaws.com/FIM_Database/Tier_1/S/"
    assert rows["FIM_Database/Tier_1/S/a_metadata.json"].gpkg_url == u + "a_AOI.gpkg"
    assert rows["FIM_Database/Tier_1/S/b_metadata.json"].gpkg_url == u + "b_AOI.gpkg"
    assert rows["FIM_Database/Tier_1/S/c_metadata.json"].gpkg_url == u + "c_AOI.gpkg"
    assert rows["FIM_Database/Tier_1/S/c_metadata.json"].tif_url == u + "c.tif"
    d = rows["FIM_Database/Tier_1/S/d_metadata.json"]
    assert (d.tif_url, d.gpkg_url, d.json_url) == (None, None, u + "d_metadata.json")


def test_locations_and_fields(spark):
    ring = [[-92, 32], [-91, 32], [-91, 33], [-92, 33], [-92, 32]]
    rows = build(
        spark,
        [
            ("FIM_Database/Tier_1/S/a_metadata.json", json.dumps({
                "Location of the centroid of the flood map": ["-91.5", 32.5],
                "FIM_Geometry": {"type": "Polygon", "coordinates": [ring]},
                "Quality": "", "State": "", "State ": "x", "HUC8": 3020202, "References": "one",
                "Resolution in meter": "10",
            })),
            ("FIM_Database/Tier_1/S/b_metadata.json", json.dumps({
                "Extent": {"xmin": 0, "ymin": 0, "xmax": 2, "ymax": 4}, "References": [1, {"a": 1}, "t"],
                "File Name": "f.tif", "File name": "g.tif", "Resolution (m)": 3,
            })),
            ("FIM_Database/Tier_1/S/c_metadata.json", json.dumps({
                "Extent": {"xmin": 0, "ymin": 0, "xmax": 2}, "FIM_Geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 1]]]},
            })),
        ],
    )
    a = rows["FIM_Database/Tier_1/S/a_metadata.json"]
    assert a.centroid == [-91.5, 32.5] and a.bbox == [-92.0, 32.0, -91.0, 33.0]
    assert (a.quality, a.state, a.huc8, a.references) == ("Tier_1", "", "3020202", ["one"])
    assert (a.resolution_m, a.resolution_raw) == (None, "10")
    b = rows["FIM_Database/Tier_1/S/b_metadata.json"]
    assert b.centroid == [1.0, 2.0] and b.bbox == [0.0, 0.0, 2.0, 4.0]
    assert b.file_name == "f.tif" and b.resolution_m == 3.0
    assert b.references[0] == "1" and b.references[2] == "t" and json.loads(b.references[1]) == {"a": 1}
    c = rows["FIM_Database/Tier_1/S/c_metadata.json"]
    assert c.centroid == [0.0, 0.0] and c.bbox is None and c.references == []


def test_long_strings_are_cut(spark):
    rows = build(spark, [("FIM_Database/Tier_1/S/a_metadata.json", doc(Source="x" * 2500, HUC2="0" * 2500))])
    r = next(iter(rows.values()))
    assert len(r.source) == 2000 and len(r.huc2) == 2500


def test_repeated_keys_keep_their_last_value(spark):
    raw = '{"State": "first", "File_Name": "a.tif", "State": "last", "HUC8": "1", "HUC8": "02"}'
    r = next(iter(build(spark, [("FIM_Database/Tier_1/S/a_metadata.json", raw)]).values()))
    assert (r.state, r.huc8) == ("last", "02")
