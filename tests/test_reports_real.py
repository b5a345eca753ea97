"""Catalog reports on the real tables, recomputed in plain Python from the catalog rows."""

import datetime as dt
import hashlib
import os
from collections import defaultdict

from floodlake.plans import catalog as plans


def test_reports_on_the_real_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = plans.catalog(spark, root).collect()

    sites = defaultdict(list)
    for r in rows:
        sites[r.site].append(r)
    got = {r.site: r for r in plans.site_summary(spark, root).collect()}
    assert set(got) == set(sites)
    for site, rs in sites.items():
        g = got[site]
        dates = [r.date_ymd for r in rs if r.date_ymd]
        assert g.maps == len(rs) and g.tiers == sorted({r.tier for r in rs})
        assert (g.first_date, g.last_date) == ((min(dates), max(dates)) if dates else (None, None))
        assert g.return_periods == sorted({r.return_period for r in rs if r.return_period is not None})

    by_huc = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.huc8 is not None:
            by_huc[(r.huc8, r.tier)][0] += 1
            by_huc[(r.huc8, r.tier)][1] += r.date_ymd is not None
    assert {(r.huc8, r.tier): [r.maps, r.dated] for r in plans.maps_by_huc8(spark, root).collect()} == dict(by_huc)

    rp = defaultdict(list)
    for r in rows:
        if r.tier == "Tier_4" and r.huc8 is not None and r.return_period is not None:
            rp[r.huc8].append(r.return_period)
    got_rp = {r.huc8: (r.return_periods, r.maps) for r in plans.return_periods_by_huc8(spark, root).collect()}
    assert got_rp == {h: (sorted(set(v)), len(v)) for h, v in rp.items()}

    holders = defaultdict(list)
    for r in rows:
        holders[r.base_id].append(r.s3_key)
    got_dup = {r.base_id: (r.holders, r.s3_keys) for r in plans.duplicate_id_report(spark, root).collect()}
    assert got_dup == {b: (len(k), sorted(k, key=str.encode)) for b, k in holders.items() if len(k) > 1}

    f = plans.catalog_facets(spark, root).first()
    observed = [r.date_ymd for r in rows if r.tier != "Tier_4" and r.date_ymd]
    assert f.tiers == sorted({r.tier for r in rows}, key=str.encode)
    assert (f.min_date, f.max_date) == ((min(observed), max(observed)) if observed else (dt.date(2000, 1, 1), plans.FACET_TODAY))

    selected = [r for r in rows if r.tier in plans.SELECTED_TIERS and (
        (r.tier == "Tier_4" and r.return_period in plans.SELECTED_RETURN_PERIODS)
        or (r.tier != "Tier_4" and r.date_ymd is not None and plans.SELECTED_START <= r.date_ymd <= plans.SELECTED_END))]
    fp = plans.selection_fingerprint(spark, root).first()
    ids = sorted((r.id for r in selected), key=str.encode)
    assert (fp.fingerprint, fp.n) == (hashlib.sha1("\n".join(ids).encode()).hexdigest(), len(ids))
    legend = plans.legend_tiers(spark, root).first()
    assert (legend.tiers, legend.maps) == (sorted({r.tier for r in selected}), len(selected))

    report = plans.ingest_report(spark, root).first()
    errors = sorted(r.s3_key for r in plans.quarantine_documents(spark, root).collect())
    assert (report.record_count, report.error_count) == (len(rows), len(errors))
    assert report.first_errors == sorted(errors, key=str.encode)[:50] and report.remaining == max(0, len(errors) - 50)
