"""The change log of metadata documents.  All documents here are made up for the test."""

from conftest import listing

from floodlake.operators.changes import metadata_changes

KEY = "FIM_Database/Tier_1/S/a_metadata.json"


def changes(spark, docs):
    rows = metadata_changes(listing(spark, docs)).collect()
    assert len({(r.s3_key, r.last_modified, r.etag, r.field) for r in rows}) == len(rows)
    return {(r.etag, r.field): (r.change, r.old_value, r.new_value) for r in rows}


def test_fields_compare_as_json(spark):
    old = '{"n": 10, "same": {"a": [1, 2.50], "b": null}, "text": "x", "gone": [1, {"k": "é"}], "null": null, "flag": true, "Case": 1}'
    new = '{"same":{"b":null,"a":[1.0,2.5]},"n":10.0,"text":"x ","null2":null,"flag":1,"case":1,"twice":1,"twice":"last"}'
    assert changes(spark, [(KEY, old, 1, "e1"), (KEY, new, 2, "e2")]) == {
        ("e2", "text"): ("changed", "x", "x "),
        ("e2", "gone"): ("removed", '[1,{"k":"é"}]', None),
        ("e2", "null"): ("removed", "null", None),
        ("e2", "null2"): ("added", None, "null"),
        ("e2", "flag"): ("changed", "true", "1"),
        ("e2", "Case"): ("removed", "1", None),
        ("e2", "case"): ("added", None, "1"),
        ("e2", "twice"): ("added", None, "last"),
    }


def test_order_repeats_and_broken_versions(spark):
    docs = [
        (KEY, '{"v": 3}', 3, "a"), (KEY, '{"v": 1}', 1, "b"), (KEY, '{"v": 1}', 1, "b"),
        (KEY, "broken {", 2, "c"), (KEY, "[1]", 2, "d"), (KEY, '{"v": 4,}', 3, "b"),
        (KEY, '{"v": 0}', 3, "a"),  # the same version with another text: the greatest counts
        (KEY.upper(), '{"v": 9}', 9, "z"), ("other.json", '{"v": 1}', 1, "x"), ("other.json", '{"v": 2}', 2, "y"),
    ]
    assert changes(spark, docs) == {("a", "v"): ("changed", "1", "3"), ("b", "v"): ("changed", "3", "4")}


def test_no_documents(spark):
    assert changes(spark, []) == {}
