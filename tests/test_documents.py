"""Parsing and repair of metadata documents, against results worked out by hand.

Every document here is made up for the test.
"""

from conftest import listing

from floodlake.sources import metadata

P = "FIM_Database/Tier_1/Site_A/"

# Made-up documents covering each repair and each failure.
DOCS = {
    "valid": '{"File_Name": "a_BM.tif", "HUC8": "01020304"}',
    "bom": "﻿﻿{\"a\": 1}",
    "block_comment": '{"a": /* note */ 1}',
    "line_comment": '{\n// first\n"a": 1, // trailing\n"b": 2}',
    "trailing_comma": '{"a": [1, 2,], "b": 3,}',
    "curly": "{“a”: “x”}",
    "huc_zero": '{"HUC8": 01020304, "HUC12": 010203040506}',
    "nan": '{"a": NaN, "b": -Infinity, "c": Infinity}',
    "truncated": '{"a": 1, "b": [1, 2',
    "array": "[1, 2, 3]",
    "empty": "",
    "junk_after": '{"a": 1} trailing words',
    "repeated_keys": '{"a": 1, "a": 2}',
    "error_body": "<Error><Code>AccessDenied</Code></Error>",
    "valid_nan_string": '{"a": "NaN stays text"}',
}


# What each of them must come out as, worked out by hand.
EXPECTED = {
    "valid": ("valid", None),
    "bom": ("repaired", None),
    "block_comment": ("repaired", None),
    "line_comment": ("repaired", None),
    "trailing_comma": ("repaired", None),
    "curly": ("repaired", None),
    "huc_zero": ("repaired", None),
    "nan": ("repaired", None),
    "truncated": ("error", "syntax"),
    "array": ("error", "not_object"),
    "empty": ("error", "syntax"),
    "junk_after": ("error", "syntax"),
    "repeated_keys": ("valid", None),
    "error_body": ("error", "syntax"),
    "valid_nan_string": ("valid", None),
}


def test_parse_status(spark):
    df = listing(spark, [(P + f"{k}_metadata.json", v) for k, v in DOCS.items()])
    got = {
        r.s3_key.split("/")[-1][: -len("_metadata.json")]: (r.status, r.error_kind)
        for r in metadata.parsed_current_documents(df).collect()
    }
    assert got == EXPECTED


def test_latest_version_wins_and_only_metadata_keys_count(spark):
    key = P + "x_metadata.json"
    df = listing(
        spark,
        [
            (key, '{"v": 1}', 1, "aaa"),
            (key, '{"v": 3}', 5, "aaa"),
            (key, '{"v": 2}', 5, "bbb"),  # same time, greater etag: wins
            (key, '{"v": 2}', 5, "bbb"),  # repeated listing
            (P + "X_METADATA.JSON", '{"v": 9}', 1, "c"),
            (P + "x.tif", "not json", 1, "d"),
        ],
    )
    cur = {r.s3_key: r.raw for r in metadata.current_versions(df).collect()}
    assert cur == {key: '{"v": 2}', P + "X_METADATA.JSON": '{"v": 9}'}


def test_error_rows_give_positions_for_syntax_errors(spark):
    df = listing(spark, [(P + "t_metadata.json", '{\n  "a": 1,\n  "b": [1, 2\n'), (P + "r_metadata.json", "[1]")])
    rows = {r.s3_key.split("/")[-1]: r for r in metadata.error_rows(metadata.parsed_current_documents(df)).collect()}
    t = rows["t_metadata.json"]
    assert t.error_kind == "syntax" and t.line == 4 and t.column >= 1 and "line 4" in t.message
    r = rows["r_metadata.json"]
    assert r.error_kind == "not_object" and r.line is None
