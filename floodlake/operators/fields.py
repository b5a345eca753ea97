"""Resolve the differently spelled fields of metadata documents into typed columns.

Documents arrive with ``doc`` (the parsed VARIANT) and ``text`` (the JSON text it came
from).  Values are read in one ``from_json`` pass as text, which keeps numbers as the
JSON reader prints them (``10.0`` stays ``10.0``), and the VARIANT answers type
questions (is it a string, a number, a list).  Everything here is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlake.functions.geometry import bounds, geometry_type, polygon_parts, valid_parts

# Longest string kept from a document field.
MAX_TEXT = 2000

# Spellings of each aliased field, in order of preference.
FILE_NAME_KEYS = ["File_Name", "File Name", "File name"]
DATE_KEYS = [
    "Date of Flood /Synthetic Flooding Event (return period (years))",
    "Date of Flood",
    "Date of the Flooding Event",
    "Date",
]
RETURN_PERIOD_KEYS = [
    "Synthetic Flooding Event (return period (years))",
    "Synthetic Flooding Event (return period years)",
    "Return period (years)",
    "Return Period (years)",
    "Return Period",
    "Return_Period",
    "return_period",
    "RP",
    "rp",
]
RESOLUTION_KEYS = ["Resolution in meter", "Resolution (m)", "resolution_m"]
BASIN_KEYS = ["River Basin Name", "River Basin"]
HUC_KEYS = ["HUC2", "HUC4", "HUC6", "HUC8", "HUC10", "HUC12"]
SINGLE_KEYS = [
    "State", "Source", "Access_Rights", "Quality", "References", "Datatype", "Data type", "Description",
    "FIM_Geometry",
]
CENTROID_KEY = "Location of the centroid of the flood map"
EXTENT_KEY = "Extent"
GEOMETRY_KEY = "FIM_Geometry"

# Aliased fields reported by the alias usage report, with their spellings.
ALIASED_FIELDS = {
    "file_name": FILE_NAME_KEYS,
    "date": DATE_KEYS,
    "return_period": RETURN_PERIOD_KEYS,
    "resolution": RESOLUTION_KEYS,
    "basin": BASIN_KEYS,
}

TEXT_KEYS = list(
    dict.fromkeys(
        FILE_NAME_KEYS + DATE_KEYS + RETURN_PERIOD_KEYS + RESOLUTION_KEYS + BASIN_KEYS + HUC_KEYS + SINGLE_KEYS
    )
)
_TEXT_INDEX = {k: i for i, k in enumerate(TEXT_KEYS)}
# from_json matches JSON keys to these names exactly; the struct is then renamed by
# position so that keys differing only in case never meet Spark's name resolution.
_TEXT_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in TEXT_KEYS])
_SAFE_SCHEMA = T.StructType([T.StructField(f"k{i}", T.StringType()) for i in range(len(TEXT_KEYS))])

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def variant_path(key: str) -> str:
    """JSON path selecting a top-level key of any spelling."""
    return "$[\"" + key.replace("\\", "\\\\").replace('"', '\\"') + "\"]"


def member(doc: Column, key: str) -> Column:
    """The VARIANT under ``key``; SQL null when absent, VARIANT null when JSON null."""
    return F.try_variant_get(doc, variant_path(key), "variant")


def present(doc: Column, key: str) -> Column:
    """True when ``key`` is present with a non-null value (an empty string counts)."""
    value = member(doc, key)
    return value.isNotNull() & ~F.is_variant_null(value)


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike(_NUMBER_TYPES)


class Fields:
    """Accessors over one document row: ``doc`` VARIANT plus the ``_text`` struct."""

    def __init__(self, doc: str = "doc", texts: str = "_texts"):
        self.doc = F.col(doc)
        self.texts = F.col(texts)

    def raw_text(self, key: str) -> Column:
        """The value as text: strings unquoted, other values as JSON text."""
        return self.texts.getField(f"k{_TEXT_INDEX[key]}")

    def text(self, key: str, limit: int | None = MAX_TEXT) -> Column:
        """Like ``raw_text`` but strings are cut to ``limit`` characters."""
        t = self.raw_text(key)
        if limit is None:
            return t
        return F.when(is_string(member(self.doc, key)), F.substring(t, 1, limit)).otherwise(t)

    def first_text(self, keys, limit: int | None = MAX_TEXT) -> Column:
        return F.coalesce(*[self.text(k, limit) for k in keys])

    def first_key(self, keys) -> Column:
        """The spelling that wins: the first present with a non-null value."""
        out = F.lit(None).cast("string")
        for k in reversed(keys):
            out = F.when(present(self.doc, k), F.lit(k)).otherwise(out)
        return out

    def first_value(self, keys) -> Column:
        out = F.lit(None).cast("variant")
        for k in reversed(keys):
            out = F.when(present(self.doc, k), member(self.doc, k)).otherwise(out)
        return out


def with_texts(docs: DataFrame) -> DataFrame:
    """Add ``_texts``: one from_json pass over every aliased key, as strings."""
    return docs.withColumn("_texts", F.from_json(F.col("text"), _TEXT_SCHEMA).cast(_SAFE_SCHEMA))


def descriptive_columns(f: Fields, tier: Column) -> list[Column]:
    quality = f.text("Quality")
    resolution = f.first_value(RESOLUTION_KEYS)
    return [
        f.first_text(FILE_NAME_KEYS).alias("file_name"),
        f.text("State").alias("state"),
        f.first_text(BASIN_KEYS).alias("basin"),
        f.text("Source").alias("source"),
        f.text("Access_Rights").alias("access_rights"),
        F.when(quality.isNull() | (quality == ""), tier).otherwise(quality).alias("quality"),
        F.when(is_number(resolution), F.try_variant_get(resolution, "$", "double")).alias("resolution_m"),
        f.first_text(RESOLUTION_KEYS).alias("resolution_raw"),
    ]


def huc_columns(f: Fields) -> list[Column]:
    return [f.text(k, limit=None).alias(k.lower()) for k in HUC_KEYS]


def references_column(f: Fields) -> Column:
    value = member(f.doc, "References")
    as_list = F.try_variant_get(value, "$", "array<variant>")
    items = F.from_json(f.raw_text("References"), T.ArrayType(T.StringType()))
    listed = F.transform(items, lambda s: F.substring(F.coalesce(s, F.lit("null")), 1, MAX_TEXT))
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.array().cast("array<string>"))
        .when(as_list.isNotNull(), listed)
        .otherwise(F.array(f.text("References")))
        .alias("references")
    )


def _number(value: Column) -> Column:
    """A JSON number or numeric string as a double, else null."""
    return F.when(
        is_number(value) | is_string(value), F.try_variant_get(value, "$", "double")
    )


def location_columns(f: Fields) -> list[Column]:
    """Catalog centroid ``[lon, lat]`` and bbox ``[xmin, ymin, xmax, ymax]``."""
    c = member(f.doc, CENTROID_KEY)
    c_items = F.try_variant_get(c, "$", "array<variant>")
    c_lon = _number(c_items[0])
    c_lat = _number(c_items[1])
    ext = member(f.doc, EXTENT_KEY)
    corners = [_number(F.try_variant_get(ext, f"$.{k}", "variant")) for k in ("xmin", "ymin", "xmax", "ymax")]
    ext_ok = corners[0].isNotNull() & corners[1].isNotNull() & corners[2].isNotNull() & corners[3].isNotNull()
    centroid = (
        F.when((F.size(c_items) >= 2) & c_lon.isNotNull() & c_lat.isNotNull(), F.array(c_lon, c_lat))
        .when(ext_ok, F.array((corners[0] + corners[2]) / 2.0, (corners[1] + corners[3]) / 2.0))
        .otherwise(F.array(F.lit(0.0), F.lit(0.0)))
    )
    geom = F.col("geometry")
    bbox = F.coalesce(bounds(geom), F.when(ext_ok, F.array(*corners)))
    return [centroid.alias("centroid"), bbox.alias("bbox")]


def geometry_parts_column(f: Fields) -> Column:
    """Raw polygon parts of FIM_Geometry (validated later by ``geometry_from_parts``)."""
    return polygon_parts(f.raw_text(GEOMETRY_KEY)).alias("_parts")


def geometry_type_column(f: Fields) -> Column:
    return geometry_type(f.raw_text(GEOMETRY_KEY)).alias("_gtype")


def with_geometry(df: DataFrame) -> DataFrame:
    """Turn ``_parts``/``_gtype`` into the validated ``geometry`` struct.

    Validity is computed in its own projection so the parsed arrays are evaluated once.
    """
    checked = df.withColumn("_ok", valid_parts(F.col("_parts")))
    return checked.withColumn(
        "geometry",
        F.when(F.col("_ok"), F.struct(F.col("_gtype").alias("type"), F.col("_parts").alias("parts"))),
    ).drop("_ok", "_parts", "_gtype")
