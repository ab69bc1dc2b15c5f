"""Catalog items built from decoded messages, and their serialized forms.

An item is a GeoJSON point feature describing one dropsonde bulletin:

* ``id`` is ``{wmo_header}-{icao_originator}-{yyyy-MM-dd'T'HH-mm-ss'Z'}-dropsonde``
  with ``unknown`` for a missing header part, so bulletins of one header,
  originator and minute share an id;
* the point and bbox come from the Part A launch position only, and are
  NULL when either coordinate is missing;
* ten ``dropsonde:`` properties are always present (possibly null); mission
  fields, parsed remarks and the initial remark text are added only when
  decoded;
* one asset, ``raw_dropsonde_message``, points back at the bulletin.

Undated bulletins give no item.  Everything is a row-local projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.core import built_once
from ..functions.remarks import MISSION_FIELDS, REMARK_KEYS
from .decode import usable

STAC_VERSION = "1.0.0"
DEFAULT_COLLECTION = "dropsonde"
ASSET_KEY = "raw_dropsonde_message"
ASSET_TITLE = "Raw Dropsonde Message"
ASSET_ROLES = ["metadata", "source-data"]
TEXT_MEDIA_TYPE = "text/plain"
PREFIX = "dropsonde:"

# The always-present properties: (property name, source column).
REQUIRED_PROPERTIES = [
    ("icao_originator", "hdr.icao_originator"),
    ("wmo_header", "hdr.wmo_header"),
    ("radiosonde_system_description", "system.radiosonde_system_description"),
    ("tracking_technique_description", "system.tracking_technique_description"),
    ("transmission_date_time_group", "hdr.transmission_date_time_group"),
    ("launch_hour_utc", "system.launch_hour_utc"),
    ("launch_minute_utc", "system.launch_minute_utc"),
    ("latitude", "pos_a.latitude"),
    ("longitude", "pos_a.longitude"),
    ("marsden_square", "pos_a.marsden_square"),
]

_MISSION_KEYS = list(MISSION_FIELDS)
_REMARK_PARSED_FIELDS = {
    "rel": ["time_string", "time_day", "time_hour_utc", "time_minute_utc",
            "latitude", "longitude", "description"],
    "spg": ["time_string", "time_day", "time_hour_utc", "time_minute_utc",
            "latitude", "longitude", "description"],
    "aev": ["time_utc_string", "latitude", "longitude"],
}


def item_id() -> Column:
    """The item id column of a decoded-message row."""
    stamp = F.date_format(F.col("message_date"), "yyyy-MM-dd'T'HH-mm-ss'Z'")
    return F.concat_ws(
        "-",
        F.coalesce(F.col("hdr.wmo_header"), F.lit("unknown")),
        F.coalesce(F.col("hdr.icao_originator"), F.lit("unknown")),
        stamp,
        F.lit("dropsonde"),
    )


def _optional_values() -> list[tuple[str, Column]]:
    """(property name, value) of every optional property; NULL value means absent."""
    out = [(f"mission_info_{f}", F.col("mission")[f]) for f in _MISSION_KEYS]
    for k in REMARK_KEYS:
        c = F.col(f"remarks.{k}_parsed")
        if k in _REMARK_PARSED_FIELDS:
            c = F.when(c.isNotNull(), F.struct(*[c[f].alias(f) for f in _REMARK_PARSED_FIELDS[k]]))
        out.append((f"remarks_{k}_parsed", c))
    out.append(("remarks_initial_description", F.col("remarks.initial_description")))
    return out


def item_properties(decoded: DataFrame) -> DataFrame:
    """The ten always-present properties as columns plus the sorted optional property names."""
    optional = F.array_compact(F.array(*[
        F.when(v.isNotNull(), F.lit(name)) for name, v in _optional_values()
    ]))
    return usable(decoded).select(
        "uri",
        *[F.col(src).alias(name) for name, src in REQUIRED_PROPERTIES],
        F.array_sort(optional).alias("optional_keys"),
    )


def _geometry_parts() -> tuple[Column, Column, Column]:
    lon, lat = F.col("pos_a.longitude"), F.col("pos_a.latitude")
    both = lon.isNotNull() & lat.isNotNull()
    return both, F.when(both, lon), F.when(both, lat)


def build_items(
    decoded: DataFrame, collection: str = DEFAULT_COLLECTION, extra: list[str] | None = None
) -> DataFrame:
    """One item row per usable, dated message.

    Columns: ``uri, id, collection_id, datetime, longitude, latitude, bbox,
    asset_href, asset_type, properties_json`` where ``properties_json`` is the
    serialized properties object (required keys always, optional keys only
    when decoded).  ``extra`` columns of ``decoded`` are carried along.
    """
    extra = extra or []
    texts, item, properties = _item_columns()
    return (
        usable(decoded)
        .filter(F.col("message_date").isNotNull())
        .select("uri", "message_date", "hdr", "system", "pos_a", "mission", "remarks", *extra, *texts)
        .select("uri", item[0], F.lit(collection).alias("collection_id"), *item[1:], *extra, properties)
    )


@built_once
def _item_columns() -> tuple:
    """Serialized properties in two parts, then the item's own columns, then the properties as one text."""
    both, lon, lat = _geometry_parts()
    required = F.to_json(F.struct(
        F.date_format(F.col("message_date"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("datetime"),
        *[F.col(src).alias(PREFIX + name) for name, src in REQUIRED_PROPERTIES],
    ), {"ignoreNullFields": "false"})
    optional = F.to_json(F.struct(*[v.alias(PREFIX + name) for name, v in _optional_values()]),
                         {"ignoreNullFields": "true"})
    item = [
        item_id().alias("id"),
        F.col("message_date").alias("datetime"),
        lon.alias("longitude"),
        lat.alias("latitude"),
        F.when(both, F.array(lon, lat, lon, lat)).alias("bbox"),
        F.col("uri").alias("asset_href"),
        F.lit(TEXT_MEDIA_TYPE).alias("asset_type"),
    ]
    properties = F.when(F.col("optional_json") == "{}", F.col("required_json")).otherwise(
        F.concat(F.expr("substring(required_json, 1, length(required_json) - 1)"),
                 F.lit(","), F.substring("optional_json", 2, 1 << 30))).alias("properties_json")
    return [required.alias("required_json"), optional.alias("optional_json")], item, properties


def stac_items(decoded: DataFrame, collection: str = DEFAULT_COLLECTION) -> DataFrame:
    return build_items(decoded, collection).drop("properties_json")


def item_document() -> Column:
    """The STAC JSON text of an item row of :func:`build_items`.

    ``geometry`` is written as null when missing; properties keep their own
    null handling; links and extensions are empty.
    """
    geometry = F.when(
        F.col("longitude").isNotNull(),
        F.to_json(F.struct(F.lit("Point").alias("type"),
                           F.array("longitude", "latitude").alias("coordinates"))),
    ).otherwise(F.lit("null"))
    bbox = F.when(F.col("bbox").isNotNull(), F.to_json("bbox")).otherwise(F.lit("null"))
    asset = F.to_json(F.create_map(F.lit(ASSET_KEY), F.struct(
        F.col("asset_href").alias("href"),
        F.col("asset_type").alias("type"),
        F.lit(ASSET_TITLE).alias("title"),
        F.array(*[F.lit(r) for r in ASSET_ROLES]).alias("roles"),
    )))
    head = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.lit(STAC_VERSION).alias("stac_version"),
        F.col("id").alias("id"),
    ))
    return F.concat(
        F.regexp_replace(head, r"\}$", ""),
        F.lit(',"geometry":'), geometry,
        F.lit(',"bbox":'), bbox,
        F.lit(',"properties":'), F.col("properties_json"),
        F.lit(',"links":[],"assets":'), asset,
        F.lit(',"stac_extensions":[]}'),
    )


def file_key(item_id_col: Column) -> Column:
    """File key of an item: every character but word characters, ``-`` and ``.`` becomes ``_``."""
    return F.regexp_replace(item_id_col, r"(?U)[^\w\-.]", "_")


def item_table(items: DataFrame) -> DataFrame:
    """Flat item table: one column per property plus id and geometry as GeoJSON text."""
    props = F.from_json(F.col("properties_json"), _flat_properties_schema())
    geometry = F.when(
        F.col("longitude").isNotNull(),
        F.to_json(F.struct(F.lit("Point").alias("type"),
                           F.array("longitude", "latitude").alias("coordinates"))),
    )
    return items.select(
        "uri", "collection_id", F.year("datetime").alias("year"),
        props.alias("p"), "id", geometry.alias("geometry"),
    ).select("uri", "collection_id", "year", "p.*", "id", "geometry")


def _flat_properties_schema() -> str:
    fields = ["`datetime` string"]
    types = {"launch_hour_utc": "int", "launch_minute_utc": "int", "latitude": "double",
             "longitude": "double", "marsden_square": "int"}
    for name, _ in REQUIRED_PROPERTIES:
        fields.append(f"`{PREFIX}{name}` {types.get(name, 'string')}")
    for name in _MISSION_KEYS:
        fields.append(f"`{PREFIX}mission_info_{name}` string")
    for k in REMARK_KEYS:
        fields.append(f"`{PREFIX}remarks_{k}_parsed` string")
    fields.append(f"`{PREFIX}remarks_initial_description` string")
    return ", ".join(fields)
