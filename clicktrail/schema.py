"""Record layouts of the page-view feed and of the records the jobs produce.

Every layout is one list of ``(wire tag, column name, kind)`` entries. Spark
``StructType`` s and the protobuf wire codec are both derived from these lists,
so a column and its wire tag can never drift apart.

Kinds: ``string``, ``int64``, ``int32``, ``double``, ``bool`` and ``message``
(a nested record whose fields are given by a second list).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Attribution parameters of a view (nested record, tags 1..13), all text.
SOURCE_FROM_FIELDS = [
    (1, "start", "string"),
    (2, "channel_id", "string"),
    (3, "origin_channel_id", "string"),
    (4, "tshift", "string"),
    (5, "channel_name", "string"),
    (6, "wap_id", "string"),
    (7, "start_from", "string"),
    (8, "origin_type", "string"),
    (9, "sub_type", "string"),
    (10, "origin_id", "string"),
    (11, "target_type", "string"),
    (12, "target_id", "string"),
    (13, "tag", "string"),
]

# One page view, in wire-tag order. Misspelled names are the feed's own.
VIEW_FIELDS = [
    (1, "arg_service", "string"),
    (2, "time_local", "int64"),
    (3, "user_agent", "string"),
    (4, "lauguage", "string"),
    (5, "remote_addr", "string"),
    (6, "x_forwarded_for", "string"),
    (7, "referer", "string"),
    (8, "nginx_status", "string"),
    (9, "request_time", "double"),
    (10, "host", "string"),
    (11, "host_name", "string"),
    (12, "api_key", "string"),
    (20, "app_version", "string"),
    (21, "app_name", "string"),
    (22, "session_id", "string"),
    (23, "mid", "string"),
    (24, "ruid", "int64"),
    (25, "cid", "string"),
    (41, "brand_id", "int64"),
    (42, "brand_rank", "int64"),
    (43, "goods_id", "int64"),
    (44, "goods_rank", "int64"),
    (45, "stock_status", "int32"),
    (46, "has_color", "int32"),
    (47, "sale_type", "int32"),
    (71, "page_start_time", "int64"),
    (72, "warehouse", "string"),
    (73, "page_type", "string"),
    (74, "mobile_platform", "string"),
    (75, "user_class", "string"),
    (76, "page_param", "string"),
    (77, "channel", "string"),
    (78, "parent_page", "string"),
    (79, "api_end_time", "int64"),
    (80, "page_leave_time", "int64"),
    (81, "status", "int32"),
    (82, "status_descrit", "string"),
    (83, "new_coustomer", "int32"),
    (84, "ip", "string"),
    (85, "triggertime", "int64"),
    (86, "page_loaded_time", "int64"),
    (87, "stay_time", "int64"),
    (88, "area_name", "string"),
    (89, "app_name_cn", "string"),
    (90, "location", "string"),
    (91, "user_group", "string"),
    (92, "page_origin", "string"),
    (93, "tab_page_id", "string"),
    (94, "log_id", "string"),
    (95, "userid", "string"),
    (96, "app_platform", "string"),
    (97, "wap_id", "string"),
    (98, "area_country", "string"),
    (99, "area_prov", "string"),
    (100, "area_city", "string"),
    (101, "area_id", "int64"),
    (102, "user_label", "string"),
    (103, "source_from_origin", "string"),
    (104, "source_from", "message"),
    (105, "deeplink_cps", "string"),
    (106, "other_cps", "string"),
    (107, "mobile_channel", "string"),
    (108, "standby_id", "string"),
    (109, "page_id", "int64"),
]

NESTED = {"source_from": SOURCE_FROM_FIELDS}

# The enriched record: the view under tag 1 plus the referrer and landing flag.
# Tag 2 is unused.
ENRICHED_FIELDS = [
    (1, "pv", "message"),
    (3, "refer_page_id", "int64"),
    (4, "refer_page_type", "string"),
    (5, "refer_page_param", "string"),
    (6, "refer_tab_page_id", "string"),
    (7, "is_landing_page", "bool"),
]

# One step of a navigation path on the wire. ``session_id`` is a number and
# ``source_from`` a JSON text here; ``path_path_no`` is called ``path_no`` in
# DataFrames.
TRACE_WIRE_FIELDS = [
    (1, "dim_fst_source", "string"),
    (2, "dim_sec_source", "string"),
    (3, "dim_thr_source", "string"),
    (4, "mid", "string"),
    (5, "path_id", "int64"),
    (6, "path_no", "int64"),
    (7, "session_id", "int64"),
    (8, "start_time", "int64"),
    (9, "page_id", "int64"),
    (10, "page_param", "string"),
    (11, "is_landing_page", "bool"),
    (12, "page_type", "string"),
    (13, "brand_id", "int64"),
    (14, "goods_id", "int64"),
    (15, "activity_name", "string"),
    (16, "page_origin", "string"),
    (17, "tab_page_id", "string"),
    (18, "source_from", "string"),
    (19, "app_version", "string"),
]

_SPARK_TYPES = {
    "string": T.StringType(),
    "int64": T.LongType(),
    "int32": T.IntegerType(),
    "double": T.DoubleType(),
    "bool": T.BooleanType(),
}


def struct_of(fields, nested=None) -> T.StructType:
    """Spark schema for one field list; nested records resolve through ``nested``."""
    nested = NESTED if nested is None else nested
    out = []
    for _, name, kind in fields:
        if kind == "message":
            out.append(T.StructField(name, struct_of(nested[name], nested), True))
        else:
            out.append(T.StructField(name, _SPARK_TYPES[kind], True))
    return T.StructType(out)


SOURCE_FROM_TYPE = struct_of(SOURCE_FROM_FIELDS)
VIEW_TYPE = struct_of(VIEW_FIELDS)
VIEW_COLUMNS = [name for _, name, _ in VIEW_FIELDS]

# Landed page views: the message envelope, then the 64 record columns.
PAGE_VIEWS_TYPE = T.StructType(
    [
        T.StructField("src_partition", T.IntegerType(), True),
        T.StructField("src_offset", T.LongType(), True),
        T.StructField("ingest_time", T.TimestampType(), True),
        *VIEW_TYPE.fields,
    ]
)

# Raw topic messages, as a stream consumer sees them.
ENVELOPE_TYPE = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

BLOCKED_DEVICES_TYPE = T.StructType(
    [
        T.StructField("mid", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("listed_at", T.TimestampType(), True),
    ]
)

SOURCE_FROM_COLUMNS = [f"source_from_{name}" for _, name, _ in SOURCE_FROM_FIELDS]
