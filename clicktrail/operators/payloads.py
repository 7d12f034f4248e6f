"""Payload tables: decoding topic messages and encoding enriched records and path steps.

Spark has no protobuf reader here (its ``from_protobuf`` needs a separate
jar), so each direction is a ``mapInArrow`` step: Spark hands a task Arrow
batches of one partition, the step parses or serializes them with the
``protobuf`` package and returns Arrow batches. The step is a plain map; it
never shuffles, and everything after it is ordinary DataFrame code.

Select the columns an encoder needs before calling it, and filter decoded
rows after it: Catalyst cannot push predicates or pruning through a Python
step.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.deploy import ship_package
from clicktrail.functions import wire
from clicktrail.schema import (
    ENRICHED_FIELDS,
    SOURCE_FROM_FIELDS,
    TRACE_WIRE_FIELDS,
    VIEW_FIELDS,
    VIEW_TYPE,
)

ENVELOPE = ("partition", "offset", "timestamp")
ERROR = "decode_error"

# What an enriched record adds to its view.
ADDED_FIELDS = [name for _, name, _ in ENRICHED_FIELDS if name != "pv"]

# Record layouts with the view nested under ``pv``, for the enriched record.
_ENRICHED_NESTED = {"pv": VIEW_FIELDS, "source_from": SOURCE_FROM_FIELDS}


def decode_payloads(
    envelopes: DataFrame,
    keep: Sequence[str] = ENVELOPE,
    keep_value: bool = False,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Decodes ``value`` into the record columns plus ``decode_error``.

    ``columns`` names the record columns a job needs, all 64 by default.
    Every payload is parsed whole, so the choice does not change which ones
    are undecodable; building the columns is what takes the time. ``keep``
    names envelope columns passed through unchanged; ``keep_value`` also
    passes the payload bytes. An undecodable payload gives NULL record
    columns and a non-empty error text; an empty payload is a valid record
    with every field absent.
    """
    ship_package(envelopes.sparkSession)
    passed = [*keep, "value"] if keep_value else list(keep)
    in_fields = {f.name: f for f in envelopes.schema.fields}
    fields = [f for f in VIEW_FIELDS if columns is None or f[1] in columns]
    read = {name for _, name, _ in fields}
    out_schema = T.StructType(
        [in_fields[c] for c in passed]
        + [T.StructField(ERROR, T.StringType(), True)]
        + [f for f in VIEW_TYPE.fields if f.name in read]
    )
    names = [f.name for f in out_schema.fields]

    def decode(batches):
        for batch in batches:
            records, errors = wire.decode_batch(batch.column("value"), fields)
            cols = [batch.column(c) for c in passed] + [errors] + records.flatten()
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return envelopes.select(*dict.fromkeys([*keep, "value"])).mapInArrow(decode, out_schema)


def decode_views(
    envelopes: DataFrame, keep: Sequence[str] = ENVELOPE, columns: Collection[str] | None = None
) -> DataFrame:
    """The decodable messages as page-view rows: envelope plus record columns."""
    decoded = decode_payloads(envelopes, keep, columns=columns)
    return decoded.filter(F.col(ERROR).isNull()).drop(ERROR)


def payload_quarantine(envelopes: DataFrame) -> DataFrame:
    """Every message whose payload does not decode, with its bytes and the error text."""
    decoded = decode_payloads(envelopes, keep=ENVELOPE, keep_value=True, columns=())
    return decoded.filter(F.col(ERROR).isNotNull()).select(
        *ENVELOPE, "value", F.col(ERROR).alias("error")
    )


def _encoder(fields, message, nested, ids):
    def encode(batches):
        for batch in batches:
            rows = [{k: v for k, v in r.items() if k not in ids} for r in batch.to_pylist()]
            blobs = wire.encode_rows(rows, fields, message, nested)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ids], pa.array(blobs, type=pa.binary())],
                names=[*ids, "value"],
            )

    return encode


def _id_schema(df: DataFrame, ids: Sequence[str]) -> T.StructType:
    by_name = {f.name: f for f in df.schema.fields}
    return T.StructType([by_name[c] for c in ids] + [T.StructField("value", T.BinaryType(), True)])


def encode_enriched_views(enriched: DataFrame, ids: Sequence[str] = ("src_partition", "src_offset")) -> DataFrame:
    """Enriched rows (64 record columns plus referrer and landing flag) as payloads.

    Tag 1 is the view, a field present exactly where its column is not NULL;
    tags 3 to 7 are always present, even when 0 or ''.
    """
    view_cols = [name for _, name, _ in VIEW_FIELDS]
    extra = ADDED_FIELDS
    ship_package(enriched.sparkSession)
    narrow = enriched.select(*ids, F.struct(*view_cols).alias("pv"), *extra)
    encode = _encoder(ENRICHED_FIELDS, "MobilePageWithSession", _ENRICHED_NESTED, list(ids))
    return narrow.mapInArrow(encode, _id_schema(narrow, ids))


def session_id_number(col: str = "session_id"):
    """The session id as int64 when it reads as a base-10 integer in range, else NULL."""
    c = F.col(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), F.expr(f"try_cast({col} AS BIGINT)"))


def trace_wire_columns(steps: DataFrame) -> list:
    """Path-step columns converted to the wire layout: numeric session id, JSON attribution."""
    src = F.struct(*[F.col(f"source_from_{name}").alias(name) for _, name, _ in SOURCE_FROM_FIELDS])
    any_src = F.lit(False)
    for _, name, _ in SOURCE_FROM_FIELDS:
        any_src = any_src | F.col(f"source_from_{name}").isNotNull()
    converted = {
        "session_id": session_id_number("session_id"),
        "source_from": F.when(any_src, F.to_json(src)),
    }
    return [converted.get(name, F.col(name)).alias(name) for _, name, _ in TRACE_WIRE_FIELDS]


def encode_trace_rows(steps: DataFrame, ids: Sequence[str] = ("src_partition", "src_offset")) -> DataFrame:
    """Path steps (flat attribution columns) as path-step payloads."""
    ship_package(steps.sparkSession)
    narrow = steps.select(*ids, *trace_wire_columns(steps))
    encode = _encoder(TRACE_WIRE_FIELDS, "MobilePageTrace", {}, list(ids))
    return narrow.mapInArrow(encode, _id_schema(narrow, ids))


def encode_enriched_payloads(labelled: DataFrame, ids: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Enriched payloads from labelled rows that still carry the original ``value``.

    Tag 1 is the original payload, byte for byte (extension fields kept).
    """
    extra = ADDED_FIELDS
    ship_package(labelled.sparkSession)
    narrow = labelled.select(*ids, "value", *extra)

    def encode(batches):
        for batch in batches:
            rows = batch.to_pylist()
            blobs = [wire.enriched_payload(r["value"], {k: r[k] for k in extra}) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(blobs, type=pa.binary())],
                names=[*ids, "value"],
            )

    return narrow.mapInArrow(encode, _id_schema(narrow.drop("value"), ids))
