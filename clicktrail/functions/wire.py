"""Protobuf (proto2) wire form of the feed's records, for use inside Spark tasks.

Message classes are built at run time from the field lists of
``clicktrail.schema`` with the ``protobuf`` package, so there is no generated
code and no hand-written codec: the library parses and serializes. These
helpers turn one Arrow batch of payloads into column arrays and back; Spark
calls them per batch through ``mapInArrow`` (see
``clicktrail.operators.payloads``).
"""

from __future__ import annotations

import functools

import pyarrow as pa
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError

from clicktrail.schema import (
    ENRICHED_FIELDS,
    NESTED,
    SOURCE_FROM_FIELDS,
    TRACE_WIRE_FIELDS,
    VIEW_FIELDS,
)

_PACKAGE = "clicktrail.wire"

# Field-descriptor type codes of the protobuf descriptor schema.
_PROTO_TYPES = {"double": 1, "int64": 3, "int32": 5, "bool": 8, "string": 9, "message": 11, "bytes": 12}

# The enriched record with its view kept as raw bytes. On the wire an embedded
# message and a bytes field are the same, so this writes tag 1 from payload
# bytes untouched, extensions included.
ENRICHED_RAW_FIELDS = [(1, "pv", "bytes"), *[f for f in ENRICHED_FIELDS if f[1] != "pv"]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int64": pa.int64(),
    "int32": pa.int32(),
    "double": pa.float64(),
    "bool": pa.bool_(),
}

# Message name of each record and its field list.
MESSAGES = {
    "SourceFrom": SOURCE_FROM_FIELDS,
    "MobilePage": VIEW_FIELDS,
    "MobilePageWithSession": ENRICHED_FIELDS,
    "MobilePageTrace": TRACE_WIRE_FIELDS,
    "MobilePageWithSessionRaw": ENRICHED_RAW_FIELDS,
}

# Which message a nested field holds.
_NESTED_TYPES = {"source_from": "SourceFrom", "pv": "MobilePage"}


@functools.cache
def message_class(name: str):
    """The protobuf class of one record, built once per Python worker."""
    fdp = descriptor_pb2.FileDescriptorProto(
        name="clicktrail_wire.proto", package=_PACKAGE, syntax="proto2"
    )
    for msg_name, fields in MESSAGES.items():
        msg = fdp.message_type.add(name=msg_name)
        for tag, field, kind in fields:
            f = msg.field.add(name=field, number=tag, type=_PROTO_TYPES[kind], label=1)
            if kind == "message":
                f.type_name = f".{_PACKAGE}.{_NESTED_TYPES[field]}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.{name}"))


def arrow_type(fields, nested=NESTED) -> pa.StructType:
    """Arrow struct type of a field list (nested records included)."""
    out = []
    for _, name, kind in fields:
        if kind == "message":
            out.append(pa.field(name, arrow_type(nested[name], nested)))
        else:
            out.append(pa.field(name, _ARROW_TYPES[kind]))
    return pa.struct(out)


def _text(v):
    # A proto2 string holding invalid UTF-8 comes back as bytes.
    if isinstance(v, bytes):
        return v.decode("utf-8", errors="replace")
    return v


def _read(msg, fields, nested=NESTED) -> dict:
    out = {}
    for _, name, kind in fields:
        if not msg.HasField(name):
            out[name] = None
        elif kind == "message":
            out[name] = _read(getattr(msg, name), nested[name], nested)
        elif kind == "string":
            out[name] = _text(getattr(msg, name))
        else:
            out[name] = getattr(msg, name)
    return out


def decode_batch(values: pa.Array, fields=VIEW_FIELDS, message: str = "MobilePage"):
    """Parses one batch of payloads.

    Returns (records, errors): an Arrow struct array of the fields (NULL where
    a field is absent, and for an undecodable payload) and a string array with
    the parse error of each undecodable payload, NULL elsewhere.
    """
    cls = message_class(message)
    records, errors = [], []
    for raw in values.to_pylist():
        msg = cls()
        try:
            msg.ParseFromString(raw if raw is not None else b"")
        except DecodeError as exc:
            records.append(None)
            errors.append(str(exc) or "undecodable payload")
            continue
        records.append(_read(msg, fields))
        errors.append(None)
    return pa.array(records, type=arrow_type(fields)), pa.array(errors, type=pa.string())


def _fill(msg, fields, row: dict, nested=NESTED) -> None:
    for _, name, kind in fields:
        v = row.get(name)
        if v is None:
            continue
        if kind == "message":
            _fill(getattr(msg, name), nested[name], v, nested)
            if not msg.HasField(name):
                getattr(msg, name).SetInParent()
        else:
            setattr(msg, name, v)


def encode_rows(rows: list, fields, message: str, nested=NESTED) -> list:
    """Serializes dict rows; a NULL field is left absent. Tags go in ascending order."""
    cls = message_class(message)
    out = []
    for row in rows:
        msg = cls()
        _fill(msg, fields, row, nested)
        out.append(msg.SerializeToString(deterministic=True))
    return out


def enriched_payload(view_bytes: bytes, extra: dict) -> bytes:
    """The enriched record around an already encoded view.

    Tag 1 carries ``view_bytes`` unchanged (unknown extension fields kept),
    then tags 3 to 7 follow, always present.
    """
    return encode_rows([{"pv": view_bytes, **extra}], ENRICHED_RAW_FIELDS, "MobilePageWithSessionRaw")[0]
