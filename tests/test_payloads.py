"""Payload codec: exact bytes, round trips and the quarantine."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from clicktrail.functions import wire
from clicktrail.operators import payloads
from clicktrail.plans import batch, payload_jobs
from clicktrail.schema import VIEW_COLUMNS
from compare import spark_rows
from conftest import data_dir

# Hand-made payloads; the truncated and bad-text ones are corrupted on purpose.
MINIMAL = "ba01026431"
EXTENSION = "ba01026431b804e807e80607e01201"
TRUNCATED = "ba010564"
BAD_TEXT = "ba0101ff"


def test_decode_cases():
    values = pa.array([bytes.fromhex(h) for h in [MINIMAL, EXTENSION, "", TRUNCATED, BAD_TEXT]])
    records, errors = wire.decode_batch(values)
    rec = records.to_pylist()
    err = errors.to_pylist()
    assert rec[0]["mid"] == "d1" and rec[0]["page_id"] is None
    assert (rec[1]["page_start_time"], rec[1]["page_id"]) == (1000, 7)
    assert all(v is None for v in rec[2].values()) and err[2] is None
    assert rec[3] is None and err[3]
    assert rec[4]["mid"] == "�" and err[4] is None


def test_enriched_bytes_keep_extensions():
    extra = dict(refer_page_id=0, refer_page_type="", refer_page_param="", refer_tab_page_id="", is_landing_page=True)
    out = wire.enriched_payload(bytes.fromhex(EXTENSION), extra)
    assert out.hex() == "0a0fba01026431b804e807e80607e01201180022002a0032003801"


def test_enriched_views_round_trip(spark):
    root = data_dir("sf0.001")
    enriched = batch.enrich_backfill(spark, root)
    encoded = payloads.encode_enriched_views(enriched)
    rows = {(r.src_partition, r.src_offset): r.value for r in encoded.collect()}
    cls = wire.message_class("MobilePageWithSessionRaw")
    views = []
    for key, value in rows.items():
        msg = cls()
        msg.ParseFromString(value)
        assert msg.HasField("is_landing_page") and msg.HasField("refer_page_id")
        views.append((key[0], key[1], msg.pv))
    envelope = spark.createDataFrame(
        [(p, o, None, bytearray(v)) for p, o, v in views], "partition int, offset bigint, timestamp timestamp, value binary"
    )
    decoded = payloads.decode_views(envelope, keep=("partition", "offset")).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), *VIEW_COLUMNS
    )
    original = enriched.select("src_partition", "src_offset", *VIEW_COLUMNS)
    assert spark_rows(decoded) == spark_rows(original)


def test_quarantine_and_decoded_cover_every_message(spark):
    root = data_dir("sf0.1")
    total = payload_jobs.view_payloads(spark, root).count()
    bad = payload_jobs.payload_quarantine(spark, root)
    good = payload_jobs.decode_views(spark, root).count()
    assert good + bad.count() == total
    assert bad.filter(F.length("error") == 0).count() == 0


def test_trace_rows_session_id_number(spark):
    df = spark.createDataFrame([("123",), ("-5",), ("12a",), ("99999999999999999999",), (None,)], "session_id string")
    got = [r[0] for r in df.select(payloads.session_id_number("session_id")).collect()]
    assert got == [123, -5, None, None, None]
