"""Who comes back, and which devices belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import utc_day
from clicktrail.sources.workspace import stored

# What a client time that could not be parsed is stored as.
FAILED_PARSE = -999999


def device_retention(views: DataFrame) -> DataFrame:
    """Devices by the day they were first seen and the days on which they came back.

    ``views`` are eligible views with ``event_ms``. Those without a client time
    are left out, as their day is unknown. A device's days are gathered as a set,
    which has one entry a day however many views there are.
    """
    dated = views.filter(F.col("page_start_time") != FAILED_PARSE)
    days = dated.groupBy("mid").agg(F.collect_set(utc_day("event_ms")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(
        F.count(F.lit(1)).alias("devices")
    )
    # All devices of a cohort are active on its first day, which has the most.
    whole = F.max("devices").over(Window.partitionBy("cohort_day"))
    return counts.select("*", whole.alias("cohort_devices"), (F.col("devices") / whole).alias("share"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Each node of an undirected graph (columns a and b) with the smallest node it is connected to.

    Works by star contraction: each round links the larger neighbours of every
    node, then its smaller ones, to the smallest node among them, until each
    component is a star. Rounds are joins and aggregates over the edges, so no
    component is gathered in one task. Nodes that are their component's smallest
    have no row.
    """
    star = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root").distinct(), "links")
    mark = None
    while (found := star.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != mark:
        mark = found
        ends = star.unionByName(star.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = ends.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = ends.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        nearest = larger.groupBy("node").agg(F.min("root").alias("least"))
        others = larger.join(nearest, "node").filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        star = stored(others.unionByName(nearest.withColumnRenamed("least", "root")).distinct(), "links")
    return star


def person_groups(views: DataFrame) -> DataFrame:
    """Each device with its person: the devices that shared accounts join, over chains of any length.

    ``views`` are eligible views with the account id ``ruid``; NULL, 0 and
    negative numbers are no accounts, and a device id of spaces is no device. A
    person is named by the smallest of its device ids.

    Each account links its devices to the smallest one among them. That takes
    one row per device and account, where linking all pairs of an account's
    devices would grow with their square.
    """
    account = F.when(F.col("ruid") > 0, F.col("ruid")).alias("account")
    used = stored(views.filter(F.trim("mid") != "").select("mid", account).distinct(), "device-accounts")
    hubs = used.filter("account is not null").groupBy("account").agg(F.min("mid").alias("hub"))
    found = smallest_reachable(used.join(hubs, "account").select(F.col("mid").alias("a"), F.col("hub").alias("b")))

    def with_person(rows: DataFrame, device: str) -> DataFrame:
        person = found.select(F.col("node").alias(device), F.col("root").alias("_root"))
        return rows.join(person, device, "left").withColumn("person", F.coalesce("_root", device)).drop("_root")

    devices = with_person(used.select("mid").distinct(), "mid")
    accounts = with_person(hubs, "hub").groupBy("person").agg(F.count(F.lit(1)).alias("accounts"))
    sizes = devices.groupBy("person").agg(F.count(F.lit(1)).alias("devices")).join(accounts, "person", "left")
    return devices.join(sizes, "person").select("mid", "person", "devices", F.coalesce("accounts", F.lit(0)).alias("accounts"))
