"""Licenses that belong to the same business at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import name_fingerprint, normal_address
from sanitas.operators.components import components


def link_businesses(licensees: DataFrame) -> DataFrame:
    """One row per license with the smallest license of its business and the number of
    licenses in it. Licenses are linked when they share a place (address and zip) and the
    fingerprint of a business name, and links chain."""
    rows = licensees.where("license_no IS NOT NULL")
    named = (rows.where("address IS NOT NULL AND zip IS NOT NULL")
             .select("license_no", normal_address(F.col("address")).alias("place"), "zip",
                     F.explode(F.array("dba_name", "aka_name")).alias("name"))
             .where("name IS NOT NULL").distinct()
             .withColumn("name", name_fingerprint("name")).where("name <> ''"))
    # Each license is linked to the smallest one of its place and name, not to all others.
    least = named.groupBy("place", "zip", "name").agg(F.min("license_no").alias("v"))
    links = named.join(least, ["place", "zip", "name"]).select(F.col("license_no").alias("u"), "v")
    found = components(links).select(F.col("node").alias("license_no"), "root")
    business = rows.select("license_no").distinct().join(found, "license_no", "left").select(
        "license_no", F.coalesce("root", "license_no").alias("business_id"))
    sizes = business.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_licenses"))
    return business.join(sizes, "business_id").select("license_no", "business_id", "n_licenses")
