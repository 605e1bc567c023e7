"""Resolution of carrier and airport codes against their lookup tables.

Lookups are small dimension tables.  Each is first reduced, on its own
rows, to at most one answer per key (and, for carriers, per validity
segment), so every departure matches at most one lookup row and nothing is
deduplicated afterwards.  The planner broadcasts lookups of this size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions import flight_date


def carrier_segments(carriers: DataFrame) -> DataFrame:
    """Non-overlapping validity segments per carrier code with the airline holding it.

    Segment boundaries are every valid_from and every day after a valid_to.
    A segment [seg_start, seg_end) belongs to the covering row with the
    latest valid_from, then the smallest airline_id.  seg_end null = open.
    """
    starts = carriers.select("code", F.col("valid_from").alias("p"))
    ends = carriers.filter(F.col("valid_to").isNotNull()).select("code", F.date_add("valid_to", 1).alias("p"))
    points = starts.unionByName(ends).distinct()
    nxt = F.lead("p").over(Window.partitionBy("code").orderBy("p"))
    segments = points.select("code", F.col("p").alias("seg_start"), nxt.alias("seg_end"))
    c = carriers.select(F.col("code").alias("c_code"), "airline_id", F.col("name").alias("airline_name"),
                        "valid_from", "valid_to")
    covering = segments.join(
        c,
        (segments["code"] == c["c_code"]) & (c["valid_from"] <= segments["seg_start"])
        & (c["valid_to"].isNull() | (segments["seg_start"] <= c["valid_to"])),
    )
    best = Window.partitionBy("code", "seg_start").orderBy(F.desc("valid_from"), F.asc("airline_id"))
    return (
        covering.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
        .select("code", "seg_start", "seg_end", F.col("airline_id").cast("int").alias("airline_id"), "airline_name")
    )


def carrier_resolution(features: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each feature row with the airline that held its (normalised) carrier code on the flight date."""
    rows = features.select(
        "Year", "Month", "Day", "Carrier", F.upper(F.regexp_replace("Carrier", r"^\s+|\s+$", "")).alias("code"), "Delayed",
        flight_date("Year", "Month", "Day").alias("_date"),
    )
    seg = carrier_segments(carriers).withColumnRenamed("code", "s_code")
    cond = (
        (rows["code"] == seg["s_code"]) & (rows["_date"] >= seg["seg_start"])
        & (seg["seg_end"].isNull() | (rows["_date"] < seg["seg_end"]))
    )
    return rows.join(seg, cond, "left").select(
        "Year", "Month", "Day", "Carrier", "code", "airline_id", "airline_name", "Delayed")


def airport_attributes(airports: DataFrame) -> DataFrame:
    """One row per airport code: the record with the smallest airport_id."""
    first = Window.partitionBy("code").orderBy("airport_id")
    return (airports.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1)
            .select("code", "state", "latitude", "longitude"))


def airport_resolution(features: DataFrame, airports: DataFrame) -> DataFrame:
    """Each feature row with the state and coordinates of its origin and destination airports."""
    attrs = airport_attributes(airports)
    o = attrs.select(F.col("code").alias("o_code"), F.col("state").alias("origin_state"),
                     F.col("latitude").alias("origin_lat"), F.col("longitude").alias("origin_lon"))
    d = attrs.select(F.col("code").alias("d_code"), F.col("state").alias("dest_state"),
                     F.col("latitude").alias("dest_lat"), F.col("longitude").alias("dest_lon"))
    rows = features.select("Origin", "Dest", "Distance", "Delayed")
    out = rows.join(o, rows["Origin"] == o["o_code"], "left")
    out = out.join(d, out["Dest"] == d["d_code"], "left")
    return out.select("Origin", "Dest", "origin_state", "origin_lat", "origin_lon",
                      "dest_state", "dest_lat", "dest_lon", "Distance", "Delayed")
