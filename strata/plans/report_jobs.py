"""Reports that join or condense the travel, posts and price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import jsontext
from strata.operators import posts
from strata.sources.dataset import read_table


def price_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and day with prices, and the market value by the newest share count so far.

    The window that carries share counts forward sees one row a symbol and day.
    """
    usable = read_table(spark, data_dir, "price_series").where("value is not null and not isnan(value)")
    per_day = usable.withColumn("day", F.to_date("ts")).groupBy("symbol", "day")
    is_close, at = F.col("metric") == "close", F.struct("ts", "value")
    days = per_day.agg(
        F.min(F.when(is_close, F.struct("ts", (-F.col("value")).alias("less")))).alias("first"), F.max(F.when(is_close, F.col("value"))).alias("high"),
        F.min(F.when(is_close, F.col("value"))).alias("low"), F.max(F.when(is_close, at)).alias("last"),
        F.max(F.when(F.col("metric") == "shares", at)).alias("counted"))
    so_far = Window.partitionBy("symbol").orderBy("day")
    bars = days.withColumn("shares", F.last("counted.value", ignorenulls=True).over(so_far)).where("last is not null")
    return bars.select("symbol", "day", (-F.col("first.less")).alias("open"), "high", "low", F.col("last.value").alias("close"),
                       "shares", (F.col("last.value") * F.col("shares")).alias("market_value"))


def posts_edit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and landing run, how many posts were edited and how many were new."""
    landed = posts.last_landing(posts.flatten(read_table(spark, data_dir, "post_payloads")))
    stored = posts.latest_text(read_table(spark, data_dir, "post_history")).select(
        "user_id", "post_id", F.struct(F.col("post_message").alias("m")).alias("stored"))
    before = F.lag(F.struct(F.col("post_message").alias("m"))).over(Window.partitionBy("user_id", "post_id").orderBy("batch_id"))
    known = landed.select("user_id", "post_id", "batch_id", "post_message", before.alias("before")).join(
        stored, ["user_id", "post_id"], "left").withColumn("old", F.coalesce("before", "stored"))
    edited = F.col("old").isNotNull() & ~F.col("post_message").eqNullSafe(F.col("old.m"))
    return known.groupBy("user_id", "batch_id").agg(F.count_if(edited).alias("edited"), F.count_if(F.col("old").isNull()).alias("new_posts"))


def posts_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stored posts beside those of their newest response: missing, new, edited or same."""
    arrays = read_table(spark, data_dir, "api_responses").where("status = 200 and user_id is not null").select(
        "user_id", "request_id", "requested_ts", jsontext.elements(F.col("body")).alias("elements")).where("elements is not null")
    newest = arrays.groupBy("user_id").agg(F.max(F.struct("requested_ts", "request_id")).alias("w")).select("user_id", "w.request_id")
    found = arrays.join(newest, ["user_id", "request_id"]).select("user_id", F.posexplode("elements").alias("at", "e"))
    message = F.struct("at", jsontext.get(F.col("e"), "$.body", "string").alias("m"))
    source = (found.select("user_id", jsontext.get(F.col("e"), "$.id", "bigint").alias("post_id"), message.alias("s")).where("post_id is not null")
              .groupBy("user_id", "post_id").agg(F.max("s").alias("s")))
    stored = posts.latest_text(read_table(spark, data_dir, "post_history")).join(newest, "user_id", "left_semi")
    both = stored.select("user_id", "post_id", F.struct(F.col("post_message").alias("m")).alias("h")).join(source, ["user_id", "post_id"], "full")
    state = (F.when(F.col("s").isNull(), "missing").when(F.col("h").isNull(), "new")
             .when(~F.col("h.m").eqNullSafe(F.col("s.m")), "edited").otherwise("same"))
    return both.select("user_id", "post_id", F.col("h.m").alias("stored_message"), F.col("s.m").alias("source_message"), state.alias("state"))


def travel_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded trip with the traveller's history version that was valid on its travel date.

    Only the best version of each validity period and each distinct date of a person meet, so a
    person with very many trips and versions costs no more than the calendar allows.
    """
    raw = read_table(spark, data_dir, "travel_raw").select("person_id", "flight_id", "travel_date", "batch_id")
    best = F.struct("vendor_ts", "batch_id", "flight_id", "person_name")
    periods = (read_table(spark, data_dir, "travel_history").where("person_id is not null")
               .groupBy("person_id", F.to_date("vendor_ts").alias("begin"), F.col("end_dt").alias("end")).agg(F.max(best).alias("known")))
    dates = raw.where("person_id is not null and travel_date is not null").select("person_id", "travel_date").distinct()
    valid = (dates.join(periods, "person_id").where("begin <= travel_date and travel_date < end")
             .groupBy("person_id", "travel_date").agg(F.max("known").alias("known")))
    return raw.join(valid, ["person_id", "travel_date"], "left").select(
        "person_id", "flight_id", "travel_date", "batch_id", F.col("known.person_name").alias("known_name"),
        F.col("known.flight_id").alias("known_flight_id"), F.col("known.vendor_ts").alias("known_vendor_ts"))
