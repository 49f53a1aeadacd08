"""Histories of orders and order lines, kept with the operators for any table.

Each job writes its table to a fresh folder under the shared ``spark.checkpoint.dir`` and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import keyed
from strata.sources.dataset import read_table
from strata.sources.tables import written

ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]


def order_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by yearly load: an order is loaded at midnight on 1 January after its date."""
    year = F.year("o_orderdate")
    return read_table(spark, data_dir, "orders").where("o_orderdate is not null").select(
        *ORDER_COLUMNS, F.make_date(year + 1, F.lit(1), F.lit(1)).cast("timestamp_ntz").alias("load_ts"), year.cast("long").alias("batch_id"))


def orders_history_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of customers' orders: each order is valid until the load of the customer's next one."""
    done = keyed.versioned(None, order_loads(spark, data_dir), key="o_custkey", load="batch_id", load_ts="load_ts",
                           order=["o_orderdate", "o_orderkey"])
    return written(done.select(*ORDER_COLUMNS, "load_ts", "end_dt", "batch_id"), "orders_history")


def orders_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest order state; ``load_ts`` tells since which load the state has stood."""
    columns = ["o_custkey", "o_orderkey", "o_orderdate", "o_orderstatus", "o_orderpriority", "load_ts"]
    source = keyed.last_of_each_load(order_loads(spark, data_dir).select(*columns, "batch_id"), "o_custkey", "batch_id", ["o_orderdate", "o_orderkey"])
    done = keyed.merged(None, source, key="o_custkey", load="batch_id", compare=["o_orderstatus", "o_orderpriority"],
                        update=["o_orderkey", "o_orderstatus", "o_orderpriority", "load_ts"], null_safe=False)
    return written(done, "orders_latest").select(columns)


def order_lines_history_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged history of the part on each order line, by year of shipping."""
    year = F.year("l_shipdate")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_shipdate", year.cast("long").alias("year"))
    done = keyed.flagged(None, lines, group="l_orderkey", item="l_linenumber", tracked="l_partkey", run="year",
                         run_date=F.make_date(F.col("year").cast("int") + 1, F.lit(1), F.lit(1)), order=["l_shipdate"])
    return written(done, "order_lines_history")
