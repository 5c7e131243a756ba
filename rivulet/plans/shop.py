"""Jobs over a shop's buyer changes and order events, and the nested-row
null-handling jobs.

Buyers arrive as one row per change (``seq`` orders them); orders as versions
of an order.  Merge policies pick current values; the sales job joins orders to
current buyers and keeps totals per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import fraud, merges, relational
from rivulet.operators.history import total_changes
from rivulet.operators.ordered import Prefix, keyed_prefix
from rivulet.session import new_run_dir
from rivulet.sources.tables import BUYERS, read_table


def current_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last row per buyer id."""
    return merges.keep_last(read_table(spark, tables_dir, "buyers"), ["id"], "seq")


def country_total_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of each country's sales total, so a report can be run as of any moment.

    Order versions become changes of their customer's total.  At every step a customer's
    total leaves the country of before and enters the one of now; where these are the
    same only the difference remains.  A buyer who moves thus takes earlier orders along.
    """
    orders = read_table(spark, tables_dir, "shop_orders").select("order_id", "seq", "customer_id", "total").distinct()
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct("seq", c))
    versions = keyed_prefix(orders, ["order_id"], "seq", [
        Prefix("c0", "max", known("customer_id"), inclusive=False), Prefix("t0", "max", known("total"), inclusive=False),
        Prefix("c1", "max", known("customer_id")), Prefix("t1", "max", known("total")),
    ])
    side = lambda k, sign: F.struct(F.col(f"c{k}.customer_id").alias("id"), (sign * F.col(f"t{k}.total").cast("long")).alias("amount"), F.lit(sign).alias("parts"))
    placed = versions.select("seq", F.inline(F.array(side(0, -1), side(1, 1)))).where("id is not null and amount is not null")
    moves = read_table(spark, tables_dir, "buyers").select("id", "seq", F.struct("seq", "country").alias("home"))
    steps = placed.unionByName(moves, allowMissingColumns=True).groupBy("id", "seq").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"), F.coalesce(F.sum("parts"), F.lit(0)).alias("parts"), F.max("home").alias("home")
    )
    run = keyed_prefix(steps, ["id"], "seq", [
        Prefix("home0", "max", F.col("home"), inclusive=False), Prefix("home1", "max", F.col("home")),
        Prefix("sum1", "sum", F.col("amount")), Prefix("parts1", "sum", F.col("parts")),
    ])
    leaves = F.struct(F.col("home0.country").alias("country"), (F.col("amount") - F.col("sum1")).alias("amount"), (F.col("parts") - F.col("parts1")).alias("parts"))
    enters = F.struct(F.col("home1.country").alias("country"), F.col("sum1").alias("amount"), F.col("parts1").alias("parts"))
    deltas = run.select("seq", F.inline(F.array(leaves, enters))).where("country is not null")
    return total_changes(deltas, "country", "seq", F.col("amount"), F.col("parts"))


CURRENT_BUYERS_SQL = """
SELECT id, seq, name, country, postal_code FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM buyers) WHERE rn = 1
"""


def first_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row per buyer id."""
    return merges.keep_first(read_table(spark, tables_dir, "buyers"), ["id"], "seq")


FIRST_BUYERS_SQL = """
SELECT id, seq, name, country, postal_code FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM buyers) WHERE rn = 1
"""


def partial_update_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer id, each column keeps its last non-null value."""
    return merges.partial_update(read_table(spark, tables_dir, "buyers"), ["id"], "seq")


PARTIAL_UPDATE_BUYERS_SQL = """
SELECT id, max(seq) AS seq,
       arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(country, seq) FILTER (WHERE country IS NOT NULL) AS country,
       arg_max(postal_code, seq) FILTER (WHERE postal_code IS NOT NULL) AS postal_code
FROM buyers GROUP BY id
"""


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last version of each order."""
    return merges.keep_last(read_table(spark, tables_dir, "shop_orders"), ["order_id"], "seq")


CURRENT_ORDERS_SQL = """
SELECT order_id, seq, customer_id, total, status, proc_time FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS rn FROM shop_orders) WHERE rn = 1
"""


def partial_update_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, each column keeps its last non-null value."""
    return merges.partial_update(read_table(spark, tables_dir, "shop_orders"), ["order_id"], "seq")


PARTIAL_UPDATE_ORDERS_SQL = """
SELECT order_id, max(seq) AS seq,
       arg_max(customer_id, seq) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
       arg_max(total, seq) FILTER (WHERE total IS NOT NULL) AS total,
       arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS status,
       arg_max(proc_time, seq) FILTER (WHERE proc_time IS NOT NULL) AS proc_time
FROM shop_orders GROUP BY order_id
"""


def merge_aggregate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: sum of totals, greatest status by code point, and version count."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return merges.merge_aggregate(
        orders,
        ["order_id"],
        {
            "total_sum": F.sum(F.col("total").cast("bigint")),
            "status_max": F.max("status"),
            "versions": F.count(F.lit(1)),
        },
    )


MERGE_AGGREGATE_ORDERS_SQL = """
SELECT order_id, CAST(sum(total) AS BIGINT) AS total_sum, max(status COLLATE "binary") AS status_max,
       count(*) AS versions
FROM shop_orders GROUP BY order_id
"""


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row joined to every buyer row of its customer id."""
    orders = read_table(spark, tables_dir, "shop_orders").select(
        F.col("seq").alias("order_seq"), "order_id", "customer_id", "total", "status"
    )
    buyers = read_table(spark, tables_dir, "buyers").select(
        F.col("seq").alias("buyer_seq"), "id", "name", "country"
    )
    joined = relational.enrich(orders, buyers, "customer_id", "id")
    return joined.select("order_seq", "buyer_seq", "order_id", "customer_id", "total", "status", "name", "country")


ENRICH_ORDERS_SQL = """
SELECT o.seq AS order_seq, b.seq AS buyer_seq, o.order_id, o.customer_id, o.total, o.status, b.name, b.country
FROM shop_orders o JOIN buyers b ON o.customer_id = b.id
"""


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals per country of the ordering buyer (batch form).

    Orders are merged to their last non-null total first and pre-summed per
    customer, so the join meets one row per customer on each side however many
    orders a hot buyer places.
    """
    buyers = merges.keep_last(read_table(spark, tables_dir, "buyers"), ["id"], "seq")
    orders = read_table(spark, tables_dir, "shop_orders")
    return sales_by_country_from(orders, buyers)


def sales_by_country_from(orders: DataFrame, current_buyers: DataFrame) -> DataFrame:
    merged = merges.partial_update(orders.select("order_id", "seq", "customer_id", "total"), ["order_id"], "seq")
    per_customer = (
        merged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(F.col("total").cast("bigint")).alias("total"))
    )
    joined = per_customer.join(
        current_buyers.select("id", "country"), F.col("customer_id") == F.col("id"), "inner"
    )
    return joined.where(F.col("country").isNotNull()).groupBy("country").agg(F.sum("total").alias("total"))


SALES_BY_COUNTRY_SQL = """
WITH b AS (SELECT id, country FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM buyers) WHERE rn = 1),
o AS (SELECT order_id, arg_max(customer_id, seq) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
             arg_max(total, seq) FILTER (WHERE total IS NOT NULL) AS total
      FROM shop_orders GROUP BY order_id)
SELECT b.country, CAST(sum(o.total) AS BIGINT) AS total
FROM o JOIN b ON o.customer_id = b.id WHERE b.country IS NOT NULL GROUP BY b.country
"""


def load_buyers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare a buyer table keyed by ``id`` (not enforced) in the catalog,
    append all buyer rows with ``INSERT INTO``, and read the table back."""
    location = new_run_dir(spark, "buyers-table")
    name = "buyers_" + location.rsplit("-", 1)[-1]
    create_keyed_table(spark, name, BUYERS, ["id"], location)
    read_table(spark, tables_dir, "buyers").createOrReplaceTempView(f"{name}_input")
    spark.sql(f"INSERT INTO {name} SELECT id, seq, name, country, postal_code FROM {name}_input")
    return spark.table(name)


# Reading the table back gives every buyer row once, unchanged.
LOAD_BUYERS_TABLE_SQL = """
SELECT id, seq, name, country, postal_code FROM buyers
"""


def create_keyed_table(spark: SparkSession, name: str, schema, keys: list[str], location: str) -> None:
    """``CREATE TABLE`` with a declared schema and a primary key that is
    recorded but not enforced (repeated keys stay)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}' "
        f"TBLPROPERTIES ('primary_key' = '{','.join(keys)}', 'primary_key.enforced' = 'false')"
    )


def sales_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals per nation: orders joined to customers and nations.

    Orders are pre-summed per customer key before the join.
    """
    orders = read_table(spark, tables_dir, "orders").select("o_custkey", "o_totalprice")
    customer = read_table(spark, tables_dir, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    per_customer = orders.where(F.col("o_custkey").isNotNull()).groupBy("o_custkey").agg(
        F.sum("o_totalprice").alias("t"), F.count(F.lit(1)).alias("n")
    )
    joined = per_customer.join(customer, F.col("o_custkey") == F.col("c_custkey")).join(
        nation, F.col("c_nationkey") == F.col("n_nationkey")
    )
    return joined.groupBy("n_name").agg(F.sum("t").alias("total"))


SALES_BY_NATION_SQL = """
SELECT n_name, sum(o_totalprice) AS total
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_name
"""


def null_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a.np`` of each nested row, falling back to the row id."""
    return relational.null_fallback(read_table(spark, tables_dir, "nested_rows"), "a.np", "id")


NULL_FALLBACK_SQL = """
SELECT id, coalesce(CAST(a.np AS BIGINT), id) AS c1, ifnull(CAST(a.np AS BIGINT), id) AS c2, a.np AS np
FROM nested_rows
"""


def left_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested rows with a null struct or field, filled from the lookup table."""
    rows = read_table(spark, tables_dir, "nested_rows")
    lookup = read_table(spark, tables_dir, "nested_lookup")
    return relational.left_fill(rows, lookup, "id", "a", "np")


LEFT_FILL_SQL = """
SELECT l.id, coalesce(l.a.np, r.a.np) AS c1, ifnull(l.a.np, r.a.np) AS c2
FROM (SELECT * FROM nested_rows WHERE a IS NULL OR a.np IS NULL) l
LEFT JOIN nested_lookup r ON l.id = r.id
"""


def odd_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odd ids of the nested rows, squared."""
    return relational.odd_squares(read_table(spark, tables_dir, "nested_rows"), "id")


ODD_SQUARES_SQL = """
SELECT id AS x, id * id AS square FROM nested_rows WHERE id % 2 = 1
"""


def format_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buyer row as ``id | name``."""
    return relational.format_rows(read_table(spark, tables_dir, "buyers"), ["id", "name"])


FORMAT_ROWS_SQL = """
SELECT CAST(id AS VARCHAR) || ' | ' || coalesce(name, 'null') AS line FROM buyers
"""


def event_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud rule on the shared events table: per user in event-id order,
    a value below 10 immediately followed within 6 hours by one above 100."""
    events = read_table(spark, tables_dir, "events").select("event_id", "user_id", "ts", "value")
    alerts = fraud.detect_fraud(
        events, key="user_id", amount="value", clock="ts", seq="event_id",
        small=10.0, large=100.0, within="6 hours", tiebreak=("ts", "value"),
    )
    return alerts.select("event_id", "user_id", "ts", "value")


EVENT_FRAUD_ALERTS_SQL = """
WITH t AS (
  SELECT event_id, user_id, ts, value,
         lag(value) OVER w AS pv, lag(ts) OVER w AS pt
  FROM events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_id, ts NULLS FIRST, value NULLS FIRST))
SELECT event_id, user_id, ts, value FROM t
WHERE pv < 10 AND value > 100 AND ts - pt < INTERVAL 6 HOUR
"""

ORDERS_WITH_BUYER_SQL = """
SELECT o.seq AS order_seq, o.order_id, o.customer_id, o.total, o.status, b.seq AS buyer_seq, b.name, b.country
FROM shop_orders o ASOF LEFT JOIN buyers b ON o.customer_id = b.id AND o.seq >= b.seq
"""

BUYER_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT id, seq, name, country, postal_code FROM buyers),
p AS (SELECT *, lag({'n': name, 'c': country, 'p': postal_code}) OVER (PARTITION BY id ORDER BY seq) AS o FROM r),
s AS (SELECT * FROM p WHERE o IS NULL OR o IS DISTINCT FROM {'n': name, 'c': country, 'p': postal_code})
SELECT id, seq AS valid_from, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS valid_to, name, country, postal_code FROM s
"""

COUNTRY_TOTAL_HISTORY_SQL = """
WITH m AS (SELECT seq AS s FROM shop_orders UNION SELECT seq FROM buyers),
o AS (SELECT s, order_id, arg_max(customer_id, seq) FILTER (customer_id IS NOT NULL) AS c, arg_max(total, seq) FILTER (total IS NOT NULL) AS t
      FROM m JOIN shop_orders ON seq <= s GROUP BY s, order_id),
b AS (SELECT s, id, arg_max({'c': country}, seq).c AS country FROM m JOIN buyers ON seq <= s GROUP BY s, id),
t AS (SELECT b.s, country, sum(t) AS total FROM o JOIN b ON o.s = b.s AND o.c = b.id WHERE t IS NOT NULL AND country IS NOT NULL GROUP BY b.s, country),
g AS (SELECT k.country, m.s, t.total FROM (SELECT DISTINCT country FROM buyers) k CROSS JOIN m LEFT JOIN t ON t.s = m.s AND t.country = k.country),
h AS (SELECT country, s, total, lag(total) OVER (PARTITION BY country ORDER BY s) AS old FROM g)
SELECT country, s AS seq, CAST(old AS BIGINT) AS old_total, CAST(total AS BIGINT) AS total FROM h WHERE old IS DISTINCT FROM total
"""
