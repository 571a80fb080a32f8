"""Sales-side jobs: priced lines, RFM per customer and data-quality reports.

Every function takes a session and a folder of Parquet tables (``pos.parquet``,
``product.parquet``) and returns a lazy DataFrame. Each ``*_SQL`` constant
states the same result in plain SQL over tables named ``pos`` and ``product``;
the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import pricing, rfm
from tillsight.session import checkpointed
from tillsight.sources.tables import sales_tables

VALUED_SALES_LINES_SQL = """
SELECT p.line_id, p.customer_id, p.product_code, p.quantity, p.purchase_time,
       pr.price, CAST(p.quantity * pr.price AS DECIMAL(25,4)) AS transaction_value
FROM pos p JOIN product pr ON p.product_code = pr.product_code
WHERE p.customer_id IS NOT NULL
"""

PRICE_JOIN_MISSES_SQL = """
SELECT p.line_id, p.customer_id, p.product_code, p.quantity, p.purchase_time,
       CASE WHEN p.product_code IS NULL THEN 'missing code' ELSE 'unknown code' END AS reason
FROM pos p
WHERE p.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product pr WHERE pr.product_code = p.product_code)
"""

# Per-customer aggregates shared by the RFM statements below.
_PAIRS_SQL = """
WITH pairs AS (
  SELECT p.customer_id, p.purchase_time, p.quantity * pr.price AS v
  FROM pos p JOIN product pr ON p.product_code = pr.product_code
  WHERE p.customer_id IS NOT NULL
), agg AS (
  SELECT customer_id, max(purchase_time) AS last_purchase,
         count(DISTINCT purchase_time) AS frequency, sum(v) AS monetary_value
  FROM pairs GROUP BY customer_id
)
"""

_RECENCY_SQL = ("CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_purchase))"
                " / 86400000000.0) AS BIGINT)")

CUSTOMER_LAST_PURCHASE_SQL = _PAIRS_SQL + "SELECT customer_id, last_purchase FROM agg"

PURCHASE_FREQUENCY_SQL = _PAIRS_SQL + (
    "SELECT customer_id, CAST(frequency AS BIGINT) AS frequency FROM agg")

CUSTOMER_MONETARY_VALUE_SQL = _PAIRS_SQL + (
    "SELECT customer_id, CAST(monetary_value AS DECIMAL(35,4)) AS monetary_value FROM agg")

RECENCY_DAYS_SQL = _PAIRS_SQL + (
    f"SELECT customer_id, last_purchase, {_RECENCY_SQL} AS recency_days FROM agg")

RFM_DATASET_SQL = _PAIRS_SQL + f"""
SELECT customer_id, {_RECENCY_SQL} AS recency_days, CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary_value AS DECIMAL(35,4)) AS monetary_value
FROM agg ORDER BY customer_id
"""

RFM_DATASET_DEDUPLICATED_SQL = RFM_DATASET_SQL.replace(
    "FROM pos p JOIN", "FROM (SELECT DISTINCT * FROM pos) p JOIN")

DUPLICATE_CATALOGUE_CODES_SQL = """
SELECT product_code, count(*) AS catalogue_rows, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price
FROM product GROUP BY product_code HAVING count(*) > 1
"""

REPEATED_SALES_LINES_SQL = """
SELECT line_id, count(*) AS copies FROM pos GROUP BY line_id HAVING count(*) > 1
"""

UNPRICED_PRODUCT_CODES_SQL = """
SELECT p.product_code, count(*) AS lines, count(DISTINCT p.customer_id) AS customers
FROM pos p
WHERE p.customer_id IS NOT NULL AND p.product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product pr WHERE pr.product_code = p.product_code)
GROUP BY p.product_code
"""

RFM_ROW_AUDIT_SQL = """
WITH known AS (SELECT * FROM pos WHERE customer_id IS NOT NULL),
pairs AS (
  SELECT k.customer_id, k.purchase_time, k.quantity * pr.price AS v
  FROM known k JOIN product pr ON k.product_code = pr.product_code
),
cust AS (
  SELECT customer_id, count(v) AS values_known, count(purchase_time) AS times_known
  FROM pairs GROUP BY customer_id
)
SELECT
  (SELECT count(*) FROM pos) AS lines,
  (SELECT count(*) FROM pos WHERE customer_id IS NULL) AS anonymous_lines,
  (SELECT count(*) FROM known k WHERE NOT EXISTS
      (SELECT 1 FROM product pr WHERE pr.product_code = k.product_code)) AS unpaired_lines,
  (SELECT count(*) FROM pairs) AS pairs,
  (SELECT count(*) FROM pairs WHERE v IS NULL) AS null_value_pairs,
  (SELECT count(*) FROM cust) AS customers,
  (SELECT count(*) FROM cust WHERE values_known = 0) AS customers_null_monetary,
  (SELECT count(*) FROM cust WHERE times_known = 0) AS customers_null_recency
"""


def valued_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every priced line of a known customer with its price and value."""
    pos, product = sales_tables(spark, folder)
    return pricing.valued_lines(pos, product)


def price_join_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of known customers that find no catalogue row, with the reason.

    These are the lines the RFM job silently loses: a NULL code is a
    'missing code', any other non-matching code an 'unknown code'.
    """
    pos, product = sales_tables(spark, folder)
    misses = pricing.unpaired_lines(pos, product)
    return misses.select(
        "line_id", "customer_id", "product_code", "quantity", "purchase_time",
        F.when(F.col("product_code").isNull(), F.lit("missing code"))
        .otherwise(F.lit("unknown code")).alias("reason"))


def _customer_aggregates(spark: SparkSession, folder: str, with_value: bool) -> DataFrame:
    pos, product = sales_tables(spark, folder)
    columns = ("customer_id", "product_code", "purchase_time") + (
        ("quantity",) if with_value else ())
    valued = pricing.valued_lines(pos, product, columns=columns)
    return rfm.customer_aggregates(valued, value_col="transaction_value" if with_value else None)


def customer_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Latest purchase time per customer among priced lines."""
    return _customer_aggregates(spark, folder, False).select("customer_id", "last_purchase")


def purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchase timestamps per customer among priced lines."""
    return _customer_aggregates(spark, folder, False).select("customer_id", "frequency")


def customer_monetary_value(spark: SparkSession, folder: str) -> DataFrame:
    """Exact money total per customer over priced lines; refunds subtract."""
    return _customer_aggregates(spark, folder, True).select("customer_id", "monetary_value")


def recency_days(spark: SparkSession, folder: str) -> DataFrame:
    """Last priced purchase and whole days from it to the analysis date."""
    aggregates = _customer_aggregates(spark, folder, False)
    return rfm.with_recency(aggregates).select("customer_id", "last_purchase", "recency_days")


def rfm_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table, one row per customer ordered by customer."""
    pos, product = sales_tables(spark, folder)
    return rfm.rfm_dataset(pos, product)


def rfm_dataset_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table counting each resent sales line once.

    Rows sharing a ``line_id`` are exact copies from a resent upload, so one
    of them stands for the line before pricing.
    """
    pos, product = sales_tables(spark, folder)
    lines = (pos.filter(F.col("customer_id").isNotNull())
             .select("line_id", "customer_id", "product_code", "quantity", "purchase_time").distinct())
    return rfm.rfm_dataset(lines, product)


def rfm_approx_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table with an estimated distinct purchase count (about 2 %
    relative error), for sales tables where the exact count's extra shuffle
    by (customer, time) is too costly."""
    pos, product = sales_tables(spark, folder)
    return rfm.rfm_dataset(pos, product, sort=False, approximate_frequency=True)


def duplicate_catalogue_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes listed more than once, which multiply the lines using them."""
    _, product = sales_tables(spark, folder)
    return (product.groupBy("product_code")
            .agg(F.count(F.lit(1)).alias("catalogue_rows"),
                 F.count_distinct("price").alias("distinct_prices"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .filter(F.col("catalogue_rows") > 1))


def repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids delivered more than once by resent uploads."""
    pos, _ = sales_tables(spark, folder)
    return (pos.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def unpriced_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes sold to known customers that match no catalogue entry."""
    pos, product = sales_tables(spark, folder)
    misses = pricing.unpaired_lines(pos.filter(F.col("product_code").isNotNull()), product)
    return misses.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"))


def rfm_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines and customers survive or drop at each RFM step.

    The catalogue is first reduced to one row per code with its row count and
    its count of NULL prices, so every line meets at most one summary row;
    pairs and NULL-valued pairs then follow arithmetically. Lines fold into
    one row per customer (anonymous lines form the NULL group) and a final
    global aggregate adds them up, with partial aggregation at both steps.
    """
    pos, product = sales_tables(spark, folder)
    codes = product.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_prices"))
    codes = pricing.bounded_broadcast(codes)
    lines = pos.select("customer_id", "product_code", "quantity", "purchase_time") \
        .join(codes, "product_code", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    null_pairs = F.when(F.col("quantity").isNull(), rows).otherwise(
        F.coalesce(F.col("null_prices"), F.lit(0)))
    known = F.col("customer_id").isNotNull()
    per_customer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(known & (rows == 0), 1).otherwise(0)).alias("unpaired"),
        F.sum(F.when(known, rows).otherwise(0)).alias("pairs"),
        F.sum(F.when(known, null_pairs).otherwise(0)).alias("null_pairs"),
        F.count(F.when(rows > 0, F.col("purchase_time"))).alias("timed_pairs"))
    has_pair = known & (F.col("pairs") > 0)
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return per_customer.agg(
        total("lines").alias("lines"),
        F.coalesce(F.sum(F.when(~known, F.col("lines"))), F.lit(0)).cast("bigint")
        .alias("anonymous_lines"),
        total("unpaired").alias("unpaired_lines"),
        total("pairs").alias("pairs"),
        total("null_pairs").alias("null_value_pairs"),
        F.count(F.when(has_pair, 1)).alias("customers"),
        F.count(F.when(has_pair & (F.col("pairs") == F.col("null_pairs")), 1))
        .alias("customers_null_monetary"),
        F.count(F.when(has_pair & (F.col("timed_pairs") == 0), 1))
        .alias("customers_null_recency"))


_SCORED = {"recency_days": "recency_score", "frequency": "frequency_score",
           "monetary_value": "monetary_score"}


def _fifth_bounds(values: DataFrame, column: str, worst_first: Column) -> list:
    """The values below which one to four fifths of the rows are worst.

    A global sort numbers the rows; how many rows each partition holds says where
    the four wanted ones lie, so only those and the counts reach the driver.
    """
    ranked = checkpointed(values.filter(F.col(column).isNotNull()).orderBy(worst_first)
                          .select(column, F.monotonically_increasing_id().alias("place")))
    part = F.shiftright("place", 33)
    sizes = ranked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    n, places = sum(r["n"] for r in sizes), []
    for fifth in range(1, 5) if n else ():
        left = -(-fifth * n // 5)
        for r in sizes:
            if left <= r["n"]:
                places.append((r["part"] << 33) + left - 1)
                break
            left -= r["n"]
    found = {r["place"]: r[column] for r in ranked.filter(F.col("place").isin(places)).collect()}
    return [found[p] for p in places]


def rfm_quantile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RFM rows with a score from 1 (worst fifth) to 5 (best fifth) for each value.

    Recent, frequent and valuable customers score high. Equal values score alike,
    and an unknown value has no score.
    """
    pos, product = sales_tables(spark, folder)
    table = checkpointed(rfm.rfm_dataset(pos, product, sort=False))
    for column, score in _SCORED.items():
        low_is_best = column == "recency_days"
        value = F.col(column)
        bounds = _fifth_bounds(table, column, value.desc() if low_is_best else value.asc())
        passed = F.lit(1)
        for b in bounds:
            passed = passed + F.when(value < F.lit(b) if low_is_best else value > F.lit(b), 1).otherwise(0)
        table = table.withColumn(score, F.when(value.isNotNull(), passed).cast("int"))
    return table


RFM_QUANTILE_SCORES_SQL = f"""
WITH r AS ({RFM_DATASET_SQL.strip().rstrip(";")})
SELECT customer_id, recency_days, frequency, monetary_value,
  CASE WHEN recency_days IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1)
    // count(recency_days) OVER () END AS recency_score,
  CASE WHEN frequency IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY frequency NULLS LAST) - 1)
    // count(frequency) OVER () END AS frequency_score,
  CASE WHEN monetary_value IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY monetary_value NULLS LAST) - 1)
    // count(monetary_value) OVER () END AS monetary_score
FROM r
"""
