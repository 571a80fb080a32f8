"""Customers over time and by what they buy: monthly RFM history, cohorts, sales by
segment and category, products bought together, and keying errors.

Every job first reduces the sales lines to one row per customer and month (or
category, or purchase). Windows and joins then work on those rows, so that a house card
with a tenth of all lines is as small as any other customer. Each ``*_SQL`` constant
states the same result in plain SQL over the tables; the tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.scalars import whole_days_between
from tillsight.operators import pricing
from tillsight.plans.jobs import sales_segments_fixed_start
from tillsight.session import checkpointed
from tillsight.sources.tables import sales_tables, table_path

_LINES = ("customer_id", "product_code", "quantity", "purchase_time")
MONEY = "decimal(35,4)"

_PAIRS_SQL = """pairs AS (
  SELECT p.customer_id, p.purchase_time, pr.category, p.quantity * pr.price AS v
  FROM pos p JOIN product pr ON p.product_code = pr.product_code WHERE p.customer_id IS NOT NULL)
"""


def _valued(spark: SparkSession, folder: str, details: tuple[str, ...] = ()) -> DataFrame:
    pos, product = sales_tables(spark, folder)
    return pricing.valued_lines(pos, product, columns=_LINES, details=details)


def _time(date: str) -> Column:
    return F.lit(date).cast("timestamp_ntz")


def _months(first: Column, last: Column) -> Column:
    """First days of the months from ``first`` to ``last``, one row each."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def rfm_monthly_history(spark: SparkSession, folder: str, first: str = "2023-02-01",
                        last: str = "2025-01-01") -> DataFrame:
    """The RFM values of every customer as of the start of each month.

    Lines are reduced to customers and months once. Purchase times of different months
    differ, so the counts, sums and latest times of the months add up to those of any
    date; each row then stands for all dates until the customer's next active month.
    """
    start = F.greatest(F.add_months(F.trunc("purchase_time", "month"), 1), F.lit(first).cast("date"))
    monthly = (_valued(spark, folder).filter(F.col("purchase_time") < _time(last))
               .groupBy("customer_id", start.alias("since"))
               .agg(F.max("purchase_time").alias("latest"), F.count_distinct("purchase_time").alias("purchases"),
                    F.sum("transaction_value").alias("spent")))
    order = Window.partitionBy("customer_id").orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("since").over(order), -1), F.lit(last).cast("date"))
    states = monthly.select(
        "customer_id", "since", until.alias("until"), F.max("latest").over(so_far).alias("latest"),
        F.sum("purchases").over(so_far).alias("frequency"), F.sum("spent").over(so_far).cast(MONEY).alias("monetary_value"))
    return (states.withColumn("analysis_date", _months(F.col("since"), F.col("until")))
            .select("analysis_date", "customer_id",
                    whole_days_between("latest", F.col("analysis_date").cast("timestamp_ntz")).alias("recency_days"),
                    "frequency", "monetary_value"))


RFM_MONTHLY_HISTORY_SQL = f"""
WITH {_PAIRS_SQL}, dates AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS d)
SELECT CAST(d AS DATE), customer_id,
       CAST(floor((epoch_us(d) - epoch_us(max(purchase_time))) / 86400000000.0) AS BIGINT),
       count(DISTINCT purchase_time), CAST(sum(v) AS DECIMAL(35,4))
FROM pairs JOIN dates ON purchase_time < d GROUP BY d, customer_id
"""


def segment_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, purchases and money per segment name and product category. A purchase
    with several categories counts in each."""
    own = (_valued(spark, folder, details=("category",)).groupBy("customer_id", "category")
           .agg(F.count_distinct("purchase_time").alias("purchases"), F.sum("transaction_value").alias("spent")))
    names = sales_segments_fixed_start(spark, folder).select("customer_id", "description")
    return (own.join(names, "customer_id").groupBy("description", "category")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("purchases").alias("purchases"),
                 F.sum("spent").cast(MONEY).alias("monetary_value")))


def cohort_retention(spark: SparkSession, folder: str, first: str = "2023-01-01",
                     end: str = "2025-01-01") -> DataFrame:
    """For the customers won in each month: how many buy in each later month, and what
    they spend. Months without purchases are listed too. Purchases before ``first`` come
    from tills that lost their clock and are left out."""
    month = F.trunc("purchase_time", "month")
    sales = _valued(spark, folder).filter((F.col("purchase_time") >= _time(first)) & (F.col("purchase_time") < _time(end)))
    active = (sales.groupBy("customer_id", month.alias("month")).agg(F.sum("transaction_value").alias("spent"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    counts = active.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent"))
    # In its own month every customer of a cohort is active.
    grid = (counts.filter("month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
            .withColumn("month", _months(F.col("cohort_month"), F.add_months(F.lit(end).cast("date"), -1))))
    return (grid.join(counts, ["cohort_month", "month"], "left")
            .select("cohort_month", "month", "cohort_customers",
                    F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
                    F.coalesce("spent", F.lit(0)).cast(MONEY).alias("monetary_value")))


COHORT_RETENTION_SQL = f"""
WITH {_PAIRS_SQL}, s AS (
  SELECT customer_id, v, CAST(date_trunc('month', purchase_time) AS DATE) AS m,
         min(CAST(date_trunc('month', purchase_time) AS DATE)) OVER (PARTITION BY customer_id) AS c
  FROM pairs WHERE purchase_time >= TIMESTAMP '2023-01-01' AND purchase_time < TIMESTAMP '2025-01-01'),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
cohorts AS (SELECT c, count(DISTINCT customer_id) AS n FROM s GROUP BY c)
SELECT cohorts.c, months.m, n, count(DISTINCT s.customer_id), CAST(coalesce(sum(v), 0) AS DECIMAL(35,4))
FROM cohorts JOIN months ON months.m >= cohorts.c LEFT JOIN s ON s.c = cohorts.c AND s.m = months.m
GROUP BY cohorts.c, months.m, n
"""


def sales_by_segment_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of each segment, every purchase under the name its customer had at
    that time: the latest run not after it, null before the customer's first.

    The few run times cut time into spans. Sales are reduced to customers, months and
    spans, and each stored name covers the spans up to the customer's next run, so both
    sides meet on an equal customer and span.
    """
    runs = spark.read.parquet(table_path(folder, "segment_runs"))
    times = [r[0] for r in runs.select("run_at").distinct().orderBy("run_at").collect()]  # one per run ever made

    def span(moment: str) -> Column:
        return reduce(lambda n, t: n + (F.col(moment) >= F.lit(t).cast("timestamp_ntz")).cast("int"), times, F.lit(0))

    best = Window.partitionBy("customer_id", "run_at").orderBy(F.desc("frequency"), F.desc("monetary_value"), "description")
    named = (runs.withColumn("place", F.row_number().over(best)).filter("place = 1")
             .select("customer_id", "description", span("run_at").alias("span")))
    after = F.coalesce(F.lead("span").over(Window.partitionBy("customer_id").orderBy("span")) - 1, F.lit(len(times)))
    names = named.withColumn("last", after).select("customer_id", "description",
                                                   F.explode(F.sequence("span", "last")).alias("span"))
    sales = (_valued(spark, folder).filter(F.col("purchase_time").isNotNull())
             .groupBy("customer_id", F.trunc("purchase_time", "month").alias("month"), span("purchase_time").alias("span"))
             .agg(F.count_distinct("purchase_time").alias("purchases"), F.sum("transaction_value").alias("spent")))
    return (sales.join(names, ["customer_id", "span"], "left").groupBy("month", "description")
            .agg(F.count_distinct("customer_id").alias("customers"), F.sum("purchases").alias("purchases"),
                 F.sum("spent").cast(MONEY).alias("monetary_value")))


SALES_BY_SEGMENT_AT_PURCHASE_SQL = f"""
WITH {_PAIRS_SQL}, r AS (
  SELECT * FROM segment_runs QUALIFY row_number() OVER (PARTITION BY customer_id, run_at
    ORDER BY frequency DESC, monetary_value DESC, description) = 1)
SELECT CAST(date_trunc('month', purchase_time) AS DATE), r.description, count(DISTINCT pairs.customer_id),
       count(DISTINCT (pairs.customer_id, purchase_time)), CAST(sum(v) AS DECIMAL(35,4))
FROM pairs ASOF LEFT JOIN r ON pairs.customer_id = r.customer_id AND pairs.purchase_time >= r.run_at
WHERE purchase_time IS NOT NULL GROUP BY 1, 2
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same purchase, with their lift: how much more often than
    by chance. Refunds and codes that the catalogue lacks play no part.

    A purchase becomes one sorted list of different codes, from which its pairs are
    read off, so the lines are shuffled once and never joined with themselves.
    """
    pos, product = sales_tables(spark, folder)
    sold = pos.filter("customer_id IS NOT NULL AND purchase_time IS NOT NULL AND quantity > 0").select(*_LINES)
    listed = pricing.bounded_broadcast(product.select("product_code").distinct())
    baskets = checkpointed(sold.join(listed, "product_code", "left_semi").groupBy("customer_id", "purchase_time")
                           .agg(F.sort_array(F.collect_set("product_code")).alias("codes")))
    single = baskets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select("codes", F.posexplode("codes").alias("i", "product_a"))
             .select("product_a", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("purchases_together")))
    a = single.select(F.col("code").alias("product_a"), F.col("n").alias("purchases_a"))
    b = single.select(F.col("code").alias("product_b"), F.col("n").alias("purchases_b"))
    purchases = F.lit(baskets.count()).cast("double")
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "purchases_together", "purchases_a", "purchases_b",
                    (F.col("purchases_together") * purchases / (F.col("purchases_a").cast("double") * F.col("purchases_b")))
                    .alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT customer_id, purchase_time, product_code AS c FROM pos
  WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL AND quantity > 0
    AND product_code IN (SELECT product_code FROM product)),
s AS (SELECT c, count(*) AS n FROM b GROUP BY c),
t AS (SELECT count(DISTINCT (customer_id, purchase_time)) AS n FROM b)
SELECT x.c, y.c, count(*), sx.n, sy.n, count(*) * (SELECT n FROM t) / (CAST(sx.n AS DOUBLE) * sy.n)
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.purchase_time = y.purchase_time AND x.c < y.c
JOIN s sx ON sx.c = x.c JOIN s sy ON sy.c = y.c GROUP BY x.c, y.c, sx.n, sy.n
"""


def typical_quantities(pos: DataFrame) -> DataFrame:
    """The lower median of each product's quantities above zero, every line once.

    Lines are counted per product and quantity first, so the running count that finds
    the middle passes over different quantities, not over lines.
    """
    lines = pos.filter("product_code IS NOT NULL AND quantity > 0").select("line_id", "product_code", "quantity").distinct()
    counts = lines.groupBy("product_code", "quantity").agg(F.count(F.lit(1)).alias("n"))
    code = Window.partitionBy("product_code")
    up_to = F.sum("n").over(code.orderBy("quantity").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counts.select("product_code", "quantity", (2 * up_to >= F.sum("n").over(code)).alias("enough"))
            .filter("enough").groupBy("product_code").agg(F.min("quantity").alias("typical_quantity")))


def with_suspicion(pos: DataFrame, times: int = 100) -> DataFrame:
    """Every sales row with its product's typical quantity, null if unknown, and whether
    its own quantity, sign ignored, is at least ``times`` as large."""
    typical = pricing.bounded_broadcast(typical_quantities(pos))
    suspect = F.coalesce(F.abs("quantity") >= times * F.col("typical_quantity"), F.lit(False))
    return pos.join(typical, "product_code", "left").select(*pos.columns, "typical_quantity", suspect.alias("suspect"))


def set_keying_errors_aside(pos: DataFrame, quarantine: str, clean: str) -> None:
    """Write the rows of suspect lines to the folder ``quarantine`` and all others to
    ``clean``, which the RFM job can read in place of the sales. Rows stay unchanged."""
    marked = with_suspicion(pos)
    marked.filter("suspect").select(*pos.columns).write.parquet(quarantine)
    marked.filter("NOT suspect").select(*pos.columns).write.parquet(clean)


def quarantine_keying_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose quantity is a likely keying error, each once."""
    pos, _ = sales_tables(spark, folder)
    return (with_suspicion(pos).filter("suspect")
            .select("line_id", "customer_id", "product_code", "quantity", "purchase_time", "typical_quantity").distinct())


QUARANTINE_KEYING_ERRORS_SQL = """
WITH l AS (SELECT DISTINCT line_id, customer_id, product_code, quantity, purchase_time FROM pos),
t AS (SELECT product_code, quantile_disc(quantity, 0.5) AS q FROM l
      WHERE quantity > 0 AND product_code IS NOT NULL GROUP BY product_code)
SELECT l.line_id, l.customer_id, l.product_code, l.quantity, l.purchase_time, t.q
FROM l JOIN t ON t.product_code = l.product_code WHERE abs(l.quantity) >= 100 * t.q
"""
