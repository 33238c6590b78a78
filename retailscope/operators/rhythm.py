"""Purchase rhythm of each customer: spend, activity span, gaps and churn.

Gaps are taken between consecutive purchase lines in time order. Lines that
share a timestamp are interchangeable, so the gap multiset of a customer is
fully described by its distinct purchase times and their line counts: each
time with c lines contributes c - 1 zero gaps and one gap to the previous
time. The jobs therefore work on ``purchase_times`` (one row per customer and
distinct timestamp), never on a per-customer list of lines.

Skew: ordering a customer's times needs a window. The window is partitioned
by (customer, calendar month) so that one very active customer is split over
many tasks; the first time of each month takes its predecessor from a small
per-(customer, month) table whose size is bounded by the months covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.config import DEFAULT, Params
from retailscope.operators.consumers import CONSUMER_VIEWS
from retailscope.operators.sqltext import with_views
from retailscope.functions.expressions import (
    SECONDS_PER_DAY,
    churn_label,
    epoch_seconds,
    floor_div,
    gap_divisor,
    month_index,
    seconds_to_days,
)


def purchase_times(partials: DataFrame) -> DataFrame:
    """Distinct purchase timestamps per customer with their line count ``c``."""
    return partials.groupBy("CustomerID", "TransactionDate").agg(
        F.sum("lines").alias("c")
    )


def time_gaps(times: DataFrame) -> DataFrame:
    """Adds ``sec`` (whole seconds) and ``gap_s``: seconds since the previous distinct time.

    ``gap_s`` is null for the customer's first time. The ordering window is
    split by month; the month boundary is bridged with the previous month's
    last time, taken from a per-(customer, month) aggregate.
    """
    n_parts = int(times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # An explicit partition count keeps the months of one customer spread
    # over all tasks; adaptive coalescing would merge small partitions and
    # serialise the sort that this window needs.
    t = times.withColumns(
        {"sec": epoch_seconds("TransactionDate"), "bucket": month_index("TransactionDate")}
    ).repartition(n_parts, "CustomerID", "bucket")
    within = Window.partitionBy("CustomerID", "bucket").orderBy("TransactionDate")
    t = t.withColumn("prev_sec", F.lag("sec").over(within))
    last_of_bucket = t.groupBy("CustomerID", "bucket").agg(F.max("sec").alias("bucket_last"))
    across = Window.partitionBy("CustomerID").orderBy("bucket")
    bridges = last_of_bucket.select(
        "CustomerID", "bucket", F.lag("bucket_last").over(across).alias("prev_bucket_last")
    )
    return (
        t.join(bridges, ["CustomerID", "bucket"])
        .withColumn("gap_s", F.col("sec") - F.coalesce("prev_sec", "prev_bucket_last"))
        .drop("prev_sec", "prev_bucket_last", "bucket")
    )


def _gap_entries(gaps: DataFrame) -> DataFrame:
    """Weighted gap multiset: (gap to previous time, weight 1) and, for repeated times only, (gap 0, weight c - 1)."""
    zero = F.struct(
        F.lit(0).cast("long").alias("g"),
        (F.col("c") - 1).cast("long").alias("w"),
        F.lit(0).alias("is_time"),
    )
    inter = F.struct(
        F.col("gap_s").alias("g"),
        F.when(F.col("gap_s").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("w"),
        F.lit(1).alias("is_time"),
    )
    entries = F.when(F.col("c") > 1, F.array(inter, zero)).otherwise(F.array(inter))
    return gaps.select("CustomerID", "TransactionDate", "sec", "c", F.inline(entries))


def rhythm_stats(times: DataFrame) -> DataFrame:
    """Per customer: times, span and gap statistics in whole seconds.

    Columns: CustomerID, number_of_days (distinct timestamps), lines,
    first_day, last_day, first_sec, last_sec, median_gap_s (exact, mean of the
    middle pair), max_gap_s, min_gap_s, and median_distinct_gap_s, the exact
    median of the gaps between distinct times only. All gap values are 0 for
    a single line.
    The exact median keeps one counter per distinct gap value, merged across
    tasks, so a customer with many lines costs its distinct gaps, not its lines.
    """
    e = _gap_entries(time_gaps(times))
    g = F.when(F.col("w") > 0, F.col("g"))
    between_times = F.when((F.col("is_time") == 1) & (F.col("w") > 0), F.col("g"))
    return e.groupBy("CustomerID").agg(
        F.sum("is_time").cast("long").alias("number_of_days"),
        F.sum(F.col("c") * F.col("is_time")).cast("long").alias("lines"),
        F.min("TransactionDate").alias("first_day"),
        F.max("TransactionDate").alias("last_day"),
        F.min("sec").alias("first_sec"),
        F.max("sec").alias("last_sec"),
        F.coalesce(F.percentile(g, 0.5, F.col("w")), F.lit(0.0)).alias("median_gap_s"),
        F.coalesce(F.max(g), F.lit(0)).alias("max_gap_s"),
        F.coalesce(F.min(g), F.lit(0)).alias("min_gap_s"),
        F.coalesce(F.median(between_times), F.lit(0.0)).alias("median_distinct_gap_s"),
    )


def spend_totals(partials: DataFrame) -> DataFrame:
    """Per customer: revenue, lines, discounts and distinct baskets."""
    return partials.groupBy("CustomerID").agg(
        F.sum("price").cast("double").alias("total_price"),
        (F.sum("price").cast("double") / F.sum("lines")).alias("price_per_transaction"),
        F.sum("lines").alias("number_transactions"),
        F.sum("discount").cast("double").alias("total_discount"),
        F.sum("discounted_lines").cast("long").alias("number_discounts"),
        F.count_distinct("TransactionID").alias("unique_transactions"),
    )


def activity_spans(times: DataFrame) -> DataFrame:
    """Per customer: number of distinct times, first and last one. Needs no ordering of the times."""
    spans = times.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("number_of_days"),
        F.min("TransactionDate").alias("first_day"),
        F.max("TransactionDate").alias("last_day"),
    )
    return spans.withColumns(
        {"first_sec": epoch_seconds("first_day"), "last_sec": epoch_seconds("last_day")}
    )


def usual_gap(spans: DataFrame) -> DataFrame:
    """Adds the active period and the usual gap, from the span and the number of distinct times.

    avg_days_between = period / max(n - 1, 1) - 1 day, floored to a second;
    its exact value is kept as the fraction avg_gap_num / avg_gap_den seconds
    for the churn test.
    """
    span = F.col("last_sec") - F.col("first_sec")
    k = gap_divisor("number_of_days")
    num = span + F.lit(SECONDS_PER_DAY) - k * F.lit(SECONDS_PER_DAY)
    return spans.withColumns(
        {
            "period_days": seconds_to_days(span + F.lit(SECONDS_PER_DAY)),
            "avg_gap_num": num,
            "avg_gap_den": k,
            "avg_days_between": seconds_to_days(floor_div(num, k)),
        }
    )


def rhythm_features(stats: DataFrame) -> DataFrame:
    """Day-based rhythm columns from ``rhythm_stats`` (needs no as-of date)."""
    return usual_gap(stats).withColumns(
        {
            "median_days_between": seconds_to_days(F.floor("median_gap_s")),
            "max_days_between": seconds_to_days("max_gap_s"),
            "min_days_between": seconds_to_days("min_gap_s"),
        }
    )


def as_of_date(customer_rows: DataFrame) -> DataFrame:
    """One row: the latest purchase time over the given customers (their last_day)."""
    return customer_rows.agg(
        F.max("last_day").alias("as_of_date"), F.max("last_sec").alias("as_of_sec")
    )


def with_recency(customer_rows: DataFrame, as_of: DataFrame) -> DataFrame:
    """Adds since_last / since_first (days) and their seconds against the one-row as-of date.

    The as-of table has exactly one row, so broadcasting it is bounded.
    """
    return (
        customer_rows.crossJoin(F.broadcast(as_of.select("as_of_sec")))
        .withColumns(
            {
                "since_last_s": F.col("as_of_sec") - F.col("last_sec"),
                "since_first_s": F.col("as_of_sec") - F.col("first_sec"),
            }
        )
        .withColumns(
            {
                "since_last": seconds_to_days("since_last_s"),
                "since_first": seconds_to_days("since_first_s"),
            }
        )
        .drop("as_of_sec")
    )


def with_churn(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Adds ``churned`` from the usual gap, the days since last purchase and the grace rule."""
    return rows.withColumn(
        "churned",
        churn_label(
            params.churn_factor,
            params.grace_days,
            F.col("avg_gap_num"),
            F.col("avg_gap_den"),
            F.col("since_last_s"),
            F.col("number_of_days"),
        ),
    )


def with_activity_rates(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "transactions_over_time": F.col("number_transactions") / F.col("period_days"),
            "revenue_over_time": F.col("total_price") / F.col("period_days"),
        }
    )


def median_rule_label(rows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Churn label on the median gap between distinct purchase times.

    ``rows`` carries median_distinct_gap_s, since_last_s and number_of_days.
    The median is a whole or half second, so 2 * median is integral and the
    test factor * median < since_last is exact.
    """
    twice_median = F.round(F.col("median_distinct_gap_s") * 2).cast("long")
    return rows.withColumn(
        "churned",
        churn_label(
            params.churn_factor,
            params.grace_days,
            twice_median,
            F.lit(2).cast("long"),
            F.col("since_last_s"),
            F.col("number_of_days"),
        ),
    ).withColumn("median_gap_days", seconds_to_days("median_distinct_gap_s"))


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Each row repeated ``count_col`` times (0 gives none), spread over tasks.

    Rows with at most ``chunk`` copies are expanded where they are. A row
    that stands for more (one timestamp of a very active customer) is first
    cut into chunks of at most ``chunk`` copies, and only those chunk rows are
    redistributed before expansion, so no task expands more than its share of
    one huge count and the common rows are not shuffled at all.
    """
    n = F.col(count_col)
    small = df.filter((n > 0) & (n <= chunk)).withColumn("_copies", n.cast("long"))
    large = df.filter(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), floor_div(n - 1, F.lit(chunk))))
    )
    large = (
        large.withColumn(
            "_copies", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
        )
        .repartition(*[c for c in ("CustomerID", "_chunk") if c in large.columns])
        .drop("_chunk")
    )
    both = small.unionByName(large)
    return both.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    ).drop("_copies", "_copy")


def purchase_gaps(times: DataFrame) -> DataFrame:
    """One row per purchase line: CustomerID, TransactionDate and days since the previous line.

    A time with c lines yields one row with the gap to the previous time (null
    for the first) and c - 1 rows with gap 0.
    """
    gaps = time_gaps(times)
    firsts = gaps.select(
        "CustomerID", "TransactionDate", seconds_to_days("gap_s").alias("gap_days")
    )
    repeats = replicate_rows(
        gaps.select("CustomerID", "TransactionDate", (F.col("c") - 1).alias("n")), "n"
    ).select("CustomerID", "TransactionDate", F.lit(0.0).alias("gap_days"))
    return firsts.unionByName(repeats)


# Reference SQL (DuckDB), written over the consumer lines directly: a
# line-level window per customer, as a second implementation of the above.
LINE_GAPS_VIEW = (
    "line_gaps",
    """
SELECT CustomerID, TransactionDate, epoch_us(TransactionDate) // 1000000 AS sec,
       epoch_us(TransactionDate) // 1000000
         - lag(epoch_us(TransactionDate) // 1000000)
             OVER (PARTITION BY CustomerID ORDER BY TransactionDate) AS gap_s
FROM consumer_lines
""",
)
GAP_STATS_VIEW = (
    "gap_stats",
    """
SELECT CustomerID,
       floor(COALESCE(median(gap_s), 0)) / 86400.0 AS median_days_between,
       COALESCE(max(gap_s), 0) / 86400.0 AS max_days_between,
       COALESCE(min(gap_s), 0) / 86400.0 AS min_days_between
FROM line_gaps GROUP BY CustomerID
""",
)
CONSUMER_STATS_VIEW = (
    "consumer_stats",
    """
SELECT CustomerID,
       CAST(sum(CAST(ProductPrice AS DECIMAL(38, 10))) AS DOUBLE) AS total_price,
       CAST(sum(CAST(ProductPrice AS DECIMAL(38, 10))) AS DOUBLE) / count(*)
         AS price_per_transaction,
       count(*) AS number_transactions,
       count(DISTINCT TransactionDate) AS number_of_days,
       count(DISTINCT TransactionID) AS unique_transactions,
       CAST(sum(CAST(Discount AS DECIMAL(38, 10))) AS DOUBLE) AS total_discount,
       count(*) FILTER (WHERE Discount <> 0) AS number_discounts,
       min(TransactionDate) AS first_day, max(TransactionDate) AS last_day,
       min(epoch_us(TransactionDate) // 1000000) AS first_sec,
       max(epoch_us(TransactionDate) // 1000000) AS last_sec
FROM consumer_lines GROUP BY CustomerID
""",
)
AS_OF_VIEW = (
    "as_of",
    """
SELECT max(TransactionDate) AS as_of_date,
       max(epoch_us(TransactionDate) // 1000000) AS as_of_sec
FROM consumer_lines
""",
)
CONSUMER_RHYTHM_VIEW = (
    "consumer_rhythm",
    """
SELECT s.*,
       (last_sec - first_sec + 86400) / 86400.0 AS period_days,
       (last_sec - first_sec + 86400) / 86400.0 / greatest(number_of_days - 1, 1) - 1
         AS avg_exact,
       floor((last_sec - first_sec + 86400 - greatest(number_of_days - 1, 1) * 86400)
             / greatest(number_of_days - 1, 1)) / 86400.0 AS avg_days_between,
       (a.as_of_sec - last_sec) / 86400.0 AS since_last,
       (a.as_of_sec - first_sec) / 86400.0 AS since_first,
       number_transactions / ((last_sec - first_sec + 86400) / 86400.0)
         AS transactions_over_time,
       total_price / ((last_sec - first_sec + 86400) / 86400.0) AS revenue_over_time
FROM consumer_stats s CROSS JOIN as_of a
""",
)
CHURN_LABELS_VIEW = (
    "churn_labels",
    """
SELECT CustomerID,
       CASE WHEN since_last < 60 AND number_of_days = 1 THEN 'not_churned'
            WHEN 1.5 * avg_exact < since_last THEN 'churned'
            ELSE 'not_churned' END AS churned
FROM consumer_rhythm
""",
)
DISTINCT_TIME_GAPS_VIEW = (
    "distinct_time_gaps",
    """
SELECT CustomerID,
       sec - lag(sec) OVER (PARTITION BY CustomerID ORDER BY TransactionDate) AS gap_s
FROM (SELECT DISTINCT CustomerID, TransactionDate,
             epoch_us(TransactionDate) // 1000000 AS sec FROM consumer_lines) AS d
""",
)

RHYTHM_VIEWS = CONSUMER_VIEWS + [
    LINE_GAPS_VIEW,
    GAP_STATS_VIEW,
    CONSUMER_STATS_VIEW,
    AS_OF_VIEW,
    CONSUMER_RHYTHM_VIEW,
    CHURN_LABELS_VIEW,
]

AS_OF_DATE_SQL = with_views(RHYTHM_VIEWS, "SELECT as_of_date FROM as_of")
PURCHASE_GAPS_SQL = with_views(
    RHYTHM_VIEWS, "SELECT CustomerID, TransactionDate, gap_s / 86400.0 AS gap_days FROM line_gaps"
)
GAP_STATS_SQL = with_views(RHYTHM_VIEWS, "SELECT * FROM gap_stats")
SPEND_STATS_SQL = with_views(
    RHYTHM_VIEWS,
    "SELECT CustomerID, total_price, price_per_transaction, number_transactions FROM consumer_stats",
)
ACTIVITY_SPAN_SQL = with_views(
    RHYTHM_VIEWS, "SELECT CustomerID, first_day, last_day, period_days FROM consumer_rhythm"
)
DISTINCT_COUNTS_SQL = with_views(
    RHYTHM_VIEWS, "SELECT CustomerID, number_of_days, unique_transactions FROM consumer_stats"
)
DISCOUNT_STATS_SQL = with_views(
    RHYTHM_VIEWS, "SELECT CustomerID, total_discount, number_discounts FROM consumer_stats"
)
AVERAGE_GAP_SQL = with_views(
    RHYTHM_VIEWS, "SELECT CustomerID, avg_days_between FROM consumer_rhythm"
)
RECENCY_TENURE_SQL = with_views(
    RHYTHM_VIEWS, "SELECT CustomerID, since_last, since_first FROM consumer_rhythm"
)
ACTIVITY_RATES_SQL = with_views(
    RHYTHM_VIEWS,
    "SELECT CustomerID, transactions_over_time, revenue_over_time FROM consumer_rhythm",
)
CHURN_LABELS_SQL = with_views(RHYTHM_VIEWS, "SELECT * FROM churn_labels")
CHURN_LABELS_MEDIAN_RULE_SQL = with_views(
    RHYTHM_VIEWS + [DISTINCT_TIME_GAPS_VIEW],
    """
SELECT r.CustomerID, COALESCE(m.med, 0) / 86400.0 AS median_gap_days,
       CASE WHEN r.since_last < 60 AND r.number_of_days = 1 THEN 'not_churned'
            WHEN 1.5 * COALESCE(m.med, 0) / 86400.0 < r.since_last THEN 'churned'
            ELSE 'not_churned' END AS churned
FROM consumer_rhythm r
LEFT JOIN (SELECT CustomerID, median(gap_s) AS med FROM distinct_time_gaps
           GROUP BY CustomerID) AS m USING (CustomerID)
""",
)
