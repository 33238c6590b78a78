"""The customer feature job: one row per consumer.

Plan shape: the raw lines are scanned once per distinct shuffle key and
reduced to per-basket partials; everything else is per-customer. Spend,
rhythm and yearly means are three aggregations of the same partials (Spark
reuses the partials' exchange), joined on CustomerID with matching hash
partitioning. The as-of date and tier cutoffs are one-row tables joined by
broadcast. The favourite profile comes from (customer, product) quantities.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.config import DEFAULT, Params
from retailscope.functions.expressions import money
from retailscope.operators import affinity, cleaning, consumers, ranking, rhythm
from retailscope.operators.sqltext import with_views
from retailscope.sources import storage

FEATURE_COLUMNS = [
    "CustomerID",
    "total_price",
    "price_per_transaction",
    "number_transactions",
    "number_of_days",
    "median_days_between",
    "max_days_between",
    "min_days_between",
    "unique_transactions",
    "total_discount",
    "number_discounts",
    "avg_days_between",
    "since_last",
    "since_first",
    "transactions_over_time",
    "revenue_over_time",
    "ProductPrice_yearly_mean",
    "Quantity_yearly_mean",
    "distance",
    "age",
    "is_male",
    "customer_rank",
    "churned",
    "most_purchased_season",
    "most_purchased_product_type",
    "most_Brand_premium",
    "most_Brand_internal",
    "most_purchased_colection",
    "count_idxmax",
]


@dataclass
class CustomerModel:
    """Lazily built intermediate tables of the feature job.

    Each property is a DataFrame definition. Some intermediate tables are read
    by several branches of the job, so they are staged (written once as
    parquet under the checkpoint folder) when first needed: the per-basket
    partials, the yearly means and the per-consumer rows. Everything else runs lazily.
    Inputs are either raw tables or already cleaned ones (``given_clean*``,
    as written by the cleaning stage). ``partials`` / ``quantities`` and the
    finished ``consumer_rows`` / ``favourites`` may be given directly:
    incremental and streaming updates maintain them.
    ``stage=False`` keeps every table lazy (one plan, recomputed per branch).
    ``distinct_gap_median=False`` leaves out the median gap between distinct
    times, which only the median churn rule reads.
    """

    raw_lines: DataFrame | None = None
    raw_products: DataFrame | None = None
    raw_customers: DataFrame | None = None
    params: Params = DEFAULT
    given_partials: DataFrame | None = None
    given_quantities: DataFrame | None = None
    given_consumer_rows: DataFrame | None = None
    given_favourites: DataFrame | None = None
    given_clean: DataFrame | None = None
    given_clean_products: DataFrame | None = None
    given_clean_customers: DataFrame | None = None
    stage: bool = True
    distinct_gap_median: bool = True
    staged_paths: list[str] = field(default_factory=list)

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        return storage.stage_table(df, name, self.staged_paths) if self.stage else df

    def release(self) -> None:
        """Delete the tables this model staged; call once its results are written."""
        storage.remove_created(self.raw_session(), self.staged_paths)

    def raw_session(self):
        for df in (self.raw_lines, self.given_partials, self.given_clean, self.given_consumer_rows):
            if df is not None:
                return df.sparkSession
        raise ValueError("the model has no input table")

    def until(self, cutoff: Column) -> CustomerModel:
        """The model as of ``cutoff``: its lines dated up to then. The table of baskets is shared, not built again."""
        dated = F.col("TransactionDate") <= cutoff
        earlier = CustomerModel(
            self.raw_lines.filter(dated), self.raw_products, self.raw_customers, self.params,
            stage=self.stage, distinct_gap_median=self.distinct_gap_median,
        )
        earlier.partials = self.partials.filter(dated)
        return earlier

    @cached_property
    def clean(self) -> DataFrame:
        if self.given_clean is not None:
            return self.given_clean
        return cleaning.clean_transactions(self.raw_lines)

    @cached_property
    def purchases(self) -> DataFrame:
        return consumers.purchases_only(self.clean)

    @cached_property
    def partials(self) -> DataFrame:
        if self.given_partials is not None:
            return self._staged(self.given_partials, "basket-partials")
        return self._staged(consumers.basket_partials(self.purchases), "basket-partials")

    @cached_property
    def yearly(self) -> DataFrame:
        if self.stage or self.given_partials is not None:
            return consumers.yearly_totals(self.partials)
        # A single reader sums the lines themselves; no table of baskets is needed.
        return consumers.yearly_totals(
            self.purchases.select(
                "CustomerID",
                "TransactionDate",
                money("ProductPrice").alias("price"),
                F.col("Quantity").alias("quantity"),
            )
        )

    @cached_property
    def means(self) -> DataFrame:
        return self._staged(consumers.yearly_means(self.yearly), "yearly-means")

    @cached_property
    def consumer_ids(self) -> DataFrame:
        return consumers.consumer_ids(self.means, self.params)

    @cached_property
    def business_ids(self) -> DataFrame:
        return consumers.business_buyers(self.means, self.params).select("CustomerID")

    @cached_property
    def times(self) -> DataFrame:
        return rhythm.purchase_times(self.partials)

    @cached_property
    def consumer_times(self) -> DataFrame:
        """Purchase times of consumers: all times but those of the other buyers.

        The others are few, so Spark normally broadcasts them by their written
        size and the times stay where they are.
        """
        is_consumer = F.coalesce(consumers.is_consumer(self.params), F.lit(False))
        others = self._staged(self.means.filter(~is_consumer).select("CustomerID"), "other-buyers")
        return self.times.join(others, "CustomerID", "left_anti")

    @cached_property
    def consumer_rows(self) -> DataFrame:
        """Consumers with spend, rhythm and yearly means.

        Business buyers, whose histories are the longest, are left out before
        gaps are ordered.
        """
        if self.given_consumer_rows is not None:
            return self.given_consumer_rows
        stats = rhythm.rhythm_stats(self.consumer_times).drop("lines")
        if not self.distinct_gap_median:
            stats = stats.drop("median_distinct_gap_s")
        rows = self.consumer_spend.join(stats, "CustomerID")
        return self._staged(rhythm.rhythm_features(rows), "consumer-rows")

    @cached_property
    def spans(self) -> DataFrame:
        """Consumers with their first and last purchase and usual gap (no ordering of purchases)."""
        spans = rhythm.activity_spans(self.times).join(self.consumer_ids, "CustomerID", "left_semi")
        return rhythm.usual_gap(spans)

    @cached_property
    def as_of(self) -> DataFrame:
        return rhythm.as_of_date(self.spans)

    @cached_property
    def recency(self) -> DataFrame:
        """``spans`` with recency and the churn label."""
        return rhythm.with_churn(rhythm.with_recency(self.spans, self.as_of), self.params)

    @cached_property
    def rhythm_rows(self) -> DataFrame:
        """Consumers with recency, rates and the churn label."""
        rows = rhythm.with_recency(self.consumer_rows, rhythm.as_of_date(self.consumer_rows))
        rows = rhythm.with_activity_rates(rows)
        return rhythm.with_churn(rows, self.params)

    @cached_property
    def consumer_spend(self) -> DataFrame:
        """Consumers with their spend totals only (no purchase-rhythm work)."""
        spend = rhythm.spend_totals(self.partials).join(self.means, "CustomerID")
        return spend.filter(consumers.is_consumer(self.params))

    @cached_property
    def tiered(self) -> DataFrame:
        return ranking.revenue_tiers(
            self.consumer_spend.select("CustomerID", "total_price"), self.params, self.staged_paths
        )

    @cached_property
    def clean_products(self) -> DataFrame:
        if self.given_clean_products is not None:
            return self.given_clean_products
        return cleaning.clean_products(self.raw_products)

    @cached_property
    def seasons(self) -> DataFrame:
        return affinity.product_seasons(self.clean_products)

    @cached_property
    def quantities(self) -> DataFrame:
        if self.given_quantities is not None:
            return self.given_quantities
        return affinity.product_quantities(self.purchases)

    @cached_property
    def mix(self) -> DataFrame:
        """Product mix of every purchaser (consumers are selected by the joins that use it)."""
        return affinity.product_mix(self.quantities, self.seasons)

    @cached_property
    def favourites(self) -> DataFrame:
        if self.given_favourites is not None:
            return self.given_favourites
        if self.given_quantities is not None:
            return affinity.favourite_profile(self.given_quantities, self.seasons)
        # Few lines share customer and product, so the lines are summed by profile at once.
        units = self.purchases.select("CustomerID", "ProductID", F.col("Quantity").alias("quantity"))
        return affinity.favourite_profile(units, self.seasons)

    @cached_property
    def clean_customers(self) -> DataFrame:
        if self.given_clean_customers is not None:
            return self.given_clean_customers
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def features(self) -> DataFrame:
        """The 29-column customer features table (unordered)."""
        demographics = self.clean_customers.select("CustomerID", "distance", "age", "is_male")
        tiers = ranking.revenue_tiers(
            self.consumer_rows.select("CustomerID", "total_price"), self.params, self.staged_paths
        )
        rows = (
            self.rhythm_rows.join(tiers.select("CustomerID", "customer_rank"), "CustomerID")
            .join(demographics, "CustomerID", "left")
            .join(self.favourites, "CustomerID", "left")
        )
        return rows.select(FEATURE_COLUMNS)


def replace_customers(previous: DataFrame | None, changed: DataFrame, rows: DataFrame) -> DataFrame:
    """``previous`` with the rows of the ``changed`` customers replaced by ``rows``.

    Updates, inserts and deletes: a changed customer without a new row is dropped.
    """
    if previous is None:
        return rows
    return previous.join(changed, "CustomerID", "left_anti").unionByName(rows)


def ordered_features(features: DataFrame) -> DataFrame:
    """Features in descending revenue order, ties by CustomerID (a global sort for writing)."""
    return features.orderBy(F.col("total_price").desc(), F.col("CustomerID").asc())


# Reference SQL (DuckDB) of the whole feature table.
CUSTOMER_FEATURES_VIEW = (
    "customer_features",
    """
SELECT r.CustomerID, r.total_price, r.price_per_transaction, r.number_transactions,
       r.number_of_days, g.median_days_between, g.max_days_between, g.min_days_between,
       r.unique_transactions, r.total_discount, r.number_discounts, r.avg_days_between,
       r.since_last, r.since_first, r.transactions_over_time, r.revenue_over_time,
       m.ProductPrice_yearly_mean, m.Quantity_yearly_mean, c.distance, c.age, c.is_male,
       t.customer_rank, ch.churned, f.most_purchased_season, f.most_purchased_product_type,
       f.most_Brand_premium, f.most_Brand_internal, f.most_purchased_colection,
       f.count_idxmax
FROM consumer_rhythm r
JOIN gap_stats g USING (CustomerID)
JOIN yearly_means m USING (CustomerID)
JOIN revenue_tiers t USING (CustomerID)
JOIN churn_labels ch USING (CustomerID)
LEFT JOIN clean_customers c USING (CustomerID)
LEFT JOIN favourite_profile f USING (CustomerID)
""",
)

FEATURE_VIEWS = rhythm.RHYTHM_VIEWS + [
    cleaning.CLEAN_PRODUCTS_VIEW,
    cleaning.CLEAN_CUSTOMERS_VIEW,
    ranking.TIER_CUTOFFS_VIEW,
    ranking.REVENUE_TIERS_VIEW,
    affinity.PRODUCT_SEASONS_VIEW,
    affinity.CONSUMER_LINES_WITH_PRODUCTS_VIEW,
    affinity.PRODUCT_MIX_VIEW,
    affinity.FAVOURITE_PROFILE_VIEW,
    CUSTOMER_FEATURES_VIEW,
]

CUSTOMER_FEATURES_SQL = with_views(FEATURE_VIEWS, "SELECT * FROM customer_features")
TIER_CUTOFFS_SQL = with_views(FEATURE_VIEWS, "SELECT * FROM tier_cutoffs")
REVENUE_TIERS_SQL = with_views(FEATURE_VIEWS, "SELECT * FROM revenue_tiers")
PRODUCT_SEASONS_SQL = with_views(FEATURE_VIEWS, "SELECT * FROM product_seasons")
CONSUMER_LINES_WITH_PRODUCTS_SQL = with_views(
    FEATURE_VIEWS, "SELECT * FROM consumer_lines_with_products"
)
PRODUCT_MIX_SQL = with_views(FEATURE_VIEWS, "SELECT * FROM product_mix")
FAVOURITE_PROFILE_SQL = with_views(FEATURE_VIEWS, "SELECT * FROM favourite_profile")
