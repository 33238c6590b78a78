"""Business parameters of the analytics jobs, with their default values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Thresholds and choices shared by the jobs.

    consumer_max_yearly_spend / consumer_max_yearly_quantity:
        a customer is a business buyer only when both yearly means reach these limits.
    tier_fractions: cumulative shares of consumers in the top10 and top30 tiers.
    churn_factor / grace_days: churned when factor * usual gap < days since last
        purchase; single-day buyers seen within the grace period are never churned.
    clusters_per_tier / kmeans_seed: k-means settings of the segmentation.
    late_after_days: a raw line is late when loaded more than this after the sale.
    """

    consumer_max_yearly_spend: float = 6000.0
    consumer_max_yearly_quantity: float = 200.0
    tier_fractions: tuple[float, float] = (0.10, 0.30)
    churn_factor: float = 1.5
    grace_days: int = 60
    clusters_per_tier: int = 3
    kmeans_seed: int = 7
    kmeans_max_iter: int = 100
    late_after_days: int = 7
    tier_names: tuple[str, str, str] = ("top10", "top30", "top60")


DEFAULT = Params()
