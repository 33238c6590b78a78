"""Retail customer analytics on Spark.

The library cleans raw sales lines, products and customers, separates consumers
from business buyers, builds one feature row per consumer (spend, purchase
rhythm, demographics, revenue tier, churn label, favourite product profile) and
segments each revenue tier with k-means. Every step is a DataFrame -> DataFrame
function; I/O happens only in ``retailscope.sources`` and the composed jobs in
``retailscope.plans``.
"""

from retailscope.config import Params

__all__ = ["Params"]
