"""Supply-chain exception analytics on Apache Spark.

The package turns five operational tables (product catalog, vendor profiles,
stock counts, purchase orders and customer orders) into the weekly exception
work of a supply-chain team: stockout-risk tiers, vendor punctuality, late
and open purchase orders, customer fill rates, a prioritized action list,
headline figures, dashboard datasets and a text report.

Every analysis is a DataFrame-in, DataFrame-out function built from Spark's
own column expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and picks join strategies; nothing passes through the Python
driver row by row.
"""

from supplylens.settings import Settings

__all__ = ["Settings"]
