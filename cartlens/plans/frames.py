"""The shared intermediate frames of the feature job.

Everything here is lazy: a property builds a logical plan, and Catalyst
optimizes the plan of whatever is finally asked for.  The per-order totals
are the one frame that several outputs reuse, so :meth:`FeatureFrames.persist`
keeps them for the duration of a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import FeatureConfig
from cartlens.operators import baskets as B
from cartlens.operators import products as P
from cartlens.sources.tables import RawTables, load_tables

# Flagged products of at most this many rows, about 100 bytes each, are broadcast to the lines.
BROADCAST_PRODUCTS = 1_000_000


class FeatureFrames:
    """Lines, orders, product flags, per-order totals and baskets of one input."""

    def __init__(self, tables: RawTables, config: FeatureConfig | None = None):
        self.tables = tables
        self.config = config or FeatureConfig()
        self._persisted: list[DataFrame] = []

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, config: FeatureConfig | None = None):
        return cls(load_tables(spark, data_dir), config)

    @cached_property
    def lines(self) -> DataFrame:
        return P.union_order_lines(self.tables.order_products_prior, self.tables.order_products_train)

    @cached_property
    def orders(self) -> DataFrame:
        return B.distinct_orders(self.tables.shop_orders)

    @cached_property
    def product_counts(self) -> DataFrame:
        return P.line_counts_by_product(self.lines)

    @cached_property
    def top(self) -> DataFrame:
        return P.top_products(self.tables.products, self.product_counts, self.config.top_n)

    @cached_property
    def dimension(self) -> DataFrame:
        """One flagged row per product, broadcast if the catalogue's row count allows it.

        The planner overestimates this table after its joins, and would shuffle all lines by product.
        """
        flagged = P.product_dimension(
            self.tables.products,
            self.tables.aisles,
            self.tables.aisle_categories,
            self.lines,
            self.config.top_n,
            self.config.categories,
        )
        return F.broadcast(flagged) if self.tables.products.count() <= BROADCAST_PRODUCTS else flagged

    @cached_property
    def totals(self) -> DataFrame:
        return B.order_totals(B.order_line_totals(self.lines, self.dimension), self.orders)

    @cached_property
    def baskets(self) -> DataFrame:
        return B.basket_features(self.totals, self.config.size_classes)

    @cached_property
    def cleaned(self) -> B.CleanBaskets:
        return B.drop_incomplete(self.baskets)

    def persist(self) -> "FeatureFrames":
        """Keep the per-order totals in memory and on disk while they are reused.

        Lost blocks are recomputed from lineage, so an executor loss costs time,
        not results.
        """
        totals = self.totals.persist(StorageLevel.MEMORY_AND_DISK)
        self.__dict__["totals"] = totals
        self._persisted.append(totals)
        return self

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
