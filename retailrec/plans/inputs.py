"""Shared inputs of the jobs: the source tables of one data folder and the
derived tables several jobs build on (consolidated catalogue, tag pairs...).

Everything is a lazy DataFrame; nothing is computed until a job acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.operators import catalog, sales, tags
from retailrec.sources import HOLDOUT_LINES, check_schema, read_table, read_with_schema, table_path


class Inputs:
    """Lazy access to the source tables under ``data_dir``.

    ``prepared`` names a folder that already holds the cleaned sales
    (``sales_clean``) and the consolidated catalogue (``catalog``); they are
    then read from there instead of being derived again.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        check: bool = True,
        options: config.Options = config.Options(),
        prepared: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.check = check
        self.options = options
        self.prepared = prepared

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, check=self.check)

    def sales(self) -> DataFrame:
        if self.prepared:
            clean = self.spark.read.parquet(f"{self.prepared}/sales_clean")
            return clean.withColumns({"fulfillment_status": F.lit("fulfilled"), "cancelled": F.lit("No")})
        return self.table("web_order_lines")

    def holdout(self) -> DataFrame:
        """Hold-out week, which must have the hold-out schema."""
        name = self.options.holdout_table
        check_schema(read_table(self.spark, self.data_dir, name, check=False), HOLDOUT_LINES, name)
        lines = read_with_schema(self.spark, table_path(self.data_dir, name), HOLDOUT_LINES)
        return lines.where(sales.is_fulfilled()) if self.options.holdout_status_filter else lines

    def export(self) -> DataFrame:
        return self.table("product_export")

    def products(self) -> DataFrame:
        if self.prepared:
            products = self.spark.read.parquet(f"{self.prepared}/catalog")
        else:
            products = catalog.consolidate(self.export())
        return catalog.one_product_per_sku(products) if self.options.dedupe_sku else products

    def campaigns(self, products: DataFrame | None = None) -> DataFrame:
        return catalog.product_campaign(products if products is not None else self.products())

    def pairs(self, mode: str = "recommender", products: DataFrame | None = None) -> DataFrame:
        return tags.tag_pairs(products if products is not None else self.products(), mode)

    def window(self) -> DataFrame:
        return sales.train_sales_window(self.sales(), self.options.popularity_start, self.options.popularity_end)

    def train(self) -> DataFrame:
        return sales.train_lines(self.sales(), self.options.train_end)
