"""Lookup tables for country names, store names and regional discounts.

A duplicate code is ambiguous, even if its values agree, and is treated as missing.
Lookup joins therefore never fan out.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.operators.joins import join_dimension
from tillworks.operators.sizes import fits_broadcast
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import COUNTRY, DISCOUNT, STORE, Layout

IS_DISCOUNTABLE = "(store_name IS NOT NULL AND percent_of_discount IS NOT NULL)"


@dataclass(frozen=True)
class LookupList:
    """A code-to-value lookup feed. ``used_as`` is its foreign key column in customers or sales."""

    layout: Layout
    used_as: str

    @property
    def code(self) -> str:
        """The name of the lookup's code column."""
        return self.layout.fields[0]

    @property
    def value(self) -> str:
        """The name of the lookup's value column."""
        return self.layout.fields[1]

    def codes(self, feeds: Feeds) -> DataFrame:
        """Return each ``code`` with its ``feed`` and counts of ``lines`` and ``distinct_values``."""
        by_code = self._entries(feeds).groupBy(
            *named(feed=f"'{self.layout.feed}'", code=self.code)
        )
        return by_code.agg(
            *named(lines="count(*)", distinct_values=f"count(DISTINCT {self.value})")
        )

    def repeated_codes(self, feeds: Feeds) -> DataFrame:
        """Filter ``codes`` to those that occur more than once."""
        return self.codes(feeds).where("lines > 1")

    def attach(
        self,
        df: DataFrame,
        feeds: Feeds,
        how: str = "left",
        spread_by: Sequence[str] = ("line_id",),
    ) -> DataFrame:
        """Join the lookup value to ``df``. A missing code gives null, or no row if ``inner``."""
        unique_entries = (
            self._entries(feeds)
            .groupBy(self.code)
            .agg(*named(lines="count(*)", listed_value=f"min({self.value})"))
            .where("lines = 1")
            .selectExpr(
                f"{self.code} AS {self.used_as}", f"listed_value AS {self.value}"
            )
        )
        return join_dimension(df, unique_entries, [self.used_as], how, spread_by)

    def _entries(self, feeds: Feeds) -> DataFrame:
        # Coalesce a broadcast-sized lookup to one partition so that grouping needs no shuffle.
        entries = feeds.records(self.layout)
        return entries.coalesce(1) if fits_broadcast(entries) else entries


COUNTRIES = LookupList(COUNTRY, used_as="country_code")
STORES = LookupList(STORE, used_as="store_id")
DISCOUNTS = LookupList(DISCOUNT, used_as="currency_code")
LOOKUP_LISTS = (COUNTRIES, STORES, DISCOUNTS)


def with_store_and_discount(sales: DataFrame, feeds: Feeds) -> DataFrame:
    """Add ``store_name`` and ``percent_of_discount`` to sales. Each is null on a lookup miss."""
    return DISCOUNTS.attach(STORES.attach(sales, feeds), feeds)


def discountable_sales(sales: DataFrame, feeds: Feeds) -> DataFrame:
    """Return sales that match both the store and currency lookups, with both values added."""
    return with_store_and_discount(sales, feeds).where(IS_DISCOUNTABLE)


def sales_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every sale, matched or not, with its store name and its currency's regional discount."""
    feeds = Feeds.in_folder(spark, data_dir)
    return with_store_and_discount(feeds.sales, feeds).selectExpr(
        "line_id",
        "store_id",
        "currency_code",
        "store_name",
        "percent_of_discount",
        f"{IS_DISCOUNTABLE} AS discountable",
    )
