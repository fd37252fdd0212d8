"""Unified access to the five retail feeds."""

from collections.abc import Callable, Mapping
from functools import cache, cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import REGION_COUNTRIES, RegionRules, country_to_region
from tillworks.operators.sizes import repartition_if_small
from tillworks.sinks.outputs import run_concurrently
from tillworks.sinks.workspace import materialize
from tillworks.sources.layouts import CUSTOMER, SALE, Layout
from tillworks.sources.tables import read_input, read_table


class Feeds:
    """Raw lines and typed records of the customer, country, sale, store and discount feeds.

    ``open_feed`` returns a feed's raw lines by name. Feeds are opened lazily, on first use.
    ``region_rules`` defines which country codes belong to the EU and US regions.
    """

    def __init__(
        self,
        open_feed: Callable[[str], DataFrame],
        region_rules: RegionRules = REGION_COUNTRIES,
    ) -> None:
        if unknown_regions := set(region_rules) - set(REGION_COUNTRIES):
            raise ValueError(
                f"rules name unknown regions: {', '.join(sorted(unknown_regions))}"
            )
        self._open_feed = cache(open_feed)
        self.region_rules = region_rules

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create feeds from the Parquet tables in ``data_dir``."""
        return cls(lambda feed: read_table(spark, data_dir, f"{feed}_feed"))

    @classmethod
    def at_paths(
        cls,
        spark: SparkSession,
        paths: Mapping[str, str],
        file_format: str = "text",
        region_rules: RegionRules = REGION_COUNTRIES,
        delivery_no: int = 0,
    ) -> Self:
        """Create feeds from a mapping of feed name to input path.

        For text input, line IDs start after those of all deliveries before ``delivery_no``.
        """

        def open_feed(feed: str) -> DataFrame:
            return read_input(
                spark, paths[feed], f"{feed}_feed", file_format, delivery_no
            )

        return cls(open_feed, region_rules)

    def parsed_once(self) -> "Feeds":
        """Return feeds with customers and sales parsed and materialized for reuse across outputs."""
        layouts = (CUSTOMER, SALE)
        parsed_dfs = [
            layout.sorted_out(repartition_if_small(self.lines(layout), "line_id"))
            for layout in layouts
        ]
        materialized_dfs = run_concurrently(
            parsed_dfs[0].sparkSession, *(partial(materialize, df) for df in parsed_dfs)
        )
        return _ParsedFeeds(
            self, dict(zip((CUSTOMER.feed, SALE.feed), materialized_dfs, strict=True))
        )

    def arrivals(self, condition: str) -> "Feeds":
        """Filter customer and sale lines by ``condition``, leaving the lookup feeds unfiltered."""

        def open_feed(feed: str) -> DataFrame:
            lines_df = self._open_feed(feed)
            return (
                lines_df.where(condition)
                if feed in (CUSTOMER.feed, SALE.feed)
                else lines_df
            )

        return Feeds(open_feed, self.region_rules)

    def replacing(self, layout: Layout, lines_df: DataFrame) -> "Feeds":
        """Return a copy with one feed replaced by ``lines_df``, such as the latest micro-batch."""
        return Feeds(
            lambda feed: lines_df if feed == layout.feed else self._open_feed(feed),
            self.region_rules,
        )

    def lines(self, layout: Layout) -> DataFrame:
        """Return a feed's raw lines."""
        return self._open_feed(layout.feed)

    def records(self, layout: Layout) -> DataFrame:
        """Return a feed's typed records."""
        return layout.accepted(self.lines(layout))

    def rejects(self, layout: Layout) -> DataFrame:
        """Return a feed's malformed lines."""
        return layout.rejected(self.lines(layout))

    @cached_property
    def customers(self) -> DataFrame:
        """Parsed customer records with a ``region`` column, null for a blank country code."""
        region_expr = country_to_region("country_code", self.region_rules)
        return self.records(CUSTOMER).selectExpr("*", f"{region_expr} AS region")

    @cached_property
    def sales(self) -> DataFrame:
        """Parsed sale records."""
        return self.records(SALE)


class _ParsedFeeds(Feeds):
    def __init__(self, raw: Feeds, parsed_by_feed: Mapping[str, DataFrame]) -> None:
        super().__init__(raw._open_feed, raw.region_rules)
        self._sorted_out = parsed_by_feed

    def parsed_once(self) -> Self:
        return self

    def records(self, layout: Layout) -> DataFrame:
        if layout.feed in self._sorted_out:
            return layout.records_in(self._sorted_out[layout.feed])
        return super().records(layout)

    def rejects(self, layout: Layout) -> DataFrame:
        if layout.feed in self._sorted_out:
            return layout.rejects_in(self._sorted_out[layout.feed])
        return super().rejects(layout)
