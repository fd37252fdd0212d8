"""Daily store totals, published at the end of each day and restated for late-arriving sales."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import MONEY_TYPE, line_value, sum_values, to_money
from tillworks.functions.sql import extend, named
from tillworks.operators.sizes import shuffle_partitions
from tillworks.sinks.workspace import glob_paths, materialize, new_folder
from tillworks.sources.feeds import Feeds

STORE_DAY_KEY = ["day", "store_id", "currency_code"]

_SCHEMA = f"store_id string, currency_code string, sales bigint, amount {MONEY_TYPE}, day date"


def daily_totals(sales: DataFrame) -> DataFrame:
    """Compute ``published`` (as of midnight) and ``final`` totals per day, store and currency."""
    dated_sales = extend(
        sales.where("sold_at IS NOT NULL"),
        day="date(sold_at)",
        on_time="date(received_at) <= date(sold_at)",
        value=line_value(),
    )
    return dated_sales.groupBy(*STORE_DAY_KEY).agg(
        *named(
            published_sales="count_if(on_time)",
            final_sales="count(*)",
            published_amount=to_money(sum_values("value", where="on_time")),
            final_amount=to_money(sum_values("value")),
        )
    )


class DailyTotalsTable:
    """Stored totals, partitioned by day. Both write methods take the output of ``daily_totals``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read the current totals."""
        paths = glob_paths(self.spark, self.path)
        return self.spark.read.schema(_SCHEMA).parquet(*paths)

    def publish(self, totals: DataFrame) -> None:
        """Write end-of-day totals for days that are not yet in the table."""
        new_days = totals.join(self.read().select("day").distinct(), "day", "anti")
        self._replace_days(new_days.where("published_sales > 0"), "published")

    def restate(self, totals: DataFrame) -> None:
        """Overwrite only the day partitions whose stored totals are missing sales."""
        final_counts = totals.selectExpr(*STORE_DAY_KEY, "final_sales AS sales")
        stale_days = (
            final_counts.join(self.read(), final_counts.columns, "anti")
            .select("day")
            .distinct()
        )
        self._replace_days(totals.join(stale_days, "day", "semi"), "final")

    def _replace_days(self, totals: DataFrame, stage: str) -> None:
        df = totals.selectExpr(
            *STORE_DAY_KEY, f"{stage}_sales AS sales", f"{stage}_amount AS amount"
        )
        writer = df.repartition(
            shuffle_partitions(self.spark), "day"
        ).write.partitionBy("day")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


def restate_late_sales(sales: DataFrame, path: str) -> DataFrame:
    """Update the daily totals at ``path`` and return those changed by late-arriving sales."""
    totals = materialize(daily_totals(sales))
    table = DailyTotalsTable(sales.sparkSession, path)
    table.publish(totals)
    table.restate(totals)
    return totals.where("final_sales > published_sales")


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections to daily store totals for sales that arrived after their day closed."""
    sales = Feeds.in_folder(spark, data_dir).sales
    return restate_late_sales(sales, new_folder(spark, "daily-totals"))
