"""Incremental refresh of the stored sales report."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import extend, named
from tillworks.functions.times import timestamp_literal
from tillworks.operators.joins import join_dimension, semi_join
from tillworks.operators.unions import union_all
from tillworks.plans.matching import CUSTOMER_KEY, MATCH_KEY, LINE_KEY
from tillworks.plans.report import DISCOUNT_MAP_COLUMN, assemble_report
from tillworks.sinks.batch_log import BatchLog
from tillworks.sinks.keyed_table import KeyedTable, Transform, keep_latest_by_key
from tillworks.sinks.outputs import Output, run_concurrently
from tillworks.sinks.workspace import materialize, materialize_with_metrics, new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import SALE_RECORD
from tillworks.sources.schemas import REPORT_SCHEMA

LAST_BUILT_AT = datetime(2026, 3, 23)

_BUCKET_COLUMN = "key_bucket"


class StoredReport:
    """The report stored under ``folder``, along with the parsed customers and sales it is built from.

    New sales are appended to the stored record for their key. Historical sales are read only for
    keys with a new customer line, since they now match that customer. All data is partitioned by
    key hash into ``buckets`` buckets; a delivery reads only the buckets containing its keys, and
    shuffles and rewrites only those keys. Lookup changes also apply only to those keys, so changing
    the lookup tables or the bucket count requires a rebuild in a new folder.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16) -> None:
        self.spark = spark
        self.folder = folder
        self._bucket = {_BUCKET_COLUMN: f"pmod(hash(match_key), {buckets})"}
        schema = f"{REPORT_SCHEMA}, line_ids array<bigint>, {_BUCKET_COLUMN} int"
        combine = keep_latest_by_key(CUSTOMER_KEY, deleted="customer IS NULL")
        self._table = KeyedTable(
            spark, f"{folder}/report", schema, combine, [_BUCKET_COLUMN]
        )

    def read(self) -> DataFrame:
        """Read the current report, which is equivalent to a full rebuild from all deliveries."""
        return self._table.read().drop("line_ids", _BUCKET_COLUMN)

    def apply(self, delivery: Feeds, delivery_no: int) -> DataFrame:
        """Merge a delivery of customer and sale lines, and return the resulting record changes.

        The first delivery creates the report. Applying a delivery is idempotent. Line IDs must be
        unique across all deliveries; ``Feeds.at_paths`` guarantees this for text files.
        """
        customer_log, sales_log = run_concurrently(
            self.spark,
            partial(self._keep, "customers", delivery.customers, delivery_no),
            partial(
                self._keep,
                "sales",
                delivery.sales.select(*LINE_KEY, *MATCH_KEY, *SALE_RECORD),
                delivery_no,
            ),
        )
        assemble = partial(assemble_report, feeds=delivery, with_line_ids=True)
        if not self._table.exists():
            before = self.read()
            self._table.merge(
                extend(assemble(customer_log.read(), sales_log.read()), **self._bucket)
            )
            return _changes(before, self.read())

        new_customers, new_sales = (
            log.read([delivery_no]) for log in (customer_log, sales_log)
        )
        filter_affected = self._with_keys_in(new_customers, new_sales)
        before = materialize(self._table.read(narrow=filter_affected))
        existing_sales = before.selectExpr(
            *MATCH_KEY, "inline(arrays_zip(line_ids, sales)) AS (line_id, sale)"
        )
        backfill_sales = self._with_keys_in(new_customers)(
            sales_log.read(), spread_by=LINE_KEY
        )
        affected_sales = union_all(
            [
                existing_sales.select(*LINE_KEY, *MATCH_KEY, "sale.*"),
                backfill_sales,
                new_sales,
            ]
        )
        after = assemble(
            materialize(filter_affected(customer_log.read(), spread_by=LINE_KEY)),
            materialize(affected_sales.drop(_BUCKET_COLUMN).distinct()),
        )
        return self._replace(before, materialize(after))

    def _keep(self, name: str, df: DataFrame, delivery_no: int) -> BatchLog:
        bucketed = extend(df, **self._bucket)
        log = BatchLog(self.spark, f"{self.folder}/{name}", bucketed.schema)
        log.write(delivery_no, Output(bucketed, partition_by=[_BUCKET_COLUMN]))
        return log

    def _with_keys_in(self, *incoming_dfs: DataFrame) -> Transform:
        """Return a transform that filters stored rows to the keys in any of ``incoming_dfs``."""
        keys = union_all(
            df.select(*MATCH_KEY, _BUCKET_COLUMN) for df in incoming_dfs
        ).distinct()
        keys, metrics = materialize_with_metrics(
            keys, buckets=f"collect_set({_BUCKET_COLUMN})"
        )
        return lambda df, spread_by=(): semi_join(
            df.where(df[_BUCKET_COLUMN].isin(metrics["buckets"])),
            keys,
            MATCH_KEY,
            spread_by,
        )

    def _replace(self, before: DataFrame, after: DataFrame) -> DataFrame:
        changes = materialize(_changes(before, after))
        upserts = join_dimension(
            after, changes.select(*CUSTOMER_KEY), CUSTOMER_KEY, "semi"
        )
        deletes = changes.where("change = 'delete'").select(*CUSTOMER_KEY)
        self._table.merge(extend(union_all([upserts, deletes]), **self._bucket))
        return changes


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    def select_diff_columns(records: DataFrame, suffix: str) -> DataFrame:
        sales_count = "bigint(size(sales.quantity))"
        discounts = f"map_entries({DISCOUNT_MAP_COLUMN})"
        return records.select(
            *CUSTOMER_KEY,
            *named(**{f"sales_{suffix}": sales_count, f"offers_{suffix}": discounts}),
        )

    change_expr = """
        CASE WHEN sales_before IS NULL THEN 'insert'
             WHEN sales_after IS NULL THEN 'delete'
             ELSE 'update' END AS change"""
    return (
        select_diff_columns(before, "before")
        .join(select_diff_columns(after, "after"), list(CUSTOMER_KEY), "full")
        .where("NOT (sales_before <=> sales_after AND offers_before <=> offers_after)")
        .selectExpr(
            *CUSTOMER_KEY,
            change_expr,
            "sales_before",
            "sales_after",
            "offers_before != offers_after AS discounts_changed",
        )
    )


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, last_built_at: datetime = LAST_BUILT_AT
) -> DataFrame:
    """Store the report as of ``last_built_at``, merge in newer data, and return the changes."""
    feeds = Feeds.in_folder(spark, data_dir)
    report = StoredReport(spark, new_folder(spark, "stored-report"))
    report.apply(
        feeds.arrivals(f"received_at < {timestamp_literal(last_built_at)}"),
        delivery_no=0,
    )
    return report.apply(
        feeds.arrivals(f"received_at >= {timestamp_literal(last_built_at)}"),
        delivery_no=1,
    )
