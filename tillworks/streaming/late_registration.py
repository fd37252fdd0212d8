"""Match sales to customers who register after making a purchase."""

from datetime import date, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import REGION_COUNTRIES, RegionRules, country_to_region
from tillworks.functions.sql import named
from tillworks.functions.times import interval_literal, seconds_between
from tillworks.operators.joins import join_dimension, prune_dimension, semi_join
from tillworks.operators.unions import union_all
from tillworks.plans.matching import MATCH_KEY, LINE_KEY
from tillworks.settings import CHANGES_PER_SNAPSHOT
from tillworks.sinks.batch_log import BATCH_COLUMN, BatchLog
from tillworks.sinks.keyed_table import KeyedTable, aggregate_by_key, keep_latest_by_key
from tillworks.sinks.outputs import Output, TargetTable
from tillworks.sinks.workspace import glob_paths, materialize, new_folder
from tillworks.sources.layouts import CUSTOMER, SALE
from tillworks.sources.tables import stream_table
from tillworks.streaming.job import StreamJob

MAX_WAIT = timedelta(hours=72)

_FIRST_CUSTOMER_SCHEMA = (
    "first struct<received_at timestamp_ntz, line_id bigint, region string>"
)
_PENDING_SALE_COLUMNS = ("line_id", *MATCH_KEY, "received_at")
_SALE_SCHEMA = "line_id bigint, match_key string, received_at timestamp_ntz"
_MATCH_SCHEMA = "line_id bigint, match_key string, customer_line_id bigint, region string, wait_seconds double"


class LateRegistrationMatching(StreamJob):
    """Buffers sales and matches those whose key is first registered up to ``max_wait`` later.

    A stream-stream join would put all sales for a placeholder key in one task's state, and its
    watermark would drop rows whenever one stream lags. Instead, first registrations and pending
    sales are stored in tables, and a key's sales are re-evaluated whenever a customer line with that
    key arrives. Sales received after their key was registered can never match and are discarded.

    Pending sales are partitioned by arrival date, and each batch lists and reads only the
    partitions within the lookback window of its new first registrations. Partitions written by many
    batches are compacted to limit small files, however often the job runs. A partition may be
    expired once no more registrations can arrive for it.
    """

    def __init__(
        self,
        customer_lines: DataFrame,
        sale_lines: DataFrame,
        folder: str,
        max_wait: timedelta = MAX_WAIT,
        region_rules: RegionRules = REGION_COUNTRIES,
    ) -> None:
        combined_df = union_all(
            lines_df.selectExpr(
                f"'{layout.feed}' AS feed", "line_id", "received_at", "line"
            )
            for layout, lines_df in ((CUSTOMER, customer_lines), (SALE, sale_lines))
        )
        super().__init__(combined_df, folder)
        self.max_wait = max_wait
        self.region_rules = region_rules
        self._waiting = TargetTable(f"{folder}/waiting")
        self._first_customers = KeyedTable(
            self.spark,
            f"{folder}/first_customers",
            f"match_key string, {_FIRST_CUSTOMER_SCHEMA}",
            aggregate_by_key(MATCH_KEY, first="min(first)"),
        )
        self._matches = KeyedTable(
            self.spark,
            f"{folder}/matches",
            _MATCH_SCHEMA,
            keep_latest_by_key(LINE_KEY, "wait_seconds IS NULL"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        registrations_df = self._earliest_per_key(
            batch_df.where(f"feed = '{CUSTOMER.feed}'")
        )
        earliest_df = (
            self._new_firsts(registrations_df, batch_id)
            if batch_id
            else registrations_df
        )
        self._first_customers.merge(earliest_df, batch_id)
        sales_df = SALE.accepted(batch_df.where(f"feed = '{SALE.feed}'")).select(
            *_PENDING_SALE_COLUMNS
        )
        match_updates = [self._hold_and_judge(materialize(sales_df), batch_id)]
        if batch_id:
            pending_df = semi_join(
                self._waiting_for(earliest_df, batch_id),
                earliest_df,
                MATCH_KEY,
                LINE_KEY,
            )
            match_updates.append(
                self._verdicts(
                    join_dimension(
                        pending_df, earliest_df, MATCH_KEY, spread_by=LINE_KEY
                    )
                )
            )
        self._matches.merge(union_all(match_updates), batch_id)

    def read(self) -> DataFrame:
        """Read the current matches, with the delay from sale to registration in seconds."""
        return self._matches.read()

    def _earliest_per_key(self, customer_lines: DataFrame) -> DataFrame:
        return (
            CUSTOMER.accepted(customer_lines)
            .selectExpr(
                "*", f"{country_to_region('country_code', self.region_rules)} AS region"
            )
            .where("region IS NOT NULL")
            .groupBy(*MATCH_KEY)
            .agg(*named(first="min(struct(received_at, line_id, region))"))
        )

    def _new_firsts(self, registrations_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new or earlier ``first`` registrations, with any previous value as ``former``."""
        registrations_df = materialize(registrations_df)
        existing_df = self._first_customers.read(
            batch_id, lambda df: semi_join(df, registrations_df, MATCH_KEY)
        )
        joined_df = join_dimension(
            registrations_df,
            existing_df.withColumnRenamed("first", "former"),
            MATCH_KEY,
            "left",
        )
        return materialize(joined_df.where("former IS NULL OR first < former"))

    def _waiting_for(self, earliest_df: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' sales for days where these registrations may add or retract matches."""
        timestamps_df = earliest_df.selectExpr(
            "explode(array(first.received_at, former.received_at)) AS at"
        )
        days_df = timestamps_df.selectExpr(
            f"explode(sequence(date(at - {interval_literal(self.max_wait)}), date(at)))"
        )
        daily_paths = [
            self._folders_of(day, batch_id) for (day,) in days_df.distinct().collect()
        ]
        return self.spark.read.schema(_SALE_SCHEMA).parquet(
            *chain.from_iterable(daily_paths)
        )

    def _folders_of(self, day: date, batch_id: int) -> list[str]:
        """Return the paths of a day's pending sales from earlier batches, compacting if needed."""
        # A compacted version contains only batches with a lower ID, so a replay can safely reuse it.
        compacted_log = BatchLog(
            self.spark, f"{self.folder}/compacted/day={day}", _SALE_SCHEMA
        )
        latest_compaction = compacted_log.batches(before=batch_id + 1)[-1:]
        uncompacted_ids = range(max(latest_compaction, default=0), batch_id)
        pending_paths = glob_paths(
            self.spark, f"{self._waiting.location}/day={day}/{BATCH_COLUMN}=*"
        )
        uncompacted_paths = [
            path
            for path in pending_paths
            if int(path.rpartition("=")[2]) in uncompacted_ids
        ]
        paths = [*map(compacted_log.folder, latest_compaction), *uncompacted_paths]
        if len(uncompacted_paths) <= CHANGES_PER_SNAPSHOT.get(self.spark):
            return paths
        sales_df = self.spark.read.schema(_SALE_SCHEMA).parquet(*paths)
        compacted_log.write(batch_id, Output(sales_df.hint("rebalance")))
        return [compacted_log.folder(batch_id)]

    def _hold_and_judge(self, sales_df: DataFrame, batch_id: int) -> DataFrame:
        """Buffer new sales that have no prior registration and return those that already match."""
        earliest_df = self._first_customers.read(
            narrow=lambda df: prune_dimension(df, sales_df, MATCH_KEY)
        )
        joined_df = join_dimension(sales_df, earliest_df, MATCH_KEY, "left", LINE_KEY)
        candidates_df = materialize(
            joined_df.where("first IS NULL OR received_at < first.received_at")
        )
        pending_df = candidates_df.selectExpr(
            *_PENDING_SALE_COLUMNS,
            "date(received_at) AS day",
            f"{batch_id}L AS {BATCH_COLUMN}",
        )
        self._waiting.replace_partitions(
            pending_df.hint("rebalance", "day"), ["day", BATCH_COLUMN]
        )
        return self._verdicts(candidates_df).dropna()

    def _verdicts(self, sales_df: DataFrame) -> DataFrame:
        """Compute ``wait_seconds`` from each sale to its ``first`` registration; null if unmatched."""
        within_window = f"""
            first.received_at > received_at
            AND first.received_at <= received_at + {interval_literal(self.max_wait)}"""
        wait_expr = seconds_between("received_at", "first.received_at")
        return sales_df.selectExpr(
            "line_id",
            *MATCH_KEY,
            "first.line_id AS customer_line_id",
            "first.region",
            f"if({within_window}, {wait_expr}, NULL) AS wait_seconds",
        )


def stream_late_registration_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose customer registered up to three days later, with the delay in seconds."""
    job = LateRegistrationMatching(
        stream_table(spark, data_dir, "customer_feed"),
        stream_table(spark, data_dir, "sale_feed"),
        new_folder(spark, "late-registration"),
    )
    return job.catch_up().read()
