"""Price a stream of orders against a stored product history."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from snapledger.contract import Contract
from snapledger.operators.pricing import (
    aggregate_daily_sales,
    is_sale,
    build_price_spans,
)
from snapledger.sources.folders import Folder
from snapledger.sources.ordered import near_values, write_ordered
from snapledger.sources.scratch import materialize
from snapledger.streaming.job import StreamJob, each_batch
from snapledger.streaming.once_log import DeduplicatedLog
from snapledger.streaming.table import StreamTable

_SUM_COLUMNS = ("n_orders", "n_priced", "revenue")


class DailySalesJob(StreamJob):
    """Maintains order counts and revenue per day and product code, counting each order once.

    Overlapping history intervals are resolved once, when the job first starts, and the result is
    stored in the job folder.
    """

    def __init__(
        self, job_folder: Folder, contract: Contract, history_df: DataFrame
    ) -> None:
        super().__init__(job_folder, contract)
        self._history = history_df
        self._counted = DeduplicatedLog(job_folder / "orders", "order_id")
        # Use a struct key for null-safe joins, because orders for unknown products have a null code.
        self._totals = StreamTable(
            job_folder / "totals", ["key"], lookup_by="key.order_date"
        )

    @cached_property
    def _spans(self) -> DataFrame:
        spans_folder = self.site / "spans"
        keys = self.contract.keys
        spans_folder.write_once(
            lambda target: write_ordered(
                build_price_spans(self._history), keys, target, True
            )
        )
        return spans_folder.spark.read.parquet(spans_folder.path)

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": each_batch(stream_df.filter(is_sale()), self._add)}

    def _add(self, batch_df: DataFrame, label: str) -> None:
        if self._totals.has_applied(label):
            return
        new_df = self._counted.append(batch_df, label)
        sales_df = aggregate_daily_sales(
            new_df, self._spans.filter(near_values(new_df, self.contract.keys[0]))
        )
        totals_df = materialize(
            sales_df.select(struct("order_date", "prod").alias("key"), *_SUM_COLUMNS)
        )
        if self._totals.is_started():
            existing_df = self._totals.read_near(totals_df).join(
                totals_df, "key", "left_semi"
            )
            sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
            totals_df = (
                totals_df.unionByName(existing_df).groupBy("key").agg(*sum_exprs)
            )
        self._totals.merge(totals_df, label)

    def result(self) -> DataFrame:
        return self._totals.read().select("key.*", *_SUM_COLUMNS)
