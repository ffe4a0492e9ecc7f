"""Categorical encoding of avenue names as integer indices for model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit

from roadpulse.functions.columns import all_not_null
from roadpulse.operators.lookup import LookupTable
from roadpulse.operators.ranking import add_global_row_number
from roadpulse.workspace import checkpoint


class AvenueEncoding:
    """Indexes avenues from 0 by descending frequency, breaking ties by name. All unseen avenues share the next index.

    Uses a lookup table rather than a ``StringIndexer``, which would collect every name to the driver.
    """

    def __init__(self, table: DataFrame):
        self._lookup = LookupTable(table.select("avenue", "avenue_index"), "avenue")
        self.known_avenues = self._lookup.row_count

    @classmethod
    def fit(cls, df: DataFrame) -> AvenueEncoding:
        return cls.from_counts(
            df.filter(all_not_null("avenue")).groupBy("avenue").count(), "count"
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, count_column: str) -> AvenueEncoding:
        return cls(
            add_global_row_number(
                counts, [desc(count_column), "avenue"], "avenue_index", start=0
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AvenueEncoding:
        return cls(
            spark.read.schema("avenue string, avenue_index bigint").parquet(path)
        )

    def save(self, path: str) -> None:
        self._lookup.table.write.mode("overwrite").parquet(path)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``avenue_index`` column."""
        return self._lookup.join(df, "left").fillna(
            self.known_avenues, ["avenue_index"]
        )


def build_encoding_report(history_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return every avenue in the history or live feed, with its row counts and its index fitted on the history."""
    combined_df = history_df.select("avenue", lit(False).alias("live")).union(
        live_df.select("avenue", lit(True))
    )
    counts = checkpoint(
        combined_df.filter(all_not_null("avenue"))
        .groupBy("avenue")
        .agg(
            count_if(~col("live")).alias("history_rows"),
            count_if("live").alias("live_messages"),
        )
        .withColumn("seen_in_history", col("history_rows") > 0)
    )
    return AvenueEncoding.from_counts(
        counts.filter("seen_in_history"), "history_rows"
    ).apply(counts)
