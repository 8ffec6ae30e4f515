"""Streaming spam classification of unreviewed posts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.ml.naive_bayes import NaiveBayesModel
from tallyloom.plans.models.spam import is_reviewed, text_features
from tallyloom.sources.tables import BatchWriter, StoredTable
from tallyloom.streaming import runner


@dataclass(frozen=True)
class SpamLabeller:
    """Applies the model that ``train_spam_filter`` saved to ``model_table``. Restart to load a retrained model."""

    spark: SparkSession
    folder: str
    model_table: StoredTable

    @cached_property
    def labelled(self) -> StoredTable:
        """The output table, with exactly one prediction per unreviewed post processed so far."""
        schema = (
            "post_id bigint, posted_at timestamp, text_length int, prediction string"
        )
        return StoredTable(self.spark, f"{self.folder}/labelled", schema)

    def start(
        self, posts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Label posts in micro-batches. Requires ``post_id``, ``posted_at``, ``verdict`` and ``post_text`` columns."""
        model = NaiveBayesModel.load(self.model_table)
        writer = BatchWriter(self.labelled)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            writer.append_once(model.predict(batch_df, "terms"), batch_id)

        unreviewed_df = posts.filter(~is_reviewed()).select(
            "post_id", "posted_at", *text_features()
        )
        return runner.start_batches(
            unreviewed_df, process_batch, self.folder, trigger_interval
        )
