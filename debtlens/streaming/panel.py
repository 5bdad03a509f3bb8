"""Streaming job that cleans raw export rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from debtlens.operators import cleaning
from debtlens.schemas import LONG_TABLE_SCHEMA
from debtlens.sources.files import with_standard_names
from debtlens.sources.storage import join_path
from debtlens.streaming.base import StreamJob, deduplicate_stream
from debtlens.streaming.tables import BatchFolders

_OBSERVATION_SCHEMA = StructType(
    [field for field in LONG_TABLE_SCHEMA if field.name != "debt_id"]
)


class PanelStream(StreamJob):
    """Unpivots new export rows into observations and appends them to a long table without IDs.

    The input may use the raw source headers. Rows are deduplicated after normalization, and only
    rows that pass the debt series filter are kept in state.
    """

    def __init__(
        self,
        country_meta: DataFrame,
        series_meta: DataFrame,
        years: Sequence[int],
        folder: str,
    ) -> None:
        super().__init__(country_meta.sparkSession, folder)
        self.country_meta = country_meta
        self.series_meta = series_meta
        self.years = years
        self.table = BatchFolders(
            self.spark, join_path(folder, "observations"), _OBSERVATION_SCHEMA
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            cleaning.filter_debt_series(
                cleaning.normalize_cells(with_standard_names(stream))
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = cleaning.enrich_selected_rows(
            self.land(batch_df), self.country_meta, self.series_meta
        )
        self.table.write(cleaning.to_observations(enriched_df, self.years), batch_id)

    def read(self) -> DataFrame:
        return self.table.read_all()
