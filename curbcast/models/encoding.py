"""Encode zones as an unordered categorical feature.

The codes are stored in a lookup table rather than a ``StringIndexer``, which would collect every zone ID to the
driver and serialize them all with each task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import ZONE
from curbcast.operators.ranking import POSITION, rank_rows
from curbcast.sources import files
from curbcast.sources.tables import read_table

CODE = "category_code"

# A lookup table with this many zones takes a few tens of megabytes in memory.
MAX_BROADCAST_ZONES = 500_000


@dataclass(frozen=True)
class ZoneEncoding:
    """Category codes for the ``n_zones`` zones seen in training. Other zones get the highest code, ``unseen_code``."""

    codes: DataFrame
    n_zones: int

    @property
    def unseen_code(self) -> int:
        return self.n_zones

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``category_code`` column."""
        codes_df = (
            F.broadcast(self.codes)
            if self.n_zones <= MAX_BROADCAST_ZONES
            else self.codes
        )
        code = F.coalesce(CODE, F.lit(self.unseen_code))
        return df.join(codes_df, ZONE, "left").select(*df.columns, code.alias(CODE))

    def write(self, folder: str) -> None:
        self.codes.write.parquet(f"{folder}/codes")
        files.write_json_atomic(
            self.codes.sparkSession, f"{folder}/codes.json", {"n_zones": self.n_zones}
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ZoneEncoding:
        codes_df = read_table(spark, f"{folder}/codes", f"{ZONE} string, {CODE} bigint")
        return cls(codes_df, files.read_json(spark, f"{folder}/codes.json")["n_zones"])


def encode_categoricals(volumes_df: DataFrame, volume_col: str) -> ZoneEncoding:
    """Assign 0-based codes, in lexicographic order, to the zones with a positive training volume."""
    ranked = rank_rows(volumes_df.filter(F.col(volume_col) > 0).select(ZONE), ZONE)
    return ZoneEncoding(
        ranked.rows.select(ZONE, (F.col(POSITION) - 1).alias(CODE)), ranked.size
    )
