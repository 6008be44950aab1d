"""Access to a directory of Parquet tables containing staged data and raw input not yet loaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.tables import STAGING_EVENTS, STAGING_SONGS

SCHEMAS = {
    "staging_events": STAGING_EVENTS.schema,
    "staging_songs": STAGING_SONGS.schema,
    "log_lines": "file_path STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, line STRING",
    "log_paths": "column_no BIGINT, json_path STRING",
    "song_files": "file_path STRING, landed_at TIMESTAMP_NTZ, content STRING",
    "match_labels": (
        "label_id BIGINT, reviewed_at TIMESTAMP_NTZ, song STRING, artist STRING, "
        "length DECIMAL(18,0), song_id STRING, is_match BOOLEAN"
    ),
    "erasure_requests": "userid BIGINT, requested_at TIMESTAMP_NTZ",
}

DEFAULT_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in `folder`, each a file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream with a soft limit of `batch_bytes` per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The file stream source requires a directory or glob, so use a glob for this exact path.
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    @property
    def events(self) -> DataFrame:
        return self.table("staging_events")

    @property
    def event_stream(self) -> DataFrame:
        return self.stream("staging_events")

    @property
    def catalog(self) -> DataFrame:
        return self.table("staging_songs")

    @property
    def log_records(self) -> DataFrame:
        """Raw records from the landed log files, one per line."""
        return self.table("log_lines").withColumnRenamed("line", "raw")

    @property
    def log_record_stream(self) -> DataFrame:
        return self.stream("log_lines").withColumnRenamed("line", "raw")

    @property
    def catalog_records(self) -> DataFrame:
        """Raw records from the landed catalog files, one per file."""
        return self.table("song_files").select(
            "file_path",
            F.lit(1).cast("long").alias("line_no"),
            "landed_at",
            F.col("content").alias("raw"),
        )

    @property
    def json_paths(self) -> list[str]:
        """The JSONPath for each event column. Raises `ValueError` on missing or extra paths."""
        num_columns = len(STAGING_EVENTS.columns)
        rows = self.table("log_paths").orderBy("column_no").take(num_columns + 1)
        if [row.column_no for row in rows] != list(range(1, num_columns + 1)):
            raise ValueError(
                f"log_paths must hold one path for each of the columns 1 to {num_columns}"
            )
        return [row.json_path for row in rows]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
