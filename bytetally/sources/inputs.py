"""Input table definitions. Every table is read with an explicit schema, never an inferred one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bytetally import schemas

# By default, a file stream skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"
# Streams process a backlog in micro-batches of roughly this size, checkpointing after each one.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


@dataclass(frozen=True)
class InputSource:
    """An input table: its name in the data directory, its schema and an optional micro-batch size limit."""

    name: str
    schema: str
    max_batch_bytes: int | None = None

    def path_in(self, data_dir: str) -> str:
        """Return the path of this table's Parquet file or directory under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def scan(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read files with this table's schema from any path, in any format that Spark supports."""
        return (
            spark.read.schema(self.schema)
            .option("mode", "FAILFAST")
            .format(file_format)
            .load(path)
        )

    def follow(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        max_batch_bytes: int | None = None,
    ) -> DataFrame:
        """Stream existing and newly arriving files under ``path``, recursively.

        ``max_batch_bytes`` splits a large backlog into separately checkpointed micro-batches. Do not set it
        for polls that span multiple files, because each poll must be validated as a whole.
        """
        reader = spark.readStream.schema(self.schema).format(file_format)
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.load(
            path,
            mode="FAILFAST",
            maxFileAge=_UNLIMITED_FILE_AGE,
            recursiveFileLookup=True,
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir`` as a batch DataFrame."""
        return self.scan(spark, self.path_in(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir`` as a streaming DataFrame."""
        return self.follow(
            spark, self.path_in(data_dir), max_batch_bytes=self.max_batch_bytes
        )


HISTORY = InputSource("bucket_snapshots", schemas.SNAPSHOTS_SCHEMA)
PRICING = InputSource("pricing_export", schemas.PRICING_EXPORT_SCHEMA)
POLLED_SERIES = InputSource("metric_series", schemas.METRIC_SERIES_SCHEMA)
PAGES = InputSource("response_pages", schemas.RESPONSE_PAGES_SCHEMA)
POINTS = InputSource(
    "metric_points", schemas.METRIC_POINTS_SCHEMA, MAX_BYTES_PER_TRIGGER
)
STAGED = InputSource(
    "staged_records", schemas.STAGED_RECORDS_SCHEMA, MAX_BYTES_PER_TRIGGER
)
ATTEMPTS = InputSource("collector_attempts", schemas.COLLECTOR_ATTEMPTS_SCHEMA)
BILL = InputSource("billing_lines", schemas.BILLING_LINES_SCHEMA)
BUDGETS = InputSource("project_budgets", schemas.PROJECT_BUDGETS_SCHEMA)
ACTIVITY = InputSource("bucket_activity", schemas.BUCKET_ACTIVITY_SCHEMA)
