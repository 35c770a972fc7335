"""Track which files of a raw table an incremental job has not yet processed."""

import hashlib
import json
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from movemart import files
from movemart.sources.bronze import CATALOG_PREFIX, catalog_name, read_table, table_path
from movemart.sources.footers import validate_file_schemas
from movemart.sources.schemas import SCHEMAS

# Split a backlog into micro-batches so that an interruption does not lose all progress.
MAX_BATCH_BYTES = 2**40
# By default, the file source ignores files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


class IncrementalFileSource:
    """The files added to ``table`` since the job writing to ``job_folder`` last completed.

    Only these files are validated and read into ``rows``. They stay pending until the job calls
    ``acknowledge`` or exits its ``with`` block cleanly, so it must tolerate at-least-once delivery.
    A catalog table may use any format, so any new file causes the whole table to be reprocessed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str, job_folder: str):
        self._spark = spark
        self._data_dir = data_dir
        self._table = table
        self._ledger = f"{job_folder}/_arrivals/{table}"
        processed = self._acknowledged()
        if data_dir.startswith(CATALOG_PREFIX):
            table_df = read_table(spark, data_dir, table)
            self._entries = sorted(
                set(table_df.inputFiles() or [uuid.uuid4().hex]) - processed
            )
            self.rows: DataFrame = table_df if self._entries else self._read([])
        else:
            all_files = files.list_data_files(spark, table_path(data_dir, table))
            new_files = [
                file for file in all_files if json.dumps(file) not in processed
            ]
            validate_file_schemas(spark, table, new_files)
            self._entries = [json.dumps(file) for file in new_files]
            self.rows = self._read(new_files)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.acknowledge()

    def __bool__(self) -> bool:
        return bool(self._entries)

    @property
    def digest(self) -> str:
        """The SHA-256 hash that identifies the set of pending files."""
        return hashlib.sha256("\n".join(self._entries).encode()).hexdigest()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, oldest file first, resuming from the query's checkpoint."""
        schema = SCHEMAS[self._table]
        reader = self._spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        if self._data_dir.startswith(CATALOG_PREFIX):
            return reader.table(catalog_name(self._data_dir, self._table)).select(
                *schema.names
            )
        # The file source accepts a single file only when its path is a glob pattern.
        return reader.schema(schema).parquet(
            table_path(self._data_dir, f"{{{self._table}}}")
        )

    def acknowledge(self) -> None:
        """Mark the pending files as processed and clear ``rows``."""
        if self._entries:
            listing = "\n".join(self._entries).encode()
            files.create_file_atomically(
                self._spark, f"{self._ledger}/{self.digest}.txt", listing
            )
            self._entries, self.rows = [], self._read([])

    def _read(self, data_files: list[files.DataFile]) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[self._table]).parquet(
            *(file.path for file in data_files)
        )

    def _acknowledged(self) -> set[str]:
        if not files.find_last_match(self._spark, f"{self._ledger}/*.txt"):
            return set()
        entries = self._spark.read.text(self._ledger, pathGlobFilter="*.txt")
        return {entry for (entry,) in entries.collect()}
