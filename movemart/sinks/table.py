"""Versioned Parquet tables with atomic commits and immutable data files."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from movemart import files
from movemart.functions.columns import named_columns, union_all
from movemart.operators.joins import salted_join
from movemart.operators.sieve import bloom_prefilter
from movemart.operators.skew import estimate_input_bytes
from movemart.sinks import buckets
from movemart.sinks.folders import resolve_output_folder

log = logging.getLogger(__name__)

MAX_PATCHES = 16
UNPARTITIONED = ""


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one committed table version."""

    number: int = 0
    schema: dict | None = None
    partitions: dict[str, str | None] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    # Bucket count for each bucketed folder.
    buckets: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int | str] = field(default_factory=dict)


class Table:
    """A folder of Parquet data with a manifest that lists the current subfolders.

    Each write goes to a new subfolder and becomes visible only when its manifest is committed, so
    a failed job leaves the previous version intact and readers never see a partial write. A job
    can store its ``progress`` in the same manifest to commit it atomically with the data.
    Only one writer at a time is supported. If ``lookup_by`` is set, data is bucketed by that
    column for lookups. ``compression`` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookup_by: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.lookup_by = lookup_by
        self.compression = compression
        self.version = self._latest_version()
        self._buckets = dict(self.version.buckets)

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.version.number > 0

    @property
    def progress(self) -> Mapping[str, int | str]:
        """The progress markers committed since the table was last replaced."""
        return self.version.progress

    @property
    def current_folders(self) -> list[str]:
        """The Parquet folders of the current version."""
        return [f"{self.path}/{folder}" for layer in self._layers for folder in layer]

    @property
    def superseded_folders(self) -> list[str]:
        """The obsolete folders that a retention policy can delete."""
        active_folders = [f"{folder}/" for folder in self.current_folders]
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if "v" < name < _folder_prefix(self.version.number + 1)
            and not any(
                folder.startswith(f"{self.path}/{name}/") for folder in active_folders
            )
        ]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally filtered to the key values in ``matching``."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        df = self._newest(self._layers, matching)
        return df.filter("_retired IS NULL").selectExpr(*self._schema.names)

    def read_partition(self, *partition_values: str) -> DataFrame:
        """Read one or more partitions written by ``replace_partitions``."""
        return self._scan(
            [self.version.partitions[value] for value in partition_values], self._schema
        )

    def replace(
        self,
        df: DataFrame,
        progress: Mapping[str, int | str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the whole table with ``df``, unless ``check`` raises on the written data."""
        folder = self._write(df)
        if check:
            check(self._scan([folder], df.schema))
        self._commit(
            TableVersion(
                schema=df.schema.jsonValue(),
                partitions={UNPARTITIONED: folder},
                progress=dict(progress or {}),
            )
        )

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        partition_values: Sequence[str],
        progress: Mapping[str, int | str] | None = None,
    ) -> None:
        """Replace the partitions in ``partition_values``, one folder each, and keep all others.

        ``column`` is the partition column, stored in the folder name rather than the data files.
        A listed partition with no rows in ``df`` becomes empty.
        """
        folder = self._write(df, column)
        written_folders = set(files.list_names(self.spark, f"{self.path}/{folder}"))
        partitions = self.version.partitions | {
            value: (
                f"{folder}/{column}={value}"
                if f"{column}={value}" in written_folders
                else None
            )
            for value in partition_values
        }
        schema = df.drop(column).schema.jsonValue()
        progress = {**self.progress, **(progress or {})}
        self._commit(
            replace(
                self.version, schema=schema, partitions=partitions, progress=progress
            )
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        retire: DataFrame | None = None,
        progress: Mapping[str, int | str] | None = None,
    ) -> None:
        """Upsert ``df`` by ``key`` and delete existing rows whose keys are in ``retire``.

        Keys need not be unique, and an empty ``key`` appends the rows. Only the changes are
        written, as a patch that is merged on read.
        """
        progress = {**self.progress, **(progress or {})}
        if not self.exists:
            self.replace(df, progress)
            return
        if len(self.version.patches) >= MAX_PATCHES:
            self._merge_patches()
        if retire is not None:
            tombstones = retire.selectExpr(*key, "true AS _retired")
            df = df.unionByName(tombstones, allowMissingColumns=True)
        patches = [*self.version.patches, self._write(df)]
        self._commit(
            replace(self.version, key=list(key), patches=patches, progress=progress)
        )

    def compact(self) -> None:
        """Merge the base data and patches into one folder that any Parquet reader can read."""
        if self.version.patches:
            self.replace(self.read(), self.progress)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self.version.schema)

    @property
    def _layers(self) -> list[list[str]]:
        """The folders grouped by layer: the base data, then each patch, oldest first."""
        base = [folder for folder in self.version.partitions.values() if folder]
        return [base, *([patch] for patch in self.version.patches)]

    def _scan(
        self,
        folders: Sequence[str | None],
        schema: StructType,
        bucket_ids: list[int] | None = None,
    ) -> DataFrame:
        paths = []
        for folder in filter(None, folders):
            path = f"{self.path}/{folder}"
            num_buckets = self._buckets.get(folder)
            if num_buckets and bucket_ids is not None:
                paths += buckets.list_bucket_folders(
                    self.spark, path, num_buckets, bucket_ids
                )
            else:
                paths.append(path)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _newest(
        self, layers: list[list[str]], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest layer that contains it, including tombstones."""
        bucket_ids = None
        if (
            matching is not None
            and self.lookup_by in matching.columns
            and self.version.buckets
        ):
            max_buckets = max(self.version.buckets.values())
            bucket_ids = buckets.get_bucket_ids(matching, self.lookup_by, max_buckets)
        schema = self._schema.add("_retired", "boolean")
        stored = union_all(
            self._scan(folders, schema, bucket_ids).selectExpr(
                "*", f"{layer_index} AS _layer"
            )
            for layer_index, folders in enumerate(layers)
        )
        # Wrap the key in a struct to make the join null-safe.
        stored = stored.selectExpr(
            "*", f"struct({', '.join(self.version.key)}) AS _key"
        )

        df = stored
        salt_options = {"spread_by": self._schema.names, "sample_from": stored}
        if matching is not None:
            keys = matching.distinct()
            df = salted_join(
                bloom_prefilter(df, matching),
                keys,
                keys.columns,
                "left_semi",
                **salt_options,
            )
        if self.version.key and len(layers) > 1:
            latest_layers = (
                stored.filter("_layer > 0")
                .groupBy("_key")
                .agg(*named_columns(_newest="max(_layer)"))
            )
            df = salted_join(df, latest_layers, "_key", "left", **salt_options)
            df = df.filter("_layer = coalesce(_newest, 0)")
        return df.selectExpr(*schema.names)

    def _merge_patches(self) -> None:
        """Merge the newest layers, stopping at the first that is over twice their combined size.

        An older layer is therefore rewritten only once later changes reach half its size.
        """
        layers = self._layers
        sizes = [
            estimate_input_bytes(self._scan(folders, self._schema))
            for folders in layers
        ]
        merge_start = len(layers) - 2
        while merge_start > 0 and sizes[merge_start - 1] <= 2 * sum(
            sizes[merge_start:]
        ):
            merge_start -= 1
        if merge_start == 0:
            self.compact()
        else:
            merged_patch = self._write(self._newest(layers[merge_start:]))
            patches = [*self.version.patches[: merge_start - 1], merged_patch]
            self._commit(replace(self.version, patches=patches))

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{_folder_prefix(self.version.number + 1)}-{uuid.uuid4().hex[:12]}"
        if (
            self.lookup_by
            and not partition_by
            and (num_buckets := buckets.estimate_bucket_count(df)) > 1
        ):
            df = buckets.with_bucket(df, self.lookup_by, num_buckets)
            partition_by = buckets.BUCKET_COLUMN
            self._buckets[folder] = num_buckets
        path = f"{self.path}/{folder}"
        df.write.parquet(path, partitionBy=partition_by, compression=self.compression)
        return folder

    def _commit(self, version: TableVersion) -> None:
        active_folders = [*version.partitions.values(), *version.patches]
        bucket_counts = {
            folder: count
            for folder, count in self._buckets.items()
            if folder in active_folders
        }
        version = replace(
            version, number=self.version.number + 1, buckets=bucket_counts
        )
        manifest_path = f"{self.path}/_versions/{version.number:08d}.json"
        files.create_file_atomically(
            self.spark, manifest_path, json.dumps(asdict(version)).encode()
        )
        self.version = version
        log.info("Published version %d of %s", version.number, self.path)

    def _latest_version(self) -> TableVersion:
        manifest_path = files.find_last_match(
            self.spark, f"{self.path}/_versions/*.json"
        )
        return (
            TableVersion(**json.loads(files.read_text(self.spark, manifest_path)))
            if manifest_path
            else TableVersion()
        )


def _folder_prefix(version: int) -> str:
    return f"v{version:08d}"


def publish(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Replace the table ``<output_dir>/<name>`` with ``df`` and read it back."""
    spark = df.sparkSession
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")
    table.replace(df)
    return table.read()
