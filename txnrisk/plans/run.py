"""Shared job context: input and output directories, the feature table and the deployed model."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from txnrisk.ml.bundle import ModelBundle, BundleStore, load_bundle
from txnrisk.operators import requests
from txnrisk.operators.features import build_features, enrich, with_calendar
from txnrisk.schemas import CSV_SCHEMAS
from txnrisk.sources import files
from txnrisk.sources.feature_table import UNKNOWN_SOURCE, FeatureTable
from txnrisk.sources.tables import Tables
from txnrisk.workspace import materialize, resolve_output_folder


class Run:
    """Context for a single job run. Runs with the same ``output_dir`` share the feature table stored there.

    The stored table is reused only if the files of the three base tables are unchanged since it was built.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.inputs = Tables(spark, data_dir)
        self._output_dir = output_dir
        self._parsed: DataFrame | None = None

    @cached_property
    def outputs(self) -> Tables:
        return Tables(self.spark, resolve_output_folder(self.spark, self._output_dir))

    def path(self, name: str) -> str:
        return f"{self.outputs.folder}/{name}"

    @property
    def feature_table(self) -> FeatureTable:
        return FeatureTable(self.spark, self.outputs.folder)

    @property
    def bundle_store(self) -> BundleStore:
        return BundleStore(self.spark, self.path("model"))

    def derive_features(self) -> DataFrame:
        return build_features(
            self.inputs.transactions, self.inputs.customers, self.inputs.merchants
        )

    @cached_property
    def source(self) -> str:
        """The fingerprint of the base tables. Skipped without an ``output_dir``, since the output is never reused."""
        table_paths = [
            f"{self.inputs.folder}/card_{kind}.parquet" for kind in CSV_SCHEMAS
        ]
        return (
            files.fingerprint_files(self.spark, table_paths)
            if self._output_dir
            else UNKNOWN_SOURCE
        )

    def rebuild_features(self) -> DataFrame:
        """Recompute and overwrite the entire feature table."""
        source_fingerprint = self.source
        self.feature_table.replace(self.derive_features(), source_fingerprint)
        return self.feature_table.read()

    def stored_features(self) -> DataFrame:
        """Return the stored feature table, rebuilding it first if it is missing, incomplete or stale."""
        return (
            self.feature_table.read()
            if self._has_current_features()
            else self.rebuild_features()
        )

    def features(self) -> DataFrame:
        """Return the stored features if they are current; otherwise compute them without writing the table.

        Intended for jobs that read the features only once.
        """
        return (
            self.feature_table.read()
            if self._has_current_features()
            else self.derive_features()
        )

    def payments(self) -> DataFrame:
        """Return transactions enriched with customer profile, merchant category, hour and day of week.

        Like ``features``, but for jobs that need no history-based features.
        """
        if self._has_current_features():
            return self.feature_table.read()
        return with_calendar(
            enrich(
                self.inputs.transactions, self.inputs.customers, self.inputs.merchants
            )
        )

    def _has_current_features(self) -> bool:
        return bool(self._output_dir) and self.feature_table.source() == self.source

    def deployed_model(self, model_dir: str | None = None) -> ModelBundle:
        """Load the model bundle from ``model_dir``, defaulting to the input directory."""
        return load_bundle(self.spark, model_dir or self.inputs.folder)

    def requests(self) -> DataFrame:
        """Return the deduplicated raw requests."""
        return self.inputs.requests.distinct()

    def parsed_requests(self) -> DataFrame:
        """Return each request with its typed fields and validation ``errors``."""
        return requests.parse(self.requests()) if self._parsed is None else self._parsed

    def keep_parsed_requests(self) -> None:
        """Materialize the parsed requests to avoid reparsing in jobs that read them multiple times."""
        self._parsed = materialize(self.parsed_requests())

    def request_features(self) -> DataFrame:
        """Return the accepted requests with their feature columns."""
        return requests.with_features(
            self.parsed_requests().filter(requests.is_accepted())
        )
