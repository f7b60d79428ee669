"""The execution context of a job: its inputs, configuration and output folder."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from switchboard.config.api import ApiConfig
from switchboard.config.contracts import CONTRACTS_PREFIX, ContractSet, parse_contracts
from switchboard.config.files import collect_config
from switchboard.errors import ParameterError
from switchboard.functions.keys import has_suffix
from switchboard.session import run_concurrently, configure, get_shared_folder
from switchboard.sinks.tables import write_table
from switchboard.sources.landing import CONFIG_FILES, LandingZone
from switchboard.storage import join_path

_log = logging.getLogger(__name__)


class Workspace:
    """Context for one execution. Without ``output_dir``, it is a trial run that writes to a new shared subfolder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        configure(spark)
        self.spark = spark
        self.landing = LandingZone(spark, data_dir)
        self.execution = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        folder = self._output_dir or join_path(
            get_shared_folder(self.spark), f"trial-{self.execution}"
        )
        _log.info("execution %s writes to %s", self.execution, folder)
        return str(folder)

    def path(self, *parts: str) -> str:
        return join_path(self.output_dir, *parts)

    def bucket_path(self, bucket: str, *parts: str) -> str:
        """Return a path under the bucket's folder, or under the output folder for unmapped buckets and trial runs."""
        folder = self._output_dir and self.landing.buckets.get(bucket)
        return join_path(folder or self.output_dir, *parts)

    def own_path(self, *parts: str) -> str:
        """Return this execution's partition path in a table, so executions never overwrite each other's output."""
        return self.path(*parts, f"execution={self.execution}")

    @cached_property
    def api(self) -> ApiConfig:
        files_df = self.landing.files(CONFIG_FILES)
        return ApiConfig(
            lambda keys: collect_config(files_df.where(col("file_key").isin(*keys)))
        )

    def contract_files(self) -> DataFrame:
        key = col("file_key")
        files_df = self.landing.files(CONFIG_FILES).where(
            key.startswith(CONTRACTS_PREFIX) & has_suffix(key, ".json")
        )
        return files_df.withColumn("contract_key", key)

    def contracts(self, contract_key: str | None = None) -> ContractSet:
        """Load all data contracts, or only the one identified by ``contract_key``."""
        files_df = self.contract_files()
        raw_contracts = collect_config(
            files_df.where(col("file_key") == contract_key)
            if contract_key
            else files_df
        )
        if contract_key and not raw_contracts:
            raise ParameterError(f"there is no data contract {contract_key!r}")
        contracts = parse_contracts(raw_contracts)
        for key, reason in contracts.broken.items():
            _log.warning("%s is set aside: %s", key, reason)
        return contracts

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under ``reports/<name>`` and return the written table."""
        return write_table(df, self.own_path("reports", name))

    def write(self, *steps: Callable[[], object], **reports: DataFrame) -> list:
        """Run the write ``steps`` and write the ``reports`` concurrently; return the results in order."""
        report_writers = [
            partial(write_table, df, self.own_path("reports", name))
            for name, df in reports.items()
        ]
        return run_concurrently(self.spark, *steps, *report_writers)
