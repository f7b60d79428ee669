"""Load the core table with each contract's sensitive columns encrypted using AES-GCM."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array,
    base64,
    col,
    lit,
    to_json,
    transform,
    unbase64,
    when,
)

from switchboard.config.contracts import ContractSet
from switchboard.errors import ConfigError
from switchboard.functions.literals import is_in
from switchboard.functions.text import null_string
from switchboard.operators.audit import LINEAGE_COLUMNS, resolve_run_metadata
from switchboard.operators.records import filter_valid_records, deduplicate_records
from switchboard.plans.contract_loads import ContractRun, read_records
from switchboard.session import stage
from switchboard.sinks.refined import RUN_DAY, all_rows
from switchboard.workspace import Workspace

# Holds the hex-encoded key. Spark redacts settings with 'secret' in their name from its logs.
KEY_SETTING = "spark.switchboard.encryption.secret"
ENCRYPTED_FOLDER = "encrypted"
# This key is publicly known, so it must only be used for trial runs.
TRIAL_KEY = hashlib.sha256(b"a published key, for trials only").digest()


def key_id(key: bytes) -> str:
    """Return a fingerprint that identifies the key without revealing it."""
    return hashlib.sha256(b"key id " + key).hexdigest()[:16]


def get_encryption_key(spark: SparkSession) -> bytes:
    """Return the configured encryption key, falling back to the trial key."""
    hex_key = spark.conf.get(KEY_SETTING, TRIAL_KEY.hex())
    if len(hex_key) not in (32, 48, 64) or set(hex_key.lower()) - set(
        "0123456789abcdef"
    ):
        raise ConfigError(f"{KEY_SETTING} must be 32, 48 or 64 hex digits")
    return bytes.fromhex(hex_key)


def _apply_cipher(
    df: DataFrame, contracts: ContractSet, key: bytes, cipher: Callable[..., Column]
) -> DataFrame:
    # Pass the key as a scalar subquery, because a literal would be exposed in the query plan.
    key_col = df.sparkSession.createDataFrame(pa.table({"key": [key]})).scalar()
    cipher_columns = {}
    for name in df.columns:
        if contract_keys := [
            contract.key
            for contract in contracts
            if name in contract.encrypted and name not in LINEAGE_COLUMNS
        ]:
            text = col(name).cast("string")
            aad = to_json(array(*LINEAGE_COLUMNS, lit(name)))
            cipher_columns[name] = when(
                is_in(col("contract_key"), contract_keys), cipher(text, key_col, aad)
            ).otherwise(text)
    return df.withColumns(cipher_columns)


def encrypt_columns(df: DataFrame, contracts: ContractSet, key: bytes) -> DataFrame:
    """Encrypt the columns that each row's contract lists under ``encryption`` to Base64 ciphertext.

    Each value uses a random nonce, so equal plaintexts produce different ciphertexts. The contract, file and column
    are bound as additional authenticated data (AAD), so a value moved to another cell fails to decrypt. Nulls stay null.
    """
    return _apply_cipher(
        df,
        contracts,
        key,
        lambda text, key_col, aad: base64(
            aes_encrypt(text, key_col, lit("GCM"), aad=aad)
        ),
    )


def decrypt_columns(df: DataFrame, contracts: ContractSet, key: bytes) -> DataFrame:
    """Decrypt the output of ``encrypt_columns`` to strings. A wrong key or a tampered value raises an error."""
    return _apply_cipher(
        df,
        contracts,
        key,
        lambda text, key_col, aad: aes_decrypt(
            unbase64(text), key_col, lit("GCM"), aad=aad
        ).cast("string"),
    )


def transcripts_sensitive_encryption(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract_key: str | None = None,
    run_id: str | None = None,
    run_time: str | None = None,
) -> DataFrame:
    """Append to the core table under ``encrypted/``, with document numbers, names and messages encrypted.

    The key is read from ``spark.switchboard.encryption.secret``, and each row stores its fingerprint in ``key_id``.
    The setting is optional only for trial runs (no ``output_dir``). A technical column derived from a sensitive
    column is encrypted only if the contract also lists it.

    The files are parsed twice so that no plaintext value is written to a checkpoint or a report.
    Set ``spark.io.encryption.enabled`` to have Spark encrypt shuffle files as well.
    """
    key = get_encryption_key(spark)
    if key == TRIAL_KEY and output_dir is not None:
        raise ConfigError(
            f"set {KEY_SETTING} to the key that the table is encrypted with"
        )
    workspace = Workspace(spark, data_dir, output_dir)
    contracts = workspace.contracts(contract_key).not_empty()
    records_df = read_records(workspace, contracts)
    redacted_problems = transform(
        "problems", lambda problem: problem.withField("raw_value", null_string())
    )
    validation_df = stage(
        records_df.select(
            *LINEAGE_COLUMNS, "status", redacted_problems.alias("problems")
        )
    )
    run = ContractRun.over(
        workspace,
        contracts,
        resolve_run_metadata(run_id, run_time),
        deduplicate_records(filter_valid_records(records_df), contracts),
        validation_df,
    )
    # Encryption is non-deterministic, so stage the result to return the same ciphertexts that are written.
    loads = [
        (
            table,
            stage(
                encrypt_columns(df, contracts, key).withColumn(
                    "key_id", lit(key_id(key))
                )
            ),
        )
        for table, df in run.loads("core", ENCRYPTED_FOLDER)
    ]
    run.write(loads)
    return all_rows(loads).drop(*RUN_DAY)
