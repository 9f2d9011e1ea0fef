"""Fixed schemas of the bank tables and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable across files and lets the
Parquet scan prune columns and push filters down. Identifiers are opaque 64-bit integers,
money is decimal(18,2) and timestamps are naive (no zone).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "bank_customers": _schema(
        ("customer_id", _L), ("name", _S), ("join_date", _S), ("state", _S), ("city", _S)),
    "accounts": _schema(
        ("account_id", _L), ("customer_id", _L), ("account_type", _S), ("balance", _MONEY)),
    "txns": _schema(
        ("transaction_id", _L), ("account_id", _L), ("transaction_date", _TS), ("amount", _MONEY),
        ("transaction_type", _S), ("season", _S), ("ingested_at", _TS)),
    "fraud_txns": _schema(
        ("transaction_id", _L), ("customer_id", _L), ("state", _S), ("transaction_date", _TS),
        ("transaction_type", _S), ("amount", _MONEY), ("fraud", _I)),
    "cards": _schema(
        ("card_id", _L), ("customer_id", _L), ("card_type", _S), ("issued_date", _TS),
        ("expiration_date", _TS)),
    "loans": _schema(
        ("loan_id", _L), ("customer_id", _L), ("loan_type", _S), ("loan_amount", _MONEY),
        ("interest_rate", _S), ("loan_start_date", _TS), ("loan_end_date", _TS)),
    "support_calls": _schema(
        ("call_id", _L), ("customer_id", _L), ("call_date", _TS), ("issue_type", _S),
        ("resolved", _S), ("call_duration", _D), ("first_call_resolution", _S)),
    "chat_messages": _schema(
        ("conv_id", _L), ("turn", _I), ("role", _S), ("text", _S), ("sent_at", _TS)),
    "geo_states": _schema(("state_name", _S), ("state_code", _S)),
}

#: The tables the loader and the dashboards work with, in load order.
BANK_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one bank table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class BankTables:
    """Lazy handles on the bank tables of one folder; each is read on first use."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("bank_customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def txns(self) -> DataFrame:
        return self.table("txns")

    @property
    def fraud(self) -> DataFrame:
        return self.table("fraud_txns")

    @property
    def cards(self) -> DataFrame:
        return self.table("cards")

    @property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @property
    def calls(self) -> DataFrame:
        return self.table("support_calls")

    @property
    def messages(self) -> DataFrame:
        return self.table("chat_messages")

    @property
    def regions(self) -> DataFrame:
        return self.table("geo_states")
