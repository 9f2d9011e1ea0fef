"""Readers, the typed loader and the outbox sink."""

from ledgerlens.sources.tables import BANK_TABLES, SCHEMAS, BankTables, read_table, table_path

__all__ = ["BANK_TABLES", "SCHEMAS", "BankTables", "read_table", "table_path"]
