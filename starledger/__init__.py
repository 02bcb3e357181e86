"""starledger: a Spark-native star-schema ETL and analytics library for an
exchange-style account ledger (users, level history, deposits, withdrawals
and login events)."""

__version__ = "0.1.0"
