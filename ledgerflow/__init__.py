"""Bank-ledger reporting on Spark.

Double-entry postings, balance snapshots and date-versioned account, currency,
exchange-rate and ledger tables become a daily account turnover mart, a monthly
Form 101 trial balance split into rouble and foreign-currency columns, and daily
posting extremes.  Marts are refreshed one period at a time, in batch or from a
stream, exported to and imported from CSV, reconciled against an edited copy and
audited in log tables.

Everything is expressed with DataFrame and Spark SQL operations and exact
decimal arithmetic, so Catalyst prunes columns, pushes date filters into the
Parquet scans and plans the joins.
"""

from ledgerflow.sources.tables import LedgerSources, read_sources

__all__ = ["LedgerSources", "read_sources"]
