"""Reading the ledger sources directly from the operational database over JDBC.

The posting and balance facts are read in parallel slices of their date
column (``partitionColumn`` with bounds), the dimensions in one piece.  Columns
are read as their declared types (``customSchema``; an unbounded ``numeric``
would otherwise arrive as ``decimal(38,18)``) and each table is then conformed
to its declared schema, exactly as the file sources.
The JDBC driver of the database must be on the cluster's class path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerflow.sources.schemas import SOURCE_SCHEMAS
from ledgerflow.sources.tables import LedgerSources, sources_from_frames

FACT_DATE_COLUMNS = {"ft_posting_f": "oper_date", "ft_balance_f": "on_date"}


def read_sources_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    *,
    schema: str = "dds",
    first_day: dt.date = dt.date(2000, 1, 1),
    last_day: dt.date = dt.date(2050, 12, 31),
    slices: int = 64,
) -> LedgerSources:
    """The six sources from ``schema`` on the database at ``url``."""
    frames = {}
    for name, declared in SOURCE_SCHEMAS.items():
        custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in declared.fields)
        reader = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("dbtable", f"{schema}.{name}")
            .option("customSchema", custom)
        )
        for key, value in properties.items():
            reader = reader.option(key, value)
        if name in FACT_DATE_COLUMNS:
            reader = (
                reader.option("partitionColumn", FACT_DATE_COLUMNS[name])
                .option("lowerBound", first_day.isoformat())
                .option("upperBound", last_day.isoformat())
                .option("numPartitions", str(slices))
            )
        frames[name] = reader.load()
    return sources_from_frames(frames)
