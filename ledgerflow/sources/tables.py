"""Reading the ledger source tables with their declared schemas.

A source is read from ``<root>/<name>.parquet``.  Its stored columns must be
readable as the declared ones: the same type, or a lossless widening (a
narrower integer, or a decimal with no more integer and fractional digits).
Anything else fails the job before any data is processed, so a mistyped
upstream extract never produces a quietly wrong report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerflow.sources import schemas


class SourceSchemaError(ValueError):
    """A stored table lacks a declared column or stores it with an unreadable type."""


_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def readable_as(stored: DataType, declared: DataType) -> bool:
    """True when every value of ``stored`` converts to ``declared`` without loss."""
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_RANK and type(declared) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(stored)] <= _INTEGRAL_RANK[type(declared)]
    if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
        return stored.scale <= declared.scale and (stored.precision - stored.scale) <= (
            declared.precision - declared.scale
        )
    if isinstance(stored, TimestampType) and isinstance(declared, TimestampNTZType):
        return True
    return False


def conform_source(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Select the declared columns in declared order, checking and casting types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not readable_as(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"{name}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str, declared: StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``, conformed to ``declared`` when given."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform_source(df, declared, name) if declared is not None else df


@dataclass(frozen=True)
class LedgerSources:
    """The six source DataFrames a ledger job reads."""

    postings: DataFrame
    balances: DataFrame
    accounts: DataFrame
    currencies: DataFrame
    rates: DataFrame
    ledger: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "ft_posting_f": self.postings,
            "ft_balance_f": self.balances,
            "md_account_d": self.accounts,
            "md_currency_d": self.currencies,
            "md_exchange_rate_d": self.rates,
            "md_ledger_account_s": self.ledger,
        }


def read_sources(spark: SparkSession, root: str) -> LedgerSources:
    """Read the six ledger sources under ``root`` with their declared schemas."""
    frames = {name: read_table(spark, root, name, schema) for name, schema in schemas.SOURCE_SCHEMAS.items()}
    return LedgerSources(
        postings=frames["ft_posting_f"],
        balances=frames["ft_balance_f"],
        accounts=frames["md_account_d"],
        currencies=frames["md_currency_d"],
        rates=frames["md_exchange_rate_d"],
        ledger=frames["md_ledger_account_s"],
    )


def sources_from_frames(frames: dict[str, DataFrame]) -> LedgerSources:
    """Build sources from DataFrames already in memory, conforming each one."""
    conformed = {name: conform_source(frames[name], schema, name) for name, schema in schemas.SOURCE_SCHEMAS.items()}
    return LedgerSources(
        postings=conformed["ft_posting_f"],
        balances=conformed["ft_balance_f"],
        accounts=conformed["md_account_d"],
        currencies=conformed["md_currency_d"],
        rates=conformed["md_exchange_rate_d"],
        ledger=conformed["md_ledger_account_s"],
    )
