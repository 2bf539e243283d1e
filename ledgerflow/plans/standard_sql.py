"""Reference SQL for the standard queries, in DuckDB's dialect.

Each constant states in plain SQL what the query of the same name in
``ledgerflow.plans.standard`` returns, over views named after the source tables.
The SQL is written in the direct form (convert every leg, join before summing),
so it checks the Spark plans' rewrites: summing legs before joining, reducing
balances and turnover per account, and multiplying by row counts.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.plans import standard as std


def _d(value: dt.date) -> str:
    return f"DATE '{value.isoformat()}'"


_ONE = "CAST(1 AS DECIMAL(14,8))"


def _month_bounds(d: dt.date) -> tuple[str, str, str]:
    first = d.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return _d(first), _d(nxt - dt.timedelta(days=1)), _d(nxt)


DROPPED_LEGS_SQL = """
WITH legs AS (
  SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting_f
  WHERE oper_date IS NOT NULL
  UNION ALL
  SELECT oper_date, 'debit', debet_account_rk, debet_amount FROM ft_posting_f WHERE oper_date IS NOT NULL
)
SELECT l.oper_date, l.side, l.account_rk, l.amount,
       CASE WHEN NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = l.account_rk
                              AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
            THEN 'no_account' ELSE 'not_opened_in_month' END AS reason
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = l.account_rk
                   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
                   AND a.data_actual_date BETWEEN CAST(date_trunc('month', l.oper_date) AS DATE) AND last_day(l.oper_date))
"""

_MONTH_FIRST, _MONTH_LAST, _MONTH_NEXT = _month_bounds(std.REPORT_DATE)


# -- extremes ------------------------------------------------------------------

_EXTREMES = """
  CAST(MIN(COALESCE(credit_amount, 0)) AS DECIMAL(23,8)) AS min_credit_amount,
  CAST(MAX(COALESCE(credit_amount, 0)) AS DECIMAL(23,8)) AS max_credit_amount,
  CAST(MIN(COALESCE(debet_amount, 0)) AS DECIMAL(23,8)) AS min_debit_amount,
  CAST(MAX(COALESCE(debet_amount, 0)) AS DECIMAL(23,8)) AS max_debit_amount"""

POSTING_EXTREMES_SQL = f"""
SELECT {_d(std.EXTREMES_DATE)} AS transaction_date, {_EXTREMES}
FROM ft_posting_f WHERE oper_date = {_d(std.EXTREMES_DATE)}
"""
EXTREMES_EXPORT_SQL = POSTING_EXTREMES_SQL
EXTREMES_SQL_FUNCTION_SQL = POSTING_EXTREMES_SQL

EXTREMES_ALL_DATES_SQL = f"""
SELECT oper_date AS transaction_date, {_EXTREMES}
FROM ft_posting_f WHERE oper_date IS NOT NULL GROUP BY oper_date
"""

POSTING_DATES_SQL = "SELECT DISTINCT oper_date FROM ft_posting_f"

# -- account versions ----------------------------------------------------------

_R = _d(std.REPORT_DATE)
_ACC_COLS = "account_rk, account_number, char_type, currency_rk, data_actual_date, data_actual_end_date"


def _valid(alias: str, start: str = "data_actual_date", end: str = "data_actual_end_date", day: str = _R) -> str:
    return f"{day} BETWEEN {alias}.{start} AND {alias}.{end}"


ACCOUNT_SNAPSHOT_AS_OF_SQL = f"SELECT {_ACC_COLS} FROM md_account_d a WHERE {_valid('a')}"

ACCOUNTS_OPENED_IN_MONTH_SQL = (
    f"SELECT {_ACC_COLS} FROM md_account_d WHERE data_actual_date BETWEEN {_MONTH_FIRST} AND {_MONTH_LAST}"
)

ACCOUNT_CURRENCY_CLASS_SQL = f"""
SELECT a.account_rk, a.currency_rk, c.currency_code,
       CASE WHEN c.currency_code IN ('643', '810') THEN 'rub' WHEN c.currency_code IS NOT NULL THEN 'val' END
         AS currency_class
FROM md_account_d a JOIN md_currency_d c ON c.currency_rk = a.currency_rk
WHERE {_valid('a')} AND {_valid('c')}
"""

ACCOUNT_LEDGER_MAP_SQL = f"""
SELECT a.account_rk, substr(a.account_number, 1, 5) AS ledger_account, s.chapter, a.char_type AS characteristic
FROM md_account_d a JOIN md_ledger_account_s s ON substr(a.account_number, 1, 5) = CAST(s.ledger_account AS VARCHAR)
WHERE {_valid('a')} AND {_valid('s', 'start_date', 'end_date')}
"""

OPENING_BALANCES_SQL = f"""
SELECT a.account_rk, CAST({_MONTH_FIRST} - INTERVAL 1 DAY AS DATE) AS on_date, b.balance_out
FROM md_account_d a LEFT JOIN ft_balance_f b
  ON b.account_rk = a.account_rk AND b.on_date = {_MONTH_FIRST} - INTERVAL 1 DAY
WHERE {_valid('a')}
"""

UNMAPPED_ACCOUNTS_SQL = f"""
SELECT a.account_rk, a.account_number, a.currency_rk,
  CASE WHEN NOT EXISTS (SELECT 1 FROM md_ledger_account_s s WHERE {_valid('s', 'start_date', 'end_date')}
                        AND CAST(s.ledger_account AS VARCHAR) = substr(a.account_number, 1, 5)) THEN 'no_ledger'
       ELSE 'no_currency' END AS reason
FROM md_account_d a
WHERE {_valid('a')} AND (
  NOT EXISTS (SELECT 1 FROM md_ledger_account_s s WHERE {_valid('s', 'start_date', 'end_date')}
              AND CAST(s.ledger_account AS VARCHAR) = substr(a.account_number, 1, 5))
  OR NOT EXISTS (SELECT 1 FROM md_currency_d c WHERE {_valid('c')} AND c.currency_rk = a.currency_rk))
"""

MISSING_OPENING_BALANCES_SQL = f"""
SELECT DISTINCT a.account_rk, substr(a.account_number, 1, 5) AS ledger_account
FROM md_ledger_account_s s
JOIN md_account_d a ON substr(a.account_number, 1, 5) = CAST(s.ledger_account AS VARCHAR)
JOIN md_currency_d c ON c.currency_rk = a.currency_rk
WHERE {_valid('s', 'start_date', 'end_date')} AND {_valid('a')} AND {_valid('c')}
  AND NOT EXISTS (SELECT 1 FROM ft_balance_f b WHERE b.account_rk = a.account_rk
                  AND b.on_date = {_MONTH_FIRST} - INTERVAL 1 DAY)
"""

ACCOUNT_VERSION_OVERLAPS_SQL = """
WITH v AS (SELECT * FROM md_account_d WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL),
days AS (SELECT account_rk, CAST(unnest(generate_series(data_actual_date, data_actual_end_date, INTERVAL 1 DAY)) AS DATE) AS day
         FROM v WHERE data_actual_date <= data_actual_end_date),
doubled AS (SELECT account_rk, day FROM days GROUP BY account_rk, day HAVING COUNT(*) >= 2)
SELECT d.account_rk, (SELECT COUNT(*) FROM v WHERE v.account_rk = d.account_rk) AS versions,
       COUNT(*) AS overlap_days, MIN(day) AS first_overlap_day
FROM doubled d GROUP BY d.account_rk
"""

ACCOUNT_NUMBER_CHECK_SQL = """
SELECT a.account_rk, a.account_number, a.currency_rk, a.data_actual_date,
  CASE
    WHEN a.account_number IS NULL OR NOT regexp_full_match(a.account_number, '[0-9]{20}') THEN 'bad_format'
    WHEN NOT EXISTS (SELECT 1 FROM md_currency_d c WHERE c.currency_rk = a.currency_rk
                     AND a.data_actual_date BETWEEN c.data_actual_date AND c.data_actual_end_date) THEN 'unknown_currency'
    WHEN NOT EXISTS (SELECT 1 FROM md_currency_d c WHERE c.currency_rk = a.currency_rk
                     AND a.data_actual_date BETWEEN c.data_actual_date AND c.data_actual_end_date
                     AND substr(a.account_number, 6, 3) =
                         CASE WHEN c.currency_code IN ('643', '810') THEN '810' ELSE c.currency_code END)
      THEN 'currency_mismatch'
  END AS reason
FROM md_account_d a
WHERE reason IS NOT NULL
"""

# -- rates ----------------------------------------------------------------------

_H0, _H1 = _d(std.HISTORY_FIRST), _d(std.HISTORY_LAST)
_RATE_DAYS = f"""
cal AS (SELECT c.currency_rk, CAST(g.day AS DATE) AS day
        FROM (SELECT DISTINCT currency_rk FROM md_exchange_rate_d) c,
             (SELECT unnest(generate_series({_H0}, {_H1}, INTERVAL 1 DAY)) AS day) g),
best AS (SELECT cal.currency_rk, cal.day,
                arg_max(er.reduced_cource, (er.data_actual_date, er.reduced_cource)) AS in_force
         FROM cal JOIN md_exchange_rate_d er ON er.currency_rk = cal.currency_rk
              AND cal.day BETWEEN er.data_actual_date AND er.data_actual_end_date
         GROUP BY cal.currency_rk, cal.day),
in_force_daily AS (SELECT cal.currency_rk, cal.day,
                COALESCE(b.in_force, last_value(b.in_force IGNORE NULLS) OVER (
                  PARTITION BY cal.currency_rk ORDER BY cal.day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS rate,
                b.in_force IS NULL AS carried
         FROM cal LEFT JOIN best b ON b.currency_rk = cal.currency_rk AND b.day = cal.day)"""

RATE_AS_OF_DAILY_SQL = f"WITH {_RATE_DAYS} SELECT currency_rk, day, rate, carried FROM in_force_daily"

RATE_DAILY_CHANGES_SQL = f"""
WITH {_RATE_DAYS},
ch AS (SELECT currency_rk, day, rate, lag(rate) OVER (PARTITION BY currency_rk ORDER BY day) AS prev_rate FROM in_force_daily)
SELECT currency_rk, day, rate, prev_rate, CAST(rate - prev_rate AS DECIMAL(15,8)) AS change
FROM ch WHERE day > {_H0}
"""

RATE_COVERAGE_GAPS_SQL = f"""
WITH cal AS (SELECT c.currency_rk, CAST(g.day AS DATE) AS day
             FROM (SELECT DISTINCT currency_rk FROM md_exchange_rate_d) c,
                  (SELECT unnest(generate_series({_H0}, {_H1}, INTERVAL 1 DAY)) AS day) g),
bare AS (SELECT * FROM cal WHERE NOT EXISTS (
           SELECT 1 FROM md_exchange_rate_d er WHERE er.currency_rk = cal.currency_rk
           AND cal.day BETWEEN er.data_actual_date AND er.data_actual_end_date)),
runs AS (SELECT currency_rk, day,
                day - CAST(row_number() OVER (PARTITION BY currency_rk ORDER BY day) AS INTEGER) AS grp FROM bare)
SELECT currency_rk, MIN(day) AS gap_start, MAX(day) AS gap_end, CAST(COUNT(*) AS INTEGER) AS gap_days
FROM runs GROUP BY currency_rk, grp
"""

RATE_OVERLAPS_SQL = f"""
WITH cal AS (SELECT CAST(unnest(generate_series({_H0}, {_H1}, INTERVAL 1 DAY)) AS DATE) AS day)
SELECT er.currency_rk, cal.day, COUNT(*) AS versions, MIN(er.reduced_cource) AS min_rate, MAX(er.reduced_cource) AS max_rate
FROM cal JOIN md_exchange_rate_d er ON cal.day BETWEEN er.data_actual_date AND er.data_actual_end_date
GROUP BY er.currency_rk, cal.day HAVING COUNT(*) >= 2
"""

# -- data quality ----------------------------------------------------------------

_POST_COLS = "oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount"

POSTING_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_POST_COLS}, loaded_at,
    CASE WHEN oper_date IS NULL THEN 'no_date'
         WHEN credit_account_rk IS NULL OR debet_account_rk IS NULL THEN 'no_account'
         WHEN credit_amount IS NULL AND debet_amount IS NULL THEN 'no_amount'
         WHEN credit_amount < 0 OR debet_amount < 0 THEN 'negative_amount'
         WHEN credit_account_rk = debet_account_rk THEN 'same_account' END AS reason
  FROM ft_posting_f) WHERE reason IS NOT NULL
"""

DUPLICATE_POSTINGS_SQL = f"""
SELECT {_POST_COLS}, COUNT(*) AS copies, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM ft_posting_f GROUP BY {_POST_COLS} HAVING COUNT(*) >= 2
"""

LATE_POSTINGS_SQL = f"""
SELECT {_POST_COLS}, loaded_at, CAST(CAST(loaded_at AS DATE) - oper_date AS INTEGER) AS late_days,
       CAST(loaded_at AS DATE) > last_day(oper_date) AS after_month_end
FROM ft_posting_f WHERE oper_date IS NOT NULL AND CAST(loaded_at AS DATE) - oper_date >= 2
"""

_SOURCE_COLUMNS = {
    "ft_posting_f": ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount", "loaded_at"],
    "ft_balance_f": ["on_date", "account_rk", "balance_out"],
    "md_account_d": ["account_rk", "account_number", "char_type", "currency_rk", "data_actual_date", "data_actual_end_date"],
    "md_currency_d": ["currency_rk", "currency_code", "data_actual_date", "data_actual_end_date"],
    "md_exchange_rate_d": ["currency_rk", "reduced_cource", "data_actual_date", "data_actual_end_date"],
    "md_ledger_account_s": ["ledger_account", "chapter", "start_date", "end_date"],
}

SOURCE_LOAD_VALIDATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, "
    f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t})) AS repeated_rows, "
    f"CAST(COALESCE(SUM({' + '.join(f'CAST({c} IS NULL AS BIGINT)' for c in cols)}), 0) AS BIGINT) AS null_cells FROM {t}"
    for t, cols in _SOURCE_COLUMNS.items()
)

# -- analytics -------------------------------------------------------------------

_LEGS = """legs AS (
  SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk, credit_amount, CAST(NULL AS DECIMAL(23,8)) AS debet_amount
  FROM ft_posting_f WHERE credit_account_rk IS NOT NULL
  UNION ALL
  SELECT oper_date, 'debit', debet_account_rk, NULL, debet_amount FROM ft_posting_f WHERE debet_account_rk IS NOT NULL)"""

ACCOUNT_ACTIVITY_SPAN_SQL = f"""
WITH {_LEGS}
SELECT account_rk, MIN(oper_date) AS first_oper_date, MAX(oper_date) AS last_oper_date,
       COUNT(*) FILTER (WHERE side = 'credit') AS credit_legs, COUNT(*) FILTER (WHERE side = 'debit') AS debit_legs
FROM legs GROUP BY account_rk
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH {_LEGS}
SELECT DISTINCT a.account_rk FROM md_account_d a
WHERE {_valid('a')} AND a.account_rk NOT IN (
  SELECT account_rk FROM legs WHERE oper_date BETWEEN {_MONTH_FIRST} AND {_MONTH_LAST})
"""

DAILY_POSTING_STATS_SQL = """
SELECT oper_date, COUNT(*) AS postings, CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
       CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount,
       COUNT(*) FILTER (WHERE credit_amount IS NULL OR debet_amount IS NULL) AS null_amounts
FROM ft_posting_f GROUP BY oper_date
"""

COUNTERPARTY_FLOWS_SQL = """
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, credit_account_rk, debet_account_rk,
       COUNT(*) AS postings, CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
       CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount
FROM ft_posting_f
WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
GROUP BY 1, 2, 3
"""

HOT_ACCOUNTS_SQL = f"""
WITH {_LEGS}, per AS (SELECT account_rk, COUNT(*) AS legs FROM legs GROUP BY account_rk),
tot AS (SELECT SUM(legs) AS total FROM per)
SELECT account_rk, legs, legs / total AS share FROM per, tot WHERE legs >= 0.01 * total
"""


_S = _d(std.SNAPSHOT_DATE)

CURRENCY_EXPOSURE_SQL = f"""
SELECT c.currency_code, COUNT(DISTINCT CASE WHEN b.balance_out IS NOT NULL THEN b.account_rk END) AS accounts,
       CAST(SUM(b.balance_out) AS DECIMAL(23,8)) AS balance_native,
       CAST(SUM(b.balance_out * COALESCE(er.reduced_cource, {_ONE})) AS DECIMAL(23,8)) AS balance_rub
FROM ft_balance_f b
JOIN md_account_d a ON a.account_rk = b.account_rk AND {_valid('a', day=_S)}
JOIN md_currency_d c ON c.currency_rk = a.currency_rk AND {_valid('c', day=_S)}
LEFT JOIN md_exchange_rate_d er ON er.currency_rk = a.currency_rk AND {_valid('er', day=_S)}
WHERE b.on_date = {_S}
GROUP BY c.currency_code
"""

_S0 = f"CAST({_MONTH_FIRST} - INTERVAL 1 DAY AS DATE)"
_S1 = _MONTH_LAST

FX_REVALUATION_SQL = f"""
WITH acc AS (SELECT account_rk, MIN(currency_rk) AS currency_rk FROM md_account_d a WHERE {_valid('a', day=_S1)}
             GROUP BY account_rk HAVING COUNT(*) = 1),
cur AS (SELECT currency_rk, MIN(currency_code) AS currency_code FROM md_currency_d c WHERE {_valid('c', day=_S1)}
        GROUP BY currency_rk HAVING COUNT(*) = 1),
r0 AS (SELECT currency_rk, MIN(reduced_cource) AS rate_start FROM md_exchange_rate_d er WHERE {_valid('er', day=_S0)}
       GROUP BY currency_rk HAVING COUNT(*) = 1),
r1 AS (SELECT currency_rk, MIN(reduced_cource) AS rate_end FROM md_exchange_rate_d er WHERE {_valid('er', day=_S1)}
       GROUP BY currency_rk HAVING COUNT(*) = 1),
bal AS (SELECT account_rk, MIN(balance_out) AS balance FROM ft_balance_f
        WHERE on_date = {_S0} AND balance_out IS NOT NULL GROUP BY account_rk HAVING COUNT(*) = 1)
SELECT acc.account_rk, cur.currency_code, bal.balance, r0.rate_start, r1.rate_end,
       CAST(bal.balance * (r1.rate_end - r0.rate_start) AS DECIMAL(23,8)) AS revaluation
FROM acc JOIN cur ON cur.currency_rk = acc.currency_rk
JOIN r0 ON r0.currency_rk = acc.currency_rk JOIN r1 ON r1.currency_rk = acc.currency_rk
JOIN bal ON bal.account_rk = acc.account_rk
WHERE cur.currency_code IS NOT NULL AND cur.currency_code NOT IN ('643', '810')
"""


_ELIGIBLE = f"""
ver AS (SELECT account_rk, MIN(char_type) AS char_type FROM md_account_d a WHERE {_valid('a', day=_S1)}
        GROUP BY account_rk HAVING COUNT(*) = 1),
op AS (SELECT account_rk, MIN(balance_out) AS opening FROM ft_balance_f WHERE on_date = {_S0}
       GROUP BY account_rk HAVING COUNT(*) = 1 AND COUNT(balance_out) = 1),
cl AS (SELECT account_rk, MIN(balance_out) AS closing FROM ft_balance_f WHERE on_date = {_S1}
       GROUP BY account_rk HAVING COUNT(*) = 1 AND COUNT(balance_out) = 1)"""

BALANCE_ROLLFORWARD_CHECK_SQL = f"""
WITH {_ELIGIBLE},
mp AS (SELECT * FROM ft_posting_f WHERE oper_date BETWEEN {_MONTH_FIRST} AND {_MONTH_LAST}),
tot AS (SELECT ver.account_rk,
          CAST(COALESCE((SELECT SUM(COALESCE(credit_amount, 0)) FROM mp WHERE mp.credit_account_rk = ver.account_rk), 0) AS DECIMAL(23,8)) AS credit_total,
          CAST(COALESCE((SELECT SUM(COALESCE(debet_amount, 0)) FROM mp WHERE mp.debet_account_rk = ver.account_rk), 0) AS DECIMAL(23,8)) AS debit_total
        FROM ver WHERE char_type IN ('A', 'P'))
SELECT ver.account_rk, op.opening, tot.credit_total, tot.debit_total,
  CAST(CASE WHEN ver.char_type = 'A' THEN op.opening - tot.credit_total + tot.debit_total
            ELSE op.opening + tot.credit_total - tot.debit_total END AS DECIMAL(23,8)) AS expected,
  cl.closing,
  CAST(cl.closing - CASE WHEN ver.char_type = 'A' THEN op.opening - tot.credit_total + tot.debit_total
                         ELSE op.opening + tot.credit_total - tot.debit_total END AS DECIMAL(23,8)) AS difference
FROM ver JOIN op USING (account_rk) JOIN cl USING (account_rk) JOIN tot USING (account_rk)
"""

DAILY_BALANCE_ROLLFORWARD_SQL = f"""
WITH {_ELIGIBLE},
cal AS (SELECT CAST(unnest(generate_series({_MONTH_FIRST}, {_MONTH_LAST}, INTERVAL 1 DAY)) AS DATE) AS day),
mp AS (SELECT * FROM ft_posting_f WHERE oper_date BETWEEN {_MONTH_FIRST} AND {_MONTH_LAST})
SELECT ver.account_rk, cal.day, CAST(op.opening
  + CASE WHEN ver.char_type = 'A'
         THEN COALESCE((SELECT SUM(COALESCE(debet_amount, 0)) FROM mp WHERE mp.debet_account_rk = ver.account_rk AND mp.oper_date <= cal.day), 0)
            - COALESCE((SELECT SUM(COALESCE(credit_amount, 0)) FROM mp WHERE mp.credit_account_rk = ver.account_rk AND mp.oper_date <= cal.day), 0)
         ELSE COALESCE((SELECT SUM(COALESCE(credit_amount, 0)) FROM mp WHERE mp.credit_account_rk = ver.account_rk AND mp.oper_date <= cal.day), 0)
            - COALESCE((SELECT SUM(COALESCE(debet_amount, 0)) FROM mp WHERE mp.debet_account_rk = ver.account_rk AND mp.oper_date <= cal.day), 0)
    END AS DECIMAL(23,8)) AS balance
FROM ver JOIN op USING (account_rk) CROSS JOIN cal
WHERE ver.char_type IN ('A', 'P')
"""


# -- uploads ---------------------------------------------------------------------

_TEXT = ("chapter", "ledger_account", "characteristic")
_DATES = ("from_date", "to_date")
_NUM_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _absent(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} = 'NULL')"


def _parsed(c: str) -> str:
    if c in _TEXT:
        return f"CASE WHEN {_absent(c)} THEN NULL ELSE {c} END"
    if c in _DATES:
        return f"CASE WHEN {_absent(c)} THEN NULL WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) END"
    return f"CASE WHEN {_absent(c)} THEN NULL WHEN regexp_matches({c}, '{_NUM_RE}') THEN TRY_CAST(trim({c}, ' \t\n\r') AS DECIMAL(23,8)) END"


def _fails(c: str) -> str:
    return "FALSE" if c in _TEXT else f"(NOT {_absent(c)} AND ({_parsed(c)}) IS NULL)"


def _upload_sql(columns: list[str]) -> str:
    from ledgerflow.sources.schemas import REPORT_COLUMNS

    typed = ", ".join(
        (f"CAST({_parsed(c)} AS {'DATE' if c in _DATES else 'VARCHAR' if c in _TEXT else 'DECIMAL(23,8)'}) AS {c}"
         if c in columns else f"CAST(NULL AS DECIMAL(23,8)) AS {c}")
        for c in REPORT_COLUMNS
    )
    bad = " OR ".join(_fails(c) for c in columns)
    return f"SELECT {typed} FROM f101_upload WHERE NOT ({bad})"


def _report_columns() -> list[str]:
    from ledgerflow.sources.schemas import REPORT_COLUMNS

    return list(REPORT_COLUMNS)


def _fill_columns() -> list[str]:
    from ledgerflow.sources.schemas import FILL_COLUMNS

    return list(FILL_COLUMNS)


UPLOAD_CONFORM_SQL = _upload_sql(_fill_columns())
UPLOAD_PARSED_SQL = _upload_sql(_report_columns())


UPLOAD_VALUE_ERRORS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS bad_value, COUNT(*) AS occurrences FROM f101_upload WHERE {_fails(c)} GROUP BY {c}"
    for c in _report_columns()
    if c not in _TEXT
)


def _closing(cls: str) -> str:
    b, d, c = (f"COALESCE({m}_{cls}, 0)" for m in ("balance_in", "turn_deb", "turn_cre"))
    return (f"CAST(CASE WHEN characteristic = 'A' THEN {b} - {c} + {d} "
            f"WHEN characteristic = 'P' THEN {b} + {c} - {d} END AS DECIMAL(23,8))")


CLOSING_MISMATCHES_SQL = f"""
WITH p AS ({UPLOAD_PARSED_SQL}),
c AS (SELECT *, {_closing('rub')} AS computed_out_rub, {_closing('val')} AS computed_out_val FROM p),
t AS (SELECT *, CAST(COALESCE(computed_out_rub, 0) + COALESCE(computed_out_val, 0) AS DECIMAL(23,8)) AS computed_out_total FROM c)
SELECT from_date, to_date, chapter, ledger_account, characteristic, balance_out_rub, balance_out_val, balance_out_total,
       computed_out_rub, computed_out_val, computed_out_total
FROM t
WHERE balance_out_rub IS DISTINCT FROM computed_out_rub OR balance_out_val IS DISTINCT FROM computed_out_val
   OR balance_out_total IS DISTINCT FROM computed_out_total
"""

# -- audit -------------------------------------------------------------------------

MESSAGE_CHUNKS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, message FROM log_requests),
k AS (SELECT request_id, message, unnest(generate_series(0, (length(message) - 1) // 4000)) AS k
      FROM r WHERE message IS NOT NULL AND length(message) > 0)
SELECT request_id, CAST(k + 1 AS INTEGER) AS chunk_no, substring(message, k * 4000 + 1, 4000) AS chunk,
       CAST(length(substring(message, k * 4000 + 1, 4000)) AS INTEGER) AS chunk_length
FROM k
"""

MESSAGE_REASSEMBLY_SQL = """
WITH o AS (SELECT record_id, pid, date_time, message,
                  lag(pid) OVER (ORDER BY record_id) AS prev_pid, lag(date_time) OVER (ORDER BY record_id) AS prev_dt,
                  row_number() OVER (ORDER BY record_id) AS pos FROM lg_messages),
s AS (SELECT *, SUM(CASE WHEN pos > 1 AND pid IS NOT DISTINCT FROM prev_pid AND date_time IS NOT DISTINCT FROM prev_dt
                         THEN 0 ELSE 1 END) OVER (ORDER BY record_id) AS run FROM o)
SELECT MIN(record_id) AS first_record_id, FIRST(pid) AS pid, FIRST(date_time) AS date_time,
       CAST(COUNT(*) AS INTEGER) AS chunks, string_agg(message, '' ORDER BY record_id) AS message
FROM s GROUP BY run
"""


# -- added checks ------------------------------------------------------------------

BALANCE_SNAPSHOT_CONFLICTS_SQL = """
SELECT account_rk, on_date, COUNT(*) AS snapshots, COUNT(DISTINCT balance_out) AS distinct_balances,
       MIN(balance_out) AS min_balance, MAX(balance_out) AS max_balance
FROM ft_balance_f GROUP BY account_rk, on_date HAVING COUNT(*) >= 2
"""


MISSING_MONTH_END_SNAPSHOTS_SQL = """
WITH me AS (SELECT DISTINCT account_rk, on_date FROM ft_balance_f WHERE on_date = last_day(on_date)),
span AS (SELECT account_rk, MIN(on_date) AS f, MAX(on_date) AS l FROM me GROUP BY account_rk),
grid AS (SELECT account_rk, last_day(CAST(unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH)) AS DATE)) AS month_end
         FROM span)
SELECT g.account_rk, g.month_end FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM me WHERE me.account_rk = g.account_rk AND me.on_date = g.month_end)
"""

CURRENCY_CODE_CHANGES_SQL = """
SELECT currency_rk, currency_code, MIN(data_actual_date) AS valid_from, MAX(data_actual_end_date) AS valid_to,
       COUNT(*) AS versions
FROM md_currency_d
WHERE currency_code IS NOT NULL AND currency_rk IN (
  SELECT currency_rk FROM md_currency_d WHERE currency_code IS NOT NULL
  GROUP BY currency_rk HAVING COUNT(DISTINCT currency_code) > 1)
GROUP BY currency_rk, currency_code
"""


def all_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str) and hasattr(std, name[: -len("_SQL")].lower())
    }
