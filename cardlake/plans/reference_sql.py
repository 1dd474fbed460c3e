"""Reference SQL for the batch queries, written independently for DuckDB.

Each constant computes one query's full result over three views named
``card_transactions``, ``merchant_codes`` and ``fraud_labels``.  The tests
run them in DuckDB and compare with the Spark queries row for row, so the
cleaning rules are stated twice, in two engines.  Ties in deduplication
are broken the same way in both (remaining columns ascending, nulls
first), so even rows the rules leave open compare equal.
"""

from __future__ import annotations

from cardlake.functions.text import NULL_TOKENS, STRIP_PATTERN

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '{STRIP_PATTERN}', '', 'g')"


def _key(c: str) -> str:
    d = f"TRY_CAST({_strip(c)} AS DECIMAL(38,18))"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"


def _amount(c: str) -> str:
    return f"TRY_CAST({_strip(f'replace(replace({c}, {chr(39)}${chr(39)}, {chr(39)}{chr(39)}), {chr(39)},{chr(39)}, {chr(39)}{chr(39)})')} AS DECIMAL(24,6))"


def _date(c: str) -> str:
    return f"TRY_CAST(regexp_replace({_strip(c)}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"


def _unknown(c: str) -> str:
    return f"coalesce(nullif({_strip(c)}, ''), 'Unknown')"


_TEXT = ("id", "date", "amount", "use_chip", "merchant_city", "merchant_state", "zip", "mcc", "errors")
_ALL = ("id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id", "merchant_city",
        "merchant_state", "zip", "mcc", "errors")
_RAW = ", ".join(_ALL)
_TIES = "client_id, card_id, use_chip, merchant_id, merchant_city, merchant_state, zip, errors"
_TIES_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _TIES.split(", "))

# The loaded, cleaned and enriched tables as common table expressions.
ENRICHED_TABLES_CTE = f"""
WITH loaded AS (
  SELECT {', '.join((_tok(c) + ' AS ' + c) if c in _TEXT else c for c in _ALL)}
  FROM card_transactions
), typed AS (
  SELECT {_key('id')} AS id, {_date('date')} AS date, client_id, card_id, {_amount('amount')} AS amount,
         use_chip, merchant_id, merchant_city, merchant_state, zip, {_key('mcc')} AS mcc, errors
  FROM loaded
  WHERE coalesce({_strip('errors')}, '') = ''
), candidates AS (
  SELECT * FROM typed WHERE id IS NOT NULL AND mcc IS NOT NULL AND amount IS NOT NULL AND amount <> 0
), clean AS (
  SELECT {_RAW} FROM (
    SELECT *, row_number() OVER (PARTITION BY id, mcc, amount ORDER BY date DESC NULLS FIRST, {_TIES_ORDER}) AS rn
    FROM candidates
  ) WHERE rn = 1
), merchants AS (
  SELECT {_key(_tok('mcc'))} AS mcc, {_tok('Category')} AS Category, {_tok('Business_Type')} AS Business_Type
  FROM merchant_codes
), labels AS (
  SELECT {_key(_tok('id'))} AS id, {_tok('Fraud_Status')} AS Fraud_Status FROM fraud_labels
), enriched AS (
  SELECT {', '.join('c.' + x for x in _ALL)},
         {_unknown('m.Category')} AS Category,
         {_unknown('m.Business_Type')} AS Business_Type,
         {_unknown('l.Fraud_Status')} AS Fraud_Status
  FROM clean c LEFT JOIN merchants m ON c.mcc = m.mcc LEFT JOIN labels l ON c.id = l.id
)
"""

_W = ENRICHED_TABLES_CTE
_YES = "count(*) FILTER (WHERE Fraud_Status = 'Yes')"
_DEBIT = "count(*) FILTER (WHERE amount < 0)"
_CREDIT = "count(*) FILTER (WHERE amount >= 0)"

LOADED_TRANSACTIONS_SQL = _W + "SELECT * FROM loaded"
MERCHANT_CODES_SQL = _W + "SELECT * FROM merchants"
FRAUD_LABELS_SQL = _W + "SELECT * FROM labels"
CLEAN_TRANSACTIONS_SQL = _W + "SELECT * FROM clean"
ENRICHED_TRANSACTIONS_SQL = _W + "SELECT * FROM enriched"

TRANSACTION_KEYS_SQL = _W + f"""
SELECT {_key('id')} AS id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
       merchant_state, zip, {_key('mcc')} AS mcc, errors FROM loaded"""

ERROR_FREE_SQL = _W + f"SELECT * FROM loaded WHERE coalesce({_strip('errors')}, '') = ''"

PARSED_AMOUNT_SQL = _W + f"""
SELECT id, date, client_id, card_id, {_amount('amount')} AS amount, use_chip, merchant_id, merchant_city,
       merchant_state, zip, mcc, errors FROM loaded"""

COMPLETE_ROWS_SQL = _W + f"""
SELECT * FROM (
  SELECT {_key('id')} AS id, date, client_id, card_id, {_amount('amount')} AS amount, use_chip, merchant_id,
         merchant_city, merchant_state, zip, {_key('mcc')} AS mcc, errors FROM loaded
) WHERE id IS NOT NULL AND mcc IS NOT NULL AND amount IS NOT NULL"""

NONZERO_AMOUNT_SQL = _W + f"""
SELECT * FROM (
  SELECT id, date, client_id, card_id, {_amount('amount')} AS amount, use_chip, merchant_id, merchant_city,
         merchant_state, zip, mcc, errors FROM loaded
) WHERE amount <> 0"""

PARSED_DATE_SQL = _W + f"""
SELECT id, {_date('date')} AS date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
       merchant_state, zip, mcc, errors FROM loaded"""

PATTERN_DATE_SQL = _W + f"""
SELECT id,
       CASE WHEN regexp_full_match({_strip('date')}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime({_strip('date')}, '%m/%d/%Y %H:%M') END AS date,
       client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors
FROM loaded"""

_TYPED_ALL = f"""
  SELECT {_key('id')} AS id, {_date('date')} AS date, client_id, card_id, {_amount('amount')} AS amount, use_chip,
         merchant_id, merchant_city, merchant_state, zip, {_key('mcc')} AS mcc, errors FROM loaded"""

LATEST_UNDATED_WINS_SQL = _W + f"""
SELECT {_RAW} FROM (
  SELECT *, row_number() OVER (PARTITION BY id, mcc, amount ORDER BY date DESC NULLS FIRST, {_TIES_ORDER}) AS rn
  FROM ({_TYPED_ALL})
) WHERE rn = 1"""

LATEST_DATED_WINS_SQL = _W + f"""
SELECT {_RAW} FROM (
  SELECT *, row_number() OVER (PARTITION BY id, mcc, amount ORDER BY date DESC NULLS LAST, {_TIES_ORDER}) AS rn
  FROM ({_TYPED_ALL})
) WHERE rn = 1"""

PAYMENT_TYPES_SQL = _W + """
SELECT id, mcc, amount, CASE WHEN amount < 0 THEN 'Debit' ELSE 'Credit' END AS payment_type FROM clean"""

MERCHANT_JOIN_SQL = _W + f"""
SELECT {', '.join('c.' + x for x in _ALL)}, m.Category, m.Business_Type
FROM clean c LEFT JOIN merchants m ON c.mcc = m.mcc"""

LABEL_JOIN_SQL = _W + f"""
SELECT {', '.join('c.' + x for x in _ALL)}, l.Fraud_Status
FROM clean c LEFT JOIN labels l ON c.id = l.id"""

CLEANING_SUMMARY_SQL = _W + """
SELECT (SELECT count(*) FROM loaded) AS rows_before, (SELECT count(*) FROM clean) AS rows_after"""

_COUNTS = f"""
  count(*) AS total_transactions,
  {_DEBIT} AS debit_transactions,
  {_CREDIT} AS credit_transactions,
  {_YES} AS fraudulent_transactions,
  count(*) FILTER (WHERE Fraud_Status = 'No') AS legitimate_transactions,
  count(*) FILTER (WHERE Fraud_Status = 'Unknown') AS unknown_transactions"""

_TYPES = """
  count(DISTINCT Business_Type) AS business_types,
  count(DISTINCT Business_Type) FILTER (WHERE Fraud_Status = 'Yes') AS fraudulent_business_types,
  count(DISTINCT Business_Type) FILTER (WHERE Fraud_Status = 'No') AS legitimate_business_types,
  count(DISTINCT Business_Type) FILTER (WHERE Fraud_Status = 'Unknown') AS unknown_business_types"""

TRANSACTION_COUNTS_SQL = _W + f"SELECT {_COUNTS} FROM enriched"
BUSINESS_TYPE_COUNTS_SQL = _W + f"SELECT {_TYPES} FROM enriched"
MERGING_SUMMARY_SQL = _W + f"SELECT {_COUNTS}, {_TYPES} FROM enriched"

AVG_AMOUNT_BY_DATE_SQL = _W + """
SELECT CAST(date AS DATE) AS date, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM enriched WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""

FRAUD_RATE_BY_HOUR_SQL = _W + f"""
SELECT CAST(hour(date) AS INTEGER) AS hour, count(*) AS total_transactions, {_YES} AS fraud_transactions,
       {_YES} / count(*) * 100 AS fraud_rate
FROM enriched WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""

_STATUS_COUNTS = """
status_counts AS (
  SELECT count(*) FILTER (WHERE Fraud_Status = 'Yes') AS y,
         count(*) FILTER (WHERE Fraud_Status = 'No') AS n,
         count(*) FILTER (WHERE Fraud_Status = 'Unknown') AS u
  FROM enriched
), distribution AS (
  SELECT 0 AS pos, 'Yes' AS Fraud_Status, y AS count,
         CASE WHEN y + n + u <> 0 THEN y / (y + n + u) * 100 END AS percentage, 'Fraud' AS label FROM status_counts
  UNION ALL
  SELECT 1, 'No', n, CASE WHEN y + n + u <> 0 THEN n / (y + n + u) * 100 END, 'Legitimate' FROM status_counts
  UNION ALL
  SELECT 2, 'Unknown', u, CASE WHEN y + n + u <> 0 THEN u / (y + n + u) * 100 END, 'Unknown' FROM status_counts
)"""

FRAUD_STATUS_DISTRIBUTION_SQL = _W + ", " + _STATUS_COUNTS + """
SELECT Fraud_Status, count, percentage, label FROM distribution ORDER BY pos"""

FRAUD_STATUS_REPORT_SQL = _W + ", " + _STATUS_COUNTS + """
SELECT label AS Fraud_Status, count, percentage FROM distribution ORDER BY pos"""

_CROSSTAB = f"""
crosstab AS (
  SELECT Fraud_Status, {_DEBIT} AS Debit, {_CREDIT} AS Credit,
         CASE Fraud_Status WHEN 'Yes' THEN 0 WHEN 'No' THEN 1 ELSE 2 END AS pos
  FROM enriched WHERE Fraud_Status IN ('Yes', 'No', 'Unknown') GROUP BY Fraud_Status
)"""

DEBIT_CREDIT_COUNTS_SQL = _W + ", " + _CROSSTAB + """
SELECT Fraud_Status, Debit, Credit FROM crosstab ORDER BY pos"""

_DEBIT_CREDIT_SHARES = """
SELECT Fraud_Status, Debit AS Debit_Count, Debit / (Debit + Credit) * 100 AS Debit_Percentage,
       Credit AS Credit_Count, Credit / (Debit + Credit) * 100 AS Credit_Percentage, pos
FROM crosstab"""

DEBIT_CREDIT_BY_FRAUD_STATUS_SQL = _W + ", " + _CROSSTAB + f"""
SELECT Fraud_Status, Debit_Count, Debit_Percentage, Credit_Count, Credit_Percentage
FROM ({_DEBIT_CREDIT_SHARES}) ORDER BY pos"""

TOP_BUSINESS_TYPES_BY_FRAUD_AMOUNT_SQL = _W + """
SELECT Business_Type, CAST(sum(abs(amount)) AS DOUBLE) AS total_fraud_amount
FROM enriched WHERE Fraud_Status = 'Yes' GROUP BY Business_Type
ORDER BY total_fraud_amount DESC, Business_Type ASC LIMIT 5"""

FRAUD_RATE_BY_DATE_SQL = _W + f"""
SELECT CAST(date AS DATE) AS date, count(*) AS total_transactions, {_YES} AS fraud_transactions,
       {_YES} / count(*) * 100 AS fraud_rate
FROM enriched WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""

FRAUD_RATE_BY_BUSINESS_TYPE_SQL = _W + f"""
SELECT Business_Type, count(*) AS total_transactions, {_YES} AS fraud_transactions,
       {_YES} / count(*) * 100 AS fraud_rate
FROM enriched GROUP BY 1 ORDER BY 1"""

FRAUD_RATE_BY_CATEGORY_SQL = _W + f"""
SELECT Category, count(*) AS total_transactions, {_YES} AS fraud_transactions,
       {_YES} / count(*) * 100 AS fraud_rate,
       CAST(coalesce(sum(abs(amount)) FILTER (WHERE Fraud_Status = 'Yes'), 0) AS DOUBLE) AS fraud_amount
FROM enriched GROUP BY 1 ORDER BY 1"""

FRAUD_RATE_BY_PAYMENT_CHANNEL_SQL = _W + f"""
SELECT use_chip, count(*) AS total_transactions, {_YES} AS fraud_transactions,
       {_YES} / count(*) * 100 AS fraud_rate,
       CAST(coalesce(sum(abs(amount)) FILTER (WHERE Fraud_Status = 'Yes'), 0) AS DOUBLE) AS fraud_amount
FROM enriched GROUP BY 1 ORDER BY 1"""

FRAUD_RATE_BY_MERCHANT_STATE_SQL = _W + f"""
SELECT merchant_state, count(*) AS total_transactions, {_YES} AS fraud_transactions,
       {_YES} / count(*) * 100 AS fraud_rate
FROM enriched GROUP BY 1 ORDER BY 1 NULLS FIRST"""

REPEAT_FRAUD_CARDS_SQL = _W + """
SELECT card_id, count(*) AS fraud_transactions, min(date) AS first_fraud_date, max(date) AS last_fraud_date,
       CAST(sum(abs(amount)) AS DOUBLE) AS fraud_amount
FROM enriched WHERE Fraud_Status = 'Yes'
GROUP BY 1 HAVING count(*) > 1 ORDER BY 2 DESC, 1"""

# Same-card counts and absolute amounts over the hour and the day up to each clean transaction.
CARD_VELOCITY_SQL = _W + """
SELECT id, mcc, amount, card_id, date,
  CASE WHEN date IS NOT NULL THEN count(*) OVER h END AS txn_count_1h,
  CASE WHEN date IS NOT NULL THEN sum(abs(amount)) OVER h END AS amount_1h,
  CASE WHEN date IS NOT NULL THEN count(*) OVER d END AS txn_count_24h,
  CASE WHEN date IS NOT NULL THEN sum(abs(amount)) OVER d END AS amount_24h
FROM clean
WINDOW h AS (PARTITION BY card_id, date IS NULL ORDER BY date RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
       d AS (PARTITION BY card_id, date IS NULL ORDER BY date RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW)"""

# Fraud percentage per one-hour card count; each enriched row matches its clean row's count.
FRAUD_RATE_BY_CARD_VELOCITY_SQL = _W + """, velocity AS (
  SELECT id, mcc, amount,
    CASE WHEN date IS NOT NULL THEN count(*) OVER (
      PARTITION BY card_id, date IS NULL ORDER BY date
      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) END AS txn_count_1h
  FROM clean
)
SELECT v.txn_count_1h, count(*) AS total_transactions,
       count(*) FILTER (WHERE e.Fraud_Status = 'Yes') AS fraud_transactions,
       count(*) FILTER (WHERE e.Fraud_Status = 'Yes') / count(*) * 100 AS fraud_rate
FROM enriched e JOIN velocity v ON e.id = v.id AND e.mcc = v.mcc AND e.amount = v.amount
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

# Fraud percentage per band of the card's absolute amount within one hour.
FRAUD_RATE_BY_CARD_AMOUNT_VELOCITY_SQL = _W + """, velocity AS (
  SELECT id, mcc, amount,
    CASE WHEN date IS NOT NULL THEN sum(abs(amount)) OVER (
      PARTITION BY card_id, date IS NULL ORDER BY date
      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) END AS spent
  FROM clean
)
SELECT CAST(CASE WHEN spent >= 1000 THEN 1000 WHEN spent >= 500 THEN 500 WHEN spent >= 200 THEN 200
                 WHEN spent >= 100 THEN 100 WHEN spent >= 50 THEN 50 WHEN spent >= 10 THEN 10
                 WHEN spent >= 0 THEN 0 END AS INTEGER) AS hour_amount_from,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE e.Fraud_Status = 'Yes') AS fraud_transactions,
       count(*) FILTER (WHERE e.Fraud_Status = 'Yes') / count(*) * 100 AS fraud_rate
FROM enriched e JOIN velocity v ON e.id = v.id AND e.mcc = v.mcc AND e.amount = v.amount
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

# Merchants at which cards were used in the 30 days before their first fraud.
MERCHANTS_BEFORE_FIRST_FRAUD_SQL = _W + """, first AS (
  SELECT card_id, min(date) AS fraud FROM enriched WHERE Fraud_Status = 'Yes' AND date IS NOT NULL GROUP BY card_id
), counted AS (
  SELECT merchant_id, count(DISTINCT c.card_id) AS cards,
         count(DISTINCT c.card_id) FILTER (WHERE date < fraud AND date >= fraud - INTERVAL 30 DAY) AS exposed_cards
  FROM clean c LEFT JOIN first f ON c.card_id = f.card_id WHERE date IS NOT NULL GROUP BY merchant_id
)
SELECT *, exposed_cards / cards * 100 AS exposed_share FROM counted ORDER BY exposed_cards DESC, merchant_id"""

# The enriched table as if the erased holder had never sent a record.
WITHOUT_ERASED_HOLDER_SQL = ENRICHED_TRANSACTIONS_SQL.replace(
    "FROM card_transactions", "FROM (SELECT * FROM card_transactions WHERE client_id <> 700001)"
)

_CARD_ORDER = "PARTITION BY card_id ORDER BY date, id, mcc, amount"
_FRAUD_IDS = "(SELECT id FROM enriched WHERE Fraud_Status = 'Yes')"

# Uses in another state than the card's use before, at most an hour earlier.
IMPOSSIBLE_JOURNEYS_SQL = _W + f"""
SELECT * FROM (
  SELECT id, mcc, amount, card_id, date, merchant_state, lag(id) OVER w AS previous_id, lag(date) OVER w AS previous_date,
         lag(merchant_state) OVER w AS previous_state
  FROM clean WHERE date IS NOT NULL AND merchant_state IS NOT NULL AND use_chip <> 'Online Transaction'
  WINDOW w AS ({_CARD_ORDER})
) WHERE merchant_state <> previous_state AND previous_date >= date - INTERVAL 1 HOUR"""

# Uses of a card with at most an hour between neighbours.
CARD_SESSIONS_SQL = _W + f""", linked AS (
  SELECT *, coalesce(lag(date) OVER ({_CARD_ORDER}) >= date - INTERVAL 1 HOUR, false) AS goes_on
  FROM clean WHERE date IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER ({_CARD_ORDER}) AS session FROM linked
)
SELECT card_id, min(date) AS session_start, max(date) AS session_end, count(*) AS transactions,
       count(DISTINCT merchant_id) AS merchants, CAST(sum(abs(amount)) AS DECIMAL(38,6)) AS total_amount,
       count(*) FILTER (WHERE id IN {_FRAUD_IDS}) AS fraud_transactions
FROM numbered GROUP BY card_id, session"""

# Payments of 100 or more after two or more of at most 10, none dated over a week before.
CARD_TESTING_SEQUENCES_SQL = _W + f""", payments AS (
  SELECT id, mcc, amount, card_id, date, row_number() OVER ({_CARD_ORDER}) AS place
  FROM clean WHERE date IS NOT NULL AND amount > 0
), broken AS (
  SELECT *, coalesce(max(place) FILTER (WHERE amount > 10)
                     OVER (PARTITION BY card_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS last_break
  FROM payments
)
SELECT b.id, b.mcc, b.amount, b.card_id, b.date, count(*) AS small_payments,
       CAST(sum(p.amount) AS DECIMAL(38,6)) AS small_amount, min(p.date) AS first_small_date
FROM broken b JOIN payments p ON p.card_id = b.card_id AND p.place > b.last_break AND p.place < b.place
                             AND p.date >= b.date - INTERVAL 7 DAY
WHERE b.amount >= 100 GROUP BY ALL HAVING count(*) >= 2"""

# All periods of each merchant, from any of its days to any later one.
MERCHANT_CHANGE_POINTS_SQL = _W + """, daily AS (
  SELECT merchant_id, CAST(date AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE Fraud_Status = 'Yes') AS f
  FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2
), summed AS (
  SELECT *, sum(n) OVER m AS all_n, sum(f) OVER m AS all_f, sum(n) OVER d AS n_to, sum(f) OVER d AS f_to
  FROM daily WINDOW m AS (PARTITION BY merchant_id), d AS (PARTITION BY merchant_id ORDER BY day)
), periods AS (
  SELECT a.merchant_id, a.day AS shift_date, b.day AS peak_date, CAST(b.n_to - a.n_to + a.n AS BIGINT) AS transactions,
         CAST(b.f_to - a.f_to + a.f AS BIGINT) AS fraud_transactions, a.all_n, a.all_f
  FROM summed a JOIN summed b ON a.merchant_id = b.merchant_id AND a.day <= b.day WHERE a.all_f > 0
)
SELECT merchant_id, shift_date, peak_date, transactions, fraud_transactions,
       CAST(fraud_transactions * all_n - transactions * all_f AS DOUBLE) / all_n AS excess
FROM periods
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY fraud_transactions * all_n - transactions * all_f DESC,
                           peak_date, shift_date DESC) = 1
ORDER BY excess DESC, merchant_id"""

# Cards without fraud so many days after their first use.
TIME_TO_FIRST_FRAUD_SQL = _W + f""", cards AS (
  SELECT card_id, min(CAST(date AS DATE)) AS first, max(CAST(date AS DATE)) AS last,
         min(CAST(date AS DATE)) FILTER (WHERE id IN {_FRAUD_IDS}) AS fraud
  FROM clean WHERE date IS NOT NULL GROUP BY card_id
), ends AS (
  SELECT CAST(coalesce(fraud, last) - first AS INTEGER) AS days, fraud IS NOT NULL AS frauds FROM cards
), steps AS (
  SELECT days, (SELECT count(*) FROM ends o WHERE o.days >= e.days) AS cards_at_risk, count(*) AS first_frauds
  FROM ends e WHERE frauds GROUP BY days
)
SELECT *, 100 * product(1 - first_frauds / cards_at_risk) OVER (ORDER BY days) AS free_share FROM steps ORDER BY days"""

FRAUD_CUBE_SQL = _W + f"""
SELECT merchant_state, use_chip, Category, grouping(merchant_state) = 1 AS all_states, grouping(use_chip) = 1 AS all_channels,
       grouping(Category) = 1 AS all_categories, count(*) AS total_transactions, {_YES} AS fraud_transactions,
       {_YES} / count(*) * 100 AS fraud_rate,
       CAST(coalesce(sum(abs(amount)) FILTER (WHERE Fraud_Status = 'Yes'), 0) AS DOUBLE) AS fraud_amount
FROM enriched GROUP BY CUBE (merchant_state, use_chip, Category)"""

# Failed records per message, and what became of their payments.
FAILED_PAYMENTS_BY_ERROR_SQL = _W + f""", failed AS (
  SELECT row_number() OVER () AS row, {_key('id')} AS id, abs({_amount('amount')}) AS amount, errors
  FROM loaded WHERE coalesce({_strip('errors')}, '') <> ''
), named AS (
  SELECT DISTINCT row, id, amount, {_strip('part')} AS error
  FROM (SELECT row, id, amount, unnest(string_split(errors, ',')) AS part FROM failed)
), payments AS (
  SELECT error, id, count(*) AS records, coalesce(max(amount), 0) AS amount, id IN (SELECT id FROM clean) AS recovered
  FROM named WHERE error <> '' GROUP BY error, id
)
SELECT error, CAST(sum(records) AS BIGINT) AS failed_records, count(id) AS failed_payments,
       count(*) FILTER (WHERE recovered) AS recovered_payments,
       CAST(coalesce(sum(amount) FILTER (WHERE id IS NOT NULL AND NOT recovered), 0) AS DECIMAL(38,6)) AS lost_amount
FROM payments GROUP BY error ORDER BY failed_records DESC, error"""

FRAUD_AMOUNT_BY_DATE_SQL = _W + """
SELECT CAST(date AS DATE) AS date, count(*) AS fraud_transactions,
       CAST(sum(abs(amount)) AS DOUBLE) AS total_fraud_amount
FROM enriched WHERE date IS NOT NULL AND Fraud_Status = 'Yes' GROUP BY 1 ORDER BY 1"""

AVG_AMOUNT_BY_DATE_AND_PAYMENT_TYPE_SQL = _W + """
SELECT CAST(date AS DATE) AS date, CASE WHEN amount < 0 THEN 'Debit' ELSE 'Credit' END AS payment_type,
       count(*) AS transactions, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

FRAUD_RATE_BY_HOUR_AND_PAYMENT_TYPE_SQL = _W + f"""
SELECT CAST(hour(date) AS INTEGER) AS hour, CASE WHEN amount < 0 THEN 'Debit' ELSE 'Credit' END AS payment_type,
       count(*) AS total_transactions, {_YES} AS fraud_transactions, {_YES} / count(*) * 100 AS fraud_rate
FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

FRAUD_RATE_BY_WEEKDAY_AND_HOUR_SQL = _W + f"""
SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour,
       count(*) AS total_transactions, {_YES} AS fraud_transactions, {_YES} / count(*) * 100 AS fraud_rate
FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

DEBIT_CREDIT_BY_BUSINESS_TYPE_SQL = _W + f"""
SELECT Business_Type, {_DEBIT} AS Debit_Count, {_DEBIT} / count(*) * 100 AS Debit_Percentage,
       {_CREDIT} AS Credit_Count, {_CREDIT} / count(*) * 100 AS Credit_Percentage
FROM enriched GROUP BY 1 ORDER BY 1"""

MONTHLY_FRAUD_SUMMARY_SQL = _W + f"""
SELECT strftime(date, '%Y-%m') AS month, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount, {_YES} AS fraud_transactions,
       {_YES} / count(*) * 100 AS fraud_rate,
       CAST(coalesce(sum(abs(amount)) FILTER (WHERE Fraud_Status = 'Yes'), 0) AS DOUBLE) AS fraud_amount
FROM enriched WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""

TOP_BUSINESS_TYPES_BY_FRAUD_COUNT_SQL = _W + """
SELECT Business_Type, count(*) AS fraud_transactions
FROM enriched WHERE Fraud_Status = 'Yes' GROUP BY 1
ORDER BY fraud_transactions DESC, Business_Type ASC LIMIT 5"""

TOP_CATEGORIES_BY_FRAUD_AMOUNT_SQL = _W + """
SELECT Category, CAST(sum(abs(amount)) AS DOUBLE) AS total_fraud_amount
FROM enriched WHERE Fraud_Status = 'Yes' GROUP BY 1
ORDER BY total_fraud_amount DESC, Category ASC LIMIT 5"""

TOP_BUSINESS_TYPES_BY_FRAUD_AMOUNT_BY_MONTH_SQL = _W + """
SELECT month, rank, Business_Type, total_fraud_amount FROM (
  SELECT month, Business_Type, total_fraud_amount,
         CAST(row_number() OVER (PARTITION BY month ORDER BY total_fraud_amount DESC, Business_Type ASC) AS INTEGER) AS rank
  FROM (
    SELECT strftime(date, '%Y-%m') AS month, Business_Type, CAST(sum(abs(amount)) AS DOUBLE) AS total_fraud_amount
    FROM enriched WHERE date IS NOT NULL AND Fraud_Status = 'Yes' GROUP BY 1, 2
  )
) WHERE rank <= 5 ORDER BY month, rank"""

STATUS_BY_BUSINESS_TYPE_SQL = _W + """
SELECT Business_Type,
       count(*) FILTER (WHERE Fraud_Status = 'Yes') AS fraud,
       count(*) FILTER (WHERE Fraud_Status = 'No') AS legitimate,
       count(*) FILTER (WHERE Fraud_Status = 'Unknown') AS unknown,
       count(*) FILTER (WHERE Fraud_Status NOT IN ('Yes', 'No', 'Unknown')) AS other
FROM enriched GROUP BY 1 ORDER BY 1"""

AVG_AMOUNT_BY_HOUR_SQL = _W + """
SELECT CAST(hour(date) AS INTEGER) AS hour, count(*) AS transactions,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM enriched WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""

BUSINESS_TYPE_AMOUNT_STATS_SQL = _W + """
SELECT Business_Type, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM enriched GROUP BY 1 ORDER BY 1"""

ODD_FRAUD_STATUSES_SQL = _W + """
SELECT Fraud_Status, count(*) AS rows FROM enriched
WHERE Fraud_Status NOT IN ('Yes', 'No', 'Unknown') GROUP BY 1 ORDER BY rows DESC, Fraud_Status"""

_REJECTED = f"""
annotated AS (
  SELECT *,
         CASE WHEN coalesce({_strip('errors')}, '') <> '' THEN 'errored'
              WHEN {_key('id')} IS NULL OR {_key('mcc')} IS NULL OR {_amount('amount')} IS NULL THEN 'incomplete'
              WHEN {_amount('amount')} = 0 THEN 'zero_amount' END AS reason,
         {_key('id')} AS k_id, {_key('mcc')} AS k_mcc, {_amount('amount')} AS k_amount, {_date('date')} AS k_date
  FROM loaded
), kept AS (
  SELECT {_RAW} FROM (
    SELECT *, row_number() OVER (PARTITION BY k_id, k_mcc, k_amount ORDER BY k_date DESC NULLS FIRST, {_TIES_ORDER},
                                 id ASC NULLS FIRST, date ASC NULLS FIRST, amount ASC NULLS FIRST, mcc ASC NULLS FIRST) AS rn
    FROM annotated WHERE reason IS NULL
  ) WHERE rn = 1
), rejected AS (
  SELECT {_RAW}, reason FROM annotated WHERE reason IS NOT NULL
  UNION ALL
  SELECT *, 'duplicate' AS reason FROM (
    SELECT {_RAW} FROM annotated WHERE reason IS NULL
    EXCEPT ALL
    SELECT {_RAW} FROM kept
  )
)"""

REJECTED_TRANSACTIONS_SQL = _W + ", " + _REJECTED + " SELECT * FROM rejected"

REJECTIONS_BY_DATE_SQL = _W + ", " + _REJECTED + f"""
SELECT CAST({_date('date')} AS DATE) AS date, reason, count(*) AS rows FROM rejected GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2"""

CLEANING_STAGE_COUNTS_SQL = _W + f"""
SELECT (SELECT count(*) FROM loaded) AS raw_rows,
       (SELECT count(*) FROM loaded WHERE coalesce({_strip('errors')}, '') = '') AS after_errors,
       (SELECT count(*) FROM typed WHERE id IS NOT NULL AND mcc IS NOT NULL AND amount IS NOT NULL) AS after_incomplete,
       (SELECT count(*) FROM candidates) AS after_zero,
       (SELECT count(*) FROM clean) AS after_dedup,
       (SELECT count(*) FROM enriched) AS enriched_rows"""

DUPLICATE_TRANSACTION_GROUPS_SQL = _W + """
SELECT id, mcc, amount, count(*) AS copies, count(date) AS dated_copies,
       CASE WHEN count(date) = count(*) THEN max(date) END AS kept_date
FROM candidates GROUP BY id, mcc, amount HAVING count(*) >= 2"""

UNMATCHED_MERCHANT_CODES_SQL = _W + """
SELECT mcc, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount
FROM clean WHERE mcc NOT IN (SELECT mcc FROM merchants WHERE mcc IS NOT NULL)
GROUP BY mcc ORDER BY transactions DESC, mcc"""

LOOKUP_KEY_FANOUT_SQL = _W + """
SELECT 'merchant_codes' AS source, r.mcc AS key, r.lookup_rows,
       (SELECT count(*) FROM clean c WHERE c.mcc = r.mcc) AS clean_matches
FROM (SELECT mcc, count(*) AS lookup_rows FROM merchants WHERE mcc IS NOT NULL GROUP BY mcc HAVING count(*) >= 2) r
UNION ALL
SELECT 'fraud_labels', r.id, r.lookup_rows, coalesce(c.n, 0)
FROM (SELECT id, count(*) AS lookup_rows FROM labels WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2) r
LEFT JOIN (SELECT id, count(*) AS n FROM clean GROUP BY id) c ON c.id = r.id
ORDER BY 1, 2"""


def _long(name: str, body: str, key: str | None, metrics: tuple[str, ...]) -> str:
    row_key = "''" if key is None else f"CAST({key} AS VARCHAR)"
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, {row_key} AS row_key, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM ({body})"
        for m in metrics
    )


def _body(sql: str) -> str:
    """The final SELECT of a reference query (everything after the shared tables)."""
    return sql[len(_W):].lstrip(", ")


_REPORT_BODIES = {
    "merging_summary": (None, _body(MERGING_SUMMARY_SQL), (
        "total_transactions", "debit_transactions", "credit_transactions", "fraudulent_transactions",
        "legitimate_transactions", "unknown_transactions", "business_types", "fraudulent_business_types",
        "legitimate_business_types", "unknown_business_types")),
    "avg_amount_by_date": ("date", _body(AVG_AMOUNT_BY_DATE_SQL), ("avg_amount",)),
    "fraud_rate_by_hour": ("hour", _body(FRAUD_RATE_BY_HOUR_SQL), ("total_transactions", "fraud_transactions", "fraud_rate")),
    "fraud_status_report": ("Fraud_Status", "SELECT label AS Fraud_Status, count, percentage FROM distribution", ("count", "percentage")),
    "debit_credit_by_fraud_status": ("Fraud_Status", _DEBIT_CREDIT_SHARES,
                                     ("Debit_Count", "Debit_Percentage", "Credit_Count", "Credit_Percentage")),
    "top_business_types_by_fraud_amount": ("Business_Type", _body(TOP_BUSINESS_TYPES_BY_FRAUD_AMOUNT_SQL), ("total_fraud_amount",)),
}

# All seven published tables in long form (report, row_key, metric, value).
PUBLISHED_REPORTS_LONG_SQL = _W + ", " + _STATUS_COUNTS + ", " + _CROSSTAB + "\n" + "\nUNION ALL\n".join(
    _long(name, body, key, metrics) for name, (key, body, metrics) in _REPORT_BODIES.items()
)

# Row count of each published table.
PUBLISHED_REPORT_ROWS_SQL = _W + ", " + _STATUS_COUNTS + ", " + _CROSSTAB + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({body})" for name, (key, body, metrics) in _REPORT_BODIES.items()
)

# Records failing the error, completeness or zero-amount filter, with the reason.
FILTER_REJECTIONS_SQL = _W + ", " + _REJECTED + " SELECT * FROM rejected WHERE reason <> 'duplicate'"


def _profile(source: str, column: str) -> str:
    parsers = {"id": _key, "mcc": _key, "amount": _amount, "date": _date}
    text = f"CAST({column} AS VARCHAR)"
    missing = f"({column} IS NULL OR {text} IN ({_TOKENS}) OR {_strip(text)} = '')"
    unreadable = f"count(*) FILTER (WHERE NOT {missing} AND ({parsers[column](column)}) IS NULL)" if column in parsers else "0"
    return f"""SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE {missing}) AS missing, CAST({unreadable} AS BIGINT) AS unreadable,
  count(DISTINCT {column}) FILTER (WHERE NOT {missing}) AS distinct_values FROM {source}"""


# Missing, unreadable and distinct values of every input column.
INPUT_PROFILE_SQL = " UNION ALL ".join(
    _profile(source, column)
    for source, columns in {
        "card_transactions": _ALL,
        "merchant_codes": ("mcc", "Category", "Business_Type"),
        "fraud_labels": ("id", "Fraud_Status"),
    }.items()
    for column in columns
)

_COMPARED = "id, mcc, amount, date, Category, Business_Type, Fraud_Status"

CHANGED_BY_DATED_COPIES_SQL = _W + f"""
, clean_after AS (
  SELECT {_RAW} FROM (
    SELECT *, row_number() OVER (PARTITION BY id, mcc, amount ORDER BY date DESC NULLS LAST, {_TIES_ORDER}) AS rn
    FROM candidates
  ) WHERE rn = 1
), enriched_after AS (
  SELECT c.id, c.mcc, c.amount, c.date, {_unknown('m.Category')} AS Category, {_unknown('m.Business_Type')} AS Business_Type,
         {_unknown('l.Fraud_Status')} AS Fraud_Status
  FROM clean_after c LEFT JOIN merchants m ON c.mcc = m.mcc LEFT JOIN labels l ON c.id = l.id
)
SELECT {_COMPARED}, CAST(sum(b) AS BIGINT) AS copies_before, CAST(sum(1 - b) AS BIGINT) AS copies_after
FROM (SELECT {_COMPARED}, 1 AS b FROM enriched UNION ALL SELECT {_COMPARED}, 0 AS b FROM enriched_after)
GROUP BY {_COMPARED} HAVING sum(b) <> sum(1 - b)"""

_SIDES = "count(*) FILTER (WHERE date < '2024-01-01') AS t, count(*) FILTER (WHERE date >= '2024-01-01') AS r"

MODEL_INPUT_DRIFT_SQL = _W + f"""
, dated AS (SELECT * FROM enriched WHERE date IS NOT NULL
), totals AS (SELECT {_SIDES} FROM dated
), by_amount AS (SELECT amount, {_SIDES} FROM dated GROUP BY amount
), gaps AS (
  SELECT 'amount' AS column_name, sum(t) OVER (ORDER BY amount) AS t, sum(r) OVER (ORDER BY amount) AS r, 1 AS part FROM by_amount
""" + "".join(f"""  UNION ALL SELECT '{c}', t, r, 2 FROM (SELECT {v} AS v, {_SIDES} FROM dated GROUP BY v)
""" for c, v in (("hour", "hour(date)"), ("use_chip", "use_chip"), ("Category", "Category"), ("Business_Type", "Business_Type"))) + """)
SELECT column_name, any_value(totals.t) AS training_rows, any_value(totals.r) AS recent_rows,
       round(CASE WHEN column_name = 'amount' THEN max(abs(gaps.t / totals.t - gaps.r / totals.r))
                  ELSE sum(abs(gaps.t / totals.t - gaps.r / totals.r)) / 2 END, 9) AS drift
FROM gaps, totals GROUP BY column_name"""
