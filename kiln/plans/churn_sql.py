"""The churn queries restated as DuckDB SQL over the raw tables.

Each constant computes, from ``churn_train`` and ``churn_test`` registered as
views, the same rows as the Spark job of the same name in ``kiln.plans.churn``;
tests run both and compare.  Random draws use the keyed md5 hash of
``kiln.functions.keys`` so that samples agree row for row.
"""

from __future__ import annotations

from itertools import combinations

from kiln.functions.keys import key_hash_sql

# Columns of the churn export, in file order, with their Spark SQL type names.
RAW_COLUMNS = (
    ("account_id", "bigint"), ("state", "string"), ("account_length", "int"), ("area_code", "int"),
    ("international_plan", "string"), ("voice_mail_plan", "string"), ("number_vmail_messages", "int"),
    ("total_day_minutes", "double"), ("total_day_calls", "int"), ("total_day_charge", "double"),
    ("total_eve_minutes", "double"), ("total_eve_calls", "int"), ("total_eve_charge", "double"),
    ("total_night_minutes", "double"), ("total_night_calls", "int"), ("total_night_charge", "double"),
    ("total_intl_minutes", "double"), ("total_intl_calls", "int"), ("total_intl_charge", "double"),
    ("customer_service_calls", "int"), ("churn", "boolean"),
)
NUMERIC = [c for c, t in RAW_COLUMNS if t in ("int", "double")]
FEATURES = (
    "account_length", "international_plan", "voice_mail_plan", "number_vmail_messages",
    "total_day_minutes", "total_day_calls", "total_eve_minutes", "total_eve_calls",
    "total_night_minutes", "total_night_calls", "total_intl_minutes", "total_intl_calls",
    "customer_service_calls",
)


def _flag(col: str) -> str:
    t = f"lower(trim({col}, ' ' || chr(9) || chr(10) || chr(13)))"
    return (f"CASE WHEN {t} IN ('yes','y','true','t','1') THEN 1.0::DOUBLE "
            f"WHEN {t} IN ('no','n','false','f','0') THEN 0.0::DOUBLE END")


_TRAIN = "(SELECT DISTINCT * FROM churn_train)"
_BOTH = ("(SELECT DISTINCT *, 'train' AS source FROM churn_train "
         "UNION ALL SELECT DISTINCT *, 'test' AS source FROM churn_test)")

_CLEAN_SELECT = (
    "account_id, source, account_length, "
    f"{_flag('international_plan')} AS international_plan, {_flag('voice_mail_plan')} AS voice_mail_plan, "
    "number_vmail_messages, total_day_minutes, total_day_calls, total_eve_minutes, total_eve_calls, "
    "total_night_minutes, total_night_calls, total_intl_minutes, total_intl_calls, customer_service_calls, "
    "churn::DOUBLE AS churn"
)

CHURN_SCHEMA_REPORT = """
SELECT ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END
         AS data_type
FROM information_schema.columns WHERE table_name = 'churn_train'
"""

CHURN_NUMERIC_PROJECTION = f"SELECT {', '.join(NUMERIC)} FROM churn_train"

CHURN_CLEAN = f"SELECT {_CLEAN_SELECT} FROM {_BOTH}"

_VALID = (f"churn IS NOT NULL AND ({_flag('international_plan')}) IS NOT NULL "
          f"AND ({_flag('voice_mail_plan')}) IS NOT NULL")

CHURN_INGEST = (f"SELECT account_id, source, {', '.join(c for c, _ in RAW_COLUMNS[1:])} "
                f"FROM {_BOTH} WHERE {_VALID}")

FLAG_VALUE_AUDIT = f"""
WITH b AS {_BOTH}
SELECT column_name, raw_value, count(*)::BIGINT AS n_accounts,
       CASE WHEN column_name = 'international_plan' THEN {_flag('raw_value')} ELSE {_flag('raw_value')} END
         AS encoded
FROM (SELECT 'international_plan' AS column_name, international_plan AS raw_value FROM b
      UNION ALL SELECT 'voice_mail_plan', voice_mail_plan FROM b)
GROUP BY column_name, raw_value
"""

_UNIFORM = f"({key_hash_sql('account_id', 42, 'sample')}::DOUBLE / 4294967296.0)"

CHURN_BERNOULLI_SAMPLE = (f"SELECT account_id, {', '.join(NUMERIC)} FROM {_TRAIN} "
                          f"WHERE {_UNIFORM} < 0.1")

CHURN_FEATURE_VECTORS = f"""
SELECT account_id, source, [{', '.join(f'{c}::DOUBLE' for c in FEATURES)}] AS features, churn
FROM (SELECT {_CLEAN_SELECT} FROM {_BOTH})
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)}
"""


def _stats(col: str) -> str:
    v = f"{col}::DOUBLE"
    return (f"count({col})::BIGINT AS n_non_null, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"min({v}) AS min, max({v}) AS max")


CHURN_DESCRIBE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_stats(c)} FROM (SELECT {_CLEAN_SELECT} FROM {_BOTH} WHERE source = 'train')"
    for c in (*FEATURES, "churn")
)


def _profile_row(i: int, col: str, typ: str) -> str:
    if typ in ("int", "bigint", "double"):
        stats = _stats(col)
    else:
        stats = (f"count({col})::BIGINT AS n_non_null, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
                 "NULL::DOUBLE AS min, NULL::DOUBLE AS max")
    return f"SELECT {i}::INT AS position, '{col}' AS column_name, '{typ}' AS data_type, {stats} FROM churn_train"


CHURN_PROFILE = " UNION ALL ".join(_profile_row(i + 1, c, t) for i, (c, t) in enumerate(RAW_COLUMNS))

# Equal-width bins: bin b covers [lo + (b-1)w, lo + bw), the maximum in bin 10,
# a constant column wholly in bin 1.
_RANGES = "SELECT " + ", ".join(
    f"min({c}::DOUBLE) AS lo_{c}, max({c}::DOUBLE) AS hi_{c}" for c in NUMERIC) + f" FROM {_TRAIN}"


def _bin(col: str) -> str:
    v, lo, hi = f"{col}::DOUBLE", f"lo_{col}", f"hi_{col}"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {lo} = {hi} THEN 1 "
            f"ELSE least(floor(({v} - {lo}) / (({hi} - {lo}) / 10))::INT + 1, 10) END")


_BINNED = (f"WITH r AS ({_RANGES}), t AS (SELECT * FROM {_TRAIN}), "
           "binned AS (SELECT " + ", ".join(f"{_bin(c)} AS bin_{c}" for c in NUMERIC) +
           " FROM t CROSS JOIN r)")

CHURN_HISTOGRAMS = _BINNED + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, bin_{c} AS bin, lo_{c} AS lo, hi_{c} AS hi FROM binned CROSS JOIN r "
    f"WHERE bin_{c} IS NOT NULL" for c in NUMERIC) + ") " + """
SELECT column_name, bin::INT AS bin, lo + (bin - 1) * ((hi - lo) / 10) AS lower,
       lo + bin * ((hi - lo) / 10) AS upper, count(*)::BIGINT AS n
FROM long GROUP BY column_name, bin, lo, hi
"""

CHURN_PAIR_DENSITY = _BINNED + " SELECT col_a, col_b, bin_a::INT AS bin_a, bin_b::INT AS bin_b, " \
    "count(*)::BIGINT AS n FROM (" + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, bin_{a} AS bin_a, bin_{b} AS bin_b FROM binned "
        f"WHERE bin_{a} IS NOT NULL AND bin_{b} IS NOT NULL" for a, b in combinations(NUMERIC, 2)
    ) + ") GROUP BY col_a, col_b, bin_a, bin_b"


def _corr(a: str, b: str) -> str:
    xa, xb = f"{a}::DOUBLE", f"{b}::DOUBLE"
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*)::BIGINT AS n, "
            f"CASE WHEN count(*) >= 2 AND stddev_samp({xa}) > 0 AND stddev_samp({xb}) > 0 "
            f"THEN greatest(-1.0, least(1.0, covar_samp({xa}, {xb}) / (stddev_samp({xa}) * stddev_samp({xb})))) "
            f"END AS corr FROM {_TRAIN} WHERE {both}")


CHURN_CORRELATIONS = " UNION ALL ".join(_corr(a, b) for a, b in combinations(NUMERIC, 2))

CHURN_PREVIEW = (f"SELECT row_number() OVER (ORDER BY account_id)::INT AS rank, * "
                 f"FROM (SELECT * FROM {_TRAIN} ORDER BY account_id LIMIT 5)")

CHURN_REGION_REPORT = f"""
WITH a AS (SELECT nullif(upper(regexp_replace(state, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS state, area_code, churn
           FROM {_TRAIN} WHERE churn IS NOT NULL),
g AS (SELECT CASE GROUPING(state) * 2 + GROUPING(area_code) WHEN 0 THEN 'state_area_code' WHEN 1 THEN 'state'
             WHEN 2 THEN 'area_code' ELSE 'all' END AS level,
             state, area_code, count(*) AS n_accounts, count(*) FILTER (churn) AS n_churned FROM a GROUP BY CUBE (state, area_code)),
p AS (SELECT count(*) FILTER (churn) / count(*) AS p FROM a)
SELECT level, state, area_code, n_accounts, n_churned, n_churned / n_accounts AS churn_rate, sqrt(p * (1 - p) / n_accounts) AS chance_spread
FROM g, p WHERE n_accounts > 0
"""
