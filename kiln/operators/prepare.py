"""Cleaning the churn table: repeats, dropped columns, flag and label encoding, feature arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import TRUE_WORDS, FALSE_WORDS, encode_flag, encode_label, strip

KEY = "account_id"
LABEL = "churn"
FLAG_COLUMNS = ("international_plan", "voice_mail_plan")
DROPPED_COLUMNS = ("state", "area_code", "total_day_charge", "total_eve_charge",
                   "total_night_charge", "total_intl_charge")
# Model features, in the order the assembler packs them.
FEATURES = (
    "account_length", "international_plan", "voice_mail_plan", "number_vmail_messages",
    "total_day_minutes", "total_day_calls", "total_eve_minutes", "total_eve_calls",
    "total_night_minutes", "total_night_calls", "total_intl_minutes", "total_intl_calls",
    "customer_service_calls",
)


def distinct_accounts(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per account.  Lines repeating a key are copies, so any one of them stands for all."""
    return df.dropDuplicates([key])


def with_source(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both files as one table with a ``source`` column ('train' or 'test')."""
    return (train.withColumn("source", F.lit("train"))
            .unionByName(test.withColumn("source", F.lit("test"))))


def drop_columns(df: DataFrame, cols=DROPPED_COLUMNS) -> DataFrame:
    return df.drop(*cols)


def encode_flags(df: DataFrame, cols=FLAG_COLUMNS) -> DataFrame:
    return df.withColumns({c: encode_flag(c) for c in cols})


def clean(df: DataFrame) -> DataFrame:
    """Drop unused columns, encode the flags and the label as 0.0 / 1.0 (null kept)."""
    out = encode_flags(drop_columns(df))
    return out.withColumn(LABEL, encode_label(LABEL))


def flag_is_valid(col) -> F.Column:
    t = F.lower(strip(col))
    return t.isin(*TRUE_WORDS, *FALSE_WORDS)


def validation_reason(df: DataFrame) -> F.Column:
    """Why a raw churn line cannot be used, or null when it can."""
    reasons = [F.when(F.col(LABEL).isNull(), F.lit("null label"))]
    for c in FLAG_COLUMNS:
        reasons.append(F.when(~F.coalesce(flag_is_valid(F.col(c)), F.lit(False)), F.lit(f"bad {c}")))
    return F.concat_ws("; ", *reasons)


def feature_array(cols=FEATURES) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def complete_rows(df: DataFrame, cols=FEATURES, label: str | None = LABEL) -> DataFrame:
    """Rows with no null feature (and no null label when ``label`` is given)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    if label:
        cond = cond & F.col(label).isNotNull()
    return df.where(cond)


def has_null_feature(cols=FEATURES) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond
