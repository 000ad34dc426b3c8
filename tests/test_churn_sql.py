"""Each churn query against its SQL restatement, on clean and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import prepare
from kiln.plans import churn, churn_sql
from sql_comparison import assert_same_as_sql

CASES = [
    (churn.churn_schema_report, churn_sql.CHURN_SCHEMA_REPORT),
    (churn.churn_numeric_projection, churn_sql.CHURN_NUMERIC_PROJECTION),
    (churn.churn_clean, churn_sql.CHURN_CLEAN),
    (churn.churn_ingest, churn_sql.CHURN_INGEST),
    (churn.flag_value_audit, churn_sql.FLAG_VALUE_AUDIT),
    (churn.churn_bernoulli_sample, churn_sql.CHURN_BERNOULLI_SAMPLE),
    (churn.churn_feature_vectors, churn_sql.CHURN_FEATURE_VECTORS),
    (churn.churn_describe, churn_sql.CHURN_DESCRIBE),
    (churn.churn_profile_job, churn_sql.CHURN_PROFILE),
    (churn.churn_histograms, churn_sql.CHURN_HISTOGRAMS),
    (churn.churn_pair_density, churn_sql.CHURN_PAIR_DENSITY),
    (churn.churn_correlations, churn_sql.CHURN_CORRELATIONS),
    (churn.churn_preview, churn_sql.CHURN_PREVIEW),
    (churn.churn_region_report, churn_sql.CHURN_REGION_REPORT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same_as_sql(job(spark, tables), tables, sql)


def test_correlations_remove_repeats_once(spark, small_tables, tmp_path, monkeypatch):
    """An account that fills a third of the lines counts once, and the rows left after removing repeats are read once."""
    lines = churn._train(spark, small_tables)
    often = lines.where("account_length is not null and total_day_minutes > 300").orderBy("account_id").limit(1)
    n = lines.select("account_id").distinct().count()
    repeated = often.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("col")
    lines.union(repeated).write.parquet(str(tmp_path / "churn_train.parquet"))
    want = {(r.col_a, r.col_b): (r.n, r["corr"]) for r in churn.churn_correlations(spark, small_tables).collect()}

    rows_read, distinct_accounts = spark.sparkContext.accumulator(0), prepare.distinct_accounts

    def counted(df):
        def run(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch
        return distinct_accounts(df).mapInArrow(run, df.schema)

    monkeypatch.setattr(prepare, "distinct_accounts", counted)
    found = {(r.col_a, r.col_b): (r.n, r["corr"]) for r in churn.churn_correlations(spark, str(tmp_path)).collect()}
    assert found.keys() == want.keys()
    assert all(found[pair] == (count, pytest.approx(corr, abs=1e-12)) for pair, (count, corr) in want.items())
    assert rows_read.value == n


def test_feature_vectors_shuffle_packed_features(spark, tables, monkeypatch):
    """Repeats are removed from packed features, and for the report from one flag; every account is kept or reported."""
    shuffled, reports, distinct_accounts = [], [], prepare.distinct_accounts
    monkeypatch.setattr(prepare, "distinct_accounts", lambda df: shuffled.append(df.columns) or distinct_accounts(df))
    monkeypatch.setattr(session, "write_report", lambda path, report: reports.append(report))
    kept = churn.churn_feature_vectors(spark, tables).collect()
    accounts = {r.account_id for r in churn._both(spark, tables).select("account_id").collect()}
    assert len(kept) + reports[0]["excluded_null_feature"] == len(accounts) and 0 < len(kept) < len(accounts)
    assert all(len(r.features) == 13 and None not in r.features for r in kept)
    assert shuffled == [["account_id", "incomplete"], ["account_id", "source", "features", "churn"]]
