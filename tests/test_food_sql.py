"""Each food listing and manifest query against its SQL restatement."""

from __future__ import annotations

import pytest

from kiln.plans import food, food_sql
from sql_comparison import assert_same_as_sql

CASES = [
    (food.class_dictionary, food_sql.CLASS_DICTIONARY),
    (food.sorted_class_dictionary, food_sql.SORTED_CLASS_DICTIONARY),
    (food.manifest_parse, food_sql.MANIFEST_PARSE),
    (food.manifest_grouped, food_sql.MANIFEST_GROUPED),
    (food.class_file_listing, food_sql.CLASS_FILE_LISTING),
    (food.manifest_split, food_sql.MANIFEST_SPLIT),
    (food.manifest_leak_report, food_sql.MANIFEST_LEAK_REPORT),
    (food.attach_class_index, food_sql.ATTACH_CLASS_INDEX),
    (food.one_hot_labels, food_sql.ONE_HOT_LABELS),
    (food.food_split_reports, food_sql.FOOD_SPLIT_REPORTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same_as_sql(job(spark, tables), tables, sql)
