"""Every job with reference SQL returns the same rows as the SQL."""

import json

import pytest

from placelens.plans import jobs
from placelens.plans.sql import available, reference_sql
from tests.conftest import assert_same_rows, rows_of, run_duckdb

# Text columns holding JSON are compared as JSON values.
JSON_COLUMNS = {"hours"}


def _norm_json(pdf):
    for c in JSON_COLUMNS & set(pdf.columns):
        pdf[c] = pdf[c].map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
    return pdf


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, data_dir)
    expected = _norm_json(run_duckdb(reference_sql(name), data_dir))
    cols = df.columns
    assert list(expected.columns) == cols
    actual = _norm_json(df.toPandas())
    assert_same_rows(rows_of(actual, cols), rows_of(expected, cols))
