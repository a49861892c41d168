"""Every job with reference SQL returns exactly the SQL's rows (as a multiset)."""

import pytest

from pressvault.plans import jobs
from pressvault.plans.reference import reference_names, reference_sql
from tests.compare import duck_rows, spark_rows, unmatched

JOB_FUNCTIONS = {name: getattr(jobs, f"{name}_job", None) or getattr(jobs, name)
                 for name in reference_names()}


@pytest.mark.parametrize("name", sorted(JOB_FUNCTIONS))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = JOB_FUNCTIONS[name](spark, tables_dir)
    cols, expected = duck_rows(tables_dir, reference_sql(name))
    assert df.columns == cols
    missing, extra = unmatched(spark_rows(df), expected)
    assert not missing and not extra, (
        f"{name}: {len(missing)} missing, {len(extra)} extra; e.g. missing {missing[:2]} extra {extra[:2]}")
