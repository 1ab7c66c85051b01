"""Physical plan checks: no Cartesian products or nested-loop joins, Python
only for the code digest, filters and column pruning reaching the scans."""

import pytest

from equicat.plans import catalog, releases


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_uses_python_only_for_the_digest(spark, sf001):
    text = plan_text(catalog.build_catalog_job(spark, sf001))
    assert text.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "NestedLoop" not in text


def test_release_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(releases.diff_release_rows(spark, sf001, "2026-07-06", "2026-10-05"))
    assert "PushedFilters: [IsNotNull(release), EqualTo(release,2026-07-06)]" in text
    assert "ReadSchema: struct<release:date,ndc:string,equiv_code:string,supplier:string,description:string,strength:string,measure:string>" in text or "ReadSchema: struct<release:date,ndc:string,equiv_code:string,description:string,strength:string,measure:string" in text
