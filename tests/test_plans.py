"""Physical plans keep to the scalable shape: pruned scans, no row-at-a-time Python, no global windows."""

from __future__ import annotations

import pytest

from cardlens.plans import group_features, row_features


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [group_features.uid_spend_profile, group_features.card_group_stats, row_features.time_features,
     ],
)
def test_plan_shape(spark, tiny_dir, query):
    text = plan_text(query(spark, tiny_dir))
    assert "BatchEvalPython" not in text
    # Only the needed columns are read: no V columns reach these jobs.
    assert "V339" not in text and "V1:" not in text
    # Statistics are aggregates joined back, not whole-partition windows.
    assert "Window [" not in text


def test_uid_profile_reads_few_columns(spark, tiny_dir):
    text = plan_text(group_features.uid_spend_profile(spark, tiny_dir))
    assert "ReadSchema: struct<TransactionID:bigint,TransactionDT:bigint,TransactionAmt:double,card1:bigint" in text
