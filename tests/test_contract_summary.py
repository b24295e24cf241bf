"""The contract summary against the lines that it sums up.  All invoices and assets are made up."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidewater.plans import invoices

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
INVOICES = "supplier_id string, invoice_type string, billing_period date, total_amount double, source_file string, invoice_number string"
ASSETS = "supplier_id string, billing_period date, asset_id string, asset_type string, region string, theoretical_monthly_cost double"


def tables(spark, amounts, costs, period=JAN):
    found = spark.createDataFrame([("S", "AB"[i % 2], period, a, f"f{i}", f"n{i}") for i, a in enumerate(amounts)], INVOICES)
    return found, spark.createDataFrame([("S", period, f"a{i}", "METER", "WEST", c) for i, c in enumerate(costs)], ASSETS)


def test_summary_equals_its_lines(spark):
    costs = [i / 100 for i in range(1, 4000, 37)] + [0.0, None, -20.0, -0.6, 1e9, math.nan, math.inf]
    amounts = [round(c * 1.05, 2) for c in costs[:60]] + [c * 1.05 for c in costs[:60]] + [None, None, 0.0, -21.0, -30.0, 5e9]
    first, second = tables(spark, amounts, costs[:-2]), tables(spark, [None, 5.0, None], [4.0, 0.0, math.nan, math.inf], FEB)
    found, assets = (a.unionByName(b) for a, b in zip(first, second))
    lines = invoices.contract_variance(found, assets).groupBy("supplier_id", "invoice_type", "billing_period").agg(
        F.count("*"), F.sum("theoretical_cost"), F.sum("actual_invoiced_cost"), F.avg("variance_pct") * 100,
        F.count_if(F.col("contract_action") == "RECALCULATE"))
    expected = {tuple(r)[:3]: tuple(r)[3:] for r in lines.collect()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in invoices.contract_summary(found, assets).collect()}
    assert got.keys() == expected.keys() and len(got) == 4
    for key, (n, theoretical, actual, variance, recalculated) in expected.items():
        assert (got[key][0], got[key][4]) == (n, recalculated)
        for mine, other, room in zip(got[key][1:4], (theoretical, actual, variance), (1e-6, 1e-6, 0.00501)):
            assert (mine is None) == (other is None)
            assert other is None or math.isnan(mine) and math.isnan(other) or math.isclose(mine, other, rel_tol=1e-12, abs_tol=room)


def test_no_step_makes_all_lines(spark):
    """300 invoices and 300 assets of one month have 90,000 lines."""
    found, assets = tables(spark, map(float, range(300)), map(float, range(300)))
    summary = invoices.contract_summary(found, assets)
    assert sum(r["contract_lines"] for r in summary.collect()) == 90_000
    nodes, made = [summary._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        node = node.executedPlan() if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else node
        node = node.plan() if node.getClass().getSimpleName().endswith("QueryStageExec") else node
        rows = node.metrics().get("numOutputRows")
        made.append(rows.get().value() if rows.isDefined() else 0)
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert 0 < max(made) < 2000
