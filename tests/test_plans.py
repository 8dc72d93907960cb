"""Plan shapes that matter at scale: pushed filters, pruned reads, one shuffle into the scan."""

from stockbook.operators import replay, sales
from stockbook.plans import reports as jobs
from stockbook.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_reaches_the_parquet_scan(spark, folder):
    plan = _plan(jobs.scheduled_deliveries(spark, folder))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Scheduled)" in plan


def test_reports_read_only_the_columns_they_use(spark, folder):
    plan = _plan(jobs.total_revenue(spark, folder))
    assert "ReadSchema: struct<total_price:decimal(18,2)>" in plan
    plan = _plan(jobs.revenue_by_product(spark, folder))
    assert "ReadSchema: struct<product_id:bigint,total_price:decimal(18,2)>" in plan
    assert "ReadSchema: struct<id:bigint,name:string>" in plan


def test_profit_and_loss_needs_no_join(spark, folder):
    plan = _plan(jobs.profit_and_loss(spark, folder))
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_sale_scan_is_fed_by_one_shuffle(spark, folder):
    outcome = sales.sale_outcomes(read_table(spark, folder, "sale_requests"), read_table(spark, folder, "products"))
    plan = _plan(outcome)
    scan_branch = plan[plan.index("MapInArrow"):]
    below_scan = scan_branch.split("\n")
    # Only the product-keyed repartition sits between the Parquet scans and the walk.
    shuffles = [line for line in below_scan if "Exchange" in line and "hashpartitioning(product_id" in line]
    assert len(shuffles) == 1
    assert "Exchange hashpartitioning(request_id" not in "\n".join(below_scan[: below_scan.index(shuffles[0]) + 1])
