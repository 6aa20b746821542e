"""The list of what metric queries can request."""

from tillroll import queries
from tillroll.plans import reports
from tillroll.plans.star import Layers


def test_catalogue_counts_the_values_that_facts_refer_to(spark, data_root):
    folder = f"{data_root}/sf0.001"
    listed = {(r.view_name, r.name): r for r in queries.metric_view_catalogue(spark, folder).collect()}
    assert len([1 for view, _ in listed if view == "sales"]) == 30 + 17
    assert len([1 for view, _ in listed if view == "stock"]) == 13 + 4
    assert all((r.distinct_values is None) == (r.kind == "measure") and r.label for r in listed.values())
    sales = reports.sales_view(Layers(spark, folder))
    for name in ("region", "loyalty_tier", "sales_date", "brand"):
        groups = sales.query([name]).where(f"{name} IS NOT NULL").count()
        assert listed["sales", name].distinct_values == groups, name
