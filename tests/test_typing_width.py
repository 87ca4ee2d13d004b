"""How much typing all indexes holds for each message."""

from __future__ import annotations

from conftest import message

from topicforge.plans.workload import Workload


def widest(plan) -> int:
    """Most columns that any step of a query plan puts out."""
    below = plan.children()
    return max([plan.output().size(), *[widest(below.apply(i)) for i in range(below.size())]])


def test_a_message_holds_helper_columns_of_its_own_mapping_only(spark, make_tables):
    w = Workload(spark, make_tables([message("countries", 0, 0, '{"name": "A"}')]))
    width = lambda df: widest(df._jdf.queryExecution().optimizedPlan())
    alone = max(width(w.typed(topic)) for topic in w.topics)
    assert width(w.indexed().select("topic", "_id", "bad_field")) <= alone + 5
