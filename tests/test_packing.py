"""Wide rows packed for shuffles, and the extract built from them."""

from __future__ import annotations

from cardspark.operators.current import current_state
from cardspark.plans.extract import CardData, current_extract, data_extract, whole_extract
from tests.conftest import row_bag


def test_whole_extract_shuffles_packed_cards_only(spark, data_root):
    data = CardData(spark, f"{data_root}/sf0.001")
    whole = whole_extract(data, data.card)
    assert whole.schema.names == data_extract(data).schema.names
    assert row_bag(whole.collect()) == row_bag(data_extract(data).collect())
    plan = whole._jdf.queryExecution().optimizedPlan()
    while not plan.nodeName().startswith("Rebalance"):
        plan = plan.children().head()
    assert plan.output().size() < 60


def test_whole_extract_of_current_cards(spark, data_root):
    data = CardData(spark, f"{data_root}/sf0.001")
    whole = whole_extract(data, data.card, lambda rows: current_state(rows, data.card_deletions), carry=("cardidlookup",))
    assert row_bag(whole.collect()) == row_bag(current_extract(data).collect())
