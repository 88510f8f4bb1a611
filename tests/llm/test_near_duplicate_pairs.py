"""Which documents near-duplicate search compares; all rows are made up for the tests."""

from omnicx.llm.minhash import EXPANDED, FEW, next_pairs

POSTING = "family long, key long, id long, n long, weight long, component long, need long"


def pairs_of(spark, lists):
    """(expanded pairs, pairs with a head) of `lists` {key: {id: component}}, whose documents all have 100 shingles."""
    rows = [(7, key, i, 100, i, component, 1) for key, members in lists.items() for i, component in members.items()]
    found = next_pairs(spark.createDataFrame(rows, POSTING), 80).collect()
    return ({(r.id, r.head) for r in found if r.family == EXPANDED}, [r for r in found if r.family != EXPANDED])


def test_members_outside_the_largest_component_meet_all_others_once(spark):
    members = {i: 1 for i in range(1, 301)} | {301: 301, 302: 302}
    expanded, headed = pairs_of(spark, {1: members, 2: members})
    assert expanded == {(i, 301) for i in range(1, 301)} | {(i, 302) for i in range(1, 302)}
    assert headed == []


def test_many_unconnected_members_meet_one_head_instead_of_each_other(spark):
    count = 5 * FEW
    expanded, headed = pairs_of(spark, {1: {i: i for i in range(1, count + 1)}})
    assert expanded == set()
    assert len(headed) == count - 1 and {r.head for r in headed} == {count}
