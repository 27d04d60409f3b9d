"""Test linked crash groups against connected components found by breadth-first search."""

from collections import defaultdict

from roadlens.plans.patterns import linked_crash_groups
from tests.tables import bag, fetch_rows


def test_groups_match_connected_components(spark, tables):
    vins_by_crash = defaultdict(set)
    crashes_by_vin = defaultdict(set)
    for crash_id, vin in fetch_rows(tables, "SELECT crash_id, vin FROM unit"):
        if crash_id is not None and len(vin or "") == 17:
            vins_by_crash[crash_id].add(vin)
            crashes_by_vin[vin].add(crash_id)
    expected, unvisited = [], set(vins_by_crash)
    while unvisited:
        component, vins, reachable = set(), set(), {unvisited.pop()}
        while reachable != component:
            component = reachable
            vins = set().union(*(vins_by_crash[crash_id] for crash_id in component))
            reachable = set().union(*(crashes_by_vin[vin] for vin in vins))
        unvisited -= component
        if len(component) > 1:
            expected += [
                (crash_id, min(component), len(component), len(vins))
                for crash_id in component
            ]
    assert bag(linked_crash_groups(spark, tables)) == bag(expected)
