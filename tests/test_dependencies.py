"""Column rules against counting every group of every rule in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from salesstrata import jobs
from salesstrata.sources.feeds import read_feeds, read_returns


def brute_force(rows: list[tuple], names: list[str], max_percent: int = 1) -> set[tuple]:
    def breaking(known, target):
        groups = defaultdict(Counter)
        for row in rows:
            groups[tuple(row[i] for i in known)][row[target]] += 1
        return sum(sum(g.values()) - max(g.values()) for g in groups.values())

    places, found = range(len(names)), {}
    for known in [(i,) for i in places] + list(combinations(places, 2)):
        for target in set(places) - set(known):
            if not any(((i,), target) in found for i in known if len(known) == 2):
                n = breaking(known, target)
                if 100 * n <= max_percent * len(rows):
                    found[known, target] = n
    return {
        (names[k[0]], names[k[1]] if len(k) == 2 else None, names[t], len(rows), n) for (k, t), n in found.items()
    } if rows else set()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rules_equal_brute_force(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    found = defaultdict(set)
    for name, *rule in jobs.column_dependencies(spark, tables).collect():
        found[name].add(tuple(rule))
    for name, table in {**read_feeds(spark, tables), "crm_sales_returns": read_returns(spark, tables)}.items():
        assert found[name] == brute_force([tuple(r) for r in table.collect()], table.columns), name
