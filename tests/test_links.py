"""Tests for hierarchies, connected components and fuzzy matching against brute-force references."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from rosterlint import audit
from rosterlint.hr import organisation
from rosterlint.operators import hierarchy
from rosterlint.operators.components import connected_components
from rosterlint.operators.similarity import similar_pairs
from rosterlint.plans.links import near_duplicate_employees
from rosterlint.sources.tables import read_table
from tests.builders import employee, employee_id, frame
from tests.compare import assert_same_rows


def make_hierarchy_with_cycles(rng: Random) -> dict[int, int | None]:
    """Build long chains of shuffled IDs ending in a root, a dangling ID or a 1-33 node cycle."""
    nodes = rng.sample(range(1, 400), 300)
    managers = dict(zip(nodes[1:], nodes))
    for start, manager in {0: None, 70: 999, 90: nodes[90], 100: nodes[101]}.items():
        managers[nodes[start]] = manager
    for start, cycle_length in {120: 3, 150: 16, 170: 33}.items():
        managers[nodes[start]] = nodes[start + cycle_length - 1]
    return {**managers, **{node: rng.choice(nodes) for node in nodes[220:]}}


_HIERARCHIES = {
    "tangled": make_hierarchy_with_cycles(Random(4)),
    "flat": {1: None, 2: 1, 3: 1, 4: 999, 5: None},
    "only_cycles": {1: 1, 2: 3, 3: 2},
    "peeled_to_nothing": {node: node // 8 or None for node in range(1, 200)},
    "peeled_to_cycles": {
        **{n: n // 3 for n in range(6, 400)},
        2: 3,
        3: 2,
        4: None,
        5: 999,
    },
}


def make_employees(managers: dict[int, int | None]) -> list[dict]:
    return [
        employee(
            n, manager_id=manager and employee_id(manager), age=n % 60, salary=n % 5 - 1
        )
        for n, manager in managers.items()
    ]


def get_manager_chain(node: int, managers: dict[int, int | None]) -> list[int]:
    chain = [node]
    while managers[chain[-1]] in managers and managers[chain[-1]] not in chain:
        chain.append(managers[chain[-1]])
    return chain


@pytest.fixture(params=_HIERARCHIES)
def managers(request, monkeypatch) -> dict[int, int | None]:
    if request.param.startswith("peeled"):
        monkeypatch.setattr(hierarchy, "SMALL_CORE", 0)
    return _HIERARCHIES[request.param]


def test_reporting_chains(either_spark, managers):
    expected = []
    for node in managers:
        chain = get_manager_chain(node, managers)
        next_manager = managers[chain[-1]]
        if next_manager in chain:
            outcome = (
                "in_cycle" if next_manager == node else "below_cycle",
                None,
                None,
            )
        else:
            outcome = (
                "dangling" if next_manager else "top",
                employee_id(chain[-1]),
                len(chain) - 1,
            )
        expected.append((employee_id(node), *outcome))
    chains_df = organisation.reporting_chains(
        frame(either_spark, make_employees(managers))
    )
    assert_same_rows(chains_df, expected)


def test_org_risk_rollup(either_spark, managers):
    subordinate_scores = defaultdict(list)
    audited_df = audit(frame(either_spark, make_employees(managers)))
    score_by_id = dict(audited_df.select("employee_id", "risk_score").collect())
    for node in managers:
        for manager in get_manager_chain(node, managers)[1:]:
            subordinate_scores[employee_id(manager)].append(
                score_by_id[employee_id(node)]
            )
    expected = [
        (
            manager,
            len(scores),
            sum(score >= 7 for score in scores),
            sum(scores),
            max(scores),
        )
        for manager, scores in subordinate_scores.items()
    ]
    assert_same_rows(organisation.org_risk_rollup(audited_df), expected)


def test_deep_chain_traversal_converges_in_few_passes(spark):
    chain_df = spark.range(20_000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    traversal = hierarchy.traverse_to_roots(chain_df)
    assert len(traversal.passes) <= 9
    assert (
        traversal.finished.frame.filter("depth = node AND last = 0").count() == 20_000
    )


def test_connected_components(either_spark):
    rng = Random(6)
    path = rng.sample(range(300), 300)
    edges = [*pairwise(path), *[rng.choices(range(300, 700), k=2) for _ in range(220)]]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    edges_df = frame(either_spark, [*edges, (800, 800), (801, None)], "a int, b int")
    assert_same_rows(connected_components(edges_df).frame, expected)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(target):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def find_similar_pairs_reference(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, group, text in sorted(rows):
        groups[group].append((key, text))
    return [
        (left_id, right_id, group, distance)
        for group, members in groups.items()
        for (left_id, left), (right_id, right) in combinations(members, 2)
        if abs(len(left) - len(right)) <= 2
        and (distance := edit_distance(left, right)) <= 2
    ]


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *"abzя🙂 "]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("block_size", [1000, 40, 6])
def test_similar_pairs_match_reference_at_any_block_size(spark, block_size):
    rng = Random(block_size)
    # Synthetic names; typos are injected below.
    base_names = [
        "",
        "ab",
        "abab",
        "aaaaaaa",
        "anna lind",
        "зоя ёжикова",
        "a long shared prefix b",
    ]
    rows = [
        (key, key % 7 // 6, add_typos(rng, rng.choice(base_names)))
        for key in range(260)
    ]
    df = frame(spark, rows, "id int, group int, text string")
    assert_same_rows(
        similar_pairs(df, block_size, block_size, tile_size=3),
        find_similar_pairs_reference(rows),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_near_duplicate_employees(either_spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = [
        (row.employee_id, row.date_of_birth, row.full_name.strip(" ").lower())
        for row in read_table(either_spark, data_dir, "hr_employees").collect()
    ]
    expected = find_similar_pairs_reference(
        [record for record in records if record[1] and record[2]]
    )
    assert_same_rows(near_duplicate_employees(either_spark, data_dir), expected)
