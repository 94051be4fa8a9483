"""Tests comparing graph algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reviewmill.graph import coordination, groups
from reviewmill.plans import graphs
from reviewmill.plans.inputs_sql import STRICT
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import make_df, make_strict_df, make_strict_row

EDGE_SCHEMA = "customer_id int, product_id string"
LOW_RATING_EDGES_SQL = f"""
    SELECT DISTINCT customer_id, product_id FROM ({STRICT}) WHERE customer_id NOT NULL AND star_rating IN (1, 2)"""


def reference_connected_components(edges) -> list[tuple]:
    components: list[set] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    rows = []
    for component in components:
        customers = [vertex for vertex in component if isinstance(vertex, int)]
        rows += [
            (customer, min(customers), len(customers), len(component) - len(customers))
            for customer in customers
        ]
    return rows


def reference_k_core(edges) -> list[tuple]:
    degrees = Counter(vertex for edge in edges for vertex in edge)
    remaining_edges = [
        edge for edge in edges if min(degrees[vertex] for vertex in edge) >= 3
    ]
    return (
        reference_k_core(remaining_edges)
        if len(remaining_edges) < len(edges)
        else [(*edge, *map(degrees.get, edge)) for edge in remaining_edges]
    )


def reference_rater_pairs(rows) -> list[tuple]:
    rater_groups = defaultdict(set)
    cooccurrences_by_pair = defaultdict(set)
    for _, product, customer, stars, date, *_ in rows:
        if customer is not None and stars in (1, 2, 4, 5):
            rater_groups[product, date, "low" if stars < 3 else "high"].add(customer)
    for (product, date, polarity), raters in rater_groups.items():
        for pair in combinations(sorted(raters), 2):
            cooccurrences_by_pair[*pair, polarity].add((product, date))
    pairs = []
    for pair, cooccurrences in cooccurrences_by_pair.items():
        products, dates = zip(*cooccurrences)
        if len(set(products)) >= 3:
            pairs.append((*pair, len(set(products)), min(dates), max(dates)))
    return pairs


def test_named_queries_match_brute_force(spark, awkward_data):
    edges = fetch_sql_rows(awkward_data, LOW_RATING_EDGES_SQL)
    assert_same_rows(
        graphs.hater_groups(spark, awkward_data), reference_connected_components(edges)
    )
    assert_same_rows(graphs.hater_core(spark, awkward_data), reference_k_core(edges))


def test_connected_components_handle_long_chain_and_high_degree_product(
    spark, as_if_large
):
    chain = random.Random(1).sample([-(2**31), 2**31 - 1, *range(1000, 1150)], 152)
    edges = [
        (customer, f"chain {index + offset}")
        for index, customer in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(customer, "busy") for customer in range(150)] + [
        (500, "alone"),
        (500, "also alone"),
    ]
    assert_same_rows(
        groups.find_connected_components(make_df(spark, EDGE_SCHEMA, edges)),
        reference_connected_components(edges),
    )


def test_k_core_iteratively_prunes_low_degree_vertices(spark, as_if_large):
    band_edges = [
        (customer, f"band {customer + offset}")
        for customer in range(12)
        for offset in range(3)
    ]
    biclique_edges = [
        (customer, product) for customer in range(100, 130) for product in "ABC"
    ]
    edges = (
        band_edges + biclique_edges + [(customer, "A") for customer in range(200, 260)]
    )
    core = groups.find_k_core(make_df(spark, EDGE_SCHEMA, edges)).collect()
    assert_same_rows(core, reference_k_core(edges))
    assert len(core) == len(biclique_edges)


@pytest.mark.parametrize(
    ("customers", "products"),
    [(12, 40), (150, 5)],
    ids=["busy_customers", "large_crowds"],
)
def test_finds_all_coordinated_rater_pairs(spark, customers, products):
    rng = random.Random(customers)

    def sample_skewed_int(upper_bound: int) -> int:
        return int(upper_bound * rng.random() ** 2)

    rows = [
        make_strict_row(
            "R",
            f"P{sample_skewed_int(products)}",
            sample_skewed_int(customers) or None,
            rng.choice([0, 1, 2, 4, 5]),
            on=sample_skewed_int(3),
        )
        for _ in range(1200)
    ]
    expected = reference_rater_pairs(rows)
    assert len(expected) > 20
    assert_same_rows(
        coordination.find_coordinated_raters(make_strict_df(spark, *rows)), expected
    )
