import pytest

from tastegrid.limits import Limit
from tastegrid.operators.components import connected_components
from tests import brute_force
from tests.support import assert_same_rows, create_df, session_with


@pytest.mark.parametrize("final_links", [100_000, 20], ids=["small", "contracted"])
def test_labels_paths_stars_and_small_components(spark, final_links):
    path_edges = [(n, n + 1) for n in range(150)]
    star_edges = [(n, 300) for n in range(200, 290)]
    small_component_edges = [
        (401, 400),
        (400, 401),
        (400, 400),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    edges = path_edges + star_edges + small_component_edges
    session = session_with(spark, {Limit.FINAL_LINKS.setting: final_links})
    assert_same_rows(
        connected_components(create_df(session, "a int, b int", edges)),
        [
            (node, min(component))
            for component in brute_force.find_connected_components(edges)
            for node in component
        ],
    )
