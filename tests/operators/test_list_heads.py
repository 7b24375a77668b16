from tastegrid.operators.list_heads import take_top_n_per_request
from tests.support import assert_same_rows, create_df


def test_returns_top_n_entries_per_request(either_session):
    positions_by_list = {"long": range(10, 9_000), "short": range(1, 3)}
    matching_requests = [
        ("long", 1),
        ("long", 4096),
        ("long", 4097),
        ("long", 2**31 - 1),
        ("short", 5),
    ]
    requests = [
        (n, *request)
        for n, request in enumerate([*matching_requests, ("unknown", 5), (None, 5)])
    ]
    entries = [
        (name, pos, -pos)
        for name, positions in positions_by_list.items()
        for pos in positions
    ]
    top_n_df = take_top_n_per_request(
        create_df(
            either_session, "request_id bigint, name string, count int", requests
        ),
        create_df(either_session, "name string, place bigint, entry int", entries),
        ["name"],
    )
    assert_same_rows(
        top_n_df.select("request_id", "rank", "entry"),
        [
            (request_id, rank, -pos)
            for request_id, name, count in requests
            for rank, pos in enumerate(positions_by_list.get(name, [])[:count], start=1)
        ],
    )
