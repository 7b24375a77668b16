"""Generate a small site dataset that covers edge cases in every table.

All data is synthetic, including the deliberately malformed lines.
"""

import json
import random
from datetime import datetime, timedelta

HOT_USERS = ("u0", "u1")
HOT_BUSINESS = "b0"

# Shared by users and businesses. The last two sort differently by code point than by UTF-16 unit.
_EDGE_CASE_IDS = ["", "x", "X", "x ", "～", "\U0001f355"]
_STATES = ["AA"] * 6 + ["BB", "BB", "aa", "AA ", "", None]
_COORDINATES = [
    *[(40 + n / 50, -80 + n / 70) for n in range(8)],
    *[(0.0, 0.0), (10.0, 179.99), (10.0, -179.99), (89.99, 0.0), (89.99, 170.0)],
    *[(None, -80.0), (40.0, None), (None, None), (95.0, -80.0), (40.0, 280.0)],
]
_INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "unknown",
        "2020-02-30 10:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 10:00:60",
    ],
    *[
        "2020-01-01",
        "2020-01-01T10:00:00Z",
        " 2020-01-01 10:00:00",
        "2020-01-01 10:00:00\n",
    ],
    *["2020-1-01 10:00:00", "٢٠٢٠-01-01 10:00:00"],
]
# A leap day, a time in the daylight saving gap, and both sides of a year boundary.
_EDGE_CASE_TIMESTAMPS = [
    *["2020-02-29 00:00:00", "2021-03-14 02:30:00"],
    *["2020-12-31 23:59:59", "2021-01-01 00:00:00"],
]
_DATES = [
    *["2015-06-07", "2016-02-29", "1582-10-10"],
    *["2015-02-29", "2015-6-7", "2015-06-07 ", "", None],
]
_MALFORMED_LINES = [
    *[
        "",
        "   ",
        "\t",
        "export interrupted",
        "null",
        "[]",
        "42",
        '"text"',
        '[{"a": 1}]',
    ],
    *['{"business_id": "b1", "name": "cut of', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}'],
    *['{"a": 1} trailing', '{"a": 1}]', "{'a': 1}"],
]


class _DataGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.pick = self.random.choice
        self.users = [f"u{n}" for n in range(40)] + _EDGE_CASE_IDS
        self.businesses = [f"b{n}" for n in range(50)] + _EDGE_CASE_IDS

    def time(self) -> str | None:
        valid_ts = f"{self.pick(range(2018, 2023))}-0{self.pick('159')}-1{self.pick('05')} 12:00:00"
        return self.pick(
            [valid_ts] * 6
            + [self.pick(_INVALID_TIMESTAMPS), self.pick(_EDGE_CASE_TIMESTAMPS)]
        )

    def some_user(self) -> str | None:
        return self.pick(
            [
                *HOT_USERS * 15,
                *self.users[:-8],
                *_EDGE_CASE_IDS,
                None,
                "ghost",
                "new u0",
            ]
        )

    def some_business(self) -> str | None:
        return self.pick(
            [*[HOT_BUSINESS] * 25, *self.businesses[3:], None, "ghost", "new b0"]
        )

    def business(self, business_id: object) -> dict:
        latitude, longitude = self.pick(_COORDINATES)
        return {
            "business_id": business_id,
            "name": self.pick(["Chain", 'The "Q" \\ Bar', "Café 最高", "", None]),
            "address": self.pick(["1 Main St", None]),
            "city": self.pick(["Town", "town", "Town ", None]),
            "state": self.pick(_STATES),
            "latitude": latitude,
            "longitude": longitude,
            "stars": self.pick([4.5, 4.0, 4.0, 0.0, None]),
            "review_count": self.pick([3, 3, 70, -1, 2**40, None]),
            "attributes": self.pick([{"wifi": "free"}, {"wifi": None}, None]),
        }

    def user(self, user_id: object) -> dict:
        return {
            "user_id": user_id,
            "name": self.pick(["Ann", " Bo ", "", None]),
            "review_count": self.pick([0, 12, None]),
            "member_since": self.pick(_DATES),
            "friends": self.pick(["None", "u1, u2" * 500 + ",u0 ,, ghost, u3,u1"]),
            "average_stars": self.pick([3.25, None]),
        }

    def review(self, review_id: object) -> dict:
        return {
            "review_id": review_id,
            "user_id": self.some_user(),
            "business_id": self.some_business(),
            "stars": self.pick(
                [1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0, 3.5, 0.0, 7.0, None]
            ),
            "useful": self.pick([0, 3, None]),
            "text": self.pick(["Fine.\nReally \U0001f600", "", None]),
            "date": self.time(),
        }

    def checkin(self, business_id: object) -> dict:
        timestamps = self.pick([", ", ","]).join(
            self.time() or "" for _ in range(self.pick([0, 1, 30]))
        )
        return {
            "business_id": business_id,
            "date": self.pick([timestamps, timestamps, None]),
        }

    def tip(self, user_id: object) -> dict:
        business_id = self.some_business()
        return {
            "user_id": user_id,
            "business_id": business_id,
            "text": "Go early",
            "date": self.time(),
        }

    def photo(self, photo_id: object) -> dict:
        caption = self.pick(["soup", "", None])
        return {
            "photo_id": photo_id,
            "business_id": self.some_business(),
            "caption": caption,
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "requested_at": datetime(2023, 3, 12)
            + timedelta(minutes=20 * self.pick(range(15))),
            "user_id": self.some_user(),
            "count": self.pick([1, 3, 5, 5, 10, 40, 2**31 - 1, 0, -1, None]),
            "state": self.pick([*_STATES, None, None, " ", "ZZ"]),
        }

    def vectors(self, id_column: str, ids: list[str]) -> list[dict]:
        """Generate quantized feature vectors so that scores tie.

        About a third are duplicates or multiples of one vector, and some are zero.
        """

        def random_vector() -> list[float]:
            return [self.pick(range(-2, 5)) / 4 for _ in range(10)]

        base_vector = random_vector()
        edge_cases = [base_vector] * 5 + [[2 * x for x in base_vector], [0.0] * 10]
        vector_ids = [entity_id for n, entity_id in enumerate(ids) if n % 9 != 4] + [
            "ghost"
        ]
        return [
            {
                id_column: entity_id,
                "features": self.pick(edge_cases + [random_vector()] * 10),
            }
            for entity_id in vector_ids
        ]

    def reviews(self) -> list[dict]:
        records = [self.review(f"r{n}") for n in range(600)]
        for n, business_id in enumerate(["b1", "b2"]):
            isolated_rating = {
                "user_id": "u39",
                "business_id": business_id,
                "stars": 4.0,
            }
            records.append(self.review(f"island {n}") | isolated_rating)
        duplicate = self.review("copied") | {
            "user_id": "u2",
            "business_id": "b3",
            "stars": 5.0,
        }
        return self.shuffled(records + records[:20] + [duplicate] * 300)

    def line(self, record: dict) -> str:
        """Serialize a record in a random JSON style, possibly with a missing, mistyped or extra field."""
        field = self.pick(list(record))
        overrides = [
            *[{}] * 14,
            *[
                {field: None},
                {"stars": 4},
                {"stars": "4"},
                {"stars": True},
                {"useful": "3"},
            ],
            *[
                {"useful": 1.5},
                {"review_count": "n/a"},
                {"review_count": 3.0},
                {"name": 12},
            ],
            *[
                {"flag": True, "never": None},
                {"tags": ["a", {"b": 1}]},
                {"mixed": {"deep": 1}},
            ],
            *[{"mixed": 1}, {"reply": {"by": {"role": "owner"}, "score": 1e3}}],
        ]
        fields = self.shuffled(list((record | self.pick(overrides)).items()))
        payload = dict(fields[self.pick([0] * 7 + [1]) :])
        json_options = self.pick(
            [{}, {"separators": (",", ":"), "ensure_ascii": False}]
        )
        return self.pick(["{}", "{}", " {} "]).format(
            json.dumps(payload, **json_options)
        )

    def export(self) -> list[dict]:
        entity_specs = {
            "business": (
                self.business,
                [*self.businesses[:10], *(f"new b{n}" for n in range(6))],
            ),
            "user": (
                self.user,
                [*self.users[:10], *(f"new u{n}" for n in range(6)), ""],
            ),
            "review": (
                self.review,
                [f"r{n}" for n in range(550, 650)] + ["copied", ""],
            ),
            "checkin": (self.checkin, self.businesses[:5]),
            "tip": (self.tip, self.users[:5]),
            "photo": (self.photo, ["p0", "new p0", "new p1"]),
        }
        lines = [
            (entity, line)
            for entity in entity_specs
            for line in [*_MALFORMED_LINES, "{}"]
        ]
        for entity, (make_record, ids) in entity_specs.items():
            keys = [*ids, *self.random.choices(ids, k=len(ids)), None, 17]
            lines += [(entity, self.line(make_record(key))) for key in keys]
        numbered_lines = enumerate(self.shuffled(lines + lines[-30:]))
        return self.shuffled(
            [
                {"line_id": 3 * n - 9, "entity": entity, "line": line}
                for n, (entity, line) in numbered_lines
            ]
        )

    def shuffled(self, items: list) -> list:
        return self.random.sample(items, len(items))


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all ten tables, keyed by table name."""
    generator = _DataGenerator()
    tips = [generator.tip(generator.some_user()) for _ in range(80)]
    checkins = [
        generator.checkin(generator.some_business() or "ghost") for _ in range(30)
    ]
    return {
        "businesses": [
            generator.business(business_id)
            for business_id in generator.shuffled(generator.businesses)
        ],
        "reviewers": [
            generator.user(user_id) for user_id in generator.shuffled(generator.users)
        ],
        "reviews": generator.reviews(),
        "checkins": checkins + checkins[:5],
        "tips": tips + tips[:10],
        "photos": [generator.photo(f"p{n}") for n in range(30)],
        "export_lines": generator.export(),
        "rec_requests": [generator.request(n) for n in range(90)],
        "user_factors": generator.vectors("user_id", generator.users),
        "business_factors": generator.vectors("business_id", generator.businesses),
    }
