"""Schemas for the site's tables and the six entity types in its export."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INTEGER = LongType()
_NUMBER = DoubleType()
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "businesses": _struct_type(
        business_id=_TEXT,
        name=_TEXT,
        address=_TEXT,
        city=_TEXT,
        state=_TEXT,
        postal_code=_TEXT,
        latitude=_NUMBER,
        longitude=_NUMBER,
        stars=_NUMBER,
        review_count=_INTEGER,
        is_open=_INTEGER,
        attributes=_struct_type(
            wifi=_TEXT, price_range=_TEXT, takeout=_TEXT, parking=_TEXT
        ),
        categories=_TEXT,
        hours=_struct_type(**dict.fromkeys(_WEEKDAYS, _TEXT)),
    ),
    "reviewers": _struct_type(
        user_id=_TEXT,
        name=_TEXT,
        review_count=_INTEGER,
        member_since=_TEXT,
        friends=_TEXT,
        fans=_INTEGER,
        average_stars=_NUMBER,
    ),
    "reviews": _struct_type(
        review_id=_TEXT,
        user_id=_TEXT,
        business_id=_TEXT,
        stars=_NUMBER,
        useful=_INTEGER,
        funny=_INTEGER,
        cool=_INTEGER,
        text=_TEXT,
        date=_TEXT,
    ),
    "checkins": _struct_type(business_id=_TEXT, date=_TEXT),
    "tips": _struct_type(
        user_id=_TEXT,
        business_id=_TEXT,
        text=_TEXT,
        date=_TEXT,
        compliment_count=_INTEGER,
    ),
    "photos": _struct_type(
        photo_id=_TEXT, business_id=_TEXT, caption=_TEXT, label=_TEXT
    ),
    "export_lines": _struct_type(line_id=_INTEGER, entity=_TEXT, line=_TEXT),
    "rec_requests": _struct_type(
        request_id=_INTEGER,
        requested_at=TimestampNTZType(),
        user_id=_TEXT,
        count=IntegerType(),
        state=_TEXT,
    ),
    "user_factors": _struct_type(user_id=_TEXT, features=ArrayType(FloatType())),
    "business_factors": _struct_type(
        business_id=_TEXT, features=ArrayType(FloatType())
    ),
}


@dataclass(frozen=True)
class Entity:
    """A record type, corresponding to one file in the export.

    Attributes:
        table: the name of the target table.
        key: the name of the key column.
        identified: whether the key is the record's primary key, and so gets a numeric id.
    """

    name: str
    table: str
    key: str
    identified: bool

    @property
    def schema(self) -> StructType:
        """The declared schema of this entity's records."""
        return TABLE_SCHEMAS[self.table]


BUSINESS = Entity("business", "businesses", "business_id", identified=True)
USER = Entity("user", "reviewers", "user_id", identified=True)
REVIEW = Entity("review", "reviews", "review_id", identified=True)
CHECKIN = Entity("checkin", "checkins", "business_id", identified=False)
TIP = Entity("tip", "tips", "user_id", identified=False)
PHOTO = Entity("photo", "photos", "photo_id", identified=True)

ENTITIES = {
    entity.name: entity for entity in (BUSINESS, USER, REVIEW, CHECKIN, TIP, PHOTO)
}
ENTITIES_WITH_ID = tuple(entity for entity in ENTITIES.values() if entity.identified)

# Business columns included in a recommendation, in the order of the service's response.
BUSINESS_DETAILS = ("name", "stars", "review_count", "address", "city", "state")
