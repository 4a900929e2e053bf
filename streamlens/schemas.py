"""Explicit schemas for messages and their payloads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_TEXT_MAP = MapType(_TEXT, _TEXT)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Message envelope shared by all topic sources.
ENVELOPE = _struct(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=_TEXT,
    partition_id=LongType(),
    msg_offset=LongType(),
    broker_ts=TimestampType(),
    timestamp_type=IntegerType(),
    headers=_TEXT_MAP,
)

# Deduplication key within a topic: rows that share it are deliveries of the same message.
MESSAGE_ID = ("partition_id", "msg_offset")
# Columns that identify a topic partition. Offsets are scoped to one partition.
PARTITION = ("topic", "partition_id")

# JSON schema of one event from the site tracker.
CLICK_PAYLOAD = _struct(
    user_id=IntegerType(),
    timestamp=TimestampType(),
    page_url=_TEXT,
    action=_TEXT,
    duration_ms=LongType(),
)

# JSON schema of one person's record from the profile service.
PROFILE_RECORD = _struct(
    gender=_TEXT,
    name=_struct(title=_TEXT, first=_TEXT, last=_TEXT),
    location=_struct(
        street=_struct(number=_TEXT, name=_TEXT),
        city=_TEXT,
        state=_TEXT,
        country=_TEXT,
        postcode=_TEXT,
        timezone=_struct(offset=_TEXT, description=_TEXT),
    ),
    email=_TEXT,
    phone=_TEXT,
    nat=_TEXT,
    login=_TEXT_MAP,
    dob=_TEXT_MAP,
    registered=_TEXT_MAP,
    id=_TEXT_MAP,
    picture=_TEXT_MAP,
)

PROFILE_PAYLOAD = _struct(results=ArrayType(PROFILE_RECORD), info=_TEXT_MAP)

# Maps each directory document column to its field path in a profile record.
DOCUMENT_FIELDS = {
    "gender": "gender",
    "email": "email",
    "nationality": "nat",
    "phone": "phone",
    "first_name": "name.first",
    "last_name": "name.last",
    "timezone_desc": "location.timezone.description",
    "city": "location.city",
    "country": "location.country",
}

# All scalar fields of a profile record. Login data and national IDs are deliberately excluded.
SCALAR_FIELDS = {
    **DOCUMENT_FIELDS,
    "title": "name.title",
    "street_number": "location.street.number",
    "street_name": "location.street.name",
    "state": "location.state",
    "postcode": "location.postcode",
    "timezone_offset": "location.timezone.offset",
}

# Sort key that totally orders profile records. For a given email, the greatest is the latest.
RECORD_ORDER = ("broker_ts", *MESSAGE_ID, "record_no")

# Schema of a profile directory document: the document fields plus the RECORD_ORDER columns.
DIRECTORY_DOCUMENT = _struct(
    **dict.fromkeys(DOCUMENT_FIELDS, _TEXT),
    broker_ts=TimestampType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    record_no=IntegerType(),
)
