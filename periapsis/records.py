"""The flattened record schema (one row per object and close approach) and column groups shared across jobs."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column of a stored table. `type` is the name of a Spark SQL type."""

    name: str
    type: str
    description: str = ""
    required: bool = False


DATE_COLUMN = "observation_date"
HAS_OBJECT_AND_DATE = "(neo_id IS NOT NULL AND observation_date IS NOT NULL)"

FEED_FIELDS = (
    Field("neo_id", "string", "Object id"),
    Field(
        "neo_reference_id",
        "string",
        "Id that the object is filed under: its own, or another after a renaming",
    ),
    Field("name", "string", "Label, without white space at its ends", required=True),
    Field("observation_date", "date", "Day of the approach"),
    Field(
        "epoch_close_approach",
        "bigint",
        "Moment of the approach, in milliseconds since 1970",
    ),
    Field("absolute_magnitude_h", "double", "Brightness; lower is brighter"),
    Field("estimated_diameter_min_meters", "double", "Least size"),
    Field("estimated_diameter_max_meters", "double", "Greatest size"),
    Field(
        "is_potentially_hazardous", "boolean", "Hazard flag, which can change over time"
    ),
    Field(
        "is_sentry_object", "boolean", "Whether the object is on the impact watch list"
    ),
    Field("relative_velocity_kmh", "double", "Speed relative to the body passed"),
    Field("miss_distance_km", "double", "Least distance to the body passed"),
    Field("miss_distance_astronomical", "double", "The same in astronomical units"),
    Field("miss_distance_lunar", "double", "The same in lunar distances"),
    Field("orbiting_body", "string", "Body that is passed"),
    Field("nasa_jpl_url", "string", "Page about the object"),
)
RECORD_FIELDS = (
    *FEED_FIELDS,
    Field("ingestion_timestamp", "timestamp", "When the row was loaded", required=True),
)

FEED_COLUMNS = tuple(field.name for field in FEED_FIELDS)
RECORD_COLUMNS = tuple(field.name for field in RECORD_FIELDS)

# Natural key of an approach. Not a primary key: it can have duplicates and contain nulls.
APPROACH_KEY = ("neo_id", "observation_date", "epoch_close_approach")

CLUSTER_COLUMNS = ("is_potentially_hazardous", "is_sentry_object", "orbiting_body")

# Physical measurements that must be non-negative. Magnitude is excluded because it can be negative.
MEASUREMENT_COLUMNS = (
    "estimated_diameter_min_meters",
    "estimated_diameter_max_meters",
    "relative_velocity_kmh",
    "miss_distance_km",
    "miss_distance_astronomical",
    "miss_distance_lunar",
)
