"""Schemas of the service's six sources: columns, keys, defaults and the columns to profile.

Each column has a *raw name*, used in the exported files, and a *layer name*, used in the lake.
The two are equal unless the source defines an alias for the column.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

# Ingestion metadata columns. Rows that differ only in these columns are duplicates.
METADATA_COLUMN_TYPES = {
    "line_no": "bigint",
    "load_date": "date",
    "file_id": "bigint",
    "bronze_id": "bigint",
    "data_source": "string",
    "ingestion_timestamp": "timestamp_ntz",
}
_DEFAULT_TYPES = {bool: "boolean", int: "bigint", float: "double"}


@dataclass(frozen=True)
class Source:
    """Schema and validation rules for one source. Only ``columns`` and the keys of ``aliases`` use raw names.

    Attributes:
        name: The table name in every layer.
        columns: The data columns of a complete export, with their types.
        record_id: The primary key of a dimension, or the event id of a log.
        required: Columns that must be present, or the file is rejected.
        defaults: Optional columns, with the fallback value used when one is absent and no better value is known.
        checked: Columns validated for completeness.
        signature: Columns used to identify the source of an unlabelled, incomplete file.
        aliases: Mapping from raw name to layer name.
        numbers: Columns that must parse as numbers; profiled for outliers.
        times: Columns that must parse as timestamps; profiled for their range.
        categories: Columns profiled for their value distribution.
        flags: Columns stored in the lake as 0 or 1.
        foreign_keys: Mapping from foreign key column to parent table; empty for a dimension.
        bounds: The minimum and maximum valid value per column, either of which may be None.
        allowed: The allowed values per column.
        references: The ``source.column`` that must contain each value of a column. Violations are counted, not dropped.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    record_id: str = "bronze_id"
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    checked: tuple[str, ...] = ()
    signature: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    numbers: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    bounds: Mapping[str, Sequence[object]] = field(default_factory=dict)
    allowed: Mapping[str, Sequence[object]] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def declare(cls, name: str, **settings: object) -> "Source":
        """Define a custom source from any of the attributes above. With no settings, its files are loaded as is.

        ``numbers`` are doubles, ``times`` are timestamps, and other optional columns take the type of their default.
        """
        source = cls(name, **settings)
        column_types = {
            column: _DEFAULT_TYPES.get(type(value), "string")
            for column, value in source.defaults.items()
        }
        column_types |= dict.fromkeys(source.numbers, "double") | dict.fromkeys(
            source.times, "timestamp_ntz"
        )
        return replace(source, columns=column_types | dict(source.columns))

    @property
    def layer_names(self) -> list[str]:
        """The names in ``columns`` with aliases applied."""
        return [self.aliases.get(name, name) for name in self.columns]

    @property
    def layer_types(self) -> dict[str, str]:
        """The type of every declared column in bronze and silver, keyed by layer name."""
        column_types = dict(zip(self.layer_names, self.columns.values()))
        return (
            column_types
            | dict.fromkeys(self.times, "timestamp_ntz")
            | dict.fromkeys(self.flags, "int")
        )

    def find(
        self, layer_names: Iterable[str], candidate_columns: Iterable[str]
    ) -> list[str]:
        """Return the ``candidate_columns`` (raw or layer names) that resolve to one of ``layer_names``."""
        target_names = set(layer_names)
        return [
            name
            for name in candidate_columns
            if self.aliases.get(name, name) in target_names
        ]


USERS = Source(
    name="users",
    columns={
        "user_id": "string",
        "email": "string",
        "first_name": "string",
        "last_name": "string",
        "age": "double",
        "gender": "string",
        "country": "string",
        "state_province": "string",
        "city": "string",
        "subscription_plan": "string",
        "subscription_start_date": "date",
        "is_active": "boolean",
        "monthly_spend": "double",
        "primary_device": "string",
        "household_size": "int",
        "created_at": "timestamp_ntz",
        "last_payment_date": "timestamp_ntz",
    },
    record_id="user_id",
    required=("user_id",),
    defaults={
        "subscription_type": "basic",
        "join_date": None,
        "country": "unknown",
        "age": None,
        "gender": "unspecified",
    },
    checked=("user_id", "subscription_type", "join_date", "country", "age", "gender"),
    signature=("user_id", "country", "age"),
    aliases={
        "subscription_plan": "subscription_type",
        "subscription_start_date": "join_date",
    },
    numbers=("age",),
    times=("join_date",),
    categories=("subscription_type", "country", "gender"),
)

MOVIES = Source(
    name="movies",
    columns={
        "movie_id": "string",
        "title": "string",
        "content_type": "string",
        "genre_primary": "string",
        "genre_secondary": "string",
        "release_year": "int",
        "duration_minutes": "double",
        "rating": "string",
        "language": "string",
        "country_of_origin": "string",
        "imdb_rating": "double",
        "production_budget": "double",
        "box_office_revenue": "double",
        "number_of_seasons": "int",
        "number_of_episodes": "int",
        "is_original": "boolean",
        "added_to_platform": "date",
        "content_warning": "boolean",
    },
    record_id="movie_id",
    required=("movie_id", "title", "release_year"),
    defaults={"genre": "uncategorized", "duration": 0, "content_rating": "unrated"},
    checked=("movie_id", "title", "release_year", "genre", "duration"),
    signature=("movie_id", "title"),
    aliases={
        "genre_primary": "genre",
        "duration_minutes": "duration",
        "rating": "content_rating",
    },
    numbers=("release_year", "duration"),
    categories=("genre",),
)

WATCH_HISTORY = Source(
    name="watch_history",
    columns={
        "session_id": "string",
        "user_id": "string",
        "movie_id": "string",
        "watch_date": "timestamp_ntz",
        "device_type": "string",
        "watch_duration_minutes": "double",
        "progress_percentage": "double",
        "action": "string",
        "quality": "string",
        "location_country": "string",
        "is_download": "boolean",
        "user_rating": "double",
    },
    record_id="session_id",
    required=("user_id", "movie_id", "watch_date"),
    defaults={"watch_duration": 0, "completed": 0},
    checked=("user_id", "movie_id", "watch_date", "watch_duration"),
    signature=("user_id", "movie_id", "watch_date"),
    aliases={"watch_duration_minutes": "watch_duration"},
    numbers=("watch_duration",),
    times=("watch_date",),
    flags=("completed",),
    foreign_keys={"user_id": "users", "movie_id": "movies"},
)

REVIEWS = Source(
    name="reviews",
    columns={
        "review_id": "string",
        "user_id": "string",
        "movie_id": "string",
        "rating": "double",
        "review_date": "timestamp_ntz",
        "review_text": "string",
        "sentiment": "string",
    },
    record_id="review_id",
    required=("user_id", "movie_id", "rating", "review_date"),
    defaults={"review_text": ""},
    checked=("user_id", "movie_id", "rating", "review_date"),
    signature=("user_id", "movie_id", "rating"),
    numbers=("rating",),
    times=("review_date",),
    foreign_keys={"user_id": "users", "movie_id": "movies"},
)

SEARCH_LOGS = Source(
    name="search_logs",
    columns={
        "search_id": "string",
        "user_id": "string",
        "search_query": "string",
        "search_date": "timestamp_ntz",
        "results_clicked": "string",
        "intent": "string",
    },
    record_id="search_id",
    required=("user_id", "search_query", "search_date"),
    defaults={"results_clicked": "unknown"},
    checked=("user_id", "search_query", "search_date"),
    signature=("user_id", "search_query"),
    times=("search_date",),
    foreign_keys={"user_id": "users"},
)

RECOMMENDATION_LOGS = Source(
    name="recommendation_logs",
    columns={
        "recommendation_id": "string",
        "user_id": "string",
        "movie_id": "string",
        "recommendation_date": "date",
        "recommendation_type": "string",
        "recommendation_score": "double",
        "was_clicked": "boolean",
        "position_in_list": "int",
        "device_type": "string",
        "time_of_day": "string",
        "algorithm_version": "string",
    },
    record_id="recommendation_id",
    required=("user_id", "movie_id", "recommendation_date"),
    defaults={"clicked": 0},
    checked=("user_id", "movie_id", "recommendation_date", "clicked"),
    signature=("user_id", "movie_id", "recommendation_date"),
    aliases={"was_clicked": "clicked"},
    times=("recommendation_date",),
    categories=("clicked",),
    flags=("clicked",),
    foreign_keys={"user_id": "users", "movie_id": "movies"},
)

DIMENSIONS = {source.name: source for source in (USERS, MOVIES)}
LOGS = {
    source.name: source
    for source in (WATCH_HISTORY, REVIEWS, SEARCH_LOGS, RECOMMENDATION_LOGS)
}
SOURCES = DIMENSIONS | LOGS
