"""Schemas for the stored tables, the catalog feed and the request log.

Parquet does not enforce primary keys, length limits or foreign keys, so these constraints are
declared here as metadata. The integrity, loading and delete operators derive their checks from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` is the referenced table."""

    name: str
    data_type: str = "bigint"
    required: bool = True
    max_length: int | None = None
    unique: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name, with its primary key columns and fields in declaration order."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def generations(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Topologically sort tables into levels, with parent tables before their children."""
    specs_by_name = {spec.name: spec for spec in specs}
    sorter = TopologicalSorter()
    for name, spec in specs_by_name.items():
        sorter.add(
            name, *(fk.parent for fk in spec.foreign_keys if fk.parent in specs_by_name)
        )
    sorter.prepare()
    levels = []
    while sorter.is_active():
        ready = sorter.get_ready()
        levels.append([specs_by_name[name] for name in ready])
        sorter.done(*ready)
    return levels


ARTISTS = TableSpec(
    "artists",
    key=("artist_id",),
    fields=(Field("artist_id"), Field("name", "string", max_length=100)),
)
GENRES = TableSpec(
    "genres",
    key=("genre_id",),
    fields=(Field("genre_id"), Field("name", "string", max_length=50, unique=True)),
)
ARTIST_GENRE = TableSpec(
    "artist_genre",
    key=("artist_id", "genre_id"),
    fields=(Field("artist_id", parent="artists"), Field("genre_id", parent="genres")),
)
ALBUMS = TableSpec(
    "albums",
    key=("album_id",),
    fields=(
        Field("album_id"),
        Field("title", "string", max_length=255),
        Field("release_year", "int"),
    ),
)
ARTIST_ALBUM = TableSpec(
    "artist_album",
    key=("artist_id", "album_id"),
    fields=(Field("artist_id", parent="artists"), Field("album_id", parent="albums")),
)
TRACKS = TableSpec(
    "tracks",
    key=("track_id",),
    fields=(
        Field("track_id"),
        Field("title", "string", max_length=255),
        Field("duration_seconds", "int", required=False),
        Field("album_id", parent="albums"),
    ),
)
COMPILATIONS = TableSpec(
    "compilations",
    key=("compilation_id",),
    fields=(
        Field("compilation_id"),
        Field("title", "string", max_length=255),
        Field("release_year", "int"),
    ),
)
COMPILATION_TRACK = TableSpec(
    "compilation_track",
    key=("compilation_id", "track_id"),
    fields=(
        Field("compilation_id", parent="compilations"),
        Field("track_id", parent="tracks"),
    ),
)
CLIENTS = TableSpec(
    "directory_clients",
    key=("client_id",),
    fields=(
        Field("client_id"),
        Field("first_name", "string", max_length=100),
        Field("last_name", "string", max_length=100),
        Field("email", "string", required=False, max_length=255, unique=True),
    ),
)
PHONES = TableSpec(
    "phones",
    key=("phone_id",),
    fields=(
        Field("phone_id"),
        Field("client_id", parent="directory_clients"),
        Field("phone_number", "string", max_length=20),
    ),
)

CATALOG = (
    ARTISTS,
    GENRES,
    ARTIST_GENRE,
    ALBUMS,
    ARTIST_ALBUM,
    TRACKS,
    COMPILATIONS,
    COMPILATION_TRACK,
)
DIRECTORY = (CLIENTS, PHONES)

# Logs may redeliver a row; rows with the same key are exact duplicates.
CATALOG_FEED = TableSpec(
    "catalog_feed",
    key=("line_id",),
    fields=(
        Field("line_id"),
        Field("statement_id"),
        Field("sent_at", "timestamp_ntz", required=False),
        Field("received_at", "timestamp_ntz"),
        Field("verb", "string"),
        Field("target_table", "string"),
        Field("artist_id", required=False),
        Field("genre_id", required=False),
        Field("album_id", required=False),
        Field("track_id", required=False),
        Field("compilation_id", required=False),
        Field("name", "string", required=False),
        Field("title", "string", required=False),
        Field("release_year", "int", required=False),
        Field("duration_seconds", "int", required=False),
    ),
)
REQUESTS = TableSpec(
    "directory_requests",
    key=("request_id",),
    fields=(
        Field("request_id"),
        Field("sent_at", "timestamp_ntz", required=False),
        Field("received_at", "timestamp_ntz"),
        Field("request_type", "string"),
        Field("client_id", required=False),
        Field("first_name", "string", required=False),
        Field("last_name", "string", required=False),
        Field("email", "string", required=False),
        Field("phone", "string", required=False),
        Field("phones", "array<string>", required=False),
    ),
)

SPECS = {spec.name: spec for spec in (*CATALOG, *DIRECTORY, CATALOG_FEED, REQUESTS)}


def get_parent_specs(specs: Sequence[TableSpec]) -> list[TableSpec]:
    """Return the specs referenced by foreign keys, resolved from ``specs`` and then ``SPECS``."""
    specs_by_name = {**SPECS, **{spec.name: spec for spec in specs}}
    parent_names = dict.fromkeys(
        fk.parent for spec in specs for fk in spec.foreign_keys
    )
    return [specs_by_name[name] for name in parent_names]
