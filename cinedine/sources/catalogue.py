"""Declared schemas of the catalogue tables and a reader that enforces them.

Every table is stored as one Parquet dataset named after the table inside a
catalogue folder (``<base>/<name>.parquet``).  Reading with the declared schema
skips footer inference, lets Catalyst prune columns and push filters into the
scan, and fixes the types every operator relies on (money and keys are 64-bit).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILM_REQUEST = _struct(
    ("title", _S),
    ("cost", _L),
    ("release_year", _I),
    ("studio_name", _S),
    ("actor_name", _S),
    ("birth_date", _D),
    ("genre_name", _S),
)
CHECKOUT_REQUEST = _struct(("person_id", _S), ("user_name", _S), ("phone", _S), ("for_date", _D))
SCREENING_REQUEST = _struct(
    ("op", _S), ("screening_id", _L), ("film_id", _L), ("screening_date", _D)
)
DRINK_REQUEST = _struct(
    ("menu_id", _L),
    ("quantity", _I),
    ("price", _L),
    ("description", _S),
    ("drink_name", _S),
    ("volume", _I),
)
BASKET_LINE = _struct(("food_id", _L), ("quantity", _I))

SCHEMAS: dict[str, T.StructType] = {
    "studios": _struct(("studio_id", _L), ("studio_name", _S)),
    "genres": _struct(("genre_id", _L), ("genre_name", _S)),
    "films": _struct(
        ("film_id", _L),
        ("title", _S),
        ("cost", _L),
        ("release_year", _I),
        ("studio_id", _L),
        ("genre_id", _L),
        ("popularity", _I),
    ),
    "actors": _struct(("actor_id", _L), ("actor_name", _S), ("birth_date", _D)),
    "roles": _struct(("actor_id", _L), ("film_id", _L)),
    "screenings": _struct(("screening_id", _L), ("film_id", _L), ("screening_date", _D)),
    "film_changes": _struct(
        ("seq", _L),
        ("op", _S),
        ("changed_at", _TS),
        ("film_id", _L),
        ("title_before", _S),
        ("title_after", _S),
        ("cost_before", _L),
        ("cost_after", _L),
    ),
    "requests": _struct(
        ("seq", _L),
        ("kind", _S),
        ("requested_at", _TS),
        ("film", FILM_REQUEST),
        ("checkout", CHECKOUT_REQUEST),
        ("screening", SCREENING_REQUEST),
        ("drink", DRINK_REQUEST),
    ),
    "restaurants": _struct(("restaurant_id", _L), ("restaurant_name", _S), ("menu_id", _L)),
    "menu_entries": _struct(
        ("menu_id", _L),
        ("kind", _S),
        ("entry_id", _L),
        ("entry_name", _S),
        ("description", _S),
        ("volume", _I),
        ("price", _L),
        ("stock", _I),
    ),
    "people": _struct(
        ("person_id", _S),
        ("person_name", _S),
        ("gender", _S),
        ("birth_date", _D),
        ("user_name", _S),
        ("phone", _S),
    ),
    "baskets": _struct(
        ("basket_id", _L),
        ("person_id", _S),
        ("restaurant_id", _L),
        ("created_at", _TS),
        ("lines", T.ArrayType(BASKET_LINE, True)),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    """Location of a table inside a catalogue folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def _shape(dt: T.DataType) -> str:
    # Nullability is not part of the declaration; compare names and types only.
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{_shape(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{_shape(dt.elementType)}>"
    return dt.simpleString()


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Fail unless the stored file has exactly the declared columns and types.

    Only Parquet footers are read; no data is scanned.
    """
    stored = spark.read.parquet(table_path(base, name)).schema
    declared = SCHEMAS[name]
    if _shape(stored) != _shape(declared):
        raise ValueError(
            f"table {name!r} does not match its declared schema: "
            f"stored {_shape(stored)}, declared {_shape(declared)}"
        )


class Catalogue:
    """Lazy accessor for the tables of one catalogue folder.

    ``Catalogue(spark, base).films`` reads ``films`` once per instance; the
    DataFrame stays lazy, so only the columns a plan uses are ever scanned.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def studios(self) -> DataFrame:
        return self.table("studios")

    @cached_property
    def genres(self) -> DataFrame:
        return self.table("genres")

    @cached_property
    def films(self) -> DataFrame:
        return self.table("films")

    @cached_property
    def actors(self) -> DataFrame:
        return self.table("actors")

    @cached_property
    def roles(self) -> DataFrame:
        return self.table("roles")

    @cached_property
    def screenings(self) -> DataFrame:
        return self.table("screenings")

    @cached_property
    def film_changes(self) -> DataFrame:
        return self.table("film_changes")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @cached_property
    def restaurants(self) -> DataFrame:
        return self.table("restaurants")

    @cached_property
    def menu_entries(self) -> DataFrame:
        return self.table("menu_entries")

    @cached_property
    def people(self) -> DataFrame:
        return self.table("people")

    @cached_property
    def baskets(self) -> DataFrame:
        return self.table("baskets")
