"""Star schema definition: six dimensions, three fact tables and their source column mappings.

Loading, the audits, the catalog and the relational export all derive from these definitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from gridhouse.functions.kinds import (
    TIME_OF_DAY,
    DATE,
    INT,
    LONG,
    SMALLINT,
    DateKeyParser,
    DurationParser,
    DecimalParser,
    ColumnParser,
    TextParser,
    PassthroughParser,
)
from gridhouse.functions.racing import decade, status_group
from gridhouse.functions.text import cleaned, quoted

# Date range of the date dimension. Facts for races outside this range cannot be loaded.
CALENDAR_START_DATE = "1950-01-01"
CALENDAR_END_DATE = "2024-12-31"

# Sentinel value for a qualifying session in which a car set no time.
MISSING_TIME_SECONDS = 9999

ID = PassthroughParser("bigint")
LAP_TIME = DurationParser("decimal(10,4)")


@dataclass(frozen=True)
class Field:
    """A column parsed from the source dataset.

    Rows with a null in a ``required`` field are rejected. If the column is missing from the
    source schema, the load fails unless the field is ``optional``.
    """

    name: str
    source: str
    kind: ColumnParser
    required: bool = False
    optional: bool = False

    @property
    def data_type(self) -> str:
        return self.kind.data_type

    @property
    def inputs(self) -> tuple[str, ...]:
        """The source columns that the field is read from."""
        return (self.source,)

    @property
    def text(self) -> str:
        """The SQL expression for the raw source text."""
        return quoted(self.source)

    @property
    def value(self) -> str:
        """The SQL expression for the parsed value."""
        return self.kind.read(self.text)


@dataclass(frozen=True)
class ConcatenatedField(Field):
    """A space-separated concatenation of source columns; an empty string if all are missing."""

    parts: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.parts

    @property
    def text(self) -> str:
        return (
            f"concat_ws(' ', {', '.join(cleaned(quoted(part)) for part in self.parts)})"
        )

    @property
    def value(self) -> str:
        return self.text


@dataclass(frozen=True)
class DimensionLookup:
    """A surrogate key lookup by natural key. If ``required``, unmatched rows are rejected."""

    dimension: Table
    required: bool = True
    data_type = "bigint"

    @property
    def name(self) -> str:
        return self.dimension.key

    @property
    def source(self) -> str:
        return self.dimension.natural_id.source


@dataclass(frozen=True)
class RaceField:
    """A fact column denormalised from the race dimension."""

    name: str
    data_type: str
    required = True


@dataclass(frozen=True)
class DerivedField:
    """A column computed from the parsed columns of the same row."""

    name: str
    data_type: str
    value: str
    required = False


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table loaded from the raw ``dataset``. ``grain`` describes what one row is.

    Dimension surrogate keys are assigned in the order of the source column ``key_order``.
    """

    name: str
    grain: str
    key: str
    dataset: str | None
    natural_id: Field | None
    attributes: tuple[Field | DimensionLookup | RaceField | DerivedField, ...]
    key_order: str | None = None

    @property
    def columns(self) -> tuple[Field | DimensionLookup | RaceField | DerivedField, ...]:
        """All columns except the surrogate key."""
        return (
            (self.natural_id, *self.attributes) if self.natural_id else self.attributes
        )

    @property
    def fields(self) -> list[Field]:
        return [column for column in self.columns if isinstance(column, Field)]

    @property
    def links(self) -> list[DimensionLookup]:
        return [
            column for column in self.columns if isinstance(column, DimensionLookup)
        ]

    @property
    def linked(self) -> list[Table]:
        """The dimensions used for surrogate key lookups."""
        return [lookup.dimension for lookup in self.links]

    @property
    def dimensions(self) -> list[Table]:
        """The dimensions that the table references by foreign key."""
        date_dims = (
            [DIM_DATE]
            if any(column.name == DIM_DATE.key for column in self.columns)
            else []
        )
        return date_dims + self.linked

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each stored column, in schema order."""
        key_type = "string" if self.is_fact and not self.natural_id else "bigint"
        return {
            self.key: key_type,
            **{column.name: column.data_type for column in self.columns},
        }

    @property
    def is_complete(self) -> str:
        """A SQL predicate checking that all required fields of a parsed row are non-null."""
        return " AND ".join(
            f"`{f.name}` IS NOT NULL" for f in self.fields if f.required
        )

    @property
    def is_fact(self) -> bool:
        return self.name.startswith("fact_")

    @property
    def partition_column(self) -> str | None:
        """The partition column, if any. Fact tables are partitioned by season."""
        return "year" if self.is_fact else None


DIM_DATE = Table(
    name="dim_date",
    grain="One day of the calendar",
    key="date_key",
    dataset=None,
    natural_id=None,
    attributes=(
        DerivedField(
            "full_date",
            "date",
            f"date_add(DATE '{CALENDAR_START_DATE}', int(date_key) - 1)",
        ),
        DerivedField("day", "int", "day(full_date)"),
        DerivedField("month", "int", "month(full_date)"),
        DerivedField("month_name", "string", "date_format(full_date, 'MMMM')"),
        DerivedField("quarter", "int", "quarter(full_date)"),
        DerivedField("year", "int", "year(full_date)"),
        DerivedField("decade", "int", decade("year(full_date)")),
        DerivedField("is_weekend", "boolean", "weekday(full_date) >= 5"),
    ),
)

DIM_CIRCUIT = Table(
    name="dim_circuit",
    grain="One circuit",
    key="circuit_key",
    key_order="line_no",
    dataset="circuits",
    natural_id=Field("circuit_id", "circuitid", ID, required=True),
    attributes=(
        Field("circuit_ref", "circuitref", TextParser(50), required=True),
        Field("circuit_name", "name", TextParser(100), required=True),
        Field("location", "location", TextParser(100)),
        Field("country", "country", TextParser(100)),
        Field("latitude", "lat", DecimalParser("decimal(9,6)")),
        Field("longitude", "lng", DecimalParser("decimal(9,6)")),
        Field("altitude_m", "alt", INT),
        Field("url", "url", TextParser(255)),
    ),
)

DIM_DRIVER = Table(
    name="dim_driver",
    grain="One racing driver",
    key="driver_key",
    key_order="line_no",
    dataset="drivers",
    natural_id=Field("driver_id", "driverid", ID, required=True),
    attributes=(
        Field("driver_ref", "driverref", TextParser(50), required=True),
        Field("driver_number", "number", TextParser(10)),
        Field("driver_code", "code", TextParser(5)),
        ConcatenatedField(
            "full_name", "full_name", TextParser(100), parts=("forename", "surname")
        ),
        Field("date_of_birth", "dob", DATE),
        Field("nationality", "nationality", TextParser(60)),
        Field("url", "url", TextParser(255)),
    ),
)

DIM_CONSTRUCTOR = Table(
    name="dim_constructor",
    grain="One team",
    key="constructor_key",
    key_order="line_no",
    dataset="constructors",
    natural_id=Field("constructor_id", "constructorid", ID, required=True),
    attributes=(
        Field("constructor_ref", "constructorref", TextParser(50), required=True),
        Field("constructor_name", "name", TextParser(100), required=True),
        Field("nationality", "nationality", TextParser(60)),
        Field("url", "url", TextParser(255)),
    ),
)

DIM_STATUS = Table(
    name="dim_status",
    grain="One way in which a car's race can end",
    key="status_key",
    key_order="statusid",
    dataset="status",
    natural_id=Field("status_id", "statusid", ID, required=True),
    attributes=(
        Field("status", "status", TextParser(60), required=True),
        DerivedField("status_group", "string", status_group("status")),
    ),
)

DIM_RACE = Table(
    name="dim_race",
    grain="One race, with its day and circuit where those are known",
    key="race_key",
    key_order="raceid",
    dataset="races",
    natural_id=Field("race_id", "raceid", ID, required=True),
    attributes=(
        Field("year", "year", PassthroughParser("int"), required=True),
        Field("round", "round", PassthroughParser("int"), required=True),
        Field("race_name", "name", TextParser(100), required=True),
        Field(
            "date_key", "date", DateKeyParser(CALENDAR_START_DATE, CALENDAR_END_DATE)
        ),
        DimensionLookup(DIM_CIRCUIT, required=False),
        Field("fp1_date", "fp1_date", DATE, optional=True),
        Field("fp2_date", "fp2_date", DATE, optional=True),
        Field("fp3_date", "fp3_date", DATE, optional=True),
        Field("quali_date", "quali_date", DATE, optional=True),
        Field("sprint_date", "sprint_date", DATE, optional=True),
    ),
)

FACT_RESULTS = Table(
    name="fact_results",
    grain="One car's outcome in a race; a race and driver may have several",
    key="result_key",
    dataset="results",
    natural_id=Field("result_id", "resultid", ID, required=True),
    attributes=(
        DimensionLookup(DIM_RACE),
        DimensionLookup(DIM_DRIVER),
        DimensionLookup(DIM_CONSTRUCTOR),
        DimensionLookup(DIM_STATUS),
        RaceField("date_key", "bigint"),
        Field("grid_position", "grid", SMALLINT, optional=True),
        Field("finish_position", "position", SMALLINT, optional=True),
        Field("position_order", "positionorder", SMALLINT, optional=True),
        Field("position_text", "positiontext", TextParser(6), optional=True),
        Field("points", "points", DecimalParser("decimal(5,2)"), optional=True),
        Field("laps_completed", "laps", SMALLINT, optional=True),
        Field("race_time_ms", "milliseconds", LONG, optional=True),
        Field("fastest_lap", "fastestlap", SMALLINT, optional=True),
        Field("fastest_lap_rank", "rank", SMALLINT, optional=True),
        Field("fastest_lap_time_s", "fastestlaptime", LAP_TIME, optional=True),
        Field(
            "fastest_lap_speed",
            "fastestlapspeed",
            DecimalParser("decimal(8,3)"),
            optional=True,
        ),
        # The first three flags are null, not false, when the position or points value is null.
        DerivedField("is_podium", "boolean", "finish_position <= 3"),
        DerivedField("is_winner", "boolean", "finish_position = 1"),
        DerivedField("is_points_finish", "boolean", "points > 0"),
        DerivedField("finished_race", "boolean", "finish_position IS NOT NULL"),
        # Lineage: the incremental update the row came from, and whether it inserted a new result.
        Field("update_id", "updateid", ID, optional=True),
        Field(
            "issued_at", "issued_at", PassthroughParser("timestamp_ntz"), optional=True
        ),
        DerivedField("added_later", "boolean", "update_id IS NOT NULL"),
        RaceField("year", "int"),
    ),
)

FACT_QUALIFYING = Table(
    name="fact_qualifying",
    grain="One car's qualifying for a race; a race and driver may have several",
    key="qualify_key",
    dataset="qualifying",
    natural_id=Field("qualify_id", "qualifyid", ID, required=True),
    attributes=(
        DimensionLookup(DIM_RACE),
        DimensionLookup(DIM_DRIVER),
        DimensionLookup(DIM_CONSTRUCTOR),
        RaceField("date_key", "bigint"),
        Field("quali_position", "position", SMALLINT, optional=True),
        Field("q1_time_s", "q1", LAP_TIME, optional=True),
        Field("q2_time_s", "q2", LAP_TIME, optional=True),
        Field("q3_time_s", "q3", LAP_TIME, optional=True),
        DerivedField(
            "best_quali_time_s",
            "decimal(10,4)",
            f"least({', '.join(f'coalesce(q{n}_time_s, {MISSING_TIME_SECONDS}BD)' for n in (1, 2, 3))})",
        ),
        RaceField("year", "int"),
    ),
)

FACT_PIT_STOPS = Table(
    name="fact_pit_stops",
    grain="One stop of a car in a race",
    key="pitstop_key",
    dataset="pit_stops",
    natural_id=None,
    attributes=(
        DimensionLookup(DIM_RACE),
        DimensionLookup(DIM_DRIVER),
        RaceField("date_key", "bigint"),
        Field("stop_number", "stop", PassthroughParser("int"), required=True),
        Field("lap_number", "lap", PassthroughParser("int"), required=True),
        Field("pit_time_of_day", "time", TIME_OF_DAY, optional=True),
        Field(
            "pit_duration_s",
            "duration",
            DurationParser("decimal(8,4)", lenient=True),
            optional=True,
        ),
        Field("pit_duration_ms", "milliseconds", LONG, optional=True),
        RaceField("year", "int"),
    ),
)

DIMENSIONS = (DIM_DATE, DIM_CIRCUIT, DIM_DRIVER, DIM_CONSTRUCTOR, DIM_STATUS, DIM_RACE)
FACTS = (FACT_RESULTS, FACT_QUALIFYING, FACT_PIT_STOPS)

# In load order: every table comes after the tables it references.
TABLES = (*DIMENSIONS, *FACTS)
SOURCED_TABLES = tuple(table for table in TABLES if table.dataset)
LOADED_DATASETS = tuple(table.dataset for table in SOURCED_TABLES)


def include_dimensions(tables: Sequence[Table]) -> list[Table]:
    """Return the given tables and all dimensions they transitively reference, in load order."""
    required = set(tables)
    for table in reversed(TABLES):
        if table in required:
            required.update(table.dimensions)
    return [table for table in TABLES if table in required]


def group_by_dependency_level(tables: Sequence[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables that can be written in parallel, in dependency order."""
    pending = list(tables)
    while pending:
        ready = [table for table in pending if not set(table.dimensions) & set(pending)]
        yield ready
        pending = [table for table in pending if table not in ready]
