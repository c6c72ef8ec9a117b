"""Raw archives for the tests. All names, results and malformed values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridhouse.sources.raw import DATASETS, UPDATES_DATASET, declared_columns

Archive = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_LARGE_ID_OFFSET = 2**40
_PADDING = [" ", "\t", "\u00a0", "\u2003 ", "\u3000", "\n"]
_NULL_MARKERS = [None, "\\N", "None", "", "NULL", "NaN", "nan", "  ", " \\N "]
_EDGE_CASE_NUMBERS = [
    "3.0",
    "3.7",
    "+2",
    "-1",
    "007",
    "12th",
    "4,5",
    "1e2",
    "32768",
    "Nan",
    "٣",
    ".5",
]
_EDGE_CASE_DURATIONS = [
    "1:02:03.400",
    "1:",
    "83.25",
    "1:21.23455",
    "9999999.0",
    "-0:01.5",
    "x:1:2",
]
_EDGE_CASE_DATES = ["1987-02-30", "14/07/1991", "2025-01-05", "1949-12-31", "1991-7-4"]
_EDGE_CASE_TIMES = ["25:61:00", "14:05", "noon", "24:00:00"]


def write_file(path: Path, dataset: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the dataset's schema; omitted columns are null."""
    columns = declared_columns(dataset)
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write(folder: Path, archive: Archive) -> str:
    """Write an archive; omitted datasets are written with no rows."""
    for dataset in DATASETS:
        write_file(folder / f"raw_{dataset}.parquet", dataset, archive.get(dataset, []))
    return str(folder)


def make_minimal_archive(**datasets: list[dict]) -> Archive:
    """Return valid dimensions with ids 1 to 3, plus ``datasets``. Race ``n`` is run in 2000 + n."""
    ids = (1, 2, 3)
    return {
        "circuits": [
            dict(line_no=n, circuitid=n, circuitref="c", name=f"Ring {n}") for n in ids
        ],
        "drivers": [
            dict(line_no=n, driverid=n, driverref="d", surname=f"Racer {n}")
            for n in ids
        ],
        "constructors": [
            dict(line_no=n, constructorid=n, constructorref="t", name=f"Team {n}")
            for n in ids
        ],
        "status": [dict(statusid=1, status="Finished")],
        "races": [
            dict(
                raceid=n,
                year=2000 + n,
                round=1,
                circuitid=n,
                name="GP",
                date=f"200{n}-05-01",
            )
            for n in ids
        ],
        **datasets,
    }


def result(resultid: int, **values) -> dict:
    """Return a result row valid for ``make_minimal_archive``, with ``values`` as overrides."""
    ids = dict(resultid=resultid, raceid=1, driverid=1, constructorid=1, statusid=1)
    return {**ids, "grid": "1", "position": "1", "points": "10", **values}


def update(updateid: int, resultid: int, day: int, **values) -> dict:
    """Return an update to a result, issued on the given day of January 2010."""
    return result(
        resultid, updateid=updateid, issued_at=datetime(2010, 1, day), **values
    )


def make_edge_case_archive(seed: int = 7) -> Archive:
    """Generate an archive with orphaned keys, duplicates, ties, shared names and malformed text."""
    builder = _EdgeCaseArchiveBuilder(random.Random(seed))
    archive = {**builder.lists(), "races": builder.races()}
    archive["results"] = builder.results()
    archive["sprint_results"] = archive["results"][:40]
    archive[UPDATES_DATASET] = builder.updates(archive["results"])
    return {**archive, **builder.sessions(archive["results"])}


class _EdgeCaseArchiveBuilder:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.race_ids = [
            -3,
            *range(1, 56),
            _LARGE_ID_OFFSET + 1,
            _LARGE_ID_OFFSET * 1000,
        ]
        self.driver_ids = [0, *range(1, 22), _LARGE_ID_OFFSET + 5]

    def text(self, value, edge_cases=()) -> str | None:
        sample = self.chance.random()
        choice = self.chance.choice
        if sample < 0.04:
            return choice(_NULL_MARKERS)
        value = choice(edge_cases) if edge_cases and sample < 0.12 else str(value)
        return (
            choice(_PADDING) + value + choice(_PADDING)
            if self.chance.random() < 0.1
            else value
        )

    def reference(self, valid_id: int) -> int | None:
        return (
            self.chance.choice([None, 999]) if self.chance.random() < 0.03 else valid_id
        )

    def lap_time(self) -> str | None:
        return self.text(
            f"1:{self.chance.randrange(195, 210) / 10}", _EDGE_CASE_DURATIONS
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.chance.choices(rows, k=len(rows) // 8)
        self.chance.shuffle(rows)
        return rows

    def listed(self, id_column: str, ids: list[int], **columns) -> list[dict]:
        rows = [
            {"line_no": 7 * index + _LARGE_ID_OFFSET * (index > 5), id_column: key}
            | {
                name: self.text(self.chance.choice(options))
                for name, options in columns.items()
            }
            for index, key in enumerate(self.with_copies(ids))
        ]
        self.chance.shuffle(rows)
        return rows

    def lists(self) -> Archive:
        # The last two names sort in opposite orders by code point and by UTF-16 code unit.
        names = [
            "Alba",
            "alba",
            "Éon",
            "E\u0301on",
            'O\'Neil, "Jo"',
            "N" * 120,
            "Ａ",
            "😀",
        ]
        nations = ["Norlish", "norlish", "Sudian", "null"]
        urls = ["https://archive.example/a\\b", "https://archive.example/" + "x" * 300]
        statuses = [
            "Finished",
            "UNFINISHED repair",
            "Disqualified after collision",
            "+1 Lap",
        ]
        statuses += [
            "Suspension hurt in collision",
            " Engine fire ",
            "nan",
            "Retired " * 9,
        ]
        return {
            "circuits": self.listed(
                "circuitid",
                list(range(1, 9)),
                circuitref=["ring"],
                name=names,
                location=names,
                country=nations,
                lat=["41.2093", "-0.0000005", "999.9999995", "41,2"],
                lng=["7", "-128.8653049"],
                alt=["85.0", "-2", "120 m", "2147483648"],
                url=urls,
            ),
            "drivers": self.listed(
                "driverid",
                self.driver_ids,
                driverref=["racer"] * 15 + [""],
                number=["8", "12345678901"],
                code=["ABC", "ABCDEF"],
                forename=["Ana", "Nan", "\\N"],
                surname=[*names, "\\N", "\\N"],
                dob=["1980-02-29", "1500-03-01", *_EDGE_CASE_DATES],
                nationality=nations,
                url=urls,
            ),
            "constructors": self.listed(
                "constructorid",
                list(range(1, 17)),
                constructorref=["team"] * 12 + ["NULL"],
                name=[*names, "decade", "A.B `C`"],
                nationality=nations,
                url=urls,
            ),
            "status": [
                dict(statusid=20 - n, status=text) for n, text in enumerate(statuses)
            ],
            "seasons": [
                dict(year=year, url=self.text(urls[0]))
                for year in range(2024, 2000, -1)
            ],
        }

    def races(self) -> list[dict]:
        choice = self.chance.choice
        years = [
            1949,
            1950,
            1993,
            1994,
            1999,
            2000,
            2010,
            2011,
            2011,
            2021,
            2022,
            2024,
            2025,
        ]
        races = []
        for race_id in self.race_ids:
            year = choice(years)
            date = f"{min(max(year, 1950), 2024)}-{choice(['01-01', '06-15', '06-15', '12-31'])}"
            race = dict(raceid=race_id, year=year, round=choice([1, 2, 3] * 9 + [None]))
            race["circuitid"] = self.reference(choice([1, 1, 1, *range(1, 10)]))
            race["name"] = self.text(
                choice(["Nord GP", "Grand Prix of the 😀 Southern Isles"])
            )
            for prefix in ("", "fp1_", "fp2_", "fp3_", "quali_", "sprint_"):
                race[f"{prefix}date"] = self.text(date, _EDGE_CASE_DATES)
                race[f"{prefix}time"] = self.text("02:30:00", _EDGE_CASE_TIMES)
            races.append(race)
        return races

    def outcome(self, race_id: int, grid: int, finish: int) -> dict:
        choice = self.chance.choice
        number = lambda value: self.text(value, _EDGE_CASE_NUMBERS)
        return dict(
            raceid=self.reference(race_id),
            driverid=self.reference(choice([1] * 10 + self.driver_ids)),
            constructorid=self.reference(choice([2] * 8 + list(range(1, 17)))),
            statusid=self.reference(choice([20] * 12 + list(range(13, 21)))),
            number=number(grid),
            grid=number(grid),
            position=number(finish) if self.chance.random() < 0.8 else "\\N",
            positiontext=self.text(finish, ["R", "Retired!"]),
            positionorder=number(finish),
            points=self.text(
                max(0, 7 - finish), ["0.5", "1.005", "0.004", "999.995", "-1", "4,5"]
            ),
            laps=number(60 - finish),
            time=self.text("+1:33.263"),
            milliseconds=self.text(
                5_000_000 + finish, ["9007199254740993", "9" * 19, "12.00"]
            ),
            fastestlap=number(grid),
            rank=number(finish),
            fastestlaptime=self.lap_time(),
            fastestlapspeed=self.text(
                f"{220 - finish}.5", ["199.12345", "214377", "208 km/h"]
            ),
        )

    def results(self) -> list[dict]:
        rows = []
        for race_id in self.race_ids:
            scenario = self.chance.choice(
                ["loose"] * 6 + ["procession", "reversed", "no grid"]
            )
            n_cars = 250 if race_id == 1 else self.chance.choice([2, 6, 9, 14, 35])
            for grid in range(1, n_cars + 1):
                jittered = max(1, grid + self.chance.randrange(-4, 4))
                finish = {"procession": grid, "reversed": n_cars + 1 - grid}.get(
                    scenario, jittered
                )
                rows.append(
                    self.outcome(race_id, 0 if scenario == "no grid" else grid, finish)
                )
        return [
            dict(row, resultid=n + _LARGE_ID_OFFSET * (n % 5 == 0))
            for n, row in enumerate(rows)
        ]

    def updates(self, results: list[dict]) -> list[dict]:
        choice = self.chance.choice
        result_ids = [row["resultid"] for row in results[::20]] + list(range(-12, 0))
        return self.with_copies(
            [
                self.outcome(
                    choice(self.race_ids), choice(range(9)), choice(range(1, 7))
                )
                | dict(updateid=_LARGE_ID_OFFSET + n, resultid=choice(result_ids))
                | dict(
                    issued_at=datetime(2020, 3, 29, 2, 30)
                    + timedelta(days=choice(range(3)))
                )
                for n in range(160)
            ]
        )

    def sessions(self, results: list[dict]) -> Archive:
        choice = self.chance.choice
        qualifying = []
        stops = []
        laps = []
        for row in results:
            car = dict(raceid=row["raceid"] or 998, driverid=row["driverid"] or 0)
            for _ in range(choice([0, 0, 1, 1, 2])):
                entry = dict(
                    car, qualifyid=len(qualifying), constructorid=choice(range(1, 18))
                )
                entry["position"] = self.text(choice(range(1, 12)), _EDGE_CASE_NUMBERS)
                sessions = ("q1", "q2", "q3")[: choice(range(4))]
                qualifying.append(entry | {name: self.lap_time() for name in sessions})
            for number in range(1, choice([1, 1, 1, 2, 2, 3, 4, 11, 12])):
                ms = choice([20_500, 21_000, 22_125, 23_001, 61_250])
                stop = dict(
                    car, stop=self.reference(number), lap=self.reference(10 * number)
                )
                stop["time"] = self.text("14:05:00", _EDGE_CASE_TIMES)
                stop["duration"] = self.text(ms / 1000, _EDGE_CASE_DURATIONS)
                stops.append(
                    dict(stop, milliseconds=self.text(ms + choice([0, 0, 0, 1, -2])))
                )
            for number in range(choice([0, 0, 0, 1, 4, 5])):
                laps.append(
                    dict(
                        car,
                        lap=number,
                        position=choice([1, None]),
                        time=self.lap_time(),
                    )
                )
        datasets = {"qualifying": qualifying, "pit_stops": stops, "lap_times": laps}
        return {name: self.with_copies(rows) for name, rows in datasets.items()}
