"""Reporting categories for race results: status groups, grid bins, decades and eras."""

from dataclasses import dataclass

from gridhouse.functions.text import literal

# Keyword patterns that map a status to its group. The first matching rule takes precedence.
STATUS_RULES = (
    ("finished", "Finished"),
    ("disqualified", "Other"),
    ("accident|collision", "Accident"),
    (
        "engine|gearbox|transmission|clutch|hydraulics|electrical|suspension|brakes",
        "Mechanical",
    ),
)

# Season filters for the classic and modern eras.
ERAS = {"classic": "year < 2000", "modern": "year >= 2000"}


@dataclass(frozen=True)
class Bins:
    """Labelled intervals with an exclusive lower bound and an inclusive upper bound."""

    edges: tuple[int, ...]
    labels: tuple[str, ...]

    def number(self, value: str) -> str:
        """Return the 1-based index of the bin containing ``value``, or null if out of range."""
        cases = " ".join(
            f"WHEN {value} <= {edge} THEN {bin_index or 'NULL'}"
            for bin_index, edge in enumerate(self.edges)
        )
        return f"CASE {cases} END"

    def label(self, bin_index: str) -> str:
        """Return the label for a 1-based bin index."""
        return f"elt({bin_index}, {', '.join(literal(label) for label in self.labels)})"


# Bins for starting grid positions, and for the seasons before, during and after refuelling.
GRID_BINS = Bins(
    (0, 1, 3, 5, 10, 20, 30), ("P1", "P2-3", "P4-5", "P6-10", "P11-20", "P21+")
)
REFUELLING_ERAS = Bins(
    (1949, 1993, 2010, 2024), ("1950-1993", "1994-2010", "2011-2024")
)


def status_group(status: str) -> str:
    """Classify a status as Finished, Accident, Mechanical or Other, ignoring case."""
    cases = " ".join(
        f"WHEN lower({status}) RLIKE '{pattern}' THEN '{group}'"
        for pattern, group in STATUS_RULES
    )
    return f"CASE {cases} ELSE 'Other' END"


def decade(year: str) -> str:
    """Round the year down to a multiple of ten."""
    return f"({year} - pmod({year}, 10))"
