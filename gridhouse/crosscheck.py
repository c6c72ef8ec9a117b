"""Independent reference implementations of the exact queries, in DuckDB SQL over the raw tables.

The statements live in the ``sql`` directory next to the code they verify, and the tests compare
the results. They favour readability over scalability: joins fan out and medians use a full sort.
A statement can select from another by file name and parse raw strings with the ``$macros`` below.
"""

import re
from pathlib import Path

_WHITE_SPACE = r"[\pZ\x09-\x0D\x85]"
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
_EXACT_DECIMAL_TYPE = "DECIMAL(30, 12)"

_MACROS = {
    "trimmed": f"regexp_replace(@, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')",
    "unmarked": r"CASE WHEN @ NOT IN ('\N', 'None', '', 'NULL', 'NaN', 'nan') THEN @ END",
    "cleaned": r"""CASE WHEN $trimmed(@) NOT IN ('\N', 'None', '', 'NULL', 'NaN', 'nan')
                        THEN $trimmed(@) END""",
    "foreign": """CASE WHEN @ NOT IN ('null', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
                                      '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                       THEN $cleaned(@) END""",
    "number": f"CASE WHEN regexp_full_match($trimmed(@), '{_NUMBER}') THEN $trimmed(@) END",
    "whole": r"""CASE WHEN regexp_full_match($trimmed(@), '[+-]?[0-9]+(\.0+)?')
                      THEN split_part($trimmed(@), '.', 1) END""",
    "small": "try_cast($whole(@) AS SMALLINT)::INT",
    "strict": f"""CASE WHEN regexp_full_match($trimmed(@), '{_NUMBER}:{_NUMBER}')
                       THEN try_cast(split_part($trimmed(@), ':', 1) AS {_EXACT_DECIMAL_TYPE}) * 60
                            + try_cast(split_part($trimmed(@), ':', 2) AS {_EXACT_DECIMAL_TYPE})
                       ELSE try_cast($number(@) AS {_EXACT_DECIMAL_TYPE}) END""",
    "lenient": f"""CASE WHEN regexp_full_match($trimmed(@), '(?s){_NUMBER}:.*:.*')
                        THEN try_cast(split_part($trimmed(@), ':', 1) AS {_EXACT_DECIMAL_TYPE})
                        ELSE $strict(@) END""",
    "day": r"""CASE WHEN regexp_full_match($trimmed(@), '\d{4}-\d\d-\d\d')
                    THEN try_cast($trimmed(@) AS DATE) END""",
    "clock": r"""CASE WHEN regexp_full_match($trimmed(@), '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                      THEN $trimmed(@) END""",
}
_MACRO_CALL = re.compile(r"\$(\w+)\(([\w.]+)\)")
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

STATEMENT_PATHS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Return the self-contained SQL for the named query."""
    return expand_sql(STATEMENT_PATHS[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as CTEs and expand all macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_REFERENCE.findall(query):
            if name in STATEMENT_PATHS and name not in dependencies:
                definition = STATEMENT_PATHS[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                dependencies[name] = definition

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    expanded_sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
    while _MACRO_CALL.search(expanded_sql):
        expanded_sql = _MACRO_CALL.sub(
            lambda match: f"({_MACROS[match[1]].replace('@', match[2])})", expanded_sql
        )
    return expanded_sql
