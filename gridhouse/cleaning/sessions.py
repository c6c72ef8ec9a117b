"""Parse the race calendar's date and time strings into one timestamp per session."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.kinds import TIME_OF_DAY, DATE
from gridhouse.functions.text import cleaned, quoted
from gridhouse.sources.raw import RawArchive

# Maps each race weekend session to the prefix of its date and time columns.
SESSION_PREFIXES = {
    "fp1": "fp1_",
    "fp2": "fp2_",
    "fp3": "fp3_",
    "quali": "quali_",
    "sprint": "sprint_",
    "race": "",
}


def race_session_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the timezone-naive start timestamp of each session that has a date string.

    A missing or invalid time defaults to midnight. Sessions with an unparseable date are kept,
    with a null date and timestamp.
    """
    races_df = RawArchive(spark, raw_dir).read("races")

    def column_or_null(column: str) -> str:
        return quoted(column) if column in races_df.columns else "string(NULL)"

    stack_args = ", ".join(
        f"'{session}', {column_or_null(prefix + 'date')}, {column_or_null(prefix + 'time')}"
        for session, prefix in SESSION_PREFIXES.items()
    )
    return (
        races_df.selectExpr(
            "raceid",
            f"stack({len(SESSION_PREFIXES)}, {stack_args}) AS (session, day, time)",
        )
        .filter(f"{cleaned('day')} IS NOT NULL")
        .selectExpr(
            "*",
            f"{DATE.read('day')} AS session_date",
            f"{TIME_OF_DAY.read('time')} AS clock",
        )
        .selectExpr(
            "raceid",
            "session",
            "session_date",
            "clock IS NOT NULL AS time_known",
            """CAST(string(session_date) || ' ' || coalesce(clock, '00:00:00') AS TIMESTAMP_NTZ)
               AS starts_at""",
        )
    )
