"""Incremental secret scanning across all document versions, using only built-in Spark functions.

Each text is identified by its SHA-256 hash, the blob id. A ledger records which rule versions have
scanned which blobs, along with their findings. Only pairs missing from the ledger are scanned, so
duplicates, unchanged files and unchanged rules cost only a hash.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.llm.corpus import checkpoint, text_or_empty, row_as_struct
from gridhouse.operators.frames import create_small_dataframe
from gridhouse.runtime import files
from gridhouse.runtime.scratch import create_scratch_folder, workspace

_LEDGER_ENTRY_SCHEMA = """blob_id binary, rule_versions array<string>,
            spans array<struct<rule_version string, start long, end long>>"""


@dataclass(frozen=True)
class SecretRule:
    """A Java regex. A match is valid if ``value_group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON web tokens, and credentials embedded in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]+-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


class BlobLedger:
    """A log of completed scans, stored in a shared folder.

    If no folder is given, the ledger lasts for the lifetime of the application. Each update
    writes its own subfolder, which readers ignore until it is marked complete.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "ledger")
        files.make_folder(spark, self.folder)

    def entries(self) -> DataFrame:
        """Return the ``rule_versions`` that ran and the ``spans`` found, per blob and update."""
        update_paths = [
            files.join(self.folder, name)
            for name in files.list_names(self.spark, self.folder)
        ]
        committed_paths = [
            path
            for path in update_paths
            if files.exists(self.spark, files.join(path, "_DONE"))
        ]
        if not committed_paths:
            return create_small_dataframe(self.spark, [], _LEDGER_ENTRY_SCHEMA)
        return self.spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(*committed_paths)

    def update(
        self, versions: DataFrame, rules: Sequence[SecretRule] = RULES
    ) -> DataFrame:
        """Scan the (``text``, rule) pairs not yet in the ledger and return the new entries."""
        blobs = versions.select(blob_id(), text_or_empty().alias("text"))
        with workspace(self.spark) as materializer:
            pending = checkpoint(self._due(blobs, rules), materializer)
            # Spark pushes the semi-join below the aggregation when few blobs are pending, so
            # already scanned texts are never shuffled.
            pending_blobs = blobs.dropDuplicates(["blob_id"]).join(
                pending, "blob_id", "left_semi"
            )
            return checkpoint(
                _scan_blobs(pending_blobs.join(pending, "blob_id"), rules), self._append
            )

    def findings(self, rules: Sequence[SecretRule] = RULES) -> DataFrame:
        """Return the ``findings`` of the given rules for each blob that has any."""
        rule_no = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        )
        kinds = F.lit([rule.kind for rule in rules])
        findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule_no", "end"))),
            lambda span: F.struct(
                F.element_at(kinds, span.rule_no).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        return (
            self.entries()
            .select("blob_id", F.inline("spans"))
            .withColumn("rule_no", rule_no.cast("int"))
            .filter("rule_no > 0")
            .groupBy("blob_id")
            .agg(findings.alias("findings"))
        )

    def _due(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        scanned_versions = F.flatten(F.collect_list("rule_versions")).alias("seen")
        required_versions = F.lit([rule.version for rule in rules])
        missing_versions = F.array_except(
            required_versions, F.coalesce("seen", F.array())
        )
        return (
            blobs.select("blob_id")
            .distinct()
            .join(
                self.entries().groupBy("blob_id").agg(scanned_versions),
                "blob_id",
                "left",
            )
            .select("blob_id", missing_versions.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )

    def _append(self, entries: DataFrame) -> DataFrame:
        path = files.join(self.folder, f"update-{uuid4().hex}")
        entries.write.parquet(path)
        files.write_text(self.spark, files.join(path, "_DONE"), "")
        return self.spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(path)


def blob_id() -> Column:
    """Return the SHA-256 content hash of the ``text`` column."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id")


def scan_versions(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return every row as ``doc``, with its ``blob_id`` and the ``findings`` in its ``text``.

    The other columns identify a row's path and version, and may have any name and value, including
    null. A finding has ``kind``, ``start`` and ``end``, spanning the full match in zero-based code
    points with an exclusive end. Each rule's matches are leftmost and non-overlapping; findings are
    ordered by start, then by rule. Texts are scanned in full, and null text is treated as empty.
    Duplicate rows each get their findings, and empty input returns no rows.
    """
    ledger.update(versions, rules)
    findings = checkpoint(ledger.findings(rules))
    return (
        versions.select(row_as_struct(), blob_id())
        .join(findings, "blob_id", "left")
        .select("doc", "blob_id", F.coalesce("findings", F.array()).alias("findings"))
    )


def redact_findings(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping findings in the text with a single mask.

    With starts and ends sorted separately, the text to keep lies between each end and the next
    start. It is sliced from fixed-width UTF-32, which allows random access by code point, so the
    cost is linear in the text length regardless of the number of findings.
    """
    gap_starts = F.array_prepend(F.sort_array(findings.end), F.lit(0).cast("long"))
    gap_ends = F.array_append(F.sort_array(findings.start), F.length(text).cast("long"))

    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            # The decoder strips a leading U+FEFF, so prepend a BOM to preserve any in the text.
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32"),
            )

        return F.zip_with(gap_starts, gap_ends, extract_gap)

    # Pass the encoded text as a function argument so it is encoded once rather than per gap.
    gaps = F.transform(
        F.array(F.encode(F.make_valid_utf8(text), "UTF-32")), extract_gaps
    )[0]
    return F.when(F.size(findings) > 0, F.array_join(gaps, mask)).otherwise(text)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's ledger entry. Match end offsets are the running sum of ``step``."""
    matches = F.concat(*map(_extract_matches, rules))
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("match_no")
    span = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        blobs.select(
            "blob_id",
            "rule_versions",
            F.posexplode_outer(matches).alias("match_no", "m"),
        )
        .select("blob_id", "rule_versions", "match_no", "m.*")
        .withColumn("end", F.sum("step").over(running_window))
        .groupBy("blob_id", "rule_versions")
        .agg(F.collect_list(F.when(F.col("counts"), span)).alias("spans"))
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return a rule's matches, with ``step`` as the distance between consecutive match ends."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    raw_matches = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.value_group).alias("value"),
    )
    matches = F.transform(
        F.filter(raw_matches, lambda match: match.whole.isNotNull()),
        lambda match: F.struct(
            F.lit(rule.version).alias("rule_version"),
            (F.length(match.gap) + F.length(match.whole)).alias("step"),
            F.length(match.whole).alias("length"),
            (F.length(match.value) >= rule.min_length).alias("counts"),
        ),
    )
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(is_pending & text.rlike(rule.pattern), matches).otherwise(F.array())
