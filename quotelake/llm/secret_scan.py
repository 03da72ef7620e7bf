"""Incrementally scan all file versions for credentials, processing each distinct text only once.

Each text is a content-addressed blob keyed by its SHA-256. A ledger records the rule versions
applied to each blob and their findings. A scan reads the ledger, applies each rule only to blobs it
has not yet processed, appends the results, and joins the findings back to all paths. New commits,
copied files and rule changes therefore need only incremental work. Everything runs in built-in
Spark SQL functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.support.frames import salted_join, text_or_empty
from quotelake.sources.paths import SparkPath, escape_glob
from quotelake.workspace import scratch, stage


@dataclass(frozen=True)
class Rule:
    """A secret detection rule based on the leftmost, non-overlapping matches of a Java regex.

    Capture group `group` holds the secret. It must end where the match ends and have at least
    `min_length` characters. `keyword` is a literal present in every match, used as a cheap
    prefilter. A finding spans the secret, or the full match if `spans_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keyword: str = ""
    spans_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule. Any change causes the rule to be rerun on every blob."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Generic secrets: assignments, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        spans_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", keyword="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,41}-----)?",
        keyword="PRIVATE KEY",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", keyword="eyJ"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]{3,}+)(?=@)", group=1, keyword="://"),
    Rule("bearer", r"Bearer\x20+([\w.~+/=-]{20,})", group=1, keyword="Bearer"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", keyword="_"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_TYPE = "array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class Ledger:
    """An append-only Parquet table of the `rules` applied to each blob and their findings.

    Rows are self-contained, so partial output from an interrupted scan is valid and duplicate rows
    from separate scans are harmless. Only offsets are stored, never the secrets themselves.
    """

    spark: SparkSession
    folder: str

    SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"

    def read(self) -> DataFrame:
        if SparkPath(self.spark, self.folder).exists():
            return self.spark.read.schema(self.SCHEMA).parquet(escape_glob(self.folder))
        return self.spark.read.schema(self.SCHEMA).parquet()

    def append(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self.folder)

    def gathered(self, column: str) -> DataFrame:
        """Aggregate the distinct ``rules`` or ``findings`` per blob, omitting blobs with none."""
        merged = F.array_distinct(F.flatten(F.collect_list(column))).alias(column)
        return self.read().filter(F.size(column) > 0).groupBy("blob").agg(merged)


def scan_secrets(
    file_versions: DataFrame,
    ledger: Ledger,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return the secrets found in each row's ``text``.

    `path_columns` identify the location of a text, such as repository, file and commit. The result
    contains these columns, the ``blob`` hash in hex, and ``findings``: the kind, start and end of
    each secret, sorted by start and then by rule order. Offsets are in code points, end-exclusive.

    Null text is treated as empty and has no findings. Rows with null or duplicate paths are
    preserved, other columns are ignored, and empty input gives an empty result. Texts are never
    truncated.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    hashed_texts = file_versions.select(
        F.struct(*path_columns).alias("path"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    ).withColumn("holder", F.xxhash64("path"))
    blob_index = stage(hashed_texts.drop("text"))

    with scratch(file_versions.sparkSession) as materialize:
        unscanned = materialize(_find_unscanned_blobs(blob_index, ledger, rules))
        if not unscanned.isEmpty():
            # Match only one path hash per blob, so heavily duplicated texts do not skew the join.
            ledger.append(
                _scan(hashed_texts.join(unscanned, ["holder", "blob"]), rules)
            )

    joined = salted_join(
        blob_index, ledger.gathered("findings"), "blob", F.col("holder"), "left"
    )
    return joined.select(
        "path.*",
        F.lower(F.hex("blob")).alias("blob"),
        _filter_current_findings(rules).alias("findings"),
    )


def _find_unscanned_blobs(
    blob_index: DataFrame, ledger: Ledger, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that need scanning, each with its pending rules and one path hash."""
    pending_rules = F.array_except(
        _rule_versions(rules), F.coalesce("rules", F.array())
    )
    return (
        blob_index.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(ledger.gathered("rules"), "blob", "left")
        .withColumn("rules", pending_rules)
        .filter(F.size("rules") > 0)
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan ``blob, rules, text`` into ledger rows. End offsets are a running sum of ``advance``."""
    window = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum("advance").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return (
        blobs.select("blob", "rules", F.concat(*map(_matches, rules)).alias("matches"))
        .dropDuplicates(["blob"])
        .select("blob", "rules", F.posexplode_outer("matches").alias("number", "match"))
        .select("blob", "rules", "number", "match.*")
        .withColumn("end", end)
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.col("is_secret"), finding)).alias("findings"))
    )


def _matches(rule: Rule) -> Column:
    """Return a pending rule's matches, with each end offset relative to the previous match's end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def build_match_struct(parts: Column) -> Column:
        secret_length = F.length(parts["secret"])
        return F.struct(
            F.lit(rule.version).alias("rule"),
            (F.length(parts["gap"]) + F.length(parts["whole"])).alias("advance"),
            (F.length(parts["whole"]) if rule.spans_match else secret_length).alias(
                "length"
            ),
            (secret_length >= rule.min_length).alias("is_secret"),
        )

    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    is_pending = F.array_contains("rules", rule.version)
    should_extract = is_pending & text.contains(rule.keyword) & text.rlike(rule.pattern)
    return F.when(should_extract, F.transform(parts, build_match_struct)).otherwise(
        F.array()
    )


def _filter_current_findings(rules: Sequence[Rule]) -> Column:
    """Drop ``findings`` from inactive rule versions and sort the rest by start and rule order."""
    kinds = F.lit([rule.kind for rule in rules])
    indexed_findings = F.transform(
        F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)),
        lambda finding: F.struct(
            finding["start"].alias("start"),
            F.array_position(_rule_versions(rules), finding["rule"])
            .cast("int")
            .alias("number"),
            finding["end"].alias("end"),
        ),
    )
    return F.transform(
        F.sort_array(F.filter(indexed_findings, lambda finding: finding["number"] > 0)),
        lambda finding: F.struct(
            F.element_at(kinds, finding["number"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules])
