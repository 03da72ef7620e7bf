"""Read archives and loose text files together, deduplicated by file name."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.sources.archives import member_lines, scan_members, winning_members
from quotelake.sources.inbox import Archives, Inbox, has_extension
from quotelake.workspace import checkpoint, stage

log = logging.getLogger(__name__)

SKIPPED_SCHEMA = "file_name string, member_name string, error_text string"


@dataclass(frozen=True)
class Delivery:
    """The lines of all readable files, and the archives, members and files that were skipped."""

    lines: DataFrame
    skipped: DataFrame
    has_files: bool


def open_delivery(
    archives: Inbox | None = None, texts: Inbox | None = None
) -> Delivery:
    """Read one or both inboxes. An intact member overrides a loose file with an identical name."""
    if archives is None and texts is None:
        raise ValueError("a delivery needs archives, texts or both")
    parts, selected_df = [], None
    if archives is not None:
        zip_files = archives.archives()
        members_df = validate_archive_members(zip_files)
        selected_df = winning_members(members_df)
        lines_df = member_lines(zip_files, selected_df)
        has_files = not members_df.filter("error_text IS NULL").isEmpty()
        parts.append(Delivery(lines_df, skipped_members(members_df), has_files))
    if texts is not None:
        parts.append(_read_loose_files(texts, selected_df))
    return Delivery(
        lines=reduce(DataFrame.unionByName, (part.lines for part in parts)),
        skipped=reduce(DataFrame.unionByName, (part.skipped for part in parts)),
        has_files=any(part.has_files for part in parts),
    )


def validate_archive_members(archives: Archives) -> DataFrame:
    """Validate every archive member once and log the intact and failed counts."""
    members_df = checkpoint(scan_members(archives))
    intact, failed = members_df.selectExpr(
        "count(byte_count)", "count(error_text)"
    ).first()
    level = logging.WARNING if failed else logging.INFO
    log.log(
        level,
        "%d members are intact; skipping %d bad archives and members",
        intact,
        failed,
    )
    return members_df


def skipped_members(members_df: DataFrame) -> DataFrame:
    """Return the unreadable archives and corrupt members as `SKIPPED_SCHEMA` rows."""
    return members_df.filter("error_text IS NOT NULL").selectExpr(
        "archive_name AS file_name", "member_name", "error_text"
    )


def archive_report(archives: Inbox) -> DataFrame:
    """Report each file's archive status: 'ok', 'damaged', 'unreadable' or 'ignored'."""
    members_df = validate_archive_members(archives.archives())
    file_name = F.col("archive_name").alias("file_name")
    stats_df = members_df.groupBy(file_name).agg(
        F.expr("count(byte_count) AS intact_members"),
        F.expr("count(member_name) - count(byte_count) AS damaged_members"),
        F.expr("sum(byte_count) AS intact_bytes"),
        F.expr("min(error_text) AS error_text"),
    )
    selected_counts_df = (
        winning_members(members_df).groupBy(file_name).agg(F.count("*").alias("wins"))
    )
    status = (
        F.when(~has_extension("file_name", "zip"), "ignored")
        .when(F.col("damaged_members") > 0, "damaged")
        .when(F.col("error_text").isNotNull(), "unreadable")
        .otherwise("ok")
    )
    return (
        archives.listing()
        .join(stats_df, "file_name", "left")
        .join(selected_counts_df, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            status.alias("status"),
            "intact_members",
            "damaged_members",
            F.expr("intact_members - wins AS superseded_members"),
            "intact_bytes",
            "error_text",
        )
    )


def _read_loose_files(texts: Inbox, selected_df: DataFrame | None) -> Delivery:
    lines_df, unreadable_df = texts.scan_texts()
    names_df = texts.text_files().selectExpr("file_name AS source_file")
    if selected_df is not None:
        superseded_df = names_df.join(
            selected_df, F.expr("source_file = text_name"), "left_semi"
        )
        lines_df = lines_df.join(stage(superseded_df), "source_file", "left_anti")
    skipped_df = unreadable_df.selectExpr(
        "file_name", "string(NULL) AS member_name", "error_text"
    )
    readable_df = texts.text_files().join(unreadable_df, "file_name", "left_anti")
    return Delivery(lines_df, skipped_df, has_files=not readable_df.isEmpty())
