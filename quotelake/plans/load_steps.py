"""Intermediate results of each ingestion step, for debugging incorrectly loaded records.

None of these plans writes a table.
"""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.records import cut_fields, is_record, parse_records
from quotelake.schema import PRICE_TYPE, RECORD_LAYOUT, VALUE_TYPE
from quotelake.sources.archives import scan_members
from quotelake.sources.delivery import open_delivery, skipped_members
from quotelake.sources.inputs import Inputs


def member_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive member with its normalized file name."""
    return (
        _members(spark, data_dir)
        .select("archive_name", "member_name", "text_name")
        .dropna()
    )


def bad_input_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives and members skipped during ingestion, with their errors."""
    return skipped_members(_members(spark, data_dir))


def zip_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived files as numbered lines."""
    return open_delivery(archives=Inputs(spark, data_dir).archives()).lines


def text_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncompressed text files as numbered lines."""
    return Inputs(spark, data_dir).texts().scan_texts().lines


def header_trailer_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record lines of the text files, excluding headers and trailers."""
    return text_lines_scan(spark, data_dir).filter(is_record()).drop("is_last")


def fixed_width_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text-file record into its 26 fixed-width fields, as trimmed strings."""
    return cut_fields(text_lines_scan(spark, data_dir))


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string fields of each text-file record; blank values become null."""
    return _select_fields_by_type(spark, data_dir, "string")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trade and expiry dates in the text files; invalid or out-of-range dates become null."""
    return _select_fields_by_type(spark, data_dir, "date")


def scale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each text-file record's prices and traded value from cents to exact decimals."""
    return _select_fields_by_type(spark, data_dir, PRICE_TYPE, VALUE_TYPE)


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the codes and counts of each text-file record; non-integer values become null."""
    return _select_fields_by_type(spark, data_dir, "int", "bigint")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_members(Inputs(spark, data_dir).archives().archives())


def _select_fields_by_type(
    spark: SparkSession, data_dir: str, *sql_types: str
) -> DataFrame:
    names = (field.name for field in RECORD_LAYOUT if field.sql_type in sql_types)
    return parse_records(text_lines_scan(spark, data_dir)).select("source_file", *names)
