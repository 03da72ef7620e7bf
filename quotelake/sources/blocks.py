"""Split text files into line-aligned blocks so large files can be distributed across tasks.

Each block has a ``source_file``, a ``first_line_no``, an ``is_last_block`` flag and its ``text``,
in which every line ends with a line feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.schema import RECORD_ENCODING

BLOCK_SCHEMA = (
    "source_file string, first_line_no bigint, is_last_block boolean, text string"
)
LINES_PER_BLOCK = 4096


def split_files_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split each file's ``file_bytes`` into blocks. Accepts LF, CRLF and CR line endings."""
    decoded = f"decode(file_bytes, '{RECORD_ENCODING}')"
    pattern = rf"(?:[^\n]*+\n){{1,{LINES_PER_BLOCK}}}+"
    return (
        files_df.filter("length(file_bytes) > 0")
        .selectExpr(
            "file_name",
            rf"replace(replace({decoded}, '\r\n', '\n'), '\r', '\n') AS text",
        )
        .selectExpr(
            "file_name", r"IF(endswith(text, '\n'), text, text || '\n') AS text"
        )
        .select(
            "file_name", F.regexp_extract_all("text", F.lit(pattern), 0).alias("blocks")
        )
        .withColumn("block_count", F.size("blocks"))
        .select(
            "file_name",
            "block_count",
            F.posexplode_outer("blocks").alias("index", "text"),
        )
        .selectExpr(
            "file_name AS source_file",
            f"index * {LINES_PER_BLOCK}L + 1 AS first_line_no",
            "index = block_count - 1 AS is_last_block",
            "text",
        )
    )


def repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Rebalance blocks across partitions after each file has been read by a single task."""
    return blocks_df.hint("rebalance", "source_file", "first_line_no")


def explode_block_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one ``source_file, line_no, is_last, line`` row per line."""
    return (
        blocks_df.withColumn("lines", F.split("text", "\n"))
        .withColumn("line_count", F.size("lines") - 1)
        # With a non-outer explode, Catalyst infers a non-empty filter that splits each block again.
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
        .filter("index < line_count")
        .selectExpr(
            "source_file",
            "first_line_no + index AS line_no",
            "is_last_block AND index = line_count - 1 AS is_last",
            "line",
        )
    )
