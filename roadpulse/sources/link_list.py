"""The collectors' list of links to poll: a text file with one ID per line."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.text import strip_whitespace
from roadpulse.operators.ranking import number_rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file or directory into a `line` column. Raises FileNotFoundError if the path is missing."""
    try:
        return spark.read.text(str(path), lineSep="\n").select(
            F.col("value").alias("line")
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"link list not found: {path}") from error
        raise


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a 1-based `line_no`, preserving file order across input splits."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    lines = read_lines(spark, path).select("line", sort_key.alias("place"))
    return number_rows(lines, ["place"], "line_no").select("line_no", "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines in `line_no` order, in the text format that collectors read."""
    lines.orderBy("line_no").select("line").write.text(path)


def parse_link_ids(lines: DataFrame) -> DataFrame:
    """Replace `line` with a trimmed `link_id` and drop blank lines. Duplicate IDs are kept."""
    return (
        lines.withColumn("link_id", strip_whitespace("line"))
        .where(F.col("link_id") != "")
        .drop("line")
    )


def assign_poll_order(lines: DataFrame) -> DataFrame:
    """Parse the link IDs and add `poll_order`, their position in a polling cycle."""
    return number_rows(parse_link_ids(lines), ["line_no"], "poll_order")
