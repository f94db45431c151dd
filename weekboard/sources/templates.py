"""Read page templates: one HTML file per site, with a placeholder marker for the schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, instr, length, lit, nullifzero, replace

from weekboard.functions.text import strip_suffix
from weekboard.sources.folders import read_text_files
from weekboard.sources.tables import read_table

TEMPLATE_SUFFIX = ".template.html"


def extract_site_templates(files: DataFrame) -> DataFrame:
    """``site_id`` and ``template_html`` of the files named ``<site_id>.template.html``."""
    file_name = col("file_name")
    site_id = strip_suffix(file_name, TEMPLATE_SUFFIX).alias("site_id")
    return files.filter(file_name.endswith(TEMPLATE_SUFFIX)).select(
        site_id, "template_html"
    )


def read_templates(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Read site templates from ``folder`` if given, otherwise from the input table."""
    if folder:
        return extract_site_templates(
            read_text_files(spark, folder, TEMPLATE_SUFFIX, "template_html")
        )
    return extract_site_templates(read_table(spark, input_dir, "templates"))


def locate_markers(templates: DataFrame, marker: str) -> DataFrame:
    """Add ``marker_count`` and ``first_marker``, the first marker's 1-based position in code points."""
    html = col("template_html")
    total_marker_length = length(html) - length(replace(html, lit(marker)))
    return templates.withColumns(
        {
            "marker_count": (total_marker_length / len(marker)).cast("int"),
            "first_marker": nullifzero(instr(html, marker)),
        }
    )
