"""CSV export for downstream tools."""

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header to a new directory, failing if the path exists.

    Quotes are doubled and whitespace is preserved so that values round-trip. By default, Spark
    would trim whitespace and escape quotes with backslashes.
    """
    df.write.options(
        header=True,
        encoding="UTF-8",
        escape='"',
        charToEscapeQuoteEscaping='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path, mode="errorifexists")
