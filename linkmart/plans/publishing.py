"""Book catalogue reports over two delimited files: entries of a year, their count,
entries per publisher (SQL and bag-count semantics) and one publisher's entries.

``ebooks(isbn, title, author, year)`` and ``epublishing(isbn, editorial)`` are loaded
from headerless comma-delimited files by position; each report also writes its
result as delimited text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmart.sources.delimited import load_table, overwrite_directory, store_delimited

EBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("isbn", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)
EPUBLISHING_SCHEMA = T.StructType([T.StructField("isbn", T.StringType()), T.StructField("editorial", T.StringType())])

# Report constants.
LISTED_YEAR, COUNTED_YEAR, LISTED_PUBLISHER = 2000, 1980, "Bluefin Records"


def load_book_files(spark: SparkSession, ebooks_path: str, epublishing_path: str, warehouse: str) -> dict[str, DataFrame]:
    """Load both files into tables ``ebooks`` and ``epublishing`` under ``warehouse``."""
    return {
        "ebooks": load_table(spark, warehouse, "ebooks", EBOOKS_SCHEMA, ebooks_path),
        "epublishing": load_table(spark, warehouse, "epublishing", EPUBLISHING_SCHEMA, epublishing_path),
    }


def books_of_year(ebooks: DataFrame, year: int = LISTED_YEAR) -> DataFrame:
    """Title and author of every entry of ``year``, repeats kept."""
    return ebooks.filter(F.col("year") == year).select("title", "author")


def count_books_of_year(ebooks: DataFrame, year: int = COUNTED_YEAR) -> DataFrame:
    """One row: entries of ``year`` (0 when none, also for an empty table)."""
    return ebooks.filter(F.col("year") == year).agg(F.count(F.lit(1)).alias("n_libros"))


def books_per_publisher(epublishing: DataFrame) -> DataFrame:
    """Rows per editorial value, NULL being a group of its own."""
    return epublishing.groupBy("editorial").agg(F.count(F.lit(1)).alias("n_libros"))


def books_per_publisher_bag(epublishing: DataFrame) -> DataFrame:
    """Bag count per editorial: rows whose first field (isbn) is present; a group
    whose rows all lack it counts 0; no input, no groups."""
    return epublishing.groupBy("editorial").agg(F.count("isbn").alias("n_libros"))


def books_by_publisher(ebooks: DataFrame, epublishing: DataFrame, name: str = LISTED_PUBLISHER) -> DataFrame:
    """Title, author and year of the entries whose isbn an ``epublishing`` row of
    publisher ``name`` names; repeated rows on either side multiply."""
    pubs = epublishing.filter(F.col("editorial") == name).select("isbn")
    return pubs.join(ebooks, "isbn", "inner").select("title", "author", "year")


def write_reports(spark: SparkSession, ebooks_path: str, epublishing_path: str, out_root: str) -> DataFrame:
    """Load both files once and write every report as delimited text to the folder of its name under
    ``out_root``, replacing that of an earlier run; returns ``report, row_count``.

    The reports are written by concurrent Spark jobs, each of which replaces its folder when complete.
    """
    tables = load_book_files(spark, ebooks_path, epublishing_path, f"{out_root}/tables")
    ebooks, epublishing = tables["ebooks"], tables["epublishing"]
    reports = {
        "books_of_year": books_of_year(ebooks),
        "count_books_of_year": count_books_of_year(ebooks),
        "books_per_publisher": books_per_publisher(epublishing),
        "books_per_publisher_bag": books_per_publisher_bag(epublishing),
        "books_by_publisher": books_by_publisher(ebooks, epublishing),
    }

    def write(name: str) -> tuple[str, int]:
        overwrite_directory(reports[name], f"{out_root}/{name}")
        # The loaded values come from single lines, so each row is one line again.
        return name, spark.read.text(f"{out_root}/{name}").count()

    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        return spark.createDataFrame(list(pool.map(write, reports)), "report string, row_count long")


def report_with_outputs(df: DataFrame, out: str, replace: bool = True) -> DataFrame:
    """Write a report as delimited part files to a new folder and, when ``replace``,
    also as the replacing variant (NULL as \\N); returns the report."""
    store_delimited(df, f"{out}/new")
    if replace:
        overwrite_directory(df, f"{out}/replaced")
    return df
