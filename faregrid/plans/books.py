"""Loading the keyed book-lookup API into a root table and child tables.

A successful response body is a JSON object from requested key (bibkey) to a
book object. Each (request_id, bibkey) entry is one book row with a stable
``row_id``; the lists inside a book (authors, publishers, subjects) become
child tables ``books__<list>`` linked by ``parent_row_id``. Bodies are parsed
as VARIANT inside the JVM.

Scale notes. Responses are independent, so parsing and exploding are
narrow. ``top_authors`` joins the author rows to their books on the row id
(both sides hash-partitioned on it) and counts distinct books per name; the
distinct count is planned as a two-level aggregate, so an author who writes
a large share of the books is pre-aggregated on every partition before the
shuffle. Only the final ten rows are ordered (a top-k, not a full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.batching import key_batches
from faregrid.operators.incremental import reset_cursor
from faregrid.operators.json_records import object_records
from faregrid.operators.materialize import ensure_database
from faregrid.operators.nesting import child_table, root_table
from faregrid.operators.partitions import materialize
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table

BOOK_KEY = ["request_id", "bibkey"]
BOOK_SCALARS = [("url", "string"), ("key", "string"), ("title", "string"),
                ("number_of_pages", "bigint"), ("publish_date", "string")]
# Child lists of a book and the fields of their elements.
BOOK_LISTS = {
    "authors": [("name", "string"), ("url", "string")],
    "publishers": [("name", "string")],
    "subjects": [("name", "string"), ("url", "string")],
}
ROOT_TABLE = "books"


def book_records(book_responses: DataFrame) -> DataFrame:
    """(request_id, bibkey, record) for every book of every successful response."""
    ok = book_responses.filter(F.col("status_code") == 200)
    return object_records(ok, "body", keep=["request_id"], key_name="bibkey")


def _root(records: DataFrame) -> DataFrame:
    return root_table(records, BOOK_KEY, BOOK_KEY, BOOK_SCALARS)


def _children(records: DataFrame, list_field: str) -> DataFrame:
    return child_table(records, BOOK_KEY, BOOK_KEY, list_field, BOOK_LISTS[list_field])


def book_lookup_load(book_responses: DataFrame) -> DataFrame:
    """Root table: one row per (request_id, bibkey) with its scalar fields and ``row_id``."""
    return _root(book_records(book_responses))


def book_child_rows(book_responses: DataFrame, list_field: str) -> DataFrame:
    """Child table of one list of a book, linked by ``parent_row_id``."""
    return _children(book_records(book_responses), list_field)


def book_author_rows(book_responses: DataFrame) -> DataFrame:
    return book_child_rows(book_responses, "authors")


def top_authors(books: DataFrame, authors: DataFrame, limit: int = 10) -> DataFrame:
    """Author names with the most distinct books (ties by name, code-point order)."""
    named = authors.filter(F.col("name").isNotNull()).select("parent_row_id", "name")
    joined = named.join(books.select("row_id"), named["parent_row_id"] == books["row_id"], "inner")
    counts = joined.groupBy(F.col("name").alias("author")).agg(F.count_distinct("row_id").alias("book_count"))
    return counts.orderBy(F.col("book_count").desc(), F.col("author").asc()).limit(limit)


def requested_keys(book_responses: DataFrame) -> DataFrame:
    """Every comma-separated key requested, trimmed of white space, blanks dropped."""
    items = book_responses.select(F.explode(F.split(F.col("requested_keys"), ",")).alias("item"))
    keys = items.select(F.regexp_replace("item", r"^\s+|\s+$", "").alias("key"))
    return keys.filter(F.col("key") != "")


def book_request_batches(book_responses: DataFrame, max_keys: int = 50) -> DataFrame:
    """Distinct requested keys grouped into comma-joined batches of at most ``max_keys``."""
    return key_batches(requested_keys(book_responses), "key", max_keys)


def produced_tables(spark: SparkSession, book_responses: DataFrame) -> dict[str, DataFrame]:
    """The root table and its child tables by name; responses are parsed once, into stored records."""
    records = materialize(book_records(book_responses), f"{new_run_dir(spark, 'book-records')}/records")
    return {ROOT_TABLE: _root(records)} | {f"{ROOT_TABLE}__{name}": _children(records, name) for name in BOOK_LISTS}


def write_book_tables(spark: SparkSession, book_responses: DataFrame, database: str, location: str) -> DataFrame:
    """Write the root table and its child tables into ``database``; return the root table."""
    ensure_database(spark, database, location)
    for name, df in produced_tables(spark, book_responses).items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{ROOT_TABLE}`")


def full_refresh(spark: SparkSession, book_responses: DataFrame, database: str, location: str,
                 state_path: str) -> DataFrame:
    """Discard the source's tables and load state, then load everything again.

    Tables are managed tables of ``database`` (stored under ``location``):
    produced tables are overwritten, child tables this load no longer
    produces are dropped with their data, and the cursor that incremental loads
    keep under ``state_path`` is reset. Returns the root table.
    """
    ensure_database(spark, database, location)
    tables = produced_tables(spark, book_responses)
    existing = {t.name for t in spark.catalog.listTables(database)}
    for name in sorted(existing):
        if name.startswith(f"{ROOT_TABLE}__") and name not in tables:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")
    reset_cursor(spark, state_path, ROOT_TABLE)
    return spark.table(f"`{database}`.`{ROOT_TABLE}`")


# The same questions in plain SQL -------------------------------------------------

BOOKS_SQL = """
WITH ok AS (SELECT request_id, body FROM book_responses WHERE status_code = 200),
entries AS (
  SELECT request_id, unnest(json_keys(body)) AS bibkey, body FROM ok
), books AS (
  SELECT request_id, bibkey, json_extract(body, '$."' || replace(bibkey, '"', '\\"') || '"') AS rec FROM entries
)
"""

# The row id: the first 32 hex digits of SHA-256 over the JSON-encoded key parts joined by U+0001.
ROW_ID_SQL = ("left(sha256(to_json([CAST(request_id AS VARCHAR)]) || chr(1) || to_json([CAST(bibkey AS VARCHAR)])), 32)")

BOOK_LOOKUP_LOAD_SQL = BOOKS_SQL + f"""
SELECT request_id, bibkey, {ROW_ID_SQL} AS row_id,
       json_extract_string(rec, '$.url') AS url, json_extract_string(rec, '$.key') AS key,
       json_extract_string(rec, '$.title') AS title,
       CAST(json_extract(rec, '$.number_of_pages') AS BIGINT) AS number_of_pages,
       json_extract_string(rec, '$.publish_date') AS publish_date
FROM books
"""

BOOK_AUTHOR_ROWS_SQL = BOOKS_SQL + f"""
SELECT request_id, bibkey, CAST(i AS INTEGER) AS position, {ROW_ID_SQL} AS parent_row_id,
       json_extract_string(rec, '$.authors[' || i || '].name') AS name,
       json_extract_string(rec, '$.authors[' || i || '].url') AS url
FROM books, range(CAST(coalesce(json_array_length(rec, '$.authors'), 0) AS BIGINT)) r(i)
"""

TOP_AUTHORS_SQL = BOOKS_SQL + """
, authors AS (
  SELECT request_id, bibkey, json_extract_string(rec, '$.authors[' || i || '].name') AS name
  FROM books, range(CAST(coalesce(json_array_length(rec, '$.authors'), 0) AS BIGINT)) r(i)
)
SELECT name AS author, count(DISTINCT (request_id, bibkey)) AS book_count
FROM authors WHERE name IS NOT NULL
GROUP BY name ORDER BY book_count DESC, author ASC LIMIT 10
"""


# Jobs over a folder of tables -------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_responses")


def _run_database(spark: SparkSession, label: str) -> tuple[str, str]:
    folder = new_run_dir(spark, label)
    return label.replace("-", "_") + "_" + folder.rsplit("-", 1)[-1], folder


def run_book_lookup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the books table and its child tables, returns the books table."""
    database, folder = _run_database(spark, "books")
    return write_book_tables(spark, _responses(spark, tables_dir), database, folder)


def run_book_author_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_author_rows(_responses(spark, tables_dir))


def run_top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    return top_authors(book_lookup_load(responses), book_author_rows(responses))


def run_book_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_request_batches(_responses(spark, tables_dir))
