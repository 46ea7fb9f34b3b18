"""Reading the invoice-line extracts.

Both extracts are read with declared schemas (never inferred) and unioned by
column name.  Each line keeps a sortable ``line_order`` key made of the
extract's rank, the file's rank inside the extract and the row's index inside
its file, so "first in input order" means the same thing whatever the
partitioning of the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.sources.storage import ensure_checkpoint_dir

# Column layout shared by both extracts; the archive stores customer ids as
# whole-number doubles and is cast to bigint after the read.
LINE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)


def line_schema(customer_type: T.DataType = T.LongType()) -> T.StructType:
    return T.StructType(
        [
            T.StructField("invoice", T.StringType()),
            T.StructField("stock_code", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("invoice_date", T.TimestampNTZType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("customer_id", customer_type),
            T.StructField("country", T.StringType()),
        ]
    )


CURRENT_SCHEMA = line_schema(T.LongType())
ARCHIVE_SCHEMA = line_schema(T.DoubleType())

FEE_CODE_SCHEMA = T.StructType(
    [T.StructField("stock_code", T.StringType()), T.StructField("label", T.StringType())]
)
SEGMENT_NAME_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType()), T.StructField("segment_name", T.StringType())]
)
SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("factor", T.DoubleType()),
    ]
)

def _ordered_scan(spark: SparkSession, path: str, schema: T.StructType, rank: int) -> DataFrame:
    """Scan one extract with its declared schema and an input-order key.

    The key orders lines by extract, then file path, then row.  Scans give
    all three, so any number of files is ordered without a list of them.
    """
    order = F.struct(
        F.lit(rank).alias("extract"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return spark.read.schema(schema).parquet(path).select(*LINE_COLUMNS, order.alias("line_order"))


def _require(spark: SparkSession, path: str) -> None:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"extract not found: {path}")


def load_extracts(
    spark: SparkSession, archive_path: str, current_path: str, with_order: bool = False
) -> DataFrame:
    """Union the archive and current extracts by column name.

    Every input row is kept, repeats included (the two extracts overlap for
    early December 2010).  ``source`` says which extract a line came from; the
    archive's customer ids become bigint.  With ``with_order`` the result also
    carries ``line_order``: archive rows before current rows, each in stored
    row order.
    """
    _require(spark, archive_path)
    _require(spark, current_path)
    archive = _ordered_scan(spark, archive_path, ARCHIVE_SCHEMA, 0).withColumns(
        {"customer_id": F.col("customer_id").cast("bigint"), "source": F.lit("archive")}
    )
    current = _ordered_scan(spark, current_path, CURRENT_SCHEMA, 1).withColumn(
        "source", F.lit("current")
    )
    lines = archive.unionByName(current)
    cols = ["source", *LINE_COLUMNS] + (["line_order"] if with_order else [])
    return lines.select(*cols)


def load_current(spark: SparkSession, current_path: str, with_order: bool = False) -> DataFrame:
    """The current extract alone, in the layout of :func:`load_extracts`."""
    _require(spark, current_path)
    current = _ordered_scan(spark, current_path, CURRENT_SCHEMA, 1).withColumn(
        "source", F.lit("current")
    )
    cols = ["source", *LINE_COLUMNS] + (["line_order"] if with_order else [])
    return current.select(*cols)


def read_fee_codes(spark: SparkSession, path: str) -> DataFrame:
    _require(spark, path)
    return spark.read.schema(FEE_CODE_SCHEMA).parquet(path)


def read_segment_names(spark: SparkSession, path: str) -> DataFrame:
    _require(spark, path)
    return spark.read.schema(SEGMENT_NAME_SCHEMA).parquet(path)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    _require(spark, path)
    return spark.read.schema(SCENARIO_SCHEMA).parquet(path)


# Header spellings of the spreadsheet exports and the names used here.
HEADER_RENAMES = {"stockcode": "stock_code", "invoicedate": "invoice_date", "customerid": "customer_id"}


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Trim, lower-case and underscore the headers; map export spellings to ours."""
    out = raw
    for name in raw.columns:
        clean = "_".join(name.strip().lower().split())
        clean = HEADER_RENAMES.get(clean, clean)
        if clean != name:
            out = out.withColumnRenamed(name, clean)
    return out


def coerce_types(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """Invoice to text, dates to zone-less timestamps, customer ids to bigint.

    Ids written as whole-number decimals ('12345.0') go through a double
    first, since such text does not cast to an integer directly.
    """
    ts = F.col("invoice_date")
    parsed = (
        F.to_timestamp_ntz(ts.cast("string"), F.lit(date_format))
        if date_format
        else F.to_timestamp_ntz(ts.cast("string"))
    )
    return raw.withColumns(
        {
            "invoice": F.col("invoice").cast("string"),
            "stock_code": F.col("stock_code").cast("string"),
            "invoice_date": parsed,
            "quantity": F.col("quantity").cast("double").cast("bigint"),
            "price": F.col("price").cast("double"),
            "customer_id": F.col("customer_id").cast("double").cast("bigint"),
        }
    )


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet", date_format: str | None = None) -> DataFrame:
    """Read an extract in Parquet or CSV (header row, quoted fields) into the line layout.

    CSV columns are read as text with the header as given, then normalised
    and typed; a missing path is an error.
    """
    _require(spark, path)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
        return coerce_types(normalize_columns(raw), date_format).select(*LINE_COLUMNS)
    return spark.read.schema(CURRENT_SCHEMA).parquet(path).select(*LINE_COLUMNS)


def _fitting(text: Column, name: str, kind: str) -> Column:
    """``text`` as ``kind``; a value that doesn't fit fails the job instead of turning null."""
    value = F.trim(text)
    typed = value.try_cast(kind)
    if name == "customer_id":
        # Exports write ids as 12345 or 12345.0, and nothing else after the point.
        typed = F.regexp_replace(value, r"\.0+$", "").try_cast(kind)
    problem = F.concat(F.lit(f"{name} does not fit {kind}: "), text)
    return F.when(text.isNotNull() & typed.isNull(), F.raise_error(problem).cast(kind)).otherwise(typed)


def read_csv_extract(spark: SparkSession, path: str, rank: int = 0) -> DataFrame:
    """Read an extract exported to CSV files, in the layout of :func:`load_extracts` with ``line_order``.

    Every file starts with a header; its names match whatever their case, order
    and outer spaces.  Text comes back exactly, with line breaks inside quotes,
    and an empty text (in quotes) differs from a missing one.  Lines are ordered
    by file name, then by their place in the file.  Since a line break may lie
    inside quotes, each file is read by one task: export large tables into many
    files.  A missing path, file header or column and a value that doesn't fit
    its type fail the job.
    """
    _require(spark, path)
    # No text holds the mark for nulls, so that "" stays an empty text.
    cells = (
        spark.read.option("multiLine", True).option("escape", '"').option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    rows = cells.select(
        F.array(*cells.columns).alias("cells"),
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("row"),
    )
    first = rows.groupBy("file").agg(F.min("row").alias("row"), F.min_by("cells", "row").alias("header"))
    plain = lambda name: F.regexp_replace(F.lower(F.trim(name)), r"[\s_]+", "")
    # Kept, since finding them reads every file.
    ensure_checkpoint_dir(spark)
    headers = first.select("file", F.col("row").alias("_first"), F.transform("header", plain).alias("header")).checkpoint()
    wanted = {name: name.replace("_", "") for name in LINE_COLUMNS}
    lacks = F.array_except(F.array(*map(F.lit, wanted.values())), "header")
    if (bad := headers.where(F.size(lacks) > 0).select("file", lacks.alias("lacks")).first()) is not None:
        names = [name for name, short in wanted.items() if short in bad["lacks"]]
        raise ValueError(f"columns missing in {bad['file']}: {', '.join(names)}")
    # One row for each file; Spark broadcasts it if it is small.
    lines = rows.join(headers, "file").where(F.col("row") > F.col("_first"))
    # Null on header rows, so that their names are never taken for values.
    cell = lambda name: F.when(
        F.col("row") > F.col("_first"), F.get("cells", F.array_position("header", wanted[name]).cast("int") - 1)
    )
    typed = {
        f.name: cell(f.name) if isinstance(f.dataType, T.StringType) else _fitting(cell(f.name), f.name, f.dataType.simpleString())
        for f in CURRENT_SCHEMA
    }
    order = F.struct(F.lit(rank).alias("extract"), "file", "row").alias("line_order")
    return lines.select(*[value.alias(name) for name, value in typed.items()], order)


def load_csv_extracts(spark: SparkSession, archive_path: str, current_path: str) -> DataFrame:
    """Both extracts from CSV files, the archive's lines first."""
    archive = read_csv_extract(spark, archive_path, 0).withColumn("source", F.lit("archive"))
    current = read_csv_extract(spark, current_path, 1).withColumn("source", F.lit("current"))
    return archive.unionByName(current).select("source", *LINE_COLUMNS, "line_order")
