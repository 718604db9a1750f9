"""Reading landed sales CSV files straight from storage, headers aligned by name.

Files under one prefix may carry different headers (columns swapped, one missing, one
extra), and a plain multi-file CSV scan maps cells by position.  Here a file's header is
its first row; cells are picked by the position of each expected name in that header, so
columns align by name and a missing column is NULL.

A quoted cell may hold line breaks, and where a row starts then depends on all quotes
before it.  So that many tasks can still read one file, each line is first judged by
itself: does it end inside a quoted cell if it starts outside of one, and if it starts
inside?  These answers are combined along each block of a file, and then along its blocks,
which tells for every line where it starts.  Files whose every line is a row, as nearly all
are, skip this and aren't shuffled.

The lines are written once under the checkpoint folder.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from duka.operators.durable import freeze
from duka.schema import RAW_SALE_COLUMNS

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'  # a quoted cell but for its closing quote
_LEFT_OPEN = rf'(?:{_QUOTED}"[^,]*+,|[^",][^,]*+,|,)*+{_QUOTED}\z'  # whole cells, and one that isn't closed
_OPENS = f"^{_LEFT_OPEN}"
_STAYS = rf'^[^"]*+(?:""[^"]*+)*+(?:\z|"[^,]*+,{_LEFT_OPEN})'


def list_landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root``: object_key relative to it, size_bytes and landed_at.  Contents are not read."""
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root.rstrip("/"))
    return stored.select(
        _object_key(F.col("path"), root).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("landed_at"),
    )


def read_landing_csv(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every CSV object under ``root``: source_file, line_no and the sale cells.

    ``source_file`` is the object key relative to ``root`` (for a root that is the
    bucket, the full key such as 'raw/2024/03/sales_2024_03_000.csv').  Empty cells read
    as NULL, as do cells a file lacks.  Files with only a header give no rows.  Rows end
    with \\n or \\r\\n; empty lines between them don't count.  A quote that is never closed
    makes the rest of its file one cell.
    """
    root = root.rstrip("/")
    rows = _rows(_lines(spark, root))
    headers = freeze(rows.filter("position = 0").select("path", F.col("row").alias("header")), "landing-headers")
    # No row has more cells than commas and one.
    commas = F.length("header") - F.length(F.replace("header", F.lit(","), F.lit("")))
    width = (headers.agg(F.max(commas)).first()[0] or 0) + 1
    numbered = rows.filter("position > 0").withColumn("cells", _cells("row", width))
    numbered = numbered.join(headers.select("path", _cells("header", width).alias("header")), "path")
    # Paths in file metadata are URL-encoded, but for the plus sign.
    key = _object_key(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), root)
    cells = [
        F.when(F.array_position("header", c) > 0, F.element_at("cells", F.array_position("header", c).cast("int"))).alias(c)
        for c in RAW_SALE_COLUMNS
    ]
    return numbered.select(key.alias("source_file"), F.col("position").cast("bigint").alias("line_no"), *cells)


def _cells(row: str, width: int) -> Column:
    parsed = F.from_csv(row, ", ".join(f"_c{i} string" for i in range(width)), {"escape": '"', "mode": "PERMISSIVE"})
    return F.array(*[parsed[f"_c{i}"] for i in range(width)])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """path, block (where a task began to read the file), seq (ascending in a block), value, opens, stays of every line.

    ``opens`` tells whether the line ends inside a quoted cell if it starts outside of
    one, and ``stays`` whether it does so if it starts inside.
    """
    found = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n")
    quotes = F.contains("value", F.lit('"'))
    lines = found.text(root).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        "value",
        (quotes & F.col("value").rlike(_OPENS)).alias("opens"),
        (~quotes | F.col("value").rlike(_STAYS)).alias("stays"),
    )
    return freeze(lines, "landing-lines")


def _rows(lines: DataFrame) -> DataFrame:
    """path, position (the header's is 0) and row: the text of every row that isn't empty."""
    file = Window.partitionBy("path")
    blocks = lines.groupBy("path", "block").agg(
        F.count("*").alias("lines"), F.min("seq").alias("first"), F.bool_or(F.col("opens") | _is_empty("value")).alias("uneven")
    )
    blocks = blocks.select("path", "block", "first", _sum_before("lines", file).alias("before"), F.bool_or("uneven").over(file).alias("uneven"))
    placed = lines.join(blocks, ["path", "block"])
    even = placed.filter("NOT uneven").select("path", (F.col("before") + F.col("seq") - F.col("first")).alias("position"), F.col("value").alias("row"))
    rows = even.unionByName(_rows_of_several_lines(placed.filter("uneven").select(*lines.columns)))
    return rows.withColumn("row", F.regexp_replace("row", r"\r\z", ""))


def _rows_of_several_lines(lines: DataFrame) -> DataFrame:
    """path, position and row of files where a row may have several lines or none."""
    along = Window.partitionBy("path", "block").orderBy("seq")
    lines = _so_far(lines, along)
    blocks = lines.groupBy("path", "block").agg(F.max_by("opens", "seq").alias("opens"), F.max_by("stays", "seq").alias("stays"))
    file = Window.partitionBy("path")
    after = _so_far(blocks, file.orderBy("block"))
    entered = after.select("path", "block", F.lag("opens", 1, False).over(file.orderBy("block")).alias("entered"))
    inside = F.when(F.col("entered"), F.lag("stays", 1, True).over(along)).otherwise(F.lag("opens", 1, False).over(along))
    lines = lines.join(entered, ["path", "block"]).withColumn("inside", inside).filter(F.col("inside") | ~_is_empty("value"))
    lines = lines.withColumn("begun", F.count_if(~F.col("inside")).over(along))
    begun = lines.groupBy("path", "block").agg(F.max("begun").alias("rows"))
    lines = lines.join(begun.select("path", "block", _sum_before("rows", file).alias("before")), ["path", "block"])
    rows = lines.groupBy("path", (F.col("before") + F.col("begun") - 1).alias("position")).agg(
        F.sort_array(F.collect_list(F.struct("block", "seq", "value"))).alias("parts")
    )
    return rows.select("path", "position", F.array_join("parts.value", "\n").alias("row"))


def _so_far(units: DataFrame, along: WindowSpec) -> DataFrame:
    """Replace ``opens`` and ``stays`` of each line or block by those of all up to it taken together.

    Where a unit ends is either the same however it starts, or depends on the start: most
    keep it, and some turn it round.  So the last unit of the first kind decides, with the
    number of turns since.
    """
    units = units.withColumn("turns", F.count_if(F.col("opens") & ~F.col("stays")).over(along))
    decided = F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turns"))
    units = units.withColumn("decided", F.last(decided, ignorenulls=True).over(along))
    turned = (F.col("turns") - F.coalesce("decided.turns", F.lit(0))) % 2 == 1
    return units.withColumns({
        "opens": F.coalesce("decided.opens", F.lit(False)) != turned,
        "stays": F.coalesce("decided.opens", F.lit(True)) != turned,
    }).drop("turns", "decided")


def _sum_before(count: str, file: WindowSpec) -> Column:
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(earlier), F.lit(0))


def _is_empty(line: str) -> Column:
    return F.col(line).isin("", "\r")


def _object_key(path: Column, root: str) -> Column:
    return F.regexp_replace(path, r"^.*?" + re.escape(_path_tail(root.rstrip("/"))) + "/", "")


def _path_tail(root: str) -> str:
    """The root without its scheme, so it matches both file:/x and file:///x forms."""
    return root.split(":", 1)[1].lstrip("/") if ":" in root.split("/", 1)[0] else root.lstrip("/")
