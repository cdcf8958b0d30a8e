"""How text filters interact when their order changes.

Every document is reduced once to the set of filters that it fails, and
documents with the same set are counted together. All orders of the filters are
then enumerated over those few counts by a recursive query: each level
extends every order so far by each filter it lacks and adds that step's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import stored
from patronage.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"
#: The filter that compares documents; it is last in the alphabet of filters.
COPY_FILTER = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter that looks at one text alone."""
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.lit(100) * F.size(F.array_distinct(words)) < F.lit(50) * F.size(words),
        "C": F.lit(100).cast("long") * capitals > F.lit(3).cast("long") * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what they fail: ``part, mask, docs, good, toxic``.

    Bit i of ``mask`` is set when the i-th filter fails. A text that a
    smaller ``doc_id`` has too fails the copy filter. Equal texts fail the same other filters, so
    only counts are grouped by text, never documents.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(text)
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values())]
    facts = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        sum(bits[1:], bits[0]).alias("mask"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")
    )
    group = ["digest", "part", "mask", "good", "toxic"]
    same_id = (
        facts.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
        .groupBy("doc_id", *group).agg(F.count(F.lit(1)).alias("docs"))
    )
    texts = same_id.groupBy(*group).agg(
        F.sum("docs").alias("docs"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "docs"))).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("docs")).otherwise(0)).alias("without_id"),
    )
    # At most one row for each part and label stands for a text here, however many copies it has.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.docs")).otherwise(0) + F.col("without_id")
    split = texts.withColumn("smallest", smallest).withColumn("originals", originals)
    copy_bit = 1 << len(filters)
    both = F.explode(F.array(
        F.struct(F.col("mask").alias("mask"), F.col("originals").alias("docs")),
        F.struct((F.col("mask") + copy_bit).alias("mask"), (F.col("docs") - F.col("originals")).alias("docs")),
    ))
    return (
        split.select("part", "good", "toxic", both.alias("cell"))
        .groupBy("part", F.col("cell.mask").alias("mask"))
        .agg(
            F.sum("cell.docs").alias("docs"),
            F.sum(F.when(F.col("good"), F.col("cell.docs")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("cell.docs")).otherwise(0)).alias("toxic"),
        )
    )


#: Levels 1 to n of the recursion hold every ordered choice of that many filters. ``applied`` carries the bits of
#: the filters used so far, and ``steps`` the figures of each step. A part's cells are one row, so that the
#: recursion joins one row for each order and part.
ORDERS_SQL = """
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<kept: bigint, removed: bigint, redundant: bigint,
                                                    unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
  FROM {cells}
  UNION ALL
  SELECT part, concat(filter_order, letter), applied | bit, concat(steps, array(named_struct(
    'kept',         aggregate(filter(cells, c -> c.mask & (applied | bit) = 0), 0L, (n, c) -> n + c.docs),
    'removed',      aggregate(filter(cells, c -> c.mask & applied = 0 AND c.mask & bit > 0), 0L, (n, c) -> n + c.docs),
    'redundant',    aggregate(filter(cells, c -> c.mask & applied > 0 AND c.mask & bit > 0), 0L, (n, c) -> n + c.docs),
    'unique_fails', aggregate(filter(cells, c -> c.mask = bit), 0L, (n, c) -> n + c.docs),
    'good_lost',    aggregate(filter(cells, c -> c.mask & applied = 0 AND c.mask & bit > 0), 0L, (n, c) -> n + c.good),
    'toxic_lost',   aggregate(filter(cells, c -> c.mask & applied = 0 AND c.mask & bit > 0), 0L, (n, c) -> n + c.toxic)
  )))
  FROM (
    SELECT o.part, o.filter_order, o.applied, o.steps, k.cells,
           explode(filter(k.letters, l -> o.applied & l.bit = 0)) AS next, next.letter AS letter, next.bit AS bit
    FROM orders AS o JOIN {cells} AS k ON o.part = k.part
  )
)
SELECT part, filter_order, posexplode(steps) AS (position, figures)
FROM orders
WHERE length(filter_order) = {n}
"""


def audit_orders(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """Figures of every step of every order of the filters ``letters``, for each ``part`` of ``cells``.

    Returns ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley``; steps that remove nothing are included. Of n
    filters there are n! orders, so this suits a handful.
    """
    spark = cells.sparkSession
    names = F.array(*[F.struct(F.lit(x).alias("letter"), F.lit(1 << i).alias("bit")) for i, x in enumerate(letters)])
    per_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))
    per_part = stored(per_part.withColumn("letters", names), "filter-cells")
    steps = spark.sql(ORDERS_SQL, cells=per_part, n=len(letters))
    by_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.select(
        "part", "filter_order", (F.col("position") + 1).alias("step"), "figures.*"
    ).withColumn("shapley", F.sum("removed").over(by_filter))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five text filters to ``docs`` in every order and report each step for each language.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality,
    toxic``. The filters: A under 200 words, B under half of the words
    different, C over 3% capitals, D holds one of ``#$%&*|``, E a text that a
    smaller ``doc_id`` has too. NULL text and NULL ``lang`` count as empty. A row without ``doc_id`` is
    never a copy; of labels that repeat an id, the largest count. Other columns are ignored, and an empty table gives no rows.
    """
    return audit_orders(failure_cells(docs, labels))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the five filters over all stored documents."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
