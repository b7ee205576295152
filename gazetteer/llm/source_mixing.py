"""Mix sources to target weights by copying whole documents, with pivotal rounding.

A document's size is its number of words. A source whose target is f times
its size takes every document floor(f) times and, for the rest, gives each a
probability p = f - floor(f) of one more copy. The rounding pairs documents
of a source and moves probability from one to the other, weighted by their
sizes and in a random direction, until one of the two is settled at 0 or 1.
That keeps the source's expected words exactly, so only the last unsettled
document of a source makes a difference to its target.

Pairs meet in a reduction tree: hashed chunks of about ``CHUNK`` documents
settle all but one document each, and the ones left over meet in the next
level. No chunk grows with the source, so a source may hold most of the rows.
Random choices are hashes of doc_id and a seed; reruns agree.

Targets: the sources share the total size of all documents by weight, but a
target stops at ``MOST_COPIES`` times the size of its source. What goes beyond
is shared among the others by weight until none is above.

A NULL or empty text has size 0 and takes nothing. A NULL source is a source
of its own. Repeated rows count as documents. Empty tables give empty results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetteer.llm.common import stored, text_or_empty
from gazetteer.sources.tables import read_raw

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)  # by order of the source names, repeating
MOST_COPIES = 3
CHUNK = 64


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, n_docs, source_size and target (double) of each source. One row per source is ranked, not documents."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    above = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    # What one unit of weight gets once all sources with a smaller cap for their weight are full.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(below), F.lit(0.0))) / F.sum("weight").over(above)
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
            .withColumn("weight", weight).withColumn("share", share)
            .withColumn("share", F.first(F.when(F.col("share") * F.col("weight") <= cap, F.col("share")), ignorenulls=True)
                        .over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "n_docs", "source_size",
                    F.least(cap, F.coalesce("share", F.lit(math.inf)) * F.col("weight")).alias("target")))


def _fraction(*columns) -> Column:
    """A number in [0, 1) drawn from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _settle(state: Column, doc: Column, seed: int) -> Column:
    """Move probability between the state's open document and ``doc`` until one is settled."""
    a, b = state.open, doc
    up = F.least((1 - a.p) * a.size, b.p * b.size)  # words that a can take from b
    down = F.least(a.p * a.size, (1 - b.p) * b.size)
    rises = _fraction(b.doc_id, a.doc_id, F.lit(seed)) * (up + down) < down
    a_settles = F.when(rises, (1 - a.p) * a.size <= b.p * b.size).otherwise(a.p * a.size <= (1 - b.p) * b.size)
    moved = F.when(rises, up).otherwise(-down)
    left = lambda x, p: x.withField("p", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
    open_doc = F.when(a_settles, left(b, b.p - moved / b.size)).otherwise(left(a, a.p + moved / a.size))
    settled = F.when(a_settles, a.withField("p", F.when(rises, 1.0).otherwise(0.0))) \
        .otherwise(b.withField("p", F.when(rises, 0.0).otherwise(1.0)))
    return F.struct(open_doc.alias("open"), F.concat(state.settled, F.array(settled)).alias("settled"))


def pivotal_rounding(docs: DataFrame, group: str, largest_group: int, seed: int = 0) -> DataFrame:
    """Round the probabilities ``p`` of ``docs`` (group, doc_id, size > 0, p) to 0 or 1.

    Keeps the sum of size * p in each group, but for its last document.
    ``largest_group`` is the row count of the largest group; it sets the number of levels.
    """
    done, level, n = [], 0, largest_group
    while True:
        n = math.ceil(n / CHUNK)
        chunk = F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.lit(n)).alias("chunk")
        doc = F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("h"), "doc_id", "size", "p")
        rows = F.sort_array(F.collect_list(doc))
        first = F.element_at("rows", 1)
        fold = F.aggregate(F.slice("rows", F.lit(2), F.size("rows")),
                           F.struct(first.alias("open"), F.slice("rows", 1, 0).alias("settled")),
                           lambda state, x: _settle(state, x, seed + level))
        folded = stored(docs.groupBy(group, chunk).agg(rows.alias("rows")).select(group, fold.alias("s")), "rounding")
        done.append(folded.select(group, F.inline("s.settled")))
        docs = folded.select(group, "s.open.*")
        level += 1
        if n == 1:
            break
    done.append(docs.withColumn("p", F.round("p")))  # nobody is left to pair with
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.drop("h")


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target and copies (0 to MOST_COPIES) of every document."""
    sized = stored(docs.select("doc_id", "source", F.regexp_count(text_or_empty(docs), F.lit(WORD)).cast("long")
                               .alias("size")), "sized")
    sources = stored(source_targets(sized), "sources").withColumn("source_no", F.xxhash64("source", F.col("source").isNull()))
    largest = sources.agg(F.max("n_docs")).first()[0] or 1
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("least", F.floor(factor)).withColumn("p", factor - F.floor(factor))
    known = sized.withColumn("source_no", F.xxhash64("source", F.col("source").isNull())).drop("source").join(
        sources.select("source_no", "p"), "source_no")
    open_docs = (F.col("size") > 0) & (F.col("p") > 0)
    rounded = pivotal_rounding(known.filter(open_docs), "source_no", largest, seed).unionByName(
        known.filter(~open_docs).withColumn("p", F.lit(0.0)))
    return rounded.withColumnRenamed("p", "more").join(
        sources.select("source_no", "source_size", "target", "least"), "source_no").select(
        "doc_id", "size", "source_size", "target", (F.col("least") + F.col("more")).cast("long").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to their targets."""
    return mixed(read_raw(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def with_copies(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it. Rows that share a doc_id share its copies."""
    copies = mixed(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # so that no name of a column clashes
    return rows.join(copies.hint("merge"), "doc_id").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
