"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target share of all words.  Its documents would each be copied
target / size times, which is rarely whole.  Pivotal rounding settles the fractions in
pairs: words move at random from one document of a pair to the other until one of the
two counts is whole, so a source's total never moves.  Blocks of documents are settled
in parallel; each leaves at most one open fraction, and these are settled in turn up a
tree of blocks.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Documents that one task settles at a time, and open fractions of blocks joined at each level above.
BLOCK = 20_000
FAN_IN = 1_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: float = 3.0
) -> DataFrame:
    """Words each source should supply: source, source_no, source_size, target.

    ``sizes`` has source and source_size.  Sources in code-point order, null last, take
    ``weights`` in turn and share the sum of all sizes.  A target stops at ``most_copies``
    times its source's size; what exceeds it is shared anew by weight among the others.
    """
    ordered = written(
        sizes.repartitionByRange(F.col("source").asc_nulls_last())
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        .withColumn("_row", F.monotonically_increasing_id()),
        "sources",
    )
    # A row's number is its place in its partition plus the rows of all partitions before.
    part = F.shiftright("_row", 33)
    before = (
        ordered.groupBy(part.alias("_part"))
        .count()
        .withColumn("_before", F.sum("count").over(Window.orderBy("_part")) - F.col("count"))
    )  # one row per partition
    numbered = (
        ordered.withColumn("_part", part)
        .join(F.broadcast(before.drop("count")), "_part")
        .withColumn("source_no", F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1))
        .withColumn(
            "_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
        )
        .withColumn("_most", F.col("source_size") * float(most_copies))
    )
    # A source is capped when its limit is below level * weight; capping some raises the level for the rest.
    level, capped = 0.0, -1
    while True:
        full = F.col("_most") <= level * F.col("_weight")
        now = numbered.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, F.col("_most")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("open"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if not now["open"] or now["capped"] == capped:
            break
        level, capped = (now["total"] - now["fixed"]) / now["open"], now["capped"]
    target = F.least(F.col("_most"), level * F.col("_weight"))
    return numbered.select("source", "source_no", "source_size", target.alias("target"))


def settle(block: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Rounds the fractions ``open`` of one block, keeping the sum of open * size.

    Long documents go first, so that the one row that may keep a fraction is mostly a
    short one.
    """
    block = block.sort_values(["size", "row_id"], ascending=[False, True]).reset_index(drop=True)
    draw = random.Random(f"{seed} {block.source_no.iat[0]} {block.block.iat[0]} {block.row_id.iat[0]}").random
    copies, left, size = block.copies.tolist(), block.open.tolist(), block["size"].tolist()
    held = -1
    for i, fraction in enumerate(left):
        if fraction <= 0.0 or size[i] == 0:
            left[i] = 0.0
            continue
        if held < 0:
            held = i
            continue
        mine, other = left[held] * size[held], fraction * size[i]
        gain, loss = min(size[held] - mine, other), min(mine, size[i] - other)
        moved = gain if draw() * (gain + loss) < loss else -loss
        for j, mass in ((held, mine + moved), (i, other - moved)):
            left[j] = mass / size[j]
            if left[j] < 1e-9 or left[j] > 1 - 1e-9:
                copies[j] += round(left[j])
                left[j] = 0.0
        held = held if left[held] else i if left[i] else -1
    return block.assign(copies=copies, open=left)


def copies_for_targets(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each row of ``documents`` (doc_id, source, text).

    Returns doc_id, source, size (words, none for null), source_size, target and copies.
    The same rows give the same copies whatever their order and partitions.  Rows without words
    get none.  Repeated rows are separate documents.  Each source's words come within one
    document's size of its target.
    """
    ship_package(documents.sparkSession)
    sized = written(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    totals = written(totals, "source-sizes")
    targets = written(
        source_targets(totals.select("source", "source_size"), weights, most_copies).join(
            totals.select(F.col("source").alias("_source"), "_docs"), F.col("source").eqNullSafe(F.col("_source"))
        ).drop("_source"),
        "source-targets",
    )
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Equal rows are numbered, so that each draws on its own and it does not matter which is which.
    row_id = F.xxhash64("doc_id", "size", "_same")
    rows = (
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_same", F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy("size")))
        .withColumn("row_id", row_id)
        .withColumn("copies", F.when(F.col("size") > 0, F.floor(share + 1e-9)).otherwise(0).cast("long"))
        .withColumn("open", F.greatest(share - F.floor(share + 1e-9), F.lit(0.0)))
        .withColumn("block", F.pmod("row_id", F.ceil(F.col("_docs") / BLOCK)))
        .select("doc_id", "source", "source_no", "source_size", "target", "size", "row_id", "copies", "open", "block")
    )
    schema = rows.schema
    blocks = targets.agg(F.max(F.ceil(F.col("_docs") / BLOCK))).first()[0] or 1
    done = []
    while True:
        settled = written(
            rows.groupBy("source_no", "block").applyInPandas(lambda block: settle(block, seed), schema), "settled"
        )
        if blocks <= 1:
            break
        done.append(settled.where("open = 0"))
        rows = settled.where("open > 0").withColumn("block", F.floor(F.col("block") / FAN_IN).cast("long"))
        blocks = -(-blocks // FAN_IN)
    # The last open fraction of a source is rounded by a draw of its own.
    last = F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(1_000_003)) / 1_000_003 < F.col("open")
    result = settled.withColumn("copies", F.col("copies") + last.cast("long"))
    for part in done:
        result = result.unionByName(part)
    return result.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: float = 3.0) -> DataFrame:
    """``documents``, each row repeated as often as the mix takes it (not at all for 0 copies).

    Rows with a null doc_id or source take part like all others.
    """
    copies = (
        copies_for_targets(documents.select("doc_id", "source", "text"), weights, most_copies)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"))
        .agg(F.sort_array(F.collect_list("copies"), asc=False).alias("_copies"))
    )
    # Rows that share id, source and size are served in turn.
    nth = F.row_number().over(Window.partitionBy("doc_id", "source", "_words").orderBy("text"))
    columns = [F.col(f"`{c}`") for c in documents.columns]
    return (
        documents.withColumn("_words", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
        .join(
            copies,
            F.col("doc_id").eqNullSafe(F.col("_id"))
            & F.col("source").eqNullSafe(F.col("_source"))
            & (F.col("_words") == F.col("_size")),
        )
        .withColumn("_nth", nth)
        .withColumn("_times", F.get("_copies", F.col("_nth") - 1))
        .where("_times > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*columns)
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return copies_for_targets(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
