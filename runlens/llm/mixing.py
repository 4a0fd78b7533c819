"""Mix sources into a training order with tempered weights.

A source with share p of all tokens gets a weight in proportion to p to the
power of an exponent between 0 (all sources alike) and 1 (as they are).  The
exponent is bisected until the mix has a wanted entropy, or is as even as a limit
on repetition allows.  Each source then runs through its documents in a new
random order per epoch, until its share of the token budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runlens.session import scratch_path, store_table

MAX_REPETITION = 2.0
BLOCK_DOCUMENTS = 1000  # mean size of the blocks in which a source is cut to its budget
SEED = 42

_PASSES, _POINTS = 6, 32


def count_tokens(text: Column) -> Column:
    """Words of a text: runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _place(id_column: Column, epoch: Column, seed: int) -> Column:
    """A document's place in its source's order for one epoch, from 0 to 1."""
    mixed = F.xxhash64(F.lit(seed), epoch.cast("int"), id_column.cast("string"))
    return F.shiftrightunsigned(mixed, 11) / F.lit(float(1 << 53))


def temper(sources: DataFrame, target_entropy: float | None = None,
           max_repetition: float = MAX_REPETITION) -> float:
    """The exponent for token shares in column ``share``.

    With ``target_entropy`` (in nats), the mix gets that entropy or the nearest
    possible.  Otherwise it is the most even mix in which no source is repeated
    more than ``max_repetition`` times as often as another.  Only sums over the
    sources reach the driver: a pass tries 31 exponents, which is five halvings.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / _POINTS for i in range(1, _POINTS)]
        share, exponent = F.col("share"), F.col("exponent")
        power = F.pow(share, exponent)
        total = F.sum(power)
        rows = (sources.where("share > 0").select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
                .groupBy("exponent")
                .agg((F.log(total) - F.sum(power * exponent * F.log(share)) / total).alias("entropy"),
                     (F.max(power / share) / F.min(power / share)).alias("repetition"))
                .collect())
        # Both fall as the exponent grows.
        above = [r.exponent for r in rows if (r.repetition > max_repetition if target_entropy is None
                                              else r.entropy > target_entropy)]
        low = max(above, default=low)
        high = min((e for e in tried if e > low), default=high)
    return high


def mix_sources(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", target_entropy: float | None = None,
                max_repetition: float = MAX_REPETITION, budget_tokens: int | None = None,
                seed: int = SEED) -> DataFrame:
    """The mix as documents to read in the order of ``mix_position``.

    Returns the documents' columns, ``mix_epoch`` (how often the document came
    before) and ``mix_position`` (0 to 1), which replace columns of these names.
    In every stretch of the order, the sources' tokens stand in proportion to their
    weights.  Without ``budget_tokens``, the budget is the smallest that uses every
    document at least once; a smaller one leaves documents out.  A source ends with
    the document that reaches its budget.

    A null source is a source of its own.  Sources without a single token are read
    once.  Rows that repeat an id, or have none, stand at the same place.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    sizes = store_table(spark, documents.select(
        F.col(id_column).cast("string").alias("id"), source.alias("mix_source"),
        count_tokens(F.col(text_column)).alias("tokens")), scratch_path(spark, "token-counts"))
    per_source = sizes.groupBy("mix_source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    corpus = per_source.agg(F.sum("tokens")).first()[0] or 0
    sources = store_table(spark, per_source.withColumn("share", F.col("tokens") / F.lit(max(1, corpus))),
                          scratch_path(spark, "source-shares"))
    exponent = temper(sources, target_entropy, max_repetition)
    power = F.pow("share", F.lit(exponent))
    sums = sources.where("share > 0").agg(F.sum(power), F.min(power / F.col("share"))).first()
    # A source is read (weight * budget / its tokens) times.
    scale = 1 / sums[1] if budget_tokens is None and sums[1] else (budget_tokens or 0) / max(1, corpus) / (sums[0] or 1)
    plan = (sources.withColumn("epochs", F.when(F.col("share") > 0, F.round(power / F.col("share") * scale, 9))
                               .otherwise(1.0))
            .withColumn("blocks", F.ceil(F.col("documents") / BLOCK_DOCUMENTS))
            .withColumn("whole", F.floor("epochs"))
            .withColumn("rest", (F.col("epochs") - F.col("whole")) * F.col("tokens")))
    plan = store_table(spark, plan.join(_last_places(sizes, plan, seed), "mix_source", "left")
                       .select("mix_source", "epochs", "whole", "last_place"), scratch_path(spark, "mix-plan"))

    new = ("mix_epoch", "mix_position")
    columns = [c for c in documents.columns if c not in new]
    rows = documents.select(F.struct(*columns).alias("row"), F.col(id_column).alias("id"), source.alias("mix_source"))
    place = _place(F.col("id"), F.col("mix_epoch"), seed)
    return (rows.join(plan, "mix_source")
            .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("whole").cast("int"))))
            .withColumn("place", place)
            .where((F.col("mix_epoch") < F.col("whole")) | (F.col("place") <= F.col("last_place")))
            .select("row.*", "mix_epoch", F.least(F.lit(1.0), (F.col("mix_epoch") + F.col("place")) / F.col("epochs"))
                    .alias("mix_position")))


def _last_places(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Where each source's unfinished last epoch ends.

    Token sums of whole blocks show in which block the budget runs out; only that
    block's documents are then put in order.
    """
    begun = plan.where("rest > 0").select("mix_source", "whole", "blocks", "rest")
    placed = (sizes.join(begun, "mix_source")
              .withColumn("place", _place(F.col("id"), F.col("whole"), seed))
              .withColumn("block", F.floor(F.col("place") * F.col("blocks"))))
    before = F.sum("tokens").over(Window.partitionBy("mix_source").orderBy("block")) - F.col("tokens")
    last_blocks = (placed.groupBy("mix_source", "block").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
                   .withColumn("before", before)
                   .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
                   .select("mix_source", "block", "before"))
    within = Window.partitionBy("mix_source", "block").orderBy("place", "id")
    running = F.col("before") + F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    return (placed.join(last_blocks, ["mix_source", "block"]).withColumn("running", running)
            .where("running < rest").groupBy("mix_source").agg(F.max("place").alias("last_place")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which to read the documents table, as ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(spark, documents).select("doc_id", "source", "mix_epoch", "mix_position")
