"""Mix sources to target weights with exact quotas.

Documents of a source fall into blocks by a hash of their id, which is already
a random order. A source's target, in words, becomes a quota of blocks: whole
passes over the source, and of the last pass only as many blocks as are left,
the last of them in part. The quotas are then dealt to the output shards by a
tree: each node draws, for every source, how many of its blocks go to the left
half, as if blocks were drawn blindly without replacement (the multivariate
hypergeometric law), and hands the rest to the right. A leaf is a shard; it
takes the next blocks of every source, no two shards the same, and orders its
documents by a hash. All of it is built from Spark's own functions, and a rerun
gives the same mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.inputs import WORD_PATTERN, read_table
from roadstar.session import ensure_checkpoint_dir


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_passes: int) -> DataFrame:
    """(source, source_no, source_size, source_docs, target) from rows of source and size.

    Sources take the weights in turn, in code point order with null last, and
    share `share` times all words. A target stops at `max_passes` times its
    source; what is above goes to the others by weight until none is above.
    The windows run over one row per source.
    """
    by_name, by_fill = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("fill", "source_no")
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(turn, (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("most", (F.col("source_size") * max_passes).cast("double"))
               .withColumn("fill", F.col("most") / F.col("weight"))
               .withColumn("words", F.sum("source_size").over(everything) * F.lit(share)))
    # In order of how soon they are full: the words per weight if all sources before are full and no later one is.
    full = F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most")
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = sources.withColumn("level", (F.col("words") - full) / open_weight)
    met = F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "source_no", "level"))).over(everything)["level"]
    return level.withColumn("met", met).select(
        "source", "source_no", "source_size", "source_docs",
        F.least("most", F.coalesce(F.col("weight") * F.col("met"), F.col("most"))).alias("target"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of `drawn` blocks out of `total` are among the `marked` ones, by inversion at `uniform`.

    Weights are summed within ten standard deviations of the most likely
    count; what lies outside has a chance below 1e-20.
    """
    share = marked / F.greatest(total, F.lit(1))
    facts = F.struct(
        F.greatest(F.lit(0), drawn + marked - total).alias("low"), F.least(drawn, marked).alias("high"),
        F.floor((drawn + 1) * ((marked + 1) / (total + 2))).alias("mode"),
        (F.ceil(10 * F.sqrt(drawn * share * (1 - share))) + 10).alias("reach"))

    def next_weight(weight: Column, k: Column) -> Column:
        ways = (marked - k).cast("double") * (drawn - k)
        return weight * ways / ((k + 1).cast("double") * F.greatest(total - marked - drawn + k + 1, F.lit(1)))

    def draw(f: Column) -> Column:
        middle = F.least(F.greatest(f["mode"], f["low"]), f["high"])
        counts = F.sequence(F.greatest(f["low"], middle - f["reach"]), F.least(f["high"], middle + f["reach"]))
        return _let(counts, pick)

    def pick(counts: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(counts, start, lambda s, k: F.struct(
            next_weight(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")), lambda s: s["sum"])
        return _let(whole, lambda sum_: F.aggregate(
            counts, F.struct(F.lit(1.0).alias("weight"), (uniform * sum_).alias("left"), counts[0].alias("k")),
            lambda s, k: F.struct(next_weight(s["weight"], k).alias("weight"), (s["left"] - s["weight"]).alias("left"),
                                  F.when(s["left"] >= 0, k).otherwise(s["k"]).alias("k")), lambda s: s["k"]))

    return _let(facts, draw)


def _draw_left(quotas: Column, drawn: Column, node: Column, seed: int) -> Column:
    """Blocks of every source among `drawn` blocks taken blindly from all the quotas."""
    start = F.struct(F.aggregate(quotas, F.lit(0).cast("long"), lambda a, b: a + b).alias("total"),
                     drawn.alias("drawn"), F.array().cast("array<bigint>").alias("taken"))

    def step(s: Column, quota: Column) -> Column:
        bits = F.xxhash64(F.lit(seed), node, F.size(s["taken"]))
        uniform = F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))
        return _let(_hypergeometric(s["total"], quota, s["drawn"], uniform), lambda k: F.struct(
            (s["total"] - quota).alias("total"), (s["drawn"] - k).alias("drawn"),
            F.concat(s["taken"], F.array(k)).alias("taken")))

    return F.aggregate(quotas, start, step, lambda s: s["taken"])


def sum_before(rows: DataFrame, value: str, order: list[str], name: str, chunk_blocks: int = 4096) -> DataFrame:
    """`rows` with `name`: the sum of `value` over the source's rows before this one, by `order`, which ends in the block.

    Blocks are summed by chunks of neighbours first, so that a source of any
    size is sorted in pieces.
    """
    chunk = [*order[:-1], "chunk"]
    chunked = rows.withColumn("chunk", F.floor(F.col("block") / chunk_blocks))
    sums = chunked.groupBy("source_no", *chunk).agg(F.sum(value).alias("chunk_sum"))
    earlier = F.sum("chunk_sum").over(Window.partitionBy("source_no").orderBy(*chunk)) - F.col("chunk_sum")
    inside = F.sum(value).over(Window.partitionBy("source_no", *chunk).orderBy("block")) - F.col(value)
    return (chunked.withColumn("inside", inside)
            .join(sums.withColumn("earlier", earlier).drop("chunk_sum"), ["source_no", *chunk])
            .withColumn(name, F.col("earlier") + F.col("inside")).drop("chunk", "earlier", "inside"))


def deal_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source_no, shard_ends): after how many of its blocks, in order, a source passes from shard to shard.

    `quotas` has one row per source. The tree has a row for each node, with
    one number per source.
    """
    nodes = quotas.groupBy().agg(F.transform(F.array_sort(F.collect_list(F.struct("source_no", "quota"))),
                                             lambda s: s["quota"]).alias("quotas"),
                                 F.array_sort(F.collect_list("source_no")).alias("sources")) \
        .select(F.lit(0).alias("shard"), F.lit(shards).alias("width"), "quotas", "sources")
    width = shards
    while width > 1:
        half = F.floor(F.col("width") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        drawn = F.floor(total * half / F.col("width"))
        split = nodes.withColumn("half", half).withColumn(
            "left", F.explode(F.array(_draw_left(F.col("quotas"), drawn, F.struct("shard", "width"), seed))))
        left = F.struct(F.col("shard"), F.col("half").alias("width"), F.col("left").alias("quotas"))
        right = F.struct((F.col("shard") + F.col("half")).alias("shard"), (F.col("width") - F.col("half")).alias("width"),
                         F.zip_with("quotas", "left", lambda q, k: q - k).alias("quotas"))
        nodes = split.select("sources", F.explode(F.filter(F.array(left, right), lambda n: n["width"] > 0)).alias("node")) \
            .select("node.*", "sources")
        width = (width + 1) // 2
    shares = nodes.select("shard", F.explode(F.arrays_zip("sources", "quotas")).alias("s")) \
        .select("shard", F.col("s.sources").alias("source_no"), F.col("s.quotas").alias("blocks"))
    ends = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    return (shares.withColumn("end", ends).groupBy("source_no")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda s: s["end"]).alias("shard_ends")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_passes: int = 2,
                shards: int = 64, block_docs: int = 64, seed: int = 11) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, draws) for every row of `docs`.

    `size` counts the words of the text, none for null. `draws` lists when the
    mix takes the document: the pass, the output shard, the words, which are
    fewer than its size only for the one document at which a source reaches its
    target. `taken` is their sum. A source's taken words equal its target,
    rounded. Null is a source like any other; rows that repeat a doc_id are
    documents of their own. An empty table gives an empty mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
                        .cast("long").alias("size")).checkpoint()
    plan = (source_targets(sized, weights, share, max_passes)
            .withColumn("quota_words", F.round("target").cast("long"))
            .withColumn("block_count", F.ceil(F.col("source_docs") / F.lit(block_docs)))).checkpoint()
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("block_count"))
    placed = (sized.withColumnRenamed("source", "of_source")
              .join(plan, F.col("of_source").eqNullSafe(F.col("source"))).withColumn("block", block))

    blocks = (placed.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("quota_words").alias("quota_words"),
                                                       F.first("source_size").alias("source_size"))
              .checkpoint())
    wanted = F.least(F.col("words"), F.col("quota_words") - F.col("pass") * F.col("source_size") - F.col("before"))
    drawn = (sum_before(blocks.where("words > 0"), "words", ["block"], "before").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
             .withColumn("limit", wanted).where("limit > 0")
             .select("source_no", "block", "pass", "limit", F.lit(1).cast("long").alias("one")).checkpoint())
    drawn = sum_before(drawn, "one", ["pass", "block"], "turn").checkpoint()
    ends = deal_quotas(drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("quota")), shards, seed)
    shard = F.size(F.filter("shard_ends", lambda end: end <= F.col("turn")))
    draws = (drawn.join(ends, "source_no").withColumn("shard", shard).groupBy("source_no", "block")
             .agg(F.array_sort(F.collect_list(F.struct("pass", "shard", "limit"))).alias("block_draws")))

    in_block = Window.partitionBy("source_no", "block").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    words_before = F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    own = F.filter(F.transform(F.coalesce("block_draws", F.array()), lambda d: F.struct(
        d["pass"].alias("pass"), d["shard"].alias("shard"),
        F.least(F.col("size"), d["limit"] - F.col("words_before")).alias("words"))), lambda d: d["words"] > 0)
    return (placed.withColumn("words_before", words_before).join(draws, ["source_no", "block"], "left")
            .withColumn("draws", own)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"]).alias("taken"), "draws"))


def mixed_documents(docs: DataFrame, shards: int = 64, seed: int = 11, **targets) -> DataFrame:
    """The documents as the mix takes them, with their columns: whole texts, shard by shard, shuffled inside each.

    A document comes once for each pass that takes at least half of it. The
    rows of a doc_id that occurs more than once in a source are taken
    together, and so are those of a source without a doc_id.
    """
    mix = mix_sources(docs, shards=shards, seed=seed, **targets)
    draws = (mix.dropDuplicates(["doc_id", "source"]).select("doc_id", "source", "size", F.explode("draws").alias("draw"))
             .where("2 * draw.words >= size")
             .select(F.col("doc_id").alias("mix_doc_id"), F.col("source").alias("mix_source"), F.col("draw.shard").alias("mix_shard"),
                     F.xxhash64(F.lit(seed + 2), "doc_id", "draw.pass").alias("mix_place")))
    same = F.col("row.doc_id").eqNullSafe(F.col("mix_doc_id")) & F.col("row.source").eqNullSafe(F.col("mix_source"))
    # Whole rows travel as one column, so theirs may have any name.
    return (docs.select(F.struct("*").alias("row")).join(draws, same).repartition("mix_shard")
            .sortWithinPartitions("mix_shard", "mix_place").select("row.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the mix takes every document: weights 3, 1, 2 in turn, 150% of all words, no source more than twice."""
    return mix_sources(read_table(spark, source_dir, "documents"), weights=(3, 1, 2), share=1.5, max_passes=2).select(
        "doc_id", "size", "source_size", "target", "taken", F.col("draws.shard").alias("shards"))
