"""Mixing sources of text to target weights.

Each source's words form one stream, which is cut into blocks of fixed length.
The mix is a row of slots for blocks.  How many slots a source gets follows from
its target; in which output shard they lie is a multinomial draw given these
totals.  A source's slots take its blocks in the order of a pseudorandom
permutation, so that no block comes up again before all others have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.running import running_total
from tidewater.session import checkpoint_root

#: Words of a block, slots of an output shard, and how often a word may be taken.
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 13
MOST_TIMES = 3

#: Weights of the sources, in turn.
WEIGHTS = (1, 2, 3)

#: A word, and a character between words.
WORD, GAP = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]"

_ROUNDS = 24


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size - 1``, chosen by ``key``,
    puts ``index``.

    In every round each place is paired with its mirror image around a random
    point, and a coin of the pair decides whether the two swap.
    """
    def swap(x: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, step), size) - x, size)
        return F.when(F.xxhash64(*key, step, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, most_times: int = MOST_TIMES) -> DataFrame:
    """The number of words that the mix should take from each source.

    ``sizes`` has source and size of every document.  Sources weigh as ``WEIGHTS``
    says, by code point with null last, and share the words of all.  None gives more
    than ``most_times`` its size; what it can't give is shared by the others.
    Returns source, source_size and target.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row per source.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    found = found.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int")))
    most = F.col("source_size") * most_times
    by_need = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    given = F.coalesce(F.sum(most).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # A source's level is what each unit of weight gets if all before it give
    # their most.  It rises while sources give their most, and then falls.
    found = found.withColumn("level", (F.sum("source_size").over(every) - given) / rest)
    target = F.least(most.cast("double"), F.col("weight") * F.max("level").over(every))
    return found.select("source", "source_size", target.alias("target"))


def mix(sizes: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
        most_times: int = MOST_TIMES) -> DataFrame:
    """What the mix takes from each document of ``sizes`` (doc_id, source, size).

    Returns one row for each part of a document in each slot: the output shard, the
    place in it, the doc_id, the turn of its source's blocks (from 0), the first
    word and the number of words.  The same input gives the same mix.  Documents
    without an id or a word are never taken; a null source is one like any other.  Rows
    that share a doc_id are one document, with the size of the largest.
    """
    sizes = sizes.where("doc_id is not null and size > 0").groupBy("doc_id").agg(
        F.max(F.struct("size", "source")).alias("most")).select("doc_id", "most.source", "most.size")
    n_blocks = F.ceil(F.col("source_size") / block_words)
    plan = source_targets(sizes, most_times).where("source_size > 0").withColumn("n_blocks", n_blocks).withColumn(
        "slots", F.least(most_times * F.col("n_blocks"), F.greatest(F.lit(1), F.round(
            F.col("target") / F.col("source_size") * F.col("n_blocks")).cast("long"))))
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("first", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).withColumn(
        "all_slots", F.sum("slots").over(Window.partitionBy()))
    # A source's slots are made in runs, so that a large source is not one task's.
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / shard_slots))))
    runs = runs.repartition(int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "run")
    begin = F.col("run") * shard_slots
    slots = runs.withColumn("slot", F.explode(F.sequence(begin, F.least(begin + shard_slots, F.col("slots")) - 1)))
    place = permuted(F.col("first") + F.col("slot"), F.col("all_slots"), F.lit("place"))
    slots = slots.select(
        "source", F.floor(F.col("slot") / F.col("n_blocks")).cast("int").alias("turn"), place.alias("place"),
        permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), F.lit("block"), F.col("source")).alias("block"))

    words = running_total(sizes, ["source"], ["doc_id", "size"], "size", "before")
    last = F.floor((F.col("before") + F.col("size") - 1) / block_words)
    parts = words.withColumn("block", F.explode(F.sequence(F.floor(F.col("before") / block_words), last)))
    start = F.greatest(F.lit(0), F.col("block") * block_words - F.col("before"))
    end = F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("before"))
    parts = parts.select(F.col("source").alias("of"), F.col("block").alias("at"), "doc_id", start.alias("first_word"),
                         (end - start).alias("n_words"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    return slots.join(parts.hint("merge"), same).select(
        F.floor(F.col("place") / shard_slots).alias("shard"), (F.col("place") % shard_slots).alias("place"),
        "doc_id", "turn", "first_word", "n_words")


def text_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (number of words) of ``docs``; a null text has none."""
    size = F.regexp_count("text", F.lit(WORD))
    return docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"))


def words_taken(sizes: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and the words that the mix takes from
    each document, repeats counted: in all, and by output shard (null if none).
    Rows that share a doc_id all show what the mix takes from it."""
    by_shard = mix(sizes).groupBy(F.col("doc_id").alias("of"), "shard").agg(F.sum("n_words").alias("n_words"))
    taken = by_shard.groupBy("of").agg(
        F.sum("n_words").alias("taken"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("shard", "n_words")))).alias("taken_by_shard"))
    targets = source_targets(sizes).withColumnRenamed("source", "from")
    found = sizes.join(taken, F.col("doc_id") == F.col("of"), "left")
    return found.join(targets, F.col("source").eqNullSafe(F.col("from"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        "taken_by_shard")


def mixed_texts(docs: DataFrame, block_words: int = 1024) -> DataFrame:
    """``docs`` (with doc_id, text and source) as the mix takes them.

    A document comes up once for each turn that takes any of its words, with the
    passages taken then, in order.  They are cut from the text as it stands, each with
    the white space behind it.  All other columns are repeated.  Rows without a doc_id or
    a word are never taken; rows that share a doc_id are each taken as often as the
    other.  The rows are in the order of the mix, by the first shard and place of their
    words.
    """
    checkpoint_root(docs.sparkSession)
    parts = mix(text_sizes(docs.where("doc_id is not null")).checkpoint(), block_words)
    turns = parts.groupBy(F.col("doc_id").alias("__of"), F.col("turn").alias("__turn")).agg(
        F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("__parts"),
        F.sum("n_words").alias("__taken"), F.min(F.struct("shard", "place")).alias("__at"))
    found = docs.join(turns, F.col("doc_id") == F.col("__of")).orderBy("__at", "__of", "__turn")
    # Every word with the white space behind it, and the first with that before it: together, the text.
    words = F.regexp_extract_all("text", F.lit(f"((?:^{GAP}*)?{WORD}{GAP}*)"))
    found = found.withColumn("__words", F.when(F.col("__taken") < F.regexp_count("text", F.lit(WORD)), words))
    text = F.array_join(F.flatten(F.transform("__parts", lambda p: F.slice(
        "__words", (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))), "")
    return found.withColumn("text", F.coalesce(text, "text")).select(docs.columns)
