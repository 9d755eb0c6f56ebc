"""Chat transcripts from reply trees.

Messages point to the message they answer. Iterative self-joins double the
known stretch of every path, so trees of depth n are resolved in log2(n)
joins. Each root-to-leaf path is a branch; branches are ranked by the mean
score of their messages, and the best ones become conversations.

The template writes every turn as ``[INST]role[/INST]text</s>``. A control
string inside a role or text gets a backslash after its first character
(``<\\/s>``), and one that already has backslashes gets one more, so the
text can always be read back. The output keeps the parts that carry the loss
(assistant texts) apart from the others. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.session import materialize

_CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
_ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _jumps(messages: DataFrame) -> DataFrame:
    """For every message its root and depth (root: 0), by pointer doubling.

    Paths double each round, so those still open after log2(messages) rounds run in circles and are left out.
    """
    step = materialize(
        messages.select("id", F.col("parent_id").alias("up"), F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"), F.coalesce("parent_id", "id").alias("root")),
        "reply-jumps",
    )
    for _ in range(step.count().bit_length() + 1):
        if step.where("up is not null").isEmpty():
            break
        above = step.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("root").alias("top"))
        step = materialize(
            step.join(above, "up", "left").select(
                "id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("top", "root").alias("root")
            ),
            "reply-jumps",
        )
    return step.where("up is null").select("id", "root", "depth")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, one row per path and message.

    ``messages``: id (unique), parent_id (null at a root; a missing parent makes
    a root), score (null counts as 0), role, text. Messages on a cycle, and
    answers to them, have no root and are left out.

    Returns root, rank (from 1; ties go to the smaller leaf id), depth, role, text.
    """
    ids = messages.select(F.col("id").alias("parent_id"))
    tree = materialize(
        messages.where("parent_id is null").unionByName(messages.join(ids, "parent_id", "left_semi").select(*messages.columns)).unionByName(
            messages.where("parent_id is not null").join(ids, "parent_id", "left_anti").select(*messages.columns).withColumn("parent_id", F.lit(None).cast(messages.schema["parent_id"].dataType))
        ),
        "reply-tree",
    )
    nodes = materialize(tree.join(_jumps(tree), "id"), "reply-nodes")
    answered = tree.where("parent_id is not null").groupBy("parent_id").agg(F.count("*").alias("n")).select(F.col("parent_id").alias("id"), "n")
    leaves = nodes.join(answered, "id", "left_anti").select(F.col("id").alias("leaf"), "root")
    forked = leaves.groupBy("root").agg(F.count("*").alias("n"), F.min("leaf").alias("leaf"))
    single = forked.where("n = 1").select("root", "leaf", F.lit(1).alias("rank"))
    # a tree with one leaf is one path as it stands; only forks need their paths listed
    plain = nodes.join(single, "root").select("root", "rank", "depth", "role", "text")
    many = materialize(leaves.join(forked.where("n > 1").select("root"), "root", "left_semi"), "reply-forks")
    if not many.limit(1).count():
        return plain
    walk = many.select("root", "leaf", F.col("leaf").alias("id"))
    paths = walk
    up = nodes.select("id", "parent_id")
    while True:
        walk = materialize(walk.join(up, "id").where("parent_id is not null").select("root", "leaf", F.col("parent_id").alias("id")), "reply-walk")
        if not walk.limit(1).count():
            break
        paths = paths.union(walk)
    listed = materialize(paths.join(nodes.drop("root"), "id"), "reply-paths")
    best = Window.partitionBy("root").orderBy(F.desc("mean"), "leaf")
    ranked = listed.groupBy("root", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    return plain.unionByName(listed.join(ranked.select("leaf", "rank"), "leaf").select("root", "rank", "depth", "role", "text"))


def format_conversations(paths: DataFrame) -> DataFrame:
    """One formatted text per path: root, rank and segments (text, in_loss), in order.

    Joined together the segments are the training text; the loss is taken over
    those with ``in_loss``: the escaped assistant texts. Null roles and texts are empty.
    """
    turns = F.array_sort(F.collect_list(F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))

    def parts(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit("[INST]"), escape(t["role"]), F.lit("[/INST]")).alias("text"), F.lit(False).alias("in_loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("in_loss")),
            F.struct(F.lit("</s>").alias("text"), F.lit(False).alias("in_loss")),
        )

    return paths.groupBy("root", "rank").agg(turns.alias("turns")).select("root", "rank", F.flatten(F.transform("turns", parts)).alias("segments"))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    turns = F.slice(F.split(formatted, "</s>"), 1, F.size(F.split(formatted, "</s>")) - 1)

    def turn(t: Column) -> Column:
        cut = F.instr(t, "[/INST]")
        return F.struct(unescape(t.substr(F.lit(7), cut - 7)).alias("role"), unescape(t.substr(cut + 7, F.length(t))).alias("text"))

    return F.transform(turns, turn)


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as messages that each answer the row before.

    Rows are taken in the order of turn; rows with the same turn in the order of role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1
    rows = materialize(conversations.select("conv_id", "role", "text", place.alias("place")), "conversation-turns")
    answers = F.when(F.col("place") > 0, F.struct("conv_id", (F.col("place") - 1).alias("place")))
    return rows.select(F.struct("conv_id", "place").alias("id"), answers.alias("parent_id"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and reads the result back: counts and digests of turns and of the loss text.

    One row per conv_id. Null texts and roles are empty; other columns are ignored.
    """
    out = materialize(
        format_conversations(best_paths(conversation_messages(conversations))).select(
            F.col("root.conv_id").alias("conv_id"), "segments", F.array_join("segments.text", "").alias("formatted")
        ),
        "formatted-conversations",
    )
    turns = F.col("turns")
    # each text by itself: the end of one and the start of the next could look like a control string
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    return (
        out.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), loss.alias("loss"))
        .select(
            "conv_id",
            F.size(turns).cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
