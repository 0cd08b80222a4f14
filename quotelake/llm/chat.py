"""Chat training texts from reply trees.

Messages that answer each other form trees.  Every path from a first message to
a last reply is one conversation.  Paths are listed by self-joins that double
their reach each time, so a thread of a thousand replies takes ten joins.  The
branches of a tree are ranked by the sum of their messages' scores.

Each conversation becomes one text in which ``<|im_start|>`` and ``<|im_end|>``
mark turns, with the spans that count for the training loss: the assistant's
words.  Inside a message, ``<|`` gets a backslash between its characters (and
``<\\|`` a second one, and so on), so no message can fake a mark and the escape
can be undone.  :func:`read_back` recovers the messages from the text alone.

A null text or role is empty and a null score is 0.  A message whose parent is
missing starts a tree.  Of messages with one id in a tree, the first by role and
text is used.  Replies that lead into a loop have no first message and are left
out, as are messages without a tree or an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.stored import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a first message to a last reply.

    Takes ``tree_id``, ``message_id`` and ``parent_id``; returns a row per path
    and message: ``tree_id``, ``leaf`` (the path's last message),
    ``message_id`` and ``distance`` to the leaf.
    """
    nodes = stored(messages.select("tree_id", "message_id", "parent_id"), "messages")
    parents = nodes.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = nodes.join(parents, ["tree_id", "message_id"], "left_anti")
    known = nodes.select("tree_id", F.col("message_id").alias("ancestor"))
    up = nodes.select("tree_id", "message_id", F.col("parent_id").alias("ancestor"))
    # jumps[k] leads from a message to the one 2**k steps up.
    jumps, most = [stored(up.join(known, ["tree_id", "ancestor"]), "jumps")], nodes.count()
    while not jumps[-1].isEmpty() and 1 << (len(jumps) - 1) <= most:
        first = jumps[-1].withColumnRenamed("ancestor", "between")
        second = jumps[-1].withColumnRenamed("message_id", "between")
        jumps.append(stored(first.join(second, ["tree_id", "between"]).select("tree_id", "message_id", "ancestor"), "jumps"))
    # Whoever has that many ancestors is in a loop.
    leaves = leaves.join(jumps[-1], ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("distance"))
    for k, jump in enumerate(jumps[:-1]):
        further = paths.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("ancestor").alias("message_id"), F.col("distance") + (1 << k)
        )
        paths = stored(paths.union(further), "paths")
    return paths


def format_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One text per branch of each reply tree, or per tree's ``branches`` best ones.

    Takes ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``.  Returns ``tree_id``, ``leaf``, ``score``, ``rank`` (from 1),
    ``formatted`` and ``loss_spans``: ``start`` and ``length`` in characters of
    the parts that count for the loss.
    """
    empty = F.lit("")
    details = F.struct(
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
        "parent_id",
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    usable = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
    single = usable.groupBy("tree_id", "message_id").agg(F.min(details).alias("m")).select("tree_id", "message_id", "m.*")
    single = stored(single, "replies")
    paths = reply_paths(single)

    ranking = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    scored = paths.join(single.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
    ranked = scored.groupBy("tree_id", "leaf").agg(F.sum("score").alias("score")).withColumn("rank", F.row_number().over(ranking))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
        paths = paths.join(ranked.select("tree_id", "leaf"), ["tree_id", "leaf"], "left_semi")

    # A role can hold anything, so it is written in a form without line breaks or marks.
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    turns = paths.join(single.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    turns = turns.withColumns({"head": head, "body": escape(F.col("text"))}).withColumn("turn", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    turns = turns.withColumn("span", span).groupBy("tree_id", "leaf").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("place"), "turn"))).alias("turns"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
    return turns.join(ranked, ["tree_id", "leaf"]).select(
        "tree_id", "leaf", "score", "rank", F.array_join("turns.turn", "").alias("formatted"), "loss_spans"
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``), each turn answering the one before.

    Rows of one turn follow each other by role and text; rows without a turn
    come last.  Returns what :func:`format_trees` does, with ``tree_id`` as ``conv_id``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    place = F.row_number().over(order).cast("long")
    messages = conversations.withColumn("message_id", place).select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        (F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
    return format_trees(messages).withColumnRenamed("tree_id", "conv_id")


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (``role``, ``text``), read from ``formatted``, and ``loss_text``, the unescaped text of ``loss_spans``."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    parts = F.split("formatted", r"<\|im_start\|>")
    parts = F.slice(parts, F.lit(2), F.size(parts) - 1)
    cut = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s.start + 1).cast("int"), s.length.cast("int"))))
    return formatted.withColumns({"turns": F.transform(parts, turn), "loss_text": F.array_join(cut, "")})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and summarise what can be read back from the result.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (of each role and text, both
    followed by a line break), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_back(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
