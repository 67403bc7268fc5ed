"""Chat text from reply trees.

Messages answer each other and form trees.  Each way from a tree's first
message to one without answers is a branch; branches are ranked by the sum of
their messages' scores, and the best become conversations.

Trees are walked by joining messages to the message 1, 2, 4, 8, ... steps above
them, so the number of joins grows with the logarithm of the depth.

A conversation is one text.  Each turn is written as

    ### role: text</turn>

and control strings inside texts are escaped with backslashes, so the turns
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
TRAINED_ROLE = "assistant"


def _replaced(text: Column, *changes: tuple[str, str]) -> Column:
    for old, new in changes:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escaped(text: Column) -> Column:
    """``text`` without control strings: no ``###`` and no ``</turn>``."""
    return _replaced(text, ("\\", "\\-"), ("</turn>", "<\\/turn>"), ("##", "#\\#"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return _replaced(text, ("\\#", "#"), ("\\/", "/"), ("\\-", "\\"))


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), where each
    turn answers the one before.  Equal turns are ordered by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        "conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def best_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The messages on the ``keep`` best branches of each conversation.

    ``messages`` has conv_id, message_id (unique in its conversation),
    parent_id and score.  A message whose parent is null or missing starts a
    tree.  A null score counts as 0; ties go to the smaller last message.
    Messages in a circle of replies are left out.  Returns conv_id, leaf_id
    (last message), message_id and steps (from the last message up).
    """
    nodes = messages.where("message_id is not null").select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("conv_id", F.col("message_id").alias("parent_id"))
    above = (
        nodes.join(parents.withColumn("known", F.lit(True)), ["conv_id", "parent_id"], "left")
        .select("conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), "score")
        .checkpoint()
    )
    leaves = above.select("conv_id", "message_id").join(
        above.where("up is not null").select("conv_id", F.col("up").alias("message_id")), ["conv_id", "message_id"], "left_anti"
    )
    total, jumps = above.count(), []
    # ``up`` is 2^k steps above a message, ``score`` the sum over those steps.
    while 2 ** len(jumps) <= 2 * total and not above.where("up is not null").isEmpty():
        jumps.append(above.where("up is not null").select("conv_id", "message_id", "up"))
        higher = above.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        above = (
            above.where("up is not null")
            .join(higher, ["conv_id", "up"])
            .select("conv_id", "message_id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"))
            .union(above.where("up is null"))
            .checkpoint()
        )
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "message_id"))
    chosen = leaves.join(above.where("up is null"), ["conv_id", "message_id"]).withColumn("rank", rank).where(F.col("rank") <= keep)
    found = chosen.select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("steps"))
    for k in reversed(range(len(jumps))):
        further = found.join(jumps[k], ["conv_id", "message_id"]).select(
            "conv_id", "leaf_id", F.col("up").alias("message_id"), F.col("steps") + 2**k
        )
        found = found.union(further).checkpoint()
    return found


def format_chats(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Write the best branches of each conversation as chat text.

    ``messages`` has conv_id, message_id, parent_id, role, text and score.
    Null roles and texts count as empty.  Returns conv_id, leaf_id, chat (the
    text) and loss (start, from 0, and length of what a model is trained to
    write: the escaped text of each assistant turn).
    """
    messages = messages.where("conv_id is not null")
    turns = best_branches(messages, keep).join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    turns = turns.select(
        "conv_id", "leaf_id", "steps", (role == TRAINED_ROLE).alias("trained"), F.length(text).alias("size"),
        F.concat(F.lit(OPEN), _replaced(escaped(role), (":", "\\;")), F.lit(": "), text, F.lit(CLOSE)).alias("piece"),
    )
    so_far = Window.partitionBy("conv_id", "leaf_id").orderBy(F.desc("steps"))
    end = F.sum(F.length("piece")).over(so_far)
    turns = turns.withColumn("start", end - F.lit(len(CLOSE)) - F.col("size"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", "size", "trained", "piece")))
    return turns.groupBy("conv_id", "leaf_id").agg(sorted_turns.alias("turns")).select(
        "conv_id", "leaf_id", F.array_join("turns.piece", "").alias("chat"),
        F.expr("transform(filter(turns, t -> t.trained), t -> struct(t.start, t.size as length))").alias("loss"),
    )


def read_turns(chat: Column | str) -> Column:
    """The turns of a chat text: an array of (role, text)."""
    chat = F.col(chat) if isinstance(chat, str) else chat
    pieces = F.split(chat, CLOSE)

    def turn(piece: Column) -> Column:
        at = F.instr(piece, F.lit(":"))
        role = F.substring(piece, F.lit(len(OPEN) + 1), at - len(OPEN) - 1)
        return F.struct(
            unescaped(_replaced(role, ("\\;", ":"))).alias("role"),
            unescaped(F.substring(piece, at + 2, F.length(piece))).alias("text"),
        )

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_trained(chat: Column | str, loss: Column | str) -> Column:
    """The texts under the loss spans of a chat text, in order."""
    chat, loss = (F.col(c) if isinstance(c, str) else c for c in (chat, loss))
    return F.transform(loss, lambda s: unescaped(F.substring(chat, s["start"].cast("int") + 1, s["length"].cast("int"))))
