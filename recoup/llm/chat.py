"""Conversations from reply trees, without leaving Spark's own functions.

Messages point to the message they answer. Self-joins that double their reach
each round follow all replies to their root, so a chain of a thousand replies
takes ten rounds. Each root-to-leaf path is one possible conversation; the best
paths of each tree are listed and formatted as text with a loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoup.llm.store import written

# A turn reads <s>[INST]role[/INST]text</s>. Inside roles and texts, a backslash
# parts the first character of such a control string from the rest, and
# backslashes are doubled.
OPEN, BODY, CLOSE = "<s>[INST]", "[/INST]", "</s>"
_CONTROL = r"([<\[])(?=/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree: ``tree``, ``leaf``,
    ``branch`` (1 is best), ``node`` and ``above``, the number of steps from the leaf
    up to the node. Paths rank by their mean score, ties by leaf.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null or
    unknown for roots) and ``score``. Replies that form a circle, and all that answers
    them, lead to no root and appear in no path.
    """
    nodes = messages.select("tree", "node", "parent", "score")
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    # Each node looks up 1, 2, 4 ... steps and adds up the scores it passes.
    climbed = written(
        nodes.join(known, ["tree", "parent"], "left").select(
            "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("score").alias("total"), F.lit(1).cast("long").alias("steps")
        ),
        "reply-climbs",
    )
    hops, waiting = [], -1
    while True:
        below = climbed.filter("up is not null")
        before, waiting = waiting, below.count()
        # Each round some node reaches its root, unless only circles are left.
        if waiting in (0, before):
            break
        hops.append(below.select("tree", "node", "up"))
        onward = climbed.select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("total").alias("more"), F.col("steps").alias("further"))
        longer = below.join(onward, ["tree", "up"]).select(
            "tree", "node", F.col("top").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("steps") + F.col("further")).alias("steps")
        )
        climbed = written(climbed.filter("up is null").unionByName(longer), "reply-climbs")

    answered = nodes.select("tree", F.col("parent").alias("node")).distinct()
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    paths = (
        climbed.filter("up is null")
        .join(answered, ["tree", "node"], "left_anti")
        .withColumn("branch", F.row_number().over(best))
        .filter(F.col("branch") <= branches)
        .select("tree", F.col("node").alias("leaf"), "branch", "node", F.lit(0).cast("long").alias("above"))
    )
    for place, hop in enumerate(hops):
        longer = paths.join(hop, ["tree", "node"]).select(
            "tree", "leaf", "branch", F.col("up").alias("node"), (F.col("above") + (1 << place)).alias("above")
        )
        paths = written(paths.unionByName(longer), "reply-paths")
    return paths


def format_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the ``branches`` best paths of each tree as one conversation each.

    ``messages`` is as for ``best_paths``, with ``role`` and ``text``. Null roles and
    texts count as empty, null scores as 0. Of messages that share an id in their tree,
    the first by parent, role, text and score counts; those without a tree or an id
    are left out. An empty table gives no rows.
    Returns ``tree``, ``leaf``, ``branch`` (1 is best), ``formatted`` and
    ``loss_spans``: start and length, in characters of ``formatted``, of each
    assistant text.
    """
    fields = F.struct(
        "parent",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    named = messages.filter("tree is not null and node is not null")
    known = written(named.groupBy("tree", "node").agg(F.min(fields).alias("first")).select("tree", "node", "first.*"), "messages")
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY))
    body = escape(F.col("text"))
    turns = (
        best_paths(known, branches)
        .join(known, ["tree", "node"])
        .select(
            "tree", "leaf", "branch", "above",
            F.concat(head, body, F.lit(CLOSE)).alias("turn"),
            F.length(head).alias("before"),
            F.when(F.col("role") == "assistant", F.length(body)).alias("loss"),
        )
    )
    listed = turns.groupBy("tree", "leaf", "branch").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn", "before", "loss"))).alias("turns")
    )
    # Walks the turns with the position reached so far.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "turns",
        start,
        lambda done, turn: F.struct(
            (done["at"] + F.length(turn["turn"])).alias("at"),
            F.when(turn["loss"].isNull(), done["spans"])
            .otherwise(
                F.concat(
                    done["spans"],
                    F.array(F.struct((done["at"] + turn["before"]).alias("start"), turn["loss"].alias("length"))),
                )
            )
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return listed.select(
        "tree", "leaf", "branch",
        F.array_join(F.transform("turns", lambda turn: turn["turn"]), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back: role and text of each."""
    turns = F.filter(F.split(formatted, CLOSE, -1), lambda part: part != "")
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape(F.substring_index(F.substr(turn, F.lit(len(OPEN) + 1)), BODY, 1)).alias("role"),
            unescape(F.substr(turn, F.locate(BODY, turn) + len(BODY))).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, read back."""
    return F.array_join(
        F.transform(spans, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"]))), ""
    )


def linear_messages(turns: DataFrame) -> DataFrame:
    """Reply trees of plain conversations (``conv_id``, ``turn``, ``role``, ``text``):
    each turn answers the one before it. Turns that share a number follow each
    other by role and text; turns without a number come first. Conversations
    without an id form one tree."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return turns.select(
        F.struct("conv_id").alias("tree"),
        node.alias("node"),
        F.when(node > 1, node - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
