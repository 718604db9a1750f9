"""Turn reply trees into conversations in a chat template, and read them back.

Messages name the message they answer.  Self-joins double the distance that each message
sees towards its root, so a thread of n messages takes about log2(n) rounds.  Each leaf
ends one branch; the best branches of a tree are chosen by mean score, and the same
tables of distances, used from far to near, list every message on a chosen branch.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  A
control string inside a text gets a backslash after its ``<``, and one more if it has
some, so no text can end its turn and every text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duka.operators.durable import freeze

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _branches(nodes: DataFrame, keep: int) -> tuple[DataFrame, list[DataFrame]]:
    """The ``keep`` best leaves of each tree, and for k = 0, 1, ... each message's ancestor 2**k above it."""
    parents = nodes.select("tree", F.col("node").alias("up"), F.lit(True).alias("known"))
    step = nodes.join(parents, ["tree", "up"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), "score", F.lit(1).cast("bigint").alias("n")
    )
    steps, open_before = [freeze(step, "ancestors")], None
    while True:
        last = steps[-1]
        still_open = last.filter("up is not null").count()
        if still_open in (0, open_before):  # what never reaches a root is a loop
            break
        open_before = still_open
        above = last.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("n").alias("m"))
        joined = last.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"), (F.col("n") + F.coalesce("m", F.lit(0))).alias("n"),
        )
        steps.append(freeze(joined, "ancestors"))
    answered = steps[0].select("tree", F.col("up").alias("node")).dropna().distinct()
    leaves = steps[-1].filter("up is null").join(answered, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("n")), "node")
    return leaves.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= keep), steps


def format_reply_trees(messages: DataFrame, keep: int = 1) -> DataFrame:
    """One row per chosen branch: tree, branch, score, n_turns, formatted, loss.

    ``messages`` has tree, node, parent, role, text and score.  The best ``keep`` branches
    of each tree are numbered from 1 by mean score; ties go to the smaller leaf.  ``loss``
    is the mask of what a model learns to say, the assistant's texts: for each, the turn
    (from 0), and where its text starts in that turn and how long it is, in characters.

    A parent that is missing or null makes a message a root.  Null roles, texts and scores
    count as empty and 0.  Rows without tree or node, and replies in a loop, belong to no
    branch.  Of rows that repeat a node, the one with the smallest parent, role, text and
    score counts.
    """
    rows = messages.dropna(subset=["tree", "node"]).groupBy("tree", "node").agg(
        F.min(F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))).alias("m")
    ).select("tree", "node", "m.*")
    rows = freeze(rows, "messages")
    chosen, steps = _branches(rows.select("tree", "node", F.col("parent").alias("up"), "score"), keep)

    path = chosen.select("tree", "branch", (F.col("score") / F.col("n")).alias("branch_score"), "node", F.lit(0).cast("bigint").alias("from_leaf"))
    for k in range(len(steps) - 1, -1, -1):
        far = steps[k].filter("up is not null").select("tree", "node", "up")
        both = F.array(
            F.struct("node", "from_leaf"), F.struct(F.col("up").alias("node"), (F.col("from_leaf") + 2**k).alias("from_leaf"))
        )
        path = path.join(far, ["tree", "node"], "left").select(
            "tree", "branch", "branch_score", F.explode(F.filter(both, lambda x: x["node"].isNotNull())).alias("x")
        ).select("tree", "branch", "branch_score", "x.*")

    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    turn = F.struct(
        (-F.col("from_leaf")).alias("at"), F.concat(head, body, F.lit(END)).alias("turn"),
        (F.col("role") == "assistant").alias("learned"), F.char_length(head).alias("start"), F.char_length(body).alias("length"),
    )
    turns = path.join(rows.select("tree", "node", "role", "text"), ["tree", "node"]).groupBy("tree", "branch", "branch_score")
    listed = turns.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    masks = F.transform("turns", lambda t, i: F.struct(i.alias("turn"), t["start"].alias("start"), t["length"].alias("length"), t["learned"].alias("learned")))
    learned = F.transform(F.filter(masks, lambda m: m["learned"]), lambda m: F.struct(m["turn"], m["start"], m["length"]))
    return listed.select(
        "tree", "branch", F.col("branch_score").alias("score"), F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), learned.alias("loss"),
    )


def _written_turns(formatted: Column) -> Column:
    turns = F.split(formatted, r"<\|im_end\|>\n")
    return F.slice(turns, 1, F.size(turns) - 1)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    after = lambda t: F.substring(t, F.locate("\n", t) + F.lit(1), F.char_length(t))
    return F.transform(_written_turns(formatted), lambda t: F.struct(
        F.url_decode(F.replace(F.substring_index(t, "\n", 1), F.lit(START), F.lit(""))).alias("role"), unescape(after(t)).alias("text"),
    ))


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, restored, in order."""
    return F.transform(
        F.zip_with(F.transform(loss, lambda m: F.get(_written_turns(formatted), m["turn"])), loss, lambda t, m: F.struct(t.alias("t"), m.alias("m"))),
        lambda x: unescape(F.substring(x["t"], x["m"]["start"] + F.lit(1), x["m"]["length"])),
    )


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations stored by turn as reply trees with one branch: every row answers the one before it.

    Rows are ordered by turn, then role and text, so rows that repeat a turn all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order).cast("bigint"))
    return rows.select(F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and give digests of its turns and of what is learned from it."""
    done = format_reply_trees(threads(conversations))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = done.select(
        F.col("tree").alias("conv_id"), F.size(read_turns(F.col("formatted"))).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.array_join(read_learned(F.col("formatted"), F.col("loss")), "").alias("learned"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", "n_turns", "turns_sha256", F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
