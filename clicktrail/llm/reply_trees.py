"""Chat training texts from trees of replies.

A tree's messages name the message that they answer. Every way from a message
that answers nothing down to one without answers is a *branch*; the best
branches of a tree become one conversation each.

Branches can be long, so a tree is not walked one reply at a time. A self-join
of the links to parents gives the links to grandparents, a self-join of those
gives links over four levels, and so on: a tree of depth d needs about log2(d)
joins. With these links every leaf finds its score and its messages in as many
steps. All of this moves ids only; the texts are shuffled once.

A conversation is written as

    <|user|>text of the turn</s><|assistant|>text of the turn</s>

Inside roles and texts a backslash stands before every backslash and within
every string that this or another common template reads as a mark (``<\\|``,
``<\\/s>``, ``[\\INST]``), so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.store import written
from clicktrail.operators.clean import checked_broadcast

END = "</s>"
LEARNED = ("assistant",)  # roles whose texts a model learns to write
CROWDED = 100_000  # messages from which a tree's texts are spread over several tasks
MAX_BROADCAST = 1_000_000  # crowded trees

# The first character of a mark, where the rest of it follows.
_MARK_START = r"(<(?=\||/?s>)|\[(?=/?INST\])|\|(?=>))"


def escaped(text: Column) -> Column:
    """``text`` without marks, reversibly; NULL is empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _MARK_START, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def turns(conversation: Column) -> Column:
    """The turns of a written conversation, as an array of role and text."""
    parts = F.filter(F.split(conversation, END), lambda part: part != "")
    return F.transform(
        F.transform(parts, lambda part: F.split(part, r"\|>")),
        lambda part: F.struct(unescaped(F.substring(part[0], 3, 1 << 30)).alias("role"), unescaped(part[1]).alias("text")),
    )


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescaped(p["text"])), "")


def _links(nodes: DataFrame) -> list[DataFrame]:
    """Links over 1, 2, 4, ... levels: tree, node, its ancestor ``up`` and ``gain``, the scores above node up to there."""
    heads = nodes.select("tree", F.col("node").alias("up"), F.col("score").alias("gain"))
    links = [written(nodes.join(heads, ["tree", "up"]).select("tree", "node", "up", "gain"), "reply-links")]
    # Messages that answer each other in a circle never run out of links; no branch has more links than there are.
    for _ in range(links[0].count().bit_length()):
        near = links[-1]
        far = near.select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("gain").alias("more"))
        joined = near.join(far, ["tree", "up"]).select("tree", "node", F.col("top").alias("up"), (F.col("gain") + F.col("more")).alias("gain"))
        longer = written(joined, "reply-links")
        if longer.isEmpty():
            break
        links.append(longer)
    return links


def _best_leaves(nodes: DataFrame, links: list[DataFrame], branches: int) -> DataFrame:
    """The last message of every chosen branch, with the branch's score and its rank in the tree."""
    answered = links[0].select("tree", F.col("up").alias("node")).distinct()
    walk = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", "score")
    for link in reversed(links):
        walk = walk.join(link, ["tree", "node"], "left").select(
            "tree", "leaf", F.coalesce("up", "node").alias("node"), (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score")
        )
    ended = walk.join(links[0], ["tree", "node"], "left_anti")  # all but those that lead into a circle
    best = Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf")
    ranked = ended.select("tree", "leaf", "score", F.row_number().over(best).alias("rank"))
    return ranked.filter(F.col("rank") <= branches)


def _steps(leaves: DataFrame, links: list[DataFrame]) -> DataFrame:
    """Every message of the branches that end at ``leaves``, and how far above the leaf it stands."""
    steps = leaves.select("*", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("back"))
    for k, link in reversed(list(enumerate(links))):
        own = F.struct("node", "back")
        over = F.struct(F.col("up").alias("node"), (F.col("back") + (1 << k)).alias("back"))
        both = F.filter(F.array(own, over), lambda s: s["node"].isNotNull())
        steps = steps.join(link.select("tree", "node", "up"), ["tree", "node"], "left").select(
            *leaves.columns, F.explode(both).alias("s")
        ).select(*leaves.columns, "s.node", "s.back")
    return steps


def _written_out(messages: DataFrame, steps: DataFrame, learned: tuple[str, ...], together: bool) -> DataFrame:
    """The branches as conversations. Texts meet their branches by grouping; ``together``
    keeps a tree in one task, so that one shuffle serves both groupings."""
    place, turn = F.struct("leaf", "score", "rank", "back"), F.struct("role", "text")
    rows = messages.select("tree", "node", turn.alias("turn")).unionByName(
        steps.select("tree", "node", place.alias("place")), allowMissingColumns=True
    )
    if together:
        rows = rows.repartition("tree")
    met = rows.groupBy("tree", "node").agg(F.max("turn").alias("turn"), F.collect_list("place").alias("places"))
    placed = met.select("tree", "turn", F.explode("places").alias("p"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("p.back")).alias("at"), "turn.role", "turn.text")))
    branches = placed.groupBy("tree", "p.leaf", "p.score", "p.rank").agg(ordered.alias("turns"))

    def pieces(t: Column) -> Column:
        piece = lambda text, mask: F.struct(text.alias("text"), mask.alias("learned"))
        return F.array(
            piece(F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>")), F.lit(False)),
            piece(escaped(t["text"]), F.coalesce(t["role"].isin(*learned), F.lit(False))),
            piece(F.lit(END), F.lit(False)),
        )

    written_out = branches.withColumn("pieces", F.flatten(F.transform("turns", pieces)))
    return written_out.select(
        F.col("tree").alias("tree_id"),
        F.col("leaf").alias("last_message_id"),
        "rank",
        F.col("score").alias("branch_score"),
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("conversation"),
        "pieces",
    )


def format_branches(messages: DataFrame, branches: int = 1, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """The best ``branches`` of every tree, each as one conversation.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. A
    branch's score is the sum over its messages; equal branches are ranked by
    their last message. Returns tree_id, last_message_id, rank, branch_score,
    conversation, and pieces: the conversation in parts, each with a flag that
    says whether a model learns from it.

    Odd rows: a NULL role or text is empty, a NULL score is 0. A message whose
    parent is not in the tree answers nothing. Rows that share tree and id are
    one message: the one with the greatest parent, and the greatest role and
    text. Rows without tree or id have no place in a tree and are left out, and
    so are messages that answer each other in a circle, with all below them.
    Other columns are left out. A conversation of any length becomes one text,
    which has to fit into a task's memory.
    """
    named = messages.filter(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
    ids = named.select(
        F.col("tree_id").alias("tree"), F.col("message_id").alias("node"), F.col("parent_id").alias("up"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    )
    nodes = written(ids.groupBy("tree", "node").agg(F.max("up").alias("up"), F.max("score").alias("score")), "reply-nodes")
    links = _links(nodes)
    steps = _steps(_best_leaves(nodes, links, branches), links)
    texts = named.select(F.col("tree_id").alias("tree"), F.col("message_id").alias("node"), "role", "text")
    crowded = nodes.groupBy("tree").count().filter(F.col("count") >= CROWDED).select("tree")
    n_crowded = crowded.count()
    if not n_crowded:
        return _written_out(texts, steps, learned, together=True)
    crowded = checked_broadcast(crowded, MAX_BROADCAST, n_crowded)
    kept = [
        _written_out(texts.join(crowded, "tree", how), steps.join(crowded, "tree", how), learned, together)
        for how, together in (("left_anti", True), ("left_semi", False))
    ]
    return kept[0].unionByName(kept[1])
