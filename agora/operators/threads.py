"""Reply threads: roots, depths, ancestors, loops and display order.

Replies form a forest through ``parent_id`` that the data may break (a
parent that does not exist) or bend into loops (a reply that is its own
parent, two replies pointing at each other).  Following parent links one
step per job would take as many Spark jobs as the deepest thread, so chains
are resolved by *pointer doubling*: every unresolved reply keeps a pointer
to a reply further up and the number of links to it, and each round replaces
the pointer by the pointer's pointer.  A chain of length L resolves in about
log2(L) rounds, each one join of the unresolved replies with the state of
all replies.  Each round writes the replies it moved, and no others, to the
shared checkpoint folder, so no round is computed again by a later one.

A round that resolves nothing ends the loop: a reply ``L`` links below its
root or break has replies at every smaller distance on its chain, so while
any such reply is pending some reply resolves every round.  What stays
pending runs into a loop; those replies are handled apart, and they are few
in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ranking import number_rows
from agora.sources.work import cut_lineage

ROOT, BROKEN, PENDING, LOOP = "root", "broken", "pending", "loop"


def _links(replies: DataFrame) -> DataFrame:
    """``(id, parent_id, parent_known)`` for distinct reply ids."""
    ids = replies.select(F.col("id").alias("_pid")).distinct()
    links = replies.select("id", "parent_id")
    # Top-level replies skip the join: shuffled on their NULL parent they
    # would all land in one partition.
    tops = links.where(F.col("parent_id").isNull()).withColumn("parent_known", F.lit(False))
    below = links.where(F.col("parent_id").isNotNull()).join(ids, F.col("parent_id") == F.col("_pid"), "left")
    return below.select("id", "parent_id", F.col("_pid").isNotNull().alias("parent_known")).unionByName(tops)


def resolve_chains(replies: DataFrame, with_path: bool = False, known: DataFrame | None = None) -> DataFrame:
    """Follow parent links from every reply to the end of its chain.

    Returns ``(id, state, root_id, hops[, path])``: ``state`` is ``root``
    when the chain reaches a top-level reply (``root_id`` is that reply and
    ``hops`` its depth), ``broken`` when it reaches a parent id matching no
    reply (``hops`` counts the links to the last existing reply), and
    ``loop`` when it never ends.  ``path`` lists the replies from the reply
    itself up to the end of its chain (NULL for ``loop``).

    ``known`` optionally supplies replies already resolved in an earlier run
    (same columns, state ``root`` or ``broken``); they are not walked again.
    """
    links = _links(replies)
    trail = (lambda c: c) if with_path else (lambda c: F.lit(None).cast("array<bigint>"))
    state = links.select(
        "id",
        F.when(F.col("parent_id").isNull(), F.lit(ROOT))
        .when(~F.col("parent_known"), F.lit(BROKEN))
        .otherwise(F.lit(PENDING))
        .alias("state"),
        F.when(F.col("parent_id").isNull(), F.col("id")).alias("root_id"),
        F.when(F.col("parent_known"), F.col("parent_id")).alias("ptr"),
        F.when(F.col("parent_known"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("hops"),
        trail(F.array(F.col("id"))).alias("trail"),
    )
    if known is not None:
        k = known.select(
            "id", "state", "root_id", F.lit(None).cast("bigint").alias("ptr"), "hops",
            (F.col("path") if with_path else F.lit(None).cast("array<bigint>")).alias("trail"),
        )
        state = state.join(k.select("id"), "id", "left_anti").unionByName(k)
    state = cut_lineage(state)
    settled, pending = state.where(F.col("state") != PENDING), state.where(F.col("state") == PENDING)
    left = pending.count()
    while left:
        step = pending.alias("p").join(settled.unionByName(pending).alias("t"), F.col("p.ptr") == F.col("t.id"))
        done = F.col("t.state") != PENDING
        stepped = step.select(
            F.col("p.id").alias("id"),
            F.col("t.state").alias("state"),
            F.when(done, F.col("t.root_id")).alias("root_id"),
            F.when(done, F.lit(None).cast("bigint")).otherwise(F.col("t.ptr")).alias("ptr"),
            (F.col("p.hops") + F.col("t.hops")).alias("hops"),
            trail(F.concat(F.col("p.trail"), F.col("t.trail"))).alias("trail"),
        )
        # Settled replies stay where an earlier round wrote them.
        moved = cut_lineage(stepped)
        settled = settled.unionByName(moved.where(F.col("state") != PENDING))
        pending = moved.where(F.col("state") == PENDING)
        still = pending.count()
        if still == left:
            break
        left = still
    out = settled.unionByName(pending).select(
        "id",
        F.when(F.col("state") == PENDING, F.lit(LOOP)).otherwise(F.col("state")).alias("state"),
        F.when(F.col("state") == ROOT, F.col("root_id")).alias("root_id"),
        F.when(F.col("state") != PENDING, F.col("hops")).alias("hops"),
        *([F.when(F.col("state") != PENDING, F.col("trail")).alias("path")] if with_path else []),
    )
    return out


def reply_roots(replies: DataFrame) -> DataFrame:
    """``(id, root_id, depth)``; NULLs for broken or looping chains."""
    r = resolve_chains(replies)
    return r.select(
        "id", "root_id", F.when(F.col("state") == ROOT, F.col("hops")).cast("bigint").alias("depth")
    )


def reply_thread_sizes(replies: DataFrame) -> DataFrame:
    """Per top-level reply: its question, replies in its thread (itself
    included) and the deepest level below it."""
    roots = reply_roots(replies).where(F.col("root_id").isNotNull())
    sizes = roots.groupBy("root_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_replies"), F.max("depth").cast("bigint").alias("max_depth")
    )
    heads = replies.where(F.col("parent_id").isNull()).select(F.col("id").alias("root_id"), "question_id")
    return heads.join(sizes, "root_id").select("root_id", "question_id", "num_replies", "max_depth")


def reply_thread_participants(replies: DataFrame) -> DataFrame:
    """Per top-level reply: its question and the distinct users who write in
    its thread, its own writer included."""
    roots = reply_roots(replies).where(F.col("root_id").isNotNull())
    # Distinct writers come before the count, so a hot thread is spread over tasks.
    writers = roots.join(replies.select("id", "user_id"), "id").select("root_id", "user_id").distinct()
    counts = writers.groupBy("root_id").agg(F.count("user_id").alias("num_participants"))
    heads = replies.where(F.col("parent_id").isNull()).select(F.col("id").alias("root_id"), "question_id")
    return heads.join(counts, "root_id").select("root_id", "question_id", "num_participants")


REPLY_THREAD_PARTICIPANTS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT * FROM replies),
t AS (
  SELECT id AS root_id, question_id, id, user_id FROM r WHERE parent_id IS NULL
  UNION ALL
  SELECT t.root_id, t.question_id, r.id, r.user_id FROM t JOIN r ON r.parent_id = t.id
)
SELECT root_id, question_id, COUNT(DISTINCT user_id) AS num_participants FROM t GROUP BY root_id, question_id
"""


def question_max_reply_depth(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Per question: its replies and the deepest defined depth among them."""
    depths = reply_roots(replies).join(replies.select("id", "question_id"), "id")
    per_q = depths.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"), F.max("depth").alias("max_depth")
    )
    return questions.select(F.col("id").alias("question_id")).join(per_q, "question_id", "left").select(
        "question_id",
        F.coalesce(F.col("num_replies"), F.lit(0)).cast("bigint").alias("num_replies"),
        F.col("max_depth").cast("bigint"),
    )


def cross_question_replies(replies: DataFrame) -> DataFrame:
    """Replies whose existing parent belongs to another question."""
    parents = replies.select(F.col("id").alias("parent_id"), F.col("question_id").alias("parent_question_id"))
    return (
        replies.where(F.col("parent_id").isNotNull())
        .select("id", "question_id", "parent_id")
        .join(parents, "parent_id")
        .where(F.col("question_id") != F.col("parent_question_id"))
        .select("id", "question_id", "parent_id", "parent_question_id")
    )


def _loop_links(replies: DataFrame, chains: DataFrame) -> DataFrame:
    """Parent links ``(id, ptr)`` among replies whose chain never ends."""
    looping = chains.where(F.col("state") == LOOP).select("id")
    return replies.join(looping, "id", "left_semi").select("id", F.col("parent_id").alias("ptr"))


def reply_cycles(replies: DataFrame) -> DataFrame:
    """Replies on a loop of parent links with the loop's length.

    Among looping replies every parent link stays inside the set, so the
    links form a functional graph.  Doubling tracks, for every reply, the
    reply ``2**k`` links up and the smallest id within those links.  Once
    the set of pointer targets stops shrinking it is exactly the set of
    replies on loops, and once no smallest id changes every window spans its
    whole loop, so replies of one loop share the loop's smallest id and the
    loop's length is the number of replies sharing it."""
    chains = resolve_chains(replies)
    state = cut_lineage(
        _loop_links(replies, chains).select("id", "ptr", F.col("id").alias("mn"))
    )
    targets = state.select("ptr").distinct().count()
    while True:
        nxt = state.alias("a").join(state.alias("b"), F.col("a.ptr") == F.col("b.id")).select(
            F.col("a.id").alias("id"),
            F.col("b.ptr").alias("ptr"),
            F.least(F.col("a.mn"), F.col("b.mn")).alias("mn"),
            (F.col("a.mn") != F.least(F.col("a.mn"), F.col("b.mn"))).alias("_changed"),
        )
        nxt = cut_lineage(nxt)
        new_targets = nxt.select("ptr").distinct().count()
        changed = nxt.where("_changed").limit(1).count()
        state = nxt.drop("_changed")
        if new_targets == targets and not changed:
            break
        targets = new_targets
    on_loop = state.select(F.col("ptr").alias("id")).distinct().join(state.select("id", "mn"), "id")
    lengths = on_loop.groupBy("mn").agg(F.count(F.lit(1)).cast("bigint").alias("cycle_length"))
    return on_loop.join(lengths, "mn").select("id", "cycle_length")


def reply_ancestors(replies: DataFrame) -> DataFrame:
    """Every (reply, ancestor) pair with the fewest links between them.

    For ending chains the resolved path lists the ancestors in order, so the
    pairs come from exploding it.  Looping chains revisit replies, so their
    pairs are built by doubling with the shortest distance kept per pair,
    until a round adds no pair."""
    chains = cut_lineage(resolve_chains(replies, with_path=True))
    ending = chains.where(F.col("state") != LOOP).select(
        "id", F.posexplode(F.col("path")).alias("distance", "ancestor_id")
    ).where(F.col("distance") > 0)

    links = _loop_links(replies, chains)
    pairs = cut_lineage(links.select("id", F.col("ptr").alias("ancestor_id"), F.lit(1).cast("bigint").alias("distance")))
    n = pairs.count()
    while n:
        grown = pairs.alias("a").join(pairs.alias("b"), F.col("a.ancestor_id") == F.col("b.id")).select(
            F.col("a.id").alias("id"),
            F.col("b.ancestor_id").alias("ancestor_id"),
            (F.col("a.distance") + F.col("b.distance")).alias("distance"),
        )
        merged = cut_lineage(
            pairs.unionByName(grown).groupBy("id", "ancestor_id").agg(F.min("distance").alias("distance"))
        )
        m = merged.count()
        pairs = merged
        if m == n:
            break
        n = m
    return ending.select("id", "ancestor_id", F.col("distance").cast("bigint")).unionByName(pairs)


def reply_thread_order(replies: DataFrame) -> DataFrame:
    """Position of every rooted reply in a pre-order walk of its thread,
    children in ascending id.

    Pre-order with ordered children is the lexicographic order of the
    root-to-reply id paths (a parent's path is a prefix of its children's).
    Rows are numbered along (root_id, path) with the range-partitioned
    numbering, which splits a huge thread over many tasks, and each
    position is the number minus the number of the thread's root."""
    chains = resolve_chains(replies, with_path=True).where(F.col("state") == ROOT)
    keyed = chains.select(
        "id", "root_id", F.col("hops").alias("depth"), F.reverse(F.col("path")).alias("_path")
    )
    numbered = number_rows(keyed, [F.col("root_id"), F.col("_path")], name="_n", start=0)
    firsts = numbered.groupBy("root_id").agg(F.min("_n").alias("_first"))
    return numbered.join(firsts, "root_id").select(
        "id", "root_id", F.col("depth").cast("bigint"), (F.col("_n") - F.col("_first")).cast("bigint").alias("position")
    )


# DuckDB statements that walk parent links one step at a time with a
# recursive CTE, a different method from the doubling above.  The walk stops
# after as many steps as there are replies, which bounds loops.
_WALK = """
WITH RECURSIVE r AS (SELECT DISTINCT id, question_id, parent_id FROM replies),
walk(id, cur, parent, hops, path) AS (
  SELECT id, id, parent_id, 0, [id] FROM r
  UNION ALL
  SELECT w.id, p.id, p.parent_id, w.hops + 1, list_prepend(p.id, w.path)
  FROM walk w JOIN r p ON p.id = w.parent
  WHERE w.hops < (SELECT COUNT(*) FROM r)
),
rooted AS (SELECT id, cur AS root_id, hops AS depth, path FROM walk WHERE parent IS NULL)
"""

REPLY_ROOTS_SQL = _WALK + """
SELECT r.id, rooted.root_id, rooted.depth FROM r LEFT JOIN rooted USING (id)
"""

REPLY_THREAD_SIZES_SQL = _WALK + """
SELECT rooted.root_id, h.question_id, COUNT(*) AS num_replies, MAX(rooted.depth) AS max_depth
FROM rooted JOIN r h ON h.id = rooted.root_id
GROUP BY rooted.root_id, h.question_id
"""

QUESTION_MAX_REPLY_DEPTH_SQL = _WALK + """
SELECT q.id AS question_id,
       (SELECT COUNT(*) FROM r WHERE r.question_id = q.id) AS num_replies,
       (SELECT MAX(rooted.depth) FROM rooted JOIN r USING (id) WHERE r.question_id = q.id) AS max_depth
FROM (SELECT DISTINCT id FROM questions) q
"""

REPLY_CYCLES_SQL = _WALK + """
SELECT id, MIN(hops) AS cycle_length FROM walk WHERE cur = id AND hops > 0 GROUP BY id
"""

REPLY_ANCESTORS_SQL = _WALK + """
SELECT id, cur AS ancestor_id, MIN(hops) AS distance FROM walk WHERE hops > 0 GROUP BY id, cur
"""

REPLY_THREAD_ORDER_SQL = _WALK + """
SELECT id, root_id, depth, ROW_NUMBER() OVER (PARTITION BY root_id ORDER BY path) - 1 AS position FROM rooted
"""

CROSS_QUESTION_REPLIES_SQL = """
WITH r AS (SELECT DISTINCT id, question_id, parent_id FROM replies)
SELECT c.id, c.question_id, c.parent_id, p.question_id AS parent_question_id
FROM r c JOIN r p ON p.id = c.parent_id WHERE p.question_id <> c.question_id
"""
