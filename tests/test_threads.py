"""Reply chains: roots, depths, loops, ancestors and display order, checked
against a plain walk of the same made-up rows."""

from agora.plans import forum_jobs as J
from tests.conftest import write_tables

# Made-up replies: a thread three levels deep, a child listed before its
# parent, a self-parent, a two-reply loop with a tail, and a missing parent.
REPLIES = [
    (10, 1, None, 1, "root"), (11, 1, 10, 1, "a"), (12, 1, 11, 1, "b"), (13, 1, 10, 1, "c"),
    (14, 1, 12, 1, "d"), (20, 2, None, 1, "root2"), (21, 1, 20, 1, "cross"),
    (30, 1, 30, 1, "self"), (31, 1, 32, 1, "x"), (32, 1, 31, 1, "y"), (33, 1, 31, 1, "tail"),
    (40, 1, 999, 1, "orphan"), (41, 1, 40, 1, "under orphan"),
    (10, 1, None, 1, "root"),
]


def brute(rows):
    parent = {r[0]: r[2] for r in rows}
    out = {}
    for rid in parent:
        seen, cur, hops, anc = [rid], rid, 0, {}
        while True:
            p = parent[cur]
            if p is None:
                out[rid] = (cur, hops, anc, None)
                break
            if p not in parent:
                out[rid] = (None, None, anc, None)
                break
            hops += 1
            if p in anc:
                out[rid] = (None, None, anc, None)
                break
            anc[p] = hops
            cur = p
    return out


def test_roots_depths_and_ancestors(spark):
    d = write_tables(spark, {"replies": REPLIES})
    want = brute(REPLIES)
    got = {r.id: (r.root_id, r.depth) for r in J.reply_roots(spark, d).collect()}
    assert got == {k: (v[0], v[1]) for k, v in want.items()}
    pairs = {(r.id, r.ancestor_id): r.distance for r in J.reply_ancestors(spark, d).collect()}
    expect = {(k, a): dist for k, v in want.items() for a, dist in v[2].items()}
    assert pairs == expect


def test_cycles(spark):
    d = write_tables(spark, {"replies": REPLIES})
    got = {r.id: r.cycle_length for r in J.reply_cycles(spark, d).collect()}
    assert got == {30: 1, 31: 2, 32: 2}


def test_thread_order_is_preorder(spark):
    d = write_tables(spark, {"replies": REPLIES})
    got = {r.id: r.position for r in J.reply_thread_order(spark, d).collect()}
    assert [k for k, _ in sorted(((k, v) for k, v in got.items() if k < 20), key=lambda kv: kv[1])] == [
        10, 11, 12, 14, 13]
    assert got[20] == 0 and got[21] == 1
    assert 40 not in got and 30 not in got


def test_sizes_depths_and_cross_links(spark):
    d = write_tables(spark, {"replies": REPLIES, "questions": [(1, "t", "b", 1), (2, "t", "b", 1), (3, "t", "b", 1)]})
    sizes = {r.root_id: (r.question_id, r.num_replies, r.max_depth) for r in J.reply_thread_sizes(spark, d).collect()}
    assert sizes == {10: (1, 5, 3), 20: (2, 2, 1)}
    depth = {r.question_id: (r.num_replies, r.max_depth) for r in J.question_max_reply_depth(spark, d).collect()}
    assert depth[1] == (12, 3) and depth[2] == (1, 0) and depth[3] == (0, None)
    cross = [(r.id, r.parent_question_id) for r in J.cross_question_replies(spark, d).collect()]
    assert cross == [(21, 2)]


def test_child_has_parent_root_and_depth_plus_one(spark, data_root):
    sf = f"{data_root}/sf0.01"
    roots = {r.id: (r.root_id, r.depth) for r in J.reply_roots(spark, sf).collect()}
    for r in J.scan_replies(spark, sf).collect():
        if roots[r.id][0] is not None and r.parent_id is not None:
            assert roots[r.id] == (roots[r.parent_id][0], roots[r.parent_id][1] + 1)
