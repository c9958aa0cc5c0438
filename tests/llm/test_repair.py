"""Repairs against trying all edits of short conversations; all turns are made up."""

import random
import re
from functools import lru_cache

from churnforge.llm.repair import cheapest_arcs, least_path, repair, repair_conversations, row_faults

PROPER = re.compile("(s?(ua)+)?")


def _cheapest_by_trial(rows):
    """(cost, audit) from all edit sequences with at most two inserts at a place."""
    faults = row_faults(rows)

    @lru_cache(None)
    def after(at, roles):
        # Only the roles so far matter, and of them only whether they can still become proper.
        found = [(0, "")] if at == len(rows) and PROPER.fullmatch(roles) else []
        if at < len(rows):
            ways = [("D", roles, 2)]
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                ways += [("K", roles + (rows[at][0][:1] or "?"), more), ("R", roles + "u", 1 + more), ("R", roles + "a", 1 + more)]
            found += [(c + cost, edit + rest) for edit, now, cost in ways if _may_go_on(now) for c, rest in [after(at + 1, now)]]
        if not re.search("[ua]{9}", roles) and len(roles) < 2 * len(rows) + 3:
            found += [(c + 5, "I" + rest) for r in "ua" if _may_go_on(roles + r) for c, rest in [after(at, roles + r)]]
        return min(found, default=(10**6, ""))

    return after(0, "")


def _may_go_on(roles):
    return any(PROPER.fullmatch(roles + end) for end in ("", "a", "ua"))


def test_repairs_equal_trying_all_edits():
    draw = random.Random(5)
    for _ in range(600):
        rows = [(draw.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), draw.choice(["a.", "b!", "c", "", "d?", "e."])) for _ in range(draw.randrange(7))]
        cost, arcs = cheapest_arcs([role for role, _ in rows], row_faults(rows))
        assert (cost, "".join(a.edit for a in least_path(arcs, (0, "")))) == _cheapest_by_trial(rows), rows


def test_faults_and_repaired_turns():
    found = repair([(None, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Yes, \x0b"), (2, "assistant", "\n"), (6, "assistant", "So. \n")])
    assert found == {
        "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 6, "audit": "KDDDK",
        "turns": [{"role": "user", "text": "Hi."}, {"role": "assistant", "text": "So. \n"}],
    }
    assert repair([(0, "user", "Hello.")])["audit"] == "D" and repair([])["audit"] == ""


def test_a_long_conversation():
    rows = [(i, "user" if i % 7 else "assistant", f"Line {i}.") for i in range(20_000)]
    found = repair(rows)
    assert len(found["audit"]) == len(rows) and PROPER.fullmatch("".join(t["role"][0] for t in found["turns"]))


def test_odd_tables(spark):
    rows = [
        (1, 1, "assistant", "Sure.", 0), (1, 0, "user", "Tell me!", 0), (1, 0, "user", "Tell me!", 0), (2, None, None, None, 1),
        (None, 3, "user", "Who?", 2), (None, 4, "assistant", "Me.", 2), (3, 0, "system", "x" * 200_000 + ".", 3),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    found = {r["conv_id"]: (r["audit"], r["cost"], len(r["turns"])) for r in repair_conversations(table).collect()}
    assert found == {1: ("KDK", 2, 2), 2: ("D", 2, 0), None: ("KK", 0, 2), 3: ("D", 2, 0)}
    assert repair_conversations(table.limit(0)).count() == 0
