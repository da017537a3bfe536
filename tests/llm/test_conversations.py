"""Conversation repair against trying every edit. All turns here are made up for the tests."""

import hashlib
import heapq
import random

from widetable.llm import conversations

LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}


def _plain(roles, faults):
    """Cheapest edits by uniform-cost search over (cost, edits so far)."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(roles) and last in ("", "a"):
            return cost, edits
        given = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", i, given))
        if i < len(roles):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last))
            if faults[i] in ".t":
                more = cost + 5 * (faults[i] == "t")
                if roles[i] in LEGAL[last]:
                    heapq.heappush(queue, (more, edits + "K", i + 1, roles[i]))
                heapq.heappush(queue, (more + 1, edits + "R", i + 1, given))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(5)
    for _ in range(400):
        n = rng.randrange(7)
        roles, faults = ("".join(rng.choices(x, k=n)) for x in ("suuaax ", "bdt....."))
        assert conversations.cheapest_edits(roles, faults) == _plain(roles, faults)


def test_long_conversations_end_soon():
    rng = random.Random(6)
    roles, faults = ("".join(rng.choices(x, k=20_000)) for x in ("ua", "b....."))
    cost, edits = conversations.cheapest_edits(roles, faults)
    assert cost == sum({"D": 2, "I": 5, "K": 0, "R": 1}[e] for e in edits)


ROWS = [
    (1, 0, "user", "Where is it?", 1), (1, 1, "assistant", "There.", 1),
    (2, 0, "system", "Be kind.", 1), (2, 1, "assistant", "Hi.", 1), (2, 5, "assistant", "Hi.", 1),
    (3, None, None, None, 1), (3, None, "user", " \n", 1),
    (4, 2, "user", "Why?", 1), (4, 3, "assistant", "Because", 1), (4, 3, "assistant", "Because", 1),
    (None, 0, "user", "Who?", 1), (None, 1, "assistant", "Me!", 1),
]


def test_reports_and_repaired_turns(spark):
    schema = "conv_id long, turn int, role string, text string, audit int"
    turns = spark.createDataFrame(ROWS, schema)
    plans = conversations.repair_plans(turns)
    found = {r[0]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 0, 1, 0, 2, *_plain("saa", "..d")),
        3: (0, 2, 0, 0, 1, 4, "DD"), 4: (0, 0, 1, 1, 1, 6, "DDD"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = conversations.repair_conversations(turns, plans)
    left = {(r.conv_id, r.position): (r.role, r.text) for r in repaired.collect()}
    assert left[1, 0] == ("user", "Where is it?") and left[None, 1] == ("assistant", "Me!")
    assert not any(key[0] in (3, 4) for key in left)
    digests = dict(map(tuple, conversations.text_digests(repaired).collect()))
    assert digests[1] == hashlib.sha256(b"user:Where is it?\nassistant:There.").hexdigest()
    none = turns.limit(0)
    assert conversations.repair_conversations(none, conversations.repair_plans(none)).count() == 0
