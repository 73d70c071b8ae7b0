import hashlib
import itertools
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest

from payforge.llm.conversation_repair import edits_between, moves, repair_conversations, row_code

SPACE = " \t\n\x0b\f\r"


def brute_force(rows):
    """Faults and the cheapest repair of one conversation's (turn, role, text) rows, by comparing whole edit strings."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, added):
        """Least (cost, edits, lines) from row i on, after a turn whose initial is `last`."""
        then = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if added < 3:
            cost, edits, lines = best(i, then[0], added + 1)
            ways.append((cost + 3, "I" + edits, (then + ":", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, lines = best(i + 1, last, 0)
            ways.append((cost + 4, "D" + edits, lines))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                cost, edits, lines = best(i + 1, then[0], 0)
                ways.append((cost + 3 + more, "R" + edits, (f"{then}:{text}", *lines)))
                if last + role[:1] in ("s", "u", "su", "ua", "au") and role:
                    cost, edits, lines = best(i + 1, role[0], 0)
                    ways.append((cost + more, "K" + edits, (f"{role}:{text}", *lines)))
        return min(ways, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations():
    """Short random conversations with all kinds of rows; made up for the test."""
    rng = np.random.default_rng(8)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No", "Why? \n", "", " \t", None, "Well!", "Ends in é"]
    out = defaultdict(list)
    for conv in range(250):
        for k in range(rng.integers(1, 12)):
            turn = None if rng.random() < 0.05 else int(k + rng.integers(0, 3))
            out[conv].append((turn, roles[rng.choice(6, p=[0.4, 0.4, 0.1, 0.04, 0.03, 0.03])], texts[rng.integers(0, 8)]))
    out[None] = [(1, "user", "Hi."), (2, "assistant", "Hello.")]
    return out


@pytest.mark.parametrize("block_bits", [1, 12])
def test_matches_brute_force(spark, block_bits):
    conversations = made_up_conversations()
    rows = [(c, *r, "x") for c, rows in conversations.items() for r in rows]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rows string").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df, block_bits).collect()}
    assert got == {c: brute_force(rows) for c, rows in conversations.items()}
    assert repair_conversations(df.limit(0)).isEmpty()


def test_a_long_conversation_is_repaired_in_blocks(spark):
    n = 20_000
    df = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0 OR id = 9999, 'user', 'assistant') AS role", "concat('Line ', id, '.') AS text")
    r = repair_conversations(df).first()
    assert (r.cost, r.illegal, r.audit) == (3, 2, "K" * 9999 + "R" + "K" * (n - 10_000))


def test_halves_meet_in_the_first_of_the_cheapest_edits():
    codes = [row_code(role, fault) for role in range(4) for fault in (0, 1, 3)]
    for rows in itertools.product(codes, repeat=3):
        for start, end in ((0, 3), (2, 2)):
            ways = {start: (0, "")}
            for code in rows:
                new = {}
                for p, (cost, edits) in ways.items():
                    for q, (more, letters) in moves(code)[p].items():
                        new[q] = min(new.get(q, (10**9, "")), (cost + more, edits + letters))
                ways = new
            assert edits_between("".join(rows), start, end) == ways[end][1]
