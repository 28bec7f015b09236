"""Conversation repair against a plain search over all edits. All turns are made up."""

import random
from functools import lru_cache
from hashlib import sha256

from paddock.llm.dialogue import GONE, SYMBOLS, audit, cheapest_edits, repair

PATTERN = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain(symbols):
    """(cost, edits) of the cheapest repair; of equal ones the first in ASCII order."""

    @lru_cache(None)
    def best(i, last, inserted=0):
        found = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        add = lambda cost, edit, rest: found.append((cost + rest[0], edit + rest[1]))
        follow = [r for r in PATTERN[last] if r != "s"]
        if inserted < 3:
            for r in follow:
                add(5, "I", best(i, r, inserted + 1))
        if i < len(symbols):
            role, cut = SYMBOLS[symbols[i]]
            add(2, "D", best(i + 1, last))
            if symbols[i] != GONE:
                if role in PATTERN[last]:
                    add(5 * cut, "K", best(i + 1, role))
                for r in follow:
                    add(5 * cut + 1, "R", best(i + 1, r))
        return min(found, default=(1 << 30, ""))

    return best(0, "")


def test_edits_equal_a_plain_search():
    rng = random.Random(4)
    for n in list(range(12)) * 25:
        symbols = bytes(rng.choices(range(len(SYMBOLS)), k=n))
        assert cheapest_edits(symbols) == plain(symbols), symbols


def test_faults_and_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "user", "Because \n"), (2, 4, "assistant", " "),
        (3, None, None, None), (None, 7, "tool", "Done."), (None, None, "assistant", "Fine."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, edit string, cost int")
    found = {r.conv_id: tuple(r)[1:] for r in audit(turns).collect()}
    text = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", text("system:Be kind.", "user:Hello?", "assistant:Hello!"))
    assert found[2] == (2, 1, 1, 1, 2, 8, "DDDD", text())
    assert found[3] == (0, 1, 0, 0, 0, 2, "D", text())
    assert found[None] == (0, 0, 0, 0, 1, 2, "RR", text("user:Fine.", "assistant:Done."))
    mended = [tuple(r) for r in repair(turns).where("conv_id IS NULL").orderBy("turn").collect()]
    assert mended == [(None, 0, "R", "user", "Fine."), (None, 1, "R", "assistant", "Done.")]
    assert audit(turns.limit(0)).count() == repair(turns.limit(0)).count() == 0


def test_long_conversation(spark, prose):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", prose(i, 60) + ".") for i in range(4000)]
    found = audit(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (found.cost, found.audit) == (0, "K" * 4000)
    assert found.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows).encode()).hexdigest()
