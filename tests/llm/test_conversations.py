"""Conversation repairs against a search over all sequences of edits. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from orderlake.llm import conversations as C

SPACE = " \t\n\x0b\x0c\r"
SOUND = re.compile("(s?(ua)+)?")


def plain_faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = text.strip(SPACE)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(fault)
    return out


def plain_repair(rows):
    """Dijkstra's search: the cheapest audit, the alphabetically first of those, and the repaired turns."""
    faults = plain_faults(rows)
    queue = [(0, "", 0, "", ())]
    best = None
    done = set()
    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if best and cost > best[0]:
            break
        if (cost, audit, at, roles) in done:
            continue
        done.add((cost, audit, at, roles))
        if at == len(rows) and SOUND.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, out
        options = [("I", 5, at, "user", ""), ("I", 5, at, "assistant", "")]
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, out))
            if faults[at] in ("", "truncated"):
                more = 5 if faults[at] else 0
                options += [("K", more, at + 1, role, text), ("R", 1 + more, at + 1, "user", text), ("R", 1 + more, at + 1, "assistant", text)]
        for edit, price, then, role, text in options:
            longer = roles + role[:1]
            if role and re.fullmatch("s?(ua)*u?", longer):
                heapq.heappush(queue, (cost + price, audit + edit, then, longer, (*out, f"{role}:{text}")))
    return best


def plain_report(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.sha256(r[2].encode()).digest()))
    faults = plain_faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, out = plain_repair(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def made_up_talks():
    rng = random.Random(11)
    texts = ["Hm.", "Well", "Yes! ", "", " \n", "Is it?", "漢字.", None]
    for talk in [None, *range(150)]:
        alternate = rng.random() < 0.5
        for i in range(rng.randint(1, 7)):
            role = ("user", "assistant")[i % 2] if alternate and rng.random() < 0.8 else rng.choice(["system", "user", "assistant", "tool", "", None])
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}."
            yield talk, None if rng.random() < 0.05 else rng.randint(0, 9), role, text, "c", 1


def test_audits_and_repairs_against_search(spark):
    rows = list(made_up_talks())
    rows += rows[40:60]
    talks = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest string, copies int").repartition(3)
    found = C.audit_conversations(talks).collect()
    assert len(found) == 151
    for r in found:
        assert tuple(r)[1:] == plain_report([x[1:4] for x in rows if x[0] == r.conv_id]), r
    turns = {}
    for r in C.repair_conversations(talks).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in found:
        assert hashlib.sha256("\n".join(turns.get(r.conv_id, [])).encode()).hexdigest() == r.repaired_sha256
    assert C.audit_conversations(talks.where("false")).collect() == []


def test_long_conversations_in_blocks(monkeypatch):
    rng = random.Random(2)
    symbols = b"".join(bytes([rng.choice([6, 9, 3, 7, 8, 11, 0])]) * rng.choice([1, 1, 2, 9]) for _ in range(300))
    whole = C._solve(symbols)
    monkeypatch.setattr(C, "BLOCK", 7)
    assert C._solve(symbols) == whole
    assert C.cheapest_edits(bytes([6, 9]) * 50_000) == (0, "K" * 100_000)
