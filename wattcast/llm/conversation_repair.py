"""Repairs the structure of conversations with the cheapest edits, and the first of these in text order.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant turns.
Edits are Keep (costs 0), Rerole to the speaker who is due (2), Delete (3) and Insert an empty turn of the
speaker who is due (2). Blank and repeated turns must go; a turn that breaks off costs 1 more when it stays.
The *audit* of a conversation holds the initials of its edits. Among the cheapest audits the least one in
ASCII order is taken.

Method: nodes are places between turns together with who spoke last. Costs come from (min, +) products of
turns, doubled in length at each step. The arcs that lie on cheapest paths are then ranked by the first 1, 2,
4, ... letters of the audits that begin with them, and pointers that double alike read the least path.

Turns are dealt out by range, so a long conversation is spread over many tasks: each solves its part, and only
the first and last conversation of each task send a small matrix to the driver to be joined up. Hashing a
repaired conversation streams through one task with constant memory, as SHA-256 is sequential by nature.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.shared import stored

#: Who spoke last. The rest of the module calls these states.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
#: State after the speaker who is due in each state has spoken.
DUE = np.array([USER, USER, ASSISTANT, USER])
SOUND_ENDS = (NOBODY, ASSISTANT)
INSERT_COST, REROLE_COST, DELETE_COST, CUT_COST = 2, 2, 3, 1
FAR = 1 << 40

NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
BLANKS = " \t\n\x0b\x0c\r"

PIECE = "conv_id {id}, part int, entry int, exit int, late boolean, linked boolean, cost long, blank long, duplicate long, truncated long, illegal long, audit string"


def _times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """(min, +) products of 4 x 4 matrices."""
    out = left[:, :, 0, None] + right[:, 0, None, :]
    for k in range(1, STATES):
        np.minimum(out, left[:, :, k, None] + right[:, k, None, :], out=out)
    return np.minimum(out, FAR)


def _insertions() -> np.ndarray:
    """Least cost from state to state by insertions alone."""
    out = np.full((STATES, STATES), FAR)
    for start in range(STATES):
        state, cost = start, 0
        while cost < out[start, state]:
            out[start, state] = cost
            state, cost = DUE[state], cost + INSERT_COST
    return out


INSERTIONS = _insertions()
SOUND_TAIL = INSERTIONS[:, SOUND_ENDS].min(axis=1)


class _Part:
    """The turns of one task in order: ``speaker`` (a state; NOBODY for unknown roles) and ``fault``."""

    def __init__(self, turns: pd.DataFrame):
        conv = turns["conv_id"].to_numpy()
        self.first = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        self.last = np.append(self.first[1:], len(conv)) - 1
        self.ids = conv[self.first]
        self.speaker = turns["speaker"].to_numpy(dtype=np.int64)
        self.fault = turns["fault"].to_numpy(dtype=np.int64)
        self.stays = (self.fault != BLANK) & (self.fault != DUPLICATE)
        self.extra = (self.fault == TRUNCATED) * CUT_COST
        self.conversation = np.repeat(np.arange(len(self.first)), self.last - self.first + 1)

    def kept(self, state: int) -> np.ndarray:
        """Which turns may stay as they are after ``state``."""
        return self.stays & ((self.speaker == DUE[state]) | ((state == NOBODY) & (self.speaker == SYSTEM)))

    def products(self) -> np.ndarray:
        """For each turn the (min, +) product of all turns from it to the end of its conversation here."""
        turn = np.full((len(self.speaker), STATES, STATES), FAR)
        for state in range(STATES):
            turn[:, state, state] = DELETE_COST
            due = turn[:, state, DUE[state]]
            turn[:, state, DUE[state]] = np.where(self.stays, np.minimum(due, REROLE_COST + self.extra), due)
            rows = np.flatnonzero(self.kept(state))
            turn[rows, state, self.speaker[rows]] = self.extra[rows]
        out = _times(np.broadcast_to(INSERTIONS, turn.shape), turn)
        last = self.last[self.conversation]
        length = 1
        while (rows := np.flatnonzero(np.arange(len(last)) + length <= last)).size:
            out[rows] = _times(out[rows], out[rows + length])
            length *= 2
        return out

    def illegal(self, before: int | None) -> np.ndarray:
        """Per conversation, neighbours that may not follow each other; ``before`` spoke before the first turn here."""
        left, right = self.speaker[:-1], self.speaker[1:]
        legal = ((left == SYSTEM) & (right == USER)) | ((left == USER) & (right == ASSISTANT)) | ((left == ASSISTANT) & (right == USER))
        bad = np.concatenate([[False], ~legal & (self.conversation[1:] == self.conversation[:-1])])
        if before is not None:
            bad[0] = (before, self.speaker[0]) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        return np.bincount(self.conversation, bad, len(self.first)).astype(np.int64)


def _cheapest_arcs(part: _Part, tails: np.ndarray, open_end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Costs to the end from each node, and the arcs on cheapest paths: ``source``, ``letter``, ``target``.

    A conversation of n turns has n + 1 places, each with one node per state. Where paths end, a node has an
    arc to itself without a letter (0).
    """
    count, places = len(part.speaker), len(part.speaker) + len(part.first)
    place = np.arange(count) + part.conversation
    ends = part.last + np.arange(len(part.first)) + 1
    cost = np.empty((places, STATES), dtype=np.int64)
    cost[place] = (part.products() + tails[part.conversation][:, None, :]).min(axis=2)
    cost[ends] = tails
    arcs = []

    def add(where: np.ndarray, state: int, onward: int, then: int | np.ndarray, price: int | np.ndarray, letter: str) -> None:
        best = cost[where, state] == price + cost[where + onward, then]
        found = where[best]
        arcs.append((found * STATES + state, np.full(len(found), ord(letter)), (found + onward) * STATES + np.broadcast_to(then, where.shape)[best]))

    insertable = np.concatenate([place, ends[~open_end]])
    for state in range(STATES):
        add(place, state, 1, state, DELETE_COST, "D")
        add(insertable, state, 0, DUE[state], INSERT_COST, "I")
        stays, kept = part.stays, part.kept(state)
        add(place[kept], state, 1, part.speaker[kept], part.extra[kept], "K")
        add(place[stays], state, 1, DUE[state], REROLE_COST + part.extra[stays], "R")
    source, letter, target = (np.concatenate(x) for x in zip(*arcs, strict=True))
    final = np.setdiff1d(np.arange(places * STATES), source)
    order = np.argsort(source := np.concatenate([source, final]), kind="stable")
    return cost.ravel(), source[order], np.concatenate([letter, np.zeros_like(final)])[order], np.concatenate([target, final])[order]


def _least_paths(source: np.ndarray, letter: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """First letter of each node's least path, and the nodes 1, 2, 4, ... letters along it.

    Each round ranks the arcs by twice as many letters: by their own rank, then by that of the best arc where
    they have led so far. It ends when every path has reached its end.
    """
    first_arc = np.searchsorted(source, np.arange(source[-1] + 1))
    rank, reached, hops = letter.astype(np.int64), target, []
    while True:
        best = np.lexsort((rank, source))[first_arc]
        hops.append(reached[best])
        if not letter[best][hops[-1]].any():
            return letter[best], hops
        rank = np.unique(rank * (rank.max() + 1) + rank[best][reached], return_inverse=True)[1]
        reached = hops[-1][reached]


def _solved(part: _Part, number: int, links: dict) -> pd.DataFrame:
    """The repair of each conversation's turns here. If the first one began in an earlier task, it has a row for each state that may have left it in."""
    tails = np.tile(SOUND_TAIL, (len(part.ids), 1))
    goes_on = np.zeros(len(part.ids), dtype=bool)
    began, first_tail, before = links.get((number, "first"), (True, None, None))
    last_tail = links.get((number, "last"), (True, None, None))[1]
    for which, tail in ((0, first_tail), (-1, last_tail)):
        if tail is not None:
            tails[which], goes_on[which] = tail, True
    cost, source, letter, target = _cheapest_arcs(part, tails, goes_on)
    letters, hops = _least_paths(source, letter, target)
    entrance = part.first + np.arange(len(part.first))
    faults = {name: np.bincount(part.conversation, part.fault == fault, len(part.first)).astype(np.int64) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    late = np.zeros(len(part.ids), dtype=bool)
    late[0] = not began
    frame = pd.DataFrame({"conv_id": part.ids, "part": number, "late": late, "linked": late | goes_on, "illegal": part.illegal(before), **faults})
    found = []
    for entry in range(STATES if not began else 1):
        rows = len(frame) if entry == NOBODY else 1
        path = exits = nodes = entrance[:rows] * STATES + entry
        for hop in hops:
            exits = hop[exits]
        for hop in reversed(hops):
            path = np.concatenate([path, hop[path]])
            path = path[letters[path] > 0]
        path = np.sort(path)
        path = path[np.lexsort((-cost[path], path // STATES))]
        text = letters[path].astype(np.uint8).tobytes().decode("ascii")
        cuts = [*np.searchsorted(path // STATES, entrance[:rows]), len(path)]
        found.append(frame[:rows].assign(entry=entry, exit=exits % STATES, cost=cost[nodes], audit=[text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
    return pd.concat(found)


def _gathered(batches: Iterator[pd.DataFrame]) -> _Part | None:
    frames = [b for b in batches if len(b)]
    return _Part(pd.concat(frames, ignore_index=True)) if frames else None


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the first and the last conversation of a task do to costs, in case they go on elsewhere."""
    part = _gathered(batches)
    if part:
        ends = np.array([0, len(part.ids) - 1])
        yield pd.DataFrame({
            "part": TaskContext.get().partitionId(), "side": ["first", "last"], "conv_id": part.ids[ends], "product": [p.ravel().tolist() for p in part.products()[part.first[ends]]],
            "speaker": part.speaker[part.last[ends]],
        })


def _links(outlines: list) -> dict:
    """For each part and side: whether the conversation began there, its costs from there on if it goes on, and who spoke before."""
    spread: dict = {}
    for row in outlines:
        spread.setdefault(row.conv_id, {}).setdefault(row.part, []).append(row)
    out = {}
    for parts in spread.values():
        numbers, tail = sorted(parts), None
        for i, number in reversed([*enumerate(numbers)]):
            before = parts[numbers[i - 1]][-1].speaker if i else None
            for row in parts[number]:
                out[number, row.side] = (i == 0, tail, before)
            product = np.array(parts[number][0].product).reshape(STATES, STATES)
            tail = (product + (SOUND_TAIL if tail is None else tail)).min(axis=1)
    return out


def _chosen(pieces: list) -> list[int]:
    """Numbers ``part * 4 + entry`` of the pieces that follow from how the earlier part of a conversation was left."""
    at: dict = {}
    for row in pieces:
        at.setdefault(row.conv_id, {}).setdefault(row.part, {})[row.entry] = row
    out = []
    for parts in at.values():
        state = None
        for number in sorted(parts):
            row = parts[number][NOBODY if state is None else state]
            if row.late:
                out.append(number * STATES + row.entry)
            state = row.exit
    return out


def _with_key(turns: DataFrame) -> DataFrame:
    """Turns without nulls (text and role become one space) and ``turn_key``, a digest of role and text that also settles the order of equal turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn"), role.alias("role"), text.alias("text"), key.alias("turn_key"))


def _ordered(turns: DataFrame, parts: int | None) -> DataFrame:
    """Small rows of all turns in order, dealt out by range: ``conv_id``, ``turn``, ``speaker``, ``fault``."""
    tail = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOBODY)
    state = F.when(tail == "", BLANK).when(~tail.isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT)
    distinct = turns.select("conv_id", "turn", "turn_key", speaker.alias("speaker"), state.alias("state")).groupBy("conv_id", "turn", "turn_key", "speaker", "state").agg(F.count("*").alias("copies"))
    first = distinct.groupBy("conv_id", "turn_key").agg(F.min(F.struct("turn")).alias("least")).select(F.col("conv_id").alias("c"), F.col("turn_key").alias("k"), F.col("least.turn").alias("t"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("turn_key").eqNullSafe(F.col("k")) & F.col("turn").eqNullSafe(F.col("t"))
    each = distinct.join(first, same, "left").select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    repeated = F.col("c").isNull() | (F.col("copy") > 1)
    fault = F.when(F.col("state") == BLANK, BLANK).when(repeated, DUPLICATE).otherwise(F.col("state"))
    keys = ["conv_id", "turn", "turn_key", "copy"]
    each = each.select(*keys, "speaker", fault.alias("fault"))
    dealt = each.repartitionByRange(parts, *keys) if parts else each.repartitionByRange(*keys)
    # checkpoint() keeps which turns lie together, and their order.
    return dealt.sortWithinPartitions(*keys).select("conv_id", "turn", "speaker", "fault").checkpoint()


def _audits(ordered: DataFrame) -> DataFrame:
    """``conv_id``, its counts of faults, ``cost`` and ``audit``."""
    kind = ordered.schema["conv_id"].dataType.simpleString()
    turns = ordered.select("conv_id", "speaker", "fault")
    links = _links(turns.mapInPandas(_outlines, f"part int, side string, conv_id {kind}, product array<long>, speaker int").collect())
    links = {k: v for k, v in links.items() if not v[0] or v[1] is not None}

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = _gathered(batches)
        if part:
            yield _solved(part, TaskContext.get().partitionId(), links)[[c.split()[0] for c in PIECE.split(", ")]]

    pieces = stored(turns.mapInPandas(solve, PIECE.format(id=kind)), "edits", narrow=True)
    across = pieces.where("linked").select("conv_id", "part", "entry", "exit", "late").collect() if links else []
    taken = ~F.col("late") | (F.col("part") * STATES + F.col("entry")).isin(_chosen(across))
    own = F.when(~F.col("late"), F.col("cost"))
    totals = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda p: p["audit"]), "")
    return pieces.where(taken).groupBy("conv_id").agg(*totals, F.max(own).alias("cost"), audit.alias("audit"))


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """(conv_id, role, text) of each repaired turn; (conv_id, None, None) ends a conversation."""
    conv, edits, speaker = None, iter(""), ""

    def due() -> str:
        return "assistant" if speaker == "u" else "user"

    for batch in batches:
        for row_id, role, text, audit in zip(batch["conv_id"], batch["role"], batch["text"], batch["audit"], strict=True):
            if audit is not None:
                for _ in edits:
                    yield conv, due(), ""
                    speaker = due()[0]
                if conv is not None:
                    yield conv, None, None
                conv, edits, speaker = row_id, iter(audit), ""
                continue
            for edit in edits:
                if edit != "D":
                    name, said = role if edit == "K" else due(), "" if edit == "I" else text
                    yield conv, name, said
                    speaker = name[:1]
                if edit != "I":
                    break
    for _ in edits:
        yield conv, due(), ""
        speaker = due()[0]
    if conv is not None:
        yield conv, None, None


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found, digest, glue = [], hashlib.sha256(), b""
    for conv, role, text in _repaired(batches):
        if role is None:
            found.append((conv, digest.hexdigest()))
            digest, glue = hashlib.sha256(), b""
            if len(found) == 10_000:
                yield pd.DataFrame(found, columns=["conv_id", "repaired_sha256"])
                found = []
        else:
            digest.update(glue + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            glue = b"\n"
    yield pd.DataFrame(found, columns=["conv_id", "repaired_sha256"])


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found, place, size = [], 0, 0
    columns = ["conv_id", "turn", "role", "text"]
    for conv, role, text in _repaired(batches):
        if role is None:
            place = 0
            continue
        found.append((conv, place, role, text))
        place, size = place + 1, size + len(text)
        if size > 1_000_000 or len(found) == 10_000:
            yield pd.DataFrame(found, columns=columns)
            found, size = [], 0
    yield pd.DataFrame(found, columns=columns)


def _replayed(turns: DataFrame, audits: DataFrame, step, schema: str) -> DataFrame:
    """Applies the audits to the turns, which are shuffled once: each conversation's audit comes first, then its turns in order."""
    edits = audits.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("binary").alias("turn_key"), "audit")
    both = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(edits)
    placed = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "turn_key")
    return placed.select("conv_id", "role", "text", "audit").mapInPandas(step, schema.format(id=turns.schema["conv_id"].dataType.simpleString()))


def repair_conversations(conversations: DataFrame, parts: int | None = None) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` (from 0 without gaps), ``role``, ``text``.

    Turns are taken by ``turn``, nulls first; equal ones follow a digest of role and text. Null roles and texts
    are read as one space, rows without ``conv_id`` belong to no conversation, other columns are left out. A
    conversation of which nothing stays has no rows. ``parts``: tasks that the turns are dealt to, chosen by Spark if None.
    """
    turns = _with_key(conversations)
    return _replayed(turns, _audits(_ordered(turns, parts)), _rows, "conv_id {id}, turn long, role string, text string")


def audit_conversations(conversations: DataFrame, parts: int | None = None) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, one row per ``conv_id``.

    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours in a wrong order), ``cost`` and ``audit`` of the repair, and ``repaired_sha256``, the digest
    of the repaired turns as ``role:text`` lines. Odd rows are read as ``repair_conversations`` does.
    """
    turns = _with_key(conversations)
    ordered = _ordered(turns, parts)
    audits = stored(_audits(ordered), "audits", narrow=True)
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    gaps = ordered.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    digests = _replayed(turns, audits, _digests, "conv_id {id}, repaired_sha256 string")
    return gaps.join(audits, "conv_id").join(digests, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
