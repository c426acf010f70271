"""Cheapest repair of the turn structure of conversations, by iterative-deepening A*.

A sound conversation is empty, or it holds an optional system turn and then pairs
of a user and an assistant turn.  Every row of a conversation is kept, given
another role or deleted, and turns without text may be inserted.  Each edit has a
price.  The search walks through the edits depth first, in alphabetical order of
their initials, under a bound on the whole price; the bound rises until a path is
found, which is thus the cheapest one and the first of its price.  Places that were
found hopeless with some money left are remembered.

Long conversations are cut into pieces.  Each piece is searched once for every way
to enter and leave it, and the pieces are joined by price and alphabet, so the
result is that of one search while its time grows with the length only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.batches import small

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: What stands before a place: nothing, the system turn, a user turn or an answer.
START, SYSTEM, USER, ANSWER = range(4)
#: The state after a user or an assistant turn that is put at a place.
FOLLOWS = {START: USER, SYSTEM: USER, USER: ANSWER, ANSWER: USER}
UNREACHED = 1 << 60
#: The most rows that one search runs over.
PIECE = 32

WHITE = " \t\n\x0b\x0c\r"
#: The order of the rows of one conversation; equal rows are neighbours.
ORDER = ["turn", "role", "digest_a", "digest_b"]
#: Neighbouring roles that a sound conversation may have.
LEGAL = {"su", "ua", "au"}
STATS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def kept_state(state: int, initial: str) -> int | None:
    """The state after a row keeps its role, or ``None`` if it can't stand here."""
    if initial == "s":
        return SYSTEM if state == START else None
    after = FOLLOWS[state]
    return after if initial == ("u" if after == USER else "a") else None


def least_costs(rows: str) -> list[int]:
    """For every place, a price that the rows from there on cost at least.

    Blank and repeated rows must go, and truncated ones and unknown roles cost
    something either way.  Of two neighbours with the same role one must change, or a
    turn must come between them.
    """
    bound, own, clash = [0] * (len(rows) + 1), 0, 0
    next_row, after_next = "x", 0  # the staying row to the right, and the clashes beyond it
    for i in range(len(rows) - 1, -1, -1):
        row = rows[i]
        if row != "x":
            own += {"o": REROLE, "O": DELETE}.get(row, TRUNCATED if row.isupper() else 0)
            price = 0
            if row.lower() == next_row.lower() != "o":
                price = REROLE if row.islower() and next_row.islower() else DELETE - TRUNCATED
            next_row, after_next, clash = row, clash, max(clash, price + after_next)
        else:
            own += DELETE
        bound[i] = own + clash
    return bound


@lru_cache(maxsize=1 << 14)
def search(rows: str, state: int, goal: int | None) -> tuple[int, str] | None:
    """Price and initials of the cheapest edits from ``state`` to ``goal``, the first in
    alphabetical order if several cost the same; ``None`` if there is no way.

    ``rows`` has one letter per row: the initial of its role (``o`` for any other role),
    in upper case if its text is cut off, or ``x`` if it must go.  Without a ``goal`` the
    conversation ends after the rows, and turns may be inserted behind them.
    """
    least, n = least_costs(rows), len(rows)
    known: dict[tuple[int, int], int] = {}  # what failed searches showed the rest to cost at least
    path: list[str] = []

    def walk(i: int, at: int, left: int) -> bool:
        if i == n and (at == goal if goal is not None else at in (START, ANSWER)):
            return True
        if left < known.get((i, at), least[i]):
            return False
        steps = [("D", DELETE, i + 1, at)] if i < n else []
        if i < n or goal is None:
            steps.append(("I", INSERT, i, FOLLOWS[at]))
        if i < n and rows[i] != "x":
            cut = TRUNCATED if rows[i].isupper() else 0
            kept = kept_state(at, rows[i].lower())
            if kept is not None:
                steps.append(("K", KEEP + cut, i + 1, kept))
            steps.append(("R", REROLE + cut, i + 1, FOLLOWS[at]))
        needed = UNREACHED
        for edit, price, j, then in steps:
            if price <= left:
                path.append(edit)
                if walk(j, then, left - price):
                    return True
                path.pop()
            needed = min(needed, price + known.get((j, then), least[j]))
        known[i, at] = max(needed, left + 1)
        return False

    bound = least[0]
    while bound <= DELETE * n + 2 * INSERT:  # deleting everything and inserting a pair costs this
        if walk(0, state, bound):
            return bound, "".join(path)
        bound = known[0, state]
    return None


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Price and initials of the edits that make a whole conversation sound."""
    if len(rows) <= PIECE:
        return search(rows, START, None)
    # Per state: price, and how its edits rank in alphabetical order among those of all states.
    reached, steps = {START: (0, 0)}, []
    for start in range(0, len(rows), PIECE):
        piece, last = rows[start : start + PIECE], start + PIECE >= len(rows)
        best: dict[int | None, tuple[int, int, str, int]] = {}
        for state, (price, rank) in reached.items():
            for goal in [None] if last else range(4):
                if goal is not None and goal < min(state, USER):
                    continue  # nothing leads back to the start
                found = search(piece, state, goal)
                if found:
                    way = price + found[0], rank, found[1], state
                    best[goal] = min(best.get(goal, way), way)
        order = sorted(best, key=lambda goal: best[goal][1:3])
        reached = {goal: (best[goal][0], order.index(goal)) for goal in best}
        steps.append(best)
    at, edits = None, []
    for best in reversed(steps):
        _, _, audit, before = best[at]
        edits.append(audit)
        at = before
    return reached[None][0], "".join(reversed(edits))


def judged(turns: DataFrame) -> DataFrame:
    """``turns`` without texts: the letter of each row that :func:`search` reads, and the
    letter of its fault (blank, duplicate, truncated or none)."""
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    turns = turns.select("conv_id", "turn", "role", "digest_a", "digest_b", end.alias("end"))  # texts are not shuffled
    same = Window.partitionBy("conv_id", "role", "digest_a", "digest_b").orderBy("turn")
    fault = F.when(F.col("end") == "", "b").when(F.row_number().over(same) > 1, "d").when(~F.col("end").isin(*".!?"), "t").otherwise("-")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin(*"sua"), initial).otherwise("o")
    return turns.select("conv_id", "turn", "role", "digest_a", "digest_b", letter.alias("letter"), fault.alias("fault"))


def repairs(rows: DataFrame) -> DataFrame:
    """``conv_id``, the ``stats`` in the order of ``STATS`` and the ``audit`` of each conversation.

    A task holds two letters per row of one conversation at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(conv_id: int | None, letters: bytearray, faults: bytearray, turns: list) -> tuple:
            roles, found = letters.decode(), faults.decode()
            low, high, distinct = turns
            symbols = "".join("x" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, found))
            cost, audit = cheapest_edits(symbols)
            gaps = high - low + 1 - distinct if distinct else 0
            illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
            return conv_id, [gaps, found.count("b"), found.count("d"), found.count("t"), illegal, cost], audit

        at, held = None, None
        for batch in batches:
            done = []
            for conv_id, turn, letter, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "letter", "fault"))):
                if held is None or conv_id != at:
                    if held is not None:
                        done.append(result(at, *held))
                    at, held = conv_id, (bytearray(), bytearray(), [None, None, 0])
                letters, faults, turns = held
                letters += letter.encode()
                faults += fault.encode()
                if turn is not None and turn != turns[1]:
                    turns[:] = turn if turns[0] is None else turns[0], turn, turns[2] + 1
            yield repaired_batch(done)
        if held is not None:
            yield repaired_batch([result(at, *held)])

    def repaired_batch(done: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.list_(pa.int64()), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], t) for k, t in enumerate(types)], names=["conv_id", "stats", "audit"])

    # Of equal rows the one that counts as the first must come first.
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, F.col("fault") == "d")
    return ordered.select("conv_id", "turn", "letter", "fault").mapInArrow(run, "conv_id long, stats array<long>, audit string")


def repaired_turns(edits: str, roles: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that ``edits`` make of a conversation's rows."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(roles)
        if edit == "D":
            continue
        if edit == "K":
            state = kept_state(state, role[:1])
        else:
            state = FOLLOWS[state]
            role = "user" if state == USER else "assistant"
        yield role, text


def hashed(turns: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with the SHA-256 of every repaired conversation.

    The edits travel in front of their conversation's rows, and texts are hashed as they
    pass by, so a task never holds a whole conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part in small([batch]):
                    yield from zip(*(part.column(c).to_pylist() for c in ("conv_id", "stats", "role", "text")))
                    if waiting:
                        yield None  # hands over what is done before more is read

        def flush() -> pa.RecordBatch:
            types = [pa.int64(), pa.list_(pa.int64()), pa.string(), pa.string()]
            out = pa.RecordBatch.from_arrays([pa.array([r[k] for r in waiting], t) for k, t in enumerate(types)], names=["conv_id", "stats", "audit", "repaired_sha256"])
            waiting.clear()
            return out

        stream = rows()
        for row in stream:
            if row is None:
                yield flush()
                continue
            conv_id, stats, _, audit = row  # the row with the edits comes first
            digest, first = hashlib.sha256(), True
            own = ((r[2], r[3]) for r in stream if r is not None)
            for role, text in repaired_turns(audit, own):
                digest.update((("" if first else "\n") + f"{role}:{text}").encode())
                first = False
            waiting.append((conv_id, stats, audit, digest.hexdigest()))
        yield flush()

    heads = found.select("conv_id", "stats", F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    bodies = turns.select("conv_id", F.lit(None).cast("array<long>").alias("stats"), "role", "text", F.lit(1).alias("kind"), "turn", "digest_a", "digest_b")
    both = heads.unionByName(bodies, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)
    return both.select("conv_id", "stats", "role", "text").mapInArrow(run, "conv_id long, stats array<long>, audit string, repaired_sha256 string")


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): what is wrong
    with it, the price and initials of its cheapest edits, and a digest of the outcome.

    ``gaps`` counts missing turn numbers.  A row's first fault counts: ``blank``,
    ``duplicate`` (role and text stood earlier) or ``truncated`` (no end mark).
    ``illegal`` counts neighbours that do not follow each other in a sound conversation.
    ``repaired_sha256`` is of the repaired ``role:text`` lines.

    Rows stand in order of their turn, NULL first, and those of one turn in order of role
    and a digest of the text.  NULL in role or text counts as empty.  Conversations that
    only ``conversations`` (``conv_id``) knows have no turns and need no repair.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    clean = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    clean = clean.withColumns({"digest_a": F.xxhash64("text"), "digest_b": F.xxhash64(F.lit(7), "text")})
    found = hashed(clean, repairs(judged(clean)))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
        nothing = {"stats": F.array(*[F.lit(0).cast("long")] * len(STATS)), "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256(b"").hexdigest())}
        found = every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("id").alias("conv_id"), *[F.coalesce(c, value).alias(c) for c, value in nothing.items()]
        )
    stats = [F.col("stats")[k].alias(name) for k, name in enumerate(STATS)]
    return found.select("conv_id", *stats, "audit", "repaired_sha256")
