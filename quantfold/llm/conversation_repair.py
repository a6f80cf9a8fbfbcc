"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system turn, then user and assistant in turn,
ending with the assistant.  There is one such role sequence of each length, or none,
so the turns are aligned with each in turn, as strings are in Wagner and Fischer's
edit distance.  The least cost found so far bounds the next alignments: only the
diagonals that can still meet it are filled (Ukkonen's band).  Among edits of the same
cost, the audit that comes first in ASCII wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.text import record

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACES = " \t\n\v\f\r"
#: Longer conversations are aligned in stretches of so many turns.
STRETCH = 32
#: A turn without text or seen before, which has to go.
FAULTY = "x"


def _gap(shift: int) -> int:
    """Least cost of ``shift`` more deletions than insertions."""
    return DELETE * shift if shift > 0 else -INSERT * shift


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Least cost of turning ``turns`` into the roles ``target``, with the first audit in ASCII; None beyond ``limit``.

    A turn is its role's initial (capital if its text is cut off, ``o`` for other roles) or FAULTY.
    """
    n, m = len(turns), len(target)
    band = [d for d in range(-m, n + 1) if _gap(d) + _gap(n - m - d) <= limit]
    if not band:
        return None
    far = limit + 1
    rest = {(n, m): (0, "")}
    for i in range(n, -1, -1):
        for j in range(min(m, i - band[0]), max(0, i - band[-1]) - 1, -1):
            options = []
            if i < n:
                options.append((rest.get((i + 1, j), (far,))[0] + DELETE, "D"))
                if j < m and turns[i] != FAULTY:
                    keep = turns[i].lower() == target[j]
                    if keep or target[j] != "s":
                        cost = (0 if keep else REROLE) + (CUT_OFF if turns[i].isupper() else 0)
                        options.append((rest.get((i + 1, j + 1), (far,))[0] + cost, "K" if keep else "R"))
            if j < m and target[j] != "s":
                options.append((rest.get((i, j + 1), (far,))[0] + INSERT, "I"))
            if options and (best := min(options))[0] <= limit:
                rest[i, j] = best
    if (0, 0) not in rest:
        return None
    i, j, audit = 0, 0, []
    while (i, j) != (n, m):
        edit = rest[i, j][1]
        audit.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return rest[0, 0][0], "".join(audit)


def targets(last: str, most: int) -> Iterator[str]:
    """Role sequences of up to ``most`` turns that can follow the role ``last`` (empty at the start)."""
    turn = "au" if last == "u" else "ua"
    for m in range(most + 1):
        yield (turn * m)[:m]
        if m and not last:
            yield "s" + (turn * m)[: m - 1]


@lru_cache(200_000)
def repairs(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """Cheapest edits of a stretch after the role ``last``, for each role that it can end with."""
    best: dict[str, tuple[int, str]] = {}
    # More insertions than it takes to delete all turns and start anew are never cheapest.
    sequences = targets(last, len(turns) + DELETE * len(turns) // INSERT + 2)
    for target in sorted(sequences, key=lambda t: _gap(len(turns) - len(t))):
        end = target[-1:] or last
        limit = best[end][0] if end in best else DELETE * len(turns) + 2 * INSERT
        if (found := align(turns, target, limit)) and (end not in best or found < best[end]):
            best[end] = found
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits (Delete, Insert, Keep, Rerole) that make a conversation sound."""
    ways = {"": (0, "")}
    for at in range(0, len(turns), STRETCH):
        after: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in ways.items():
            for end, (more, edits) in repairs(turns[at : at + STRETCH], last).items():
                way = cost + more, audit + edits
                after[end] = min(after.get(end, way), way)
        ways = after
    return min(ways[end] for end in ("", "a") if end in ways)


def repair(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation in order."""
    seen, faults, codes = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for row in turns:
        role, text, initial = row["role"], row["text"].rstrip(SPACES), row["role"][:1]
        fault = "blank" if not text else "duplicate" if (role, row["text"]) in seen else "truncated" if text[-1] not in ".!?" else None
        seen.add((role, row["text"]))
        code = FAULTY if fault in ("blank", "duplicate") else initial if initial in ("s", "u", "a") else "o"
        codes.append(code.upper() if fault == "truncated" else code)
        if fault:
            faults[fault] += 1
    initials = [row["role"][:1] for row in turns]
    cost, audit = cheapest_edits("".join(codes))
    rows, repaired, last = iter(turns), [], ""
    for edit in audit:
        row = next(rows) if edit != "I" else None
        if edit == "D":
            continue
        role = row["role"] if edit == "K" else "assistant" if last == "u" else "user"
        repaired.append({"role": role, "text": row["text"] if row else ""})
        last = role[:1]
    numbers = {row["turn"] for row in turns if row["turn"] is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": audit, "repaired": repaired,
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of each conversation and repair its structure with the cheapest edits.

    ``turns`` has conv_id, turn, role and text.  A conversation's rows are taken in order of
    turn (nulls first), then role and text.  A row is ``blank`` without text, a ``duplicate`` of an
    earlier row with the same role and text, or ``truncated`` if its text doesn't end with
    ``.``, ``!`` or ``?``; the first of these counts.  Keeping a row costs 0, giving it the role user or
    assistant 1, deleting it 2 and inserting an empty turn 5.  Blank and duplicate rows
    have to be deleted; a truncated row that stays costs 5 more.

    Returns one row per conv_id: gaps (turn numbers missing between the first and
    last), blank, duplicate, truncated, illegal (neighbours whose roles can't follow each other),
    cost, audit (initials of the edits in order) and repaired (array of role and text).  Ids in
    ``conversations`` without any turn get zeros and nothing else.  A null role or text counts
    as one space, and rows without conv_id make one conversation.  Other columns are ignored.
    """
    space = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), space("role"), space("text")).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    kind = grouped.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    texts = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair(rows.as_py()) for rows in batch.column("rows")]
            columns = {name: pa.array([f[name] for f in found], pa.int64()) for name in counts}
            yield record(conv_id=batch.column("conv_id"), **columns, audit=pa.array([f["audit"] for f in found], pa.string()), repaired=pa.array([f["repaired"] for f in found], texts))

    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<role: string, text: string>>"
    return grouped.mapInArrow(run, schema)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost and audit of each conversation, and SHA-256 of its repaired ``role:text`` lines."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    found = repair_conversations(turns, conversations)
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n").cast("binary"), 256)).drop("repaired")
